"""Tests for incremental jobs: idempotent replays, late-arriving data and partial rewrites."""

from __future__ import annotations

import datetime as dt

from playmart.incremental import (
    archive,
    backfill,
    dimensions,
    facts,
    level_history,
    queries,
)
from playmart.incremental.deliveries import Delivery
from playmart.quality.constraints import count_key_violations
from playmart.schemas import SONGPLAYS, STAR_TABLES
from playmart.sources.dataset import INCOMING_EVENTS, INCOMING_SONGS
from playmart.star.filling import StarLoad
from playmart.star.queries import top_artists
from playmart.streaming.queries import stream_songplays
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    to_epoch_ms,
    make_event,
    events,
    make_df,
    song,
    songs,
    write_data_folder,
)

MONDAY = dt.date(2025, 1, 27)
TUESDAY = dt.date(2025, 1, 28)


def list_partition_files(tmp_path, table_name, partition):
    files = {
        path.name
        for path in tmp_path.glob(f"warehouse/{table_name}/{partition}/*.parquet")
    }
    assert files
    return files


def test_merge_preserves_ids_and_ignores_resent_and_replayed_plays(spark, warehouse):
    songs_df = songs(spark, song())
    table = warehouse.table(SONGPLAYS)
    facts.store_initial_facts(
        warehouse, events(spark, make_event(location=None)), songs_df
    )
    late_event = make_event(ts=to_epoch_ms("2020-01-01 00:00:00"))
    monday_batch = [
        {"batch_date": MONDAY, **row} for row in (make_event(location=None), late_event)
    ]
    tuesday_batch = [
        {"batch_date": TUESDAY, **row}
        for row in (late_event, make_event(), make_event(userid=None))
    ]
    for incoming_rows in (monday_batch, monday_batch + tuesday_batch, tuesday_batch):
        facts.merge_deliveries(
            warehouse, make_df(spark, INCOMING_EVENTS, incoming_rows), songs_df
        )

    stored_df = facts.read_facts_with_first_batch(warehouse)[
        "songplay_id", "first_batch"
    ]
    assert_same_rows(stored_df.collect(), [(0, None), (1, MONDAY), (2, TUESDAY)])
    assert table.read_quarantine().count() == 1


def test_subsequent_run_appends_only_new_batches(spark, warehouse, tmp_path):
    incoming_rows = [
        {"batch_date": MONDAY, **make_event()},
        {"batch_date": TUESDAY, **make_event(userid=2)},
    ]
    for run, available_rows in enumerate(
        (incoming_rows[:1], incoming_rows, incoming_rows)
    ):
        run_dir = tmp_path / str(run)
        run_dir.mkdir()
        data_dir = write_data_folder(
            run_dir, staging_songs=[song()], incoming_events=available_rows
        )
        stored_df = queries.append_songplays(spark, data_dir, warehouse.location)
    assert_same_rows(
        stored_df["load_no", "songplay_id", "user_id"].collect(), [(2, 0, 1), (3, 1, 2)]
    )


def test_refresh_rewrites_only_partitions_with_new_facts(spark, warehouse, tmp_path):
    songs_df = songs(spark, song())
    first = make_event(ts=to_epoch_ms("2024-12-01 23:59:59"))
    second = make_event(ts=to_epoch_ms("2024-12-02 00:00:00"))
    facts.store_initial_facts(warehouse, events(spark, first, second), songs_df)
    facts.refresh_daily_song_plays(warehouse)
    unchanged_files = list_partition_files(
        tmp_path, "daily_song_plays", "play_date=2024-12-01"
    )

    incoming_rows = [
        {"batch_date": MONDAY, **row} for row in (first, {**second, "sessionid": 2})
    ]
    facts.merge_deliveries(
        warehouse, make_df(spark, INCOMING_EVENTS, incoming_rows), songs_df
    )
    facts.refresh_daily_song_plays(warehouse)
    refreshed_files = list_partition_files(tmp_path, "daily_song_plays", "*")
    facts.refresh_daily_song_plays(warehouse)

    assert (
        unchanged_files
        < refreshed_files
        == list_partition_files(tmp_path, "daily_song_plays", "*")
    )
    assert_same_rows(
        warehouse.partitioned(facts.DAILY_SONG_PLAYS).read().collect(),
        [(dt.date(2024, 12, 1), "S1", 1, 1), (dt.date(2024, 12, 2), "S1", 2, 1)],
    )


def test_archive_overwrites_only_month_partitions_in_the_input(
    spark, warehouse, tmp_path
):
    november_event = make_event(ts=to_epoch_ms("2024-11-30 23:59:59.999"))
    december_event = make_event()
    archive.archive_events(
        warehouse, events(spark, november_event, december_event, make_event(ts=None))
    )
    november_files = list_partition_files(
        tmp_path, "event_archive", "year=2024/month=11"
    )
    archive.archive_events(
        warehouse, events(spark, december_event, december_event, make_event(ts=None))
    )

    assert (
        list_partition_files(tmp_path, "event_archive", "year=2024/month=11")
        == november_files
    )
    stored_df = warehouse.partitioned(archive.EVENT_ARCHIVE).read()[
        "year", "month", "copies"
    ]
    assert_same_rows(
        stored_df.collect(), [(2024, 11, 1), (2024, 12, 2), (None, None, 1)]
    )


def test_late_play_does_not_overwrite_newer_user_row(spark, warehouse):
    dimensions.upsert_users(
        warehouse, events(spark, make_event(ts=20, lastname=None)), "first"
    )
    dimensions.upsert_users(
        warehouse, events(spark, make_event(ts=10, level="paid")), "late"
    )
    stored_rows = warehouse.keyed(dimensions.CURRENT_USERS).read().collect()
    assert stored_rows == [(1, "Uma", None, "F", "free", 10, 20)]


def test_upsert_keeps_latest_complete_song_regardless_of_batch_order(spark, warehouse):
    for batch in (
        Delivery(songs(spark, song(year=2020))),
        Delivery(songs(spark, song(year=1990), song(year=2030, title=None)), TUESDAY),
        Delivery(songs(spark, song(year=2000)), MONDAY),
        Delivery(songs(spark, song(year=1990), song(year=2030, title=None)), TUESDAY),
    ):
        dimensions.upsert_songs(warehouse, batch)
    table = warehouse.keyed(dimensions.CURRENT_SONGS)
    assert table.read()["year", "last_batch"].collect() == [(1990, TUESDAY)]
    assert [row.missing_columns for row in table.read_quarantine().collect()] == [
        ["title"]
    ]


def test_late_events_split_and_merge_level_history_periods(spark, warehouse):
    def merge_and_read(load_id, *observations):
        events_df = events(
            spark,
            *(
                make_event(ts=second * 1000, level=level)
                for second, level in observations
            ),
        )
        level_history.merge_level_history(warehouse, events_df, load_id)
        periods_df = (
            warehouse.keyed(level_history.LEVEL_HISTORY).read().orderBy("period_no")
        )
        return [
            (p.level, p.valid_from.second, p.is_current) for p in periods_df.collect()
        ]

    assert merge_and_read("first", (1, "paid"), (5, "paid"), (9, "paid")) == [
        ("paid", 1, True)
    ]
    assert merge_and_read("late", (3, "free")) == [
        ("paid", 1, False),
        ("free", 3, False),
        ("paid", 5, True),
    ]
    assert merge_and_read("later", (3, "paid")) == [("paid", 1, True)]


def test_backfill_recovers_pending_plays_exactly_once(spark, warehouse):
    events_df = events(
        spark, make_event(), make_event(song="Late"), make_event(song="Never")
    )
    late_songs_df = make_df(
        spark, INCOMING_SONGS, [{"batch_date": MONDAY, **song(title="Late")}]
    )
    for run in ("first", "first", "second"):
        backfill.store_pending_plays(
            warehouse, events_df, songs(spark, song()), f"{run}-parked"
        )
        backfill.backfill_pending_plays(warehouse, late_songs_df, f"{run}-recovered")
        recovered_df = warehouse.table(backfill.RECOVERED_SONGPLAYS).read()
        assert [row.recovered_on for row in recovered_df.collect()] == [MONDAY]
        pending_df = warehouse.snapshot(backfill.PENDING_PLAYS).read()
        assert [row.song for row in pending_df.collect()] == ["Never"]


def test_out_of_order_batch_is_applied_exactly_once(spark, tmp_path):
    late_events = [
        {"batch_date": TUESDAY, **make_event()},
        {"batch_date": MONDAY, **make_event(userid=2)},
    ]
    late_songs = [
        {"batch_date": day, **song(title=str(day))} for day in (TUESDAY, MONDAY)
    ]
    jobs = (
        queries.append_songplays,
        queries.user_level_history,
        queries.backfill_late_songs,
    )
    for run, num_batches in enumerate((1, 2, 2)):
        (tmp_path / str(run)).mkdir()
        data_dir = write_data_folder(
            tmp_path / str(run),
            staging_events=[
                make_event(userid=n, song=row["title"])
                for n, row in enumerate(late_songs)
            ],
            staging_songs=[song()],
            incoming_events=late_events[:num_batches],
            incoming_songs=late_songs[:num_batches],
        )
        results = [job(spark, data_dir, str(tmp_path / job.__name__)) for job in jobs]
    user_ids = [
        sorted(row.user_id for row in result_df.collect()) for result_df in results
    ]
    assert user_ids == [[1, 2], [0, 1, 2], [0, 1]]


def test_reports_include_merged_streamed_and_backfilled_plays(
    spark, warehouse, tmp_path
):
    staged_events = [make_event(), make_event(ts=1000, artist="Bo")]
    for spec in STAR_TABLES:
        StarLoad(warehouse, events(spark, *staged_events), songs(spark, song())).fill(
            spec
        )
    late_song = song(song_id="S2", artist_id="A2", artist_name="Bo")
    data_dir = write_data_folder(
        tmp_path,
        staging_events=[*staged_events, make_event(ts=2000, userid=2)],
        staging_songs=[song()],
        incoming_events=[{"batch_date": MONDAY, **make_event(ts=3000, userid=3)}],
        incoming_songs=[{"batch_date": MONDAY, **late_song}],
    )
    for job in (queries.merge_songplays, stream_songplays, queries.backfill_late_songs):
        job(spark, data_dir, warehouse.location)
    assert top_artists(spark, warehouse.location).collect() == [("Ann", 3), ("Bo", 1)]
    assert {
        row.violations
        for row in count_key_violations(warehouse.read_tables()).collect()
    } == {0}


def test_single_user_batch_writes_only_that_users_rows(spark, warehouse):
    for load_id, user_ids in (("all", range(50)), ("one", [7])):
        events_df = events(
            spark, *(make_event(userid=user_id, level=load_id) for user_id in user_ids)
        )
        dimensions.upsert_users(warehouse, events_df, load_id)
        level_history.merge_level_history(warehouse, events_df, load_id)
    for table in map(
        warehouse.keyed, (dimensions.CURRENT_USERS, level_history.LEVEL_HISTORY)
    ):
        assert table.read_load("one")["user_id", "level"].collect() == [(7, "one")]
        assert sorted(row.level for row in table.read().collect()) == ["all"] * 49 + [
            "one"
        ]
