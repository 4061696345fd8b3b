"""Tests for warehouse maintenance: nightly updates, song syncs, compaction and erasure."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.incremental.queries import maintain_star_layout
from playmart.plain_sql import load_sql
from playmart.plans.erasure import find_dormant_users, erase
from playmart.plans.nightly import DAILY_REPORTS, apply_daily_batch, stage
from playmart.runtime import folders
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from playmart.sources.loading import load_events
from playmart.star.filling import add_plays, add_songs
from playmart.star.maintenance import compact_star, distribute_star, is_distributed
from playmart.star.reading import StarReader
from playmart.star.rows import track_ids
from playmart.star.transform import transform_staged
from playmart.storage.warehouse import Warehouse
from playmart.streaming.song_files import sync_songs, read_synced_files
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import get_final_plan
from tests.support.rows import (
    JSON_PATHS,
    to_epoch_ms,
    make_event,
    events,
    log_line,
    song,
    songs,
    table,
)

MONDAY = dt.date(2025, 1, 6)
TUESDAY = dt.date(2025, 1, 7)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def fail_first_commit(monkeypatch, path_fragment: str) -> None:
    """Fail the first commit to a folder whose path contains `path_fragment`."""
    original_publish = folders.publish

    def failing_publish(spark, draft, folder):
        if path_fragment in folder:
            monkeypatch.setattr(folders, "publish", original_publish)
            raise SimulatedCrash
        original_publish(spark, draft, folder)

    monkeypatch.setattr(folders, "publish", failing_publish)


def make_play(user_id: int | None, second: int, **overrides: object) -> dict:
    return make_event(
        userid=user_id, ts=to_epoch_ms(f"2024-12-01 12:00:{second:02d}"), **overrides
    )


def read_sorted_column(warehouse: Warehouse, spec, column: str) -> list:
    return sorted(
        (row[column] for row in warehouse.table(spec).read().collect()), key=str
    )


@pytest.mark.parametrize("stop", ["/songplays/", "/time/"])
def test_failed_daily_batch_can_be_retried_after_later_batch(
    spark, warehouse, monkeypatch, stop
):
    initial_events = events(spark, make_play(1, 1), make_play(2, 2, song="Two"))
    stage(warehouse, initial_events, songs(spark, song()), "initial")
    transform_staged(warehouse)
    initial_facts = warehouse.table(SONGPLAYS).read().collect()

    late_songs = songs(spark, song(song_id="S2", title="Two"), song(song_id="S1b"))
    monday_batch = (MONDAY, events(spark, make_play(1, 1), make_play(3, 3)), late_songs)
    fail_first_commit(monkeypatch, stop)
    with pytest.raises(SimulatedCrash):
        apply_daily_batch(warehouse, *monday_batch)
    apply_daily_batch(
        warehouse,
        TUESDAY,
        events(spark, make_play(3, 3), make_play(None, 4)),
        late_songs,
    )
    apply_daily_batch(warehouse, *monday_batch)
    apply_daily_batch(warehouse, *monday_batch)

    facts = warehouse.table(SONGPLAYS).read().collect()
    assert (
        set(initial_facts) < set(facts)
        and len({fact.songplay_id for fact in facts}) == 5
    )
    matches = sorted((fact.user_id, fact.song_id) for fact in facts)
    assert matches == [(1, "S1"), (1, "S1b"), (2, "S2"), (3, "S1"), (3, "S1b")]
    assert [
        time.second for time in read_sorted_column(warehouse, TIME, "start_time")
    ] == [1, 2, 3]
    assert warehouse.table(STAGING_EVENTS).read().count() == 6
    assert warehouse.table(SONGPLAYS).read_quarantine().count() == 2
    assert len(warehouse.table(DAILY_REPORTS).loads()) == 2


def test_song_files_are_ingested_exactly_once_after_crash(
    warehouse, tmp_path, monkeypatch
):
    def write_song_file(path: str, body: str) -> Path:
        file = tmp_path / "song data" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(body.encode())
        return file

    document = json.dumps(song(title="Één"), indent=1, ensure_ascii=False).replace(
        "\n", "\r\n"
    )
    write_song_file("A/B/100% [live].json", document)
    # The malformed document is synthetic test data.
    write_song_file("broken.json", "{")
    write_song_file("blank.json", " \n")
    write_song_file("empty.json", "")
    root = str(tmp_path / "song data")
    fail_first_commit(monkeypatch, "/song_file_loads/")
    with pytest.raises(StreamingQueryException):
        sync_songs(warehouse, root)
    assert sync_songs(warehouse, root) == 1
    os.utime(write_song_file("A/B/C/D/restored.json", document), (1, 1))
    assert [sync_songs(warehouse, root), sync_songs(warehouse, root)] == [2, 3]

    synced_df = read_synced_files(warehouse).select(
        "file_path", "run_no", "size_bytes", "outcome", "title"
    )
    size = len(document.encode())
    assert sorted(map(tuple, synced_df.collect())) == [
        ("A/B/100% [live].json", 1, size, "loaded", "Één"),
        ("A/B/C/D/restored.json", 2, size, "loaded", "Één"),
        ("broken.json", 1, 1, "rejected", None),
    ]
    rejected = warehouse.table(STAGING_SONGS).read_quarantine().collect()
    assert [row.file_path for row in rejected] == ["broken.json"]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_compaction_preserves_facts_in_fewer_sorted_files(request, spark, tables):
    folder = request.getfixturevalue(tables)
    expected = run_sql(
        f"""SELECT * EXCLUDE (first_batch),
            (SELECT count(*) FROM ({load_sql("artist_rows")}) WHERE artist_id = f.artist_id)
            FROM ({load_sql("merged_songplays")}) AS f""",
        folder,
    )
    facts = defaultdict(set)
    files = defaultdict(lambda: defaultdict(list))
    for row in maintain_star_layout(spark, folder).orderBy("songplay_id").collect():
        facts[row.stage].add(row[1:-2])
        files[row.stage][row.data_file].append(row.row_in_file)

    assert facts["loaded"] == facts["compacted"]
    assert_same_rows((fact[1:] for fact in facts["loaded"]), expected)
    for row_indexes in (*files["loaded"].values(), *files["compacted"].values()):
        assert row_indexes == list(range(len(row_indexes)))
    assert not expected or len(files["compacted"]) < len(files["loaded"])


def test_compacted_star_preserves_load_history_and_accepts_new_loads(
    spark, warehouse, monkeypatch
):
    warehouse.create_tables()
    tracks = track_ids(songs(spark, song()))
    add_plays(
        warehouse, events(spark, make_play(1, 1), make_play(None, 1)), tracks, "first"
    )
    add_plays(warehouse, events(spark, make_play(2, 2)), tracks, "second")
    before = set(warehouse.table(SONGPLAYS).read_with_load_name().collect())

    fail_first_commit(monkeypatch, "/songplays.2")
    with pytest.raises(SimulatedCrash):
        compact_star(warehouse)
    assert set(warehouse.table(SONGPLAYS).read_with_load_name().collect()) == before
    assert compact_star(warehouse) == []

    facts = warehouse.table(SONGPLAYS)
    assert set(facts.read_with_load_name().collect()) == before
    assert [fact.user_id for fact in facts.read_load("second").collect()] == [2]
    assert facts.read_quarantine().count() == 1
    assert len(warehouse.table(USERS).read().inputFiles()) == 1
    add_plays(warehouse, events(spark, make_play(9, 9)), tracks, "first")
    add_plays(
        warehouse, events(spark, make_play(2, 2), make_play(3, 3)), tracks, "third"
    )
    actual = warehouse.sql("SELECT songplay_id, user_id FROM songplays").collect()
    assert sorted(map(tuple, actual)) == [(0, 1), (1, 2), (2, 3)]


def test_distributed_star_uses_bucketed_join_and_salts_hot_keys(
    shuffling_spark, tmp_path
):
    spark = shuffling_spark
    warehouse = Warehouse(shuffling_spark, str(tmp_path))
    catalogue = songs(
        spark, *(song(artist_id=f"A{n}", title=f"T{n}") for n in range(40))
    )
    plays = [make_play(n, 0, song=f"T{n if n < 40 else 0}") for n in range(100)]
    add_songs(warehouse, catalogue, "first")
    add_plays(warehouse, events(spark, *plays[::2]), track_ids(catalogue), "first")
    distribute_star(warehouse, 8)
    add_plays(warehouse, events(spark, *plays[1::2]), track_ids(catalogue), "second")

    joined_df = StarReader(spark, str(tmp_path)).plays_with_artists()
    plan = get_final_plan(joined_df)
    assert sorted(row.user_id for row in joined_df.collect()) == list(range(100))
    salted_plan, _, bucketed_plan = plan.rpartition("SortMergeJoin")
    assert (
        bucketed_plan.count("Bucketed: true") == 2 and "Exchange" not in bucketed_plan
    )
    assert "_salt" in salted_plan and "Bucketed: true" not in salted_plan


def test_user_is_dormant_without_timestamped_event_since_cutoff(spark):
    ts_by_user = {
        1: to_epoch_ms("2025-01-06"),
        2: to_epoch_ms("2025-01-06") - 1,
        3: None,
        None: 0,
    }
    events_df = events(
        spark,
        *(
            make_event(userid=user_id, ts=ts, page="Home")
            for user_id, ts in ts_by_user.items()
        ),
    )
    assert sorted(
        row.user_id for row in find_dormant_users(events_df, MONDAY).collect()
    ) == [2, 3]


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    """Warehouse where users 1 and 77 each have facts, a quarantined fact and a rejected log line."""
    plays = [
        make_play(77, 1),
        make_play(77, 2),
        make_play(1, 2),
        make_play(None, 3, page="Home"),
    ]
    plays += [make_play(user_id, 4, level=None) for user_id in (1, 77)]
    # The truncated lines are synthetic test data.
    bodies = [
        *map(log_line, plays),
        *(log_line(make_play(user_id, 5))[:-1] for user_id in (1, 77)),
    ]
    lines = [("log.json", line_no, body) for line_no, body in enumerate(bodies)]
    log_df = table(spark, lines, file_path="string", line_no="bigint", body="string")
    load_events(warehouse, log_df, JSON_PATHS, "logs")
    stage(warehouse, events(spark, make_play(1, 2)), songs(spark, song()), "more")
    transform_staged(warehouse)
    return warehouse


def test_interrupted_erasure_completes_on_retry_and_purges_user_from_disk(
    spark, loaded, tmp_path, monkeypatch
):
    expected_facts = loaded.table(SONGPLAYS).read().filter("user_id = 1").collect()
    users = table(spark, [(77,), (77,), (None,), (5,)], user_id="int")
    fail_first_commit(monkeypatch, "/time.2")
    with pytest.raises(SimulatedCrash):
        erase(loaded, users)
    assert erase(loaded, users).isEmpty()

    assert loaded.table(SONGPLAYS).read().collect() == expected_facts
    assert [time.second for time in read_sorted_column(loaded, TIME, "start_time")] == [
        2
    ]
    assert read_sorted_column(loaded, STAGING_EVENTS, "userid") == [1, 1, 1, None]
    assert loaded.table(STAGING_EVENTS).read_load("more").count() == 1
    for spec in (STAGING_EVENTS, SONGPLAYS):
        assert loaded.table(spec).read_quarantine().count() == 1
        assert loaded.table(spec).folder.endswith(".2")
    assert loaded.table(ARTISTS).folder.endswith("/artists")
    for file in tmp_path.rglob("*.parquet"):
        for row in pq.ParquetFile(file).read().to_pylist():
            assert 77 not in (row.get("userid"), row.get("user_id"))
            assert '"userId": 77' not in (row.get("body") or "")


def test_erasure_preserves_bucketing_and_reset_drops_it(spark, loaded, tmp_path):
    distribute_star(loaded, 4)
    load_names = [load.name for load in loaded.table(SONGPLAYS).loads()]
    erase(loaded, table(spark, [(77,)], user_id="int"))

    assert is_distributed(loaded)
    assert [load.name for load in loaded.table(SONGPLAYS).loads()] == load_names
    assert [
        fact.user_id
        for fact in loaded.table(SONGPLAYS).read_load(load_names[0]).collect()
    ] == [1]
    assert StarReader(spark, loaded.location).plays_with_artists().count() == 1
    assert loaded.reset() == [] and not is_distributed(loaded)
    assert not list(tmp_path.glob("warehouse/songplays*/**/*.parquet"))


def test_erasure_reports_paths_it_is_not_allowed_to_delete(spark, loaded, tmp_path):
    loaded.publish("profiles", table(spark, [(77,)], user_id="bigint"))
    loaded.publish("other_profiles", table(spark, [(1,)], user_id="bigint"))
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )
    paths = [
        row.path
        for row in erase(warehouse_copy, table(spark, [(77,)], user_id="int")).collect()
    ]

    tables = {
        path.removeprefix(warehouse_copy.location).split("/")[1] for path in paths
    }
    assert tables == {"staging_events", "songplays", "users", "time", "profiles"}
    assert all(os.path.exists(path.removeprefix("file:")) for path in paths)
    assert {
        row.user_id for row in warehouse_copy.sql("SELECT user_id FROM users").collect()
    } == {1}
