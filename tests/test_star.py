"""Test the star schema's rows, IDs and physical layout against known results."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from playmart.errors import MissingValuesError
from playmart.operators.numbering import with_sequential_ids
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES
from playmart.star import questions, rows
from playmart.star.filling import StarLoad
from playmart.star.layout import StarLayout
from playmart.star.reading import StarReader
from playmart.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.plans import get_final_plan
from tests.support.rows import to_epoch_ms, make_event, events, song, songs


def build_star(events_df, songs_df):
    songplays_df = with_sequential_ids(
        rows.songplay_facts(events_df, songs_df), SONGPLAYS.identity
    )
    return rows.build_star_from_facts(songplays_df, events_df, songs_df)


@pytest.fixture(scope="module")
def star(spark):
    songs_df = songs(
        spark,
        song(),
        song(),
        song(song_id="S2", artist_name="Ann / Bo", title="Two", duration=152.92036),
        song(song_id="S3", artist_id="A2", artist_name="Cy", duration=200.0),
        song(song_id=None, artist_id=None, artist_name="Nobody", title="Orphan"),
    )
    sunday = to_epoch_ms("2018-11-11 02:33:56")
    new_years_eve = to_epoch_ms("2018-12-31 00:00:00")
    events_df = events(
        spark,
        make_event(ts=sunday + 100),
        make_event(ts=sunday + 900),
        make_event(
            ts=new_years_eve,
            level="paid",
            artist="Ann / Bo",
            song="Two",
            length=152.92036,
        ),
        make_event(ts=sunday + 500, userid=2, artist="Cy", length=200.0),
        make_event(userid=2, artist="Cy", length=200.00001),
        make_event(userid=3, artist="ann"),
        make_event(userid=4, page="Home"),
        make_event(userid=None, page="Login", artist=None, song=None, length=None),
    )
    return build_star(events_df, songs_df)


def test_facts_require_exact_match_and_are_deduplicated_per_second(star):
    sunday = dt.datetime(2018, 11, 11, 2, 33, 56)
    assert_same_rows(
        star["songplays"][
            "start_time", "user_id", "level", "song_id", "artist_id"
        ].collect(),
        [
            (sunday, 1, "free", "S1", "A1"),
            (sunday, 2, "free", "S3", "A2"),
            (dt.datetime(2018, 12, 31), 1, "paid", "S2", "A1"),
        ],
    )


def test_time_dimension_uses_zero_for_sunday_and_calendar_year(star):
    time_parts = star["time"].drop("start_time").collect()
    assert_same_rows(time_parts, [(2, 11, 45, 11, 2018, 0), (0, 31, 1, 12, 2018, 1)])


def test_analytics_queries_count_every_dimension_row(star):
    assert dict(questions.users_by_level(star["users"]).collect()) == {
        "free": 3,
        "paid": 1,
    }
    artists = questions.top_artists(star["songplays"], star["artists"]).collect()
    assert artists == [("Ann", 2), ("Ann / Bo", 2), ("Cy", 1)]
    assert questions.top_songs(star["songplays"], star["songs"], k=1).collect() == [
        ("One", 2)
    ]


def test_incomplete_rows_are_quarantined_with_missing_column_names(spark, warehouse):
    events_df = events(spark, make_event(), make_event(userid=None, level=None))
    load = StarLoad(
        warehouse, events_df, songs(spark, song(), song(song_id="S2", title=None))
    )
    for spec, missing in ((SONGPLAYS, ["user_id", "level"]), (SONGS, ["title"])):
        table = load.fill(spec)
        assert table.read().count() == 1
        assert [row.missing_columns for row in table.read_quarantine().collect()] == [
            missing
        ]


@pytest.mark.parametrize("spec", [SONGPLAYS, SONGS], ids=lambda spec: spec.name)
def test_strict_insert_fails_atomically(spark, warehouse, spec):
    events_df = events(spark, make_event(), make_event(userid=None))
    songs_df = songs(spark, song(), song(year=None))
    with pytest.raises(MissingValuesError) as exc_info:
        StarLoad(warehouse, events_df, songs_df, strict=True).fill(spec)
    assert (exc_info.value.table, exc_info.value.rows) == (spec.name, 1)
    assert warehouse.table(spec).read().isEmpty()


@pytest.fixture(scope="module")
def layout(shuffling_spark, tmp_path_factory):
    """Return a star layout where artist A0 has half the plays, reopened from its files alone."""
    spark = shuffling_spark
    location = str(tmp_path_factory.mktemp("layout"))
    song_rows = [
        song(song_id=f"S{n}", artist_id=f"A{n}", title=f"T{n}") for n in range(60)
    ]
    event_rows = [
        make_event(song=f"T{n % 2 and n % 59}", ts=-n % 977 * 1000, userid=n % 9)
        for n in range(600)
    ]
    warehouse = Warehouse(spark, location)
    star = build_star(events(spark, *event_rows), songs(spark, *song_rows))
    written_layout = StarLayout.write(warehouse, star)
    for spec in STAR_TABLES:
        spark.sql(f"DROP TABLE {written_layout.catalog_name(spec)}")
    return StarLayout.open(warehouse)


def list_parquet_files(layout, spec):
    return sorted(Path(urlparse(layout.folder).path, spec.name).rglob("*.parquet"))


def test_layout_files_are_sorted_by_key(layout):
    for spec in STAR_TABLES:
        assert list_parquet_files(layout, spec)
        for path in list_parquet_files(layout, spec):
            keys = (
                pq.ParquetFile(path)
                .read()[spec.sort_key or spec.primary_key]
                .to_pylist()
            )
            assert keys == sorted(keys)


def test_artist_has_same_bucket_in_fact_and_dimension_tables(layout):
    artist_buckets = {
        (artist_id, re.search(r"_(\d+)\.c000", path.name)[1])
        for path in list_parquet_files(layout, SONGPLAYS)
        + list_parquet_files(layout, ARTISTS)
        for artist_id in pq.ParquetFile(path).read()["artist_id"].to_pylist()
    }
    assert len(artist_buckets) == 60


def test_facts_and_artists_join_without_shuffle(layout):
    facts_df = layout.read(SONGPLAYS)
    artists_df = layout.read(ARTISTS)
    colocated_df, _ = layout.facts()
    assert "Exchange" not in get_final_plan(colocated_df.join(artists_df, "artist_id"))
    joined_df = facts_df.join(
        artists_df, facts_df.artist_id == artists_df.artist_id
    ).drop(artists_df.artist_id)
    assert_same_rows(layout.plays_with_artists().collect(), joined_df.collect())


def test_skewed_artist_is_isolated_from_single_task_buckets(layout):
    skewed_df = layout.spark.table(layout.catalog_name(SONGPLAYS)).filter("hit_artist")
    assert {row.artist_id for row in skewed_df.collect()} == {"A0"}
    assert sum(row.plays for row in layout.join_sizes().collect()) == 600


def test_layout_becomes_stale_after_next_load(spark, warehouse):
    for spec in STAR_TABLES:
        StarLoad(warehouse, events(spark, make_event()), songs(spark, song())).fill(
            spec
        )
    layout = StarLayout.write(warehouse)
    joined_df = StarReader(spark, warehouse.location).plays_with_artists()
    assert joined_df.count() == 1
    assert all(urlparse(layout.folder).path in path for path in joined_df.inputFiles())

    StarLoad(
        warehouse, events(spark, make_event(ts=0)), songs(spark, song()), "next"
    ).fill(SONGPLAYS)
    refreshed_df = StarReader(spark, warehouse.location).plays_with_artists()
    assert refreshed_df.columns == joined_df.columns and refreshed_df.count() == 2
