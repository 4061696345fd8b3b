"""Test that streams match batch results regardless of batching, ordering, replays or failures."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.times import MINUTE_MS
from playmart.plain_sql import load_sql
from playmart.runtime.scratch import shared_folder
from playmart.schemas import STAGING_EVENTS
from playmart.sources.dataset import LOG_LINES
from playmart.storage.tables import Table
from playmart.streaming import activity, loads, queries, visits
from playmart.streaming.jobs import read_log_file_stream, read_parquet_stream
from tests.support.background import started_ahead
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.rows import (
    JSON_PATHS,
    make_arrow_table,
    make_event,
    log_line,
    write_data_folder,
)

STATEMENTS = {
    "stream_load_events": "loaded_log_lines",
    "stream_songplays": "songplay_facts",
    "stream_upsert_users": "latest_users",
    "stream_hourly_activity": "hourly_activity",
    "stream_trending_artists": "trending_artists",
    "stream_listening_visits": "listening_visits",
    "stream_errors_after_plays": "errors_after_plays",
}


def write_source_file(folder, spec, name, rows):
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), folder / f"{name}.parquet")


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    """Run each job on three input batches, injecting a crash after every commit in the second."""
    tables = generate_edge_case_tables(seed=2)
    failing_locations = set()
    original_commit = Table.commit

    def commit_and_crash(table, *args):
        original_commit(table, *args)
        if any(location in table.folder for location in tuple(failing_locations)):
            raise OSError("lost the connection")

    def run_and_verify(query: str) -> None:
        folder = folders[query]
        location = f"{folders[query]}/warehouse"
        source_spec = LOG_LINES if query == "stream_load_events" else STAGING_EVENTS
        crash_count = 0
        for part in range(3):
            source_dir = folder / f"{source_spec.name}.parquet"
            write_source_file(
                source_dir, source_spec, part, tables[source_spec.name][part::3]
            )
            # Backdate each file to 60 days before the previous one, as if restored from a backup.
            os.utime(
                source_dir / f"{part}.parquet", (time.time() - part * 60 * 86_400,) * 2
            )
            write_data_folder(folder, staging_songs=tables["staging_songs"])
            (failing_locations.add if part == 1 else failing_locations.discard)(
                location
            )
            result_df = None
            while result_df is None:
                try:
                    result_df = getattr(queries, query)(spark, str(folder), location)
                except StreamingQueryException as exc:
                    crash_count += 1
                    assert "lost the connection" in str(exc) and crash_count <= 3
        assert crash_count
        assert_matches_sql(result_df, load_sql(STATEMENTS[query]), str(folder))

    folders = {query: tmp_path_factory.mktemp(query) for query in STATEMENTS}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "commit", commit_and_crash)
        with started_ahead(request, run_and_verify) as futures:
            yield futures


@pytest.mark.parametrize("query", STATEMENTS)
def test_stream_matches_batch_after_restarts_and_late_data(
    request, interrupted_runs, query
):
    interrupted_runs[request.node.nodeid].result()


def test_raw_log_files_are_loaded_once_with_line_numbers(spark, warehouse, tmp_path):
    month_dir = tmp_path / "logs/2024/12"
    month_dir.mkdir(parents=True)
    job = loads.build_event_load_job(
        read_log_file_stream(spark, str(tmp_path / "logs")), JSON_PATHS
    )
    for userid in (1, 2):
        # The first line is intentionally malformed.
        (month_dir / f"{userid}.json").write_text(
            f"cut off {{\n\n{log_line(make_event(userid=userid))}\n"
        )
        job.catch_up(warehouse)

    table = warehouse.table(loads.TRACED_STAGING_EVENTS)
    assert_same_rows(table.read()["userid", "line_no"].collect(), [(1, 3), (2, 3)])
    assert [row.line_no for row in table.read_quarantine().collect()] == [1, 1]
    assert warehouse.table(STAGING_EVENTS).read().count() == 2


def test_late_event_merges_two_stored_visits(spark, warehouse, tmp_path):
    def ingest_and_get_visit_sizes(name, *minutes):
        rows = [make_event(ts=int(minute * MINUTE_MS)) for minute in minutes]
        write_source_file(tmp_path / "events", STAGING_EVENTS, name, rows)
        stream = read_parquet_stream(spark, str(tmp_path / "events"), STAGING_EVENTS)
        visits.listening_visits(stream).catch_up(warehouse)
        return [
            visit.events
            for visit in visits.read_current_visits(warehouse).sort("started").collect()
        ]

    assert ingest_and_get_visit_sizes("first", 1430, 1490, 1520.5) == [1, 1, 1]
    assert ingest_and_get_visit_sizes("late", 1460, 1490) == [3, 1]


def test_backlog_is_split_into_batches_and_checkpoint_loss_skips_no_data(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "events"
    hourly_table = warehouse.snapshot(activity.HOURLY_ACTIVITY)
    write_source_file(source_dir, STAGING_EVENTS, "first", [make_event()])
    job = activity.hourly_activity(
        read_parquet_stream(spark, str(source_dir), STAGING_EVENTS, 1)
    )
    job.catch_up(warehouse)

    write_source_file(
        source_dir, STAGING_EVENTS, "second", [make_event(), make_event(status=500)]
    )
    replace(job, name="without_saved_progress").catch_up(warehouse)
    assert len(hourly_table.loads()) == 3
    assert hourly_table.read().drop("hour_start").collect() == [(2, 2, 1, 1)]


def test_micro_batches_clean_up_scratch_files(spark, warehouse, tmp_path):
    def list_scratch_files():
        return set(Path(urlparse(shared_folder(spark)).path).rglob("part-*"))

    files_before = list_scratch_files()
    source_dir = tmp_path / "events"
    for minute in range(3):
        write_source_file(
            source_dir, STAGING_EVENTS, minute, [make_event(ts=minute * MINUTE_MS)]
        )
    stream = read_parquet_stream(
        spark, str(source_dir), STAGING_EVENTS, files_per_batch=1
    )
    visits.listening_visits(stream).catch_up(warehouse)
    assert [
        visit.events for visit in visits.read_current_visits(warehouse).collect()
    ] == [3]
    assert list_scratch_files() <= files_before
