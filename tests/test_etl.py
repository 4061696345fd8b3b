"""End-to-end ETL tests that load JSON files from disk via the library API and the CLI."""

from __future__ import annotations

import json

import pytest

from playmart import cli
from playmart.errors import MissingValuesError
from playmart.plans.etl import EtlRun
from playmart.schemas import SONGPLAYS, WAREHOUSE_TABLES
from playmart.sources.feeds import read_feeds
from playmart.star.questions import row_counts
from playmart.storage.tables import Table
from tests.support.compare import assert_same_rows
from tests.support.rows import JSON_PATHS, make_event, events, log_line, song, table

FULL_COUNTS = {
    "staging_events": 3,
    "staging_songs": 2,
    "songplays": 2,
    "users": 2,
    "songs": 1,
    "artists": 1,
    "time": 1,
}


@pytest.fixture
def inputs(tmp_path):
    """Write the logs, JSONPaths file and songs, and return their paths. One song has no year."""
    event_rows = [
        make_event(),
        make_event(userid="2"),
        make_event(userid="", page="Home"),
    ]
    files = {
        "logs/2024/12/events.json": "\n".join(map(log_line, event_rows)),
        "paths.json": json.dumps({"jsonpaths": JSON_PATHS}, indent=2),
        "songs/A/B/C/one.json": json.dumps(song()),
        "songs/A/two.json": json.dumps(song(song_id="S2", title="Two", year=None)),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    return [str(tmp_path / name) for name in ("logs", "paths.json", "songs")]


def counts(warehouse):
    return dict(row_counts(warehouse.read_tables()).collect())


def test_failed_run_resumes_without_data_loss_or_duplicates(
    spark, warehouse, inputs, monkeypatch
):
    run = EtlRun(warehouse, read_feeds(spark, *inputs), "monday")
    original_write = Table._write

    def fail_after_users_write(target, df, directory):
        original_write(target, df, directory)
        if target.spec.name == "users":
            raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the connection"
    ):
        patch.setattr(Table, "_write", fail_after_users_write)
        run.start()
    assert counts(warehouse) == {**FULL_COUNTS, "users": 0}
    facts = warehouse.table(SONGPLAYS).read().collect()

    assert run.start() == ["users"]
    assert run.start() == []
    assert counts(warehouse) == FULL_COUNTS
    assert_same_rows(warehouse.table(SONGPLAYS).read().collect(), facts)


def test_strict_run_commits_only_tables_before_the_failure(spark, warehouse, inputs):
    with pytest.raises(MissingValuesError, match="songs"):
        EtlRun(warehouse, read_feeds(spark, *inputs), "monday", strict=True).start()
    committed = [
        spec.name for spec in WAREHOUSE_TABLES if warehouse.table(spec).loads()
    ]
    assert committed == ["staging_events", "staging_songs", "songplays", "users"]


@pytest.fixture
def command(spark, monkeypatch, tmp_path_factory):
    """Run a CLI command in the test SparkSession and return its rows or non-zero exit code."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run(*args):
        output = str(tmp_path_factory.mktemp("command") / "result")
        return (
            cli.main([*args, "--output", output])
            or spark.read.parquet(output).collect()
        )

    return run


def test_cli_resets_loads_and_queries_warehouse(command, inputs, tmp_path):
    warehouse_args = ("--warehouse", str(tmp_path / "warehouse"))
    logs_dir, paths_file, songs_dir = inputs
    feed_args = ("--logs", logs_dir, "--json-paths", paths_file, "--songs", songs_dir)
    etl_args = ("etl", *warehouse_args, *feed_args, "--run-name", "monday")

    assert dict(command("reset", *warehouse_args)) == dict.fromkeys(FULL_COUNTS, 0)
    assert command(*etl_args, "--strict") == 1
    assert dict(command(*etl_args)) == FULL_COUNTS
    assert ("top_songs", 1, "One", 2) in command("report", *warehouse_args)
    query = "SELECT weekday, count(*) n FROM songplays JOIN time USING (start_time) GROUP BY 1"
    assert command("sql", *warehouse_args, query) == [(0, 2)]
    assert command("quarantine", *warehouse_args) == [
        ("songs", "missing_value", "year", 1)
    ]
    assert sorted(count for _, count in command("layout", *warehouse_args)) == [
        1,
        1,
        1,
        2,
        2,
    ]
    assert dict(command("reset", *warehouse_args)) == dict.fromkeys(FULL_COUNTS, 0)


def test_follow_loads_each_log_file_once(command, inputs, tmp_path):
    logs_dir, paths_file, _ = inputs
    args = (
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--logs",
        logs_dir,
        "--json-paths",
        paths_file,
    )
    for _ in range(2):
        assert dict(command("follow", *args))["staging_events"] == 3


def test_named_queries_read_stored_warehouse_tables(spark, command, warehouse, inputs):
    for name in ("monday", "again"):
        EtlRun(warehouse, read_feeds(spark, *inputs), name).start()

    def run_query(query):
        return command("query", query, "--data", warehouse.location)

    assert dict(run_query("table_row_counts")) == {
        name: 2 * n for name, n in FULL_COUNTS.items()
    }
    assert run_query("top_songs") == [("One", 8)]
    assert [row.events for row in run_query("stream_hourly_activity")] == [3]


def test_cli_lists_and_runs_named_queries(command, data_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "top_artists" in capsys.readouterr().out
    assert len(command("query", "top_artists", "--data", data_dir)) == 8
    command("query", "build_artists", "--data", data_dir, "--warehouse", str(tmp_path))
    assert (tmp_path / "artists").is_dir()


def test_streamed_events_are_transformed_once_and_reloaded_after_reset(
    command, inputs, tmp_path
):
    logs_dir, paths_file, songs_dir = inputs
    warehouse_args = ("--warehouse", str(tmp_path / "warehouse"))
    follow_args = (
        "follow",
        *warehouse_args,
        "--logs",
        logs_dir,
        "--json-paths",
        paths_file,
    )
    (tmp_path / "none").mkdir()
    feed_args = (
        "--logs",
        str(tmp_path / "none"),
        "--json-paths",
        paths_file,
        "--songs",
        songs_dir,
    )

    command(*follow_args)
    assert (
        dict(command("etl", *warehouse_args, *feed_args, "--run-name", "songs"))
        == FULL_COUNTS
    )
    assert dict(command("transform", *warehouse_args)) == FULL_COUNTS
    command("reset", *warehouse_args)
    assert dict(command(*follow_args))["staging_events"] == 3


def test_cli_syncs_updates_compacts_and_erases(spark, command, inputs, tmp_path):
    warehouse_args = ("--warehouse", str(tmp_path / "warehouse"))
    batch_dir = str(tmp_path / "delivery")
    requests_dir = str(tmp_path / "requests")
    events(
        spark, make_event(), make_event(userid=2), make_event(userid=None, page="Home")
    ).write.parquet(batch_dir)
    table(spark, [(2,)], user_id="bigint").write.parquet(requests_dir)

    assert (
        dict(command("sync-songs", *warehouse_args, "--songs", inputs[2]))[
            "staging_songs"
        ]
        == 2
    )
    # This day's batch has no songs, so its plays must join to the previously synced songs.
    report = command(
        "nightly", *warehouse_args, "--day", "2024-12-02", "--events", batch_dir
    )
    assert ("top_songs", 1, "One", 2) in [row[1:] for row in report]
    star_counts = {
        name: count for name, count in FULL_COUNTS.items() if "staging" not in name
    }
    assert dict(command("compact", *warehouse_args, "--buckets", "2")) == star_counts
    assert command("erase", *warehouse_args, "--users", requests_dir) == []
    assert command("sql", *warehouse_args, "SELECT user_id FROM songplays") == [(1,)]
