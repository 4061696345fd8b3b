"""Test atomic loads, scratch space and warehouse reset."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from playmart.plans.queries import reset_warehouse
from playmart.runtime import scratch
from playmart.schemas import STAGING_SONGS, WAREHOUSE_TABLES, TableSpec
from playmart.storage import tables
from playmart.storage.inserts import insert, insert_new
from playmart.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.rows import song, songs, table

NOTES = TableSpec("notes", {"id": "bigint", "text": "string"})
NUMBERED = TableSpec(
    "numbered", {"no": "bigint", "id": "bigint"}, ("no", "id"), identity="no"
)
DATED = TableSpec("dated", {"day": "date", "text": "string"}, dated_by="day")


def to_local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def make_notes_df(spark, *rows):
    return table(spark, rows, id="bigint", text="string")


def test_loads_append_by_column_name_and_are_idempotent(spark, warehouse):
    target = warehouse.table(NOTES)
    assert target.read().dtypes == list(NOTES.columns.items())
    insert(target, make_notes_df(spark, (1, "a")), "first")
    insert(target, make_notes_df(spark, (1, "a")).select("text", "id"), "second")
    insert(target, make_notes_df(spark, (2, "replayed")), "first")
    assert_same_rows(target.read_with_load_no().collect(), [(1, 1, "a"), (2, 1, "a")])


def test_load_is_rolled_back_on_failure_after_writing_rows(spark, warehouse):
    target = warehouse.table(NOTES)
    target.commit("first", make_notes_df(spark, (1, "a")))
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("string").alias("text")
    )
    with pytest.raises(Exception, match="disk full"):
        target.commit("second", make_notes_df(spark, (2, "b")), quarantine=failing_df)
    assert [path.name for path in to_local_path(target.folder).iterdir()] == [
        "load=000001-first"
    ]


def test_uncommitted_files_are_invisible_to_all_readers(spark, warehouse):
    target = warehouse.table(STAGING_SONGS)
    target.commit(
        "first", songs(spark, song()), quarantine=make_notes_df(spark, (1, "set aside"))
    )
    songs(spark, song()).write.parquet(f"{target.folder}/_draft-0")
    assert target.read().count() == 1
    assert spark.read.parquet(target.folder).count() == 1
    assert warehouse.sql("SELECT * FROM staging_songs").count() == 1


def test_commit_rejects_path_traversal_in_load_name(spark, warehouse):
    with pytest.raises(ValueError, match="load name"):
        warehouse.table(NOTES).commit("x/../../y", make_notes_df(spark))


def test_ids_are_contiguous_across_partitions_rejected_rows_and_empty_loads(
    spark, warehouse
):
    target = warehouse.table(NUMBERED)
    with_nulls_df = spark.range(100, numPartitions=7).selectExpr(
        "if(id < 30, NULL, id) AS id"
    )
    insert(target, with_nulls_df, "first")
    insert(target, spark.range(0), "empty")
    insert(target, spark.range(5, numPartitions=9), "third")
    assert sorted(row.no for row in target.read_load("first").collect()) == list(
        range(70)
    )
    assert sorted(row.no for row in target.read_load("third").collect()) == list(
        range(70, 75)
    )


def test_insert_new_prunes_unrelated_month_partitions(shuffling_spark, tmp_path):
    target = Warehouse(shuffling_spark, str(tmp_path)).table(DATED)
    old_date = dt.date(2024, 11, 30)
    recent_date = dt.date(2024, 12, 1)

    def make_df(*rows):
        return table(shuffling_spark, rows, day="date", text="string")

    insert_new(target, make_df((old_date, "a"), (recent_date, None)), "first")
    for path in tmp_path.glob("dated/*/filed_month=2024-11-01/*.parquet"):
        # Corrupt this partition so that the insert fails if it is scanned.
        path.write_bytes(b"not parquet")
    insert_new(target, make_df((recent_date, None), (recent_date, "a")), "second")
    assert target.read_load("second").collect() == [(recent_date, "a")]


def test_snapshot_returns_latest_version(spark, warehouse):
    first_df = warehouse.publish("notes", make_notes_df(spark, (1, "a")))
    assert warehouse.publish("notes", make_notes_df(spark, (2, "b"))).collect() == [
        (2, "b")
    ]
    assert first_df.collect() == [(1, "a")]


def test_only_versions_written_by_this_process_are_discarded(spark, warehouse):
    snapshot = warehouse.snapshot(NOTES)
    make_notes_df(spark, (0, "from an earlier run")).write.parquet(
        f"{snapshot.folder}/load=000001-earlier"
    )
    for name in "abc":
        snapshot.commit(name, make_notes_df(spark, (1, name)))
    snapshot.discard_own_versions(keep=2)
    assert [load.name for load in snapshot.loads()] == ["earlier", "b", "c"]


def test_scratch_paths_are_under_shared_folder(spark):
    shared_dir = to_local_path(scratch.shared_folder(spark))
    assert to_local_path(scratch.scratch_location(spark, "x")).is_relative_to(
        shared_dir
    )
    for path in scratch.materialize(spark.range(3)).inputFiles():
        assert to_local_path(path).is_relative_to(shared_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_reset_drops_data_and_preserves_other_tables(spark, warehouse):
    warehouse.reset()
    insert(warehouse.table(STAGING_SONGS), songs(spark, song()), "first")
    insert(warehouse.table(NOTES), make_notes_df(spark, (1, "kept")), "first")
    spark.sql(f"DROP TABLE {warehouse.database}.users")
    for _ in range(2):
        warehouse.reset()
        assert {row.row_count for row in warehouse.describe().collect()} == {0}
        assert not list(
            to_local_path(warehouse.location).glob("staging_songs*/**/*.parquet")
        )
        assert warehouse.table(NOTES).read().collect() == [(1, "kept")]


def test_reset_drops_loads_of_unregistered_tables(spark, warehouse):
    for _ in range(2):
        insert(warehouse.table(STAGING_SONGS), songs(spark, song()), "first")
        assert warehouse.reset() == []
    assert not list(to_local_path(warehouse.location).rglob("*.parquet"))
    assert not list(to_local_path(warehouse.location).glob("*.2"))


def test_reset_uses_new_folder_and_preserves_files_from_other_processes(
    spark, warehouse
):
    old_table = warehouse.table(STAGING_SONGS)
    songs(spark, song(title="old")).write.parquet(
        f"{old_table.folder}/load=000001-first"
    )
    assert warehouse.reset() == [old_table.folder]

    reopened = Warehouse(spark, warehouse.location)
    insert(reopened.table(STAGING_SONGS), songs(spark, song(title="new")), "first")
    assert reopened.sql("SELECT title FROM staging_songs").collect() == [("new",)]
    assert old_table.read().select("title").collect() == [("old",)]


def test_reset_tables_match_declared_schemas(spark, data_dir):
    schema_rows = reset_warehouse(spark, data_dir).collect()
    assert len(schema_rows) == 59 and sum(row.required for row in schema_rows) == 15
    assert ("songplays", 2, "start_time", "timestamp_ntz", True, 0) in schema_rows
    assert_same_rows(
        schema_rows,
        [
            (spec.name, position, name, data_type, name in spec.required, 0)
            for spec in WAREHOUSE_TABLES
            for position, (name, data_type) in enumerate(spec.columns.items(), start=1)
        ],
    )


def test_warehouse_location_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% odd"))
    warehouse.reset()
    insert(warehouse.table(STAGING_SONGS), songs(spark, song()), "first")
    assert warehouse.sql("SELECT * FROM staging_songs").count() == 1


def test_explicit_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "1m"


def test_keyed_table_compaction_preserves_load_history(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_PER_COMPACTION", 2)
    target = warehouse.keyed(TableSpec("notes", NOTES.columns, updated_by="id"))
    target.commit("a", make_notes_df(spark, (0, "a"), (1, "a"), (1, "b"), (9, "kept")))
    for i, name in enumerate("bcdef"):
        target.commit(name, make_notes_df(spark, (i % 3, name)))
    expected = [(0, "e"), (1, "f"), (2, "d"), (9, "kept")]
    assert_same_rows(target.read().collect(), expected)
    assert {
        to_local_path(path).parent.name[-1] for path in target.read().inputFiles()
    } == {"e", "f"}
    assert target.has_load("a")

    target.discard_own_versions()
    assert [load.name for load in target.loads()] == list("cdef")
    assert_same_rows(target.read().collect(), expected)


def test_files_are_sorted_by_declared_key(spark, warehouse):
    target = warehouse.table(TableSpec("notes", NOTES.columns, sort_key="id"))
    target.commit(
        "first", make_notes_df(spark, (3, "c"), (1, "a"), (2, "b")).coalesce(1)
    )
    assert [row.id for row in target.read().collect()] == [1, 2, 3]


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert scoped_files and not any(
        to_local_path(path).exists() for path in scoped_files
    )
    assert unscoped_df.count() == 3


def test_parquet_location_reuses_source_files_only_for_plain_scans(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert to_local_path(scratch.parquet_location(df)) == tmp_path / "rows"
    assert spark.read.parquet(
        scratch.parquet_location(df.filter("id > 1"))
    ).collect() == [(2,)]
