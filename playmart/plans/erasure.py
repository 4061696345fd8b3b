"""User data erasure for retention policies and deletion requests."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    regexp_extract_all,
)

from playmart.functions.times import SECOND_MS, utc_time
from playmart.operators.joins import lookup_join
from playmart.operators.relational import union_by_name
from playmart.runtime import folders
from playmart.runtime.scratch import materialize, scratch_scope
from playmart.schemas import (
    SONGPLAYS,
    STAGING_EVENTS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from playmart.storage.warehouse import Warehouse
from playmart.streaming.loads import TRACED_STAGING_EVENTS

logger = logging.getLogger(__name__)

USER_KEYS = {
    STAGING_EVENTS.name: "userid",
    SONGPLAYS.name: "user_id",
    USERS.name: "user_id",
}

# Matches a user id in a raw log line, which may be malformed JSON.
_USER_ID_PATTERN = r'(?i)"userid"\s*:\s*"?\s*([-+]?\d+)'

# Given a DataFrame and join type, returns the rows to delete ("left_semi") or keep ("left_anti").
_Selector = Callable[[DataFrame, str], DataFrame]


def find_dormant_users(events: DataFrame, since: dt.date) -> DataFrame:
    """Return each ``user_id`` with no event on or after ``since`` (UTC), ignoring null times."""
    last_seen = events.groupBy(col("userid").alias("user_id")).agg(
        F.max("ts").alias("ts")
    )
    is_dormant = col("ts").isNull() | (utc_time("ts", SECOND_MS).cast("date") < since)
    return last_seen.filter(col("user_id").isNotNull() & is_dormant).select("user_id")


def erase(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Erase every ``user_id`` in ``users``, and return each ``path`` that could not be cleared.

    Deletes their events, facts, user rows and quarantined rows, plus time rows that no fact still
    references. All other rows keep their values, ids and loads. Null ids are ignored.

    Each table is rewritten in full, and only if it has rows to delete, so the call is idempotent
    and a retry completes an interrupted erasure. Staging is processed last because ``users`` may be
    derived from it. The returned paths, also stored as ``erasure_leftovers``, are superseded loads
    written by another process and derived table files that contain one of the ids.
    """
    with scratch_scope(warehouse.spark):
        user_ids = materialize(
            users.select(col("user_id").cast("bigint")).dropna().distinct()
        )

        def filter_by_user(df: DataFrame, how: str) -> DataFrame:
            if "body" in df.columns:
                return lookup_join(
                    df, _find_lines_with_user_ids(df, user_ids), ["body"], how
                )
            join_key = "userid" if "userid" in df.columns else "user_id"
            return lookup_join(df, user_ids.toDF(join_key), [join_key], how)

        _delete_rows(warehouse, SONGPLAYS, filter_by_user)
        fact_times = warehouse.table(SONGPLAYS).read().select("start_time").distinct()
        dim_times = warehouse.table(TIME).read().select("start_time")
        unused = materialize(
            dim_times.join(fact_times, "start_time", "left_anti").distinct()
        )
        _delete_rows(
            warehouse,
            TIME,
            lambda df, how: lookup_join(df, unused, ["start_time"], how),
        )
        _delete_rows(warehouse, USERS, filter_by_user)
        _delete_rows(warehouse, TRACED_STAGING_EVENTS, filter_by_user)
        paths = warehouse.publish(
            "erasure_leftovers", _find_uncleared_paths(warehouse, user_ids)
        )
    if count := paths.count():
        logger.warning("%d files or folders may still hold rows of erased users", count)
    return paths


def count_rows_and_users(warehouse: Warehouse) -> DataFrame:
    """Count ``rows`` per ``table_name``, and distinct ``users`` for tables with a user key."""

    def count_table(name: str, df: DataFrame) -> DataFrame:
        user_count = count_distinct(USER_KEYS[name]) if name in USER_KEYS else lit(None)
        counts = F.count("*").alias("rows"), user_count.cast("bigint").alias("users")
        return df.agg(lit(name).alias("table_name"), *counts)

    return union_by_name(
        count_table(name, df) for name, df in warehouse.read_tables().items()
    )


def _delete_rows(warehouse: Warehouse, spec: TableSpec, selector: _Selector) -> None:
    table = warehouse.table(spec)
    quarantine = table.read_quarantine()
    stored_dfs = [df for df in (table.read(), quarantine) if df is not None]
    if all(selector(df, "left_semi").isEmpty() for df in stored_dfs):
        return
    retained_quarantine = (
        None if quarantine is None else selector(quarantine, "left_anti")
    )
    with warehouse.replacing(spec) as folder:
        table.copy_filtered(
            folder, lambda df: selector(df, "left_anti"), retained_quarantine
        )


def _find_lines_with_user_ids(rejected: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Return the distinct ``body`` values of rejected log lines containing any of ``user_ids``."""
    raw_id = explode(regexp_extract_all("body", lit(_USER_ID_PATTERN))).alias("found")
    lines = rejected.select("body", raw_id).withColumn(
        "user_id", col("found").try_cast("bigint")
    )
    return (
        lookup_join(lines, user_ids, ["user_id"], "left_semi").select("body").distinct()
    )


def _find_uncleared_paths(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    spark = warehouse.spark
    erased_specs = (STAGING_EVENTS, SONGPLAYS, USERS, TIME)
    stale_paths = [
        folder for spec in erased_specs for folder in warehouse.superseded_folders(spec)
    ]
    for parent in (
        warehouse.location,
        *(warehouse.table(spec).folder for spec in erased_specs),
    ):
        stale_paths += folders.find_orphaned_drafts(spark, parent)
    paths = spark.range(1).select(
        explode(lit(stale_paths).cast("array<string>")).alias("path")
    )

    core_tables = {spec.name for spec in WAREHOUSE_TABLES}
    names = folders.list_child_names(spark, warehouse.location, "[a-zA-Z]*")
    derived = [
        f"{warehouse.location}/{n}"
        for n in names
        if n.partition(".")[0] not in core_tables
    ]
    if not derived:
        return paths
    reader = spark.read.schema("userid bigint, user_id bigint")
    df = reader.parquet(
        *derived, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    ).select(
        coalesce("userid", "user_id").alias("user_id"),
        col("_metadata.file_path").alias("path"),
    )
    return paths.union(
        lookup_join(df, ids, ["user_id"], "left_semi").select("path").distinct()
    )
