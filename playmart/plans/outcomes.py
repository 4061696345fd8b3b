"""Reports on the results of a run, computed from the stored warehouse tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from playmart.errors import MissingValuesError
from playmart.functions.nulls import all_not_null
from playmart.operators.relational import literal_rows, union_by_name
from playmart.plans.etl import EtlRun
from playmart.runtime.scratch import checkpoint, materialize, scratch_scope
from playmart.schemas import STAR_TABLES, WAREHOUSE_TABLES
from playmart.star.filling import StarLoad
from playmart.star.questions import row_counts
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def count_rows_and_keys(warehouse: Warehouse) -> DataFrame:
    """Count each table's rows and distinct primary keys, as committed at the time of the call."""
    return union_by_name(
        warehouse.table(spec)
        .read()
        .agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            (count_distinct(spec.primary_key) if spec.primary_key else lit(None))
            .cast("bigint")
            .alias("distinct_keys"),
        )
        for spec in WAREHOUSE_TABLES
    )


def quarantine_summary(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows by table, reason and first invalid column."""
    columns = (
        "string(NULL) AS table_name",
        "string(NULL) AS reason",
        "string(NULL) AS column_name",
    )
    dfs = [warehouse.spark.range(0).selectExpr(*columns)]
    for spec in WAREHOUSE_TABLES:
        df = warehouse.table(spec).read_quarantine()
        if df is None:
            continue
        if spec in STAR_TABLES:
            df = df.selectExpr(
                "'missing_value' AS reason", "missing_columns[0] AS column_name"
            )
        dfs.append(
            df.select(lit(spec.name).alias("table_name"), "reason", "column_name")
        )
    return (
        union_by_name(dfs).groupBy(*dfs[0].columns).agg(count("*").alias("row_count"))
    )


def reset_and_report(warehouse: Warehouse) -> DataFrame:
    """Reset the warehouse, and return each table's row count before and after."""
    before = checkpoint(row_counts(warehouse.read_tables())).toDF(
        "table_name", "rows_before"
    )
    warehouse.reset()
    after = row_counts(warehouse.read_tables()).toDF("table_name", "rows_after")
    return before.join(after, "table_name")


def resume_and_report(run: EtlRun) -> DataFrame:
    """Resume an interrupted run, and return each table's row count before and after."""
    before = row_counts(run.warehouse.read_tables()).toDF("table_name", "rows_at_stop")
    written_tables = run.start()
    after = row_counts(run.warehouse.read_tables()).toDF("table_name", "rows_at_end")
    return before.join(after, "table_name").withColumn(
        "written_on_restart", col("table_name").isin(written_tables)
    )


def fill_strictly_and_report(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame
) -> DataFrame:
    """Load the star schema until the first NOT NULL violation, and report each insert's outcome.

    The outcome is 'committed', 'failed' or, after a failure, 'skipped'. Candidate and violating
    rows are also counted for skipped inserts, so a single attempt reports all violations.
    """
    load = StarLoad(warehouse, events, songs, strict=True)
    report_rows, outcome = [], "committed"
    for step_no, spec in enumerate(STAR_TABLES, start=1):
        with scratch_scope(warehouse.spark):
            candidates = load.offered(spec)
            if outcome != "committed":
                outcome = "skipped"
            else:
                # Materialize so the rows are computed once for both the insert and the report.
                candidates = materialize(candidates)
                try:
                    load.fill(spec, candidates)
                except MissingValuesError as exc:
                    logger.info("strict fill stopped: %s", exc)
                    outcome = "failed"
            violation_count = count_if(~all_not_null(spec.checked_columns))
            (counts,) = candidates.agg(count("*"), violation_count).collect()
        report_rows.append(
            (step_no, spec.name, *(lit(n).cast("bigint") for n in counts), outcome)
        )

    columns = ["step_no", "table_name", "offered_rows", "violating_rows", "outcome"]
    steps = literal_rows(warehouse.spark, report_rows, columns)
    stored_counts = row_counts(warehouse.read_tables(STAR_TABLES)).toDF(
        "table_name", "stored_rows"
    )
    return steps.join(stored_counts, "table_name").select(*steps.columns, "stored_rows")


def drop_incomplete_facts(
    events: DataFrame, songs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop staged rows that would produce a null in a required fact column."""
    return (
        events.filter(all_not_null(["ts", "userid", "level", "sessionid"])),
        songs.filter(all_not_null(["song_id", "artist_id"])),
    )
