"""Nightly job: stage the daily event and song batches, update the star schema and report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playmart.plans.acceptance import standard_report
from playmart.runtime.concurrency import map_concurrently
from playmart.schemas import STAGING_TABLES, TableSpec
from playmart.star.transform import transform_staged
from playmart.storage.inserts import insert
from playmart.storage.warehouse import Warehouse

# The standard report for each daily batch. It is committed last, so it marks the batch as applied.
DAILY_REPORTS = TableSpec(
    "daily_reports",
    {
        "batch_date": "date",
        "section": "string",
        "place": "int",
        "label": "string",
        "amount": "bigint",
    },
    bookkeeping=True,
)


def stage(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, load_name: str
) -> None:
    """Append typed rows, without deduplication, to each staging table that lacks this load."""
    table_inputs = list(zip(map(warehouse.table, STAGING_TABLES), (events, songs)))
    map_concurrently(
        warehouse.spark, lambda args: insert(*args, load_name), table_inputs
    )


def apply_daily_batch(
    warehouse: Warehouse, day: dt.date, events: DataFrame, songs: DataFrame
) -> None:
    """Apply a daily batch to all seven tables, and store that day's report.

    The resulting star schema matches a full rebuild from staging, with existing rows and ids
    unchanged. Batches may arrive out of order. Rerunning a batch resumes it if it was interrupted,
    and is otherwise a no-op.
    """
    reports = warehouse.table(DAILY_REPORTS)
    load_name = day.isoformat()
    if not reports.has_load(load_name):
        stage(warehouse, events, songs, load_name)
        transform_staged(warehouse)
        reports.commit(
            load_name, standard_report(warehouse).withColumn("batch_date", lit(day))
        )
