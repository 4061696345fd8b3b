"""The long-term archive of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, month, year

from playmart.functions.times import utc_date
from playmart.schemas import STAGING_EVENTS, TableSpec
from playmart.storage.warehouse import Warehouse

EVENT_ARCHIVE = TableSpec(
    "event_archive",
    {**STAGING_EVENTS.columns, "copies": "bigint", "year": "int", "month": "int"},
    partition_by=("year", "month"),
)


def archive_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Write deduplicated events with their occurrence counts, partitioned by year and month.

    Affected partitions are overwritten, so ``events`` must contain all events for those months.
    Events without a timestamp go to the null partition.
    """
    deduplicated = events.groupBy(*STAGING_EVENTS.columns).agg(
        count("*").alias("copies")
    )
    archive_rows = deduplicated.withColumns(
        {"year": year(utc_date("ts")), "month": month(utc_date("ts"))}
    )
    warehouse.partitioned(EVENT_ARCHIVE).replace_partitions(archive_rows)
