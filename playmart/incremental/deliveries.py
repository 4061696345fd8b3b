"""Split incoming rows into batches for incremental loading."""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from playmart.operators.relational import literal_rows
from playmart.schemas import TableSpec
from playmart.storage.inserts import collect_distinct_dates, insert
from playmart.storage.tables import INITIAL_LOAD, Table
from playmart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Delivery:
    """A batch of staged rows that arrived on ``day``, which is ``None`` for the initial load."""

    rows: DataFrame
    day: dt.date | None = None

    @property
    def name(self) -> str:
        """The load name, which tables use as an idempotency key to detect replays."""
        return self.day.isoformat() if self.day else INITIAL_LOAD

    @property
    def batch_date(self) -> Column:
        """The delivery date as a literal column."""
        return lit(self.day).cast("date")


def get_ordered_deliveries(staged: DataFrame, incoming: DataFrame) -> list[Delivery]:
    """Return ``staged`` as the initial delivery, then the ``incoming`` deliveries in date order."""
    return [Delivery(staged)] + [
        Delivery(incoming.filter(col("batch_date") == day), day)
        for day in collect_distinct_dates(incoming, "batch_date")
    ]


def build_backlog_load_name(batch_dates: Sequence[dt.date]) -> str:
    """Build a deterministic name for a load covering exactly these sorted ``batch_dates``."""
    checksum = zlib.crc32(" ".join(map(str, batch_dates)).encode())
    return f"{batch_dates[0]}_{batch_dates[-1]}_{checksum:08x}"


def prepare_backlog(
    warehouse: Warehouse, incoming: DataFrame, table: Table
) -> tuple[DataFrame, str] | None:
    """Return the rows and load name for all deliveries not yet applied to ``table``.

    A load's batch dates are recorded in advance and count as applied once the load is committed,
    so deliveries may arrive in any order. Returns ``None`` if there are no new deliveries.
    """
    log_schema = {"load_name": "string", "batch_date": "date"}
    delivery_log = warehouse.table(
        TableSpec(f"{table.spec.name}_deliveries", log_schema)
    )
    committed_loads = {load.name for load in table.loads()}
    # Safe to collect: the log grows with the number of batch dates, not with data volume.
    applied_dates = {
        day
        for load_name, day in delivery_log.read().collect()
        if load_name in committed_loads
    }
    pending_dates = [
        day
        for day in collect_distinct_dates(incoming, "batch_date")
        if day not in applied_dates
    ]
    if not pending_dates:
        return None
    load_name = build_backlog_load_name(pending_dates)
    insert(
        delivery_log,
        literal_rows(
            warehouse.spark,
            ((load_name, day) for day in pending_dates),
            list(log_schema),
        ),
        load_name,
    )
    return incoming.filter(col("batch_date").isin(pending_dates)), load_name
