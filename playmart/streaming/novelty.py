"""Stream deduplication against all earlier batches, with no time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.times import utc_date
from playmart.operators.relational import select_with_fingerprint
from playmart.schemas import TableSpec
from playmart.storage.inserts import insert_new
from playmart.storage.tables import Table
from playmart.storage.warehouse import Warehouse


def record_new_rows(state_table: Table, batch_df: DataFrame, load: str) -> DataFrame:
    """Insert unseen rows into a dated table and return them; a replay returns the same rows."""
    insert_new(state_table, batch_df.select(*state_table.spec.columns).distinct(), load)
    return state_table.read_load(load)


def record_new_events(
    warehouse: Warehouse,
    table_name: str,
    events: DataFrame,
    load: str,
    columns: Sequence[str],
) -> DataFrame:
    """Deduplicate timestamped events with :func:`record_new_rows`, keeping state in ``table_name``.

    Only ``ts`` and ``columns`` are stored and returned, with a fingerprint of the other columns.
    """
    df = select_with_fingerprint(events, ["ts", *columns]).withColumn(
        "event_date", utc_date("ts")
    )
    spec = TableSpec(table_name, dict(df.dtypes), dated_by="event_date")
    return record_new_rows(warehouse.table(spec), df, load)
