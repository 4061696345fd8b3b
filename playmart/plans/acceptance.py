"""Acceptance run: rebuild the warehouse from scratch and run the standard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    desc,
    lit,
    row_number,
    when,
)

from playmart.operators.relational import union_by_name
from playmart.plans.etl import EtlRun
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, USERS
from playmart.sources.feeds import Feeds
from playmart.star import questions
from playmart.storage.tables import INITIAL_LOAD
from playmart.storage.warehouse import Warehouse


def rebuild_and_report(
    warehouse: Warehouse, feeds: Feeds, *, strict: bool = False
) -> DataFrame:
    """Reset the warehouse, run the full ETL job and return :func:`standard_report`."""
    warehouse.reset()
    EtlRun(warehouse, feeds, INITIAL_LOAD, strict).start()
    return standard_report(warehouse)


def standard_report(warehouse: Warehouse) -> DataFrame:
    """Combine the seven table row counts and three analytic query results into one report.

    Each row has a ``section``, its rank in that section (``place``), a ``label`` and an ``amount``.
    Row counts are in load order; the other sections are sorted by descending amount, then label.
    """
    tables = warehouse.read_tables()
    songplays = tables[SONGPLAYS.name]
    sections = {
        "row_counts": questions.row_counts(tables),
        "users_by_level": questions.users_by_level(tables[USERS.name]),
        "top_artists": questions.top_artists(songplays, tables[ARTISTS.name]),
        "top_songs": questions.top_songs(songplays, tables[SONGS.name]),
    }
    report = union_by_name(
        df.toDF("label", "amount").withColumn("section", lit(section))
        for section, df in sections.items()
    )
    load_order = when(
        col("section") == "row_counts", array_position(lit(list(tables)), col("label"))
    )
    window = Window.partitionBy("section").orderBy(
        load_order, desc("amount"), asc_nulls_last("label")
    )
    return report.select(
        "section", row_number().over(window).alias("place"), "label", "amount"
    )
