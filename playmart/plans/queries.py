"""End-to-end warehouse jobs on a data directory. They write to ``location`` or scratch space."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.operators.joins import lookup_join
from playmart.operators.relational import union_by_name
from playmart.plans import erasure, nightly, outcomes
from playmart.plans.acceptance import rebuild_and_report
from playmart.plans.etl import EtlRun
from playmart.runtime.scratch import materialize
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_TABLES,
    TIME,
    USERS,
)
from playmart.sources.dataset import LOG_LINES, Dataset
from playmart.sources.loading import load_songs
from playmart.star.questions import with_dimension_row_counts
from playmart.star.transform import transform_staged
from playmart.storage.inserts import collect_distinct_dates, insert
from playmart.storage.tables import INITIAL_LOAD
from playmart.storage.warehouse import Warehouse
from playmart.streaming.jobs import read_parquet_stream
from playmart.streaming.loads import build_event_load_job

# Users with no events on or after this UTC date are dormant.
ACTIVE_SINCE = dt.date(2024, 12, 30)


def run_etl(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load both JSON feeds into the star schema, and return facts joined to the time dimension."""
    warehouse = Warehouse(spark, location)
    EtlRun(warehouse, Dataset(spark, data_dir).feeds(), INITIAL_LOAD).start()
    facts = warehouse.table(SONGPLAYS).read_load(INITIAL_LOAD)
    time_dim = warehouse.table(TIME).read_load(INITIAL_LOAD)
    facts = facts.select(*SONGPLAYS.supplied_columns, SONGPLAYS.identity)
    return lookup_join(facts, time_dim, [TIME.primary_key])


def quarantine_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the ETL job, and count quarantined rows by table, reason and column."""
    warehouse = Warehouse(spark, location)
    EtlRun(warehouse, Dataset(spark, data_dir).feeds(), INITIAL_LOAD).start()
    return outcomes.quarantine_summary(warehouse)


def reset_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the full warehouse, reset it, and return each table's row count before and after."""
    warehouse = Warehouse(spark, location)
    EtlRun(warehouse, Dataset(spark, data_dir).feeds(), INITIAL_LOAD).start()
    return outcomes.reset_and_report(warehouse)


def reset_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the events and songs, reset the warehouse, and describe its seven empty tables."""
    warehouse = Warehouse(spark, location)
    warehouse.create_tables()
    for spec, df in zip(STAGING_TABLES, Dataset(spark, data_dir).staging()):
        insert(warehouse.table(spec), df, INITIAL_LOAD)
    warehouse.reset()
    return warehouse.describe()


def rerun_etl_appends(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the ETL job twice without a reset, and return table row and key counts after each run."""
    warehouse = Warehouse(spark, location)
    feeds = Dataset(spark, data_dir).feeds()
    counts = []
    for run_no in (1, 2):
        EtlRun(warehouse, feeds, f"run-{run_no}").start()
        counts.append(
            outcomes.count_rows_and_keys(warehouse).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return union_by_name(counts)


def resume_etl_after_stop(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stop the ETL job after the fact table, resume it, and report what the restart wrote."""
    warehouse = Warehouse(spark, location)
    feeds = Dataset(spark, data_dir).feeds()
    EtlRun(warehouse, feeds, INITIAL_LOAD).start(stop_after=SONGPLAYS)
    reopened = Warehouse(spark, warehouse.location)
    return outcomes.resume_and_report(EtlRun(reopened, feeds, INITIAL_LOAD))


def strict_star_inserts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Attempt a strict star schema load on all staged rows, then again without incomplete plays."""
    root = Warehouse(spark, location).location
    staged = Dataset(spark, data_dir).staging()
    attempts = {1: staged, 2: outcomes.drop_incomplete_facts(*staged)}
    return union_by_name(
        outcomes.fill_strictly_and_report(
            Warehouse(spark, f"{root}/attempt-{attempt_no}"), *inputs
        ).select(lit(attempt_no).alias("attempt"), "*")
        for attempt_no, inputs in attempts.items()
    )


def acceptance_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the warehouse, then run the ten standard validation and analytic queries."""
    return rebuild_and_report(
        Warehouse(spark, location), Dataset(spark, data_dir).feeds()
    )


def fill_star_from_staging(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage streaming and batch loads, transform them in one run, and return the stored facts.

    Each fact includes the number of matching rows in each dimension.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    log_lines = read_parquet_stream(spark, dataset.stream_source(LOG_LINES), LOG_LINES)
    build_event_load_job(log_lines, dataset.json_paths()).catch_up(warehouse)
    load_songs(warehouse, dataset.song_files(), "song-files")
    nightly.stage(warehouse, *dataset.staging(), INITIAL_LOAD)
    insert(warehouse.table(STAGING_EVENTS), dataset.incoming_events(), "deliveries")
    transform_staged(warehouse)

    dim_specs = {
        "user_rows": USERS,
        "song_rows": SONGS,
        "artist_rows": ARTISTS,
        "time_rows": TIME,
    }
    tables = warehouse.read_tables()
    dimensions = {
        name: (tables[spec.name], spec.primary_key) for name, spec in dim_specs.items()
    }
    return with_dimension_row_counts(tables[SONGPLAYS.name], dimensions)


def refresh_warehouse_daily(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply each daily batch to all seven tables, and return the report for every day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    nightly.stage(warehouse, *dataset.staging(), INITIAL_LOAD)
    transform_staged(warehouse)
    incoming = dataset.incoming_events(), dataset.incoming_songs()
    for day in collect_distinct_dates(
        union_by_name(df.select("batch_date") for df in incoming), "batch_date"
    ):
        events, songs = (df.filter(col("batch_date") == day) for df in incoming)
        nightly.apply_daily_batch(warehouse, day, events, songs)
    return warehouse.table(nightly.DAILY_REPORTS).read()


def erase_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load a warehouse, erase its dormant users, and count rows and users before and after."""
    warehouse = Warehouse(spark, location)
    nightly.stage(warehouse, *Dataset(spark, data_dir).staging(), INITIAL_LOAD)
    transform_staged(warehouse)
    before = materialize(erasure.count_rows_and_users(warehouse))
    events = warehouse.table(STAGING_EVENTS).read()
    erasure.erase(warehouse, erasure.find_dormant_users(events, ACTIVE_SINCE))
    after = erasure.count_rows_and_users(warehouse).toDF(
        "table_name", "rows_after", "users_after"
    )
    joined = before.toDF("table_name", "rows_before", "users_before").join(
        after, "table_name"
    )
    return joined.select(
        "table_name", "rows_before", "rows_after", "users_before", "users_after"
    )
