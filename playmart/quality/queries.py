"""Entry points for running data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.relational import union_by_name
from playmart.quality import constraints, profiles, reconciliation
from playmart.schemas import ARTISTS, SONGS, STAGING_TABLES, USERS
from playmart.sources.dataset import Dataset
from playmart.star.reading import StarReader
from playmart.star.rows import CLIENT_COLUMNS, build_star_candidates


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the candidate rows for each required column of the star schema."""
    candidates = build_star_candidates(
        *Dataset(spark, data_dir).staging(), without=CLIENT_COLUMNS
    )
    return constraints.count_null_violations(candidates)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the star schema's primary and foreign keys, which no load enforces."""
    return constraints.count_key_violations(
        StarReader(spark, data_dir).tables(without=CLIENT_COLUMNS)
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting attributes among rows that share a user, song or artist id."""
    reader = StarReader(spark, data_dir)
    return union_by_name(
        [
            constraints.find_attribute_conflicts(USERS, reader.users()),
            constraints.find_attribute_conflicts(SONGS, reader.songs()),
            constraints.find_attribute_conflicts(ARTISTS, reader.artists()),
        ]
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column: nulls, distinct values, and empty or oversized strings."""
    return union_by_name(
        map(profiles.column_profile, STAGING_TABLES, Dataset(spark, data_dir).staging())
    )


def log_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw log keys and value types to detect schema drift that the load would ignore."""
    dataset = Dataset(spark, data_dir)
    return profiles.log_key_inventory(dataset.log_lines(), dataset.json_paths())


def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of the fact table for each candidate distribution key."""
    return profiles.measure_key_skew(StarReader(spark, data_dir).facts())


def reconcile_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts of logged plays against stored facts."""
    return reconciliation.reconcile_daily_plays(*Dataset(spark, data_dir).staging())


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, resent and late-arriving rows in each event batch before it is merged."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.audit_deliveries(dataset.events(), dataset.incoming_events())
