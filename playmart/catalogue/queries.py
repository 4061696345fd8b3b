"""Catalogue maintenance queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.catalogue import artists, matching
from playmart.sources.dataset import Dataset
from playmart.storage.warehouse import Warehouse


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the played tracks that match no song, with the reason and play and listener counts."""
    return matching.find_unmatched_tracks(*Dataset(spark, data_dir).staging())


def ambiguous_catalog_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks with multiple song ids, whose plays fan out into multiple fact rows."""
    return matching.find_ambiguous_tracks(*Dataset(spark, data_dir).staging())


def relaxed_track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match played tracks to songs on normalized names, with a two-second length tolerance."""
    return matching.find_relaxed_matches(*Dataset(spark, data_dir).staging())


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalogue song for each misspelt title in the log."""
    return matching.suggest_titles(*Dataset(spark, data_dir).staging())


def canonical_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return one row per artist id, so that joins to artists do not duplicate plays."""
    canonical = artists.build_canonical_artists(Dataset(spark, data_dir).songs())
    return Warehouse(spark, location).publish("canonical_artists", canonical)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the artist ids that are linked through shared names."""
    return artists.resolve_artist_identities(Dataset(spark, data_dir).songs())
