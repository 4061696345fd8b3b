"""Entry points that train and apply the models on a data directory.

Models with a cutoff train only on earlier data, so later data can be used for evaluation. Models
and scores are written to ``location``, or to scratch space by default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.models import (
    forecast,
    propensity,
    recommendations,
    release_years,
    scenes,
    segments,
)
from playmart.sources.dataset import Dataset
from playmart.star.reading import StarReader
from playmart.storage.warehouse import Warehouse

RECOMMENDATION_CUTOFF = dt.date(2025, 1, 13)
PROPENSITY_CUTOFF = dt.date(2024, 12, 30)
FORECAST_CUTOFF = dt.date(2025, 1, 20)


def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: dt.date = RECOMMENDATION_CUTOFF,
) -> DataFrame:
    """Recommend the ten unplayed songs that each user is most likely to play."""
    warehouse = Warehouse(spark, location)
    facts = (
        StarReader(spark, data_dir)
        .facts()
        .filter(col("start_time").cast("date") < cutoff)
    )
    history = recommendations.listening_history(facts)
    model = recommendations.train(warehouse, history)
    return warehouse.publish(
        "song_recommendations", recommendations.recommend(model, history)
    )


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: dt.date = PROPENSITY_CUTOFF,
) -> DataFrame:
    """Predict each recent listener's probability of churn (no plays in the next four weeks)."""
    events = Dataset(spark, data_dir).events()
    return propensity.predict(
        Warehouse(spark, location), events, propensity.CHURN, cutoff
    )


def predict_upgrade(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: dt.date = PROPENSITY_CUTOFF,
) -> DataFrame:
    """Predict each free listener's probability of upgrading to paid within four weeks."""
    events = Dataset(spark, data_dir).events()
    return propensity.predict(
        Warehouse(spark, location), events, propensity.UPGRADE, cutoff
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast a week of hourly plays for free and for paying listeners."""
    return forecast.forecast_week(Dataset(spark, data_dir).events(), cutoff)


def listener_segments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster users into six segments by the times of day and week at which they listen."""
    return segments.segment_listeners(
        Warehouse(spark, location), Dataset(spark, data_dir).events()
    )


def estimate_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each song's release year from other songs by the same artist."""
    return release_years.estimate_release_years(Dataset(spark, data_dir).songs())


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group played artists into communities based on shared listeners."""
    return scenes.detect_artist_communities(StarReader(spark, data_dir).facts())
