"""Listener segmentation by time-of-day and weekend activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from playmart.events import deduplicate_plays
from playmart.functions.times import HOUR_MS, utc_date, weekday, integer_divide
from playmart.operators.relational import literal_rows
from playmart.runtime.scratch import checkpoint, materialize
from playmart.storage.warehouse import Warehouse

NUM_SEGMENTS = 6
# Six-hour buckets of the UTC day.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
HABIT_FEATURES = (*DAY_PARTS, "weekend")

_MAX_FIT_ATTEMPTS = 5


def listening_habits(events: DataFrame) -> DataFrame:
    """Return the share of each user's plays in each part of the day, and on weekends."""
    day_part = integer_divide("ts", 6 * HOUR_MS) % len(DAY_PARTS)
    conditions = {name: day_part == index for index, name in enumerate(DAY_PARTS)}
    conditions["weekend"] = weekday(utc_date("ts")).isin(0, 6)
    return (
        deduplicate_plays(events, "userid", "ts")
        .groupBy(col("userid").alias("user_id"))
        .agg(
            *(
                (count_if(cond) / count("*")).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def segment_listeners(
    warehouse: Warehouse, events: DataFrame, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster user habits with k-means, publish the centroids, and add each user's ``segment``."""
    habits = materialize(listening_habits(events))
    vector = array_to_vector(array(*HABIT_FEATURES))
    # Low-activity users often have identical features, so deduplicate them and weight by count.
    points = checkpoint(
        habits.groupBy(*HABIT_FEATURES).count().withColumn("features", vector)
    )
    num_points = points.count()
    if not num_points:
        return habits.withColumn("segment", lit(0))

    model = _fit(points, k, wanted=min(k, num_points))
    centres = [
        (segment, *centre.tolist())
        for segment, centre in enumerate(model.clusterCenters())
    ]
    columns = ["segment", *HABIT_FEATURES]
    warehouse.publish(
        "segment_centres", literal_rows(warehouse.spark, centres, columns)
    )
    return model.transform(habits.withColumn("features", vector)).drop("features")


def _fit(points: DataFrame, k: int, wanted: int) -> KMeansModel:
    """Fit k-means, reseeding in the rare case that fewer than ``wanted`` clusters are non-empty."""
    k_means = KMeans(k=k, tol=5e-3, weightCol="count", predictionCol="segment")
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = k_means.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) >= wanted:
            return model
    raise RuntimeError(
        f"{_MAX_FIT_ATTEMPTS} fits each left one of the {wanted} segments empty"
    )
