"""Churn and upgrade propensity models for the four weeks following a cutoff date.

Both models use features from a user's four weeks before the cutoff. They are trained on the same
target shifted back four weeks, whose labels are known by the cutoff, so no later data leaks into
the predictions.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    exp,
    expr,
    lit,
    log1p,
    struct,
    when,
)

from playmart.events import FREE, PAID, deduplicate_events, is_play
from playmart.functions.times import DAY_MS, WEEK_MS, start_of_day_ms, integer_divide
from playmart.operators.relational import literal_rows
from playmart.runtime.scratch import checkpoint, materialize
from playmart.storage.warehouse import Warehouse

PERIOD_MS = 4 * WEEK_MS
REGULARISATION = 0.05
INTERCEPT = "intercept"

PAGE_FEATURES = {
    "likes": "Like",
    "dislikes": "Dislike",
    "saves": "Save Song",
    "adverts": "Advert",
    "error_pages": "Error",
    "upgrade_views": "Upgrade",
    "downgrade_views": "Downgrade",
}
FEATURES = (
    "plays",
    "paid_plays",
    "last_week_plays",
    "active_days",
    "days_since_first_play",
    "days_since_last_play",
    *PAGE_FEATURES,
)


@dataclass(frozen=True)
class PredictionTarget:
    """A prediction target, defined by SQL predicates on a user's activity in a period.

    Attributes:
        name: The prefix of the model and score table names.
        outcome: The name of the output label column.
        asked_of: The eligibility filter, evaluated on the period before the cutoff.
        happened: The label condition, evaluated on the next period; inactive users have 0 counts.
    """

    name: str
    outcome: str
    asked_of: str
    happened: str


CHURN = PredictionTarget("churn", "churned", asked_of="plays > 0", happened="plays = 0")
UPGRADE = PredictionTarget(
    "upgrade",
    "upgraded",
    asked_of="free_plays > 0 AND paid_plays = 0",
    happened="paid_plays > 0",
)


def predict(
    warehouse: Warehouse, events: DataFrame, target: PredictionTarget, cutoff: dt.date
) -> DataFrame:
    """Train and publish a logistic regression, then publish and return each user's ``probability``.

    The outcome column holds the label observed in ``events`` after the cutoff, for evaluation.
    """
    activity = materialize(
        _aggregate_user_activity(events, start_of_day_ms(cutoff) - 2 * PERIOD_MS)
    )
    weights = _fit(checkpoint(_build_labeled_examples(activity, target, period=0)))
    model = literal_rows(warehouse.spark, weights.items(), ["feature", "weight"])
    warehouse.publish(f"{target.name}_model", model)
    scores = _build_labeled_examples(activity, target, period=1).select(
        "user_id",
        col("label").alias(target.outcome),
        probability(weights).alias("probability"),
    )
    return warehouse.publish(f"{target.name}_scores", scores)


def probability(weights: Mapping[str, float]) -> Column:
    """Return the predicted probability from ``weights`` and the log1p-transformed features."""
    logit = sum(
        (log1p(name) * weights[name] for name in FEATURES), lit(weights[INTERCEPT])
    )
    return 1 / (1 + exp(-logit))


def _aggregate_user_activity(events: DataFrame, start_ms: int) -> DataFrame:
    """Aggregate user activity for periods 0, 1 and 2 from ``start_ms``, in one scan of the log."""
    recent_events = events.filter(
        col("ts").between(start_ms, start_ms + 3 * PERIOD_MS - 1)
    )
    elapsed = col("ts") - start_ms
    days_left = when(
        is_play(), integer_divide(PERIOD_MS - 1 - elapsed % PERIOD_MS, DAY_MS)
    )
    day_bit = call_function("shiftleft", lit(1), days_left.cast("int"))
    page_views = (
        count_if(col("page") == page).alias(name)
        for name, page in PAGE_FEATURES.items()
    )
    return (
        deduplicate_events(recent_events, "userid", "ts", also=["page", "level"])
        .groupBy(
            col("userid").alias("user_id"),
            integer_divide(elapsed, PERIOD_MS).alias("period"),
        )
        .agg(
            count_if(is_play()).alias("plays"),
            count_if(is_play() & (col("level") == FREE)).alias("free_plays"),
            count_if(is_play() & (col("level") == PAID)).alias("paid_plays"),
            count_if(days_left < 7).alias("last_week_plays"),
            bit_count(bit_or(day_bit)).alias("active_days"),
            F.max(days_left).alias("days_since_first_play"),
            F.min(days_left).alias("days_since_last_play"),
            *page_views,
        )
    )


def _build_labeled_examples(
    activity: DataFrame, target: PredictionTarget, period: int
) -> DataFrame:
    """Return the eligible users in ``period`` with their features and next-period ``label``."""
    eligible_users = activity.filter(col("period") == period).filter(target.asked_of)
    features = eligible_users.select("user_id", struct(*FEATURES).alias("before"))
    joined = features.join(
        activity.filter(col("period") == period + 1), "user_id", "left"
    )
    return joined.fillna(0).select(
        "user_id", "before.*", expr(target.happened).alias("label")
    )


def _fit(examples: DataFrame) -> dict[str, float]:
    """Fit the feature weights, falling back to a smoothed base rate if either class is missing."""
    positives, negatives = examples.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    if not positives or not negatives:
        odds = (positives + 1) / (negatives + 1)
        return {INTERCEPT: math.log(odds), **dict.fromkeys(FEATURES, 0.0)}
    training_data = examples.select(
        array_to_vector(array(*map(log1p, FEATURES))).alias("features"),
        col("label").cast("double"),
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(training_data)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }
