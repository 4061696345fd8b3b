"""Funnel analysis: user counts and time to convert for an ordered series of stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from playmart.events import FREE, PAID, is_play
from playmart.functions.nulls import all_not_null
from playmart.functions.times import SECOND_MS
from playmart.operators.joins import lookup_join
from playmart.operators.relational import union_by_name
from playmart.runtime.scratch import materialize

UPGRADE_PAGE = "Upgrade"
CONFIRM_UPGRADE_PAGE = "Confirm Upgrade"


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Build the upgrade funnel: free play, upgrade page, upgrade confirmation, paid play."""
    stages = [
        is_play() & (col("level") == FREE),
        col("page") == UPGRADE_PAGE,
        col("page") == CONFIRM_UPGRADE_PAGE,
        is_play() & (col("level") == PAID),
    ]
    return build_funnel(events, stages)


def build_funnel(events: DataFrame, stages: Sequence[Column]) -> DataFrame:
    """Return each stage's user count, conversion rate and mean time since the previous stage.

    A user reaches a stage at their first matching event strictly after reaching the previous one.
    Each stage is one aggregation, so a user's events are never collected or sorted.
    """
    events = events.filter(all_not_null(["userid", "ts"]))
    stage_users = [
        materialize(
            events.filter(stages[0]).groupBy("userid").agg(F.min("ts").alias("at"))
        )
    ]
    for stage in stages[1:]:
        eligible_users = stage_users[-1].select("userid", col("at").alias("since"))
        stage_events = lookup_join(
            events.filter(stage).select("userid", "ts"), eligible_users, ["userid"]
        )
        converted = stage_events.filter(col("ts") > col("since")).groupBy(
            "userid", "since"
        )
        stage_users.append(materialize(converted.agg(F.min("ts").alias("at"))))

    summaries = [
        _summarize_stage(
            1, stage_users[0].withColumn("since", lit(None).cast("bigint")), lit(None)
        )
    ]
    for stage_no, (previous, converted) in enumerate(
        zip(stage_users, stage_users[1:]), start=2
    ):
        summaries.append(
            _summarize_stage(stage_no, converted, previous.agg(count("*")).scalar())
        )
    return union_by_name(summaries)


def _summarize_stage(
    stage_no: int, users: DataFrame, previous_user_count: Column
) -> DataFrame:
    totals = users.agg(
        count("*").alias("users"), avg(col("at") - col("since")).alias("mean_ms")
    )
    return totals.select(
        lit(stage_no).alias("stage_no"),
        "users",
        try_divide("users", previous_user_count).alias("conversion"),
        (col("mean_ms") / SECOND_MS).alias("mean_seconds"),
    )
