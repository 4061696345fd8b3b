"""User subscription history as an SCD Type 2 dimension that handles late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playmart.events import filter_plays
from playmart.functions.times import utc_time
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import OrderedGroups
from playmart.runtime.scratch import materialize
from playmart.schemas import TableSpec
from playmart.storage.tables import KeyedTable, Table
from playmart.storage.warehouse import Warehouse

# A late event can split a period, so observations are retained to find where the old level resumes.
LEVEL_OBSERVATIONS = TableSpec(
    "user_level_sightings",
    {"user_id": "bigint", "seen_at": "timestamp_ntz", "level": "string"},
    dated_by="seen_at",
)

LEVEL_HISTORY = TableSpec(
    "user_level_history",
    {
        "user_id": "bigint",
        "period_no": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    updated_by="user_id",
)


def merge_level_history(
    warehouse: Warehouse, events: DataFrame, load_name: str
) -> None:
    """Merge the subscription levels observed in play events into the history table.

    Only users with new events are recomputed and rewritten, starting from their earliest new
    event. Before that point, stored periods are used instead of rereading the underlying events.
    """
    observation_table = warehouse.table(LEVEL_OBSERVATIONS)
    history_table = warehouse.keyed(LEVEL_HISTORY)
    if not observation_table.has_load(load_name):
        plays = filter_plays(events, "userid", "ts", "level")
        new_observations = plays.select("userid", utc_time("ts"), "level").toDF(
            *LEVEL_OBSERVATIONS.columns
        )
        observation_table.commit(load_name, new_observations)
    if not history_table.has_load(load_name):
        observations = observation_table.read_load(load_name)
        if history_table.loads():
            observations = _union_stored_observations(
                observations, observation_table, history_table
            )
        history_table.commit(load_name, build_level_periods(observations))


def build_level_periods(observations: DataFrame) -> DataFrame:
    """Collapse each user's consecutive observations of the same level into validity periods.

    If several levels share a timestamp, the maximum is used.
    """
    user_key = ["user_id"]
    deduplicated = observations.groupBy(*user_key, "seen_at").agg(
        F.max("level").alias("level")
    )
    state = struct("seen_at", "level")
    with_previous = OrderedGroups(deduplicated, user_key, ["seen_at"]).with_earlier_max(
        state, "previous"
    )
    period_starts = with_previous.filter(
        ~col("level").eqNullSafe(col("previous.level"))
    ).drop("previous")

    numbered = OrderedGroups(period_starts, user_key, ["seen_at"]).with_place(
        "period_no"
    )
    periods = OrderedGroups(
        numbered, user_key, ["period_no", "seen_at", "level"]
    ).with_next()
    return periods.select(
        "user_id",
        col("this.period_no").cast("int").alias("period_no"),
        "this.level",
        col("this.seen_at").alias("valid_from"),
        col("next.seen_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def _union_stored_observations(
    new_observations: DataFrame, observation_table: Table, history_table: KeyedTable
) -> DataFrame:
    """Union each affected user's period starts with all observations since their earliest new one."""
    start_date = new_observations.agg(F.min("seen_at").cast("date")).first()[0]
    if start_date is None:
        return new_observations
    affected_users = materialize(
        new_observations.groupBy("user_id").agg(F.min("seen_at").alias("repair_from"))
    )
    periods = history_table.read_keys(affected_users)
    period_starts = periods.select(
        "user_id", col("valid_from").alias("seen_at"), "level"
    )
    recent = lookup_join(
        observation_table.read_since(start_date), affected_users, ["user_id"]
    )
    return period_starts.unionByName(
        recent.filter("seen_at >= repair_from").drop("repair_from")
    )
