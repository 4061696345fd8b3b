"""Tests for counting the dimension rows that match each fact row's join key."""

from __future__ import annotations

from playmart.runtime.scratch import materialize
from playmart.star.questions import with_dimension_row_counts
from tests.support.compare import assert_same_rows
from tests.support.plans import get_final_plan


def test_facts_are_not_shuffled_when_large_dimension_has_mostly_unique_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    fact_df = materialize(session.range(-2, 5000).selectExpr("nullif(id, -2) AS key"))
    dimension_df = session.range(5000).union(session.range(2)).toDF("key")
    dimension_df = dimension_df.union(session.sql("SELECT NULL"))
    result_df = with_dimension_row_counts(fact_df, {"rows": (dimension_df, "key")})
    expected = [
        (None, 0),
        (-1, 0),
        (0, 2),
        (1, 2),
        *((key, 1) for key in range(2, 5000)),
    ]
    assert_same_rows(result_df.collect(), expected)
    assert "Exchange hashpartitioning" not in get_final_plan(result_df)
