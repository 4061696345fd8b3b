"""Tests that estimates stay within error bounds and user sampling is unbiased and deterministic."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from playmart.audience import queries, sketches, users
from playmart.functions.times import DAY_MS
from playmart.plain_sql import load_sql
from tests.support.compare import assert_same_rows, run_sql


def generate_plays(spark, num_rows, **column_exprs):
    """Generate ``num_rows`` play events with columns defined by SQL expressions over a sequential ``id``."""
    column_exprs = {"page": "'NextSong'", **column_exprs}
    return spark.range(num_rows).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def test_listener_estimates_are_accurate_and_unaffected_by_duplicates(spark):
    plays_df = generate_plays(
        spark, 2**17, artist="string(floor(log2(id + 1)))", userid="id"
    )
    estimates = dict(sketches.estimate_artist_listeners(plays_df).collect())
    for power in range(17):
        assert abs(estimates[str(power)] - 2**power) <= 0.05 * 2**power
    duplicated_df = plays_df.union(plays_df.filter("userid % 3 = 0")).repartition(5)
    assert (
        dict(sketches.estimate_artist_listeners(duplicated_df).collect()) == estimates
    )
    assert (
        dict(sketches.estimate_artist_listeners(plays_df.coalesce(1)).collect())
        == estimates
    )


def test_overlapping_daily_sketch_loads_do_not_double_count_users(spark, warehouse):
    plays_df = generate_plays(
        spark,
        90_000,
        ts=f"id % 3 * {DAY_MS}",
        userid="id div 3 + id % 3 * 5000",
        location="''",
    )
    sketches.store_daily_audiences(warehouse, plays_df, "first")
    sketches.store_daily_audiences(warehouse, plays_df.filter("ts = 0"), "resent")
    stored_df = warehouse.table(sketches.DAILY_AUDIENCES).read()
    assert stored_df.agg(F.max(length("sketch"))).first()[0] < 70_000
    rollup = sketches.rollup_audience(warehouse).collect()
    assert len(rollup) == 6
    for row in rollup:
        assert math.isclose(
            row.listeners, 30_000 if row.grain == "day" else 40_000, rel_tol=0.05
        )


def test_session_quantiles_are_within_rank_error_bounds(spark, odd_dir):
    ts_expr = "id % 2 * id * 7 % 50021"
    plays_df = generate_plays(
        spark, 60_000, userid="id div 2", sessionid="1", ts=ts_expr
    )
    session_lengths = {"many": [[row_id * 7 % 50021 for row_id in range(1, 60_000, 2)]]}
    session_lengths["odd"] = [
        daily_lengths
        for _, daily_lengths in run_sql(load_sql("daily_session_lengths"), odd_dir)
    ]
    results = {
        "many": sketches.estimate_session_length_quantiles(plays_df),
        "odd": queries.approx_session_quantiles(spark, odd_dir),
    }
    for name, result_df in results.items():
        for row, daily_lengths in zip(
            result_df.sort("start_date").collect(), session_lengths[name], strict=True
        ):
            daily_lengths, tolerance = (
                sorted(daily_lengths),
                0.005 * len(daily_lengths) + 1,
            )
            assert row.sessions == len(daily_lengths)
            for column, quantile in sketches.SESSION_QUANTILES.items():
                min_rank = bisect_left(daily_lengths, row[column]) + 1
                max_rank = bisect_right(daily_lengths, row[column])
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= quantile * len(daily_lengths)
                    <= max_rank + tolerance
                )


def test_finds_heavy_hitters_when_track_cardinality_exceeds_sketch_capacity(spark):
    # Of 600,000 plays, the hit has 200,000, "Enough" just clears the 1,200-play threshold,
    # and "Too few" falls short with about 400.
    title_expr = """CASE WHEN id % 3 = 0 THEN 'Hit "\\\\"' WHEN id % 500 = 1 OR id < 602 THEN 'Enough'
               WHEN id % 1000 = 2 THEN 'Too few' ELSE string(id) END"""
    plays_df = generate_plays(spark, 600_000, artist="'Zoë'", song=title_expr)
    exact_counts = dict(plays_df.groupBy("song").count().filter("count > 1").collect())
    assert exact_counts["Enough"] >= 1200 > 600 > exact_counts["Too few"]

    estimates = {
        row.song: row.plays
        for row in sketches.find_heavy_hitter_tracks(plays_df).collect()
    }
    assert estimates.keys() == exact_counts.keys() - {"Too few"}
    assert all(
        abs(estimate - exact_counts[title]) <= 600
        for title, estimate in estimates.items()
    )


def test_similar_listeners_have_high_recall_and_no_false_positives(
    spark, large_data_dir
):
    expected = set(run_sql(load_sql("all_similar_listeners"), large_data_dir))
    actual = {
        tuple(row) for row in queries.similar_listeners(spark, large_data_dir).collect()
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


def test_stratified_sample_is_exactly_sized_deterministic_and_unbiased_by_id(spark):
    level_expr = "CASE WHEN id < 1001 THEN 'paid' WHEN id % 2 = 0 THEN 'Paid' END"
    events_df = generate_plays(spark, 10_002, userid="id % 5001", level=level_expr)
    sampled_users = users.sample_users_stratified(events_df).collect()
    assert [
        sum(row.stratum == name for row in sampled_users) for name in ("paid", "free")
    ] == [101, 400]
    assert (
        0.4
        < sum(row.user_id < 2500 for row in sampled_users) / len(sampled_users)
        < 0.6
    )
    assert_same_rows(
        users.sample_users_stratified(events_df.repartition(3)).collect(), sampled_users
    )


def test_sample_contains_all_events_for_sampled_users(spark, odd_dir, tmp_path):
    sampled_users = queries.sample_users_by_level(
        spark, odd_dir, str(tmp_path)
    ).collect()
    user_ids = [row.user_id for row in sampled_users]
    expected = run_sql(f"FROM staging_events WHERE userid IN {user_ids}", odd_dir)
    stored_df = spark.read.parquet(str(tmp_path / "sampled_events")).drop("load")
    assert_same_rows(stored_df.collect(), expected)
    assert sum(row.events for row in sampled_users) == len(expected) > 0
