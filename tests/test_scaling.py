"""Test the query plan properties that let jobs scale to large, skewed data."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import rand
from playmart.incremental.dimensions import CURRENT_USERS, upsert_users
from playmart.models import recommendations
from playmart.operators import joins
from playmart.operators.crowds import LargeBasketIndex
from playmart.operators.near_matches import signature_matches
from playmart.operators.numbering import with_sequential_ids
from playmart.operators.similar_sets import choose_lsh_bands
from playmart.reports.queries import user_top_songs
from playmart.runtime.scratch import materialize
from playmart.runtime.session import estimated_bytes
from playmart.schemas import TableSpec
from playmart.star.queries import top_artists
from playmart.storage.warehouse import Warehouse
from tests.support.plans import get_final_plan, largest_partition_share
from tests.support.rows import make_event, events, table

SESSION_STATEMENTS = {
    "page_transitions": "page_transitions",
    "track_skip_rates": "track_skip_rates",
    "track_feedback": "track_feedback",
    "user_level_history": "user_level_history",
    "artist_pagerank": "artist_pagerank",
    "artist_colistening": "related_artists",
    "frequent_artist_sets": "frequent_artist_sets",
}


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with many shuffle partitions and with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_lookup_join_spreads_hot_key_across_partitions(wide_spark, payload):
    df = wide_spark.range(30_000, numPartitions=40)
    df = df.selectExpr("if(id % 3 = 0, 0, id) AS key", f"{payload} AS payload")
    lookup_df = wide_spark.range(30_000).toDF("key")
    assert largest_partition_share(df.join(lookup_df, "key")) > 0.33
    assert largest_partition_share(joins.lookup_join(df, lookup_df, ["key"])) < 0.08


def test_small_batch_upserts_into_large_dimension(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    warehouse = Warehouse(session, str(tmp_path))
    upsert_users(
        warehouse,
        events(session, *(make_event(userid=n, ts=1) for n in range(500))),
        "first",
    )
    upsert_users(
        warehouse,
        events(session, make_event(userid=7, ts=2), make_event(userid=500, ts=2)),
        "next",
    )
    stored_rows = warehouse.keyed(CURRENT_USERS).read()["user_id", "last_ts"].collect()
    assert sorted(stored_rows) == [(n, 2 if n in (7, 500) else 1) for n in range(501)]


def test_small_batch_prefilters_large_table_before_shuffle(wide_spark):
    batch_df = wide_spark.range(995, 1005)
    stored_df = materialize(wide_spark.range(1000))
    for row_count, expect_prefilter in (
        (10, True),
        (joins.MAX_PREFILTER_HASHES + 1, False),
    ):
        new_df = joins.anti_join_stored(batch_df, stored_df, ["id"], row_count)
        assert ("BroadcastHashJoin" in get_final_plan(new_df)) == expect_prefilter
        assert sorted(row.id for row in new_df.collect()) == list(range(1000, 1005))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_small_input_prefilters_large_lookup_before_shuffle(spark, how):
    df = spark.range(-2, 3).selectExpr("nullif(id, 0) AS id")
    joined_df = joins.lookup_join(df, spark.range(10**7), ["id"], how)
    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_final_plan(joined_df))
    assert joined_df.count() == {"inner": 2, "left": 5, "left_anti": 3}[how]


def test_repeated_lookups_do_not_reshuffle_cached_edges(shuffling_spark):
    edges_df = materialize(
        shuffling_spark.range(1000).selectExpr("id % 7 AS node", "id AS target")
    )
    with joins.repeated_lookups(edges_df, "node", broadcast=False) as lookup_edges:
        plan = get_final_plan(lookup_edges(shuffling_spark.range(7).toDF("node")))
    between_join_and_edges = plan[plan.index("Join") : plan.index("InMemoryTableScan")]
    assert "Exchange" not in between_join_and_edges


def test_skewed_date_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(60_000, numPartitions=20).selectExpr(
        "DATE '2024-12-01' AS day", "id"
    )
    spec = TableSpec("busy", {"day": "date", "id": "bigint"}, dated_by="day")
    table = Warehouse(session, str(tmp_path)).table(spec)
    table.commit("first", df)
    assert len(table.read().inputFiles()) >= 10


def test_sequential_ids_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return batches

    shuffled_df = spark.range(1000).repartition(4).sortWithinPartitions(rand())
    numbered_df = with_sequential_ids(shuffled_df, "no")
    assert (
        numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema).collect()
        == numbered_df.collect()
    )


def test_song_catalog_is_broadcast_only_below_threshold(spark, wide_spark, data_dir):
    broadcast_pattern = r"BroadcastHashJoin \[artist#"
    assert re.search(broadcast_pattern, get_final_plan(top_artists(spark, data_dir)))
    assert not re.search(
        broadcast_pattern, get_final_plan(top_artists(wide_spark, data_dir))
    )


def test_salting_preserves_predicate_pushdown_and_column_pruning(wide_spark, data_dir):
    plan = get_final_plan(top_artists(wide_spark, data_dir))
    (scan,) = (line for line in plan.splitlines() if "staging_events" in line)
    assert "EqualTo(page,NextSong)" in scan
    assert "firstname" not in scan
    assert "Python" not in plan


def test_top_k_limit_is_applied_before_shuffle(wide_spark, data_dir):
    plan = get_final_plan(user_top_songs(wide_spark, data_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("grown", ["wide", "explode(sequence(1, 2000)) AS wide"])
def test_lookup_with_underestimated_size_is_not_broadcast(spark, grown):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    stored_df = materialize(
        session.range(500).selectExpr("id", "repeat('a', 5000) AS wide")
    )
    lookup_df = stored_df.selectExpr("id", grown)
    assert estimated_bytes(lookup_df) < 1 << 20
    joined_df = joins.lookup_join(session.range(499, 100_000), lookup_df, ["id"])
    assert re.search(r"SortMergeJoin.*\[id#", get_final_plan(joined_df))


def test_titles_with_common_prefix_avoid_pair_explosion(spark):
    rng = random.Random(1)
    suffixes = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(2000)]
    titles = [(1, f"Live at the Town Hall {suffix}") for suffix in suffixes]
    typos_df = table(
        spark, [(1, f"{title[:-1]}?") for _, title in titles], key="int", typed="string"
    )
    candidates_df = table(spark, titles, key="int", title="string")
    matches = (
        signature_matches(typos_df, candidates_df, "key", "typed", "title")
        .distinct()
        .collect()
    )
    assert sum(row.typed[:-1] == row.title[:-1] for row in matches) == len(titles)
    assert len(matches) < 30 * len(titles)


def test_distinct_large_baskets_produce_few_candidate_pairs(spark):
    df = spark.range(40_000).selectExpr(
        "id % 20 AS basket", "id div 20 AS item", "hash(id) AS h"
    )
    # The 20 baskets of about 1000 items each contain 10 million pairs in total.
    candidates_df = LargeBasketIndex(
        df.filter("h > 0").drop("h"), ["basket"]
    ).contenders(9, 2)
    assert candidates_df.count() < 300_000


@pytest.mark.parametrize("sets", [10**3, 10**6, 10**9])
def test_lsh_bands_bound_collisions_and_false_negative_rate(sets):
    num_bands, rows_per_band = choose_lsh_bands(sets, 0.5)
    assert (
        sets * 0.125**rows_per_band <= 1
        and (1 - 0.5**rows_per_band) ** num_bands <= 0.01
    )


def test_popular_song_candidates_avoid_partition_skew(wide_spark):
    ranking_df = wide_spark.range(1, 100).selectExpr(
        "id AS rank", "string(id) AS song_id"
    )
    model = recommendations.SongModel(wide_spark.range(0), ranking_df)
    history_df = wide_spark.range(10_000).selectExpr("id AS user_id", "'1' AS song_id")
    assert (
        largest_partition_share(
            recommendations._get_popular_candidates(model, history_df, 2)
        )
        < 0.1
    )
