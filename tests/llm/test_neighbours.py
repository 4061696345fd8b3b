"""Tests that vantage-point tree search is exact without relaxation and has high recall with it."""

from __future__ import annotations

import math

import numpy as np
import pytest

from playmart.llm.neighbours import RELAXATION, SHARD_ROWS, find_nearest_neighbours
from playmart.llm.queries import embedding_neighbours
from playmart.llm.vantage_tree import VantageTree
from playmart.plain_sql import load_sql
from tests.llm.corpora import write_corpus_folder, make_df, with_clashing_columns
from tests.support.compare import assert_matches_sql, run_sql


def test_recall_on_sample_embeddings(spark, large_data_dir):
    ground_truth = run_sql(load_sql("exact_neighbours"), large_data_dir)
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in ground_truth}
    rows = embedding_neighbours(spark, large_data_dir).collect()
    hits = [row for row in rows if (row.query_id, row.vec_id) in scores]
    assert len(rows) == len(ground_truth) and len(hits) >= 0.99 * len(ground_truth)
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id]) for row in hits
    )


def test_unrelaxed_search_is_exact_across_shards_with_ties_and_edge_cases(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(-3, 4, (1500, 3)) * rng.choice([0.5, 1, 8], (1500, 1))
    ).tolist()
    vectors[::3] = [[1.0, 2.0, 40.0]] * 500
    vectors[:120:20] = [
        None,
        [],
        [0, 0, 0],
        [1, None, 1],
        [math.nan, 1, 1],
        [1, -math.inf, 1],
    ]
    folder = write_corpus_folder(tmp_path, embeddings=enumerate(vectors))
    embeddings_df = with_clashing_columns(
        make_df(spark, "embeddings", enumerate(vectors))
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        20,
        1,
        600,
        block_rows=20,
    )
    assert_matches_sql(neighbours_df, load_sql("exact_neighbours"), folder)


def test_relaxation_trades_recall_for_fewer_comparisons():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 6))
    queries = rng.normal(size=(200, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    comparison_ratios, recall = [], []
    for relaxation in (1, RELAXATION, 4):
        tree = VantageTree(np.arange(len(vectors)), vectors, leaf_size=32)
        neighbour_ids = tree.search(
            np.full(len(queries), -1), queries, 10, relaxation
        ).ids
        comparison_ratios.append(tree.comparisons / len(vectors) / len(queries))
        recall.append(
            np.mean([np.isin(*pair) for pair in zip(ground_truth, neighbour_ids)])
        )
    assert 0.2 > comparison_ratios[0] > comparison_ratios[1] > comparison_ratios[2]
    assert recall[0] == 1 and recall[1] >= 0.98 and recall[2] < recall[1]


@pytest.mark.parametrize("dimensions", [3, 64])
@pytest.mark.parametrize("shape", ["one 10x", "one 1000x", "log-normal", "narrow cone"])
def test_recall_on_full_shard_with_points_clustered_far_from_queries(shape, dimensions):
    rng = np.random.default_rng(4)
    vectors, queries = (
        rng.normal(size=(num_rows, dimensions)) for num_rows in (SHARD_ROWS, 100)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = {
        "one 10x": np.vstack([10 * vectors[0], vectors[1:]]),
        "one 1000x": np.vstack([1000 * vectors[0], vectors[1:]]),
        "log-normal": vectors * rng.lognormal(size=(SHARD_ROWS, 1)),
        "narrow cone": vectors + 20 * vectors[0],
    }[shape]
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    tree = VantageTree(np.arange(SHARD_ROWS), vectors)
    neighbour_ids = tree.search(np.full(len(queries), -1), queries, 20, RELAXATION).ids
    assert (
        np.mean([np.isin(*pair) for pair in zip(ground_truth, neighbour_ids)]) >= 0.99
    )


def test_search_over_duplicate_vectors_is_exact_without_quadratic_comparisons():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 10, (30_000, 64)) + 0.5
    vectors[::3] = 20.0
    ids = rng.permutation(len(vectors))
    duplicate_vector_ids = np.sort(ids[::3])
    tree = VantageTree(ids, vectors, leaf_size=32)
    neighbour_ids = tree.search(duplicate_vector_ids, vectors[::3], 10).ids
    assert neighbour_ids.tolist() == [
        [n for n in duplicate_vector_ids[:11] if n != query_id][:10]
        for query_id in duplicate_vector_ids
    ]
    assert tree.comparisons < 300 * len(duplicate_vector_ids)


def test_handles_duplicate_ids_null_ids_and_mismatched_dimensions(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [1, 0]), (1, [3, 0])]
    rows += [(None, [9, 9]), (2, [-1, 0]), (3, [5])]
    embeddings_df = make_df(spark, "embeddings", rows)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 3)"), 5
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, -1.0),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert embedding_neighbours(spark, write_corpus_folder(tmp_path)).isEmpty()


def test_rejects_relaxation_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbours(
            make_df(spark, "embeddings"), make_df(spark, "embeddings"), 5, 0.5
        )
