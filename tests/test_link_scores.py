"""Tests for blockwise scoring of item-item links. All histories and links are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from playmart.models import recommendations
from playmart.operators.link_scores import top_linked_items
from playmart.runtime.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.support.costs import shuffled


def test_expanded_links_are_not_shuffled(spark, warehouse):
    columns = (
        "id % 500 AS user_id",
        "string(pmod(hash(id), 1000)) AS song_id",
        "id AS start_time",
    )
    history_df = recommendations.listening_history(
        spark.range(10_000).selectExpr(*columns)
    )
    model = recommendations.train(warehouse, history_df)
    with shuffled(spark) as shuffle_metrics:
        assert materialize(recommendations.recommend(model, history_df)).count() == 5000
    # Expanding the links yields about 850 candidate songs for each of the 500 users.
    assert 0 < shuffle_metrics.rows < 350_000


def test_scores_above_threshold_match_dense_matrix_product(spark):
    rng = np.random.default_rng(5)
    num_items = 300
    k = 4
    weights = rng.random((num_items, num_items)) ** 12 * (
        rng.random((num_items, num_items)) < 0.3
    )
    interactions = rng.random((80, num_items)) < rng.uniform(0.02, 0.9, (80, 1)) ** 3
    interactions[:, 0] = True
    weight_sums = interactions @ weights
    scores = np.where(
        interactions | (weight_sums == 0),
        -1,
        weight_sums + 1e-4 / np.arange(1, num_items + 1),
    )
    thresholds = np.sort(scores)[:, -k] * rng.choice([0, 0.5, 0.999, 1.2], 80)

    user_items = [
        (np.flatnonzero(item_mask) + 1).tolist() for item_mask in interactions
    ]
    users = pa.table({"user_id": range(80), "items": user_items, "floor": thresholds})
    source, target = weights.nonzero()
    links = pa.table(
        {"source": source + 1, "target": target + 1, "weight": weights[weights > 0]}
    )
    result_df = top_linked_items(
        *map(spark.createDataFrame, (users, links)), k, 1e-4, rows_per_block=3000
    )
    top_k_pdf = result_df.toPandas().sort_values("score").groupby("user_id").tail(k)
    expected = [
        (user, int(item) + 1, float(row[item]))
        for user, row in enumerate(scores)
        for item in np.argsort(row)[-k:]
        if row[item] >= thresholds[user]
    ]
    assert_same_rows(top_k_pdf.itertuples(index=False), expected)
