"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from playmart.llm import darts, near_duplicates
from playmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from playmart.llm.queries import near_copies
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    make_df,
    generate_text,
    with_clashing_columns,
)


def weights(text: str | None) -> dict[tuple, float]:
    words = (text or "").lower().encode().split()
    shingle_counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()}


def similarity(left: dict, right: dict) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (sum(left.values()) + sum(right.values()) - overlap)


def reference_clusters(texts: list[str | None]) -> list[int]:
    cluster_ids, shingle_sets = list(range(len(texts))), [
        weights(text) for text in texts
    ]
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and similarity(shingle_sets[a], shingle_sets[b]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_clusters_match_brute_force_on_variants_chains_and_edge_cases(shuffling_spark):
    texts = [
        apply_random_edits(generate_text(1, 200), seed, seed % 8) for seed in range(150)
    ]
    # Sliding windows form a chain: each is similar only to the adjacent windows.
    texts += [
        " ".join(generate_text(2, 600).split()[start : start + 100])
        for start in range(0, 400, 10)
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(seed, seed - 100)}"
        for seed in range(101, 160)
    ]
    # Sharing 80 of 100 shingles meets the similarity threshold; sharing 79 does not.
    texts += [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "la " * 50,
        "la " * 60,
        "la " * 6,
    ]
    texts += [
        generate_text(6, 40_000),
        apply_random_edits(generate_text(6, 40_000), 1, 300),
    ]
    texts += [f"{generate_text(6, 9_000)} {generate_text(7, 9_000)}"]
    random.Random(0).shuffle(texts)

    docs_df = make_df(shuffling_spark, "documents", enumerate(texts))
    cluster_ids = reference_clusters(texts)
    expected = [
        (n, label, cluster_ids.count(label), n == label)
        for n, label in enumerate(cluster_ids)
    ]
    assert sorted(map(tuple, cluster_near_duplicates(docs_df).collect())) == expected


def test_comparisons_are_linear_with_large_clusters_and_shared_boilerplate(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    texts = [
        generate_text(1, 150),
        *(apply_random_edits(generate_text(1, 150), seed, 3) for seed in range(1_000)),
    ]
    texts += [
        f"{generate_text(2, 80)} {generate_text(seed, 30)}"
        for seed in range(1_000, 2_000)
    ]
    # Two more groups share LSH bands with the first cluster, but only one merges with it.
    for base_text in (
        generate_text(1, 175),
        f"{generate_text(1, 120)} {generate_text(3, 30)}",
    ):
        texts += [
            base_text,
            *(apply_random_edits(base_text, seed, 1) for seed in range(2_000, 2_399)),
        ]
    rows = cluster_near_duplicates(
        make_df(spark, "documents", enumerate(texts))
    ).collect()
    assert Counter(row.class_size for row in rows) == {1_401: 1_401, 400: 400, 1: 1_000}
    assert sum(pair_counts) <= 2 * len(texts)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (3, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (9, apply_random_edits(text, 2, 1)),
    ]
    rows += [(3, other_text), (None, "alone"), (None, "alone"), (7, None), (8, "")]
    docs_df = with_clashing_columns(make_df(spark, "documents", rows))
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduped_rows) == {3: 2, None: 1, 7: 1}
    assert all(row in docs_df.collect() for row in deduped_rows) and other_text in [
        row.text for row in deduped_rows
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert near_copies(spark, write_corpus_folder(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "texts",
    [
        (generate_text(1, 300), apply_random_edits(generate_text(1, 300), 1, 10)),
        (generate_text(1, 8), generate_text(1, 6)),
        (f"{generate_text(1, 20)} " * 30, f"{generate_text(1, 20)} " * 2),
        (generate_text(1, 90_000), generate_text(1, 45_000)),
    ],
    ids=["edited", "tiny", "weights differ", "long"],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    exact_jaccard = similarity(*map(weights, texts))
    left, right = (
        darts.build_weighted_shingle_sets(pa.array([text]), 5) for text in texts
    )
    assert darts.compute_weighted_jaccard(left, right)[0] == pytest.approx(
        exact_jaccard
    )
    matches = darts.compute_signatures(left, 4096) == darts.compute_signatures(
        right, 4096
    )
    assert matches.mean() == pytest.approx(exact_jaccard, abs=0.025)
