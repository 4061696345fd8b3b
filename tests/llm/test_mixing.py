"""Tests that data mixing meets its token targets in whole blocks and is deterministic."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from playmart.llm.mixing import DataMixture, MixtureConfig, permute_index
from playmart.llm.queries import source_mix
from playmart.plain_sql import load_sql
from playmart.runtime.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql

WEIGHTS = {"web": 1, "books": 2, None: 9}
RECIPE = MixtureConfig(
    WEIGHTS, total=0.9, max_epochs=2, block_tokens=16, shard_blocks=20
)
SOURCES = ["web"] * 6 + ["books"] * 2 + [None, "unwanted"]
ROWS = [
    (
        n,
        "\n" + " ".join(f"{n}:{position}" for position in range(n % 47)),
        None,
        SOURCES[n % len(SOURCES)],
    )
    for n in range(300)
]


@pytest.fixture(scope="module")
def mix(spark) -> DataMixture:
    return DataMixture(with_clashing_columns(make_df(spark, "documents", ROWS)), RECIPE)


def test_token_targets_match_reference_sql_and_are_met(spark, data_dir, tmp_path):
    edge_case_docs = [
        (n, text, None, "blank" if n < 3 else "Zed")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_docs += [
        (20, generate_text(1, 60_000), None, "éa"),
        (21, generate_text(2, 900)),
    ]
    edge_case_docs += [(22, generate_text(3, 9_000), None, "a")]
    for folder in (data_dir, write_corpus_folder(tmp_path, documents=edge_case_docs)):
        usage_df = source_mix(spark, folder)
        assert_matches_sql(
            usage_df.drop("taken", "source"), load_sql("source_targets"), folder
        )
        assert usage_df.filter(col("taken") > 2 * col("size")).isEmpty()
        for _, target, sampled_tokens in (
            usage_df.groupBy("source", "target").sum("taken").collect()
        ):
            assert abs(sampled_tokens - target) <= 0.5


def test_blocks_are_full_and_shards_have_equal_size_and_multiple_sources(mix):
    blocks = defaultdict(list)
    for segment in mix.blocks().collect():
        positions = range(segment.block_offset, segment.block_offset + segment.n_tokens)
        blocks[segment.shard, segment.source, segment.slot] += positions
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in blocks.values()
    )
    partial_block_counts = Counter(
        source for (_, source, _), positions in blocks.items() if len(positions) != 16
    )
    assert max(partial_block_counts.values()) <= RECIPE.max_epochs

    shard_sizes = Counter(shard for shard, _, _ in blocks)
    for shard in range(len(shard_sizes) - 1):
        assert shard_sizes[shard] == RECIPE.shard_blocks
        assert (
            len({source for block_shard, source, _ in blocks if block_shard == shard})
            > 1
        )


def test_documents_and_blocks_contain_the_same_tokens(mix):
    planned_tokens = Counter(
        f"{segment.doc_id}:{segment.first_token + offset}"
        for segment in mix.blocks().collect()
        for offset in range(segment.n_tokens)
    )
    rows = mix.documents().collect()
    assert (
        Counter(token for row in rows for token in row.text.split()) == planned_tokens
    )
    assert {(row.key, row.spans) for row in rows} == {("my key", "my spans")}

    repeat_counts = defaultdict(set)
    for _, text, _, source in ROWS:
        repeat_counts[source].update(planned_tokens[token] for token in text.split())
    assert repeat_counts == {"web": {0, 1}, "books": {2}, None: {2}, "unwanted": {0}}
    assert all(row.text == ROWS[row.doc_id][1] for row in rows if row.source != "web")


def test_blocks_are_independent_of_partitioning_and_row_order(shuffling_spark, mix):
    with overridden(shuffling_spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_blocks = (
            DataMixture(make_df(shuffling_spark, "documents", reversed(ROWS)), RECIPE)
            .blocks()
            .collect()
        )
    assert Counter(rerun_blocks) == Counter(mix.blocks().collect())


def test_duplicate_rows_and_null_ids_count_as_separate_documents(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d e f")]
    mixture = DataMixture(
        make_df(spark, "documents", rows), MixtureConfig([1], total=5, max_epochs=2)
    )
    assert sorted(row.taken for row in mixture.usage().collect()) == [2, 4, 4, 6]
    assert Counter(row[:2] for row in mixture.documents().collect()) == Counter(
        rows * 2
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert source_mix(spark, write_corpus_folder(tmp_path)).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutations_are_bijective_and_differ_by_key(spark, size):
    permutation_cols = (permute_index(col("id"), lit(size), lit(key)) for key in "ab")
    first, second = zip(*spark.range(size).select(*permutation_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert sum(left == right for left, right in zip(first, second)) <= 5
