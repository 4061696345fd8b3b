"""Tests that exact deduplication keeps state across batches and restarts and handles collisions."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from playmart.llm.corpus import read_table
from playmart.llm.exact_duplicates import (
    DuplicateIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from playmart.llm.queries import exact_copies
from playmart.plain_sql import load_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    make_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql


def test_duplicate_groups_match_reference_sql(
    spark, shuffling_spark, data_dir, tmp_path
):
    long_text = generate_text(1, 100_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one ", "Éa", "éa", "ÉA"]
    texts += [long_text, long_text.upper(), f"{long_text}."]
    edge_case_dir = write_corpus_folder(tmp_path, documents=enumerate(texts))
    for session, folder in ((spark, data_dir), (shuffling_spark, edge_case_dir)):
        assert_matches_sql(
            exact_copies(session, folder), load_sql("exact_copy_groups"), folder
        )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = make_df(
        spark, "documents", enumerate(["ab", "cd", "AB", "ef", "cd", "longer"])
    )
    decisions = find_exact_duplicates(
        docs, digest=lambda text: length(text).cast("string")
    )
    actual = sorted(row[:3] for row in decisions.collect())
    assert actual == [(0, 2, 2), (1, 4, 2), (2, 2, 2), (3, 3, 1), (4, 4, 2), (5, 5, 1)]


def test_state_persists_across_batches_and_crash_recovery(spark, tmp_path, monkeypatch):
    source_dir = tmp_path / "source"
    state_dir = tmp_path / "state"
    source_dir.mkdir()
    pq.write_table(table("documents", [(1, "a"), (9, "b")]), source_dir / "0.parquet")
    pq.write_table(table("documents", [(2, "A"), (3, "c")]), source_dir / "1.parquet")
    log_changes = DuplicateIndex._log_changes

    def log_changes_then_fail(index, entries, batch_id):
        log_changes(index, entries, batch_id)
        if batch_id == 1:
            raise OSError("the job is lost before it saves its progress")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DuplicateIndex, "_log_changes", log_changes_then_fail)
        DuplicateIndex(spark, str(source_dir), str(state_dir)).catch_up(
            files_per_batch=1
        )

    pq.write_table(
        table("documents", [(4, "a"), (5, "b")]), source_dir / "restored.parquet"
    )
    os.utime(source_dir / "restored.parquet", (1e9, 1e9))
    index = DuplicateIndex(spark, str(source_dir), str(state_dir))
    index.catch_up()
    actual = index.decisions().select("doc_id", "keeper.doc_id", "copies").collect()
    expected = [(1, 4, 3), (2, 4, 3), (3, 3, 1), (4, 4, 3), (5, 9, 2), (9, 9, 2)]
    assert sorted(map(tuple, actual)) == expected
    assert (
        "RocksDBStateStoreProvider"
        in (state_dir / "progress/registering/offsets/0").read_text()
    )


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (1, "A"),
        (None, "a"),
        (2, "b"),
        (None, None),
        (None, None),
    ]
    docs = with_clashing_columns(make_df(spark, "documents", rows))
    deduplicated = drop_exact_duplicates(docs).collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        [(2, "a"), (2, "b"), (None, None)]
    )
    assert all(row in docs.collect() for row in deduplicated)


def test_respects_filter_on_file_backed_input(spark, tmp_path):
    docs = read_table(
        spark,
        write_corpus_folder(tmp_path, documents=[(1, "a"), (2, "a")]),
        "documents",
    )
    (row,) = find_exact_duplicates(docs.filter("doc_id = 1")).collect()
    assert row[:4] == (1, 1, 1, True)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert exact_copies(spark, write_corpus_folder(tmp_path)).isEmpty()
