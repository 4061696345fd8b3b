"""Tests that each corpus pipeline stage processes the full output of the previous stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from playmart.llm.corpus import read_table
from playmart.runtime.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    make_df,
    generate_text,
    with_clashing_columns,
)


def test_low_quality_and_duplicate_documents_are_dropped_at_expected_stage(
    spark, tmp_path
):
    # The low-quality documents are synthetic test data.
    low_quality = [
        (n, generate_text(n, 100).replace(" ", "### "), "en", "a") for n in range(40)
    ]
    clean = [(n, generate_text(n, 100), "en", "ab"[n % 2]) for n in range(100, 160)]
    duplicate = (50, clean[0][1], "en", "a")
    near_duplicate = (200, f"{clean[1][1]} more", "en", "a")
    labels = [(row[0], int(row in clean)) for row in low_quality[:30] + clean[:30]]
    folder = write_corpus_folder(
        tmp_path,
        documents=[*low_quality, *clean, duplicate, near_duplicate],
        labels=labels,
    )

    docs_df = read_table(spark, folder, "documents")
    results = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        results.append(docs_df.collect())

    filtered, exact_deduped, near_deduped, mixed, encoded = (
        [row.doc_id for row in rows] for rows in results
    )
    assert sorted(filtered) == [50, *range(100, 160), 200]
    assert sorted(exact_deduped) == [*range(100, 160), 200]
    assert sorted(near_deduped) == [*range(100, 160)]
    word_counts = Counter(row.source for row in results[3] for _ in row.text.split())
    assert word_counts == {"a": 6_000, "b": 3_000}
    assert all(row.n_chars == len(row.text) for row in results[3])
    assert sorted(encoded) == sorted(mixed) and all(
        row.n_tokens >= 100 for row in results[4]
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50_000)),
        (),
    ]
    docs_df = materialize(with_clashing_columns(make_df(spark, "documents", rows)))
    results = [
        stage(spark, docs_df, write_corpus_folder(tmp_path))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    filtered, exact_deduped, near_deduped, mixed, encoded = (
        len(df.collect()) for df in results
    )
    assert (filtered, exact_deduped, near_deduped, encoded) == (
        11,
        8,
        7,
        18,
    ) and 11 < mixed <= 22


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_folder(tmp_path)).isEmpty()
