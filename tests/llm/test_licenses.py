"""Tests that licence scans find all key phrases and fuzzy-match lightly edited notices."""

from __future__ import annotations

import pytest

from playmart.llm.license_templates import Template
from playmart.llm.licenses import scan_licenses
from playmart.llm.queries import document_licenses
from playmart.plain_sql import load_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql

# A synthetic notice of 40 distinct words.
NOTICE = [f"term{number}" for number in range(40)]


def test_key_phrases_match_reference_sql(spark, data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc",
        "CC-BY-NC cc_by_nc, cc by cc by nc",
        "Under the MIT\nLicense or the Apache License, Version 2.0",
        "under the mit licenses; under the the mit license; écc by nc; under the MİT license",
        "under the mit apache license version 20",
        f"{generate_text(1, 60_000)} under the MIT license",
    ]
    for folder in (data_dir, write_corpus_folder(tmp_path, documents=enumerate(texts))):
        scanned = document_licenses(spark, folder)
        key_phrase_matches = scanned.drop("labels", "score", "spans")
        assert_matches_sql(key_phrase_matches, load_sql("key_phrase_places"), folder)
        for row in scanned.collect():
            assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    variants = {
        "verbatim": NOTICE,
        "inserted": [*NOTICE[:20], "two", "more", *NOTICE[20:]],
        "deleted": NOTICE[:10] + NOTICE[13:],
        "replaced closely": [*NOTICE[:10], "x", NOTICE[11], "y", *NOTICE[13:]],
        "twice": NOTICE + NOTICE,
        "half": NOTICE[:20],
        "reordered": NOTICE[:10] + NOTICE[16:22] + NOTICE[10:16] + NOTICE[22:],
    }
    texts = (" ".join(["as", "follows", *words, "end"]) for words in variants.values())
    docs = make_df(spark, "documents", enumerate(texts))
    scanned = scan_licenses(docs, [Template("made-up", " ".join(NOTICE), 0.8)]).orderBy(
        "doc_id"
    )
    spans = [
        [
            (span.first_word, span.last_word, round(span.similarity, 3))
            for span in row.spans
        ]
        for row in scanned.collect()
    ]
    assert dict(zip(variants, spans)) == {
        "verbatim": [(2, 41, 1.0)],
        "inserted": [(2, 43, 0.95)],
        "deleted": [(2, 38, 0.925)],
        "replaced closely": [(2, 41, 0.95)],
        "twice": [(2, 41, 1.0), (42, 81, 1.0)],
        "half": [],
        "reordered": [],
    }


def test_edit_near_notice_boundary_counts_once(spark):
    # Synthetic edited notices, mapped to their expected first and last word positions.
    cases = {
        "This is free and unencumbered software released into public domain": (0, 9),
        "so This is free and unencumbered software released into public domain by me": (
            1,
            10,
        ),
        "so This free and unencumbered software released into the public domain": (
            1,
            10,
        ),
        "This is gratis and unencumbered software released into the public domain": (
            0,
            10,
        ),
        "so This is now free and unencumbered software released into the public domain": (
            1,
            12,
        ),
        "This is free and unencumbered software released into the wide public domain": (
            0,
            11,
        ),
    }
    scanned = scan_licenses(make_df(spark, "documents", enumerate(cases))).orderBy(
        "doc_id"
    )
    spans = [
        [
            (s.first_word, s.last_word, s.label, round(s.similarity, 2))
            for s in row.spans
        ]
        for row in scanned.collect()
    ]
    assert spans == [[(*bounds, "unlicense", 0.91)] for bounds in cases.values()]


def test_unchanged_words_far_from_ngram_hits_do_not_count_as_edits(spark):
    edit_positions = [
        range(2, 24, 3),
        range(8, 30, 3),
        range(16, 38, 3),
        range(2, 27, 3),
    ]
    texts = (
        " ".join("x" if n in positions else word for n, word in enumerate(NOTICE))
        for positions in edit_positions
    )
    docs = make_df(spark, "documents", enumerate(texts))
    scanned = scan_licenses(docs, [Template("made-up", " ".join(NOTICE), 0.8)]).orderBy(
        "doc_id"
    )
    spans = [[tuple(span) for span in row.spans] for row in scanned.collect()]
    assert spans == 3 * [[(0, 39, 0, "made-up", 0.8)]] + [[]]


def test_duplicate_rows_and_shared_or_null_ids_are_scanned_independently(spark):
    rows = [
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "under the mit"),
        (1, "x the mit license"),
    ]
    docs = with_clashing_columns(
        make_df(spark, "documents", [*rows, (None, "a cc by nc")])
    )
    actual = [
        (row.doc_id, row.n_words, len(row.spans))
        for row in scan_licenses(docs).collect()
    ]
    assert sorted(actual, key=str) == [
        (1, 3, 0),
        (1, 3, 1),
        (1, 3, 1),
        (1, 4, 0),
        (None, 4, 1),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert document_licenses(spark, write_corpus_folder(tmp_path)).isEmpty()


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(make_df(spark, "documents"), [Template("mit", "MIT licence")])
