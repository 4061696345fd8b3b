"""Tests that language identification is accurate on held-out data and matches kernel ridge."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from playmart.llm import language
from playmart.llm.corpus import in_fold, read_table
from playmart.llm.queries import LANGUAGE_HOLDOUT, document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    make_df,
    generate_text,
    with_clashing_columns,
)

# Two synthetic languages.
ALPHABETS = {"aa": "abcdefg", "zz": "tuvwxyzé"}
EXAMPLES = [
    (n, generate_text(n, 5, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(6)
]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    ignored_rows = [EXAMPLES[0], (1, "abc", None), (2, None, "xx"), (None, "123", "xx")]
    docs = make_df(spark, "documents", EXAMPLES + ignored_rows)
    return language.fit_language_model(with_clashing_columns(docs))


def test_identifies_held_out_documents_with_masked_labels(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir, "documents")
    masked_lang = when(in_fold(*LANGUAGE_HOLDOUT), "hidden").otherwise(col("lang"))
    folder = write_corpus_folder(
        tmp_path, documents=docs.select("doc_id", "text", masked_lang).collect()
    )
    rows = document_languages(spark, folder).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    texts = ["Bananen für alle", "banana FÜR all"]
    left, right = map(extract_ngrams, texts)
    vectors = language.vectorize_texts(pa.array(texts))
    kernel = len(left & right) / np.sqrt(len(left) * len(right))
    assert vectors[0] @ vectors[1] == pytest.approx(kernel, rel=1e-5)


def test_fit_matches_exact_kernel_ridge_when_all_examples_are_landmarks(model):
    vectors = language.vectorize_texts(pa.array([text for _, text, _ in EXAMPLES]))
    targets = [[label == lang for lang in ALPHABETS] for *_, label in EXAMPLES]
    # Each text equals its own excerpt, so it is fitted twice, which halves the ridge penalty.
    regularised = vectors @ vectors.T + language.RIDGE_PENALTY / 2 * np.eye(
        len(vectors)
    )
    assert model.languages == list(ALPHABETS)
    assert np.allclose(
        model.weights, vectors.T @ np.linalg.solve(regularised, targets), atol=1e-4
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = f"{'abc ' * 30_000}{generate_text(9, 3_000, ALPHABETS['zz'])}"
    texts = [*EDGE_CASE_TEXTS, "badge", "badge", long_text]
    docs = with_clashing_columns(
        make_df(spark, "documents", ((None, text) for text in texts))
    )
    actual = [
        row.lang_pred for row in language.identify_languages(docs, model).collect()
    ]
    assert [lang == "und" for lang in actual] == [
        not any(map(str.isalpha, t or "")) for t in texts
    ]
    assert actual[-3:] == ["aa", "aa", "zz"]


def test_tie_resolves_to_first_language(model):
    zero_model = language.LanguageModel(model.languages, np.zeros_like(model.weights))
    assert zero_model.predict(pa.array(["abc"])).to_pylist() == [
        {"lang_pred": "aa", "score": 0.5}
    ]


def test_handles_empty_and_unlabelled_input(spark, tmp_path):
    assert document_languages(spark, write_corpus_folder(tmp_path)).isEmpty()
    unlabelled_dir = write_corpus_folder(tmp_path, documents=[(1, "some words")])
    assert document_languages(spark, unlabelled_dir).first()[2:] == ("und", 0)
