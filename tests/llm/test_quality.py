"""Tests for the quality classifier's held-out accuracy and weighted k-NN voting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from playmart.llm import quality
from playmart.llm.corpus import in_fold, read_table
from playmart.llm.queries import QUALITY_HOLDOUT, quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    make_df,
    generate_text,
    with_clashing_columns,
)


def shouted(seed: int) -> str:
    """Generate synthetic low-quality text in uppercase with exclamation marks."""
    return generate_text(seed, 80).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    docs = [
        (doc_id, generate_text(doc_id, 80) if doc_id % 2 else shouted(doc_id))
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)]
    docs += [docs[0], (60, None), (61, "unrated"), (None, "no id")]
    labels += [labels[1], (60, 1), (61, None), (None, 1), (99, 0)]
    training_dfs = make_df(spark, "documents", docs), make_df(spark, "labels", labels)
    return quality.fit_quality_model(*map(with_clashing_columns, training_dfs))


def test_recall_on_held_out_documents(spark, large_data_dir):
    scored_df = quality_scores(spark, large_data_dir).filter("held_out")
    is_correct = (col("predicted") == col("quality")).cast("double")
    labelled_df = scored_df.join(read_table(spark, large_data_dir, "labels"), "doc_id")
    recall = dict(labelled_df.groupBy("quality").agg(avg(is_correct)).collect())
    assert recall[1] >= 0.995 and recall[0] >= 0.98


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    flipped_label = when(in_fold(*QUALITY_HOLDOUT), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = (
        read_table(spark, data_dir, "labels").select("doc_id", flipped_label).collect()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    flipped_dir = write_corpus_folder(tmp_path, documents=docs, labels=labels)
    assert (
        quality_scores(spark, flipped_dir).collect()
        == quality_scores(spark, data_dir).collect()
    )


def test_training_drops_invalid_and_duplicate_examples(model):
    assert model.labels.tolist() == [0, 1] * 30


def test_scores_match_brute_force_cosine_knn(model):
    texts = pa.array(
        [f"{generate_text(seed, 10 * seed)} {shouted(seed)}" for seed in range(1, 20)]
    )
    for term_weights, score in zip(
        quality.compute_term_weights(texts), model.scores(texts).to_pylist()
    ):
        similarities = model.examples @ ((term_weights - model.centre) @ model.basis)
        nearest = np.argsort(similarities)[-quality.NUM_NEIGHBOURS :]
        weights = similarities[nearest].clip(0)
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=weights)
        )


def test_vote_includes_all_tied_neighbours(spark):
    docs_df = make_df(
        spark, "documents", enumerate([generate_text(1, 50)] * 4 + [shouted(2)])
    )
    labels_df = make_df(spark, "labels", enumerate([1, 1, 1, 0, 0]))
    model_with_ties = quality.fit_quality_model(docs_df, labels_df, neighbours=1)
    assert model_with_ties.scores(pa.array([generate_text(1, 50)])).to_pylist() == [
        pytest.approx(0.75)
    ]


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    mixed_quality_text = " ".join([generate_text(1, 3_000), *map(shouted, range(700))])
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(7, 100),
        generate_text(7, 100),
        mixed_quality_text,
    ]
    docs_df = with_clashing_columns(
        make_df(spark, "documents", ((None, text) for text in texts))
    )
    scores = [row.score for row in quality.score_quality(docs_df, model).collect()]
    assert scores[:3] == [0, 0, 0] and scores[-3:] == [1, 1, 0]
    assert all(0 <= score <= 1 for score in scores)
    expected = [row for row, score in zip(docs_df.collect(), scores) if score >= 0.5]
    assert quality.filter_by_quality(docs_df, model).collect() == expected


def test_training_sample_is_capped_at_max_examples(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    assert (
        len(quality.fit_quality_model(docs_df, labels_df, max_examples=25).examples)
        == 25
    )


def test_handles_empty_tables(spark, tmp_path):
    assert quality_scores(spark, write_corpus_folder(tmp_path)).isEmpty()
    unlabelled_dir = write_corpus_folder(
        tmp_path, documents=[(1, "some words"), (2, "")]
    )
    assert [row.score for row in quality_scores(spark, unlabelled_dir).collect()] == [
        0.5,
        0,
    ]
