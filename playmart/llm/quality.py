"""Document quality scoring with a weighted k-nearest-neighbours classifier.

The features are term frequencies in four groups: words, word shapes, distances between repeated
words, and phrase repeat counts. A truncated SVD fitted on the labelled examples projects them to
low-dimensional latent-semantic vectors. The examples are broadcast, and documents are compared
with all of them in batches. Documents are not shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, broadcast, col, xxhash64

from playmart.llm.blocks import (
    list_array_to_matrix,
    make_batched_udf,
    matrix_to_list_array,
)
from playmart.llm.words import TokenizedTexts, shingles, split_words
from playmart.runtime.scratch import materialize

# Maximum number of training examples. They are fitted in one task, at 3 kB each, then broadcast.
MAX_EXAMPLES = 8192
NUM_DIMENSIONS = 32
NUM_NEIGHBOURS = 15
QUALITY_THRESHOLD = 0.5

_WORD_TERMS = 512
_PHRASE_WORDS = 3
# Character classes for the first and last byte of a word. Any other byte counts as lowercase.
_CHARACTER_CLASSES = (
    string.punctuation,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
)
_WORD_LENGTH_BINS = (3, 5, 9)
_WORD_SHAPE_DIMS = (
    len(_CHARACTER_CLASSES) + 1,
    len(_CHARACTER_CLASSES) + 1,
    2,
    len(_WORD_LENGTH_BINS) + 1,
)
# Lower bin edges for word repeat distances and phrase repeat counts.
_BIN_EDGES = (1, 2, 3, 5, 9, 17)
_FITTED_FIELDS = ["centre", "basis", "examples", "labels"]


@dataclass(frozen=True)
class QualityModel:
    """A latent-space projection, with the unit vectors and labels of the training examples."""

    centre: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the mean label of each text's neighbours, weighted by cosine similarity."""
        terms = compute_term_weights(texts)
        scores = np.full(len(texts), QUALITY_THRESHOLD)
        if len(self.labels):
            similarities = (
                _normalize_rows((terms - self.centre) @ self.basis) @ self.examples.T
            )
            kth = -min(self.neighbours, len(self.labels))
            cutoff = np.partition(similarities, kth, axis=1)[:, kth, None]
            text_indices, neighbour_indices = np.nonzero(
                similarities >= np.maximum(cutoff, 0)
            )
            weights = similarities[text_indices, neighbour_indices]
            total_weight = np.bincount(text_indices, weights, len(texts))
            positive_weight = np.bincount(
                text_indices, weights * self.labels[neighbour_indices], len(texts)
            )
            scores[:] = self.labels.mean()
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return pa.array(np.where(terms.any(axis=1), scores, 0.0))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = NUM_DIMENSIONS,
    neighbours: int = NUM_NEIGHBOURS,
) -> QualityModel:
    """Fit a model on the full texts of at most ``max_examples`` labelled documents.

    ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1, and examples are sampled by a hash of
    that id. Null ids and labels, labels without a document and texts without words are excluded.
    Multiple labels for one id are averaged, and duplicate rows count once.
    """

    def fit_svd(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        terms = list_array_to_matrix(examples["terms"])
        centre = terms.mean(axis=0)
        terms = terms - centre
        # The right singular vectors of the term matrix are the eigenvectors of its Gram matrix.
        basis = np.linalg.eigh((terms.T @ terms).astype(np.float64)).eigenvectors[
            :, -dimensions:
        ]
        latent = (terms @ basis.astype(np.float32)).astype(np.float64)
        arrays = (
            centre.astype(np.float64),
            basis,
            _normalize_rows(latent),
            examples["label"].to_numpy(),
        )
        return pa.table(
            [matrix_to_list_array(array.reshape(1, -1)) for array in arrays],
            _FITTED_FIELDS,
        )

    schema = ", ".join(f"{name} array<double>" for name in _FITTED_FIELDS)
    fitted = (
        _sample_examples(docs, labels, max_examples)
        .groupBy()
        .applyInArrow(fit_svd, schema)
    )
    centre, basis, examples, targets = (
        column.combine_chunks().flatten().to_numpy()
        for column in fitted.toArrow().columns
    )
    basis, examples = basis.reshape(-1, dimensions), examples.reshape(-1, dimensions)
    return QualityModel(centre, basis, examples, targets, neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column, from 0 to 1, computed on the full ``text``.

    A null, empty or blank text scores 0. All examples tied for the k-th neighbour are included. A
    text similar to no example gets the mean label, or ``QUALITY_THRESHOLD`` if the model has no
    examples. Duplicate rows, null ids, extra columns and empty input all pass through.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the unchanged rows whose :func:`score_quality` score is at least ``threshold``."""
    return docs.filter(_score_column(docs.sparkSession, model) >= threshold)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of relative term frequencies per feature group, one row per text."""
    words = split_words(texts)
    hashes = words.hashes()
    phrases = shingles(hashes, words.counts, _PHRASE_WORDS)
    feature_groups = (
        (words.owners, (hashes % _WORD_TERMS).astype(np.int64), _WORD_TERMS, None),
        (
            words.owners,
            _encode_word_shapes(words.vocabulary)[words.indices],
            np.prod(_WORD_SHAPE_DIMS),
            None,
        ),
        (
            words.owners,
            np.digitize(_compute_repeat_distances(words), _BIN_EDGES),
            len(_BIN_EDGES) + 1,
            None,
        ),
        (
            phrases.owners,
            np.digitize(phrases.repeats, _BIN_EDGES),
            len(_BIN_EDGES) + 1,
            phrases.repeats,
        ),
    )
    features = []
    for text_indices, term_ids, num_terms, repeats in feature_groups:
        counts = np.bincount(
            text_indices * num_terms + term_ids, repeats, len(texts) * num_terms
        ).reshape(-1, num_terms)
        features.append(
            np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        )
    return np.hstack(features, dtype=np.float32) * (words.counts > 0)[:, None]


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    return make_batched_udf(spark, model.scores, "double")("text")


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``label`` and ``terms`` for at most ``limit`` documents, without shuffling any text."""
    sampled_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    term_weights_udf = make_batched_udf(
        docs.sparkSession,
        lambda texts: matrix_to_list_array(compute_term_weights(texts)),
        "array<float>",
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = materialize(
        labelled.select("doc_id", "label", term_weights_udf("text").alias("terms"))
    )
    non_empty = features.filter(array_max("terms") > 0)
    return non_empty.groupBy("doc_id", "label").agg(F.max("terms").alias("terms"))


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's first and last character class, uppercase flag and length bin as an id."""
    class_by_byte = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_by_byte[list(characters.encode())] = class_id
    lengths = pc.binary_length(vocabulary).to_numpy()
    end_offsets = np.cumsum(lengths)
    word_bytes = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)
    is_upper = pc.utf8_is_upper(vocabulary).cast(pa.int8()).to_numpy()
    first_class = class_by_byte[word_bytes[end_offsets - lengths]]
    last_class = class_by_byte[word_bytes[end_offsets - 1]]
    shape_features = (
        first_class,
        last_class,
        is_upper,
        np.digitize(lengths, _WORD_LENGTH_BINS),
    )
    return np.ravel_multi_index(shape_features, _WORD_SHAPE_DIMS)


def _compute_repeat_distances(words: TokenizedTexts) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in its text, or 0 if none."""
    keys = np.sort(
        (words.indices.astype(np.int64) << 32) | np.arange(len(words.indices))
    )
    word_ids = keys >> 32
    positions = keys & 0xFFFFFFFF
    is_repeat = (np.diff(word_ids) == 0) & (np.diff(words.owners[positions]) == 0)
    distances = np.zeros(len(keys), np.int64)
    distances[positions[1:]] = np.diff(positions) * is_repeat
    return distances


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
