"""Document language identification with a string kernel.

The kernel counts the character n-grams of length up to ``MAX_NGRAM_SIZE`` shared by two texts,
normalized so that a text's kernel with itself is 1. The Nystrom approximation represents each text
by its kernel values against a few *landmark* texts, and a one-vs-rest ridge regression is fitted
for each language. Tasks accumulate the normal equations, whose size depends only on the landmarks.
Documents are scored in batches without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, lit, right, xxhash64

from playmart.llm.blocks import (
    list_array_to_matrix,
    make_batched_udf,
    matrix_to_list_array,
)
from playmart.operators.ranking import top_per_group
from playmart.runtime.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
# Maximum number of training documents per language.
EXAMPLES_PER_LANGUAGE = 900
NUM_LANDMARKS = 256
RIDGE_PENALTY = 0.01
# Limits the size of the training sample, the landmark set and the broadcast weights.
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_FEATURE_HASH_BITS = 15
# An odd multiplier close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Also train on a suffix of this length from each example to improve accuracy on short texts.
_EXCERPT_CHARACTERS = 40


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier holding the ``languages`` and their weights for each n-gram hash bucket.

    Each regression output is a weighted sum of kernel values against the landmarks. This is linear
    in the n-gram features, so landmarks are multiplied into the weights once rather than per text.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the highest-scoring language and its normalized score for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        if self.languages and has_letter.true_count:
            raw_scores = vectorize_texts(texts.filter(has_letter)) @ self.weights
            clipped_scores = np.maximum(raw_scores, 1e-9, dtype=np.float64)
            mask = has_letter.to_numpy(zero_copy_only=False)
            predictions[mask] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[mask] = clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    num_landmarks: int = NUM_LANDMARKS,
    ridge_penalty: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from the full ``text`` of a document.

    Up to ``examples_per_language`` documents per language are sampled by a hash of ``doc_id`` and
    text. ``num_landmarks`` is split evenly across languages, with at least one each. Rows with a
    null language or no letters are excluded, and duplicate rows count once. Raises ``ValueError``
    if there are more than ``MAX_LANGUAGES`` languages.
    """
    languages, examples = _sample_examples(docs, examples_per_language)
    if not languages:
        return LanguageModel([], np.zeros((1 << _FEATURE_HASH_BITS, 0), np.float32))
    landmarks = _select_landmarks(examples, max(num_landmarks, len(languages)))
    vectors = _normalize_rows(np.unpackbits(landmarks, axis=1))
    gram_matrix, rhs = np.hsplit(
        _build_normal_equations(examples, landmarks, languages), [len(landmarks)]
    )
    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge_penalty * (vectors @ vectors.T), rhs, rcond=1e-9
    )[0]
    return LanguageModel(languages, vectors.T @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, predicted from each row's full ``text``.

    Null texts and texts without letters get ``UNDETERMINED`` with score 0, as do all texts if the
    model is empty. Ties go to the language that sorts first. Existing ``lang_pred`` and ``score``
    columns are overwritten. Duplicate rows, null ids, extra columns and empty input pass through.
    """
    predict_udf = make_batched_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double", 64
    )
    fields = {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    return docs.withColumn("lang_pred", predict_udf("text")).withColumns(fields)


def vectorize_texts(texts: pa.Array) -> np.ndarray:
    """Return one L2-normalized row per text; the dot product of two rows is their kernel value."""
    return _normalize_rows(_hash_ngrams(texts))


def _hash_ngrams(texts: pa.Array) -> np.ndarray:
    """Return one binary row per lowercased text, with a 1 in the hash bucket of each n-gram."""
    features = np.zeros((len(texts), 1 << _FEATURE_HASH_BITS), np.uint8)
    for row, text in zip(features, texts.to_numpy(zero_copy_only=False)):
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(MAX_NGRAM_SIZE):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            row[(hashes >> (32 - _FEATURE_HASH_BITS)).astype(np.intp)] = 1
    return features


def _normalize_rows(features: np.ndarray) -> np.ndarray:
    vectors = features.astype(np.float32)
    vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True))
    return vectors


def _sample_examples(docs: DataFrame, per_language: int) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and their examples, with ``lang``, ``text`` and rank ``place``."""
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER)).select(
        "lang", xxhash64("doc_id", "text").alias("draw"), "text"
    )
    hashes = materialize(labelled.select("lang", "draw").distinct())
    counts = hashes.groupBy("lang").count()
    languages = sorted(row.lang for row in counts.limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be learned")
    # Hashes are uniform, so each estimates its own rank. Only the lowest need ranking in one task.
    approx_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates = hashes.join(broadcast(counts), "lang").filter(
        approx_rank <= 2 * per_language + 30
    )
    sampled_keys = materialize(
        top_per_group(candidates.drop("count"), ["lang"], ["draw"], per_language)
    )
    examples = labelled.join(broadcast(sampled_keys), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )
    return languages, materialize(examples)


def _select_landmarks(examples: DataFrame, num_landmarks: int) -> np.ndarray:
    """Return bit-packed n-gram features of the first examples, taken round-robin by language."""
    pack_features_udf = make_batched_udf(
        examples.sparkSession,
        lambda texts: matrix_to_list_array(
            np.packbits(_hash_ngrams(texts), axis=1).view(np.int8)
        ),
        "array<tinyint>",
    )
    landmark_keys = (
        examples.select("place", "lang").orderBy("place", "lang").limit(num_landmarks)
    )
    landmarks = examples.join(broadcast(landmark_keys), ["place", "lang"])
    table = landmarks.select(
        "place", "lang", pack_features_udf("text").alias("slots")
    ).toArrow()
    sorted_table = table.sort_by([("place", "ascending"), ("lang", "ascending")])
    return list_array_to_matrix(sorted_table["slots"]).view(np.uint8)


def _build_normal_equations(
    examples: DataFrame, landmarks: np.ndarray, languages: list[str]
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for the examples' kernel matrix ``K`` and one-hot labels ``Y``."""
    num_columns = len(landmarks) + len(languages)

    def compute_kernels(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            vectorize_texts(texts) @ _normalize_rows(np.unpackbits(landmarks, axis=1)).T
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(landmarks), num_columns))
        for batch in batches:
            kernels = list_array_to_matrix(pa.chunked_array([batch["kernels"]])).astype(
                np.float64
            )
            class_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            sums += kernels.T @ np.hstack(
                [kernels, np.eye(len(languages))[class_indices]]
            )
        if sums.any():
            yield pa.record_batch(
                [np.arange(len(sums)), matrix_to_list_array(sums)], ["landmark", "sums"]
            )

    def merge_sums(partial_sums: pa.Table) -> pa.Table:
        sums = list_array_to_matrix(partial_sums["sums"]).sum(axis=0, keepdims=True)
        return pa.table(
            [partial_sums["landmark"][:1], matrix_to_list_array(sums)],
            ["landmark", "sums"],
        )

    excerpt = right("text", lit(_EXCERPT_CHARACTERS))
    texts = examples.select("lang", explode(array("text", excerpt)).alias("text"))
    kernel_udf = make_batched_udf(
        examples.sparkSession, compute_kernels, "array<float>"
    )
    features = materialize(
        texts.select("lang", kernel_udf("text").alias("kernels")).hint("rebalance")
    )
    schema = "landmark bigint, sums array<double>"
    by_landmark = features.mapInArrow(compute_partial_sums, schema).groupBy("landmark")
    return list_array_to_matrix(
        by_landmark.applyInArrow(merge_sums, schema)
        .toArrow()
        .sort_by("landmark")["sums"]
    )
