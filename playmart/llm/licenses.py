"""License detection using n-gram matching and diagonal voting.

Each document's word n-grams are hashed and joined to an index of template n-grams. Each hit votes
for a *diagonal*: its document position minus its template position. An exact match puts all its
votes on one diagonal, while each inserted or deleted word shifts the remaining votes to an adjacent
one, so nearby diagonals are merged into candidate spans. Candidates with enough votes are then
verified by their word-level edit distance to the template.

Hits at either end of an exactly matching run include as much context as an approximate match could
cover, and the final span is the range of those words closest to the template. Full texts are
therefore read once and never shuffled, and no group is larger than one document's hits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playmart.llm.columns import ascii_lower, fingerprint, null_to_empty
from playmart.llm.license_templates import TEMPLATES, Template
from playmart.operators.joins import lookup_join
from playmart.runtime.scratch import materialize

# Matches a word in lowercased text: a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
# Maximum number of words inserted or deleted at a single position in a span.
MAX_DIAGONAL_DRIFT = 12
# Limits the size of the broadcast index, which has one row per template word.
MAX_TEMPLATE_WORDS = 500_000

_SPAN_COLUMNS = ("first_word", "last_word", "edits")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified ``spans`` in text order for each row.

    Each span has zero-based ``first_word`` and ``last_word`` offsets, the ``template`` index and
    ``label``, and a ``similarity`` of one minus the fraction of edited words. Matching is
    case-insensitive for ASCII only. Spans from different templates may overlap.

    Null and empty texts have no words or spans. Texts are scanned in full regardless of length.
    Duplicate rows and rows with null or duplicate ids each get the result for their own text.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces empty output.
    """
    templates_df = _tokenize_templates(docs.sparkSession, templates, ngram_size)
    match_results = materialize(_match_ngrams(docs, templates_df, ngram_size))
    hits = match_results.filter(col("template").isNotNull())
    spans = _verified(
        _merge_diagonals(_group_hits_by_diagonal(hits)), templates_df, ngram_size
    )
    sorted_spans = sort_array(collect_set("span")).alias("spans")
    spans_by_doc = materialize(spans.groupBy("key").agg(sorted_spans))

    doc_rows = match_results.filter(col("template").isNull()).select(
        "key", "doc_id", "n_words"
    )
    empty_spans = array().cast(spans_by_doc.schema["spans"].dataType)
    return lookup_join(doc_rows, spans_by_doc, ["key"], "left").select(
        "doc_id", "n_words", coalesce("spans", empty_spans).alias("spans")
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return one row per template with its index, label, words and maximum edit distance."""
    rows = []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if len(words) < ngram_size:
            raise ValueError(
                f"the template {template.text!r} has fewer than {ngram_size} words"
            )
        rows.append(
            {
                "template": template_id,
                "label": template.label,
                "words": words,
                "max_edits": len(words)
                - math.ceil(round(template.min_similarity * len(words), 9)),
            }
        )
    if not 0 < sum(len(row["words"]) for row in rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _explode_ngrams(df: DataFrame, ngram_size: int, first: int) -> DataFrame:
    """Return one row per ``position``, starting at ``first``, with its n-gram hash in ``gram``."""
    last = greatest(size("words") - ngram_size, lit(first))
    ngram_words = (
        get("words", col("position") + offset) for offset in range(ngram_size)
    )
    positions = df.withColumn("position", explode(sequence(lit(first), last)))
    return positions.withColumn(
        "gram", when(col("position") >= 0, xxhash64(*ngram_words))
    )


def _match_ngrams(
    docs: DataFrame, templates_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Return all template n-gram hits, plus one sentinel row per document with a null template."""
    position = col("position")
    prev_word = get("words", position - 1)
    next_word = get("words", position + ngram_size)
    template_index = _explode_ngrams(templates_df, ngram_size, first=0).select(
        "gram",
        "template",
        "max_edits",
        position.alias("template_position"),
        prev_word.alias("before"),
        next_word.alias("after"),
        _max_unmatched_words(position, ngram_size).alias("lead"),
        _max_unmatched_words(size("words") - ngram_size - position, ngram_size).alias(
            "trail"
        ),
    )
    words = regexp_extract_all(ascii_lower(null_to_empty("text")), lit(WORD_PATTERN), 0)
    tokenized = docs.select(
        fingerprint("doc_id", "text").alias("key"), "doc_id", words.alias("words")
    )
    left_context_size = when(prev_word == col("before"), 0).otherwise(col("lead"))
    right_context_size = when(next_word == col("after"), 0).otherwise(col("trail"))
    start = greatest(position - left_context_size, lit(0))
    end = position + ngram_size + right_context_size
    snippet = struct(
        start.alias("start"), F.slice("words", start + 1, end - start).alias("words")
    )
    is_hit = col("template").isNotNull()
    return (
        _explode_ngrams(tokenized, ngram_size, first=-1)
        .join(broadcast(template_index), "gram", "left")
        .filter(is_hit | (col("position") < 0))
        .withColumn("n_words", size("words").cast("long"))
        .withColumn("piece", when(is_hit, snippet))
        .drop("words", "gram", "before", "after", "lead", "trail")
    )


def _max_unmatched_words(remaining: Column, ngram_size: int) -> Column:
    """Return how many words a match can extend without a hit, given ``remaining`` template words."""
    return least(remaining + col("max_edits"), ngram_size * col("max_edits")).cast(
        "int"
    )


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    diagonal = (col("position") - col("template_position")).alias("diagonal")
    vote = struct("template_position", "piece")
    return hits.groupBy("key", "template", "max_edits", diagonal).agg(
        collect_set(vote).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge the votes of diagonals whose gap is within the allowed insertion or deletion length."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    return (
        diagonals.withColumn("apart", gap > least("max_edits", lit(MAX_DIAGONAL_DRIFT)))
        .withColumn("band", count_if("apart").over(window))
        .groupBy("key", "template", "band")
        .agg(flatten(collect_list("votes")).alias("votes"))
    )


def _verified(
    candidates: DataFrame, templates_df: DataFrame, ngram_size: int
) -> DataFrame:
    # Each edit invalidates at most ``ngram_size`` of a template's n-grams.
    min_votes = size("words") - ngram_size + 1 - ngram_size * col("max_edits")
    filtered_candidates = (
        candidates.join(broadcast(templates_df), "template")
        .filter(size(array_distinct("votes.template_position")) >= min_votes)
        .select("key", "template", "label", "max_edits", "words", "votes.piece")
        .withColumn("length", size("words"))
    )
    span_columns = dict.fromkeys(_SPAN_COLUMNS, lit(None).cast("long"))
    schema = filtered_candidates.drop("words", "piece").withColumns(span_columns).schema
    similarity = (1 - col("edits") / col("length")).alias("similarity")
    span = struct("first_word", "last_word", "template", "label", similarity)
    return (
        filtered_candidates.mapInArrow(_add_aligned_spans, schema)
        .filter(col("edits") <= col("max_edits"))
        .select("key", span.alias("span"))
    )


def _add_aligned_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = np.zeros((len(_SPAN_COLUMNS), batch.num_rows), np.int64)
        for row_index, (snippets, template_words) in enumerate(
            zip(batch["piece"], batch["words"])
        ):
            spans[:, row_index] = _find_best_span(
                snippets.as_py(), template_words.as_py()
            )
        passthrough = batch.drop_columns(["words", "piece"])
        yield pa.record_batch(
            [*passthrough.columns, *spans], [*passthrough.schema.names, *_SPAN_COLUMNS]
        )


def _find_best_span(
    snippets: list[dict], template_words: list[str]
) -> tuple[int, int, int]:
    """Return ``(first_word, last_word, edits)`` for the shortest span with minimum edit distance.

    Uses semi-global alignment, with a free start and end in the text (Sellers, 1980). Words outside
    all snippets are too far from any hit to be part of a match and are treated as mismatches.
    """
    words_by_position = {}
    for snippet in snippets:
        words_by_position.update(enumerate(snippet["words"], snippet["start"]))
    offset = min(words_by_position)
    text = np.array(
        [
            words_by_position.get(pos)
            for pos in range(offset, max(words_by_position) + 1)
        ],
        object,
    )

    # Each span word costs 1 and an edit costs more than all words combined, so length breaks ties.
    edit_cost = len(text) + 1
    insertion_costs = np.arange(edit_cost) * (edit_cost + 1)
    costs = np.zeros(edit_cost, np.int64)
    for word in template_words:
        substitution_costs = costs[:-1] + 1 + edit_cost * (text != word)
        costs += edit_cost
        costs[1:] = np.minimum(costs[1:], substitution_costs)
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    end = int(costs.argmin())
    edits, length = divmod(int(costs[end]), edit_cost)
    return offset + end - length, offset + end - 1, edits
