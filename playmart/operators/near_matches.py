"""Fuzzy joins that find every match without comparing all pairs in a group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    desc,
    explode,
    expr,
    least,
    length,
    levenshtein,
    lit,
    rint,
    struct,
    substr,
    when,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.operators.relational import union_by_name
from playmart.runtime.scratch import materialize

MAX_EDITS = 2
LARGE_BLOCK_THRESHOLD = 32

_NUM_SEGMENTS = 5
_SIGNATURE, _REST = "_signature", "_rest"


def join_nearest_value(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[Column],
    value_col: str,
    label_col: str,
    tolerance: float,
) -> DataFrame:
    """Add the ``label_col`` of the candidate nearest in ``value_col``, and the distance as ``gap``.

    Only candidates with equal ``keys`` and a gap of at most ``tolerance`` match. Unmatched rows
    are dropped, and ties go to the smallest label. Both sides are sorted together within narrow
    value buckets, so each row is compared only with its two neighbouring candidates.
    """
    key_names = [f"_key{i}" for i in range(len(keys))]
    named_keys = dict(zip(key_names, keys))
    bucket_width = 4 * tolerance
    margin = 1.25 * tolerance

    def get_bucket(offset: float) -> Column:
        return rint((col(value_col) + offset) / bucket_width)

    bucketed_candidates = (
        candidates.withColumns(named_keys)
        .groupBy(*key_names, value_col)
        .agg(struct(value_col, F.min(label_col).alias(label_col)).alias("_candidate"))
        .withColumn(
            "_band",
            explode(array_distinct(array(get_bucket(-margin), get_bucket(margin)))),
        )
    )
    bucketed_rows = df.withColumns({**named_keys, "_band": get_bucket(0)})

    bucket_window = Window.partitionBy(*key_names, "_band")
    with_neighbours = union_by_name([bucketed_rows, bucketed_candidates]).withColumns(
        {
            "_below": F.max("_candidate").over(bucket_window.orderBy(value_col)),
            "_above": F.min("_candidate").over(bucket_window.orderBy(desc(value_col))),
        }
    )

    def match_neighbour(neighbour_col: str) -> Column:
        gap = F.abs(col(neighbour_col)[value_col] - col(value_col))
        return when(
            gap <= tolerance,
            struct(gap.alias("gap"), col(neighbour_col)[label_col].alias(label_col)),
        )

    nearest = least(match_neighbour("_below"), match_neighbour("_above"))
    matched = with_neighbours.filter(col("_candidate").isNull() & nearest.isNotNull())
    return matched.select(
        *df.columns, nearest[label_col].alias(label_col), nearest["gap"].alias("gap")
    )


def join_within_two_edits(
    df: DataFrame,
    candidates: DataFrame,
    key: str,
    text_col: str,
    candidate_text_col: str,
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Join rows to candidates with the same ``key`` whose text is at most two edits away.

    The edit ``distance`` is computed only for :func:`signature_matches`; pairs may be duplicated.
    ``large_block_threshold`` affects only the blocking strategy, not the result.
    """
    pairs = signature_matches(
        df, candidates, key, text_col, candidate_text_col, large_block_threshold
    )
    distance = levenshtein(text_col, candidate_text_col, MAX_EDITS)
    return pairs.withColumn("distance", distance).filter(col("distance") >= 0)


def signature_matches(
    df: DataFrame,
    candidates: DataFrame,
    key: str,
    text_col: str,
    candidate_text_col: str,
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return a superset of the row-candidate pairs that share ``key`` and are within two edits.

    Two edits leave at least three of a candidate's five segments intact. Candidates are indexed by
    each segment triple, and a row probes the triples that could be intact in its own text. Texts
    in an oversized block differ only in the other two segments, so those are split recursively.
    """
    edited_segments = list(combinations(range(_NUM_SEGMENTS), MAX_EDITS))
    index_patterns = [(first, second, 0, 0) for first, second in edited_segments]
    probe_patterns = [
        (first, second, length_delta, shift)
        for first, second in edited_segments
        for length_delta in range(-MAX_EDITS, MAX_EDITS + 1)
        # Segments between the edited ones shift by the first edit's change in length.
        for shift in ((0,) if second == first + 1 else (-1, 0, 1))
        if second == first + 1 or abs(length_delta - shift) <= 1
    ]
    probes, index = (
        side.select(
            struct("*").alias(name),
            xxhash64(key).alias(_SIGNATURE),
            side[side_text_col].alias(_REST),
        )
        for side, name, side_text_col in (
            (df, "row", text_col),
            (candidates, "candidate", candidate_text_col),
        )
    )
    pairs_by_level = []
    while True:
        index = _with_signatures(materialize(index), index_patterns)
        probes = _with_signatures(materialize(probes), probe_patterns)
        block_sizes = (
            index.filter(length(_REST) > MAX_EDITS).groupBy(_SIGNATURE).count()
        )
        large_blocks = materialize(
            block_sizes.filter(col("count") > large_block_threshold).select(_SIGNATURE)
        )
        if large_blocks.isEmpty():
            break
        small_block_index = lookup_join(index, large_blocks, [_SIGNATURE], "left_anti")
        pairs_by_level.append(probes.drop(_REST).join(small_block_index, _SIGNATURE))
        index, probes = (
            lookup_join(side, large_blocks, [_SIGNATURE]) for side in (index, probes)
        )

    pairs = union_by_name([*pairs_by_level, probes.drop(_REST).join(index, _SIGNATURE)])
    candidate_cols = (
        col("candidate")[name].alias(name) for name in candidates.drop(key).columns
    )
    return pairs.filter(col("row")[key] == col("candidate")[key]).select(
        "row.*", *candidate_cols
    )


def _with_signatures(
    df: DataFrame, patterns: Sequence[tuple[int, int, int, int]]
) -> DataFrame:
    """Hash all segments into the signature except ``first`` and ``second``, the new ``_REST``.

    Segment boundaries are those of an original that is ``length_delta`` characters shorter.
    """
    patterns_sql = ", ".join(
        f"named_struct('_first', {first}, '_second', {second}, '_growth', {length_delta}, "
        f"'_shift', {shift})"
        for first, second, length_delta, shift in patterns
    )
    text = col(_REST)
    expanded = df.select(
        "*", length(text).alias("_length"), expr(f"inline(array({patterns_sql}))")
    )
    original_length = col("_length") - col("_growth")
    first = col("_first")
    second = col("_second")

    def get_segment_start(segment: Column) -> Column:
        return (segment * original_length / _NUM_SEGMENTS).cast("int")

    boundaries = [
        lit(0),
        get_segment_start(first),
        get_segment_start(first + 1) + col("_shift"),
        get_segment_start(second) + col("_shift"),
        get_segment_start(second + 1) + col("_growth"),
        col("_length"),
    ]

    def slice_text(start: int, end: int) -> Column:
        return substr(text, boundaries[start] + 1, boundaries[end] - boundaries[start])

    signature = xxhash64(
        _SIGNATURE,
        original_length,
        first,
        second,
        slice_text(0, 1),
        slice_text(2, 3),
        slice_text(4, 5),
    )
    remainder = when(boundaries[2] == boundaries[3], slice_text(1, 4)).otherwise(
        concat(slice_text(1, 2), slice_text(3, 4))
    )
    hashed = expanded.filter(original_length >= 0).withColumns(
        {_SIGNATURE: signature, _REST: remainder}
    )
    return hashed.select(*df.columns)
