"""Weighted mixing of corpus sources in fixed-size token blocks.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Sample a source for each slot of each output shard. Sampling is without replacement (multinomial,
   conditioned on each source's total), so sampling variance cannot cause a missed target.
3. Map each source's slots to blocks with a pseudorandom permutation of its blocks. Each epoch uses
   a new permutation, and no block repeats until all blocks have been used.
4. Join slots to blocks by index.

A token is a run of characters other than ASCII whitespace. The plan holds only ids and offsets and
is deterministic given the data and seed, regardless of partitioning. Only partial aggregates are
shuffled by source, and only the list of sources is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from playmart.llm.columns import pack_rows_by_key, fingerprint, null_to_empty
from playmart.operators.joins import enrich, lookup_join
from playmart.runtime.scratch import materialize
from playmart.runtime.session import shuffle_partitions

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_TOKENS = 1024
SHARD_BLOCKS = 4096

_TOKEN_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
_KEY_COLUMNS = ("doc_id", "source", "text")
_SHUFFLE_ROUNDS = 24
_SEQUENCE_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    Attributes:
        weights: A mapping from source to weight, defaulting to 0 for missing sources; or a list of
            weights assigned round-robin to sources sorted by code point, nulls last.
        total: Mixture size as a multiple of the corpus size.
        max_epochs: Maximum number of passes over a source. Any excess is redistributed to the other
            sources by weight. If all are exhausted, the mixture is smaller than requested.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: int = 1
    block_tokens: int = BLOCK_TOKENS
    shard_blocks: int = SHARD_BLOCKS
    seed: int = 0


class DataMixture:
    """A weighted mixture of ``docs``, which must have ``doc_id``, ``source`` and ``text`` columns.

    Each source contributes exactly its target, rounded to whole tokens. Null is a valid source.
    Null, empty and blank texts have no tokens and are never sampled; long texts span multiple
    blocks. Duplicate rows and rows with null or duplicate ids are treated as separate documents.
    Extra columns may have any name. Empty input produces an empty mixture.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig) -> None:
        self._docs = docs
        self._documents = materialize(_measure_documents(docs, config.seed))
        self._sources = materialize(_compute_source_targets(self._documents, config))
        slots = _assign_slots(
            _count_shard_slots(self._sources, config), self._sources, config
        )
        self._pieces = materialize(
            _fill_slots(slots, _pack_documents(self._documents, config.block_tokens))
        )

    def blocks(self) -> DataFrame:
        """Return the contents of each block, with one row per document segment.

        A segment covers ``n_tokens`` tokens of ``doc_id`` starting at ``first_token``. It is placed
        at ``block_offset`` in the block identified by ``source`` and ``slot``, in output ``shard``.
        """
        return self._pieces.select(
            "shard",
            "origin.source",
            "slot",
            "block_offset",
            "doc_id",
            "first_token",
            "n_tokens",
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and tokens ``taken``, with its ``source_size`` and ``target``."""
        sampled_tokens = self._pieces.groupBy("key", "copy").agg(
            F.sum("n_tokens").alias("taken")
        )
        sources = self._sources.select("origin", "source_size", "target")
        return (
            lookup_join(self._documents, sources, ["origin"])
            .join(sampled_tokens, ["key", "copy"], "left")
            .withColumn("taken", coalesce("taken", lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "origin.source")
        )

    def documents(self) -> DataFrame:
        """Return the mixture as rows of ``docs``, one per document and epoch in which it is sampled.

        If an epoch samples only some blocks of a document, ``text`` is trimmed to their tokens.
        """
        spans = sort_array(collect_list(struct("first_token", "n_tokens")))
        spans_by_epoch = self._pieces.groupBy("key", "copy", "epoch").agg(
            when(F.sum("n_tokens") < F.max("size"), spans).alias("spans")
        )
        # Tokens keep their trailing whitespace. Element 1 holds the text's leading whitespace.
        tokens = split(concat(lit(" "), "row.text"), _TOKEN_START_PATTERN)
        is_partial = col("spans").isNotNull()
        token_slices = transform(
            "spans", lambda s: F.slice("tokens", s["first_token"] + 2, s["n_tokens"])
        )
        text = when(is_partial, array_join(flatten(token_slices), "")).otherwise(
            col("row.text")
        )
        return (
            pack_rows_by_key(self._docs, _KEY_COLUMNS)
            .join(spans_by_epoch, "key")
            .withColumn("tokens", when(is_partial, tokens))
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which is bijective for any size
    and needs no lookup table.
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(round_number, *key), size) - value, size)
        should_swap = xxhash64(round_number, greatest(value, partner), *key) < 0
        return when(should_swap, partner).otherwise(value)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _measure_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Compute each row's token count (``size``) and pseudorandom sort key (``draw``).

    Together, ``key`` and ``copy`` uniquely identify the row.
    """
    doc_sizes = docs.select(
        fingerprint(*_KEY_COLUMNS).alias("key"),
        "doc_id",
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("origin"),
        regexp_count(null_to_empty("text"), lit(TOKEN_PATTERN))
        .cast("long")
        .alias("size"),
    )
    chunk_starts, copy_numbers = _chunked_sequence(lit(1), col("count"))
    return (
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .withColumn("run", chunk_starts)
        .select(*doc_sizes.columns, copy_numbers.alias("copy"))
        .withColumn("draw", xxhash64(lit(seed), "key", "copy"))
    )


def _compute_source_targets(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``target``, number of ``slots`` and global offset (``first_ticket``)."""
    size, weight, cap, quota = map(col, ("source_size", "weight", "cap", "quota"))
    global_window = Window.partitionBy()
    by_name = global_window.orderBy(asc_nulls_last("origin.source"))
    by_capacity = global_window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    # Water-filling: compute tokens per unit weight, assuming sources with lower cap/weight are capped.
    # Capping too few or too many sources gives a lower value, so the maximum is the correct one.
    tokens_per_weight = try_divide(
        F.sum(size).over(global_window) * config.total
        - (F.sum(cap).over(by_capacity) - cap),
        F.sum(weight).over(
            by_capacity.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        ),
    )
    num_blocks = _ceil_div(size, config.block_tokens)
    num_slots = _div(quota, size) * num_blocks + _ceil_div(
        quota % size, config.block_tokens
    )
    return (
        documents.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", row_number().over(by_name) - 1)
        .withColumns(
            {"weight": _source_weight(config.weights), "cap": size * config.max_epochs}
        )
        .withColumn("level", coalesce(tokens_per_weight, lit(0.0)))
        .withColumn("target", least(cap, weight * F.max("level").over(global_window)))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("slots", when(size > 0, num_slots).otherwise(0))
        .withColumn("first_ticket", F.sum("slots").over(by_name) - col("slots"))
        .withColumn("tickets", F.sum("slots").over(global_window))
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        source = col("origin.source")
        weight_cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))
    return get(lit([float(value) for value in weights]), col("turn") % len(weights))


def _pack_documents(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one segment per document and ``block``.

    Prefix sums are computed per range of the ``draw`` hash to spread large sources over all tasks.
    """
    range_bits = shuffle_partitions(documents.sparkSession).bit_length() + 1
    bucketed = documents.filter(col("size") > 0).withColumn(
        "range", shiftright("draw", 64 - range_bits)
    )
    size = col("size")
    range_offset = (
        F.sum(size).over(Window.partitionBy("origin").orderBy("range")) - size
    )
    range_sizes = bucketed.groupBy("origin", "range").agg(F.sum(size).alias("size"))
    range_window = Window.partitionBy("origin", "range").orderBy("draw", "key", "copy")

    start = col("start")
    block_start = col("block") * block_tokens
    block_ids = sequence(
        _div(start, block_tokens), _div(start + size - 1, block_tokens)
    )
    segment_start = greatest(start, block_start)
    return (
        bucketed.join(
            range_sizes.select("origin", "range", range_offset.alias("before")),
            ["origin", "range"],
        )
        .withColumn("start", col("before") + F.sum(size).over(range_window) - size)
        .withColumn("block", explode(block_ids))
        .select(
            *("origin", "block", "key", "copy", "doc_id", "size"),
            (segment_start - block_start).alias("block_offset"),
            (segment_start - start).alias("first_token"),
        )
    )


def _count_shard_slots(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Count the slots that each shard samples from each source.

    Each slot has a global index (``ticket``). Permuting these indices samples without replacement.
    """
    chunk_starts, slot_ids = _chunked_sequence(
        col("first_ticket"), col("first_ticket") + col("slots") - 1
    )
    shuffled_index = permute_index(col("ticket"), col("tickets"), lit(config.seed))
    return (
        sources.filter(col("slots") > 0)
        .withColumn("run", chunk_starts)
        .repartition(shuffle_partitions(sources.sparkSession), "run")
        .withColumn("ticket", slot_ids)
        .groupBy("origin", _div(shuffled_index, config.shard_blocks).alias("shard"))
        .count()
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Assign each ``slot`` a ``shard``, a ``block`` and a quota-limited token capacity (``room``)."""
    block_tokens = config.block_tokens
    size, slot, index = map(col, ("source_size", "slot", "index"))
    end = F.sum("count").over(Window.partitionBy("origin").orderBy("shard"))
    slot_ranges = counts.withColumn("end", end)
    num_blocks = _ceil_div(size, block_tokens)
    num_full_blocks = _div(size, block_tokens)
    shuffled_index = permute_index(
        index, num_full_blocks, lit(config.seed), col("origin"), col("epoch")
    )
    # A source's only partial block is last in every epoch, so a slot's token offset is known.
    tokens_used = col("epoch") * size + index * block_tokens
    return (
        enrich(
            slot_ranges, (sources.select("origin", "source_size", "quota"), ["origin"])
        )
        .repartition(shuffle_partitions(counts.sparkSession), "origin", "shard")
        .withColumn(
            "slot", explode(sequence(col("end") - col("count"), col("end") - 1))
        )
        .withColumns({"epoch": _div(slot, num_blocks), "index": slot % num_blocks})
        .select(
            *("origin", "shard", "slot", "epoch"),
            when(index < num_full_blocks, shuffled_index)
            .otherwise(index)
            .alias("block"),
            least(col("quota") - tokens_used, lit(block_tokens)).alias("room"),
        )
    )


def _fill_slots(slots: DataFrame, segments: DataFrame) -> DataFrame:
    num_tokens = least(
        col("size") - col("first_token"), col("room") - col("block_offset")
    )
    # Force a sort-merge join: Spark uses the slots' pre-explode size estimate and would broadcast them.
    joined = slots.hint("merge").join(segments, ["origin", "block"])
    return (
        joined.withColumn("n_tokens", num_tokens)
        .filter(col("n_tokens") > 0)
        .drop("room")
    )


def _chunked_sequence(first: Column, last: Column) -> tuple[Column, Column]:
    """Generate ``first`` through ``last`` in chunks to avoid building a large array.

    Returns two expressions: the chunk starts, to be added as ``run``, and each chunk's values.
    """
    chunk_values = sequence("run", least(col("run") + _SEQUENCE_CHUNK_SIZE - 1, last))
    return explode(sequence(first, last, lit(_SEQUENCE_CHUNK_SIZE))), explode(
        chunk_values
    )


def _div(value: Column, divisor: Column | int) -> Column:
    return call_function("div", value, lit(divisor))


def _ceil_div(value: Column, divisor: int) -> Column:
    return _div(value + divisor - 1, divisor)
