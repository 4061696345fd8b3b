"""Encode text to BPE token ids and decode it back, without a shuffle.

Each task processes its texts in batches. It pre-tokenizes only the distinct strings in a batch,
encodes the distinct words using a trie (see ``bpe_trie``), and assembles each text's ids from the
results. The tokenizer has a fixed size, so it is loaded once and broadcast.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from playmart.llm.blocks import to_list_array, make_batched_udf
from playmart.llm.bpe_trie import MergeTable, token_to_bytes
from playmart.llm.words import split_words

# Larger batches deduplicate more words, but a task needs 20x this much memory.
MAX_BATCH_BYTES = 8 << 20
MAX_BATCH_ROWS = 10_000

_STRINGS_PER_CHUNK = 10_000
# Normalizers a tokenizer file must specify. Its vocabulary and word pattern may vary.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Below this code point, NFC is a no-op and all Unicode versions agree.
_FIRST_COMBINING_MARK = "\u0300"


class WordTokenizer:
    """A byte-level BPE tokenizer that lowercases, drops whitespace and adds end-of-word suffixes.

    ``path`` is a JSON file in the ``tokenizers`` format. Token ids and decoded text match that
    library's output. No special tokens are added, but any in the input keep their ids.
    """

    def __init__(self, path: str) -> None:
        # Only the file contents are broadcast. Each task builds the much larger lookup tables.
        self._file_text = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._file_text)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        self._word_end = config["model"].get("end_of_word_suffix")
        if normalizers != _NORMALIZERS or config["decoder"] or not self._word_end:
            raise ValueError(f"{path} is no lower-casing BPE tokenizer with word ends")

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = sorted(
            map(re.escape, self._special_ids), key=len, reverse=True
        )
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        split_config, _ = config["pre_tokenizer"]["pretokenizers"]
        self._word = regex.compile(split_config["pattern"]["Regex"])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        strings = split_words(texts)
        words = pa.concat_arrays(
            [self._split(chunk) for chunk in _chunk_strings(strings.vocabulary)]
        )
        # Sort to maximize prefix sharing within each chunk's trie.
        unique_words = words.flatten().unique().sort()
        word_ids = pa.concat_arrays(
            [self._encode_words(chunk) for chunk in _chunk_strings(unique_words)]
        )
        word_indices = pc.index_in(words.flatten(), unique_words)
        string_ids = _concat_lists(
            word_ids.take(word_indices), words.value_lengths().to_numpy()
        )
        return _concat_lists(string_ids.take(strings.indices), strings.counts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            row_idx = np.repeat(np.arange(len(ids)), lengths)
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            lengths = np.bincount(row_idx[is_known], minlength=len(ids))
        return pc.binary_join(to_list_array(tokens, lengths), " ")

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of ``token_ids`` and their ``decoded`` string for each text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    @cached_property
    def _merges(self) -> MergeTable:
        model = json.loads(self._file_text)["model"]
        return MergeTable(model["vocab"], model["merges"], self._word_end)

    @cached_property
    def _spellings(self) -> pa.Array:
        token_to_id = json.loads(self._file_text)["model"]["vocab"] | self._special_ids
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)))

    @cached_property
    def _splitter(self) -> Tokenizer:
        """The library's normalizer and pre-tokenizer, for text where Unicode versions differ."""
        without_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return Tokenizer.from_str(
            json.dumps(json.loads(self._file_text) | without_model)
        )

    def _split(self, strings: pa.Array) -> pa.ListArray:
        words = [
            self._words(string) for string in strings.to_numpy(zero_copy_only=False)
        ]
        return pa.array(words, pa.list_(pa.binary()))

    def _words(self, string: str) -> list[str | bytes]:
        if self._special.search(string):
            # Splitting on a capture group puts the special tokens at odd indices.
            parts = enumerate(self._special.split(string))
            return list(
                chain(*([part] if i % 2 else self._words(part) for i, part in parts))
            )
        if string.isascii() or max(string) < _FIRST_COMBINING_MARK:
            return self._word.findall(string.lower())
        normalized = self._splitter.normalizer.normalize_str(string)
        return [
            token_to_bytes(w)
            for w, _ in self._splitter.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.to_numpy(zero_copy_only=False)
        encoded = self._merges.encode_words(words)
        encoded.update(
            (text.encode(), [token_id]) for text, token_id in self._special_ids.items()
        )
        return pa.array([encoded[word] for word in words], pa.list_(pa.int32()))


def encode(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add or replace the ``token_ids`` column by encoding ``text`` without truncation.

    Null, empty or blank text produces no tokens. Rows are encoded independently, so duplicate rows,
    null ids, extra columns and empty input all pass through.
    """
    encode_udf = make_batched_udf(
        docs.sparkSession,
        tokenizer.encode,
        "array<int>",
        MAX_BATCH_ROWS,
        MAX_BATCH_BYTES,
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add or replace the ``decoded`` column by decoding ``token_ids``.

    The result is the raw vocabulary tokens joined by spaces. Null and unknown ids are skipped, and
    a null or empty list decodes to an empty string.
    """
    decode_udf = make_batched_udf(
        df.sparkSession, tokenizer.decode, "string", MAX_BATCH_ROWS
    )
    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, with one Python worker per task instead of two."""
    return_type = "token_ids array<int>, decoded string"
    round_trip_udf = make_batched_udf(
        docs.sparkSession,
        tokenizer.encode_and_decode,
        return_type,
        MAX_BATCH_ROWS,
        MAX_BATCH_BYTES,
    )
    fields = {name: col("decoded")[name] for name in ("token_ids", "decoded")}
    return docs.withColumn("decoded", round_trip_udf("text")).withColumns(fields)


def _chunk_strings(strings: pa.Array) -> list[pa.Array]:
    starts = range(0, max(len(strings), 1), _STRINGS_PER_CHUNK)
    return [strings.slice(start, _STRINGS_PER_CHUNK) for start in starts]


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive ``lists`` in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(np.r_[0, np.cumsum(counts)]), lists.values
    )
