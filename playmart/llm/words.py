"""Tokenization and word shingling for a batch of texts, using flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The text index and shingle hash are packed into one 64-bit key, so a single sort groups by both.
_TEXT_INDEX_BITS = 10
_SHINGLE_BITS = 64 - _TEXT_INDEX_BITS


class TokenizedTexts(NamedTuple):
    """A batch's words in order, dictionary-encoded as ``indices`` into ``vocabulary``."""

    vocabulary: pa.Array
    indices: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        lowered = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowered), np.uint64, len(lowered)
        )
        return vocab_hashes[self.indices]


class Shingles(NamedTuple):
    """The distinct shingles of each text, as sorted ``keys``, with their counts in that text."""

    keys: np.ndarray
    repeats: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return (self.keys >> _SHINGLE_BITS).astype(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        """The hash of each shingle, independent of the text that contains it."""
        return self.keys & np.uint64((1 << _SHINGLE_BITS) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset, for consecutive runs of the given ``lengths``."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on ASCII whitespace. A null text yields no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    encoded = tokens.filter(is_word).dictionary_encode()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, word_counts
    )


def shingles(word_hashes: np.ndarray, word_counts: np.ndarray, width: int) -> Shingles:
    """Build the ``width``-word shingles from flat ``word_hashes`` and per-text ``word_counts``.

    A shorter text, even an empty one, is padded to a single shingle containing all its words.
    """
    if len(word_counts) > 1 << _TEXT_INDEX_BITS:
        raise ValueError(f"a block holds at most {1 << _TEXT_INDEX_BITS} texts")
    lengths = np.maximum(word_counts, width)
    padded = np.insert(
        word_hashes, np.repeat(np.cumsum(word_counts), lengths - word_counts), 0
    )
    text_indices = np.repeat(np.arange(len(word_counts), dtype=np.uint64), lengths)
    num_windows = len(padded) - width + 1
    rolling_hash = padded[:num_windows]
    for offset in range(1, width):
        rolling_hash = (
            rolling_hash * GOLDEN_GAMMA + padded[offset : offset + num_windows]
        )
    keys = (text_indices[:num_windows] << _SHINGLE_BITS) | (
        mix64(rolling_hash) >> _TEXT_INDEX_BITS
    )
    within_one_text = text_indices[:num_windows] == text_indices[width - 1 :]
    return Shingles(*np.unique(keys[within_one_text], return_counts=True))
