"""Byte-pair encode a batch of words by traversing their trie.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A prefix's encoding is
therefore determined by its *last token*: the unique token that ends the prefix and can follow the
last token of the preceding bytes. A depth-first traversal finds that token once per trie node, no
matter how many words share the prefix. Each word's encoding is recovered by backtracking.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), 0x100))

_WORD_END = -1
_NO_MERGE = (-1, None, None)
_PAIR_CACHE_SIZE = 1 << 17
_STEM_CACHE_SIZE = 1 << 15

# (token id, byte length) pairs, longest first.
_Candidates = list[tuple[int, int]]


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token or word to the raw bytes it represents."""
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


class MergeTable:
    """A byte-level vocabulary and its merges. Word-final tokens have the ``word_end`` suffix."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str,
    ) -> None:
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        reachable = {
            text for text in vocabulary if len(text.removesuffix(word_end)) == 1
        }
        if len(reachable) != 2 * 256:
            raise ValueError(
                "the vocabulary must hold each byte inside and at the end of words"
            )
        defined = set(reachable)
        for rank, (left, right) in enumerate(merges):
            if left + right in defined or not {left, right} <= defined:
                raise ValueError(
                    f"the merge {left} {right} must make a new token of earlier ones"
                )
            pair = vocabulary[left], vocabulary[right]
            # A token is unreachable if an earlier merge always consumes part of it.
            if {left, right} <= reachable and self._may_follow(*pair):
                reachable.add(left + right)
            defined.add(left + right)
            self._ranks[pair] = rank
            self._origins[vocabulary[left + right]] = (rank, *pair)

        self._inner: dict[bytes, int] = {}
        self._final: dict[bytes, int] = {}
        for text in reachable:
            tokens = self._final if text.endswith(word_end) else self._inner
            tokens[token_to_bytes(text.removesuffix(word_end))] = vocabulary[text]
        all_tokens = [*self._inner, *self._final]
        self._stems = {
            token[:length] for token in all_tokens for length in range(len(token))
        }
        self._lookups = (
            lru_cache(_PAIR_CACHE_SIZE)(self._may_follow),
            lru_cache(_STEM_CACHE_SIZE)(self._endings),
        )

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Map each word to its token ids. Words must be non-empty."""
        may_follow, match_suffixes = self._lookups
        # For each prefix on the current path: its last token and that token's start offset.
        path: list[tuple[int, int]] = [(_WORD_END, 0)]

        def find_last_token(candidates: _Candidates, depth: int) -> tuple[int, int]:
            for token, length in candidates:
                start = depth - length
                if not start or may_follow(path[start][0], token):
                    return token, start
            raise ValueError("the merges allow no token at the end of a prefix")

        encoded = {}
        stack = [(1, b"", byte, node) for byte, node in _build_trie(words).items()]
        while stack:
            depth, stem, byte, node = stack.pop()
            del path[depth:]
            stem, inner, final = match_suffixes(stem, byte)
            if word := node.pop(_WORD_END, None):
                token, start = find_last_token(final, depth)
                ids = encoded[word] = [token]
                while start:
                    token, start = path[start]
                    ids.append(token)
                ids.reverse()
            if node:
                path.append(find_last_token(inner, depth))
                for byte, child in node.items():
                    stack.append((depth + 1, stem, byte, child))
        return encoded

    def _endings(
        self, stem: bytes, byte: int
    ) -> tuple[bytes, _Candidates, _Candidates]:
        """Return the next stem and the inner and final tokens that end ``stem`` plus ``byte``.

        A prefix's ``stem`` is its longest suffix that can still be extended into a token.
        """
        suffixes = [b"%b%c" % (stem[start:], byte) for start in range(len(stem) + 1)]
        inner, final = (
            [(tokens[suffix], len(suffix)) for suffix in suffixes if suffix in tokens]
            for tokens in (self._inner, self._final)
        )
        return (
            next((suffix for suffix in suffixes if suffix in self._stems), b""),
            inner,
            final,
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens can form without a merge crossing their boundary.

        Their merges are undone in reverse order. Merges of equal rank were applied left to right.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins.get(left, _NO_MERGE)
            right_rank, right_start, _ = self._origins.get(right, _NO_MERGE)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_start is not None:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a trie of dicts keyed by byte. Terminal nodes store their word under ``_WORD_END``."""
    root: dict = {}
    for word in words:
        node = root
        for byte in word:
            node = node.get(byte) or node.setdefault(byte, {})
        node[_WORD_END] = word
    return root
