"""Tests that BPE encoding and decoding match the tokenizers library."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm import bpe
from playmart.llm.bpe_trie import MergeTable
from playmart.llm.queries import TOKENIZER_FILE, load_default_tokenizer, token_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_folder,
    make_df,
    generate_text,
    with_clashing_columns,
)

TOKENIZER_EDGE_CASES = (
    *EDGE_CASE_TEXTS,
    "It's they'RE we'll 'sample' o'clock 1234.5",
    "a<|endoftext|>b <|startoftext|><|endoftext|>\u0338 <|ENDOFTEXT|> <|endoftext|",
    " ".join("a" * length for length in range(1, 70)),
    "ab" * 20_000 + "!" * 5_000,
    " ".join(f"a{chr(code)}b {chr(code)}" for code in range(0x400)),
)


@pytest.fixture(scope="module")
def tokenizer() -> bpe.WordTokenizer:
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def reference_round_trip(library: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_sample_corpus_digests_match_reference(spark, data_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids, decoded = reference_round_trip(library, row["text"])
        expected.append(
            (row["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert sorted(map(tuple, token_digests(spark, data_dir).collect())) == sorted(
        expected
    )


def test_encodes_and_decodes_edge_case_and_duplicate_rows(spark, tokenizer, library):
    texts = [*TOKENIZER_EDGE_CASES, "twice", "twice", generate_text(1, 60_000)]
    docs = with_clashing_columns(
        make_df(spark, "documents", ((None, text) for text in texts))
    )
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert [row.text for row in rows] == texts and {row.tokens for row in rows} == {
        "my tokens"
    }
    for row in rows:
        assert (row.token_ids, row.decoded) == reference_round_trip(library, row.text)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=5))
def test_arbitrary_unicode_matches_reference(tokenizer, library, texts):
    actual = tokenizer.encode_and_decode(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_round_trip(library, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_reference_on_all_short_words(seed):
    rng = random.Random(seed)
    inner = ["a", "b"]
    final = ["a</w>", "b</w>"]
    merges = []
    while len(merges) < 25:
        left = rng.choice(inner)
        right = rng.choice(inner + final)
        if left + right not in inner + final:
            merges.append((left, right))
            (final if right in final else inner).append(left + right)
    base_tokens = [
        byte + suffix for byte in ByteLevel.alphabet() for suffix in ("", "</w>")
    ]
    vocabulary = {
        token: i for i, token in enumerate(base_tokens + inner[2:] + final[2:])
    }

    words = [
        "".join(w)
        for size in range(1, 10)
        for w in itertools.product("ab", repeat=size)
    ]
    encoded = MergeTable(vocabulary, merges, "</w>").encode_words(
        map(str.encode, words)
    )
    model = BPE(vocabulary, merges, end_of_word_suffix="</w>")
    assert encoded == {
        w.encode(): [token.id for token in model.tokenize(w)] for w in words
    }


def test_decode_skips_invalid_token_ids(tokenizer):
    token_ids = pa.array(
        [None, [], [320, None, -1, 99_999, 49_407]], pa.list_(pa.int32())
    )
    assert tokenizer.decode(token_ids).to_pylist() == ["", "", "a</w> <|endoftext|>"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert token_digests(spark, write_corpus_folder(tmp_path)).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
