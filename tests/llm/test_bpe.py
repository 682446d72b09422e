"""Tests for BPE encoding against tiktoken, and for round-trip decoding."""

import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.support import assert_rows, make_df, collect_tuples
from tillhouse.llm import bpe
from tillhouse.llm.queries import RANK_FILE

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load(RANK_FILE)


def make_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_lists(texts: list[str], vocabulary: bpe.Vocabulary) -> list[list[int]]:
    batches = bpe.encode_batches(pa.array(texts, pa.string()), vocabulary)
    return [ids for _, batch in batches for ids in batch.to_pylist()]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab ", min_size=2, max_size=5), max_size=25, unique=True),
    st.lists(st.text("aab ", max_size=40), min_size=1, max_size=8),
)
def test_matches_tiktoken_for_any_rank_order(tokens, texts):
    vocab = bpe.Vocabulary(
        BYTE_RANKS | {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    )
    assert encode_to_lists(texts, vocab) == list(
        map(make_tiktoken_encoding(vocab).encode_ordinary, texts)
    )


def test_matches_tiktoken_for_every_assigned_code_point(vocabulary):
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned = regex.findall(r"[^\p{Cn}\p{Cs}]", characters)
    texts = [f"{character}'s 1{character}" for character in assigned]
    expected = map(make_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    comparisons = zip(texts, encode_to_lists(texts, vocabulary), expected)
    assert [
        text for text, ids, expected_ids in comparisons if ids != expected_ids
    ] == []


def test_encode_decode_round_trip(spark, vocabulary):
    rng = random.Random(10)
    texts = [prose(rng) for _ in range(60)]
    texts += [
        "it's  they'll 'S\n\n  x \n",
        "<|endoftext|>",
        "日本語のテキスト 12345",
        "=" * 999,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    reference = make_tiktoken_encoding(vocabulary)
    result = bpe.encode(
        make_documents_df(spark, rows), vocabulary, round_trip=True, replay_bytes=4000
    )
    texts = [
        (doc_id, text or "", reference.encode_ordinary(text or ""))
        for doc_id, text in rows
    ]
    assert_rows(
        result.withColumn("decoded_later", bpe.decode("ids", vocabulary)),
        [
            (doc_id, len(ids), tuple(ids), text.encode(), text.encode())
            for doc_id, text, ids in texts
        ],
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [[64], [], None, [-1], [64, 10**6], [None]]
    ids_df = make_df(spark, "ids array<int>", [(ids,) for ids in id_lists])
    decoded = collect_tuples(ids_df.select(bpe.decode("ids", vocabulary)))
    assert decoded == [(b"a",), (b"",), (None,), (None,), (None,), (None,)]


def test_empty_input(spark, vocabulary):
    assert collect_tuples(bpe.encode(make_documents_df(spark, []), vocabulary)) == []
