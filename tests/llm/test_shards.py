"""Test that corpus-wide counts are routed back to each shard, directly or through relays."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, split_words
from tests.support import assert_rows, collect_tuples
from tillhouse.llm import arrays, shards
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.texts import Texts, Words


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(4)
    texts = [prose(rng) for _ in range(100)]
    return [*enumerate(rng.choices(texts, k=300)), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "direct_shards", [shards.DIRECT_SHARDS, 1], ids=["direct", "relayed"]
)
def test_word_grades_match_document_frequencies(
    spark, monkeypatch, rows, direct_shards
):
    monkeypatch.setattr(shards, "DIRECT_SHARDS", direct_shards)

    def get_distinct_word_keys(shard: pa.Table) -> tuple:
        return arrays.distinct_per_list(*Words(Texts(shard["text"])).shingles(1))

    def lookup_word_grades(shard: pa.Table, grade_table: pa.Table) -> pa.Table:
        keys, offsets = get_distinct_word_keys(shard)
        grades = arrays.to_list_array(shards.lookup_grades(keys, grade_table), offsets)
        return pa.table({"doc_id": shard["doc_id"], "grades": grades})

    corpus = shards.Shards(make_documents_df(spark, rows))
    grades_df = corpus.key_grades(lambda shard: get_distinct_word_keys(shard)[0])
    result_df = corpus.visit(
        grades_df, lookup_word_grades, "doc_id bigint, grades array<tinyint>"
    )

    word_sets = [(doc_id, set(split_words(text))) for doc_id, text in rows]
    doc_freqs = Counter(word for _, words in word_sets for word in words)
    expected_grades = {
        word: int(shards.grade(count)) for word, count in doc_freqs.items()
    }
    assert_rows(
        result_df.selectExpr("doc_id", "sort_array(grades)"),
        [
            (doc_id, tuple(sorted(map(expected_grades.get, words))))
            for doc_id, words in word_sets
        ],
    )


def test_relays_limit_shard_fan_in(spark, monkeypatch, rows):
    monkeypatch.setattr(shards, "DIRECT_SHARDS", 1)
    corpus = shards.Shards(make_documents_df(spark, rows), shard_bytes=4000)
    grades_df = corpus.key_grades(lambda shard: Words(Texts(shard["text"])).hashes)
    max_fan_in = max(Counter(collect_tuples(grades_df.select("shard"))).values())
    assert (max_fan_in - 1) ** 2 < corpus.count


def test_relayed_results_match_direct_results(spark, monkeypatch, rows):
    docs_df = make_documents_df(spark, rows)
    direct_rows = collect_tuples(remove_repeated_substrings(docs_df).drop("spans"))
    monkeypatch.setattr(shards, "DIRECT_SHARDS", 1)
    assert_rows(remove_repeated_substrings(docs_df).drop("spans"), direct_rows)
    assert (
        collect_tuples(remove_repeated_substrings(make_documents_df(spark, []))) == []
    )
