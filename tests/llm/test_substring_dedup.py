"""Test suffix sorting and substring deduplication against brute-force results."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    random_sentence,
)
from tests.support import assert_rows, collect_tuples
from tillhouse.llm import substring_dedup
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.suffix_sort import sort_suffixes


def brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_substring = {}
    for sort_key, data in sorted(encoded_docs):
        for start in range(len(data) - min_length + 1):
            first_doc_by_substring.setdefault(
                data[start : start + min_length], sort_key
            )
    results = []
    for (doc_id, _), (sort_key, data) in zip(rows, encoded_docs):
        removal_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if first_doc_by_substring[data[start : start + min_length]] < sort_key:
                removal_mask[start : start + min_length] = [True] * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                tuple((r[0], r[-1] + 1) for r in runs),
                retained_bytes,
            )
        )
    return results


def make_duplicate_substring_corpus() -> list[tuple]:
    rng = random.Random(4)
    passage, texts = random_sentence(rng, 25), [prose(rng) for _ in range(40)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 6)) for _ in range(60)
    ]
    texts += [
        f"{random_sentence(rng, 6)} {passage} {random_sentence(rng, 6)}"
        for _ in range(50)
    ]
    texts += [
        "ab" * rng.randint(20, 60) + "c" + "ab" * rng.randint(0, 40) for _ in range(10)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (9500, "y" * 40_000)]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a" * 9, b"ab" * 12, b"\0", b"\xff", b"c"]), max_size=120
    ),
    st.sampled_from([8, 11, 19, 50]),
)
def test_sorts_suffixes_by_fixed_length_prefix(chunks, depth):
    data = b"".join(chunks)
    positions = np.arange(max(len(data) - depth + 1, 0))
    suffix_array, run_offsets = sort_suffixes(
        np.frombuffer(data, np.uint8), positions, depth
    )
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(positions) and prefixes == sorted(prefixes)
    assert np.diff(run_offsets).tolist() == [
        len(list(run)) for _, run in groupby(prefixes)
    ]


@pytest.mark.parametrize("length, hot_documents", [(50, 2**15), (50, 4), (13, 4)])
def test_matches_brute_force(spark, cluster_like, monkeypatch, length, hot_documents):
    monkeypatch.setattr(substring_dedup, "PIECES_AT_ONCE", hot_documents)
    rows = make_duplicate_substring_corpus()
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), length, hot_documents=hot_documents
    )
    assert_rows(result_df, brute_force(rows, length))


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = "".join(map(chr, range(48, 120)))
    rows = [
        (1, text),
        (2, f"~{text[:49]}~"),
        (3, f"!{text[:50]}!"),
        (4, text[:30]),
        (5, text[30:]),
    ]
    result_df = remove_repeated_substrings(make_documents_df(spark, rows)).filter(
        "n_removed > 0"
    )
    assert collect_tuples(result_df) == [(3, 52, 50, ((1, 51),), b"!!")]


def test_empty_input(spark):
    assert (
        collect_tuples(remove_repeated_substrings(make_documents_df(spark, []))) == []
    )


def test_texts_are_shuffled_once(spark, tmp_path):
    make_documents_df(spark, make_duplicate_substring_corpus()).write.parquet(
        f"{tmp_path}/docs"
    )
    result_df = remove_repeated_substrings(spark.read.parquet(f"{tmp_path}/docs"))
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
