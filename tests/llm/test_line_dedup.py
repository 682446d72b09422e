"""Tests for full-corpus and incremental line deduplication."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    random_sentence,
)
from tests.support import assert_rows, stop_at_move, collect_tuples
from tillhouse.llm.line_dedup import LineRunStore, Run, drop_frequent_lines, hash_lines

ALPHABET = "\n".join("abcdefghijklmnopqrstuvwxyz")
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def key_of(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\v\f\r"))


def brute_force(
    rows: list[tuple], seen_rows: list[tuple], min_documents: int
) -> list[tuple]:
    doc_freq = Counter(
        key
        for _, text in seen_rows
        for key in set(map(key_of, (text or "").split("\n")))
    )
    del doc_freq[""]
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_freq[key_of(line)] < min_documents
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def make_boilerplate_corpus(n_docs: int) -> list[tuple]:
    rng = random.Random(3)
    boilerplate = [
        "",
        " \t",
        "Menu",
        "\v MENU\r",
        " menu",
        "École",
        "école",
        "Éa",
        "ÉA",
    ]
    boilerplate += [random_sentence(rng, 4) for _ in range(20)]

    def make_line() -> str:
        return (
            rng.choice(boilerplate) if rng.random() < 0.6 else random_sentence(rng, 8)
        )

    return [
        (doc_id, "\n".join(make_line() for _ in range(rng.randint(1, 7))))
        for doc_id in range(n_docs)
    ]


def test_matches_brute_force_and_keeps_other_columns(spark, cluster_like):
    rows = [*make_boilerplate_corpus(120), *make_edge_case_rows()]
    result = drop_frequent_lines(make_documents_df(spark, rows), batches=5)
    assert_rows(result.select(*RESULT_COLUMNS), brute_force(rows, rows, 10))
    assert collect_tuples(result.select("kept", "doc", "`a.b`").distinct()) == [
        ("extra",) * 3
    ]


def test_counts_each_line_once_per_document(spark):
    rows = [(1, "a\na\na\nb"), (2, "a\nb"), (3, "b")]
    result = drop_frequent_lines(
        make_documents_df(spark, rows), min_documents=3, batches=1
    )
    assert_rows(
        result.select(*RESULT_COLUMNS),
        [(1, "a\na\na", 4, 1), (2, "a", 2, 1), (3, "", 1, 1)],
    )


def test_handles_document_with_many_lines(spark):
    rows = [(1, "\n".join(map(str, range(200_000)))), (2, "7\n\n70")]
    result = drop_frequent_lines(
        make_documents_df(spark, rows), min_documents=2, batches=1
    )
    assert_rows(result.select(*RESULT_COLUMNS), brute_force(rows, rows, 2))


def test_deduplicates_against_previous_batches_and_compacts_runs(spark, tmp_path):
    rows = make_boilerplate_corpus(100)
    for batch in range(5):
        store = LineRunStore(spark, str(tmp_path), fan_in=2)
        batch_rows = rows[20 * batch : 20 * batch + 20]
        result = store.deduplicate(
            make_documents_df(spark, batch_rows), batch, min_documents=5
        )
        assert_rows(
            result.select(*RESULT_COLUMNS),
            brute_force(batch_rows, rows[: 20 * batch + 20], 5),
        )
    assert store.runs() == [Run(2, 0, 3), Run(0, 4, 4)]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in next(
        line for line in plan.splitlines() if "LeftAnti" in line
    )
    with pytest.raises(ValueError, match="must come before"):
        store.add(hash_lines(make_documents_df(spark, batch_rows)), 7)


def test_compacted_run_has_unique_hashes_in_sorted_files(spark, tmp_path):
    store = LineRunStore(spark, str(tmp_path), 2)
    line_hashes = hash_lines(make_documents_df(spark, [(1, ALPHABET)]))
    store.add(line_hashes, 0)
    store.add(line_hashes, 1)
    rows_per_file = [
        collect_tuples(pq.read_table(path))
        for path in (tmp_path / "level1-0-1").glob("*.parquet")
    ]
    assert [count for rows in rows_per_file for *_, count in rows] == [2] * 26
    assert all(rows == sorted(rows) for rows in rows_per_file)


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_or_replayed_batch_is_counted_exactly_once(spark, tmp_path, moves):
    store = LineRunStore(spark, str(tmp_path), fan_in=2)
    store.add(hash_lines(make_documents_df(spark, [(1, "a\nb"), (2, "a")])), 0)
    second_batch_df = make_documents_df(spark, [(3, "a\nb")])
    with stop_at_move(moves):
        store.add(hash_lines(second_batch_df), 1)
    assert collect_tuples(
        store.deduplicate(second_batch_df, 1, min_documents=3).select("text")
    ) == [("b",)]
    assert store.runs() == [Run(1, 0, 1)]


def test_empty_input(spark):
    assert collect_tuples(drop_frequent_lines(make_documents_df(spark, []))) == []
