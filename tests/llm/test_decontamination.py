"""Tests for the benchmark containment search against a brute-force item-document comparison."""

import random

import pytest
import regex

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    random_sentence,
)
from tests.support import assert_rows, make_df, collect_tuples
from tillhouse.llm.decontamination import find_leaks, mark_contaminated

ITEMS_SCHEMA = "item_id bigint, text string"


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def get_shingles_up_to(text: str | None, max_width: int) -> set[tuple]:
    return set().union(
        *(get_shingles(text, width) for width in range(1, max_width + 1))
    )


def brute_force(
    rows: list[tuple], items: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    item_sets = [(item_id, get_shingles(text, width)) for item_id, text in set(items)]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles_up_to(text, width)) for doc_id, text in set(rows)
        )
        for item_id, item_shingles in item_sets
        if item_shingles
        and 100 * len(item_shingles & doc_shingles)
        >= threshold_pct * len(item_shingles)
    ]


@pytest.mark.parametrize("width, percent", [(5, 80), (3, 50)])
def test_matches_brute_force(spark, cluster_like, width, percent):
    rng = random.Random(6)
    items = [
        (item_id, random_sentence(rng, rng.choice([2, 5, 7, 14, 30, 60, 200])))
        for item_id in range(40)
    ]
    leaks = [
        apply_random_edits(rng, f"{rng.choice(items)[1]} .", rng.randint(0, 3))
        for _ in range(200)
    ]
    texts = [
        f"{prose(rng, rng.randint(0, 20))} {leak} {prose(rng, 1)}" for leak in leaks
    ]
    rows = [
        *enumerate([*texts, *(text.upper() for _, text in items)]),
        *make_edge_case_rows(),
    ]
    items += [items[3], (3, items[4][1]), (None, rows[-2][1]), (50, None), (51, "?!")]
    expected = brute_force(rows, items, width, percent)
    assert sum(containment < 1 for *_, containment in expected) > 20
    result = find_leaks(
        make_documents_df(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        width,
        percent / 100,
    )
    assert_rows(result, expected)


def test_marks_every_row_with_inclusive_threshold(spark):
    item = "a b c d e f g h i"
    rows = [
        (1, "x A, b\nc d e f g h y"),
        (2, "a b c d e f g"),
        (3, None),
        (4, item),
        (4, item),
    ]
    marked_df = mark_contaminated(
        make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, [(7, item)])
    )
    full_match = (4, True, (7,), 1.0)
    assert_rows(
        marked_df.select("doc_id", "contaminated", "item_ids", "containment"),
        [
            (1, True, (7,), 0.8),
            (2, False, (), 0.0),
            (3, False, (), 0.0),
            full_match,
            full_match,
        ],
    )


def test_short_items_are_found_inside_longer_documents(spark):
    items = [(1, "q"), (2, "B, c"), (3, "e f g"), (4, "a b c d")]
    rows = [(1, "a b c d e f g"), (2, "x q"), (3, "a b x c d e f qq g"), (4, "a b c")]
    result = find_leaks(
        make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert_rows(
        result, [(1, 2, 1.0), (1, 3, 1.0), (1, 4, 1.0), (2, 1, 1.0), (4, 2, 1.0)]
    )


def test_empty_documents_or_empty_benchmark(spark):
    one_item_df = make_df(spark, ITEMS_SCHEMA, [(1, "a b")])
    no_items_df = make_df(spark, ITEMS_SCHEMA, [])
    assert (
        collect_tuples(mark_contaminated(make_documents_df(spark, []), one_item_df))
        == []
    )
    marked_df = mark_contaminated(make_documents_df(spark, [(1, "a b")]), no_items_df)
    assert collect_tuples(marked_df.select("contaminated")) == [(False,)]
