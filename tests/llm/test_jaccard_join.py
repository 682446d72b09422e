"""Tests for the Jaccard near-duplicate join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    random_sentence,
    split_words,
)
from tests.support import assert_rows, collect_tuples
from tillhouse.llm import arrays, jaccard_join
from tillhouse.llm.jaccard_join import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tillhouse.llm.set_skipping import OverlapCache


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(rows: list[tuple], width: int, threshold_pct: int) -> list[tuple]:
    sets = [get_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), map(len, sets), component_ids, link_counts)
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near-duplicate chains, one large cluster, and unrelated texts that share a passage."""
    rng = random.Random(9)
    passage = random_sentence(rng, 40)
    texts = [prose(rng, rng.randint(1, 8)) for _ in range(30)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    base_text = prose(rng, 8)
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(120)]
    texts += [f"{passage} {random_sentence(rng, rng.randint(1, 8))}" for _ in range(40)]
    texts += ["One two", "one\tTWO", "one two three", "É a b c d", "é a b c d"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "width, percent, tile", [(4, 85, 2**19), (5, 80, 9000), (2, 50, 20_000)]
)
def test_matches_brute_force(spark, cluster_like, width, percent, tile):
    rows = make_near_duplicate_corpus()
    result = find_near_duplicate_groups(
        make_documents_df(spark, rows), width, percent / 100, tile_shingles=tile
    )
    assert_rows(result, brute_force(rows, width, percent))


def test_components_are_the_same_without_counting_links(spark, monkeypatch):
    # With one set per partition, comparing only adjacent partitions misses most links.
    monkeypatch.setattr(jaccard_join, "CROWDED_PARTS", 2)
    rows = make_near_duplicate_corpus()
    result = find_near_duplicate_groups(
        make_documents_df(spark, rows), tile_shingles=400, count_links=False
    )
    assert_rows(result, [row[:3] for row in brute_force(rows, 5, 80)])


def test_large_component_has_bounded_replication_without_link_counts(
    spark, monkeypatch
):
    rng = random.Random(3)
    base_text = prose(rng, 8)
    shuffle_row_counts = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        shuffle_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    docs = make_documents_df(
        spark, [(doc_id, f"{base_text} copy{doc_id}") for doc_id in range(1000)]
    )
    result = find_near_duplicate_groups(docs, tile_shingles=10_000, count_links=False)
    assert_rows(result.groupBy("component_id").count(), [(0, 1000)])
    assert sum(shuffle_row_counts) <= 3 * 1000


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 20)),
        (4, make_text("b", 16)),
    ]
    result = find_near_duplicate_groups(make_documents_df(spark, rows), 4, 0.85)
    assert_rows(result, [(1, 20, 1, 1), (2, 17, 1, 1), (3, 20, 3, 0), (4, 16, 4, 0)])


def test_overlap_cache_skips_full_comparisons_for_similar_sets():
    sets = [np.array([*range(100), 1000 + i, 1001 + i]) for i in range(50)]
    cache = OverlapCache(
        np.concatenate(sets), arrays.lengths_to_offsets(np.full(50, 102))
    )
    for i, probe in enumerate(sets):
        expected = [len(np.intersect1d(probe, candidate)) for candidate in sets]
        assert cache.overlaps(i, np.arange(50)).tolist() == expected
    assert cache.full_comparisons == 50


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(1)
    a, b, c = prose(rng, 9), prose(rng), prose(rng)
    rows = [
        (7, a),
        (3, f"{a} more"),
        (None, a),
        (5, b),
        (5, b),
        (None, c),
        (8, ""),
        (9, None),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id"), [(3,), (5,), (None,), (8,), (9,)])


def test_empty_input(spark):
    assert (
        collect_tuples(find_near_duplicate_groups(make_documents_df(spark, []))) == []
    )
