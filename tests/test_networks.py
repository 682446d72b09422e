"""Test market basket and graph operators against brute-force implementations."""

import random
from collections import Counter
from collections.abc import Collection
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from tests.support import assert_rows, run_duckdb_query, make_df, collect_tuples
from tillhouse.crosscheck import with_cleaned_table_ctes
from tillhouse.networks import affinity
from tillhouse.operators import baskets, grouping
from tillhouse.operators.pagerank import pagerank
from tillhouse.queries import QUERIES
from tillhouse.shop import Shop


@pytest.fixture(scope="module")
def contents() -> list[set[int]]:
    """Return baskets of mixed sizes, plus a star graph, an isolated pair and a singleton."""
    rng = random.Random(3)
    random_baskets = [
        set(rng.sample(range(14), rng.choice([1, 2, 2, 3, 4, 9]))) for _ in range(30)
    ]
    return [
        *random_baskets,
        *({100, leaf} for leaf in range(101, 130)),
        {200, 201},
        {300},
    ]


@pytest.fixture(scope="module")
def members(spark, contents):
    rows = [
        (f"b{index}", item) for index, items in enumerate(contents) for item in items
    ]
    dirty_rows = [*rows[:20], (None, 1), (None, 2), ("b0", None)]
    return baskets.build_memberships(
        make_df(spark, "name string, id bigint", rows + dirty_rows), "name", "id"
    )


@pytest.mark.parametrize("small_basket", [3, baskets.SMALL_BASKET_SIZE])
def test_frequent_itemsets_are_exact_regardless_of_basket_size_threshold(
    members, contents, small_basket
):
    support_counts = Counter(
        itemset
        for items in contents
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (itemset, count) for itemset, count in support_counts.items() if count >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 3
    assert_rows(
        baskets.find_frequent_itemsets(members, 4, small_basket=small_basket), expected
    )


def exact_partners(basket_items: Collection[set[int]]) -> dict[int, int]:
    adjacency = {}
    for items in basket_items:
        for item in items:
            adjacency.setdefault(item, set()).update(items - {item})
    return {
        item: len(neighbours) for item, neighbours in adjacency.items() if neighbours
    }


def exact_pagerank(basket_items: Collection[set[int]]) -> dict[int, float]:
    nodes = list(exact_partners(basket_items))
    weights = np.zeros((len(nodes), len(nodes)))
    for items in basket_items:
        for a, b in permutations(items, 2):
            weights[nodes.index(a), nodes.index(b)] += 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_partner_counts_match_brute_force(members, contents):
    assert dict(
        collect_tuples(baskets.count_partners(members, small_basket=3))
    ) == exact_partners(contents)


def test_large_baskets_avoid_pairwise_expansion(spark):
    large_baskets_df = spark.range(50_000).selectExpr(
        "explode(array('a', 'b')) AS name", "id"
    )
    df = large_baskets_df.union(
        make_df(spark, "name string, id bigint", [("c", 5), ("c", 7), ("c", -1)])
    )
    memberships = baskets.build_memberships(df, "name", "id")
    assert_rows(baskets.find_frequent_itemsets(memberships, 3), [((5, 7), 3)])
    assert_rows(
        baskets.count_partners(memberships).groupBy("partners").count(),
        [(49_999, 49_998), (50_000, 2), (2, 1)],
    )


def test_large_basket_is_not_expanded_per_overlapping_small_basket(spark):
    name_expr = "explode(array('giant', string(id DIV 40))) AS name"
    memberships = baskets.build_memberships(
        spark.range(100_000).selectExpr(name_expr, "id"), "name", "id"
    )
    assert_rows(
        baskets.count_partners(memberships).groupBy("partners").count(),
        [(99_999, 100_000)],
    )


def test_overlapping_large_baskets_avoid_pairwise_expansion(spark):
    incidence = np.random.default_rng(0).random((40_000, 14)) < 0.5
    rows = [(str(basket), item) for item, basket in np.argwhere(incidence).tolist()]
    memberships = baskets.build_memberships(
        make_df(spark, "name string, id bigint", rows), "name", "id"
    )
    partner_counts = dict(collect_tuples(baskets.count_partners(memberships)))
    masks = incidence @ 2 ** np.arange(14)
    assert len(partner_counts) == np.count_nonzero(masks)
    for item in np.flatnonzero(masks)[::50]:
        assert partner_counts[item] == np.count_nonzero(masks & masks[item]) - 1


def test_pagerank_matches_exact_solution(members, contents):
    scores = dict(collect_tuples(pagerank(members)))
    assert scores == pytest.approx(exact_pagerank(contents), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_product_centrality_matches_reference_on_edge_case_orders(
    spark, awkward_exports, cluster_like
):
    sql = with_cleaned_table_ctes("""SELECT list(product_id) FROM paid_lines
        WHERE booking_id IS NOT NULL AND product_id IS NOT NULL GROUP BY booking_id""")
    basket_items = [
        set(items)
        for (items,) in collect_tuples(run_duckdb_query(sql, awkward_exports))
    ]
    actual = collect_tuples(QUERIES["product_centrality"](spark, awkward_exports))
    assert_rows([row[:2] for row in actual], list(exact_partners(basket_items).items()))
    scores = {product: score for product, _, score in actual}
    assert scores == pytest.approx(exact_pagerank(basket_items), rel=0.001)


def test_connected_components_on_chain_star_and_ring_graphs(spark, cluster_like):
    chain = random.Random(0).sample(range(-150, 150), 300)
    star = list(range(1000, 1100))
    ring = [2000, 2001, 2**63 - 1]
    edges = [
        *pairwise(chain),
        *((1099, leaf) for leaf in star),
        *pairwise([*ring, *ring]),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_rows(
        grouping.connected_components(make_df(spark, "a bigint, b bigint", edges)),
        expected,
    )


def test_hub_node_does_not_merge_communities(spark):
    cliques = [range(start, start + 5) for start in range(10, 210, 10)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(0, clique[0], 5) for clique in cliques]
    communities_df = grouping.detect_communities(
        make_df(spark, "a int, b int, weight int", edges), min_affinity=0.15
    )
    expected = [(node, clique[0], 5) for clique in cliques for node in clique]
    assert_rows(communities_df, [(0, 0, 1), *expected])


def test_detects_communities_from_single_co_purchases_and_large_baskets(spark):
    triangles = [range(start, start + 3) for start in (-30, -20)]
    pairs = [pair for triangle in triangles for pair in combinations(triangle, 2)]
    rows = [(str(pair), item) for pair in pairs for item in pair] + [("alone", -1)]
    large_baskets_df = spark.range(50_000).selectExpr("explode(array('a', 'b'))", "id")
    lines_df = make_df(spark, "booking_id string, product_id bigint", rows).union(
        large_baskets_df
    )
    communities_df = affinity.detect_product_communities(
        lines_df.selectExpr("*", "'Success' AS payment_status")
    )
    sizes_df = communities_df.groupBy("community_id", "community_size").count()
    assert_rows(sizes_df, [(-30, 3, 3), (-20, 3, 3), (-1, 1, 1), (0, 50_000, 50_000)])


def test_communities_align_with_brands_in_sample_data(spark, data_root):
    folder = str(data_root / "sf0.01")
    product_names = collect_tuples(
        Shop(spark, folder).products.select("product_id", "product_display_name")
    )
    brand_by_product = {
        product: name.split()[0]
        for product, name in product_names
        if name and name.strip()
    }
    brands_by_community = {}
    for product, community, _ in collect_tuples(
        QUERIES["product_communities"](spark, folder)
    ):
        if product in brand_by_product:
            brands_by_community.setdefault(community, []).append(
                brand_by_product[product]
            )
    pair_matches = [
        a == b
        for brands in brands_by_community.values()
        for a, b in combinations(brands, 2)
    ]
    num_same_brand_pairs = sum(
        size * (size - 1) // 2 for size in Counter(brand_by_product.values()).values()
    )
    assert np.mean(pair_matches) > 0.75
    assert sum(pair_matches) > 0.4 * num_same_brand_pairs
