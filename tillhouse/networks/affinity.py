"""Market basket analysis. A basket is the set of products in one paid booking."""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_exprs
from tillhouse.operators import grouping
from tillhouse.operators.baskets import (
    build_basket_graph,
    find_frequent_itemsets,
    build_memberships,
    count_partners,
)
from tillhouse.operators.joins import sample_keys, join_dimension
from tillhouse.operators.pagerank import pagerank
from tillhouse.parallel import run_in_parallel
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER
from tillhouse.scratch import materialize


def _get_paid_baskets(lines: DataFrame) -> DataFrame:
    return build_memberships(
        lines.filter(PAYMENT_SUCCESS_FILTER), basket="booking_id", item="product_id"
    )


def _pairs(memberships: DataFrame, min_baskets: int) -> DataFrame:
    itemsets = find_frequent_itemsets(memberships, min_baskets, max_size=2)
    return itemsets.selectExpr("items[0] AS a", "items[1] AS b", "baskets AS weight")


def mine_pair_rules(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs in at least `min_baskets` baskets, with lift and both confidences."""
    memberships = _get_paid_baskets(lines)
    pairs, total_baskets = run_in_parallel(
        lines.sparkSession,
        lambda: _pairs(memberships, min_baskets),
        memberships.select("basket").distinct().count,
    )
    item_counts = memberships.groupBy("item").count()
    sample = sample_keys(pairs)
    for side in ("a", "b"):
        counts = item_counts.selectExpr(f"item AS {side}", f"count AS baskets_{side}")
        pairs = join_dimension(pairs, counts, side, "inner", sample)
    return pairs.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "weight AS baskets_both",
        "baskets_a",
        "baskets_b",
        "weight / baskets_a AS confidence_a_to_b",
        "weight / baskets_b AS confidence_b_to_a",
        f"weight * {total_baskets}D / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_bundles(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return all sets of two or more products that occur in at least `min_baskets` baskets."""
    return find_frequent_itemsets(_get_paid_baskets(lines), min_baskets).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS product_ids",
        "size(items) AS bundle_size",
        "baskets",
    )


def compute_centrality(lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each co-purchased product's degree and PageRank, weighting edges by shared baskets."""
    memberships = _get_paid_baskets(lines)
    degrees, scores = run_in_parallel(
        lines.sparkSession,
        lambda: materialize(count_partners(memberships)),
        lambda: pagerank(memberships, damping),
    )
    return degrees.join(scores, "item").selectExpr(
        "item AS product_id", "partners AS neighbours", "score"
    )


def detect_product_communities(
    lines: DataFrame, min_affinity: float = 0.06
) -> DataFrame:
    """Assign every product sold to a community in the co-purchase graph.

    All paid baskets are used. A product with only weak edges joins its highest-affinity neighbour,
    so only products that never share a basket form singleton communities. A community's id is its
    minimum product id.
    """
    memberships = _get_paid_baskets(lines)
    communities = grouping.detect_communities(
        build_basket_graph(memberships), min_affinity, attach_loners=True
    )
    assignments = materialize(
        communities.filter("NOT node.is_basket").selectExpr(
            "node.id AS item", "group.id"
        )
    )
    with_sizes = join_dimension(
        assignments, assignments.groupBy("id").count(), "id", "inner"
    )
    return (
        memberships.select("item")
        .distinct()
        .join(with_sizes, "item", "left")
        .select(
            *named_exprs(
                product_id="item",
                community_id="coalesce(id, item)",
                community_size="coalesce(count, 1)",
            )
        )
    )
