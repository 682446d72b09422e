"""Weighted PageRank over the graph of items that co-occur in baskets.

Each iteration scatters item scores to intermediate hubs (the `purse` column) and gathers them back.
Every item has its own hub, which receives contributions from its neighbours in small baskets. A
large basket would need a quadratic number of edges, so it becomes one shared hub instead: each of
its items contributes to the hub and receives the total, minus its own contribution. Chebyshev
acceleration over the last two estimates cuts the number of iterations to about a third.
"""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import FactTable
from tillhouse.operators.rows import union_all
from tillhouse.scratch import materialize

# Baskets with more items than this become shared hubs.
MAX_LINKED_BASKET_SIZE = 6
STEPS_BETWEEN_CHECKS = 6
MAX_CHECKS = 50

_HUB_KEYS = ["purse", "is_shared"]
_IS_OWN_HUB = "purse = item AND NOT is_shared"


def _build_hub_edges(basket_items: DataFrame) -> DataFrame:
    """Build the item-to-hub edges, with the edge weight in `shares`."""
    is_large = f"size > {MAX_LINKED_BASKET_SIZE}"
    small_baskets = basket_items.filter(f"NOT {is_large}")
    neighbours = small_baskets.selectExpr(
        "basket", "item AS purse", "false AS is_shared", "1 AS shares"
    )
    neighbour_edges = small_baskets.join(neighbours, "basket").filter("item != purse")
    basket_edges = basket_items.filter(is_large).selectExpr(
        "item", "basket AS purse", "true AS is_shared", "1 AS shares"
    )
    self_edges = basket_items.selectExpr(
        "item", "item AS purse", "false AS is_shared", f"-int({is_large}) AS shares"
    )
    edges = union_all(neighbour_edges, basket_edges, self_edges)
    return materialize(
        edges.groupBy("item", *_HUB_KEYS).agg(*named_exprs(shares="sum(shares)"))
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _estimate_remaining_steps(
    scores: DataFrame, damping: float, base_score: float, tolerance: float
) -> int:
    """Estimate the iterations left, or return 0 if all `checked` scores are provably in tolerance.

    The error bound is derived from the residuals (`miss`). Residuals within a fraction of
    `base_score` change no score by more than that fraction; half the tolerance is allotted to them.
    Any excess, relative to the item's weight, is amplified by at most 1 / (1 - damping).
    """
    excess_residual = f"greatest(abs(miss) - {tolerance / 2 * base_score}D, 0)"
    (residual_bound,) = scores.selectExpr(
        f"max({excess_residual} / weight) * max(weight / checked)"
    ).first()
    error_ratio = residual_bound / (1 - damping) / (tolerance / 2)
    convergence_rate = (1 + math.sqrt(1 - damping**2)) / damping
    return math.ceil(math.log(error_ratio, convergence_rate)) if error_ratio > 1 else 0


def pagerank(
    basket_items: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Compute the PageRank `score` of each co-occurring item, to within a relative `tolerance`."""
    linked_items = basket_items.filter("size > 1")
    vertices = linked_items.groupBy("item").agg(
        *named_exprs(weight="double(sum(size - 1))")
    )
    num_vertices, total_weight = vertices.selectExpr("count(*)", "sum(weight)").first()
    if not num_vertices:
        return vertices.selectExpr("item", "weight AS score")
    base_score = (1 - damping) / num_vertices
    edges = _build_hub_edges(linked_items)
    scatter_edges = FactTable(edges, "item")
    gather_edges = FactTable(
        materialize(edges.filter(f"is_shared OR {_IS_OWN_HUB}").drop("shares")),
        _HUB_KEYS,
    )
    # Pass each item's state through its own hub, so that an iteration references the previous one
    # only once and the query plan grows linearly.
    state_aggs = {
        name: f"sum(if({_IS_OWN_HUB}, {name}, 0))"
        for name in ("weight", "score", "before")
    }

    def update_scores(scores: DataFrame, acceleration: float) -> DataFrame:
        by_hub = scatter_edges.join(scores).groupBy(*_HUB_KEYS)
        return (
            gather_edges.join(
                by_hub.agg(
                    *named_exprs(fund="sum(shares * score / weight)", **state_aggs)
                )
            )
            .groupBy("item")
            .agg(
                *named_exprs(
                    due=f"{base_score}D + {damping}D * sum(fund)", **state_aggs
                )
            )
            .selectExpr(
                "item",
                "weight",
                f"before + {acceleration}D * (due - before) AS score",
                "score AS before",
                "due - score AS miss",
                f"greatest(due, {base_score}D) AS checked",
            )
        )

    initial_score = f"{base_score}D + {damping / total_weight}D * weight"
    scores = vertices.selectExpr(
        "item", "weight", f"{initial_score} AS score", f"{initial_score} AS before"
    )
    acceleration_weights = _chebyshev_weights(damping)
    num_steps = STEPS_BETWEEN_CHECKS
    for _ in range(MAX_CHECKS):
        for acceleration in islice(acceleration_weights, num_steps):
            scores = update_scores(scores, acceleration)
        scores = materialize(scores)
        num_steps = min(
            _estimate_remaining_steps(scores, damping, base_score, tolerance),
            STEPS_BETWEEN_CHECKS,
        )
        if not num_steps:
            return scores.selectExpr("item", "checked AS score")
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")
