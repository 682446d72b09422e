"""Recommend products that a customer is likely to buy next.

Customers tend to be brand loyal. A product's score is its buyer count times the sum of the
customer's brand affinity and a small global prior. Within a brand, and across all brands that the
customer hasn't bought, ranking by score is therefore the same as ranking by popularity. The exact
top N is found from the top of the brand and global rankings, without scoring the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.dimensions import build_product_dim
from tillhouse.functions.dates import midnight_literal
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import OrderedRows
from tillhouse.reports.measures import filter_attributable
from tillhouse.scratch import materialize

# The brand is the name's first word. It has no spaces, so it cannot collide with the global scope.
_BRAND = "coalesce(lower(substring_index(trim(name), ' ', 1)), '')"
_GLOBAL_SCOPE = "'whole shop'"
_RANKING_SCOPES = f"explode(array(brand, {_GLOBAL_SCOPE})) AS shelf"
# Candidate ranks are split into blocks of this size to spread heavy buyers across several tasks.
_RANK_BLOCK_SIZE = 1000


def _get_purchased_products(
    products: DataFrame, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct catalogue products each customer bought before the cutoff, with brands."""
    brands = build_product_dim(products, name="product_display_name").select(
        "product_id", *named_exprs(brand=_BRAND)
    )
    purchases = materialize(
        filter_attributable(lines)
        .filter(f"created_at < {midnight_literal(cutoff)}")
        .select("customer_id", "product_id")
        .distinct()
    )
    return materialize(join_dimension(purchases, brands, "product_id", "inner"))


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's popularity rank (`place`) within its brand and globally."""
    popularity = purchases.groupBy("product_id", "brand").agg(
        *named_exprs(buyers="count(*)")
    )
    scoped_popularity = popularity.selectExpr("product_id", "buyers", _RANKING_SCOPES)
    return materialize(
        OrderedRows(scoped_popularity, "shelf", F.desc("buyers"), "product_id")
        .running_total("place", "1", within=["shelf"])
        .running_total(
            "buyers_so_far", "buyers", within=["shelf"], total="shelf_buyers"
        )
        .rows()
        .drop("buyers_so_far")
    )


def recommend(
    products: DataFrame, lines: DataFrame, cutoff: date, count: int = 10
) -> DataFrame:
    """Return each buyer's top `count` products among those that only other customers bought.

    Only purchases before the cutoff are considered.
    """
    purchases = _get_purchased_products(products, lines, cutoff)
    max_rank = f"held + {count}"
    block_end = f"least(start + {_RANK_BLOCK_SIZE - 1}, {max_rank})"
    candidate_ranks = (
        purchases.selectExpr("customer_id", _RANKING_SCOPES)
        .groupBy("customer_id", "shelf")
        .agg(*named_exprs(held="count(*)"))
        .selectExpr(
            "*", f"explode(sequence(1, {max_rank}, {_RANK_BLOCK_SIZE})) AS start"
        )
        .repartition("customer_id", "shelf", "start")
        .selectExpr("*", f"explode(sequence(start, {block_end})) AS place")
    )
    affinity = f"if(shelf = {_GLOBAL_SCOPE}, 0, held / shelf_buyers) + 1 / {purchases.count() or 1}"
    score_rank = (
        "row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)"
    )
    return (
        join_dimension(
            candidate_ranks, _rank_by_popularity(purchases), ["shelf", "place"], "inner"
        )
        .groupBy("customer_id", "product_id")
        .agg(*named_exprs(score=f"max(buyers * ({affinity}))"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .selectExpr("customer_id", f"{score_rank} AS position", "product_id")
        .filter(f"position <= {count}")
    )
