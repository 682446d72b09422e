"""Approximate distinct counts, percentiles and heavy hitters from mergeable sketches.

Each task emits fixed-size sketches, so shuffle size does not grow with id cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.dimensions import get_product_categories
from tillhouse.functions.dates import utc_date, utc_month, utc_year
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.profiling import SKETCH_BITS
from tillhouse.operators.rows import filter_not_null
from tillhouse.reports.measures import filter_attributable
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER

_BUYER_SKETCH = f"hll_sketch_agg(customer_id, {SKETCH_BITS})"
# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2000
# This many counters keeps the count error below 0.05% of the total line count.
TRACKED_IDS = 10_000


def estimate_category_buyers(
    products: DataFrame, lines: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Count lines and estimate distinct buyers by category and month; null keys mark cube totals.

    `sample` is a `sample_keys` result for `lines`, taken from a source that is cheaper to sample.
    """
    return (
        join_dimension(
            filter_attributable(lines),
            get_product_categories(products),
            "product_id",
            "inner",
            sample,
        )
        .groupBy("category", utc_month("created_at").alias("order_month"))
        .agg(*named_exprs(line_count="count(*)", sketch=_BUYER_SKETCH))
        .cube("category", "order_month")
        .agg(*named_exprs(line_count="sum(line_count)", sketch="hll_union_agg(sketch)"))
        .selectExpr("* EXCEPT (sketch)", "hll_sketch_estimate(sketch) AS buyers")
    )


def estimate_active_customers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over rolling windows ending on each day with a paid order.

    Days are partitioned into blocks the size of the longest window. Each daily sketch is also
    replicated to the next block, so every window can be computed within one partition.
    """
    block_expr = f"floor(day / {max(window_days)})"
    buyer_count_exprs = {
        f"buyers_{days}d": f"""hll_sketch_estimate(hll_union_agg(sketch) OVER (
            PARTITION BY block ORDER BY day RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW))"""
        for days in window_days
    }
    return (
        filter_attributable(orders)
        .groupBy(utc_date("created_at").alias("order_date"))
        .agg(*named_exprs(paid_orders="count(*)", sketch=_BUYER_SKETCH))
        .selectExpr("*", "unix_date(order_date) AS day")
        .selectExpr("*", f"explode(array({block_expr}, {block_expr} + 1)) AS block")
        .select("*", *named_exprs(**buyer_count_exprs))
        .filter(f"block = {block_expr}")
        .select("order_date", "paid_orders", *buyer_count_exprs)
    )


def estimate_order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of paid order totals by year and payment method."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentiles_expr = f"percentile_approx(total_amount, array({fractions_sql}), {PERCENTILE_ACCURACY})"
    percentile_columns = [
        f"amounts[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return (
        filter_not_null(orders.filter(PAYMENT_SUCCESS_FILTER), "total_amount")
        .groupBy(utc_year("created_at").alias("order_year"), "payment_method")
        .agg(*named_exprs(paid_orders="count(*)", amounts=percentiles_expr))
        .selectExpr("* EXCEPT (amounts)", *percentile_columns)
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers and products that account for at least `min_share` of all lines.

    The threshold is 75% of `min_share`, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_items_tracked = max(TRACKED_IDS, 20 * top_k)
    sketches = lines.agg(
        *named_exprs(
            total_lines="count(*)",
            customers=f"approx_top_k(customer_id, {top_k}, {max_items_tracked})",
            products=f"approx_top_k(product_id, {top_k}, {max_items_tracked})",
        )
    )
    unpivot_expr = (
        "stack(2, 'customer', customers, 'product', products) AS (entity, ids)"
    )
    return (
        sketches.selectExpr(unpivot_expr, "total_lines")
        .selectExpr(
            "entity", "inline(ids) AS (entity_id, line_estimate)", "total_lines"
        )
        .filter(
            f"entity_id IS NOT NULL AND line_estimate >= {threshold}D * total_lines"
        )
    )
