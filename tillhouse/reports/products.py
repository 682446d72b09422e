"""Product sales and pricing reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning import with_basket
from tillhouse.dimensions import build_product_dim
from tillhouse.functions.dates import utc_year
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import OrderedRows
from tillhouse.operators.quantiles import compute_exact_medians
from tillhouse.operators.rows import filter_not_null
from tillhouse.reports.measures import LINE_REVENUE, UNITS
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER
from tillhouse.scratch import checkpoint, materialize


def aggregate_sales_at_order_grain(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate units, line revenue, distinct orders and distinct buyers per product.

    Sorting a basket makes each product's lines adjacent. Only the first of them counts toward the
    order total, which avoids shuffling lines by order for a distinct count.
    """
    lines = (
        with_basket(orders.filter(PAYMENT_SUCCESS_FILTER))
        .selectExpr("customer_id", "sort_array(basket) AS basket")
        .selectExpr("*", "posexplode_outer(basket) AS (place, line)")
        .selectExpr(
            "customer_id",
            "line.*",
            "get(basket, place - 1).product_id AS product_before",
        )
    )
    sales_by_buyer = lines.groupBy("product_id", "customer_id").agg(
        *named_exprs(
            units=UNITS,
            revenue=LINE_REVENUE,
            orders="count_if(NOT product_id <=> product_before)",
        )
    )
    totals = sales_by_buyer.groupBy("product_id").agg(
        *named_exprs(
            total_quantity_sold="sum(units)",
            total_revenue="sum(revenue)",
            total_orders="sum(orders)",
            buyers="count(customer_id)",
        )
    )
    return build_product_dim(products, product="product_display_name").join(
        totals, "product_id"
    )


def _aggregate_paid_lines(lines: DataFrame) -> DataFrame:
    measures = named_exprs(line_count="count(*)", units=UNITS, revenue=LINE_REVENUE)
    return lines.filter(PAYMENT_SUCCESS_FILTER).groupBy("product_id").agg(*measures)


def rollup_by_category(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up sales by category, sub-category and article type; `depth` counts grouped levels."""
    product_dim = build_product_dim(
        products,
        category="master_category",
        sub_category="sub_category",
        article_type="article_type",
    )
    levels = product_dim.columns[1:]
    depth_expr = f"{len(levels)} - bit_count(grouping_id())"
    measures = {
        "line_count": "sum(line_count)",
        "products": "count(*)",
        "units": "sum(units)",
        "revenue": "sum(revenue)",
    }
    return (
        product_dim.join(_aggregate_paid_lines(lines), "product_id")
        .rollup(*levels)
        .agg(*named_exprs(depth=depth_expr, **measures))
        .select("depth", *levels, *measures)
    )


def get_top_per_category(
    products: DataFrame, lines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by units sold for each category and year.

    Spark applies the `row_number` limit in every task before the shuffle, so each task shuffles
    at most `top_n` rows per group, even for a large category.
    """
    window_spec = "PARTITION BY category, order_year ORDER BY units DESC, product_id"
    return (
        filter_not_null(lines.filter(PAYMENT_SUCCESS_FILTER), "created_at")
        .groupBy("product_id", utc_year("created_at").alias("order_year"))
        .agg(*named_exprs(units=UNITS))
        .join(build_product_dim(products, category="master_category"), "product_id")
        .withColumn("position", F.expr(f"row_number() OVER ({window_spec})"))
        .filter(f"position <= {top_n}")
        .select("category", "order_year", "position", "product_id", "units")
    )


def assign_abc_classes(
    products: DataFrame, lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes based on the cumulative revenue share of higher-ranked products."""
    product_revenue = (
        _aggregate_paid_lines(lines)
        .filter("revenue > 0")
        .join(build_product_dim(products), "product_id")
        .select("product_id", "revenue")
    )
    return (
        OrderedRows(product_revenue, F.desc("revenue"), "product_id")
        .row_number("position")
        .running_total("so_far", "revenue", total="overall")
        .rows()
        .select(
            "product_id",
            "revenue",
            "position",
            *named_exprs(
                cumulative_share="so_far / overall",
                abc_class=f"""CASE
                    WHEN 100 * (so_far - revenue) < {a_percent} * overall THEN 'A'
                    WHEN 100 * (so_far - revenue) < {b_percent} * overall THEN 'B'
                    ELSE 'C'
                END""",
            ),
        )
    )


def find_unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return products with no paid order lines, with a summary of their purchase attempts."""
    attempts = lines.groupBy("product_id").agg(
        *named_exprs(
            paid=f"count_if({PAYMENT_SUCCESS_FILTER})",
            attempts="count(*)",
            last_attempt_at="max(created_at)",
        )
    )
    return (
        build_product_dim(
            products, product="product_display_name", category="master_category"
        )
        .join(attempts, "product_id", "left")
        .filter("coalesce(paid, 0) = 0")
        .select(
            "product_id",
            "product",
            "category",
            *named_exprs(unpaid_lines="coalesce(attempts, 0)"),
            "last_attempt_at",
        )
    )


def find_price_outliers(
    lines: DataFrame, factor: float = 3, min_lines: int = 10
) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's median price."""
    priced_lines = checkpoint(
        lines.filter("product_id IS NOT NULL AND item_price > 0").select(
            "booking_id", "product_id", "item_price"
        )
    )
    median_prices = materialize(
        compute_exact_medians(priced_lines, ["product_id"], "item_price")
        .filter(f"value_count >= {min_lines}")
        .selectExpr("product_id", "median AS median_price")
    )
    return (
        join_dimension(priced_lines, median_prices, "product_id", "inner")
        .filter(
            f"item_price > {factor} * median_price OR {factor} * item_price < median_price"
        )
        .selectExpr(
            *priced_lines.columns,
            "median_price",
            "item_price / median_price AS price_ratio",
        )
    )
