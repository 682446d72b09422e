"""Revenue reports by month and promotion, and denormalised order lines for ad hoc analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning import BASKET_VALUE_SQL, explode_baskets, with_basket
from tillhouse.dimensions import build_customer_dim, build_product_dim
from tillhouse.functions.dates import utc_month
from tillhouse.functions.labels import normalize_key
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import sample_keys, join_dimension
from tillhouse.operators.rows import filter_not_null
from tillhouse.reports.measures import ORDER_REVENUE
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER
from tillhouse.scratch import checkpoint


def by_month(orders: DataFrame) -> DataFrame:
    """Compute paid orders, revenue, buyers, new buyers and growth by month.

    Both windows run over monthly aggregates, so the number of months bounds their partition size.
    """
    first_month_expr = "min(order_month) OVER (PARTITION BY customer_id)"
    monthly_totals = (
        filter_not_null(orders.filter(PAYMENT_SUCCESS_FILTER), "created_at")
        .groupBy("customer_id", utc_month("created_at").alias("order_month"))
        .agg(*named_exprs(paid_orders="count(*)", revenue=ORDER_REVENUE))
        .withColumn("is_new", F.expr(f"order_month = {first_month_expr}"))
        .groupBy("order_month")
        .agg(
            *named_exprs(
                paid_orders="sum(paid_orders)",
                revenue="sum(revenue)",
                buyers="count(customer_id)",
                new_buyers="count(customer_id) FILTER (WHERE is_new)",
            )
        )
    )
    month_window = "OVER (ORDER BY order_month)"
    return monthly_totals.select(
        "*",
        *named_exprs(
            growth=f"""CASE WHEN lag(order_month) {month_window} = add_months(order_month, -1)
                THEN try_divide(revenue, lag(revenue) {month_window}) - 1 END""",
            revenue_to_date=f"sum(revenue) {month_window}",
        ),
    )


def aggregate_by_promotion(orders: DataFrame) -> DataFrame:
    """Aggregate paid orders, buyers, revenue, discount and first purchases by promotion code."""
    promo_usage = checkpoint(
        orders.filter(PAYMENT_SUCCESS_FILTER)
        .groupBy(
            "customer_id",
            normalize_key("promo_code", capitals=True).alias("promo_code"),
        )
        .agg(
            *named_exprs(
                paid_orders="count(*)",
                amounts="count(total_amount)",
                revenue=ORDER_REVENUE,
                discount="coalesce(sum(promo_amount), 0)",
                first_at="min(created_at)",
            )
        )
    )
    first_purchases = promo_usage.groupBy("customer_id").agg(
        *named_exprs(first_at="min(first_at)", is_first="true")
    )
    return (
        promo_usage.join(first_purchases, ["customer_id", "first_at"], "left")
        .groupBy("promo_code")
        .agg(
            *named_exprs(
                paid_orders="sum(paid_orders)",
                buyers="count(customer_id)",
                revenue="sum(revenue)",
                discount="sum(discount)",
                avg_ticket="try_divide(sum(revenue), sum(amounts))",
                first_time_buyers="count(is_first)",
            )
        )
    )


def denormalise_lines(
    accounts: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Enrich each order line with customer region, category and its share of the order total.

    The total is allocated in proportion to line value, or evenly if any value is null or their sum
    is not positive. The sum is computed before the basket is exploded, which avoids a shuffle.
    """
    lines = (
        with_basket(orders)
        .selectExpr(
            "*", f"{BASKET_VALUE_SQL} AS basket_value", "size(basket) AS line_count"
        )
        .selectExpr("*", "inline(basket)")
        .selectExpr("*", "quantity * double(item_price) AS line_value")
        .withColumn(
            "allocated_amount",
            F.expr(
                """CASE WHEN basket_value > 0 THEN total_amount * line_value / basket_value
                ELSE total_amount / line_count END"""
            ),
        )
    )
    sample = sample_keys(orders)
    customer_dim = build_customer_dim(accounts, home_location="home_location")
    product_dim = build_product_dim(products, category="master_category")
    lines_with_region = join_dimension(
        lines, customer_dim, "customer_id", sample=sample
    )
    return join_dimension(
        lines_with_region, product_dim, "product_id", sample=explode_baskets(sample)
    ).select(
        "booking_id",
        "created_at",
        "payment_status",
        "customer_id",
        "home_location",
        "product_id",
        "category",
        "quantity",
        "line_value",
        "allocated_amount",
    )
