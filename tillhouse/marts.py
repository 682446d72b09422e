"""Customer spend and product sales data marts.

Both work at the grain of basket lines and add an order's whole total once per line, so a two-line
order of 100 counts as two orders and 200. `tillhouse.reports` has the versions that count each
order once, and `tillhouse.quality.integrity.reconcile_marts` explains the difference.

Lines are aggregated to one row per id before joining to a dimension. The shuffle then carries
partial sums instead of lines, which avoids skew even if one id accounts for a third of all lines.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.dimensions import build_customer_dim
from tillhouse.functions.dates import days_since
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranking import dense_rank
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER

CUSTOMER_ATTRIBUTES = (
    "name",
    "gender",
    "birthdate",
    "home_location",
    "home_country",
    "home_location_lat",
    "home_location_long",
)
PRODUCT_LABELS = ("gender", "category", "sub_category", "article_type")
PRODUCT_MEASURES = ("total_quantity_sold", "total_revenue", "total_orders")
RANK_COLUMN = "customer_rank_by_revenue"


def aggregate_purchases(purchases: DataFrame) -> DataFrame:
    """Aggregate paid lines or orders per customer: count, sum, mean and first and last timestamp.

    An unpaid row adds 0 to the sum, which is therefore null only if all rows are paid and none
    has an amount.
    """
    paid_filter = f"FILTER (WHERE {PAYMENT_SUCCESS_FILTER})"
    return purchases.groupBy("customer_id").agg(
        *named_exprs(
            total_orders=f"count(*) {paid_filter}",
            total_spent=f"sum(if({PAYMENT_SUCCESS_FILTER}, total_amount, 0))",
            avg_ticket=f"avg(total_amount) {paid_filter}",
            first_purchase_date=f"min(created_at) {paid_filter}",
            last_purchase_date=f"max(created_at) {paid_filter}",
        )
    )


def compute_customer_value(
    customers: DataFrame, lines: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the unranked customer mart. Customers without lines get a spend of 0."""
    return customers.join(aggregate_purchases(lines), "customer_id", "left").select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        *named_exprs(
            total_orders="coalesce(total_orders, 0)",
            total_spent="if(total_orders IS NULL, 0, total_spent)",
        ),
        "avg_ticket",
        "first_purchase_date",
        "last_purchase_date",
        days_since("first_join_date", as_of).alias("customer_lifetime_days"),
    )


def rank_by_spend(
    customers: DataFrame, spend_col: str = "total_spent", rank_col: str = RANK_COLUMN
) -> DataFrame:
    """Add a dense rank and sort by it: highest spend first, nulls last."""
    return dense_rank(customers, spend_col, rank_col)


def customer_rank(
    customers: DataFrame, lines: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the customer mart, highest spend first. Tenure runs to `as_of` (default: today)."""
    return rank_by_spend(compute_customer_value(customers, lines, as_of))


def rank_customer_totals(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """Rank every known customer id by its `aggregate_purchases` total, treating null as 0."""
    customer_totals = build_customer_dim(accounts).join(totals, "customer_id", "left")
    return rank_by_spend(customer_totals.fillna(0, ["total_orders", "total_spent"]))


def top_customers(
    customers: DataFrame, lines: DataFrame, as_of: date | None = None, limit: int = 50
) -> DataFrame:
    """Return the top `limit` rows of the customer mart by spend.

    Ranking after the limit is safe because every higher-spending customer is also in the result.
    """
    top_customers = (
        compute_customer_value(customers, lines, as_of)
        .orderBy(F.desc("total_spent"), F.asc_nulls_last("customer_id"))
        .limit(limit)
    )
    return top_customers.withColumn(
        RANK_COLUMN, F.expr("dense_rank() OVER (ORDER BY total_spent DESC)")
    )


def aggregate_sales(lines: DataFrame) -> DataFrame:
    """Aggregate paid lines per product id: quantity, sum of order totals and line count."""
    return (
        lines.filter(f"{PAYMENT_SUCCESS_FILTER} AND product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *named_exprs(
                total_quantity_sold="sum(quantity)",
                total_revenue="sum(total_amount)",
                total_orders="count(*)",
            )
        )
    )


def select_product_labels(products: DataFrame) -> DataFrame:
    """Select the columns that identify a row of the product mart."""
    column_mapping = {"product_display_name": "product", "master_category": "category"}
    return products.withColumnsRenamed(column_mapping).select(
        "product_id", "product", *PRODUCT_LABELS
    )


def join_product_labels(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Join product labels to `aggregate_sales` totals. Duplicate product rows double-count sales."""
    return (
        join_dimension(select_product_labels(products), totals, "product_id", "inner")
        .groupBy("product_id", "product", *PRODUCT_LABELS)
        .agg(
            *named_exprs(**{measure: f"sum({measure})" for measure in PRODUCT_MEASURES})
        )
        .select("product_id", "product", *PRODUCT_MEASURES, *PRODUCT_LABELS)
    )


def product_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the product mart, covering every catalogue product with a paid line."""
    return join_product_labels(products, aggregate_sales(lines))


def sort_by_quantity_sold(sales: DataFrame) -> DataFrame:
    """Sort the product mart by quantity sold, descending.

    The tiebreakers also spread the many rows with equal quantities across partitions.
    """
    tiebreakers = map(F.asc_nulls_last, ("product_id", "product", *PRODUCT_LABELS))
    return sales.orderBy(F.desc("total_quantity_sold"), *tiebreakers)


def top_products(sales: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top `limit` rows of the product mart by quantity sold."""
    return sort_by_quantity_sold(sales).limit(limit)
