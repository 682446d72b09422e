"""Queries that inspect mart inputs and measures before dimension joins drop or fan out rows."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import marts
from tillhouse.functions.dates import days_since
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.rows import union_all
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER
from tillhouse.scratch import materialize
from tillhouse.shop import REPORTING_DATE, Shop

_LINE_DETAIL_COLUMNS = ("booking_id", "payment_status", "quantity", "total_amount")


def paid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paid order lines that the marts aggregate."""
    return (
        Shop(spark, folder).lines.drop("transaction_id").filter(PAYMENT_SUCCESS_FILTER)
    )


def product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product row with the labels used in the product mart."""
    return marts.select_product_labels(Shop(spark, folder).products)


def product_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the product rows per mart row, i.e. the join fan-out that multiplies its measures."""
    labels_df = product_labels(spark, folder)
    return labels_df.groupBy(*labels_df.columns).agg(*named_exprs(listings="count(*)"))


def lines_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join products to their order lines, dropping unsold products and unknown ids."""
    shop = Shop(spark, folder)
    products_df = shop.products.select("product_id", "product_display_name")
    lines_df = shop.lines.select("product_id", *_LINE_DETAIL_COLUMNS)
    return join_dimension(
        lines_df, products_df, "product_id", "inner", shop.sampled_lines
    )


def lines_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Join customers to their order lines, keeping one row with nulls for those who have none.

    A left join could not split a skewed customer's lines across tasks, so this unions an anti join
    and an inner join. The lines are materialised first so that baskets are parsed only once.
    """
    shop = Shop(spark, folder)
    customers_df = shop.customers.select("customer_id", "name")
    lines_df = materialize(shop.lines.select("customer_id", *_LINE_DETAIL_COLUMNS))
    unmatched_df = customers_df.join(
        lines_df.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return union_all(
        unmatched_df, join_dimension(lines_df, customers_df, "customer_id", "inner")
    )


def quantity_and_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the quantity and order totals for each product id with a paid line."""
    return marts.aggregate_sales(Shop(spark, folder).lines).drop("total_orders")


def paid_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the paid lines for each product id that has at least one."""
    return marts.aggregate_sales(Shop(spark, folder).lines).select(
        "product_id", "total_orders"
    )


def sales_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product mart sorted by quantity sold, matching its stored order."""
    shop = Shop(spark, folder)
    return marts.sort_by_quantity_sold(marts.product_sales(shop.products, shop.lines))


def _select_purchase_totals(
    spark: SparkSession, folder: str, *measures: str
) -> DataFrame:
    return marts.aggregate_purchases(Shop(spark, folder).lines).select(
        "customer_id", *measures
    )


def purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the paid lines for each customer id with order lines, including unknown ids."""
    return _select_purchase_totals(spark, folder, "total_orders")


def purchase_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total spend for each customer id with order lines."""
    return _select_purchase_totals(spark, folder, "total_spent")


def average_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line-weighted average order total for each customer id with order lines."""
    return _select_purchase_totals(spark, folder, "avg_ticket")


def purchase_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last paid purchase dates for each customer id with order lines."""
    return _select_purchase_totals(
        spark, folder, "first_purchase_date", "last_purchase_date"
    )


def spend_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customer ids with order lines by spend, including unknown ids."""
    return marts.rank_by_spend(purchase_sums(spark, folder))


def customer_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's join date and tenure in days as of the reporting date."""
    accounts_df = Shop(spark, folder).accounts.select("customer_id", "first_join_date")
    tenure = days_since("first_join_date", REPORTING_DATE)
    return accounts_df.withColumn("customer_lifetime_days", tenure)
