"""Predefined report queries that run against an export directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import customers, estimates, fulfilment, products, revenue
from tillhouse.shop import REPORTING_DATE, Shop
from tillhouse.warehouse import Warehouse


def product_sales_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line revenue and distinct order and buyer counts per product."""
    shop = Shop(spark, data_dir)
    return products.aggregate_sales_at_order_grain(shop.products, shop.orders)


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales over the category hierarchy, with subtotals and a grand total."""
    shop = Shop(spark, data_dir)
    return products.rollup_by_category(shop.products, shop.lines)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each category and year."""
    shop = Shop(spark, data_dir)
    return products.get_top_per_category(shop.products, shop.lines)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    shop = Shop(spark, data_dir)
    return products.assign_abc_classes(shop.products, shop.lines)


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue products with no paid order lines."""
    shop = Shop(spark, data_dir)
    return products.find_unsold_products(shop.products, shop.lines)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced far from their product's median price."""
    return products.find_price_outliers(Shop(spark, data_dir).lines)


def customer_rank_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total amount paid, counting each order once."""
    shop = Shop(spark, data_dir)
    return customers.rank_at_order_grain(shop.accounts, shop.orders)


def top_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-spending customers in each home region."""
    shop = Shop(spark, data_dir)
    return customers.get_top_per_region(shop.accounts, shop.orders)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.compute_rfm_scores(Shop(spark, data_dir).orders, REPORTING_DATE)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers from each monthly sign-up cohort in each subsequent month."""
    shop = Shop(spark, data_dir)
    return customers.cohort_retention(shop.accounts, shop.orders)


def demographic_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by age group, gender and product category."""
    shop = Shop(spark, data_dir)
    return customers.aggregate_demographic_spend(
        shop.accounts, shop.products, shop.lines, shop.sampled_lines
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, buyers, new buyers and growth by month."""
    return revenue.by_month(Shop(spark, data_dir).orders)


def promo_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers, revenue, discount and first purchases by promotion code."""
    return revenue.aggregate_by_promotion(Shop(spark, data_dir).orders)


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines with region, category and allocated amount to a scratch warehouse."""
    shop = Shop(spark, data_dir)
    lines = revenue.denormalise_lines(shop.accounts, shop.products, shop.orders)
    return Warehouse.scratch(spark).publish("gold", "order_lines_wide", lines)


def payment_method_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and lost amount by payment method and month."""
    return fulfilment.summarise_payment_outcomes(Shop(spark, data_dir).orders)


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when the customer paid within a day of each failed payment."""
    return fulfilment.find_payment_recoveries(Shop(spark, data_dir).orders)


def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipping fees and deadlines by distance from the customer's home."""
    shop = Shop(spark, data_dir)
    return fulfilment.aggregate_by_distance_band(shop.accounts, shop.orders)


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and month, with subtotals for each dimension."""
    shop = Shop(spark, data_dir)
    return estimates.estimate_category_buyers(
        shop.products, shop.lines, shop.sampled_lines
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for each day."""
    return estimates.estimate_active_customers(Shop(spark, data_dir).orders)


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by year and payment method."""
    return estimates.estimate_order_value_percentiles(Shop(spark, data_dir).orders)


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that account for roughly 1% or more of all order lines."""
    return estimates.find_heavy_hitters(Shop(spark, data_dir).lines)
