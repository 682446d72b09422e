"""Query entry points for the batch jobs. Those that write tables use their own scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import cleaning, marts
from tillhouse.parallel import run_in_parallel
from tillhouse.plans import erasure, layers
from tillhouse.plans.refresh import load_exports
from tillhouse.shop import REPORTING_DATE, Shop
from tillhouse.warehouse import Warehouse

SALES_BY_SEASON_AND_GENDER = """
WITH sold AS (
    SELECT product_id, count(*) AS line_count, sum(quantity) AS units,
           sum(item_price) AS price_sum, count(item_price) AS price_count
    FROM ${database}.silver_transactions
    WHERE payment_status = 'Success'
    GROUP BY product_id
)
SELECT season, gender, sum(line_count) AS line_count, sum(units) AS units,
       try_divide(sum(price_sum), sum(price_count)) AS avg_item_price
FROM ${database}.silver_product JOIN sold USING (product_id)
GROUP BY season, gender
"""

CUSTOMERS_BY_REGION = """
SELECT home_country, home_location, count(*) AS customers, min(first_join_date) AS first_joined
FROM ${database}.silver_customer
GROUP BY home_country, home_location
"""


def _build_silver_warehouse(
    spark: SparkSession, folder: str, *entities: str
) -> Warehouse:
    """Create a scratch warehouse and build the given silver tables from the exports in `folder`."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark)
    build_table = partial(layers.build_silver, warehouse)
    run_in_parallel(
        spark,
        *(
            partial(build_table, entity, shop.path(f"raw_{entity}"))
            for entity in entities
        ),
    )
    return warehouse


def bronze_product_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest product files with differing headers into one bronze table of string columns."""
    target_folder = Warehouse.scratch(spark).folder("bronze", "product_feed_rows")
    return layers.build_bronze_feed(
        Shop(spark, folder).raw("product_feed"), target_folder
    )


def silver_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish typed customers, deduplicated by id, with a full name."""
    return _build_silver_warehouse(spark, folder, "customer").published(
        "silver", "customer"
    )


def silver_product(spark: SparkSession, folder: str) -> DataFrame:
    """Publish typed products with normalized column names and labels."""
    return _build_silver_warehouse(spark, folder, "product").published(
        "silver", "product"
    )


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one typed row per order line."""
    return _build_silver_warehouse(spark, folder, "transactions").published(
        "silver", "transactions"
    )


def gold_customer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every customer's purchases, spend, activity dates, tenure and rank."""
    warehouse = _build_silver_warehouse(spark, folder, "customer", "transactions")
    return layers.build_customer_rank(warehouse, REPORTING_DATE)


def gold_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the quantity, revenue and line count of every product sold."""
    return layers.build_product_sales(
        _build_silver_warehouse(spark, folder, "product", "transactions")
    )


def sql_over_published_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by season and product gender using SQL on the published silver tables."""
    warehouse = _build_silver_warehouse(spark, folder, "product", "transactions")
    return warehouse.sql(SALES_BY_SEASON_AND_GENDER)


def customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by region using SQL on the published silver table."""
    return _build_silver_warehouse(spark, folder, "customer").sql(CUSTOMERS_BY_REGION)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 customers by spend, with their mart metrics."""
    shop = Shop(spark, folder)
    return marts.top_customers(shop.customers, shop.lines, REPORTING_DATE)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 products by quantity sold, with their mart metrics."""
    shop = Shop(spark, folder)
    return marts.top_products(marts.product_sales(shop.products, shop.lines))


def customer_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate customer records deterministically, keeping one row per customer."""
    return cleaning.deduplicate_customers(Shop(spark, folder).raw("raw_customer"))


def stable_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive transaction ids in chronological order, independent of file splits."""
    orders = Shop(spark, folder).orders.select(*cleaning.ORDER_SORT_COLUMNS)
    return cleaning.add_transaction_ids(orders)


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the PII of accounts inactive for two years and return the per-account report."""
    warehouse = Warehouse.scratch(spark)
    load_exports(warehouse, Shop(spark, folder), REPORTING_DATE)
    cutoff = REPORTING_DATE.replace(year=REPORTING_DATE.year - 2)
    erasure.erase_inactive(warehouse, cutoff)
    return erasure.build_erasure_report(warehouse, cutoff)
