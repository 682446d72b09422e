"""One job per table. Each reads from the upstream layer and returns the table it writes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import marts, schemas
from tillhouse.cleaning import CLEANERS
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.feed import select_columns_by_header
from tillhouse.sources.tables import Table
from tillhouse.warehouse import Warehouse

PRODUCT_FEED_COLUMNS = (*schemas.PRODUCT, "brand", "material")


def build_bronze(
    spark: SparkSession,
    entity: str,
    raw_folder: str,
    bronze_folder: str,
    sep: str = ",",
    escape: str = "\\",
    file_format: str | None = None,
) -> DataFrame:
    """Ingest `<raw_folder>/<entity>.csv` (a file or folder) into bronze unchanged, as strings."""
    table = Table(spark, f"{bronze_folder}/{entity}", file_format=file_format)
    table.overwrite(read_csv(spark, f"{raw_folder}/{entity}.csv", sep, escape))
    return table.read()


def build_bronze_feed(
    feed: DataFrame, folder: str, columns: Sequence[str] = PRODUCT_FEED_COLUMNS
) -> DataFrame:
    """Ingest feed files with differing headers into one bronze table of string columns."""
    table = Table(feed.sparkSession, folder)
    table.overwrite(select_columns_by_header(feed, columns))
    return table.read()


def build_silver(
    warehouse: Warehouse,
    entity: str,
    bronze_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean and publish an entity from `bronze_path`, by default the warehouse's bronze table."""
    bronze_table = Table(
        warehouse.spark, bronze_path or warehouse.folder("bronze", entity)
    )
    cleaned_df = CLEANERS[entity](bronze_table.read(), strict)
    if entity == "transactions":
        return publish_lines(warehouse, cleaned_df)
    return warehouse.publish("silver", entity, cleaned_df)


def publish_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the silver order lines and truncate the booking versions from earlier merges."""
    published_df = warehouse.publish("silver", "transactions", lines)
    if (versions := warehouse.table("silver", "booking_versions")).exists():
        versions.overwrite(versions.read().limit(0))
    return published_df


def build_customer_rank(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Publish the customer mart, highest spend first, with tenure as of today by default."""
    customers = warehouse.published("silver", "customer")
    lines = warehouse.published("silver", "transactions")
    return warehouse.publish(
        "gold", "customer_rank", marts.customer_rank(customers, lines, as_of)
    )


def build_product_sales(warehouse: Warehouse) -> DataFrame:
    """Publish the product mart, highest quantity first."""
    products = warehouse.published("silver", "product")
    lines = warehouse.published("silver", "transactions")
    sales = marts.sort_by_quantity_sold(marts.product_sales(products, lines))
    return warehouse.publish("gold", "product_sales", sales)
