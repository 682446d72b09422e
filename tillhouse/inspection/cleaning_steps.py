"""Queries that inspect each cleaning step, most showing raw and cleaned values side by side."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import cleaning
from tillhouse.functions.labels import full_name, sentinel_to_null, recode
from tillhouse.functions.parsing import parse
from tillhouse.operators.rows import explode_items, flatten_struct, with_surrogate_id
from tillhouse.shop import Shop
from tillhouse.sources.tables import Table
from tillhouse.warehouse import Warehouse

_KEEP_NULLS_JSON_OPTIONS = {"ignoreNullFields": "false"}


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bronze orders before cleaning, using the schema of the stored files."""
    return Table(spark, Shop(spark, folder).path("raw_transactions")).read()


def typed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders after type casting, before their baskets are exploded."""
    return Shop(spark, folder).orders


def published_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed orders to a scratch warehouse and read them back by table name."""
    return Warehouse.scratch(spark).publish(
        "silver", "orders", Shop(spark, folder).orders
    )


def order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's creation time and shipping deadline, both raw and parsed."""
    parsed_names = {"created_at": "ordered_at", "shipment_date_limit": "ship_by"}
    raw_df = (
        Shop(spark, folder).raw("raw_transactions").select("booking_id", *parsed_names)
    )
    return raw_df.withColumns(
        {target: parse(source, "timestamp") for source, target in parsed_names.items()}
    )


def numbered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's surrogate transaction id, assigned before it is exploded into lines."""
    orders_df = Shop(spark, folder).orders.select(
        "booking_id", "customer_id", "created_at"
    )
    return with_surrogate_id(orders_df, "transaction_id")


def _baskets(spark: SparkSession, folder: str) -> DataFrame:
    raw_df = Shop(spark, folder).raw("raw_transactions")
    return cleaning.with_basket(raw_df).select("booking_id", "basket")


def parsed_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parsed basket as JSON, or null if the raw string is malformed."""
    return _baskets(spark, folder).withColumn(
        "basket", F.to_json("basket", _KEEP_NULLS_JSON_OPTIONS)
    )


def basket_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per basket item, serialised as JSON."""
    items_df = explode_items(_baskets(spark, folder), "basket", "item")
    return items_df.select(
        "booking_id", F.to_json("item", _KEEP_NULLS_JSON_OPTIONS).alias("item")
    )


def item_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each basket item into its product, quantity and integer price."""
    items_df = explode_items(_baskets(spark, folder), "basket", "item")
    return flatten_struct(items_df.drop("basket"), "item")


def customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's first name, last name and derived full name."""
    names_df = (
        Shop(spark, folder)
        .raw("raw_customer")
        .select("customer_id", "first_name", "last_name")
    )
    return names_df.withColumn("name", full_name("first_name", "last_name"))


def typed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed accounts with first and last names dropped, before deduplication."""
    return Shop(spark, folder).accounts


def surviving_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts deduplicated by customer id."""
    return Shop(spark, folder).customers


def renamed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw products with columns renamed to match the warehouse schema."""
    return (
        Shop(spark, folder)
        .raw("raw_product")
        .withColumnsRenamed(cleaning.PRODUCT_COLUMN_NAMES)
    )


def fragrance_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw products in the synonymous Perfumes and Fragrance sub-categories."""
    return renamed_products(spark, folder).filter(
        "sub_category IN ('Perfumes', 'Fragrance')"
    )


def _with_cleaned_labels(
    spark: SparkSession, folder: str, **cleaning_exprs: Column
) -> DataFrame:
    labels_df = renamed_products(spark, folder).select("product_id", *cleaning_exprs)
    return labels_df.withColumns(
        {f"cleaned_{name}": expr for name, expr in cleaning_exprs.items()}
    )


def gender_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's gender label and its code."""
    return _with_cleaned_labels(spark, folder, gender=cleaning.gender_code("gender"))


def merged_sub_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's sub-category after merging synonyms, before pluralisation."""
    recoded = recode("sub_category", cleaning.SUB_CATEGORY_SYNONYMS)
    return _with_cleaned_labels(spark, folder, sub_category=recoded)


def uniform_sub_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's sub-category after merging synonyms and pluralising."""
    return _with_cleaned_labels(
        spark, folder, sub_category=cleaning.normalize_sub_category("sub_category")
    )


def respelled_article_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's article type with its spelling standardised."""
    recoded = recode("article_type", cleaning.ARTICLE_TYPE_SPELLINGS)
    return _with_cleaned_labels(spark, folder, article_type=recoded)


def missing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's colour and usage with the NA sentinel replaced by null."""
    cleaning_exprs = {
        column: sentinel_to_null(column) for column in cleaning.NA_AS_NULL_COLUMNS
    }
    return _with_cleaned_labels(spark, folder, **cleaning_exprs)
