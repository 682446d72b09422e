"""Transform the shop's raw string exports into typed customers, products, orders and order lines.

Casting and exploding are row-level transformations, so batch and streaming jobs share them.
With `strict`, unparseable values fail the job instead of becoming null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.labels import (
    bucket_values,
    full_name,
    sentinel_to_null,
    recode,
)
from tillhouse.functions.parsing import parse, parse_json_array
from tillhouse.functions.sql import quoted
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.ordering import OrderedRows
from tillhouse.operators.rows import (
    cast_columns,
    explode_items,
    flatten_struct,
    with_surrogate_id,
)

PRODUCT_COLUMN_NAMES = {
    "id": "product_id",
    "masterCategory": "master_category",
    "subCategory": "sub_category",
    "articleType": "article_type",
    "baseColour": "base_colour",
    "productDisplayName": "product_display_name",
}

# Mappings between source catalogue labels and the normalized labels used in the warehouse.
GENDER_CODES = {"M": ("Men", "Boys"), "F": ("Women", "Girls"), "U": ("Unisex",)}
UNKNOWN_GENDER = "Undefined"
SUB_CATEGORY_SYNONYMS = {"Skin": "Skin Care", "Perfumes": "Fragrance"}
SUB_CATEGORY_PLURALS = {
    "Apparel Set": "Apparel Sets",
    "Dress": "Dresses",
    "Saree": "Sarees",
    "Water Bottle": "Water Bottles",
    "Sandal": "Sandals",
    "Fragrance": "Fragrances",
}
ARTICLE_TYPE_SPELLINGS = {
    "Tshirts": "T-Shirts",
    "Night suits": "Night Suits",
    "Key chain": "Key Chain",
    "Ipad": "iPad",
    "Mens Grooming Kit": "Men's Grooming Kit",
}
NA_AS_NULL_COLUMNS = ("base_colour", "usage")

# An order line has its order's columns, with the basket replaced by the fields of one item.
LINE_COLUMNS = (
    "customer_id",
    "booking_id",
    "session_id",
    "product_id",
    "quantity",
    "item_price",
    "payment_method",
    "payment_status",
    "promo_amount",
    "promo_code",
    "shipment_fee",
    "shipment_date_limit",
    "shipment_location_lat",
    "shipment_location_long",
    "total_amount",
    "created_at",
)

# Sum of quantity * price over the array added by `with_basket`; null if any input is null.
BASKET_VALUE_SQL = "aggregate(basket, 0D, (sum, line) -> sum + line.quantity * double(line.item_price))"

ORDER_SORT_COLUMNS = ("created_at", "booking_id", "customer_id")


def cast_accounts(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cast all customer rows and combine first and last names into a trailing `name` column."""
    return (
        cast_columns(raw, schemas.CUSTOMER, strict)
        .withColumn("name", full_name("first_name", "last_name"))
        .drop("first_name", "last_name")
    )


def deduplicate_customers(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate customers by parsed ID (7 and 007 match), adding a `source_rows` count.

    Keeps the row with the latest join date, breaking ties by raw values in ascending order. This is
    deterministic across runs and task retries after executor loss. Only that row is fully cast.
    """
    helper_columns = {
        "_id": parse("customer_id", "bigint"),
        "_age": -F.unix_date(parse("first_join_date", "date")),
    }
    if strict:
        # Unparseable values must fail the job even in discarded duplicates.
        cast_types = {
            name: dtype for name, dtype in schemas.CUSTOMER.items() if dtype != "string"
        }
        helper_columns["_checked"] = F.hash(
            *(parse(name, dtype, True) for name, dtype in cast_types.items())
        )
    order_by = ["_age", *(name for name in schemas.CUSTOMER if name != "customer_id")]
    deduplicated_df = keep_first(
        raw.withColumns(helper_columns), ["_id"], order_by, source_rows="count(*)"
    )
    customers_df = cast_accounts(deduplicated_df.drop(*helper_columns))
    return customers_df.selectExpr("* EXCEPT (source_rows)", "source_rows")


def clean_customers(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return silver customers: the output of `deduplicate_customers` without `source_rows`."""
    return deduplicate_customers(raw, strict).drop("source_rows")


def gender_code(column: str) -> Column:
    """Map a product's gender label to M, F or U, or to Undefined if it is unrecognized or null."""
    return bucket_values(column, GENDER_CODES, UNKNOWN_GENDER)


def normalize_sub_category(column: str) -> Column:
    """Map sub-category synonyms to a canonical label, then pluralize it."""
    return recode(column, SUB_CATEGORY_SYNONYMS, SUB_CATEGORY_PLURALS)


def clean_products(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cast all product rows, rename columns to snake_case and normalize labels."""
    normalized_labels = {
        "gender": gender_code("gender"),
        "sub_category": normalize_sub_category("sub_category"),
        "article_type": recode("article_type", ARTICLE_TYPE_SPELLINGS),
        **{column: sentinel_to_null(column) for column in NA_AS_NULL_COLUMNS},
    }
    typed_df = cast_columns(raw, schemas.PRODUCT, strict)
    return typed_df.withColumnsRenamed(PRODUCT_COLUMN_NAMES).withColumns(
        normalized_labels
    )


def cast_orders(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cast all order rows, leaving the basket as an unparsed string."""
    return cast_columns(raw, schemas.TRANSACTIONS, strict)


def add_transaction_ids(orders_df: DataFrame) -> DataFrame:
    """Prepend a `transaction_id` to typed orders, numbered from 1 in time order with nulls last.

    Unlike the IDs from `order_lines`, these are deterministic across clusters but require a sort.
    """
    ordered_rows = OrderedRows(orders_df, *map(F.asc_nulls_last, ORDER_SORT_COLUMNS))
    numbered_df = ordered_rows.row_number("transaction_id").rows()
    return numbered_df.selectExpr("transaction_id", "* EXCEPT (transaction_id)")


def _parse_basket(strict: bool = False) -> Column:
    return parse_json_array("product_metadata", schemas.BASKET_ITEM_SCHEMA, strict)


def with_basket(orders_df: DataFrame) -> DataFrame:
    """Add `basket`, the array of an order's lines; it is null or empty if there are none.

    The array is emitted by a single-row generator so that filters on it don't re-parse the JSON.
    """
    return orders_df.withColumn(
        "basket", F.explode(F.array(F.array_compact(_parse_basket())))
    )


def explode_baskets(
    orders_df: DataFrame, parsed: bool = False, strict: bool = False
) -> DataFrame:
    """Explode typed orders into one row per line. Columns outside the export schema come last.

    Set `parsed` if `with_basket` has already been applied, to avoid parsing the baskets again.
    """
    exploded_df = explode_items(
        orders_df, "basket" if parsed else _parse_basket(strict), "_line"
    )
    known_columns = (
        {*schemas.TRANSACTIONS, "basket"} if parsed else schemas.TRANSACTIONS
    )
    extra_columns = [
        quoted(name) for name in orders_df.columns if name not in known_columns
    ]
    lines_df = flatten_struct(exploded_df, "_line").withColumn(
        "item_price", F.expr("double(item_price)")
    )
    return lines_df.selectExpr(*LINE_COLUMNS, *extra_columns)


def explode_baskets_with_ids(
    orders_df: DataFrame, parsed: bool = False, strict: bool = False
) -> DataFrame:
    """Apply `explode_baskets` and prepend a `transaction_id` shared by all lines of an order."""
    lines_df = explode_baskets(
        with_surrogate_id(orders_df, "transaction_id"), parsed, strict
    )
    return lines_df.selectExpr("transaction_id", "* EXCEPT (transaction_id)")


def order_lines(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return silver transactions: raw orders cast and exploded into lines with transaction IDs."""
    return explode_baskets_with_ids(cast_orders(raw, strict), strict=strict)


# Bronze-to-silver transformation for each table.
CLEANERS = {
    "customer": clean_customers,
    "product": clean_products,
    "transactions": order_lines,
}
