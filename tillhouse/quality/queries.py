"""Predefined data quality queries over an export folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import cleaning, schemas
from tillhouse.functions.parsing import parse
from tillhouse.functions.sql import literal
from tillhouse.operators import profiling
from tillhouse.operators.rows import union_all
from tillhouse.quality import integrity, values
from tillhouse.quality.quarantine import load_with_quarantine
from tillhouse.shop import REPORTING_DATE, Shop
from tillhouse.warehouse import Warehouse

PREVIEW_ROWS = 50
RAW_TYPES = {
    "raw_customer": schemas.CUSTOMER,
    "raw_product": schemas.PRODUCT,
    "raw_transactions": schemas.TRANSACTIONS,
}
OPTIONAL_LINE_COLUMNS = ("payment_status", "promo_code")
RAW_PRODUCT_LABELS = (
    "masterCategory",
    "subCategory",
    "articleType",
    "baseColour",
    "usage",
)

ACCOUNT_PLAUSIBILITY_RULES = {
    "home_off_the_globe": "abs(home_location_lat) > 90 OR abs(home_location_long) > 180",
    "joined_in_the_future": f"first_join_date > DATE'{REPORTING_DATE}'",
    "joined_before_birth": "first_join_date < birthdate",
    "joined_aged_over_110": "year(first_join_date) - year(birthdate) > 110",
}
ORDER_PLAUSIBILITY_RULES = {
    "shipped_off_the_globe": "abs(shipment_location_lat) > 90 OR abs(shipment_location_long) > 180",
    "deadline_before_order": "shipment_date_limit < created_at",
    "discount_without_code": "promo_amount > 0 AND coalesce(trim(promo_code), '') = ''",
}


def _union_with_table_name(**results: DataFrame) -> DataFrame:
    return union_all(
        *(
            df.selectExpr(f"{literal(name)} AS table_name", "*")
            for name, df in results.items()
        )
    )


def silver_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return 50 arbitrary cleaned basket lines. The scan stops once the limit is reached."""
    return Shop(spark, folder).lines.select(*cleaning.LINE_COLUMNS).limit(PREVIEW_ROWS)


def customer_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return 50 arbitrary typed customer rows."""
    return Shop(spark, folder).accounts.limit(PREVIEW_ROWS)


def payment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of payment method and status in orders."""
    return (
        Shop(spark, folder).orders.select("payment_method", "payment_status").distinct()
    )


def synonym_label_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return products in synonymous sub-categories, with their normalised label."""
    synonyms = [
        label for pair in cleaning.SUB_CATEGORY_SYNONYMS.items() for label in pair
    ]
    raw_products = Shop(spark, folder).raw("raw_product")
    products = raw_products.withColumnsRenamed(cleaning.PRODUCT_COLUMN_NAMES)
    return products.filter(
        f"sub_category IN ({', '.join(map(literal, synonyms))})"
    ).select(
        parse("product_id", "bigint").alias("product_id"),
        "product_display_name",
        "sub_category",
        cleaning.normalize_sub_category("sub_category").alias("cleaned_sub_category"),
    )


def column_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for the categorical columns."""
    shop = Shop(spark, folder)
    product_columns = [
        "gender",
        "master_category",
        "sub_category",
        "article_type",
        "base_colour",
        "season",
        "year",
        "usage",
    ]
    return _union_with_table_name(
        customer=profiling.value_counts(
            shop.accounts, ["gender", "device_type", "home_country"]
        ),
        product=profiling.value_counts(shop.products, product_columns),
        transactions=profiling.value_counts(
            shop.lines, ["payment_method", "payment_status"]
        ),
    )


def customer_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each column of the typed customer rows."""
    return profiling.profile_nulls(Shop(spark, folder).accounts)


def product_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each column of the cleaned products."""
    return profiling.profile_nulls(Shop(spark, folder).products)


def required_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the required line and product columns."""
    shop = Shop(spark, folder)
    required_columns = [
        name for name in cleaning.LINE_COLUMNS if name not in OPTIONAL_LINE_COLUMNS
    ]
    return _union_with_table_name(
        transactions=profiling.count_nulls(shop.lines, required_columns),
        product=profiling.count_nulls(shop.products, ["product_display_name"]),
    )


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return email addresses shared by multiple customers."""
    customer_emails = (
        Shop(spark, folder).accounts.select("email", "customer_id").distinct()
    )
    return profiling.find_duplicate_keys(customer_emails, ["email"], "customer_count")


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer ids with multiple rows, which silver deduplicates."""
    return profiling.find_duplicate_keys(Shop(spark, folder).accounts, ["customer_id"])


def customer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with conflicting rows and the columns where silver discards a value."""
    return profiling.find_conflicting_columns(
        Shop(spark, folder).accounts, "customer_id"
    )


def duplicate_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate product ids, which inflate the product mart."""
    return profiling.find_duplicate_keys(Shop(spark, folder).products, ["product_id"])


def emails_not_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose email address contains uppercase letters."""
    emails = Shop(spark, folder).accounts.select("customer_id", "email")
    return profiling.find_non_lowercase(emails, "email").distinct()


def delivered_emails_not_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming customer updates whose email address contains uppercase letters."""
    updates = Shop(spark, folder).raw("customer_updates").select("update_id", "email")
    return profiling.find_non_lowercase(updates, "email")


def negative_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a negative total, promotion or shipping fee."""
    amount_columns = {
        "negative_total": "total_amount",
        "negative_promo": "promo_amount",
        "negative_fee": "shipment_fee",
    }
    orders = Shop(spark, folder).orders.select("booking_id", *amount_columns.values())
    return profiling.find_negative_values(orders, **amount_columns)


def negative_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return basket lines with a negative quantity or price."""
    lines = Shop(spark, folder).lines.select(
        "booking_id",
        "customer_id",
        "created_at",
        "product_id",
        "quantity",
        "item_price",
    )
    return profiling.find_negative_values(
        lines, negative_quantity="quantity", negative_price="item_price"
    )


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and min/max values for each cleaned column."""
    shop = Shop(spark, folder)
    return _union_with_table_name(
        customer=profiling.compute_column_stats(shop.accounts),
        product=profiling.compute_column_stats(shop.products),
        transactions=profiling.compute_column_stats(
            shop.lines.select(*cleaning.LINE_COLUMNS)
        ),
    )


def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw values that would fail a strict load or be cast to null in a lenient one."""
    shop = Shop(spark, folder)
    return _union_with_table_name(
        **{
            name: values.count_cast_failures(shop.raw(name), RAW_TYPES[name])
            for name in RAW_TYPES
        }
    )


def implausible_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows whose values parse successfully but violate a plausibility rule."""
    shop = Shop(spark, folder)
    return _union_with_table_name(
        customer=profiling.count_rule_violations(
            shop.accounts, ACCOUNT_PLAUSIBILITY_RULES
        ),
        transactions=profiling.count_rule_violations(
            shop.orders, ORDER_PLAUSIBILITY_RULES
        ),
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each raw column's cardinality to distinguish categorical columns from keys."""
    shop = Shop(spark, folder)
    return _union_with_table_name(
        **{
            name: profiling.estimate_distinct_counts(shop.raw(name))
            for name in RAW_TYPES
        }
    )


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return product labels that differ only in case, spacing, hyphens or a plural s."""
    return values.find_label_variants(
        Shop(spark, folder).raw("raw_product"), RAW_PRODUCT_LABELS
    )


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each product feed file differs from the expected schema."""
    return values.detect_schema_drift(
        Shop(spark, folder).raw("product_feed"), list(schemas.PRODUCT)
    )


def transactions_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders into a scratch warehouse and return those that were quarantined."""
    raw_orders = Shop(spark, folder).raw("raw_transactions")
    return load_with_quarantine(Warehouse.scratch(spark), raw_orders).select(
        "booking_id",
        "customer_id",
        "created_at",
        "total_amount",
        "product_metadata",
        "reason",
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return ids in orders that match no customer or product and are dropped by the marts."""
    shop = Shop(spark, folder)
    return integrity.find_orphan_ids(shop.accounts, shop.products, shop.lines)


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose total is inconsistent with their basket, promotion and shipping fee."""
    return integrity.find_total_mismatches(Shop(spark, folder).orders)


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile revenue in the two marts against paid orders, stage by stage."""
    shop = Shop(spark, folder)
    return integrity.reconcile_marts(shop.accounts, shop.products, shop.orders)


def repeated_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate bookings in the export and their overcounted revenue."""
    return integrity.find_duplicate_bookings(
        Shop(spark, folder).raw("raw_transactions")
    )
