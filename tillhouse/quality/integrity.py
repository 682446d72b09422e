"""Integrity checks across columns, rows and tables: mismatched totals, duplicates and orphan ids."""

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.cleaning import BASKET_VALUE_SQL, with_basket
from tillhouse.functions.hashing import fingerprint
from tillhouse.functions.parsing import parse
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.rows import union_all
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER


def _stack_ids_sql(product_id_expr: str) -> str:
    """Build SQL that unpivots each line's customer and product ids, so one scan counts both."""
    return f"stack(2, 'customer', customer_id, 'product', {product_id_expr}) AS (entity, id)"


def _count_dimension_ids(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Count the dimension rows for each customer and product id as `listings`."""
    ids = union_all(
        accounts.selectExpr("'customer' AS entity", "customer_id AS id"),
        products.selectExpr("'product' AS entity", "product_id AS id"),
    )
    return ids.groupBy("entity", "id").agg(*named_exprs(listings="count(*)"))


def find_orphan_ids(
    accounts: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return customer and product ids in `lines` with no matching dimension row, including null."""
    return (
        lines.selectExpr("payment_status", _stack_ids_sql("product_id"))
        .groupBy("entity", "id")
        .agg(
            *named_exprs(
                line_count="count(*)", paid_lines=f"count_if({PAYMENT_SUCCESS_FILTER})"
            )
        )
        # Avoid an anti join: Catalyst would push it below the aggregate and shuffle every line.
        .join(_count_dimension_ids(accounts, products), ["entity", "id"], "left")
        .filter("listings IS NULL")
        .drop("listings")
        .withColumnRenamed("id", "missing_id")
    )


def reconcile_marts(
    accounts: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Reconcile paid order counts and totals across each stage that drops or fans out rows."""
    row_flags = named_exprs(has_line="place IS NOT NULL", further="(place > 0) IS TRUE")
    totals_by_id = (
        with_basket(orders.filter(PAYMENT_SUCCESS_FILTER))
        .selectExpr(
            "customer_id", "total_amount", "posexplode_outer(basket) AS (place, line)"
        )
        .selectExpr("total_amount", "place", _stack_ids_sql("line.product_id"))
        .groupBy("entity", "id", *row_flags)
        .agg(*named_exprs(row_count="count(*)", amount="sum(total_amount)"))
        .join(_count_dimension_ids(accounts, products), ["entity", "id"], "left")
    )
    # The number of times each stage counts a row of `totals_by_id`.
    stage_weights = {
        "paid_orders": "entity = 'customer' AND NOT further",
        "orders_with_lines": "entity = 'customer' AND has_line AND NOT further",
        "lines": "entity = 'customer' AND has_line",
        "customer_mart": "entity = 'customer' AND has_line AND listings > 0",
        "known_product_lines": "entity = 'product' AND listings > 0",
        "product_mart": "if(entity = 'product', listings, 0)",
    }
    stages_sql = ", ".join(f"""struct(
            '{stage}' AS stage,
            coalesce(sum(row_count * bigint({weight})), 0) AS row_count,
            coalesce(sum(amount * bigint({weight})), 0) AS amount
        )""" for stage, weight in stage_weights.items())
    return totals_by_id.agg(*named_exprs(stages=f"array({stages_sql})")).selectExpr(
        "inline(stages)"
    )


def find_total_mismatches(orders: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Return orders whose total differs from basket value minus promotion plus shipping.

    Orders with a null amount, quantity or price cannot be checked and are excluded.
    """
    return (
        with_basket(orders)
        .filter("size(basket) > 0")
        .select(
            "booking_id",
            "customer_id",
            "total_amount",
            *named_exprs(
                expected_amount=f"{BASKET_VALUE_SQL} - promo_amount + shipment_fee"
            ),
        )
        .selectExpr("*", "total_amount - expected_amount AS difference")
        .filter(f"abs(difference) > {tolerance}")
    )


def find_duplicate_bookings(raw_orders: DataFrame) -> DataFrame:
    """Return duplicate bookings with their distinct version count and overcounted revenue."""
    versions = (
        raw_orders.filter("booking_id IS NOT NULL")
        .withColumn("amount", parse("total_amount", "double"))
        .groupBy("booking_id", *fingerprint(*schemas.TRANSACTIONS))
        .agg(
            *named_exprs(
                copies="count(*)",
                paid_copies=f"count_if({PAYMENT_SUCCESS_FILTER})",
                paid_sum=f"sum(amount) FILTER (WHERE {PAYMENT_SUCCESS_FILTER})",
                paid_max=f"max(amount) FILTER (WHERE {PAYMENT_SUCCESS_FILTER})",
            )
        )
    )
    return (
        versions.groupBy("booking_id")
        .agg(
            *named_exprs(
                row_count="sum(copies)",
                version_count="count(*)",
                paid_rows="sum(paid_copies)",
                excess_amount="coalesce(sum(paid_sum) - max(paid_max), 0)",
            )
        )
        .filter("row_count > 1")
    )
