"""Quarantine invalid orders with a reason; standard cleaning would silently drop or accept them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning import explode_baskets_with_ids, cast_orders, with_basket
from tillhouse.operators.rows import with_pushdown_barrier
from tillhouse.parallel import run_in_parallel
from tillhouse.plans.layers import publish_lines
from tillhouse.warehouse import Warehouse

_REQUIRED_COLUMNS = ("customer_id", "created_at", "total_amount")

# The first matching rule determines an order's rejection reason.
RULES = {
    "no_booking_id": "booking_id IS NULL OR booking_id = ''",
    **{f"bad_{column}": f"{column} IS NULL" for column in _REQUIRED_COLUMNS},
    "no_lines": "basket IS NULL OR size(basket) = 0",
    "incomplete_line": """exists(basket, line ->
        line.product_id IS NULL OR line.quantity IS NULL OR line.item_price IS NULL)""",
    "negative_line": "exists(basket, line -> line.quantity < 0 OR line.item_price < 0)",
}


def _validate_orders(raw_orders: DataFrame) -> DataFrame:
    """Cast orders and add `basket`, the original `raw` row and a rejection `reason`, if any."""
    typed_orders = cast_orders(raw_orders.selectExpr("*", "struct(*) AS raw"))
    orders = with_pushdown_barrier(typed_orders, *_REQUIRED_COLUMNS)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in RULES.items()
    )
    return with_basket(orders).withColumn("reason", F.expr(f"CASE {when_clauses} END"))


def load_with_quarantine(warehouse: Warehouse, raw_orders: DataFrame) -> DataFrame:
    """Overwrite silver transactions with valid orders' lines and the quarantine with the rejects.

    Return the quarantine table, which keeps every raw column so that orders can be repaired.
    """
    validated_orders = _validate_orders(raw_orders)
    rejected_orders = validated_orders.filter("reason IS NOT NULL").select(
        "raw.*", "reason"
    )
    valid_lines = explode_baskets_with_ids(
        validated_orders.filter("reason IS NULL").drop("raw", "reason"), parsed=True
    )
    quarantine, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.publish("quarantine", "transactions", rejected_orders),
        lambda: publish_lines(warehouse, valid_lines),
    )
    return quarantine
