"""Incrementally load a batch of account and order updates into every warehouse layer."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_exprs
from tillhouse.incremental.bookings import update_product_sales
from tillhouse.incremental.customers import merge_customers
from tillhouse.incremental.deliveries import append_new_records
from tillhouse.operators.rows import union_all
from tillhouse.parallel import run_in_parallel
from tillhouse.plans.layers import build_customer_rank
from tillhouse.reports.revenue import by_month
from tillhouse.shop import Shop
from tillhouse.warehouse import Warehouse


def apply_incremental_load(
    warehouse: Warehouse,
    account_updates: DataFrame,
    order_updates: DataFrame,
    as_of: date | None = None,
) -> None:
    """Append the updates to bronze, merge them into silver and refresh both marts.

    Every step is idempotent and leaves its table consistent, so a failed load can simply be
    rerun. The customer mart is fully rebuilt, since one order can change every rank.
    """
    run_in_parallel(
        warehouse.spark,
        lambda: append_new_records(
            warehouse.table("bronze", "customer_updates"), account_updates
        ),
        lambda: append_new_records(
            warehouse.table("bronze", "transaction_updates"), order_updates
        ),
        lambda: merge_customers(warehouse, account_updates),
        lambda: update_product_sales(warehouse, order_updates),
    )
    build_customer_rank(warehouse, as_of)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of current control totals for silver, the monthly report and both marts."""
    metrics = union_all(
        warehouse.published("silver", "customer").agg(
            *named_exprs(customers="count(customer_id)")
        ),
        warehouse.published("silver", "transactions").agg(
            *named_exprs(line_count="count(*)")
        ),
        by_month(Shop.of(warehouse).orders).select("paid_orders", "revenue"),
        warehouse.published("gold", "customer_rank").select(
            *named_exprs(
                customer_mart_orders="total_orders", customer_mart_spent="total_spent"
            )
        ),
        warehouse.published("gold", "product_sales").select(
            *named_exprs(
                product_mart_orders="total_orders", product_mart_revenue="total_revenue"
            )
        ),
    )
    return metrics.agg(
        *named_exprs(**{name: f"coalesce(sum({name}), 0)" for name in metrics.columns})
    )
