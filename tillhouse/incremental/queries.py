"""Incremental jobs exposed as queries: run the initial load, then apply the update batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import midnight_literal
from tillhouse.incremental import bookings, customers, effects, loads, months
from tillhouse.incremental.deliveries import split_by_delivery_time
from tillhouse.operators.rows import union_all
from tillhouse.parallel import run_in_parallel
from tillhouse.plans import layers
from tillhouse.plans.refresh import load_exports
from tillhouse.scratch import materialize
from tillhouse.shop import REPORTING_DATE, Shop
from tillhouse.warehouse import Warehouse

NUM_BATCHES = 2
SECOND_LOAD_START_DATE = date(2026, 2, 1)


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all customer updates in batches and return the silver customer table."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark)
    customers_df = customers.initialize_customers(warehouse, shop.raw("raw_customer"))
    for batch_df in split_by_delivery_time(shop.raw("customer_updates"), NUM_BATCHES):
        customers_df = customers.merge_customers(warehouse, batch_df)
    return customers_df.drop("last_delivered_at")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the SCD Type 2 history of each customer's email, device type and home region."""
    shop = Shop(spark, folder)
    history_df = customers.build_scd2_history(
        shop.customers, shop.raw("customer_updates")
    )
    return Warehouse.scratch(spark).publish("silver", "customer_history", history_df)


def orders_home_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order in the update feed with the customer's home region as of order time."""
    shop = Shop(spark, folder)
    return customers.with_home_at_order_time(
        shop.accounts, shop.raw("customer_updates"), shop.raw("transaction_updates")
    )


def transactions_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all order updates in batches and return the silver order lines."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark)
    lines_df = bookings.initialize_order_lines(warehouse, shop.raw("raw_transactions"))
    for batch_df in split_by_delivery_time(
        shop.raw("transaction_updates"), NUM_BATCHES
    ):
        lines_df = bookings.merge_orders(warehouse, batch_df)
    return lines_df.drop("transaction_id")


def product_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product mart, apply the order updates incrementally and return the result."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        lambda: layers.build_silver(warehouse, "product", shop.path("raw_product")),
        lambda: bookings.initialize_order_lines(
            warehouse, shop.raw("raw_transactions")
        ),
    )
    layers.build_product_sales(warehouse)
    return bookings.update_product_sales(warehouse, shop.raw("transaction_updates"))


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the control totals after the initial load and each of two incremental loads."""
    shop = Shop(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_exports(warehouse, shop, REPORTING_DATE)
    totals = [materialize(loads.compute_control_totals(warehouse))]
    update_dfs = shop.raw("customer_updates"), shop.raw("transaction_updates")
    for comparison in ("<", ">="):
        predicate = (
            f"delivered_at {comparison} {midnight_literal(SECOND_LOAD_START_DATE)}"
        )
        loads.apply_incremental_load(
            warehouse, *(df.filter(predicate) for df in update_dfs), REPORTING_DATE
        )
        totals.append(materialize(loads.compute_control_totals(warehouse)))
    return union_all(
        *(
            df.selectExpr(f"{load_no} AS load_no", "*")
            for load_no, df in enumerate(totals)
        )
    )


def customer_rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change in each customer's spend and rank after applying the order updates."""
    shop = Shop(spark, folder)
    return effects.compute_rank_changes(
        shop.accounts, shop.orders, shop.raw("transaction_updates")
    )


def booking_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bookings added, settled or refunded by order updates, with the revenue impact."""
    shop = Shop(spark, folder)
    return effects.summarize_status_changes(
        shop.orders, shop.raw("transaction_updates")
    )


def late_orders_month_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load new and late-arriving orders and report the effect on each monthly partition."""
    shop = Shop(spark, folder)
    target = Warehouse.scratch(spark).folder("silver", "transactions_by_month")
    raw_df = shop.raw("raw_transactions")
    months.write_lines_by_month(raw_df, target)
    return months.add_new_bookings(raw_df, shop.raw("transaction_updates"), target)
