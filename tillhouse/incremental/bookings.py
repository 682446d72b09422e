"""Upsert new and corrected orders. A booking's latest record replaces all of its earlier data.

An emptied booking has no order line left to carry its version, so the latest record of each
updated booking is stored in `silver/booking_versions`, which order-level reports also read.
A record is superseded only by a strictly newer one. If a job fails after writing only some of
its tables, a retry therefore derives the same changes and completes the remaining writes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse import marts
from tillhouse.cleaning import explode_baskets, order_lines, cast_orders
from tillhouse.incremental.deliveries import append_new_records
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.joins import KeySet, sample_keys
from tillhouse.operators.rows import union_all
from tillhouse.parallel import run_in_parallel
from tillhouse.schemas import PAYMENT_SUCCESS_FILTER
from tillhouse.scratch import brief_stash
from tillhouse.warehouse import Warehouse

# Order updates take their transaction ids from a range that a full load never reaches.
_UPDATE_TRANSACTION_ID_SQL = f"{2**62} + pmod(update_id, {2**62}) AS transaction_id"
_VERSION_SQL = "struct(delivered_at, update_id)"


def get_latest_per_booking(records: DataFrame) -> DataFrame:
    """Return the latest record for each booking, dropping records with a null booking id."""
    return keep_latest(records.filter("booking_id IS NOT NULL"), ["booking_id"])


@dataclass(frozen=True)
class _ChangeSet:
    """The bookings whose existing order lines must be deleted, and their replacement lines."""

    bookings: DataFrame
    lines: DataFrame


def _apply_batch(
    warehouse: Warehouse,
    records: DataFrame,
    write_changes: Callable[[_ChangeSet], DataFrame],
) -> DataFrame:
    """Pass a batch's changes to `write_changes`, upsert versions and quarantine invalid records."""
    versions_table = warehouse.table("silver", "booking_versions")
    quarantine_table = warehouse.table("quarantine", "transaction_updates")
    latest_df = get_latest_per_booking(records)
    if versions_table.exists():
        matched_df = versions_table.rows_of(records.select("booking_id").distinct())
        stored_versions = matched_df.selectExpr(
            "booking_id", f"{_VERSION_SQL} AS known"
        )
        latest_df = latest_df.join(stored_versions, "booking_id", "left").filter(
            f"(known > {_VERSION_SQL}) IS NOT TRUE"
        )
    with brief_stash(latest_df.drop("known")) as updates:
        booking_ids = updates.select("booking_id")
        orders = cast_orders(updates).selectExpr(
            "* EXCEPT (delivered_at)", _UPDATE_TRANSACTION_ID_SQL
        )
        result, *_ = run_in_parallel(
            warehouse.spark,
            lambda: write_changes(_ChangeSet(booking_ids, explode_baskets(orders))),
            lambda: versions_table.upsert(updates, booking_ids),
            lambda: append_new_records(
                quarantine_table, records.filter("booking_id IS NULL")
            ),
        )
    return result


def _upsert_lines(warehouse: Warehouse, changes: _ChangeSet) -> DataFrame:
    table = warehouse.table("silver", "transactions")
    table.add_columns(update_id="bigint")
    table.upsert(changes.lines, changes.bookings)
    return warehouse.register("silver", "transactions", table)


def recompute_affected_totals(
    existing_lines: DataFrame,
    booking_ids: DataFrame,
    new_lines: DataFrame,
    affected_products: DataFrame,
) -> DataFrame:
    """Return `aggregate_sales` for the affected products after replacing the bookings' lines.

    Lines of other products are pre-filtered without a shuffle; the few false positives are dropped
    after aggregation. Only lines that may belong to one of the bookings are shuffled unaggregated.
    """
    candidate_lines = KeySet(affected_products).candidates(existing_lines)
    unchanged_lines = KeySet(booking_ids).others(
        candidate_lines, sample=sample_keys(existing_lines)
    )
    totals = marts.aggregate_sales(union_all(unchanged_lines, new_lines))
    # Use an inner join: Catalyst could push a semi join below the aggregate and shuffle the lines.
    return totals.join(affected_products.distinct(), "product_id")


def _update_product_mart(
    warehouse: Warehouse, changes: _ChangeSet, records: DataFrame
) -> DataFrame:
    lines_table = warehouse.table("silver", "transactions")
    replaced_lines = lines_table.rows_of(changes.bookings).filter(
        PAYMENT_SUCCESS_FILTER
    )
    products = warehouse.table("silver", "product").read()
    mart = warehouse.table("gold", "product_sales")
    # Include superseded records: an earlier, failed run may have applied them to the mart.
    incoming_lines = explode_baskets(
        records.filter(f"booking_id IS NOT NULL AND {PAYMENT_SUCCESS_FILTER}")
    )
    product_ids = (
        replaced_lines.select("product_id")
        .union(incoming_lines.select("product_id"))
        .distinct()
    )
    with brief_stash(product_ids) as affected_products:
        paid_lines = lines_table.read().filter(PAYMENT_SUCCESS_FILTER)
        totals = recompute_affected_totals(
            paid_lines, changes.bookings, changes.lines, affected_products
        )
        mart.upsert(marts.join_product_labels(products, totals), affected_products)
    return warehouse.register("gold", "product_sales", mart)


def initialize_order_lines(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Publish the exported order lines as the initial table for `merge_orders`."""
    lines = order_lines(raw_df).selectExpr("*", "bigint(NULL) AS update_id")
    return warehouse.publish("silver", "transactions", lines)


def merge_orders(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Merge a batch of order updates into the silver order lines and return the updated table.

    Records without a booking id go to `quarantine/transaction_updates`.
    """
    return _apply_batch(
        warehouse, records, lambda changes: _upsert_lines(warehouse, changes)
    )


def update_product_sales(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Merge orders like `merge_orders`, refresh the affected product mart rows and return the mart.

    Totals are recomputed rather than adjusted by deltas, which prevents double counting. The mart
    is written first because the old order lines are needed to identify what an update removes.
    """

    def write_changes(changes: _ChangeSet) -> DataFrame:
        mart = _update_product_mart(warehouse, changes, records)
        _upsert_lines(warehouse, changes)
        return mart

    return _apply_batch(warehouse, records, write_changes)
