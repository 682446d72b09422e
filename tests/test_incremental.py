"""Test that merges are idempotent, independent of batch order and safe to retry after a crash."""

from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_basket,
    make_export_df,
    stop_at_move,
)
from tillhouse.cleaning import clean_products
from tillhouse.crosscheck import get_reference_sql
from tillhouse.incremental import bookings, customers, months, queries
from tillhouse.incremental.deliveries import split_by_delivery_time
from tillhouse.plans import layers
from tillhouse.shop import Shop


def order(
    booking_id: str | None, *product_ids: int, status: str = "Success", month: int = 1
) -> dict:
    return {
        "booking_id": booking_id,
        "created_at": f"2025-{month:02}-15T00:00:00Z",
        "payment_status": status,
        "total_amount": "10",
        "product_metadata": make_basket(
            *((product_id, 1, 5) for product_id in product_ids)
        ),
    }


def records(spark, *updates: tuple[int, dict]):
    rows = [
        {"update_id": update_id, "delivered_at": at("2026-01-01"), **row}
        for update_id, row in updates
    ]
    return make_export_df(spark, "transaction_updates", rows)


def test_batches_contain_each_record_exactly_once(spark, awkward_exports):
    updates_df = Shop(spark, awkward_exports).raw("customer_updates")
    first_df, second_df, third_df = split_by_delivery_time(updates_df, 3)
    assert_rows(first_df.union(second_df).union(third_df), updates_df)
    assert not first_df.isEmpty() and not third_df.isEmpty()


def test_customer_upsert_handles_out_of_order_and_replayed_batches(
    spark, warehouse, awkward_exports
):
    shop = Shop(spark, awkward_exports)
    early_df, late_df = split_by_delivery_time(shop.raw("customer_updates"), 2)
    customers.initialize_customers(warehouse, shop.raw("raw_customer"))
    for batch_df in (late_df, early_df, late_df):
        merged_df = customers.merge_customers(warehouse, batch_df)
    reference_sql = get_reference_sql(queries.customer_upsert)
    assert_matches_sql(
        merged_df.drop("last_delivered_at"), reference_sql, awkward_exports
    )
    valid_id_filter = (
        r"try_cast(customer_id AS bigint) IS NOT NULL AND customer_id != '7\n'"
    )
    assert_rows(
        warehouse.table("quarantine", "customer_updates").read(),
        shop.raw("customer_updates").filter(f"NOT ({valid_id_filter})").distinct(),
    )


def test_stale_update_does_not_restore_deleted_order_lines(spark, warehouse):
    initial_orders = [order("a", 1), order("a", 1), order("b", 2), order(None, 3)]
    bookings.initialize_order_lines(
        warehouse, make_export_df(spark, "raw_transactions", initial_orders)
    )
    newer_df = records(
        spark, (5, order("a")), (6, order(None, 9)), (7, order("c", 4, 4))
    )
    older_df = records(
        spark, (1, order("a", 8)), (6, order(None, 9)), (7, order("c", 4, 4))
    )
    bookings.merge_orders(warehouse, newer_df)
    merged_df = bookings.merge_orders(warehouse, older_df)
    assert_rows(
        merged_df.select("booking_id", "product_id", "update_id"),
        [("b", 2, None), (None, 3, None), ("c", 4, 7), ("c", 4, 7)],
    )
    assert merged_df.select("transaction_id").dropna().distinct().count() == 3
    assert warehouse.table("quarantine", "transaction_updates").read().count() == 1


@pytest.mark.parametrize("table", ["product_sales", "transactions"])
def test_retrying_interrupted_mart_update_does_not_double_count(
    spark, warehouse, table
):
    products_df = make_export_df(spark, "raw_product", [("1",), ("2",), ("3",), ("4",)])
    warehouse.publish("silver", "product", clean_products(products_df))
    initial_orders = [order("a", 1, 2), order("b", 2), order("c", 3)]
    bookings.initialize_order_lines(
        warehouse, make_export_df(spark, "raw_transactions", initial_orders)
    )
    layers.build_product_sales(warehouse)
    batch_df = records(
        spark, (1, order("a", 1, 2, status="Refunded")), (2, order("d", 2, 4))
    )
    with stop_at_move(0, inside=f"_writes/{table}/") as crash:
        bookings.update_product_sales(warehouse, batch_df)
    assert crash.happened
    mart_df = bookings.update_product_sales(warehouse, batch_df)
    assert_rows(
        mart_df.select("product_id", "total_orders", "total_revenue"),
        [(2, 2, 20.0), (3, 1, 10.0), (4, 1, 10.0)],
    )


def test_late_order_load_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    def get_file_mtimes() -> dict:
        return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}

    folder = tmp_path / "lines"
    raw_df = make_export_df(
        spark,
        "raw_transactions",
        [order("a", 1), order("b", 1, month=2), order("empty")],
    )
    late_df = records(
        spark,
        (1, order("a", 2, 3)),
        (2, order("empty", 2)),
        (3, order("new", 2, month=1)),
        (4, order("new", 2, 3, month=2)),
        (5, order("timeless", 2, month=13)),
    )
    months.write_lines_by_month(raw_df, str(folder))
    mtimes_before = get_file_mtimes()
    assert_rows(
        months.add_new_bookings(raw_df, late_df, str(folder)),
        [
            (date(2025, 1, 1), 1, 0, 1, False),
            (date(2025, 2, 1), 1, 2, 3, True),
            (None, 0, 1, 1, True),
        ],
    )
    mtimes_after = get_file_mtimes()
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        months.add_new_bookings(raw_df, late_df, str(folder))
        .filter("touched")
        .isEmpty()
    )
    assert get_file_mtimes() == mtimes_after
