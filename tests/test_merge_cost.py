"""Test that small corrections to a large table avoid a full shuffle. Order data is synthetic."""

import pytest

from tests.support import (
    assert_rows,
    at,
    make_basket,
    make_export_df,
    measure_shuffle_bytes,
    collect_tuples,
)
from tillhouse.cleaning import clean_products
from tillhouse.incremental.bookings import (
    merge_orders,
    initialize_order_lines,
    update_product_sales,
)
from tillhouse.plans.layers import build_product_sales
from tillhouse.scratch import materialize
from tillhouse.shop import Shop

pytestmark = pytest.mark.usefixtures("cluster_like")

NUM_ORDERS = 50_000
# A full shuffle of the orders exceeds this budget, since each random ID alone takes 16 bytes.
BYTES_PER_ORDER = 4


@pytest.fixture
def orders(spark):
    generated_df = spark.range(NUM_ORDERS, numPartitions=2).selectExpr(
        "md5(string(id)) AS booking_id",
        "'Success' AS payment_status",
        "'10' AS total_amount",
        f'"{make_basket((1, 1, 10))}" AS product_metadata',
    )
    return materialize(
        make_export_df(spark, "raw_transactions", []).unionByName(generated_df, True)
    )


@pytest.fixture
def refunds(spark, orders):
    refund_fields = {"delivered_at": at("2026-01-01"), "payment_status": "Refunded"}
    indexed_ids = enumerate(row.booking_id for row in orders.take(300))
    updates = [
        {"update_id": n, "booking_id": booking_id, **refund_fields}
        for n, booking_id in indexed_ids
    ]
    return make_export_df(spark, "transaction_updates", updates)


def test_querying_merged_orders_avoids_full_shuffle(spark, warehouse, orders, refunds):
    warehouse.table("bronze", "transactions").overwrite(orders)
    initialize_order_lines(warehouse, orders)
    merge_orders(warehouse, refunds)
    status_counts_df = Shop.of(warehouse).orders.groupBy("payment_status").count()
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: collect_tuples(status_counts_df))
        < BYTES_PER_ORDER * NUM_ORDERS
    )
    assert_rows(status_counts_df, [("Success", NUM_ORDERS - 300), ("Refunded", 300)])
