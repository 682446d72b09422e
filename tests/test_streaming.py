"""Tests that streaming jobs match their batch equivalents after a mid-batch stop and restart."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_export_df,
    stop_at_move,
)
from tillhouse.crosscheck import get_reference_sql
from tillhouse.shop import Shop
from tillhouse.sources.tables import Table
from tillhouse.streaming import jobs, queries
from tillhouse.streaming.changes import BATCH_ID_COLUMN, PendingChanges
from tillhouse.streaming.inbox import Inbox

STREAMS = [
    (
        queries.stream_bronze_transactions,
        jobs.land_order_records,
        "transaction_updates",
    ),
    (queries.stream_booking_status, jobs.track_booking_status, "transaction_updates"),
    (queries.stream_product_sales, jobs.track_product_sales, "raw_transactions"),
    (queries.stream_customer_rank, jobs.track_customer_totals, "raw_transactions"),
    (queries.stream_hourly_revenue, jobs.track_hourly_revenue, "raw_transactions"),
]


@pytest.fixture
def shop(spark, awkward_exports) -> Shop:
    return Shop(spark, awkward_exports)


def split_in_half(shop: Shop, name: str):
    table = pq.read_table(shop.path(name))
    return table[: len(table) // 2], table[len(table) // 2 :]


def test_append_lines_resumes_after_corrupt_file_is_replaced(shop, warehouse, tmp_path):
    source = Inbox(str(tmp_path))
    first_half, second_half = split_in_half(shop, "raw_transactions")
    pq.write_table(first_half[:10], tmp_path / "a.parquet")
    jobs.append_lines(warehouse, source)
    pq.write_table(first_half[10:], tmp_path / "b.parquet")
    # Simulate a corrupt Parquet file.
    (tmp_path / "c.parquet").write_bytes(b"cut off in transit")
    with pytest.raises(StreamingQueryException):
        jobs.append_lines(warehouse, source)
    pq.write_table(second_half, tmp_path / "c.parquet")
    reference_sql = get_reference_sql(queries.stream_silver_transactions)
    assert_matches_sql(jobs.append_lines(warehouse, source), reference_sql, shop.folder)


def test_late_payment_failure_merges_bursts_and_is_counted_once(
    spark, warehouse, tmp_path
):
    def write_failed_payments(*attempts: tuple[int, str]) -> None:
        defaults = {"payment_status": "Failed", "total_amount": "2"}
        rows = [
            {
                "customer_id": str(customer_id),
                "created_at": f"2025-01-01T{event_time}Z",
                **defaults,
            }
            for customer_id, event_time in attempts
        ]
        make_export_df(spark, "raw_transactions", rows).coalesce(1).write.parquet(
            source.folder, "append"
        )

    source = Inbox(str(tmp_path))
    unchanged_burst = (2, at("2025-01-01 10:00"), at("2025-01-01 10:00"), 3, 6.0)
    write_failed_payments(
        (1, "10:00:00"), (1, "10:00:00"), (1, "11:00:00"), *[(2, "10:00:00")] * 3
    )
    assert_rows(jobs.track_failure_bursts(warehouse, source), [unchanged_burst])
    write_failed_payments((1, "10:30:00"), (1, "11:30:00.000001"))
    with stop_at_move(1) as fault:
        jobs.track_failure_bursts(warehouse, source)
    assert fault.happened
    merged_burst = (1, at("2025-01-01 10:00"), at("2025-01-01 11:00"), 4, 8.0)
    assert_rows(
        jobs.track_failure_bursts(warehouse, source), [unchanged_burst, merged_burst]
    )


def test_stream_with_trigger_interval_picks_up_new_files(
    spark, shop, warehouse, tmp_path
):
    source = Inbox(str(tmp_path), interval="1 second", partitions=2)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(jobs.track_hourly_revenue, warehouse, source)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for index, half in enumerate(split_in_half(shop, "raw_transactions")):
                pq.write_table(half, tmp_path / "_arriving")
                (tmp_path / "_arriving").rename(tmp_path / f"{index}.parquet")
                while (
                    sum(batch["numInputRows"] > 0 for batch in query.recentProgress)
                    <= index
                ):
                    query.processAllAvailable()
            assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
        finally:
            query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert_matches_sql(
        future.result(), get_reference_sql(queries.stream_hourly_revenue), shop.folder
    )


def test_active_stream_publishes_customer_ranking(spark, shop, warehouse, tmp_path):
    pq.write_table(
        pq.read_table(shop.path("raw_transactions")), tmp_path / "orders.parquet"
    )
    source = Inbox(str(tmp_path), interval="1 second", partitions=2)
    table_name = warehouse.name("gold", "live_customer_rank")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.track_customer_rank, warehouse, source, lambda: shop.accounts
        )
        while not spark.catalog.tableExists(table_name) and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            reference_sql = get_reference_sql(queries.stream_customer_rank)
            assert_matches_sql(spark.table(table_name), reference_sql, shop.folder)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), reference_sql, shop.folder)


def test_small_batches_are_staged_with_one_rename_and_no_table_rewrite(spark, tmp_path):
    def make_amounts_df(step: int):
        return spark.range(0, 200_000, step, 8).selectExpr(
            "xxhash64(id) AS key", "1L AS amount"
        )

    def merge_amounts(changes_df, existing_df):
        combined_df = changes_df.drop(BATCH_ID_COLUMN).unionByName(existing_df)
        return combined_df.groupBy("key").sum("amount").toDF("key", "amount")

    def bytes_on_disk() -> int:
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    table = Table(spark, str(tmp_path / "totals"))
    table.overwrite(make_amounts_df(1))
    pending = PendingChanges(table, "key", merge_amounts, max_delay=3600)
    table_bytes = bytes_on_disk()
    with stop_at_move(1000) as rename_counter:
        for batch_id in (*range(20), 19):
            pending.add(make_amounts_df(2000), f"batch-{batch_id}")
    assert rename_counter.moves == 20 and bytes_on_disk() < 1.1 * table_bytes
    PendingChanges(table, "key", merge_amounts, max_delay=0).merge_if_overdue()
    pending.add(make_amounts_df(2000), "batch-19")
    pending.merge()
    assert_rows(table.read().groupBy("amount").count(), [(1, 199_900), (21, 100)])


@pytest.mark.parametrize("job", [jobs.append_lines, jobs.track_hourly_revenue])
def test_empty_source_produces_empty_table(warehouse, tmp_path, job):
    assert job(warehouse, Inbox(str(tmp_path))).isEmpty()
