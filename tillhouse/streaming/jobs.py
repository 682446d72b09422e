"""Streaming jobs. Each consumes a file source and returns its output table.

Orders can arrive months late and must still be counted, so no stream uses a watermark. Spark's
state store holds only totals per product, customer or hour. State that grows with order volume,
such as bookings and record IDs, is kept in the output tables.

On restart Spark reprocesses the unfinished batch, which is safe because all writes are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse import marts
from tillhouse.cleaning import explode_baskets, cast_orders
from tillhouse.functions.dates import MICROS_PER_MINUTE, utc_hour
from tillhouse.functions.sql import named_exprs
from tillhouse.incremental.deliveries import append_new_records
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.rows import union_all, filter_not_null
from tillhouse.operators.spans import merge_spans, aggregate_slot_spans
from tillhouse.schemas import PAYMENT_FAILED_FILTER, PAYMENT_SUCCESS_FILTER
from tillhouse.sources.tables import Table
from tillhouse.streaming.changes import BATCH_ID_COLUMN, PendingChanges
from tillhouse.streaming.inbox import Inbox
from tillhouse.warehouse import Warehouse


def _read_order_stream(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    return cast_orders(inbox.read(warehouse.spark, "raw_transactions"))


def _get_stream_checkpoint_dir(table: Table) -> str:
    layer_dir, table_name = table.path.rsplit("/", 1)
    return f"{layer_dir}/_streams/{table_name}"


def _run_foreach_batch(
    table: Table,
    inbox: Inbox,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    on_poll: Callable[[], None] = lambda: None,
) -> None:
    """Pass each micro-batch's new or updated rows to `write_batch`.

    If the table still does not exist afterwards, write an empty batch to create it.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    inbox.run(table.spark, writer, _get_stream_checkpoint_dir(table), on_poll)
    if not table.exists():
        write_batch(table.spark.createDataFrame([], stream_df.schema), -1)


def _run_streaming_merge(
    table: Table,
    inbox: Inbox,
    stream_df: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    merged: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Buffer each pre-aggregated batch in `PendingChanges` and return the fully merged table."""
    pending_changes = PendingChanges(table, key, merge_fn, inbox.max_delay, merged)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts; a query starting over at batch 0 gets a new one.
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        pending_changes.add(pre_aggregate(batch_df), f"{query_id}-batch-{batch_id}")

    _run_foreach_batch(
        table, inbox, stream_df, write_batch, pending_changes.merge_if_overdue
    )
    pending_changes.merge()
    return table.read()


def _upsert_streaming_aggregate(
    table: Table,
    inbox: Inbox,
    totals_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    merged: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Upsert a streaming aggregate. Totals are cumulative, so keep the latest row per key."""

    def get_latest_totals(changes_df: DataFrame, _: DataFrame) -> DataFrame:
        return transform(
            keep_latest(changes_df, [key], [BATCH_ID_COLUMN]).drop(BATCH_ID_COLUMN)
        )

    return _run_streaming_merge(
        table, inbox, totals_df, key, get_latest_totals, merged=merged
    )


def _make_union_combiner(
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda changes_df, existing_df: merge_fn(
        union_all(changes_df.drop(BATCH_ID_COLUMN), existing_df)
    )


def land_order_records(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    """Append raw order records to bronze, deduplicated by `update_id`."""
    table = warehouse.table("bronze", "transaction_updates")
    records_df = inbox.read(warehouse.spark, "transaction_updates")
    _run_foreach_batch(
        table,
        inbox,
        records_df,
        lambda batch_df, _: append_new_records(table, batch_df),
    )
    return table.read()


def append_lines(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    """Append the typed line items of incoming orders exactly once, using Spark's file sink."""
    lines_df = explode_baskets(_read_order_stream(warehouse, inbox))
    table = Table(
        warehouse.spark,
        warehouse.folder("silver", "live_transactions"),
        lines_df.schema,
    )
    writer = lines_df.writeStream.format("parquet").option("path", table.path)
    inbox.run(table.spark, writer, _get_stream_checkpoint_dir(table))
    return table.read()


def track_product_sales(
    warehouse: Warehouse, inbox: Inbox, products: DataFrame
) -> DataFrame:
    """Maintain the product mart from incoming orders and a static, cleaned product dimension."""
    totals_df = marts.aggregate_sales(
        explode_baskets(_read_order_stream(warehouse, inbox))
    )
    table = warehouse.table("gold", "live_product_sales")
    return _upsert_streaming_aggregate(
        table,
        inbox,
        totals_df,
        "product_id",
        lambda changes_df: marts.join_product_labels(products, changes_df),
    )


def track_customer_totals(
    warehouse: Warehouse, inbox: Inbox, merged: Callable[[], object] = lambda: None
) -> DataFrame:
    """Maintain purchase totals as in the customer mart, calling `merged` after each merge."""
    orders_df = filter_not_null(
        _read_order_stream(warehouse, inbox).filter(PAYMENT_SUCCESS_FILTER),
        "customer_id",
    )
    table = warehouse.table("gold", "live_customer_totals", cluster_by=["customer_id"])
    totals_df = marts.aggregate_purchases(explode_baskets(orders_df))
    return _upsert_streaming_aggregate(
        table, inbox, totals_df, "customer_id", merged=merged
    )


def track_customer_rank(
    warehouse: Warehouse, inbox: Inbox, accounts: Callable[[], DataFrame]
) -> DataFrame:
    """Maintain customer totals and publish the ranking when the stream ends.

    With a trigger interval, also publish after each merge. `accounts` is called to reload the
    customers for every publish.
    """

    def publish_ranking() -> DataFrame:
        return publish_customer_rank(warehouse, accounts())

    track_customer_totals(
        warehouse, inbox, publish_ranking if inbox.interval else lambda: None
    )
    return publish_ranking()


def publish_customer_rank(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Rank all customers by the totals that `track_customer_totals` has stored.

    A single order can change every rank, so ranks are published on demand rather than per batch.
    """
    totals_df = warehouse.table("gold", "live_customer_totals").read()
    return warehouse.publish(
        "gold", "live_customer_rank", marts.rank_customer_totals(accounts, totals_df)
    )


def track_hourly_revenue(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    """Maintain payment attempts and revenue per event-time hour; late orders update past hours."""
    hourly_df = (
        filter_not_null(_read_order_stream(warehouse, inbox), "created_at")
        .groupBy(utc_hour("created_at").alias("hour_start"))
        .agg(
            *named_exprs(
                attempts="count(*)",
                paid=f"count_if({PAYMENT_SUCCESS_FILTER})",
                failed=f"count_if({PAYMENT_FAILED_FILTER})",
                revenue=f"coalesce(sum(total_amount) FILTER (WHERE {PAYMENT_SUCCESS_FILTER}), 0)",
            )
        )
    )
    table = warehouse.table("gold", "hourly_revenue", cluster_by=["hour_start"])
    return _upsert_streaming_aggregate(table, inbox, hourly_df, "hour_start")


def track_booking_status(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    """Maintain each booking's latest status and amount, first arrival time and ever-paid flag."""
    table = warehouse.table("silver", "booking_status")
    statuses_df = (
        cast_orders(inbox.read(warehouse.spark, "transaction_updates"))
        .filter("booking_id IS NOT NULL")
        .select(
            "booking_id", "update_id", "delivered_at", "payment_status", "total_amount"
        )
        .select(
            "*",
            *named_exprs(
                first_delivered_at="delivered_at",
                ever_paid=f"({PAYMENT_SUCCESS_FILTER}) IS TRUE",
            ),
        )
    )

    def aggregate_bookings(df: DataFrame) -> DataFrame:
        return keep_latest(
            df,
            ["booking_id"],
            first_delivered_at="min(first_delivered_at)",
            ever_paid="bool_or(ever_paid)",
        )

    return _run_streaming_merge(
        table,
        inbox,
        statuses_df,
        "booking_id",
        _make_union_combiner(aggregate_bookings),
        aggregate_bookings,
    )


def track_failure_bursts(
    warehouse: Warehouse, inbox: Inbox, gap_minutes: int = 30, min_failures: int = 3
) -> DataFrame:
    """Sessionize each customer's failed payments and return bursts of at least `min_failures`.

    Shorter bursts are stored too, since a late-arriving failure can extend one or merge two.
    """
    table = warehouse.table("gold", "failed_payment_bursts")
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    agg_exprs = {
        "failures": "count(*)",
        "failed_amount": "coalesce(sum(total_amount), 0)",
    }
    failed_orders_df = _read_order_stream(warehouse, inbox).filter(
        PAYMENT_FAILED_FILTER
    )
    failures_df = filter_not_null(failed_orders_df, "customer_id", "created_at").select(
        "customer_id", "created_at", "total_amount"
    )

    def merge_failure_spans(spans_df: DataFrame) -> DataFrame:
        return merge_spans(spans_df, "customer_id", gap_micros, list(agg_exprs))

    def build_failure_spans(batch_df: DataFrame) -> DataFrame:
        return aggregate_slot_spans(
            batch_df, "customer_id", "created_at", gap_micros, **agg_exprs
        )

    return (
        _run_streaming_merge(
            table,
            inbox,
            failures_df,
            "customer_id",
            _make_union_combiner(merge_failure_spans),
            build_failure_spans,
        )
        .filter(f"failures >= {min_failures}")
        .withColumnsRenamed(
            {"first_at": "first_failed_at", "last_at": "last_failed_at"}
        )
    )
