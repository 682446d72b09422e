"""Query wrappers for the streaming jobs. Each replays a full export into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.shop import Shop
from tillhouse.streaming import jobs
from tillhouse.streaming.inbox import Inbox
from tillhouse.warehouse import Warehouse

NUM_REPLAY_BATCHES = 3


def _prepare_replay(
    spark: SparkSession, folder: str, export_name: str
) -> tuple[Warehouse, Inbox]:
    return Warehouse.scratch(spark), Inbox.replaying(
        Shop(spark, folder).raw(export_name), NUM_REPLAY_BATCHES
    )


def stream_bronze_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated order records ingested into bronze."""
    return jobs.land_order_records(
        *_prepare_replay(spark, folder, "transaction_updates")
    )


def stream_silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed line items, appended as their orders arrive."""
    return jobs.append_lines(*_prepare_replay(spark, folder, "raw_transactions"))


def stream_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product mart, updated incrementally from each micro-batch of orders."""
    warehouse, inbox = _prepare_replay(spark, folder, "raw_transactions")
    return jobs.track_product_sales(warehouse, inbox, Shop(spark, folder).products)


def stream_customer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by totals updated incrementally from each micro-batch of orders."""
    warehouse, inbox = _prepare_replay(spark, folder, "raw_transactions")
    jobs.track_customer_totals(warehouse, inbox)
    return jobs.publish_customer_rank(warehouse, Shop(spark, folder).accounts)


def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment attempts and revenue per hour, including late-arriving orders."""
    return jobs.track_hourly_revenue(
        *_prepare_replay(spark, folder, "raw_transactions")
    )


def stream_booking_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each booking's current status and amount, handling out-of-order records."""
    return jobs.track_booking_status(
        *_prepare_replay(spark, folder, "transaction_updates")
    )


def stream_failed_payment_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return bursts of three or more failed payments per customer, at most 30 minutes apart."""
    return jobs.track_failure_bursts(
        *_prepare_replay(spark, folder, "raw_transactions")
    )
