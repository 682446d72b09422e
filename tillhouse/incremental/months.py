"""Order lines partitioned by month, so a late-arriving order affects only its own partition."""

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.cleaning import explode_baskets, cast_orders
from tillhouse.functions.dates import utc_month
from tillhouse.functions.sql import named_exprs
from tillhouse.incremental.bookings import get_latest_per_booking
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.rows import union_all
from tillhouse.scratch import checkpoint, materialize
from tillhouse.sources.tables import Table


def _build_monthly_lines(raw_df: DataFrame) -> DataFrame:
    lines = explode_baskets(cast_orders(raw_df.select(*schemas.TRANSACTIONS)))
    # Rebalance to avoid small files while still letting several tasks write a large partition.
    return lines.withColumn("order_month", utc_month("created_at")).hint(
        "rebalance", "order_month"
    )


def _get_monthly_table(path: str, lines: DataFrame) -> Table:
    return Table(lines.sparkSession, path, lines.schema, partition_by=["order_month"])


def _get_file_inventory(table: Table) -> DataFrame:
    """Return the month partition, path and row count of each data file."""
    return table.read().groupBy("order_month", "_metadata.file_path").count()


def write_lines_by_month(raw_df: DataFrame, path: str) -> None:
    """Write the exported order lines by month. Null timestamps go to a separate partition."""
    lines = _build_monthly_lines(raw_df)
    _get_monthly_table(path, lines).overwrite(lines)


def add_new_bookings(raw_df: DataFrame, records: DataFrame, path: str) -> DataFrame:
    """Append incoming bookings absent from both the export and the table; return a monthly report.

    The report compares data files before and after the append, so `touched` reflects actual writes.
    """
    table = _get_monthly_table(path, _build_monthly_lines(records))
    existing_ids = union_all(
        raw_df.select("booking_id"), table.read().select("booking_id")
    )
    incoming_ids = records.select("booking_id").distinct()
    matched_ids = join_dimension(
        existing_ids, incoming_ids, "booking_id", "left_semi"
    ).distinct()
    new_records = join_dimension(
        records, materialize(matched_ids), "booking_id", "left_anti"
    )
    files_before = checkpoint(_get_file_inventory(table))
    table.append(_build_monthly_lines(get_latest_per_booking(new_records)))
    return (
        union_all(
            files_before.withColumnRenamed("count", "old"),
            _get_file_inventory(table).withColumnRenamed("count", "new"),
        )
        .groupBy("order_month", "file_path")
        .agg(*named_exprs(old="coalesce(sum(old), 0)", new="coalesce(sum(new), 0)"))
        .groupBy("order_month")
        .agg(
            *named_exprs(
                lines_before="sum(old)",
                lines_added="sum(new - old)",
                lines_after="sum(new)",
                touched="bool_or(old != new)",
            )
        )
    )
