"""Helpers for update records, which have an `update_id` and `delivered_at` and may be duplicated."""

from itertools import pairwise

from pyspark.sql import DataFrame

from tillhouse.sources.tables import Table


def split_by_delivery_time(records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split records into batches covering equal `delivered_at` intervals, oldest first."""
    micros = "unix_micros(delivered_at)"
    min_time, max_time = records.selectExpr(f"min({micros})", f"max({micros})").first()
    if min_time is None:
        return [records]
    bounds = [
        min_time + (max_time + 1 - min_time) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        records.filter(f"delivered_at >= timestamp_micros({start})").filter(
            f"delivered_at < timestamp_micros({end})"
        )
        for start, end in pairwise(bounds)
    ]


def append_new_records(table: Table, records: DataFrame) -> None:
    """Append records that are not already in the table, deduplicating on `update_id`.

    Checking against the table itself catches duplicates however late they arrive. Parquet
    statistics let the scan skip row groups outside the batch's id range.
    """
    min_id, max_id = records.selectExpr("min(update_id)", "max(update_id)").first()
    new_records = records.dropDuplicates(["update_id"])
    if table.exists():
        if min_id is None:
            return
        existing_records = table.read().filter(
            f"update_id BETWEEN {min_id} AND {max_id}"
        )
        new_records = new_records.join(existing_records, "update_id", "left_anti")
    table.append(new_records)
