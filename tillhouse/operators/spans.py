"""Gap-based sessionization of events into time spans that can be merged incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.dates import time_bucket
from tillhouse.functions.sql import named_exprs, quoted


def aggregate_slot_spans(
    events: DataFrame, key: str, time: str, gap_micros: int, **agg_exprs: str
) -> DataFrame:
    """Aggregate events into one span, `first_at` to `last_at`, per key and `gap_micros` time slot.

    Events in the same slot always belong to the same session. The number of spans per key is
    bounded by the number of slots in its time range, regardless of event volume.
    """
    bounds = {"first_at": f"min({quoted(time)})", "last_at": f"max({quoted(time)})"}
    by_slot = events.groupBy(key, time_bucket(time, gap_micros).alias("_slot"))
    return by_slot.agg(*named_exprs(**bounds, **agg_exprs)).drop("_slot")


def merge_spans(
    spans: DataFrame, key: str, gap_micros: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap_micros` microseconds apart.

    Pass the output of `aggregate_slot_spans` or of a previous merge, so that the number of spans
    per key is bounded by the time range.
    """
    window = f"PARTITION BY {quoted(key)} ORDER BY first_at, last_at"
    max_previous_end = (
        f"max(last_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sum_exprs = {name: f"sum({quoted(name)})" for name in sum_columns}
    return (
        spans.selectExpr(
            "*",
            f"unix_micros(first_at) - unix_micros({max_previous_end}) > {gap_micros} AS _apart",
        )
        .selectExpr("*", f"count_if(_apart) OVER ({window}) AS _run")
        .groupBy(key, "_run")
        .agg(
            *named_exprs(first_at="min(first_at)", last_at="max(last_at)", **sum_exprs)
        )
        .drop("_run")
    )
