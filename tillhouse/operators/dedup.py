"""Deduplicate to one row per key.

These operators use aggregates rather than window functions. Partial aggregation reduces each task's
rows to one per key before the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_exprs, quoted


def _get_value_columns(
    df: DataFrame, keys: Sequence[str], aggs: dict[str, str]
) -> list[str]:
    return [name for name in df.columns if name not in keys and name not in aggs]


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_expr: str, aggs: dict[str, str]
) -> DataFrame:
    row_columns = [name for name in df.columns if name not in aggs]
    projection = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in row_columns
    ]
    return (
        df.groupBy(*keys)
        .agg(*named_exprs(_row=row_expr, **aggs))
        .selectExpr(*projection, *aggs)
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: str
) -> DataFrame:
    """Return the first row per key, ascending by `order` and then the other columns, nulls last.

    The row itself is the sort key, so no value is shuffled twice. `aggs` adds per-key aggregates,
    replacing any columns with the same names.
    """
    sort_columns = map(
        quoted, dict.fromkeys([*order, *_get_value_columns(df, keys, aggs)])
    )
    fields = ", ".join(f"{name} IS NULL, {name}" for name in sort_columns)
    return _select_row_per_key(df, keys, f"min(struct({fields}))", aggs)


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("delivered_at", "update_id"),
    **aggs: str,
) -> DataFrame:
    """Return the latest row per key by `order`, with nulls lowest. See `keep_first` for `aggs`."""
    values = ", ".join(map(quoted, _get_value_columns(df, keys, aggs)))
    return _select_row_per_key(
        df, keys, f"max_by(struct({values}), struct({', '.join(order)}))", aggs
    )
