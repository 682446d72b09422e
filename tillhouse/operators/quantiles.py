"""Exact medians and quantile scores, for groups and tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, named_exprs, quoted
from tillhouse.operators.ordering import OrderedRows
from tillhouse.scratch import checkpoint


def compute_exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the `value_count` and `median` of a column's non-null values for each group.

    Spark's `median` holds a group's values in the memory of one task. This counts value frequencies
    first, then uses a cumulative count in value order to find the one or two middle values.
    """
    value_col = quoted(column)
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*named_exprs(times="count(*)"))
    )
    return (
        OrderedRows(value_counts, *keys, value_col)
        .running_total("reached", "times", within=keys, total="value_count")
        .rows()
        .filter("2 * (reached - times) <= value_count AND value_count <= 2 * reached")
        .groupBy(*keys, "value_count")
        .agg(*named_exprs(median=f"avg({value_col})"))
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a score from 1 to `levels` per metric, given as `name: non-null numeric expression`.

    A score is 1 + floor(`levels` * fraction of rows with a smaller value), so ties get the same
    score. Only each score's lower threshold is collected to the driver from the sorted value
    counts; rows are then compared against the thresholds, which avoids a join.
    """
    df = checkpoint(df)
    stack_args = ", ".join(
        f"{literal(name)}, double({expr})" for name, expr in metrics.items()
    )
    value_counts = (
        df.selectExpr(f"stack({len(metrics)}, {stack_args}) AS (merit, value)")
        .groupBy("merit", "value")
        .agg(*named_exprs(times="count(*)"))
    )
    thresholds = (
        OrderedRows(value_counts, "merit", "value")
        .running_total("reached", "times", within=["merit"], total="everyone")
        .rows()
        .groupBy(
            "merit",
            *named_exprs(score=f"1 + {levels} * (reached - times) DIV everyone"),
        )
        .agg(*named_exprs(value="min(value)"))
        .collect()
    )

    def build_score_expr(name: str) -> str:
        candidate_scores = [
            f"if({metrics[name]} >= double('{threshold.value!r}'), {threshold.score}, 1)"
            for threshold in thresholds
            if threshold.merit == name
        ]
        return f"array_max(array({', '.join(['1', *candidate_scores])}))"

    return df.select(
        "*", *named_exprs(**{name: build_score_expr(name) for name in metrics})
    )
