"""Column profiling and data quality checks for any table, each in a single scan."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from tillhouse.functions.sql import literal, named_exprs, quoted

# 2^14 one-byte HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def aggregate_per_column(
    rows: DataFrame,
    columns: Iterable[str],
    build_metrics: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Return one row per column, with its `column_name` and the aggregates from `build_metrics`."""

    def build_struct_expr(column: str) -> str:
        fields = ", ".join(
            f"{expr} AS {name}" for name, expr in build_metrics(column).items()
        )
        return f"struct({literal(column)} AS column_name, {fields})"

    summary_df = rows.agg(
        *named_exprs(columns=f"array({', '.join(map(build_struct_expr, columns))})")
    )
    return summary_df.selectExpr("inline(columns)")


def _count_exprs(column: str) -> dict[str, str]:
    return {
        "row_count": "count(*)",
        "null_count": f"count(*) - count({quoted(column)})",
    }


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Return a single row with each column's null count under that column's name."""
    return rows.agg(
        *named_exprs(
            **{column: _count_exprs(column)["null_count"] for column in rows.columns}
        )
    )


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and null count for each column."""
    return aggregate_per_column(rows, columns, _count_exprs)


def _min_max_exprs(agg_func: str, field: StructField) -> dict[str, str]:
    """Return the `min` or `max` expression keyed by type category; empty for unsupported types."""
    agg_expr = f"{agg_func}({quoted(field.name)})"
    match field.dataType:
        case NumericType():
            return {"number": agg_expr}
        case DateType():
            return {"time": f"timestamp_seconds(unix_date({agg_expr}) * 86400L)"}
        case TimestampType():
            return {"time": agg_expr}
        case StringType():
            return {"text": agg_expr}
    return {}


def compute_column_stats(rows: DataFrame) -> DataFrame:
    """Return each column's row and null counts and its numeric, timestamp or string min and max."""
    sql_types = {"number": "double", "time": "timestamp", "text": "string"}

    def build_metrics(column: str) -> dict[str, str]:
        min_max = {
            agg_func: _min_max_exprs(agg_func, rows.schema[column])
            for agg_func in ("min", "max")
        }
        return _count_exprs(column) | {
            f"{agg_func}_{category}": f"CAST({exprs.get(category, 'NULL')} AS {sql_types[category]})"
            for category in sql_types
            for agg_func, exprs in min_max.items()
        }

    return aggregate_per_column(rows, rows.columns, build_metrics)


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count for each column."""

    def build_metrics(column: str) -> dict[str, str]:
        # Hash the values first, because the sketch ignores empty strings.
        hash_expr = f"if({quoted(column)} IS NULL, NULL, xxhash64({quoted(column)}))"
        return {
            "filled_count": f"count({quoted(column)})",
            "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))",
        }

    return aggregate_per_column(rows, rows.columns, build_metrics)


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each value of each column, including null. Values are cast to string."""
    stack_args = ", ".join(
        f"{literal(column)}, string({quoted(column)})" for column in columns
    )
    return (
        rows.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
        .groupBy("column_name", "value")
        .agg(*named_exprs(row_count="count(*)"))
    )


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Return duplicate keys with their row counts. Null keys are treated as equal."""
    return (
        rows.groupBy(*keys)
        .agg(*named_exprs(**{count_col: "count(*)"}))
        .filter(f"{quoted(count_col)} > 1")
    )


def find_conflicting_columns(rows: DataFrame, key: str) -> DataFrame:
    """Return keys whose rows have conflicting values, with the names of the affected columns."""

    def build_conflict_expr(column: str) -> str:
        value_expr = f"struct({quoted(column)})"
        return f"if(min({value_expr}) = max({value_expr}), NULL, {literal(column)})"

    conflict_exprs = ", ".join(
        build_conflict_expr(column) for column in rows.columns if column != key
    )
    return (
        rows.groupBy(key)
        .agg(
            *named_exprs(
                row_count="count(*)", conflicts=f"concat_ws(',', {conflict_exprs})"
            )
        )
        .filter("conflicts != ''")
    )


def count_rule_violations(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows that violate each rule, given as `name: violation condition`."""

    def build_metrics(rule: str) -> dict[str, str]:
        return {"row_count": "count(*)", "violations": f"count_if({rules[rule]})"}

    return aggregate_per_column(rows, rules, build_metrics).withColumnRenamed(
        "column_name", "rule"
    )


def find_non_lowercase(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column differs from its lowercase form."""
    return rows.filter(f"{quoted(column)} != lower({quoted(column)})")


def find_negative_values(rows: DataFrame, **flags: str) -> DataFrame:
    """Return rows with a negative value. Each `flag_name="column"` adds a flag for that column."""
    conditions = {
        flag: f"({quoted(column)} < 0) IS TRUE" for flag, column in flags.items()
    }
    return rows.filter(" OR ".join(conditions.values())).select(
        "*", *named_exprs(**conditions)
    )
