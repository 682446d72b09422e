"""Narrow, row-level transformations; none of them triggers a shuffle."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse
from tillhouse.functions.sql import quoted


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to the given types, in one projection that preserves column order."""
    return df.withColumns(
        {
            name: parse(name, dtype, strict)
            for name, dtype in column_types.items()
            if dtype != "string"
        }
    )


def with_surrogate_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique positive surrogate id. The ids have gaps and depend on the input file layout."""
    return df.withColumn(output_col, F.expr("monotonically_increasing_id() + 1"))


def explode_items(df: DataFrame, array_col: Column | str, output_col: str) -> DataFrame:
    """Explode an array into one row per non-null element; null or empty arrays produce no rows.

    Catalyst may infer a size filter before a plain `explode`, which evaluates the array expression
    three times. `explode_outer` evaluates it once.
    """
    return df.withColumn(output_col, F.explode_outer(array_col)).filter(
        f"{quoted(output_col)} IS NOT NULL"
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select("*", f"{quoted(struct_col)}.*").drop(struct_col)


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the columns so that later filters do not recompute them.

    Catalyst inlines a computed column's expression into any filter on it, which doubles the cost
    of parsing. It cannot do so across a generator, so the values pass unchanged through a
    single-row generator.
    """
    other_columns = [quoted(name) for name in df.columns if name not in columns]
    generator_expr = f"inline(array(struct({', '.join(map(quoted, columns))})))"
    return df.selectExpr(*other_columns, generator_expr).selectExpr(
        *map(quoted, df.columns)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns, without evaluating the columns twice."""
    all_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return with_pushdown_barrier(df, *columns).filter(all_not_null)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
