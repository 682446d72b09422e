"""Value-level checks: cast failures, inconsistent label spellings and schema drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.labels import stem_label
from tillhouse.functions.parsing import parse
from tillhouse.functions.sql import literal, named_exprs, quoted
from tillhouse.operators.profiling import aggregate_per_column, value_counts
from tillhouse.sources import feed as feeds


def count_cast_failures(
    raw_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Count strict cast failures per non-string column, with the smallest value as an example."""
    cast_types = {
        name: dtype for name, dtype in column_types.items() if dtype != "string"
    }
    parsed_df = raw_df.withColumns(
        {f"_typed_{name}": parse(name, dtype) for name, dtype in cast_types.items()}
    )

    def build_agg_exprs(column: str) -> dict[str, str]:
        raw_column = quoted(column)
        typed_column = quoted(f"_typed_{column}")
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({raw_column})",
            "unreadable_count": f"count({raw_column}) - count({typed_column})",
            "example": f"min({raw_column}) FILTER (WHERE {typed_column} IS NULL)",
        }

    return aggregate_per_column(parsed_df, cast_types, build_agg_exprs)


def find_label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find labels that share a stem within a column and suggest the most frequent spelling."""
    labels = (
        value_counts(df, columns)
        .filter("value IS NOT NULL")
        .withColumnRenamed("value", "label")
        .withColumn("stem", stem_label("label"))
    )
    suggestions = (
        labels.groupBy("column_name", "stem")
        .agg(
            *named_exprs(
                spellings="count(*)",
                suggested_label="min(struct(-row_count, label)).label",
            )
        )
        .filter("spellings > 1")
    )
    return labels.join(suggestions, ["column_name", "stem"]).select(
        "column_name", "label", "stem", "row_count", "suggested_label"
    )


def detect_schema_drift(feed: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report added and missing columns per file, and count lines with too few or too many fields."""
    expected_sql = f"array({', '.join(map(literal, expected_columns))})"
    header_diffs = feeds.extract_headers(feed).select(
        "file_name",
        *named_exprs(
            added_columns=f"array_join(sort_array(array_except(names, {expected_sql} || array(''))), ',')",
            missing_columns=f"array_join(sort_array(array_except({expected_sql}, names)), ',')",
            header_width="size(names)",
        ),
    )
    width_counts = (
        feeds.records(feed)
        .groupBy("file_name", *named_exprs(width="size(fields)"))
        .count()
    )
    return (
        header_diffs.join(width_counts, "file_name", "left")
        .groupBy("file_name", "added_columns", "missing_columns")
        .agg(
            *named_exprs(
                data_lines="coalesce(sum(count), 0)",
                short_lines="sum(if(width < header_width, count, 0))",
                long_lines="sum(if(width > header_width, count, 0))",
            )
        )
    )
