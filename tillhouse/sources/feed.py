"""Read and parse feeds of CSV files whose headers differ from file to file.

A feed is a DataFrame of lines: `file_name`, `line_no` and `line_text`. Headers and records are
parsed and joined in Spark, so there is no limit on file count or file size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import literal, named_exprs, quoted
from tillhouse.operators.joins import join_dimension

# Match each field and its trailing comma. Fields with malformed quoting are treated as plain text.
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SPLIT_FIELDS_EXPR = rf"regexp_extract_all(line_text || ',', r'(?s)({_QUOTED_FIELD_PATTERN}|[^,]*+),', 1)"


def _build_unquote_expr(field: str) -> str:
    stripped_expr = f"substr({field}, 2, length({field}) - 2)"
    return rf"""CASE WHEN startswith({field}, '"') AND {field} RLIKE r'(?s)\A{_QUOTED_FIELD_PATTERN}\z'
        THEN regexp_replace({stripped_expr}, r'\\(["\\])', '$1') ELSE {field} END"""


def read_feed(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of CSV files as a feed.

    Each file's first line gets `line_no` 1. Later lines get unique, higher numbers that may not be
    consecutive, which allows a large file to be split across tasks.
    """
    lines = spark.read.text(directory).select(
        *named_exprs(
            file_name="url_decode(replace(_metadata.file_name, '+', '%2B'))",
            line_text="value",
            in_first_block="_metadata.file_block_start = 0",
            line_id="monotonically_increasing_id() + 2",
        )
    )
    first_line_ids = lines.groupBy("file_name").agg(
        *named_exprs(first_id="min(line_id) FILTER (WHERE in_first_block)")
    )
    return join_dimension(lines, first_line_ids, "file_name").selectExpr(
        "file_name", "if(line_id = first_id, 1, line_id) AS line_no", "line_text"
    )


def extract_headers(feed: DataFrame) -> DataFrame:
    """Parse each file's first line into an array of column `names`, skipping blank headers."""
    return feed.filter("line_no = 1 AND trim(line_text) != ''").select(
        "file_name",
        *named_exprs(
            names=f"transform({_SPLIT_FIELDS_EXPR}, field -> {_build_unquote_expr('field')})"
        ),
    )


def records(feed: DataFrame) -> DataFrame:
    """Split each non-blank data line into a `fields` array, leaving quotes intact."""
    return feed.filter("line_no != 1 AND trim(line_text) != ''").select(
        "file_name", *named_exprs(fields=_SPLIT_FIELDS_EXPR)
    )


def select_columns_by_header(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record, resolving `columns` against the header of its source file.

    Columns absent from the file, fields missing from a short line and empty fields are all null.
    """
    positions = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1" for name in columns
    )
    positions_by_file = extract_headers(feed).select(
        "file_name", *named_exprs(places=f"array({positions})")
    )
    field_exprs = {
        name: f"get(fields, places[{index}])" for index, name in enumerate(columns)
    }
    value_exprs = {
        name: f"nullif({_build_unquote_expr(quoted(name))}, '')" for name in columns
    }
    return (
        join_dimension(records(feed), positions_by_file, "file_name", "inner")
        .select("file_name", *named_exprs(**field_exprs))
        .select("file_name", *named_exprs(**value_exprs))
    )
