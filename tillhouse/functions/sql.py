"""Helpers for building SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="SQL expression"` arguments."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
