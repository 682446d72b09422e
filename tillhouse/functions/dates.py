"""UTC date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.sql import quoted

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _time_bucket_sql(column: str, width_micros: int) -> str:
    micros = f"unix_micros({quoted(column)})"
    return f"(({micros} - pmod({micros}, {width_micros})) DIV {width_micros})"


def _utc_date_sql(column: str) -> str:
    return f"date_from_unix_date(int({_time_bucket_sql(column, MICROS_PER_DAY)}))"


def time_bucket(column: str, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.expr(_time_bucket_sql(column, width_micros))


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_micros({_time_bucket_sql(column, MICROS_PER_HOUR)} * {MICROS_PER_HOUR})"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(_utc_date_sql(column))


def utc_month(column: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.expr(f"trunc({_utc_date_sql(column)}, 'month')")


def utc_year(column: str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.expr(f"year({_utc_date_sql(column)})")


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def days_since(column: str, as_of: date | None = None) -> Column:
    """Return the days from a date to `as_of` (default today); negative if the date is later."""
    return F.expr(f"datediff(DATE'{as_of or utc_today()}', {quoted(column)})")


def midnight_literal(day: date) -> str:
    """Return midnight UTC on the given day as a SQL timestamp literal."""
    return f"TIMESTAMP'{day} 00:00:00Z'"
