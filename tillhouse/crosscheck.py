"""DuckDB reference SQL for validating the predefined queries independently of Spark.

Each query's reference SQL is in `sql/<query>.sql` next to its module. It selects from views named
after the exports, and from the cleaned tables that `sql/cleaned_tables.sql` derives from them.
"""

import sys
from collections.abc import Callable
from importlib.resources import files


def with_cleaned_table_ctes(statement: str) -> str:
    """Prepend the CTEs that define the cleaned tables to a SQL statement."""
    ctes = (files(__package__) / "sql" / "cleaned_tables.sql").read_text()
    return f"{ctes}\nSELECT * FROM (\n{statement}\n)"


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's full reference SQL, or None if its result cannot be expressed in SQL."""
    package = sys.modules[query.__module__].__package__ or __package__
    path = files(package) / "sql" / f"{query.__name__}.sql"
    return with_cleaned_table_ctes(path.read_text()) if path.is_file() else None
