"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.session import build_session
from tillhouse.sources.filesystem import FileSystem

# Simulate a large cluster, where no table is small enough to broadcast or fit in one partition.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_local_session() -> SparkSession:
    """Create a local session with an unusual UTC offset to expose time zone dependencies."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return its shuffle bytes written, polling to catch files deleted mid-run."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def iter_shuffle_file_sizes() -> Iterator[tuple[Path, int]]:
        for local_dir in local_dirs:
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    yield file, file.stat().st_size

    existing_files = dict(iter_shuffle_file_sizes())
    file_sizes = {}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.05).not_done:
            file_sizes.update(iter_shuffle_file_sizes())
        future.result()
    file_sizes.update(iter_shuffle_file_sizes())
    return sum(size for file, size in file_sizes.items() if file not in existing_files)


@contextmanager
def stop_at_move(max_moves: int, inside: str = "") -> Iterator[SimpleNamespace]:
    """Simulate a crash when moves of source paths containing `inside` would exceed `max_moves`."""
    crash = SimpleNamespace(happened=False, moves=0)
    original_move = FileSystem.move

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        crash.moves += inside in source
        if crash.moves > max_moves:
            crash.happened = True
            raise RuntimeError("stopped by the test")
        original_move(fs, source, target)

    with patch.object(FileSystem, "move", move_or_fail):
        try:
            yield crash
        except Exception as error:
            if "stopped by the test" not in str(error):
                raise


def make_arrow_table(schema: str, rows: list[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_export_df(
    spark: SparkSession, name: str, rows: list[tuple | dict]
) -> DataFrame:
    return make_df(spark, schemas.EXPORT_SCHEMAS[name], rows)


def write_exports(folder: Path, **rows_by_table: list[tuple | dict]) -> str:
    """Write every export table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.EXPORT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def at(text: str) -> datetime:
    """Parse a UTC timestamp into the form `make_df` accepts and `collect_tuples` returns."""
    return datetime.fromisoformat(text)


def make_basket(*items: tuple) -> str:
    """Serialize (product ID, quantity, price) tuples as a raw basket string."""
    fields = ("product_id", "quantity", "item_price")
    return str([dict(zip(fields, item)) for item in items]).replace("None", "null")


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def assert_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_duckdb_query(sql: str, folder: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring time units, time zones and nested field types."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, sql: str, folder: Path | str) -> None:
    actual = df.toArrow()
    expected = run_duckdb_query(sql, folder)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows(collect_tuples(actual), collect_tuples(expected))
