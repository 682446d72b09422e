"""Tests for table storage: schema evolution, partial rewrites and interrupted writes."""

import itertools
import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import (
    assert_rows,
    make_export_df,
    make_df,
    settings,
    stop_at_move,
    collect_tuples,
)
from tillhouse.cleaning import clean_products
from tillhouse.plans.layers import build_product_sales
from tillhouse.sources.catalog import create_database, overwrite_catalog_table, publish
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.retention import DEFAULT_RETAINED_VERSIONS, MAX_TRACKED_WRITES
from tillhouse.sources.staging import WRITE_IN_PROGRESS_MARKER
from tillhouse.sources.tables import SchemaConflictError, Table


def summed(df):
    return df.groupBy("id").sum("amount").toDF("id", "amount")


@pytest.fixture(params=["parquet folder", "orc folder", "catalog"])
def target(request, spark, warehouse):
    """Return `(overwrite, read)` callables for a table. The reader is independent of the writer."""
    if request.param == "catalog":
        create_database(spark, warehouse.database, warehouse.root)
        table_name = f"spark_catalog.{warehouse.database}.things"
        return lambda df: overwrite_catalog_table(df, table_name), lambda: spark.table(
            table_name
        )
    path = f"{warehouse.root}/odd name é/things"
    file_format = request.param.split()[0]
    return (
        lambda df: Table(spark, path, file_format=file_format).overwrite(df),
        lambda: spark.read.load(path, file_format),
    )


def test_overwrite_adds_columns_and_keeps_old_ones(spark, target):
    overwrite, read = target
    overwrite(make_df(spark, "a string, b int", [("old", 1)]))
    for _ in range(2):
        overwrite(make_df(spark, "`c.d` string, A string", [("added", "new")]))
        assert read().dtypes == [("a", "string"), ("b", "int"), ("c.d", "string")]
        assert_rows(read(), [("new", None, "added")])


def test_schema_conflict_or_failed_write_preserves_existing_table(spark, target):
    overwrite, read = target
    overwrite(make_df(spark, "a string", [("old",)]))
    with pytest.raises(SchemaConflictError, match="a is stored as string, not int"):
        overwrite(make_df(spark, "a int", [(1,)]))
    with pytest.raises(Exception, match="halfway"):
        overwrite(
            spark.range(9).selectExpr("if(id = 8, raise_error('halfway'), 'new') AS a")
        )
    assert_rows(read(), [("old",)])


def test_publish_rejects_name_registered_to_another_location(spark, warehouse):
    warehouse.publish("silver", "things", spark.range(1))
    other_table = warehouse.table("silver", "others")
    other_table.overwrite(spark.range(2))
    with pytest.raises(ValueError, match="another folder"):
        publish(other_table, warehouse.name("silver", "things"))


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd name é%41" / "things"))
    table.overwrite(spark.range(0, 8, numPartitions=4).selectExpr("id", "1L AS amount"))
    files_before = set(table.read().inputFiles())
    table.upsert(
        make_df(spark, "id bigint, amount bigint", [(0, 5), (9, 5)]),
        make_df(spark, "id bigint", [(0,), (1,), (9,), (None,)]),
    )
    assert_rows(table.read(), [(0, 5), *((n, 1) for n in range(2, 8)), (9, 5)])
    assert len(files_before & set(table.read().inputFiles())) == 3


def test_merge_cost_scales_with_batch_size(spark, tmp_path):
    def make_amounts_df(start: int, end: int):
        return spark.range(start, end, numPartitions=1).selectExpr("id", "1L AS amount")

    def get_file_sizes() -> dict:
        return {
            file: file.stat().st_size
            for file in (tmp_path / "things").glob("*.parquet")
        }

    make_amounts_df(0, 100_000).write.option("maxRecordsPerFile", 5000).parquet(
        f"{tmp_path}/things"
    )
    table = Table(spark, f"{tmp_path}/things", cluster_by=["id"])
    for start in range(0, 100_000, 5000):
        sizes_before = get_file_sizes()
        with stop_at_move(6) as fault:
            table.merge(make_amounts_df(start, start + 3), ["id"], summed)
        bytes_written = sum(
            size for file, size in get_file_sizes().items() if file not in sizes_before
        )
        assert not fault.happened and bytes_written < sum(sizes_before.values()) / 15
    with stop_at_move(4) as fault:
        table.merge(make_amounts_df(0, 100_000), ["id"], summed)
    assert not fault.happened
    assert_rows(table.read().groupBy("amount").count(), [(2, 99_940), (3, 60)])


def test_partial_writes_reject_new_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path / "things"))
    table.overwrite(spark.range(1))
    with pytest.raises(SchemaConflictError, match="has no column extra"):
        table.append(spark.range(1).selectExpr("id", "1 AS extra"))
    table.add_columns(extra="int")
    table.append(spark.range(1).selectExpr("1 AS extra", "id"))
    assert_rows(table.read(), [(0, None), (0, 1)])


@pytest.mark.parametrize("kind", ["overwrite", "merge"])
def test_write_is_atomic_when_interrupted_at_any_rename(spark, tmp_path, kind):
    old_rows = [(0, 1), (1, 1)]
    new_rows = [(0, 2), (1, 2)]
    amounts_df = spark.range(0, 2, numPartitions=2).selectExpr("id", "1L AS amount")

    def write(table):
        if kind == "overwrite":
            table.overwrite(amounts_df.selectExpr("id", "2L AS amount"))
        else:
            table.merge(amounts_df, ["id"], summed, once_as="batch-1")

    for num_renames in itertools.count():
        path = str(tmp_path / f"things{num_renames}")
        Table(spark, path).overwrite(amounts_df)
        with stop_at_move(num_renames) as fault:
            write(Table(spark, path))
        assert_rows(Table(spark, path).read(), new_rows if num_renames else old_rows)
        write(Table(spark, path))
        assert_rows(spark.read.parquet(path), new_rows)
        if not fault.happened:
            break
    assert num_renames >= 4


@pytest.mark.parametrize("overtaken_at", [1, 2, 3])
def test_concurrent_read_during_commit_is_safe(spark, tmp_path, overtaken_at):
    path = str(tmp_path / "things")
    original_move = FileSystem.move
    rename_counter = itertools.count()
    Table(spark, path).overwrite(spark.range(1))

    def read_then_move(fs, source, target):
        if next(rename_counter) == overtaken_at:
            assert Table(spark, path).read().count() == 2
        original_move(fs, source, target)

    with patch.object(FileSystem, "move", read_then_move):
        Table(spark, path).overwrite(spark.range(2))
    assert spark.read.parquet(path).count() == 2
    (replaced_dir,) = (tmp_path / "_replaced" / "things").iterdir()
    assert spark.read.parquet(str(replaced_dir)).count() == 1


@pytest.mark.parametrize("kind", ["overwrite", "merge"])
def test_readers_without_recovery_never_see_incomplete_write(spark, warehouse, kind):
    def make_lines_df(ids: range, quantity: int):
        paid_exprs = (
            "'Success' AS payment_status",
            "1D AS total_amount",
            f"{quantity} AS quantity",
        )
        df = spark.range(ids.start, ids.stop, numPartitions=len(ids))
        return df.selectExpr("id AS product_id", *paid_exprs)

    def collect_quantities(df, column: str = "quantity") -> list[int]:
        return [
            quantity
            for _, quantity in sorted(collect_tuples(df.select("product_id", column)))
        ]

    old = [1, 1, 1]
    new = [2, 2] if kind == "overwrite" else [1, 2, 2]
    products_df = make_export_df(spark, "raw_product", [("0",), ("1",), ("2",)])
    warehouse.publish("silver", "product", clean_products(products_df))
    updates_df = make_lines_df(range(1, 3), 2)
    for num_renames in itertools.count():
        assert (
            collect_quantities(
                warehouse.publish("silver", "transactions", make_lines_df(range(3), 1))
            )
            == old
        )
        table = warehouse.table("silver", "transactions")
        with stop_at_move(num_renames) as fault:
            if kind == "overwrite":
                table.overwrite(updates_df)
            else:
                table.upsert(updates_df, updates_df.select("product_id"))
        assert collect_quantities(
            spark.table(warehouse.name("silver", "transactions"))
        ) in (old, new)
        try:
            assert collect_quantities(spark.read.parquet(table.path)) in (old, new)
        except (PySparkException, Py4JJavaError) as error:
            assert fault.happened and re.search(
                f"PATH_NOT_FOUND|{WRITE_IN_PROGRESS_MARKER}", str(error)
            )
        mart_df = build_product_sales(warehouse)
        assert collect_quantities(mart_df, "total_quantity_sold") == (
            new if num_renames else old
        )
        if not fault.happened:
            break
    assert num_renames >= 4


def test_retention_expires_only_replaced_files_written_by_current_run(spark, tmp_path):
    single_row_df = spark.range(0, 1, numPartitions=1).selectExpr("id", "1L AS amount")
    single_row_df.write.parquet(str(tmp_path / "things"))
    (external_file,) = (file.name for file in tmp_path.rglob("*.parquet"))
    table = Table(spark, str(tmp_path / "things"))
    for batch_id in range(MAX_TRACKED_WRITES + 2):
        table.merge(single_row_df, ["id"], summed, once_as=f"batch-{batch_id}")
    replaced_dirs = list((tmp_path / "_replaced" / "things").iterdir())
    assert len(replaced_dirs) == DEFAULT_RETAINED_VERSIONS + 1
    assert any((directory / external_file).exists() for directory in replaced_dirs)
    assert len(list((tmp_path / "_writes" / "things").iterdir())) == MAX_TRACKED_WRITES
    assert_rows(table.read(), [(0, MAX_TRACKED_WRITES + 3)])


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    def write_and_get_codecs(session, path: Path) -> set[str]:
        Table(session, str(path)).overwrite(session.range(100, numPartitions=2))
        footers = map(pq.read_metadata, path.glob("*.parquet"))
        return {footer.row_group(0).column(0).compression for footer in footers}

    session = spark.newSession()
    assert write_and_get_codecs(session, tmp_path / "usual") == {"ZSTD"}
    with settings(session, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs(session, tmp_path / "chosen") == {"SNAPPY"}
