"""Tests for the CSV refresh pipeline and its CLI, using synthetic customers."""

import csv
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest

from tests.support import assert_rows, at, make_basket, make_export_df, collect_tuples
from tillhouse import cli, schemas
from tillhouse.cleaning import order_lines
from tillhouse.plans.refresh import (
    TASKS,
    refresh,
    summarise_table_contents,
    get_table_sizes,
)
from tillhouse.shop import Shop
from tillhouse.warehouse import Warehouse

AS_OF = date(2026, 2, 26)


def order(
    booking_id: str, customer_id: int, total_amount: int, *product_ids: int
) -> dict:
    return {
        "booking_id": booking_id,
        "customer_id": str(customer_id),
        "created_at": "2025-01-01T10:30:00Z",
        "total_amount": str(total_amount),
        "payment_status": "Success",
        "product_metadata": make_basket(
            *((product, product, 5) for product in product_ids)
        ),
    }


def write_input_files(
    directory: Path,
    num_customers: int,
    orders: list[dict],
    year: str = "2020",
    **dialect,
) -> str:
    defaults = {"first_name": "Ava", "last_name": "Bo", "first_join_date": "2026-02-16"}
    files = {
        "customer": (
            schemas.CUSTOMER,
            [{"customer_id": n, **defaults} for n in range(num_customers)],
        ),
        "product": (schemas.PRODUCT, [{"id": n, "year": year} for n in (1, 2, 3)]),
        "transactions": (schemas.TRANSACTIONS, orders),
    }
    directory.mkdir()
    for entity, (columns, rows) in files.items():
        with open(directory / f"{entity}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, list(columns), **dialect)
            writer.writeheader()
            writer.writerows(rows)
    return str(directory)


@pytest.fixture
def first_delivery(tmp_path) -> str:
    return write_input_files(
        tmp_path / "first", 3, [order("a", 1, 10, 1, 2), order("b", 2, 30, 2)]
    )


def row_counts(warehouse: Warehouse) -> list[int]:
    counts = {
        name: row_count
        for name, row_count, _ in collect_tuples(get_table_sizes(warehouse))
    }
    return [counts[task] for task in TASKS]


def test_refresh_builds_and_publishes_sorted_marts(
    warehouse, first_delivery, cluster_like
):
    assert refresh(warehouse, first_delivery, AS_OF) == list(TASKS)
    expected_sizes = zip(
        TASKS, [3, 3, 2, 3, 3, 3, 3, 2], [15, 10, 14, 14, 10, 17, 15, 9]
    )
    assert_rows(get_table_sizes(warehouse), list(expected_sizes))
    table_names = {
        table.name for table in warehouse.spark.catalog.listTables(warehouse.database)
    }
    assert table_names == set(TASKS[3:])

    def read_in_file_order(mart: str, *columns: str) -> list[tuple]:
        files = sorted(map(unquote, warehouse.published("gold", mart).inputFiles()))
        part_dfs = (
            warehouse.spark.read.parquet(file).select(*columns) for file in files
        )
        return [row for part_df in part_dfs for row in collect_tuples(part_df)]

    ranking = read_in_file_order(
        "customer_rank", "name", "total_spent", "customer_lifetime_days"
    )
    assert ranking == [("Ava Bo", 30.0, 10), ("Ava Bo", 20.0, 10), ("Ava Bo", 0.0, 10)]
    assert read_in_file_order("product_sales", "product_id", "total_quantity_sold") == [
        (2, 4),
        (1, 1),
    ]


def test_failed_run_preserves_downstream_layers_and_resumes(
    spark, warehouse, first_delivery, tmp_path
):
    refresh(warehouse, first_delivery, AS_OF, run="monday")
    second_delivery = write_input_files(
        tmp_path / "second", 5, [order("c", 4, 10, 3)], year="unknown"
    )
    with pytest.raises(Exception, match="unreadable int in year"):
        refresh(warehouse, second_delivery, AS_OF, run="tuesday", strict=True)
    assert row_counts(warehouse) == [5, 3, 1, 5, 3, 1, 3, 2]

    restarted_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.database}_forgotten"
    )
    resumed_tasks = refresh(restarted_warehouse, second_delivery, AS_OF, run="tuesday")
    assert resumed_tasks == [
        "silver_product",
        "gold_customer_rank",
        "gold_product_sales",
    ]
    assert row_counts(restarted_warehouse) == [5, 3, 1, 5, 3, 1, 5, 1]
    assert refresh(restarted_warehouse, second_delivery, AS_OF, run="tuesday") == []


def test_resume_rejects_changed_inputs(warehouse, first_delivery):
    refresh(warehouse, first_delivery, AS_OF, run="monday", only=["bronze_product"])
    for override in (
        {"raw_folder": "/elsewhere"},
        {"as_of": date(2026, 3, 1)},
        {"sep": ";"},
    ):
        with pytest.raises(ValueError, match=f"began with {next(iter(override))}"):
            refresh(
                warehouse, **{"raw_folder": first_delivery, **override}, run="monday"
            )
    assert len(refresh(warehouse, first_delivery, run="monday")) == len(TASKS) - 1
    assert (
        warehouse.published("gold", "customer_rank").first().customer_lifetime_days
        == 10
    )


def test_custom_csv_dialect_and_table_format(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    booking_id = '15" bag; red\\'
    raw_dir = write_input_files(
        tmp_path / "files", 3, [order(booking_id, 1, 10, 1)], delimiter=";"
    )
    warehouse_args = ["--root", warehouse.root, "--database", warehouse.database]
    cli.main(
        [
            "refresh",
            "--raw",
            raw_dir,
            "--sep=;",
            '--escape="',
            "--format=orc",
            *warehouse_args,
        ]
    )
    lines_df = warehouse.published("silver", "transactions")
    assert_rows(lines_df.select("booking_id", "total_amount"), [(booking_id, 10.0)])
    assert all(file.endswith(".orc") for file in lines_df.inputFiles())
    assert collect_tuples(
        summarise_table_contents(warehouse).select("stored_format").distinct()
    ) == [("orc",)]
    assert Shop(spark, warehouse.root).orders.first().booking_id == booking_id
    with pytest.raises(ValueError, match="is stored as orc"):
        cli.main(["gold", "product_sales", "--format", "parquet", *warehouse_args])


@pytest.mark.parametrize("text", ["[{'product_id': 1", "[{'product_id': 'x'}]", "None"])
def test_strict_mode_rejects_malformed_baskets(spark, text):
    valid_rows = [
        {"product_metadata": basket} for basket in (None, "[]", "[{'quantity': null}]")
    ]
    assert (
        order_lines(
            make_export_df(spark, "raw_transactions", valid_rows), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="unreadable array in product_metadata"):
        order_lines(
            make_export_df(spark, "raw_transactions", [{"product_metadata": text}]),
            True,
        ).collect()


def test_layer_is_skipped_until_upstream_layer_completes(warehouse, first_delivery):
    selected_tasks = ["bronze_product", "silver_product"]
    assert refresh(warehouse, first_delivery, only=selected_tasks) == ["bronze_product"]


@pytest.mark.parametrize("mistake", [{"only": ["platinum"]}, {"run": "../elsewhere"}])
def test_refresh_rejects_invalid_arguments(warehouse, first_delivery, mistake):
    with pytest.raises(ValueError):
        refresh(warehouse, first_delivery, **mistake)


def test_cli_end_to_end(
    spark, warehouse, first_delivery, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse_args = ["--root", warehouse.root, "--database", warehouse.database]
    records_path = str(tmp_path / "records")
    result_path = str(tmp_path / "result")
    correction = {
        "update_id": 1,
        "delivered_at": at("2026-01-01"),
        **order("a", 1, 99, 3),
    }
    make_export_df(spark, "transaction_updates", [correction]).write.parquet(
        records_path
    )

    cli.main(["refresh", "--raw", first_delivery, *warehouse_args])
    assert "gold_product_sales" in capsys.readouterr().out
    cli.main(
        ["bronze", "product", "--raw", first_delivery, "--bronze", f"{tmp_path}/bronze"]
    )
    cli.main(
        [
            "silver",
            "product",
            "--bronze",
            f"{tmp_path}/bronze",
            "--strict",
            *warehouse_args,
        ]
    )
    cli.main(["merge", "orders-and-mart", "--records", records_path, *warehouse_args])
    cli.main(["merge", "late-orders", "--records", records_path, *warehouse_args])
    cli.main(["gold", "customer_rank", "--as-of", "2026-02-17", *warehouse_args])
    cli.main(["stream", "booking-status", "--inbox", records_path, *warehouse_args])

    ranking_sql = (
        "SELECT customer_id, customer_lifetime_days FROM ${database}.gold_customer_rank"
    )
    cli.main(
        [
            "sql",
            f"{ranking_sql} WHERE customer_rank_by_revenue = 1",
            "--out",
            result_path,
            *warehouse_args,
        ]
    )
    assert_rows(spark.read.parquet(result_path), [(1, 1)])
    cli.main(
        ["query", "top_products", "--data", warehouse.root, "--out", f"{result_path}2"]
    )
    assert_rows(
        spark.read.parquet(f"{result_path}2"),
        warehouse.published("gold", "product_sales"),
    )
    assert warehouse.table("silver", "booking_status").read().count() == 1
    cli.main(["list"])
    assert "monthly_revenue" in capsys.readouterr().out
