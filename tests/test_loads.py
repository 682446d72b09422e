"""End-to-end warehouse tests for incremental loads and PII erasure. Customer data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows,
    at,
    make_basket,
    make_export_df,
    stop_at_move,
    collect_tuples,
    write_exports,
)
from tillhouse import cli
from tillhouse.incremental.loads import apply_incremental_load, compute_control_totals
from tillhouse.incremental.months import write_lines_by_month
from tillhouse.plans.erasure import erase_inactive, build_erasure_report
from tillhouse.plans.refresh import load_exports
from tillhouse.queries import QUERIES
from tillhouse.shop import Shop
from tillhouse.sources.retention import WRITE_HISTORY_BY_TABLE

AS_OF = date(2026, 2, 26)
CUTOFF = date(2024, 2, 26)


def make_account(
    customer_id: str, name: str, join_date: str | None = "2022-01-01"
) -> dict:
    pii_fields = {
        "first_name": name,
        "last_name": "Test",
        "email": f"{name}@example.com",
    }
    return {"customer_id": customer_id, "first_join_date": join_date, **pii_fields}


def order(
    booking_id: str,
    customer_id: int,
    total: int,
    created_at: str,
    status: str = "Success",
) -> dict:
    return {
        "booking_id": booking_id,
        "customer_id": str(customer_id),
        "created_at": created_at,
        "total_amount": str(total),
        "payment_status": status,
        "shipment_location_lat": f"{customer_id}.125",
        "product_metadata": make_basket((1, 1, total)),
    }


def records(spark, entity: str, *rows: dict):
    updates = [
        {"update_id": n, "delivered_at": at("2026-01-01"), **r}
        for n, r in enumerate(rows)
    ]
    return make_export_df(spark, f"{entity}_updates", updates)


def read_all_as_text(root: str) -> str:
    files = Path(root.removeprefix("file:")).rglob("*.parquet")
    return "".join(str(pq.ParquetFile(file).read().to_pylist()) for file in files)


@pytest.fixture
def exports(spark, warehouse, tmp_path) -> Shop:
    export_dir = write_exports(
        tmp_path,
        raw_customer=[
            make_account("1", "Ava"),
            make_account("007", "Gone"),
            make_account("3", "Undated", None),
        ],
        raw_product=[("1",)],
        raw_transactions=[
            order("a", 1, 10, "2024-02-26T00:00:00Z"),
            order("b", 7, 20, "2024-02-25T23:59:59Z"),
            order("c", 9, 40, "2025-01-01T00:00:00Z"),
        ],
    )
    load_exports(warehouse, Shop(spark, export_dir), AS_OF)
    return Shop(spark, export_dir)


def test_totals_reconcile_after_retrying_interrupted_load(spark, warehouse, exports):
    initial_totals = [(3, 3, 3, 70.0, 2, 30.0, 3, 70.0)]
    assert_rows(compute_control_totals(warehouse), initial_totals)
    account_updates = records(
        spark, "customer", make_account("9", "New"), make_account("#", "Nameless")
    )
    order_updates = records(
        spark, "transaction", order("a", 1, 10, "2024-02-26T00:00:00Z", "Refunded")
    )
    with stop_at_move(1, inside="silver/transactions") as interruption:
        apply_incremental_load(warehouse, account_updates, order_updates, AS_OF)
    assert interruption.happened
    for _ in range(2):
        apply_incremental_load(warehouse, account_updates, order_updates, AS_OF)
    assert_rows(compute_control_totals(warehouse), [(4, 3, 2, 60.0, 2, 60.0, 2, 60.0)])
    assert_rows(warehouse.table("bronze", "customer_updates").read(), account_updates)

    def run_report(name: str):
        return QUERIES[name](spark, warehouse.root)

    assert {row[1:] for row in collect_tuples(run_report("mart_reconciliation"))} == {
        (2, 60.0)
    }
    assert_rows(run_report("monthly_revenue").select("revenue"), [(20.0,), (40.0,)])
    assert run_report("table_stats").count() == 40
    load_exports(warehouse, exports, AS_OF)
    assert_rows(compute_control_totals(warehouse), initial_totals)


def test_retrying_interrupted_erasure_removes_all_copies(spark, warehouse, exports):
    write_lines_by_month(
        exports.raw("raw_transactions"), warehouse.folder("silver", "by_month")
    )
    account_updates = records(spark, "customer", make_account("7", "Gone"))
    apply_incremental_load(
        warehouse, account_updates, records(spark, "transaction"), AS_OF
    )
    totals_before = collect_tuples(compute_control_totals(warehouse))
    with stop_at_move(3) as interruption:
        erase_inactive(warehouse, CUTOFF)
    assert interruption.happened
    for _ in range(2):
        assert erase_inactive(warehouse, CUTOFF) == []
    stored_text = read_all_as_text(warehouse.root)
    assert (
        "Gone" not in stored_text
        and "7.125" not in stored_text
        and "1.125" in stored_text
    )
    assert_rows(compute_control_totals(warehouse), totals_before)
    assert_rows(
        build_erasure_report(warehouse, CUTOFF),
        [
            (1, False, 4, 1, "Ava@example.com", "Ava Test", 1, 10.0),
            (3, False, 3, 0, "Undated@example.com", "Undated Test", 0, 0.0),
            (7, True, 0, 0, None, None, 1, 20.0),
        ],
    )


def test_erasure_reports_copies_retained_from_previous_run(
    spark, warehouse, exports, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    WRITE_HISTORY_BY_TABLE.clear()
    warehouse_args = ["--root", warehouse.root, "--database", warehouse.database]
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["erase", "--inactive-since", str(CUTOFF), *warehouse_args])
    _, *folders = str(exc_info.value).splitlines()
    assert len(folders) == 5 and all("/_replaced/" in folder for folder in folders)
    reported_count = sum(read_all_as_text(folder).count("Gone") for folder in folders)
    assert reported_count == read_all_as_text(warehouse.root).count("Gone") > 0
