"""Tests for reports, using a synthetic dataset small enough to verify every figure by hand."""

from datetime import date

import pytest

from tests.support import assert_rows, at, make_basket, collect_tuples, write_exports
from tillhouse.queries import QUERIES


def order(
    customer_id: int,
    order_date: str,
    total_amount: int | None,
    promo_code: str | None,
    *lines: tuple,
) -> dict:
    return {
        "customer_id": str(customer_id),
        "created_at": f"{order_date}T00:00:00Z",
        "payment_status": "Success",
        "total_amount": total_amount and str(total_amount),
        "promo_code": promo_code,
        "promo_amount": promo_code and "2",
        "product_metadata": make_basket(*lines),
    }


def move(update_id: int, delivery_date: str, home_location: str) -> dict:
    metadata = {"update_id": update_id, "delivered_at": at(delivery_date)}
    return {**metadata, "customer_id": "2", "home_location": home_location}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_exports(
        tmp_path_factory.mktemp("by_hand"),
        raw_customer=[
            {"customer_id": "1", "first_join_date": "2024-01-31"},
            {"customer_id": "01", "first_join_date": "2024-06-01"},
            {
                "customer_id": "2",
                "first_join_date": "2024-01-02",
                "home_location": "North",
            },
        ],
        raw_product=[("1",), ("2",), ("2",), ("3",)],
        raw_transactions=[
            order(1, "2023-12-31", 5, None, (3, 1, 5)),
            order(1, "2024-01-01", 95, " save ", (1, 2, 40), (2, 3, 5)),
            order(2, "2024-01-15", None, "SAVE"),
            order(2, "2024-03-01", 30, "", (9, 1, 30)),
            order(8, "2024-03-01", 7, "Save", (9, 1, 7)),
            {
                **order(2, "2024-01-03", 99, None, (3, 9, 11)),
                "payment_status": "Failed",
            },
        ],
        customer_updates=[
            move(1, "2026-01-01", "East"),
            move(2, "2026-01-01", "South"),
            move(3, "2026-01-02", "South"),
            move(4, "2026-01-03", "North"),
        ],
    )
    return lambda name: QUERIES[name](spark, data_dir)


def test_cohorts_use_earliest_join_date_and_exclude_prior_months(report):
    january = date(2024, 1, 1)
    expected = [(january, 0, 2, 2, 1.0, 95.0), (january, 2, 2, 1, 0.5, 30.0)]
    assert_rows(report("cohort_retention"), expected)


def test_promo_codes_ignore_case_and_surrounding_whitespace(report):
    expected = [("SAVE", 3, 3, 102.0, 6.0, 51.0, 2), (None, 2, 2, 35.0, 0.0, 17.5, 1)]
    assert_rows(report("promo_performance"), expected)


def test_customer_history_versions_every_change_including_reverts(report):
    moved_at = at("2026-01-01")
    returned_at = at("2026-01-03")
    assert_rows(
        report("customer_history").drop("email", "device_type"),
        [
            (1, 1, None, None, None, True),
            (2, 1, "North", None, moved_at, False),
            (2, 2, "South", moved_at, returned_at, False),
            (2, 3, "North", returned_at, None, True),
        ],
    )


def test_abc_classes_change_exactly_at_80_and_95_percent(report):
    expected = [(1, 80.0, 1, 0.8, "A"), (2, 15.0, 2, 0.95, "B"), (3, 5.0, 3, 1.0, "C")]
    assert_rows(report("product_abc_classes"), expected)


def test_reconciliation_traces_orders_to_both_marts(report):
    assert_rows(
        report("mart_reconciliation"),
        [
            ("paid_orders", 5, 137.0),
            ("orders_with_lines", 4, 137.0),
            ("lines", 5, 232.0),
            ("customer_mart", 4, 225.0),
            ("known_product_lines", 3, 195.0),
            ("product_mart", 4, 290.0),
        ],
    )


def test_product_mart_is_sorted_by_quantity_descending(report):
    rows = collect_tuples(
        report("sales_by_quantity").select("product_id", "total_quantity_sold")
    )
    assert rows == [(2, 6), (1, 2), (3, 1)]
