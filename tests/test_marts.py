"""Test cleaning and the customer and product marts on small, hand-verifiable datasets."""

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_basket,
    run_duckdb_query,
    make_export_df,
    collect_tuples,
)
from tillhouse import cleaning, marts
from tillhouse.crosscheck import with_cleaned_table_ctes
from tillhouse.queries import QUERIES


def order(
    customer_id: str, total: str | None, *product_ids: int, status: str = "Success"
) -> dict:
    return {
        "customer_id": customer_id,
        "total_amount": total,
        "payment_status": status,
        "product_metadata": make_basket(
            *((product_id, 1, 50) for product_id in product_ids)
        ),
    }


@pytest.fixture
def lines(spark):
    orders = [
        order("1", "100", 10, 11),
        order("02", "200", 10),
        order("3", "50", 99),
        order("4", "70", 12, status="Failed"),
        order("6", None, 10),
        order("7", "-5", 99),
    ]
    return cleaning.order_lines(make_export_df(spark, "raw_transactions", orders))


def test_customer_mart_counts_lines_and_retains_all_customers(spark, lines):
    raw_df = make_export_df(
        spark, "raw_customer", [(str(n),) for n in (1, "01", 2, 3, 4, 5, 6, 7, "x")]
    )
    mart_df = marts.customer_rank(
        cleaning.clean_customers(raw_df), lines, date(2026, 2, 26)
    )
    assert_rows(
        mart_df.select(
            "customer_id",
            "total_orders",
            "total_spent",
            "avg_ticket",
            marts.RANK_COLUMN,
        ),
        [
            (1, 2, 200.0, 100.0, 1),
            (2, 1, 200.0, 200.0, 1),
            (3, 1, 50.0, 50.0, 2),
            (4, 0, 0.0, None, 3),
            (5, 0, 0.0, None, 3),
            (None, 0, 0.0, None, 3),
            (7, 1, -5.0, -5.0, 4),
            (6, 1, None, None, 5),
        ],
    )


def test_product_mart_sums_order_totals_and_counts_duplicate_listings(spark, lines):
    listings = [("10",), ("11",), ("11",), ("11", "Men"), ("12",)]
    products_df = cleaning.clean_products(
        make_export_df(spark, "raw_product", listings)
    )
    mart_df = marts.product_sales(products_df, lines)
    assert_rows(
        mart_df.select("product_id", "gender", *marts.PRODUCT_MEASURES),
        [
            (10, "Undefined", 3, 300.0, 3),
            (11, "Undefined", 2, 200.0, 2),
            (11, "M", 1, 100.0, 1),
        ],
    )


def test_extra_export_columns_propagate_to_silver(spark):
    for entity, clean in cleaning.CLEANERS.items():
        raw_df = make_export_df(
            spark, f"raw_{entity}", [order("1", "1", 1)]
        ).selectExpr("*", "'x' AS `a b`")
        assert_rows(clean(raw_df).select("a b"), [("x",)])


def test_transaction_ids_map_one_to_one_to_source_rows(spark, awkward_exports):
    silver_df = QUERIES["silver_transactions"](spark, awkward_exports)
    assert silver_df.dtypes[0] == ("transaction_id", "bigint")
    assert silver_df.filter("(transaction_id > 0) IS NOT TRUE").isEmpty()
    line_counts_df = silver_df.selectExpr(
        "* EXCEPT (transaction_id)",
        "count(*) OVER (PARTITION BY transaction_id) AS size",
    )
    expected_sql = """SELECT * EXCLUDE (order_no), count(*) OVER (PARTITION BY order_no) AS size
        FROM lines"""
    assert_matches_sql(
        line_counts_df, with_cleaned_table_ctes(expected_sql), awkward_exports
    )


def test_order_ids_are_unique_and_positive(spark, awkward_exports):
    ids = [
        row[-1]
        for row in collect_tuples(QUERIES["numbered_orders"](spark, awkward_exports))
    ]
    assert len(set(ids)) == QUERIES["stored_orders"](spark, awkward_exports).count()
    assert min(ids) > 0


@pytest.mark.parametrize(
    "name, whole",
    [
        ("silver_preview", "SELECT * EXCLUDE (order_no) FROM lines"),
        ("customer_preview", "SELECT * FROM accounts"),
    ],
)
def test_previews_return_fifty_rows_from_source_table(
    spark, awkward_exports, name, whole
):
    preview_counts = Counter(collect_tuples(QUERIES[name](spark, awkward_exports)))
    assert preview_counts.total() == 50
    assert preview_counts <= Counter(
        collect_tuples(
            run_duckdb_query(with_cleaned_table_ctes(whole), awkward_exports)
        )
    )
