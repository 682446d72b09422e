"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb_query, collect_tuples
from tillhouse.crosscheck import with_cleaned_table_ctes
from tillhouse.queries import QUERIES

NOT_NULL_FILTER = "customer_id IS NOT NULL AND created_at IS NOT NULL"
# Maps each query to (number of leading key columns, SQL for the exact result). The key columns are
# followed by one column that must match exactly, then by the estimates.
DISTINCT_COUNTS = {
    "approx_category_buyers": (
        2,
        f"""SELECT category, date_trunc('month', created_at)::DATE AS order_month,
            count(*), count(DISTINCT customer_id)
        FROM paid_lines JOIN catalogue USING (product_id) WHERE {NOT_NULL_FILTER} AND category IS NOT NULL
        GROUP BY CUBE (category, order_month)""",
    ),
    "approx_active_customers": (
        1,
        f"""SELECT DISTINCT day, count(*) OVER (PARTITION BY day),
            count(DISTINCT customer_id) OVER (PARTITION BY day),
            count(DISTINCT customer_id) OVER (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
            count(DISTINCT customer_id) OVER (ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)
        FROM (SELECT created_at::DATE AS day, customer_id FROM paid_orders WHERE {NOT_NULL_FILTER})""",
    ),
    "approx_column_cardinality": (
        2,
        " UNION ALL ".join(
            f"""SELECT '{table}', name, count(value), count(DISTINCT value)
            FROM {table} UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*))) GROUP BY name"""
            for table in ("raw_customer", "raw_product", "raw_transactions")
        ),
    ),
}


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_exports, data_root) -> str:
    return (
        awkward_exports
        if request.param == "awkward"
        else str(data_root / request.param)
    )


def index_by_key(rows: list[tuple], num_key_columns: int) -> dict:
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_exact_rows(sql: str, folder: str) -> list[tuple]:
    return collect_tuples(run_duckdb_query(with_cleaned_table_ctes(sql), folder))


@pytest.mark.parametrize("name", DISTINCT_COUNTS)
def test_distinct_counts_are_within_five_percent(spark, folder, name):
    num_key_columns, sql = DISTINCT_COUNTS[name]
    estimates = index_by_key(
        collect_tuples(QUERIES[name](spark, folder)), num_key_columns
    )
    expected = index_by_key(query_exact_rows(sql, folder), num_key_columns)
    assert estimates.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert estimates[key][0] == row_count
        assert list(estimates[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = """SELECT year(created_at), payment_method, list(total_amount ORDER BY total_amount)
        FROM paid_orders WHERE total_amount IS NOT NULL GROUP BY ALL"""
    expected = index_by_key(query_exact_rows(sql, folder), 2)
    estimates = index_by_key(
        collect_tuples(QUERIES["approx_ticket_percentiles"](spark, folder)), 2
    )
    assert estimates.keys() == expected.keys()
    for key, (count, *percentiles) in estimates.items():
        (amounts,) = expected[key]
        assert count == len(amounts)
        for quantile, amount in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_finds_all_heavy_hitters_within_error_bounds(spark, folder):
    sql = """SELECT entity, id, count(*), (SELECT count(*) FROM lines)
        FROM lines UNPIVOT (id FOR entity IN (customer_id AS customer, product_id AS product))
        GROUP BY entity, id"""
    expected = index_by_key(query_exact_rows(sql, folder), 2)
    estimates = index_by_key(
        collect_tuples(QUERIES["approx_dominant_ids"](spark, folder)), 2
    )
    assert {
        key
        for key, (line_count, total) in expected.items()
        if line_count >= 0.01 * total
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        line_count, expected_total = expected[key]
        assert total == expected_total
        assert line_count >= 0.005 * total >= abs(estimate - line_count)
