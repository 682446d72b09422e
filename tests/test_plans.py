"""Test query plan properties that determine performance at scale."""

import re

import pytest

from tillhouse.incremental.bookings import recompute_affected_totals
from tillhouse.queries import QUERIES
from tillhouse.shop import Shop


@pytest.fixture
def plan(spark, awkward_exports, cluster_like, capsys):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, awkward_exports).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_salted_join_prunes_unused_columns(spark, data_root, cluster_like, capsys):
    QUERIES["shipping_distance_bands"](spark, str(data_root / "sf0.1")).explain(
        "formatted"
    )
    plan_text = capsys.readouterr().out
    assert "_salt" in plan_text and "EqualTo(payment_status,Success)" in plan_text
    assert "product_metadata" not in plan_text


def test_product_mart_prunes_columns_and_pushes_down_status_filter(plan):
    plan_text = plan("top_products")
    assert "EqualTo(payment_status,Success)" in plan_text
    assert (
        "struct<product_metadata:string,payment_status:string,total_amount:string>"
        in plan_text
    )
    assert "TakeOrderedAndProject" in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "top_customers",
        "negative_lines",
        "order_total_mismatches",
        "mart_reconciliation",
        "orphan_references",
        "product_sales_order_grain",
        "table_stats",
    ],
)
def test_parses_baskets_once_without_python_udfs_or_cartesian_joins(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json(ArrayType") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "name", ["monthly_revenue", "cohort_retention", "approx_active_customers"]
)
def test_order_time_filter_does_not_reparse_timestamp(plan, name):
    assert len(re.findall(r"try_cast\(created_at#\d+ as timestamp\)", plan(name))) == 1


@pytest.mark.parametrize(
    "name", ["top_products_per_category", "top_customers_per_region"]
)
def test_top_n_per_group_applies_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit\n.*\n.*, 10, Partial", plan(name))


def test_hot_key_sampling_precedes_basket_parsing(spark, awkward_exports, capsys):
    Shop(spark, awkward_exports).sampled_lines.select("product_id").explain()
    plan_text = capsys.readouterr().out
    assert plan_text.index("Generate") < plan_text.index("Sample")


def test_mart_update_filters_out_unaffected_products_first(spark, cluster_like, capsys):
    paid_line_exprs = (
        "string(id) AS booking_id",
        "id AS product_id",
        "'Success' AS payment_status",
    )
    stored_df = spark.range(9).selectExpr(
        *paid_line_exprs, "1 AS quantity", "2D AS total_amount"
    )
    corrected_df = stored_df.filter("id = 1")
    affected_df = spark.range(2).toDF("product_id")
    totals_df = recompute_affected_totals(
        stored_df, corrected_df.select("booking_id"), corrected_df, affected_df
    )
    totals_df.explain()
    plan_text = capsys.readouterr().out
    assert (
        plan_text.index("partial_sum")
        < plan_text.index("LeftAnti")
        < plan_text.index("LeftSemi")
    )
    assert sorted(row.product_id for row in totals_df.collect()) == [0, 1]
