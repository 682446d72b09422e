"""Test range-partitioned ordering against window functions, with ties and groups spanning partitions."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, collect_tuples
from tillhouse.operators.ordering import OrderedRows
from tillhouse.operators.quantiles import compute_exact_medians, with_quantile_scores
from tillhouse.operators.ranking import dense_rank

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def rows(spark):
    choice = random.Random(0).choice
    records = [
        (
            n,
            choice([None, "hot", "hot", "hot", f"g{n % 9}"]),
            choice([None, 0, 0, 0, n % 40]),
        )
        for n in range(500)
    ]
    return make_df(spark, "id int, team string, value int", records).repartition(
        7, "id"
    )


def test_dense_rank_handles_ties_across_partitions(rows):
    ranked_df = dense_rank(rows, "value", "rank")
    assert_rows(
        ranked_df, rows.selectExpr("*", "dense_rank() OVER (ORDER BY value DESC)")
    )
    ranks = [row[-1] for row in collect_tuples(ranked_df)]
    assert ranks == sorted(ranks)
    partitioned_rows = collect_tuples(
        ranked_df.select("value", "rank", F.spark_partition_id())
    )
    assert (
        len({partition for value, _, partition in partitioned_rows if value == 0}) > 2
    )


def test_chained_row_number_running_total_lag_and_lead_match_window_functions(rows):
    actual_df = (
        OrderedRows(rows, "team", "id")
        .row_number("number")
        .running_total("so_far", "id", total="overall")
        .running_total("in_team", "id", within=["team"], total="of_team")
        .previous("before", "if(id % 170 = 0, id, NULL)")
        .following("after", "value")
        .rows()
    )
    order_by = "ORDER BY team, id"
    expected_df = rows.selectExpr(
        "*",
        f"row_number() OVER ({order_by})",
        "sum(id) OVER ()",
        f"sum(id) OVER ({order_by})",
        "sum(id) OVER (PARTITION BY team)",
        "sum(id) OVER (PARTITION BY team ORDER BY id)",
        f"lag(if(id % 170 = 0, id, NULL)) IGNORE NULLS OVER ({order_by})",
        f"lead(value) IGNORE NULLS OVER ({order_by})",
    )
    assert_rows(actual_df, expected_df)


def test_row_numbers_for_ties_are_stable_after_shuffle_file_loss(spark, rows):
    numbered_df = (
        OrderedRows(rows, "team").row_number("number").previous("before", "id").rows()
    )
    rows_before = collect_tuples(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(numbered_df, rows_before)


def test_empty_input_returns_no_rows(rows):
    empty_ordering = OrderedRows(rows.filter("id < 0"), "value")
    assert (
        collect_tuples(
            dense_rank(empty_ordering.row_number("n").rows(), "value", "rank")
        )
        == []
    )


def test_exact_medians_for_odd_and_even_group_sizes(rows):
    groups = {}
    for row_id, team, value in collect_tuples(rows):
        if value is not None:
            groups.setdefault(team, []).append(value + row_id % 5)
    expected = [
        (team, len(values), statistics.median(values))
        for team, values in groups.items()
    ]
    jittered_df = rows.withColumn("value", F.expr("value + id % 5"))
    assert_rows(compute_exact_medians(jittered_df, ["team"], "value"), expected)


def test_tied_values_get_same_quantile_score(rows):
    non_null_df = rows.filter("value IS NOT NULL")
    score_template = "1 + 5 * (rank() OVER (ORDER BY {}) - 1) DIV count(*) OVER ()"
    assert_rows(
        with_quantile_scores(
            non_null_df, {"high": "value / 3", "low": "-id"}, levels=5
        ),
        non_null_df.selectExpr(
            "*", score_template.format("value"), score_template.format("-id")
        ),
    )
