"""Test salted and as-of joins against plain reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, settings, collect_tuples
from tillhouse.operators import joins
from tillhouse.operators.joins import (
    FactTable,
    KeySet,
    earliest_after,
    latest_at_or_before,
    join_dimension,
)

pytestmark = pytest.mark.usefixtures("cluster_like")


def make_skewed_df(spark, reading_tasks: int):
    """Build a skewed DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return spark.range(0, 24_000, numPartitions=reading_tasks).selectExpr(key_expr)


def max_rows_per_task(joined_df) -> int:
    task_df = joined_df.select("label", F.spark_partition_id().alias("task"))
    return max(Counter(task for _, task in collect_tuples(task_df)).values())


@pytest.fixture
def facts(spark):
    return make_skewed_df(spark, reading_tasks=8)


@pytest.fixture
def dimension(spark):
    return (
        spark.range(4000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max("id").alias("label"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, how):
    assert_rows(
        join_dimension(facts, dimension, "key", how), facts.join(dimension, "key", how)
    )


def test_hot_key_is_evenly_distributed_with_many_input_partitions(spark, dimension):
    facts = make_skewed_df(spark, reading_tasks=256)
    assert max_rows_per_task(join_dimension(facts, dimension, "key")) < 1.2 * 24_000 / 8


def test_salts_all_hot_keys_regardless_of_count(spark, dimension):
    facts = spark.range(0, 750_000, numPartitions=8).selectExpr("id % 150 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "150"}):
        fact_table = FactTable(facts, "key")
        assert len(fact_table.hot_keys) == 150
        task_df = fact_table.join(dimension).select(
            "label", F.spark_partition_id().alias("task")
        )
        distribution = collect_tuples(
            task_df.groupBy("label").agg(F.count("*"), F.count_distinct("task") > 1)
        )
    assert_rows(distribution, [(key, 5000, True) for key in range(150)])


def test_hot_key_is_split_with_few_input_partitions(facts, dimension):
    plain_df = facts.join(dimension, "key", "left")
    salted_df = join_dimension(facts, dimension, "key")
    assert max_rows_per_task(salted_df) < 24_000 / 3 <= max_rows_per_task(plain_df)


def test_small_tables_are_not_sampled_or_salted(spark, facts, dimension):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert FactTable(facts, "key").hot_keys == {}


def test_salted_join_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="cannot be salted"):
        join_dimension(facts, dimension, "key", "full")


@pytest.mark.parametrize("later", [False, True])
def test_as_of_joins_match_brute_force(spark, later):
    choice = random.Random(1).choice
    keys = [None, 1, 1, 1, 1, 2, 3, 4]
    times = [None, *range(25)]
    probes = [(choice([*keys, 5]), choice(times)) for _ in range(300)]
    events = [(choice(keys), choice(times), choice(range(9))) for _ in range(40)]

    def find_match(key, time):
        candidates = [
            (t, note) for k, t, note in events if k == key and None not in (k, t, time)
        ]
        if later:
            return min(
                (event for event in candidates if event[0] > time), default=(None, None)
            )
        return max(
            (event for event in candidates if event[0] <= time), default=(None, None)
        )

    joined_df = (earliest_after if later else latest_at_or_before)(
        make_df(spark, "key int, asked int", probes),
        make_df(spark, "key int, happened int, note int", events),
        "key",
        "asked",
        "happened",
    )
    assert_rows(joined_df, [(*probe, *find_match(*probe)) for probe in probes])


@pytest.mark.parametrize(
    "words, kind", [(2**20, "bigint"), (3, "bigint"), (2**20, "int")]
)
def test_key_set_splits_rows_exactly_regardless_of_filter_saturation(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    rows = [(n % 700 or None, "ab"[n % 2], n) for n in range(2100)] + [(7, "b", 7)] * 50
    keys = [(n, "b") for n in range(0, 900, 7)] * 2 + [(None, "a"), (8, None)]
    df = make_df(spark, "id bigint, shop string, amount int", rows)
    key_set = KeySet(make_df(spark, f"id {kind}, shop string", keys))
    matching_rows = [row for row in rows if row[0] and row[:2] in keys]
    assert_rows(key_set.matching(df), matching_rows)
    assert_rows(key_set.others(df), [row for row in rows if row not in matching_rows])
    assert set(matching_rows) <= set(collect_tuples(key_set.candidates(df)))
