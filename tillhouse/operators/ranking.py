"""Global dense rank with one full shuffle and no single-partition window over the table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sql import quoted
from tillhouse.scratch import materialize

# Bounds only need to balance the partitions roughly; their accuracy never affects a rank.
SKETCH_ENTRIES_PER_RANGE = 20


def _count_bounds_above(bounds: list[float], value: Column, inclusive: bool) -> Column:
    """Count the bounds above the value by binary search. `bounds` must be sorted descending."""
    bounds_array = F.split(F.lit(",".join(map(repr, bounds))), ",").cast(
        "array<double>"
    )

    def advance(count: Column, step: Column) -> Column:
        bound = F.get(bounds_array, count + step - 1)
        return F.when(
            bound >= value if inclusive else bound > value, count + step
        ).otherwise(count)

    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def dense_rank(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Rank and sort rows by a numeric column, descending with nulls last; ties share a rank.

    The column's quantiles bucket its values into slots, each either between two bounds or equal to
    one. A row's rank is its rank within its slot plus the distinct count of all preceding slots.
    A skewed value spanning several quantiles is salted across as many tasks, ranking first in each.
    """
    materialized_df = materialize(df)
    value = F.col(quoted(column))
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2
    )
    probabilities = ",".join(
        str(i / num_partitions) for i in range(num_partitions - 1, 0, -1)
    )
    percentile_args = f"CAST(split('{probabilities}', ',') AS array<double>), {SKETCH_ENTRIES_PER_RANGE * num_partitions}"
    bounds_df = materialized_df.selectExpr(
        f"approx_percentile(double({quoted(column)}), {percentile_args})"
    )
    (bounds,) = bounds_df.first()

    num_above, num_at_or_above = (
        F.when(value.isNull(), num_partitions).otherwise(
            _count_bounds_above(bounds or [0], value, inclusive)
        )
        for inclusive in (False, True)
    )
    slotted_df = materialized_df.withColumns(
        {"_above": num_above, "_reached": num_at_or_above}
    ).selectExpr("*", "_above + _reached AS _slot")
    # There are at most two slots per partition, so the offsets are safe to window and broadcast.
    offsets = (
        slotted_df.groupBy("_slot")
        .agg(F.count_distinct(value).alias("size"))
        .selectExpr("_slot", "int(sum(size) OVER (ORDER BY _slot) - size) AS _offset")
    )
    partition_expr = (
        "_above + pmod(spark_partition_id(), _reached - _above + 1) AS _task"
    )
    local_rank = F.dense_rank().over(
        Window.partitionBy("_task", "_slot").orderBy(value.desc())
    )
    return (
        slotted_df.selectExpr("*", partition_expr)
        .repartitionById(num_partitions + 1, "_task")
        .join(F.broadcast(offsets), "_slot")
        .select(
            *map(quoted, df.columns), (local_rank + F.col("_offset")).alias(output_col)
        )
    )
