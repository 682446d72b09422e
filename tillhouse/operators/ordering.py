"""Row numbers, running totals and lag/lead over a global order, without a single-partition window.

An unpartitioned window moves a whole table into one task, and a window partitioned by key does the
same for a skewed key. Here rows are split into range partitions of about equal size, which may
split a key or a run of ties. Each range is windowed independently and then adjusted by a carry: the
contribution of the other ranges. A carry has at most two rows per shuffle partition, regardless of
table size, so it is safe to window in one task and to broadcast.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import named_exprs, quoted
from tillhouse.scratch import checkpoint

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


class OrderedRows:
    """Builder that adds window columns to a globally sorted DataFrame.

        ordered = OrderedRows(sales, F.desc("revenue"))
        ordered.row_number("position").running_total("cumulative_revenue", "revenue").rows()

    Range boundaries come from a random sample, so the partitions are checkpointed immediately: the
    carries and the rows must see the same partitioning, even after an executor is lost.
    """

    def __init__(self, rows: DataFrame, *order: Column | str):
        self._columns = [quoted(name) for name in rows.columns]
        # The source partition id lets rows that tie on every sort key be split across ranges.
        self._ranges = checkpoint(
            rows.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(*order, "_origin")
            .sortWithinPartitions(*order)
            .selectExpr(
                *self._columns,
                "spark_partition_id() AS _range",
                "monotonically_increasing_id() AS _place",
            )
        )
        self._added: dict[str, Column] = {}
        self._carries: list[tuple[DataFrame, str]] = []
        self._needs_window = False

    def row_number(self, output_col: str) -> Self:
        """Add consecutive row numbers starting at 1."""
        offset = self._carry(
            self._per_range(size="count(*)", start="min(_place)"),
            f"sum(size) OVER (ORDER BY _range {_CUMULATIVE_FRAME}) - size - start + 1",
        )
        self._added[output_col] = F.expr(f"_place + {offset}")
        return self

    def running_total(
        self,
        output_col: str,
        value_expr: str,
        within: Sequence[str] = (),
        total: str | None = None,
    ) -> Self:
        """Add the cumulative sum of a non-null expression, including the current row.

        The sum resets for each group of the `within` columns, which must be a prefix of the sort
        order. `total` names an optional extra column for the group's total.
        """
        keys = [quoted(column) for column in within]
        if keys:
            # Only the first and last group of a range can span other ranges.
            group_key = f"struct({', '.join(keys)})"
            partial_sums = (
                self._ranges.groupBy("_range", *keys)
                .agg(*named_exprs(part=f"sum({value_expr})", start="min(_place)"))
                .selectExpr(
                    "_range", "start", f"struct({group_key} AS _group, part) AS edge"
                )
                .groupBy("_range")
                .agg(
                    *named_exprs(
                        edges="array(min_by(edge, start), max_by(edge, start))"
                    )
                )
                .selectExpr("_range", "inline(array_distinct(edges))")
            )
        else:
            group_key = None
            partial_sums = self._per_range(part=f"sum({value_expr})")
        group_window = "PARTITION BY _group" if group_key else ""
        carry = self._carry(
            partial_sums,
            f"""struct(
                sum(part) OVER ({group_window} ORDER BY _range {_PRECEDING_FRAME}) AS earlier,
                sum(part) OVER ({group_window}) AS total
            )""",
            group_key,
        )
        local_window = f"PARTITION BY {', '.join(['_range', *keys])}"
        if total:
            group_total = (
                f"coalesce({carry}.total, sum({value_expr}) OVER ({local_window}))"
            )
            self._add_window(
                total, F.expr(group_total if group_key else f"{carry}.total")
            )
        local_sum = f"sum({value_expr}) OVER ({local_window} ORDER BY _place {_CUMULATIVE_FRAME})"
        return self._add_window(
            output_col, F.expr(f"coalesce({carry}.earlier, 0) + {local_sum}")
        )

    def previous(self, output_col: str, value_expr: str) -> Self:
        """Add the last non-null value of an expression before each row (lag, ignoring nulls)."""
        return self._nearest(output_col, value_expr, "ASC")

    def following(self, output_col: str, value_expr: str) -> Self:
        """Add the first non-null value of an expression after each row (lead, ignoring nulls)."""
        return self._nearest(output_col, value_expr, "DESC")

    def rows(self) -> DataFrame:
        """Return the DataFrame with the added columns. Its partitions follow the sort order."""
        rows = self._ranges
        if self._needs_window:
            rows = rows.repartitionById(max(rows.rdd.getNumPartitions(), 1), "_range")
        for carry_df, join_condition in self._carries:
            rows = rows.join(F.broadcast(carry_df), F.expr(join_condition), "left")
        return rows.withColumns(self._added).selectExpr(
            *self._columns, *map(quoted, self._added)
        )

    def _nearest(self, output_col: str, value_expr: str, direction: str) -> Self:
        agg_func = "max_by" if direction == "ASC" else "min_by"
        carry = self._carry(
            self._per_range(
                edge=f"{agg_func}({value_expr}, _place) FILTER (WHERE {value_expr} IS NOT NULL)"
            ),
            f"last(edge, true) OVER (ORDER BY _range {direction} {_PRECEDING_FRAME})",
        )
        local_window = (
            f"PARTITION BY _range ORDER BY _place {direction} {_PRECEDING_FRAME}"
        )
        nearest_expr = (
            f"coalesce(last({value_expr}, true) OVER ({local_window}), {carry})"
        )
        return self._add_window(output_col, F.expr(nearest_expr))

    def _per_range(self, **agg_exprs: str) -> DataFrame:
        return self._ranges.groupBy("_range").agg(*named_exprs(**agg_exprs))

    def _carry(
        self, summary_df: DataFrame, value_expr: str, group_key: str | None = None
    ) -> str:
        """Register a carry to join by range, or by range and group, and return its column name."""
        carry_col = f"_carry{len(self._carries)}"
        select_exprs = [f"{value_expr} AS {carry_col}", f"_range AS {carry_col}_range"]
        join_condition = f"_range = {carry_col}_range"
        if group_key:
            select_exprs.append(f"_group AS {carry_col}_group")
            join_condition += f" AND {group_key} = {carry_col}_group"
        self._carries.append((summary_df.selectExpr(*select_exprs), join_condition))
        return carry_col

    def _add_window(self, output_col: str, window_expr: Column) -> Self:
        self._needs_window = True
        self._added[output_col] = window_expr
        return self
