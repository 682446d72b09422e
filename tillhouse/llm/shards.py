"""Partition a corpus into bounded-size shards and join corpus-wide results back to them.

One row per shingle or substring is too expensive, so operators at that granularity shuffle arrays
from shards to hash buckets and back. Spark shuffles the texts once and reuses that shuffle for
every pass over the shards in the same plan.

There are as many buckets as shards, so in a very large corpus each array would hold a single key,
and the bucket of a hot key would receive a row from every shard. At that scale, counts go through
intermediate aggregators (*relays*), each of which sums one key range for a group of shards. This
limits the fan-in and fan-out of every shard, relay and bucket to the square root of the shard count.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import ROW_KEY, select_with_row_key
from tillhouse.llm.memory import release_memory
from tillhouse.llm.texts import ROW_BYTES

# A task needs about 40 times this in memory. Larger shards shuffle fewer, longer arrays, so
# increase it with corpus size as far as executor memory allows.
SHARD_BYTES = 4 * 2**20
# Shards map to tasks at random, so a small corpus needs several per core to keep all cores busy.
SHARDS_PER_CORE = 4
# Counts are returned as one-byte grades: a log scale with this many steps per doubling.
GRADES_PER_DOUBLING = 3
# Up to this many shards send counts directly to the buckets. Above that, relays pre-aggregate them.
DIRECT_SHARDS = 2**14

_GRADES_SCHEMA = "shard int, bucket int, grades array<tinyint>"
_KEY_TYPES = {"int": np.int32, "bigint": np.int64}
# Distinct keys in ascending order, and their counts.
_Counts = tuple[np.ndarray, np.ndarray]


def grade(count: np.ndarray | int) -> np.ndarray:
    """Quantise a document count to a log scale on which 0 means exactly one document."""
    return np.ceil(GRADES_PER_DOUBLING * np.log2(count)).astype(np.int8)


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each 64-bit hash to one of `num_buckets` equal-width ranges."""
    return ((keys >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)


def lookup_grades(keys: np.ndarray, grade_table: pa.Table) -> np.ndarray:
    """Return the `grade` of each key that a shard reported to `Shards.key_grades`."""
    grades, _ = arrays.flatten_lists(grade_table.sort_by("bucket")["grades"])
    return grades[np.unique(keys, return_inverse=True)[1]]


def _build_count_reports(
    grouped: GroupedData,
    group_col: str,
    count: Callable[[pa.Table], _Counts],
    num_buckets: int,
    key_type: str,
) -> DataFrame:
    """Return each group's key counts as one row per bucket, with the group id in `shard`."""

    def build_report(rows: pa.Table) -> pa.Table:
        keys, counts = count(rows)
        release_memory()
        bucket_ids = assign_buckets(keys, num_buckets)
        bounds = arrays.run_offsets(bucket_ids)
        return pa.table(
            {
                "shard": pa.repeat(rows[group_col][0], len(bounds) - 1),
                "bucket": bucket_ids[bounds[:-1]],
                "keys": arrays.to_list_array(keys.astype(_KEY_TYPES[key_type]), bounds),
                "counts": arrays.to_list_array(counts.astype(np.int32), bounds),
            }
        )

    schema = f"shard int, bucket int, keys array<{key_type}>, counts array<int>"
    return grouped.applyInArrow(build_report, schema)


def _replies(reports: pa.Table, grades: np.ndarray, bounds: np.ndarray) -> pa.Table:
    return reports.select(["shard", "bucket"]).append_column(
        "grades", arrays.to_list_array(grades, bounds)
    )


def _grade_bucket(reports: pa.Table) -> pa.Table:
    keys, bounds = arrays.flatten_lists(reports["keys"])
    counts, _ = arrays.flatten_lists(reports["counts"])
    key_indices = np.unique(keys, return_inverse=True)[1]
    return _replies(
        reports, grade(np.bincount(key_indices, counts))[key_indices], bounds
    )


def _grade_reports(reports_df: DataFrame) -> DataFrame:
    return reports_df.groupBy("bucket").applyInArrow(_grade_bucket, _GRADES_SCHEMA)


def _merge_group_counts(reports: pa.Table) -> _Counts:
    keys, _ = arrays.flatten_lists(reports["keys"])
    counts, _ = arrays.flatten_lists(reports["counts"])
    unique_keys, key_indices = np.unique(keys.view(np.uint64), return_inverse=True)
    return unique_keys, np.minimum(
        np.bincount(key_indices, counts), np.iinfo(np.int32).max
    )


def _propagate_grades(reports: pa.Table, grade_table: pa.Table) -> pa.Table:
    keys, bounds = arrays.flatten_lists(reports["keys"])
    return _replies(reports, lookup_grades(keys.view(np.uint64), grade_table), bounds)


class Shards:
    """The `doc_id`, `text` and row key of all documents, hash-partitioned by id and text.

    This spreads duplicate texts, and any dominant source or language, across all shards.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        keyed_df = select_with_row_key(docs, F.col("doc_id").cast("bigint"), "text")
        (total_bytes,) = keyed_df.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {ROW_BYTES}L)"
        ).first()
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            math.ceil((total_bytes or 0) / shard_bytes), SHARDS_PER_CORE * num_cores
        )
        shard_id = F.pmod(ROW_KEY[0], F.lit(self.count)).cast("int")
        self._shards = keyed_df.withColumn("shard", shard_id).groupBy("shard")

    def visit(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `other_df` on `shard` and apply `func` to each cogroup."""

        def process_shard(rows: pa.Table, other_rows: pa.Table) -> pa.Table:
            result = func(rows, other_rows)
            release_memory()
            return result

        return self._shards.cogroup(other_df.groupBy("shard")).applyInArrow(
            process_shard, schema
        )

    def key_grades(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Compute document frequency grades for each shard's keys, to be read with `lookup_grades`.

        `extract_keys` returns the distinct 64-bit keys of each document in a shard. Counts are
        pre-aggregated, so even a key found in every document costs only one entry per shard. Keys
        within a bucket are compared on 32 bits, so collisions can inflate a count (equally for
        all shards) but never reduce it.
        """

        def count_keys(shard: pa.Table) -> _Counts:
            return np.unique(extract_keys(shard), return_counts=True)

        if self.count <= DIRECT_SHARDS:
            return _grade_reports(
                _build_count_reports(
                    self._shards, "shard", count_keys, self.count, "int"
                )
            )
        group_size = math.isqrt(self.count - 1) + 1
        relays = (
            _build_count_reports(
                self._shards, "shard", count_keys, group_size, "bigint"
            )
            .selectExpr("*", f"shard - shard % {group_size} + bucket AS relay")
            .groupBy("relay")
        )
        grades_df = _grade_reports(
            _build_count_reports(
                relays, "relay", _merge_group_counts, group_size**2, "int"
            )
        )
        return relays.cogroup(grades_df.groupBy("shard")).applyInArrow(
            _propagate_grades, _GRADES_SCHEMA
        )
