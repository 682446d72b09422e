"""Skew-resistant joins: salted joins, Bloom-filtered semi and anti joins, and as-of joins."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import named_exprs, quoted
from tillhouse.operators.ordering import OrderedRows
from tillhouse.operators.rows import union_all

# Hot keys are detected from a sample. This affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# Maximum number of hot keys to inline in the query plan. Above this, a broadcast lookup is used.
INLINE_HOT_KEYS = 32
# Salted splits hash to arbitrary partitions, so many small splits are needed for an even load.
SPLITS_PER_PARTITION = 64
# Bloom filter sizing: keys per 64-bit word, and bits that each key sets within a single word.
KEYS_PER_WORD = 3
BITS_PER_KEY = 5
# Caps the filter's broadcast size. Beyond this, more false positives reach the exact join.
MAX_FILTER_WORDS = 2**20
# Types for which equal values always have equal hashes.
_HASHED_TYPES = ("tinyint", "smallint", "int", "bigint", "string", "date", "timestamp")


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return float(str(estimated_bytes)) <= threshold


def sample_keys(rows: DataFrame) -> DataFrame:
    """Sample the rows for hot key detection."""
    return rows.sample(fraction=SAMPLE_FRACTION, seed=0)


class FactTable:
    """A fact table with skew-aware joins to dimensions that have one or a few rows per key.

    Neither side is ever forced to broadcast. If either is within the broadcast threshold, a plain
    Spark join is used. Otherwise hot keys are salted across all partitions and the matching
    dimension rows are replicated. Adaptive query execution alone would not split skewed partitions
    when the dimension is an aggregate on the join key, as most are.

    Hot keys are detected lazily and cached. If the facts are expensive to compute, pass a `sample`
    taken with `sample_keys` before the expensive step. Filter the facts beforehand, since Catalyst
    cannot push predicates down past the salt.
    """

    def __init__(
        self, rows: DataFrame, on: str | Sequence[str], sample: DataFrame | None = None
    ):
        self._rows = rows
        self._keys = [on] if isinstance(on, str) else list(on)
        self._key_hash = f"xxhash64({', '.join(map(quoted, self._keys))})"
        self._sample = sample
        self._are_few = _is_broadcastable(rows)

    @cached_property
    def hot_keys(self) -> dict[int, int]:
        """Salt counts by key hash, for keys that would fill over half an average partition.

        The number of hot keys is always less than twice the number of partitions.
        """
        if self._are_few:
            return {}
        sample = sample_keys(self._rows) if self._sample is None else self._sample
        counts = (
            sample.selectExpr(f"{self._key_hash} AS key_hash")
            .rollup("key_hash")
            .count()
            .filter(f"count >= {MIN_SAMPLED_ROWS}")
            .orderBy(F.desc("count"))
        )
        num_partitions = int(
            sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        top_counts = dict(counts.take(2 * num_partitions + 1))
        rows_per_partition = top_counts.pop(None, 0) / num_partitions
        return {
            key: math.ceil(SPLITS_PER_PARTITION * count / rows_per_partition)
            for key, count in top_counts.items()
            if count > rows_per_partition / 2
        }

    def join(
        self, dimension: DataFrame, how: str = "inner", strategy: str | None = None
    ) -> DataFrame:
        """Join the facts to a dimension with an inner, left, semi or anti join.

        `strategy` is a join hint that rules out a broadcast, such as `merge`.

        The salt is derived from the input partition id. Unlike a row hash it spreads duplicate
        rows, and unlike a random number it is stable across task retries. As a result, a key's rows
        within one input partition cannot be split further.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join cannot be salted")
        facts, keys = self._rows, self._keys
        if (
            not (self._are_few or (strategy is None and _is_broadcastable(dimension)))
            and self.hot_keys
        ):
            facts = self._salted(facts, "pmod(spark_partition_id(), _salts)")
            dimension = self._salted(dimension, "explode(sequence(0, _salts - 1))")
            keys = [*keys, "_salt"]
        joined = facts.join(
            dimension.hint(strategy) if strategy else dimension, keys, how
        )
        return joined.drop(*keys[len(self._keys) :])

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        """Add `_salt` from `salt_expr`, which can reference the key's salt count as `_salts`."""
        if len(self.hot_keys) <= INLINE_HOT_KEYS:
            cases = " ".join(
                f"WHEN {key}L THEN {count}" for key, count in self.hot_keys.items()
            )
            rows = rows.selectExpr(
                "*", f"CASE {self._key_hash} {cases} ELSE 1 END AS _salts"
            )
        else:
            values = ", ".join(
                f"({key}L, {count})" for key, count in self.hot_keys.items()
            )
            salt_counts = rows.sparkSession.sql(
                f"SELECT * FROM VALUES {values} AS hot(_hot_key, _salts)"
            )
            rows = rows.join(
                F.broadcast(salt_counts), F.expr(f"{self._key_hash} = _hot_key"), "left"
            )
            rows = rows.drop("_hot_key").fillna({"_salts": 1})
        return rows.selectExpr("* EXCEPT (_salts)", f"{salt_expr} AS _salt")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a single dimension, using `FactTable` to handle skew."""
    return FactTable(facts, on, sample).join(dimension, how)


class KeySet:
    """A set of keys, possibly too large to broadcast, used to filter a much larger table.

    A plain semi or anti join would shuffle and sort the whole table. Instead, a Bloom filter
    identifies most non-matching rows map-side, and only the rest go through the exact join. The
    keys are read more than once, so they must be deterministic.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self._key_hash = f"xxhash64({', '.join(map(quoted, keys.columns))})"
        bits = (
            f"shiftright({self._key_hash}, {58 - 6 * n}) & 63"
            for n in range(BITS_PER_KEY)
        )
        self._mask = " | ".join(f"shiftleft(1L, int({bit}))" for bit in bits)

    @cached_property
    def _word(self) -> str:
        num_words = min(self.keys.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        return f"pmod({self._key_hash}, {num_words})"

    def _needs_filter(self, rows: DataFrame) -> bool:
        dtypes = dict(rows.dtypes)
        hash_compatible = (
            dtype in _HASHED_TYPES and dtypes.get(key) == dtype
            for key, dtype in self.keys.dtypes
        )
        return all(hash_compatible) and not (
            _is_broadcastable(self.keys) or _is_broadcastable(rows)
        )

    def _filtered(self, rows: DataFrame, how: str) -> DataFrame:
        keys_by_word = self.keys.groupBy(*named_exprs(_word=self._word))
        bloom_filter = F.broadcast(
            keys_by_word.agg(*named_exprs(_bits=f"bit_or({self._mask})"))
        )
        might_contain = f"{self._word} = _word AND (({self._mask}) & ~_bits) = 0"
        return rows.join(bloom_filter, F.expr(might_contain), how)

    def _doubtful(self, rows: DataFrame, sample: DataFrame | None = None) -> FactTable:
        sample = sample_keys(rows) if sample is None else sample
        if self._needs_filter(rows):
            rows = self._filtered(rows, "left_semi")
            sample = self._filtered(sample, "left_semi")
        return FactTable(rows, self.keys.columns, sample)

    def _without(self, rows: DataFrame, candidates: FactTable) -> DataFrame:
        definite_misses = (
            [self._filtered(rows, "left_anti")] if self._needs_filter(rows) else []
        )
        return union_all(candidates.join(self.keys, "left_anti"), *definite_misses)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows as cheaply as possible, allowing false positives."""
        if self._needs_filter(rows):
            return self._filtered(rows, "left_semi")
        return self.matching(rows)

    def matching(self, rows: DataFrame, sample: DataFrame | None = None) -> DataFrame:
        """Return rows whose key is in the set. See `FactTable` for `sample`."""
        return self._doubtful(rows, sample).join(self.keys, "left_semi")

    def others(self, rows: DataFrame, sample: DataFrame | None = None) -> DataFrame:
        """Return rows whose key is null or not in the set. See `FactTable` for `sample`."""
        return self._without(rows, self._doubtful(rows, sample))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the results of `matching` and `others`, detecting hot keys only once."""
        candidates = self._doubtful(rows)
        return candidates.join(self.keys, "left_semi"), self._without(rows, candidates)


def _asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    later: bool,
) -> DataFrame:
    """Union both sides in time order and match each probe to the previous event (next if `later`).

    Each probe matches at most one event, and `OrderedRows` splits hot keys across partitions.
    """
    key, probe_time, event_time = quoted(key), quoted(probe_time), quoted(event_time)
    value_columns = [name for name in map(quoted, events.columns) if name != key]
    timeline = union_all(
        probes.selectExpr(
            f"{key} AS _key", f"{probe_time} AS _time", "struct(*) AS _probe"
        ),
        events.filter(f"{key} IS NOT NULL AND {event_time} IS NOT NULL").selectExpr(
            f"{key} AS _key",
            f"{event_time} AS _time",
            f"struct({', '.join(value_columns)}) AS _event",
        ),
    )
    tie_breakers = [
        F.expr("_event IS NULL"),
        *(F.asc_nulls_last(f"_event.{name}") for name in value_columns),
    ]
    ordered = OrderedRows(timeline, "_key", "_time", *tie_breakers)
    add_nearest = ordered.following if later else ordered.previous
    is_match = "_nearest._key = _key AND _time IS NOT NULL"
    return (
        add_nearest("_nearest", "if(_event IS NULL, NULL, struct(_key, _event))")
        .rows()
        .filter("_event IS NULL")
        .selectExpr("_probe", f"if({is_match}, _nearest._event, NULL) AS _match")
        .select("_probe.*", "_match.*")
    )


def latest_at_or_before(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str
) -> DataFrame:
    """Left as-of join each probe to its key's latest event at or before the probe time.

    Ties go to the event with the greatest column values, compared left to right.
    """
    return _asof_join(probes, events, key, probe_time, event_time, later=False)


def earliest_after(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str
) -> DataFrame:
    """Left as-of join each probe to its key's earliest event strictly after the probe time.

    Ties go to the event with the smallest column values, nulls last.
    """
    return _asof_join(probes, events, key, probe_time, event_time, later=True)
