"""Buffer micro-batches next to a large table and merge them in bulk.

A batch with scattered keys touches nearly every file, so merging it alone would cost about as much
as a full table rewrite. Buffering it costs only a write of the batch and one rename.
"""

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import Table

# Holds the sequence number of each pending batch, oldest first.
BATCH_ID_COLUMN = "_batch"
# Merge once pending changes reach this fraction of the table size, to bound write amplification.
MERGE_THRESHOLD_RATIO = 0.5


class PendingChanges:
    """Micro-batches buffered in `_changes/<table>` that have not yet been merged into the table.

    `merge_fn` receives the pending rows, including `BATCH_ID_COLUMN`, and the existing rows for the
    same keys. It returns the new rows for those keys. `merged` is called after each table update.
    """

    def __init__(
        self,
        table: Table,
        key: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        max_delay: float,
        merged: Callable[[], object] = lambda: None,
    ):
        self._table = table
        self._key = key
        self._combine = merge_fn
        self._max_delay, self._merged = max_delay, merged
        layer_dir, table_name = table.path.rsplit("/", 1)
        self._folder = f"{layer_dir}/_changes/{table_name}"
        self._storage = FileSystem(table.spark, table.path)
        self._lock = threading.RLock()
        self._last_merge = time.monotonic()

    def add(self, batch_df: DataFrame, batch_name: str) -> None:
        """Buffer a batch unless `batch_name` was already written, then merge if one is due."""
        with self._lock:
            pending_batches = self._waiting()
            if (
                batch_name not in pending_batches.values()
                and not self._table.has_written(batch_name)
            ):
                numbered_df = batch_df.selectExpr(
                    "*", f"{len(pending_batches)} AS {BATCH_ID_COLUMN}"
                ).hint("rebalance")
                batch_dir = f"{self._folder}/{len(pending_batches):09}-{batch_name}"
                self._table.staging.put(numbered_df.write.parquet, batch_dir)
            else:
                # Force evaluation: Spark only commits streaming state for a computed batch.
                batch_df.write.format("noop").mode("overwrite").save()
            pending_bytes, table_bytes = map(
                self._storage.total_size, (self._folder, self._table.path)
            )
            if pending_bytes >= MERGE_THRESHOLD_RATIO * table_bytes:
                self.merge()
            self.merge_if_overdue()

    def merge_if_overdue(self) -> None:
        """Merge if at least `max_delay` seconds have passed since the last merge."""
        if time.monotonic() - self._last_merge >= self._max_delay:
            self.merge()

    def merge(self) -> None:
        """Merge all pending batches, using the last batch's name as the idempotency key."""
        with self._lock:
            if pending_batches := self._waiting():
                changes_df = self._table.spark.read.parquet(*pending_batches)
                *_, last_batch_name = pending_batches.values()
                self._table.replace(
                    changes_df.select(self._key).distinct(),
                    lambda existing_df: self._combine(changes_df, existing_df),
                    once_as=last_batch_name,
                )
                self._table.staging.retire(self._folder)
                self._merged()
            self._last_merge = time.monotonic()

    def _waiting(self) -> dict[str, str]:
        """Map each pending batch's directory to its batch name, oldest first."""
        dir_names = self._storage.names(self._folder)
        if dir_names and self._table.has_written(dir_names[-1].split("-", 1)[1]):
            self._table.staging.retire(self._folder)
            return {}
        return {
            f"{self._folder}/{dir_name}": dir_name.split("-", 1)[1]
            for dir_name in dir_names
        }
