"""A streaming file source with its trigger and rate limit settings."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse import schemas
from tillhouse.scratch import create_scratch_dir
from tillhouse.sources.filesystem import FileSystem

# Target number of files per replayed batch, so several tasks can process it in parallel.
REPLAY_FILES_PER_BATCH = 4
REPLAY_ROWS_PER_PARTITION = 25_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Inbox:
    """A streaming source over a directory of incoming Parquet files.

    Without a trigger `interval` such as "1 minute", the query processes the available files and
    stops. Every micro-batch writes to every state store partition, and the partition count is fixed
    on the first run. Set `partitions` if the session's shuffle partition count suits its batch jobs
    but not the stream.

    Batches that are small relative to the target table are buffered, then merged within
    `max_delay` seconds or when the stream ends.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    partitions: int | None = None
    max_delay: float = 300

    @classmethod
    def replaying(cls, df: DataFrame, num_batches: int) -> Self:
        """Create a temporary source that replays `df` unchanged in `num_batches` micro-batches."""
        spark, row_count = df.sparkSession, df.count()
        source_dir = f"{create_scratch_dir(spark)}/inbox"
        rows_per_file = math.ceil(row_count / (REPLAY_FILES_PER_BATCH * num_batches))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
        num_files = len(list(FileSystem(spark, source_dir).data_files(source_dir)))
        target_partitions = 1 + row_count // REPLAY_ROWS_PER_PARTITION
        num_partitions = min(
            target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        )
        return cls(
            source_dir,
            math.ceil(num_files / num_batches),
            partitions=max(num_partitions, 2),
        )

    def read(self, spark: SparkSession, export_name: str) -> DataFrame:
        """Return a streaming DataFrame with the export's schema from `schemas.EXPORT_SCHEMAS`."""
        reader = spark.readStream.schema(schemas.EXPORT_SCHEMAS[export_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def run(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint_dir: str,
        on_poll: Callable[[], None] = lambda: None,
    ) -> None:
        """Run a query from `checkpoint_dir` until it terminates, calling `on_poll` every second."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
        query = self._start(spark, writer)
        try:
            while not query.awaitTermination(1):
                on_poll()
        finally:
            query.stop()

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config on start, so the override can be reverted right away.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, self.partitions or original_partitions)
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
