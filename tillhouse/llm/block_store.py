"""A temporary table of intermediate results per document block, appended to at each step.

The table is bucketed by block, so a block's chunks can be grouped without another shuffle.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.memory import release_memory
from tillhouse.scratch import brief_folder
from tillhouse.sources.filesystem import FileSystem

CHUNK_SCHEMA = "block bigint, part bigint, data binary, step string"
_CHUNK_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "part": pa.int64(), "data": pa.binary(), "step": pa.string()}
)


def to_chunk_table(rows: Iterable[tuple[int, int, bytes, str]]) -> pa.Table:
    """Build an Arrow table from tuples matching `CHUNK_SCHEMA`."""
    return pa.Table.from_pylist(
        [dict(zip(_CHUNK_ARROW_SCHEMA.names, row)) for row in rows], _CHUNK_ARROW_SCHEMA
    )


class BlockStore:
    """A table of `CHUNK_SCHEMA` rows, partitioned by step. Create one with `block_store`."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self._spark = spark
        self._name = name
        self._folder = folder

    def read(self, *steps: str) -> DataFrame:
        """Read the chunks for the given steps."""
        return self._spark.table(self._name).filter(F.col("step").isin(*steps))

    def visit(
        self,
        steps: Sequence[str],
        func: Callable[[pa.Table], pa.Table],
        schema=CHUNK_SCHEMA,
    ) -> DataFrame:
        """Group the chunks for the given steps by block and apply `func` to each group."""

        def process_block(chunks: pa.Table) -> pa.Table:
            result = func(chunks)
            release_memory()
            return result

        return self.read(*steps).groupBy("block").applyInArrow(process_block, schema)

    def add(self, chunks_df: DataFrame) -> None:
        """Append chunks to the table, co-located by block."""
        chunks_df.repartition("block").write.insertInto(self._name)

    def forget(self, step: str) -> None:
        """Drop a step's partition and delete its files to free space."""
        self._spark.sql(
            f"ALTER TABLE {self._name} DROP IF EXISTS PARTITION (step = '{step}')"
        )
        FileSystem(self._spark, self._folder).remove(f"{self._folder}/step={step}")


@contextmanager
def block_store(chunks_df: DataFrame, num_blocks: int) -> Iterator[BlockStore]:
    """Yield a temporary store initialised with `chunks_df`, sized for about `num_blocks` blocks."""
    spark = chunks_df.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    num_buckets = min(
        num_blocks, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with brief_folder(spark) as folder:
        try:
            writer = chunks_df.write.partitionBy("step").bucketBy(num_buckets, "block")
            writer.saveAsTable(name, "parquet", path=f"{folder}/pieces")
            yield BlockStore(spark, name, f"{folder}/pieces")
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
