"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_temp_dir(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    parent_dir = get_checkpoint_dir(spark)
    return FileSystem(spark, parent_dir).make_temporary_folder(parent_dir)


def _write_and_reload(df: DataFrame, directory: str) -> DataFrame:
    df.write.parquet(f"{directory}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{directory}/rows")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted on application exit."""
    scratch_dir, _ = _create_temp_dir(spark)
    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    Use this instead of `checkpoint` for join inputs. Spark knows the actual size of files,
    whereas a checkpoint inherits its plan's size estimate, which every join inflates.
    """
    return _write_and_reload(df, create_scratch_dir(df.sparkSession))


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action run within the context.

    Otherwise shuffle files accumulate on executor disks until the JVM garbage-collects their plan.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def brief_folder(spark: SparkSession) -> Iterator[str]:
    """Like `create_scratch_dir`, but delete the directory on context exit."""
    temp_dir, cleanup = _create_temp_dir(spark)
    try:
        yield temp_dir
    finally:
        cleanup()


@contextmanager
def brief_stash(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on context exit, as streaming jobs may run indefinitely."""
    with brief_folder(df.sparkSession) as temp_dir:
        yield _write_and_reload(df, temp_dir)
