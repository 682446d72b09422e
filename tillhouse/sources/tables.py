"""Tables stored as plain directories of columnar files, with crash-safe writes."""

from collections.abc import Callable, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.sql import named_exprs, quoted
from tillhouse.operators.joins import KeySet
from tillhouse.operators.rows import union_all
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.staging import StagingArea

# A partial rewrite compacts its files if they exceed this count and average below this size.
COMPACTION_FILE_THRESHOLD = 4
SMALL_FILE_BYTES = 2**20
# A rewrite touching this fraction of a table rewrites all of it and swaps the whole directory.
FULL_REWRITE_RATIO = 0.9
# Up to this many keys are pushed down as an IN list; larger sets use a range predicate.
MAX_IN_LIST_KEYS = 200
FORMATS = ("parquet", "orc")
# Used unless the session configures a codec. Snappy compresses the random IDs in orders poorly.
COMPRESSION = "zstd"


class SchemaConflictError(ValueError):
    """Raised when a DataFrame's schema is incompatible with the table's."""


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Align columns to `target_schema`, filling missing ones with nulls and appending new ones."""
    source_fields = {field.name.lower(): field for field in df.schema}
    select_exprs = []
    for field in target_schema:
        source_field = source_fields.pop(field.name.lower(), None)
        target_type = field.dataType.simpleString()
        if source_field and source_field.dataType.simpleString() not in (
            target_type,
            "void",
        ):
            raise SchemaConflictError(
                f"{field.name} is stored as {target_type}, not {source_field.dataType.simpleString()}"
            )
        source_expr = quoted(source_field.name) if source_field else "NULL"
        select_exprs.append(
            f"CAST({source_expr} AS {target_type}) AS {quoted(field.name)}"
        )
    return df.selectExpr(
        *select_exprs, *(quoted(field.name) for field in source_fields.values())
    )


def _prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter on the first key column so predicate pushdown can skip files and row groups."""
    key_col = F.col(quoted(keys_df.columns[0]))
    if keys_df.dtypes[0][1] not in ("int", "bigint", "string"):
        return df
    key_count, min_key, max_key = keys_df.select(
        F.count(key_col), F.min(key_col), F.max(key_col)
    ).first()
    if key_count > MAX_IN_LIST_KEYS:
        return df.filter(key_col.between(min_key, max_key))
    return df.filter(key_col.isin(keys_df.select(F.collect_set(key_col)).first()[0]))


class Table:
    """A single-writer table backed by a directory of Parquet or ORC files.

    An existing table keeps its format and partitioning; a new one defaults to Parquet. Pass
    `schema` for a partitioned table, since it has no files to infer it from while empty. Rows are
    sorted by `cluster_by` so that key lookups touch few files. Reads through `catalog_name` see a
    consistent snapshot during every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        file_format: str | None = None,
        cluster_by: Sequence[str] = (),
        catalog_name: str | None = None,
    ):
        if file_format not in (None, *FORMATS):
            raise ValueError(
                f"a table is stored as {' or '.join(FORMATS)}, not as {file_format}"
            )
        self.spark = spark
        self._wanted_format = file_format
        self._wanted_partitions = list(partition_by)
        self._schema = schema
        self._cluster_by = list(cluster_by)
        self._storage = FileSystem(spark, path)
        self.path = self._storage.qualified(path)
        self.staging = StagingArea(spark, self.path, catalog_name)

    @cached_property
    def _stored_file(self) -> str:
        return next(self._storage.data_files(self.path), "") if self.exists() else ""

    @property
    def file_format(self) -> str:
        """The format of the table's files."""
        stored_format = next(
            (fmt for fmt in FORMATS if self._stored_file.endswith(fmt)), None
        )
        if stored_format and self._wanted_format not in (None, stored_format):
            raise ValueError(
                f"{self.path} is stored as {stored_format}, not as {self._wanted_format}"
            )
        return stored_format or self._wanted_format or FORMATS[0]

    @property
    def _partition_by(self) -> list[str]:
        partition_dirs = self._stored_file.split("/")[:-1]
        return self._wanted_partitions or [
            directory.partition("=")[0] for directory in partition_dirs
        ]

    @property
    def schema(self) -> StructType:
        """The table's schema, inferred from its files at most once."""
        return self._schema or self.read().schema

    def exists(self) -> bool:
        """Return whether the table exists in storage."""
        self.staging.finish()
        return self._storage.exists(self.path)

    def read(self) -> DataFrame:
        """Read the table's current rows. Call again after every write."""
        self.staging.finish()
        df = self._load([self.path])
        self._schema = df.schema
        return df

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, skipping files that cannot contain those keys."""
        return KeySet(keys_df).matching(_prefilter_by_keys(self.read(), keys_df))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, adding new columns and filling missing ones with nulls."""
        if self.exists() and any(self._storage.data_files(self.path)):
            if not self._partition_by:
                # Infer the schema from the files again, since the cached one may be stale.
                self._schema = None
            df = align_to_schema(df, self.schema)
        self._write(df)

    def add_columns(self, **column_types: str) -> None:
        """Add any missing columns, filled with nulls, in a single full rewrite."""
        if missing_columns := [
            name for name in column_types if name not in self.schema.names
        ]:
            null_columns = named_exprs(
                **{
                    name: f"CAST(NULL AS {column_types[name]})"
                    for name in missing_columns
                }
            )
            self._write(self.read().select("*", *null_columns))

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self._write(df, replaces=[] if self.exists() else None)

    def upsert(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete the existing rows that match `keys_df` and insert `df`."""
        self.replace(keys_df, lambda matched_df: df)

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        once_as: str | None = None,
    ) -> None:
        """Union `df` with the existing rows for its keys, apply `merge_fn` and upsert the result.

        If a retry would double-count, pass an idempotency key as `once_as`. The merge is skipped
        if a write with that name has already been committed.
        """
        keys_df = df.select(*key_columns).distinct()
        self.replace(
            keys_df, lambda matched_df: merge_fn(union_all(df, matched_df)), once_as
        )

    def replace(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        once_as: str | None = None,
    ) -> None:
        """Rewrite the rows matching `keys_df` using `transform`. See `merge` for `once_as`."""
        if not self.exists():
            self._write(transform(keys_df.limit(0)), name=once_as)
        elif not (once_as and self.has_written(once_as)):
            self._rewrite(keys_df, transform, once_as)

    def has_written(self, name: str) -> bool:
        """Return whether a recent write was committed under this name."""
        return self.exists() and self.staging.has_written(name)

    def _load(self, paths: list[str]) -> DataFrame:
        options = {"basePath": self.path} if self._partition_by else {}
        return self.spark.read.load(paths, self.file_format, self._schema, **options)

    def _files_holding(self, key_set: KeySet) -> dict[str, int]:
        """Return the relative path and size of each file containing any of the keys.

        The collected result is no larger than the file listing of an ordinary scan.
        """
        keys_df = key_set.keys
        key_locations_df = self.read().select(
            *keys_df.columns, "_metadata.file_path", "_metadata.file_size"
        )
        files_df = key_set.matching(
            _prefilter_by_keys(key_locations_df, keys_df)
        ).select("file_path", "file_size")
        depth = len(self._partition_by) + 1
        return {
            "/".join(unquote(uri).split("/")[-depth:]): size
            for uri, size in files_df.distinct().collect()
        }

    def _rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        name: str | None = None,
    ) -> None:
        """Rewrite the files containing the keys, scanning at most the key columns of the rest."""
        key_set = KeySet(keys_df)
        file_sizes = self._files_holding(key_set)
        is_full_rewrite = sum(
            file_sizes.values()
        ) >= FULL_REWRITE_RATIO * self._storage.total_size(self.path)
        paths = (
            [self.path]
            if is_full_rewrite
            else [f"{self.path}/{file}" for file in file_sizes]
        )
        affected_df = self._load(paths) if paths else self.read().limit(0)
        matched_df, unmatched_df = key_set.split(affected_df)
        output_df = union_all(unmatched_df, transform(matched_df))
        if len(file_sizes) > COMPACTION_FILE_THRESHOLD and sum(
            file_sizes.values()
        ) < SMALL_FILE_BYTES * len(file_sizes):
            output_df = output_df.hint("rebalance")
        self._write(
            output_df, replaces=None if is_full_rewrite else list(file_sizes), name=name
        )

    def _write(
        self, df: DataFrame, replaces: list[str] | None = None, name: str | None = None
    ) -> None:
        """Write `df`, replacing the files in `replaces`, or the whole table if None."""
        if replaces is not None:
            df = align_to_schema(df, self.schema)
            if unknown_columns := df.columns[len(self.schema) :]:
                raise SchemaConflictError(
                    f"{self.path} has no column {', '.join(unknown_columns)}"
                )
        if self._cluster_by:
            df = df.orderBy(*self._cluster_by)
        writer = df.write.format(self.file_format).partitionBy(*self._partition_by)
        codec = self.spark.conf.get(
            f"spark.sql.{self.file_format}.compression.codec", COMPRESSION
        )
        self.staging.write(writer.option("compression", codec).save, replaces, name)
        self._schema = df.schema
