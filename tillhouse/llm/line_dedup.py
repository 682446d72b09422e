"""Drop boilerplate lines, tracking previously seen lines in LSM-style sorted runs of hashes.

A *run* is an immutable table of line hashes and their document counts, bucketed and sorted by hash.
Each batch of documents adds a run at level 0. Once a level has enough runs, they are compacted into
one run at the next level. As a result, each batch reads only a few runs, a hash is rewritten only
once per level, and earlier texts are never reread.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import literal, named_exprs
from tillhouse.llm.documents import ROW_KEY, select_with_row_key, join_results
from tillhouse.operators.joins import FactTable
from tillhouse.operators.rows import union_all
from tillhouse.scratch import create_scratch_dir, materialize
from tillhouse.sources.filesystem import FileSystem

_HASH_COLUMNS = ["line_a", "line_b"]
_RUN_SCHEMA = "line_a bigint, line_b bigint, documents bigint"
_LINES_SQL = r"split(coalesce({}, ''), '\n')"
# Lowercase only A-Z. For all-ASCII lines, `lower` is equivalent and much faster.
_LINE_KEY_SQL = """if(
    length(bare) = octet_length(bare),
    lower(bare),
    translate(bare, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)"""


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's row key and the 128-bit hashes of its normalized lines, in order."""
    trimmed_sql = rf"transform({_LINES_SQL.format('text')}, line -> btrim(line, ' \t\n\u000B\u000C\r'))"
    hashes_sql = f"""transform(
        transform({trimmed_sql}, bare -> {_LINE_KEY_SQL}),
        key -> if(key = '', NULL, struct(xxhash64(0, key) AS line_a, xxhash64(1, key) AS line_b))
    )"""
    return select_with_row_key(docs, *named_exprs(hashes=hashes_sql))


class Run(NamedTuple):
    """A sorted run covering batches `first` through `last`, inclusive."""

    level: int
    first: int
    last: int


class LineRunStore:
    """A directory of sorted runs that supports one writer at a time.

    Each completed run is committed with a single rename, so a job can be restarted at any point.
    Runs superseded by a higher-level run are ignored and may be deleted.
    """

    def __init__(self, spark: SparkSession, directory: str, fan_in: int = 4):
        if fan_in < 2:
            raise ValueError("a compaction merges two runs at least")
        self._spark, self._fan_in = spark, fan_in
        self._storage = FileSystem(spark, directory)
        self._folder = self._storage.qualified(directory)
        bucket_count_path = f"{self._folder}/buckets"
        if not self._storage.exists(bucket_count_path):
            staging_path = f"{self._folder}/_drafts/{uuid.uuid4().hex}"
            self._storage.write_text(
                staging_path, spark.conf.get("spark.sql.shuffle.partitions")
            )
            self._storage.move(staging_path, bucket_count_path)
        self._buckets = int(self._storage.read_text(bucket_count_path))

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first. Together they cover each batch exactly once."""
        names = self._storage.names(self._folder)
        matches = (re.fullmatch(r"level(\d+)-(\d+)-(\d+)", name) for name in names)
        stored_runs = [Run(*map(int, match.groups())) for match in matches if match]
        active_runs = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, line_hashes: DataFrame, batch_id: int) -> None:
        """Write `hash_lines` output as a run unless the batch is already stored, then compact.

        Batch IDs must be consecutive, starting at 0.
        """
        next_batch_id = max((run.last + 1 for run in self.runs()), default=0)
        if batch_id > next_batch_id:
            raise ValueError(f"batch {next_batch_id} must come before batch {batch_id}")
        if batch_id == next_batch_id:
            # Deduplicate by sorting: on structs, `array_distinct` compares every pair of lines.
            distinct_hashes = line_hashes.selectExpr(
                "sort_array(hashes) AS sorted"
            ).selectExpr(
                "inline(filter(sorted, (hash, place) -> NOT hash <=> get(sorted, place - 1)))"
            )
            self._write(
                distinct_hashes.selectExpr("*", "1L AS documents"),
                Run(0, batch_id, batch_id),
            )
        self.compact()

    def compact(self) -> None:
        """Merge the runs of each full level into one run at the next level."""
        level = 0
        while level <= max((run.level for run in self.runs()), default=-1):
            level_runs = [run for run in self.runs() if run.level == level]
            level += 1
            if len(level_runs) >= self._fan_in:
                merged_run = Run(level, level_runs[0].first, level_runs[-1].last)
                self._write(union_all(*map(self._read, level_runs)), merged_run)

    def deduplicate(
        self, docs: DataFrame, batch_id: int, min_documents: int = 10
    ) -> DataFrame:
        """Add a batch and drop any of its lines that are frequent across all batches so far.

        The output matches `drop_frequent_lines`, except that earlier batches are not reprocessed.
        """
        line_hashes = materialize(hash_lines(docs))
        self.add(line_hashes, batch_id)
        return self.strip(docs, line_hashes, min_documents)

    def strip(
        self, docs: DataFrame, line_hashes: DataFrame, min_documents: int
    ) -> DataFrame:
        """Remove frequent lines from documents via a sort-merge anti-join on `hash_lines` output."""
        frequent_hashes = (
            union_all(*map(self._read, self.runs()))
            .groupBy(*_HASH_COLUMNS)
            .agg(*named_exprs(documents="sum(documents)"))
            .filter(f"documents >= {min_documents}")
        )
        exploded_lines = line_hashes.selectExpr(
            *ROW_KEY, "posexplode(hashes) AS (line_no, hash)"
        )
        # Blank lines have a null hash and are always kept. `FactTable` spreads them like any hot key.
        retained_lines = (
            FactTable(
                exploded_lines.select(*ROW_KEY, "line_no", "hash.*"), _HASH_COLUMNS
            )
            .join(frequent_hashes, "left_anti", strategy="merge")
            .groupBy(*ROW_KEY)
            .agg(*named_exprs(kept="sort_array(collect_set(line_no))"))
        )
        lines_sql = _LINES_SQL.format("doc.text")
        return join_results(
            docs,
            retained_lines,
            text=f"""if(doc.text IS NULL, NULL, transform(
                array({lines_sql}), lines -> concat_ws('\\n', transform(kept, no -> lines[no]))
            )[0])""",
            n_lines=f"bigint(size({lines_sql}))",
            n_dropped=f"bigint(size({lines_sql}) - coalesce(array_size(kept), 0))",
        )

    def _path(self, run: Run) -> str:
        return f"{self._folder}/level{run.level}-{run.first}-{run.last}"

    def _write(self, counts: DataFrame, run: Run) -> None:
        table_name = f"line_run_{uuid.uuid4().hex}"
        staging_path = f"{self._folder}/_drafts/{table_name}"
        totals = counts.groupBy(*_HASH_COLUMNS).agg(
            *named_exprs(documents="sum(documents)")
        )
        writer = totals.repartition(self._buckets, *_HASH_COLUMNS).write.format(
            "parquet"
        )
        writer.bucketBy(self._buckets, *_HASH_COLUMNS).sortBy(
            *_HASH_COLUMNS
        ).saveAsTable(table_name, path=staging_path)
        self._spark.sql(f"DROP TABLE {table_name}")
        self._storage.move(staging_path, self._path(run))

    def _read(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table so that runs can be merged without a shuffle.

        Spark reads bucketing metadata only from the catalog, so the run is briefly registered there.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        columns = ", ".join(_HASH_COLUMNS)
        self._spark.sql(f"""CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet
            CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self._buckets} BUCKETS
            LOCATION {literal(self._path(run))}""")
        try:
            # In Spark 4.1, a union of unfiltered columnar scans reports bucketing without aligning the
            # buckets, so counts would not be summed across runs. Any filter forces a row-based union.
            return self._spark.table(table_name).filter("documents > 0")
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Drop every line whose key occurs in at least `min_documents` documents.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; lines with an empty key are always kept. The corpus is loaded into a new
    `LineRunStore` in `batches` batches, then filtered as a whole against the final runs.

    Returns the input columns with `text` rebuilt from the remaining lines, plus `n_lines` and
    `n_dropped`, which overwrite any columns with those names. Null or empty text counts as one empty
    line and is left unchanged. Every row counts as a document, including duplicates and rows without
    an ID. Each key counts once per document. Empty input produces empty output.
    """
    store = LineRunStore(docs.sparkSession, create_scratch_dir(docs.sparkSession))
    line_hashes = materialize(hash_lines(docs))
    for batch_id in range(batches):
        store.add(
            line_hashes.filter(f"pmod({ROW_KEY[0]}, {batches}) = {batch_id}"), batch_id
        )
    return store.strip(docs, line_hashes, min_documents)
