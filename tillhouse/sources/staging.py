"""Stage new files next to a table and commit them by rename once they are fully written.

Spark's built-in overwrite clears the directory before computing the new rows, so a failed job loses
the table. This commit protocol tolerates a failure between any two renames:

- Reads through the catalog see either all old rows or all new rows. While files move, the table
  location is a glob that matches them in either place, and one step switches it from old to new.
- Reading the directory directly returns a complete table or fails; it never returns partial data.
- The next job that opens the table completes the interrupted commit.

Replaced files are archived in `_replaced`, so a bad load can be rolled back.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillhouse.parallel import run_in_parallel
from tillhouse.sources import names
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.retention import (
    DEFAULT_RETAINED_VERSIONS,
    RETAINED_VERSIONS_KEY,
    WRITE_HISTORY_BY_TABLE,
)

# Deliberately unparseable, so direct reads of a partially updated directory fail.
WRITE_IN_PROGRESS_MARKER = "~write-in-progress"
RENAMES_PER_THREAD = 64
MAX_THREADS = 32


class _CommitStep(NamedTuple):
    """Set the catalog table's location to `shown`, if given, then apply `renames` in any order."""

    shown: str | None
    renames: Sequence[Sequence[str]]


class StagingArea:
    """Manages a table's staging (`_writes/<table>`) and archive (`_replaced/<table>`) paths."""

    def __init__(
        self, spark: SparkSession, table_path: str, catalog_name: str | None = None
    ):
        self._spark = spark
        self._path = table_path
        self._catalog_name = catalog_name
        self._storage = FileSystem(spark, table_path)
        self._own = WRITE_HISTORY_BY_TABLE[table_path]
        self._parent, self._table = table_path.rsplit("/", 1)
        self._writes, self._replaced = (
            f"_writes/{self._table}",
            f"_replaced/{self._table}",
        )
        self._pending = f"{self._writes}/pending"

    def has_written(self, name: str) -> bool:
        """Return whether a write with this name has been committed."""
        return self._exists(f"{self._writes}/{name}")

    def write(
        self,
        write_fn: Callable[[str], None],
        replaces: Sequence[str] | None,
        name: str | None = None,
    ) -> None:
        """Stage files with `write_fn` and swap them in for `replaces`, or for all files if None."""
        attempt_id, added_files = self._stage(write_fn)
        attempt_dir = self._full(f"{self._writes}/{attempt_id}")
        archive_dir = f"{self._replaced}/{attempt_id}"
        is_registered = names.is_registered_at(
            self._spark, self._catalog_name, self._path
        )
        if replaces is None:
            steps = self._folder_swap(archive_dir)
        else:
            steps = self._file_swap(archive_dir, replaces, added_files, is_registered)
        commit_marker = f"{self._writes}/{name or attempt_id}"
        steps.append(_CommitStep(self._table, [(self._pending, commit_marker)]))
        catalog_name = self._catalog_name if is_registered else None
        self._storage.write_text(
            f"{attempt_dir}/steps.json", json.dumps([catalog_name, steps])
        )
        for index in range(
            len(_get_parent_dirs([*replaces, *added_files]))
            if replaces is not None
            else 0
        ):
            self._storage.write_text(
                f"{attempt_dir}/barrier{index}", "A write is under way.\n"
            )
        # This rename is the commit point. Before it the table is unchanged; after it, the write is
        # completed either here or by the next job that opens the table.
        self._storage.move(attempt_dir, self._full(self._pending))
        self._own.superseded.pop()
        if replaces is None or replaces:
            self._own.superseded.append(self._full(archive_dir))
        self._take(steps, catalog_name)
        if name:
            self._own.marks.append(self._full(commit_marker))
        else:
            self._storage.remove(self._full(commit_marker))
        self.expire()

    def finish(self) -> None:
        """Recover an interrupted commit, if any, by running its remaining steps."""
        if not self._exists(self._pending):
            return
        plan_json = self._storage.read_text(self._full(f"{self._pending}/steps.json"))
        catalog_name, raw_steps = json.loads(plan_json)
        steps = [_CommitStep(*step) for step in raw_steps]
        started_indices = (
            index
            for index, step in enumerate(steps)
            if any(
                self._exists(target) and not self._exists(source)
                for source, target in step.renames
            )
        )
        is_registered = names.is_registered_at(self._spark, catalog_name, self._path)
        self._take(
            steps[max(started_indices, default=0) :],
            catalog_name if is_registered else None,
        )

    def put(self, write_fn: Callable[[str], None], target: str) -> None:
        """Stage files with `write_fn` and move them to the unused path `target` in one rename."""
        attempt_id, _ = self._stage(write_fn)
        self._storage.move(self._full(f"{self._writes}/{attempt_id}/new"), target)
        self._own.superseded.pop()
        self._storage.remove(self._full(f"{self._writes}/{attempt_id}"))

    def retire(self, directory: str) -> None:
        """Archive a directory whose subdirectories were written by `put`."""
        archive_dir = self._full(f"{self._replaced}/{_generate_attempt_id()}")
        self._storage.move(directory, archive_dir)
        self._own.superseded.append(archive_dir)
        self.expire()

    def expire(self, keep: int | None = None) -> None:
        """Delete superseded files written by this run, retaining the last `keep` versions."""
        if keep is None:
            keep = int(
                self._spark.conf.get(
                    RETAINED_VERSIONS_KEY, str(DEFAULT_RETAINED_VERSIONS)
                )
            )
        self._own.expire(self._storage, keep)

    def _stage(self, write_fn: Callable[[str], None]) -> tuple[str, list[str]]:
        """Write to `<attempt_id>/new`, which is tracked as superseded until it is committed."""
        attempt_id = _generate_attempt_id()
        staged_dir = self._full(f"{self._writes}/{attempt_id}/new")
        self._own.superseded.append(staged_dir)
        try:
            write_fn(staged_dir)
        finally:
            written_files = self._storage.all_files(staged_dir)
            self._own.claim(written_files)
        return attempt_id, [file for file in written_files if not file.startswith("_")]

    def _folder_swap(self, archive_dir: str) -> list[_CommitStep]:
        table_dir = self._table
        staged_dir = f"{self._pending}/new"
        archive_steps = (
            [_CommitStep(f"{{{table_dir},{archive_dir}}}", [(table_dir, archive_dir)])]
            if self._exists(table_dir)
            else []
        )
        return [
            *archive_steps,
            _CommitStep(f"{{{table_dir},{staged_dir}}}", [(staged_dir, table_dir)]),
        ]

    def _file_swap(
        self,
        archive_dir: str,
        replaces: Sequence[str],
        added_files: Sequence[str],
        is_registered: bool,
    ) -> list[_CommitStep]:
        table_dir = self._table
        staged_dir = f"{self._pending}/new"
        # A tilde prefix does not affect direct reads, but lets a glob exclude the file.
        prefix = "~" if is_registered else ""
        barriers = [
            (
                f"{self._pending}/barrier{index}",
                posixpath.join(table_dir, directory, WRITE_IN_PROGRESS_MARKER),
            )
            for index, directory in enumerate(
                _get_parent_dirs([*replaces, *added_files])
            )
        ]
        swaps = [
            (f"{table_dir}/{prefix}{file}", f"{archive_dir}/{file}")
            for file in replaces
        ]
        swaps += [
            (f"{staged_dir}/{file}", f"{table_dir}/{file}") for file in added_files
        ]
        return [
            _CommitStep(
                table_dir,
                [
                    (f"{table_dir}/{file}", f"{table_dir}/~{file}")
                    for file in replaces
                    if is_registered
                ],
            ),
            _CommitStep(f"{{{table_dir},{staged_dir}}}/[^~]*", barriers),
            _CommitStep(None, swaps),
            _CommitStep(
                None,
                [
                    (live_path, f"{staged_path}-lifted")
                    for staged_path, live_path in barriers
                ],
            ),
        ]

    def _take(self, steps: Sequence[_CommitStep], catalog_name: str | None) -> None:
        for location, renames in steps:
            if location and catalog_name:
                names.set_table_location(
                    self._spark, catalog_name, self._full(location)
                )
            num_threads = min(len(renames) // RENAMES_PER_THREAD, MAX_THREADS)
            if num_threads > 1:
                chunks = (renames[start::num_threads] for start in range(num_threads))
                run_in_parallel(
                    self._spark, *(partial(self._rename, chunk) for chunk in chunks)
                )
            else:
                self._rename(renames)

    def _rename(self, renames: Sequence[Sequence[str]]) -> None:
        for source, target in renames:
            try:
                self._storage.move(self._full(source), self._full(target))
            except OSError:
                # An interrupted job, or a concurrent reader running recovery, may have moved it.
                if self._exists(source) and not self._exists(target):
                    raise

    def _full(self, path: str) -> str:
        return f"{self._parent}/{path}"

    def _exists(self, path: str) -> bool:
        return self._storage.exists(self._full(path))


def _generate_attempt_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _get_parent_dirs(files: Sequence[str]) -> list[str]:
    return sorted(set(map(posixpath.dirname, files)))
