"""Retention of superseded table versions and write markers in long-running jobs.

A run deletes only the files it wrote. Files from earlier runs must be expired by the operator.
"""

from collections import defaultdict, deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from posixpath import basename

from tillhouse.sources.filesystem import FileSystem

# Number of versions superseded by the current run to retain per table.
RETAINED_VERSIONS_KEY = "spark.tillhouse.keptVersions"
DEFAULT_RETAINED_VERSIONS = 2
# Number of write markers a run retains per table. A replay only repeats the most recent write.
MAX_TRACKED_WRITES = 16


@dataclass
class WriteHistory:
    """Tracks the current run's files, superseded versions and write markers for one table."""

    files: set[str] = field(default_factory=set)
    superseded: deque[str] = field(default_factory=deque)
    marks: deque[str] = field(default_factory=deque)

    def claim(self, files: Iterable[str]) -> None:
        """Record files written by this run by their base names, which Spark makes unique."""
        self.files.update(name for name in map(basename, files) if name != "_SUCCESS")

    def expire(self, fs: FileSystem, keep: int) -> None:
        """Delete old markers and this run's files in all but the last `keep` superseded versions."""
        while len(self.marks) > MAX_TRACKED_WRITES:
            fs.remove(self.marks.popleft())
        while len(self.superseded) > keep:
            version_dir = self.superseded.popleft()
            version_files = [
                file
                for file in fs.all_files(version_dir)
                if basename(file) != "_SUCCESS"
            ]
            owned_files = [
                file for file in version_files if basename(file) in self.files
            ]
            self.files.difference_update(map(basename, owned_files))
            if owned_files and owned_files == version_files:
                fs.remove(version_dir)
            else:
                for file in owned_files:
                    fs.remove(f"{version_dir}/{file}")


WRITE_HISTORY_BY_TABLE: defaultdict[str, WriteHistory] = defaultdict(WriteHistory)
