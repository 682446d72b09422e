"""Basic file operations on any Hadoop-compatible storage."""

import uuid
from collections.abc import Callable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self, directory: str) -> Iterator[str]:
        """Recursively yield the relative paths of the non-hidden files that Spark would read."""
        for entry in self._files.listStatus(self._path(directory)):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from (
                    f"{name}/{child}"
                    for child in self.data_files(f"{directory}/{name}")
                )
            else:
                yield name

    def all_files(self, directory: str) -> list[str]:
        """Recursively list the relative paths of all files, including hidden ones.

        Return an empty list if the directory does not exist.
        """
        paths = []
        for entry in (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        ):
            name = entry.getPath().getName()
            if entry.isDirectory():
                paths += [
                    f"{name}/{child}" for child in self.all_files(f"{directory}/{name}")
                ]
            else:
                paths.append(name)
        return paths

    def total_size(self, directory: str) -> int:
        """Return the size in bytes of all files under a directory, or 0 if it does not exist."""
        if not self.exists(directory):
            return 0
        return self._files.getContentSummary(self._path(directory)).getLength()

    def remove(self, path: str) -> None:
        """Recursively delete a path. Use only on paths created by the current run."""
        self._files.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target_path = self._path(target)
        if self._files.exists(target_path):
            raise FileExistsError(target)
        self._files.mkdirs(target_path.getParent())
        move_error = OSError(f"could not move {source} to {target}")
        try:
            moved = self._files.rename(self._path(source), target_path)
        except Py4JJavaError as error:
            raise move_error from error
        if not moved:
            raise move_error

    def make_temporary_folder(self, parent_dir: str) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named directory and return its path and a cleanup callback.

        The directory is deleted on application exit unless the callback is invoked first.
        """
        temp_dir = f"{parent_dir}/tillhouse-{uuid.uuid4().hex}"
        path = self._path(temp_dir)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)

        def cleanup() -> None:
            self.remove(temp_dir)
            self._files.cancelDeleteOnExit(path)

        return temp_dir, cleanup

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 text file."""
        stream = self._files.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
