"""Small-file I/O, listing and renaming on any file system the Spark session can access."""

from __future__ import annotations

import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Suffix of the temporary file used during an atomic create.
TEMP_SUFFIX = ".draft"
_SCHEME_AND_HOST = re.compile(r"([^:/]+:)?(//[^/]*)?")


class Files:
    """Wrapper for the Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._conf = spark._jsc.hadoopConfiguration()
        self._systems = {}

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        fs_uri = _SCHEME_AND_HOST.match(path).group()
        if fs_uri not in self._systems:
            self._systems[fs_uri] = hadoop_path.getFileSystem(self._conf)
        return self._systems[fs_uri], hadoop_path

    def _mounted(self, path: str) -> Path | None:
        """Return the local ``Path``, or ``None`` if the path is not on a locally mounted file system."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it is independent of the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size of a file in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self.paths(pattern))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob. They are fetched as one string to avoid a Py4J call per path."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path)
        return (
            sorted(
                self._as_sequence(self._paths_of(statuses)).mkString("\n").split("\n")
            )
            if statuses
            else []
        )

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file. See :meth:`create`."""
        self.create(path, text.encode())

    def first_text(self, path: str, text: str) -> str:
        """Create the file with ``text`` if it does not exist, and return the file's contents."""
        try:
            self.create_text(path, text)
        except FileExistsError:
            return self.read_text(path)
        return text

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a new file. If several processes race to create it, all but one get an error."""
        temp_name = f".{uuid.uuid4().hex}{TEMP_SUFFIX}"
        if local_path := self._mounted(path):
            _create_via_hard_link(local_path, temp_name, content)
            return
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(hadoop_path.getParent(), temp_name)
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was written by another process")

    def make_folders(self, base_dir: str, subdirs: Iterable[str]) -> None:
        """Create any missing subdirectories of ``base_dir``.

        Local mounts bypass Hadoop, which would spawn a process for each directory.
        """
        local_path = self._mounted(base_dir)
        for subdir in subdirs:
            if local_path:
                (local_path / subdir).mkdir(parents=True, exist_ok=True)
            else:
                fs, hadoop_path = self._locate(f"{base_dir}/{subdir}")
                fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Idempotent: succeeds if any process has already completed the move."""
        fs, hadoop_path = self._locate(source)
        cause = None
        try:
            if fs.rename(hadoop_path, self._path_class(target)):
                return
        except Py4JJavaError as error:
            cause = error
        if fs.exists(hadoop_path) or not self.exists(target):
            raise OSError(f"{source} could not be moved to {target}") from cause


class SequentialFileLog:
    """A log stored as small files in one directory, numbered consecutively from 1."""

    def __init__(self, files: Files, folder: str) -> None:
        self._files = files
        self._folder = folder
        self._seen = 0

    def newest(self) -> int:
        """Return the latest sequence number, or 0 if the log is empty.

        The sequence has no gaps, so an exponential search finds it without listing years of files.
        """
        last_seen, stride = self._seen, 1
        while self._files.exists(self.path(last_seen + stride)):
            last_seen, stride = last_seen + stride, 2 * stride
        candidates = range(last_seen + 1, last_seen + stride)
        latest = last_seen + bisect_left(
            candidates, True, key=lambda seq: not self._files.exists(self.path(seq))
        )
        self._seen = latest
        return latest

    def path(self, sequence_number: int) -> str:
        """Return the file path for a sequence number, whether or not the file exists yet."""
        return f"{self._folder}/{sequence_number:012d}.json"

    def read(self, sequence_number: int) -> str:
        """Read the log entry with the given sequence number."""
        return self._files.read_text(self.path(sequence_number))


def _create_via_hard_link(target: Path, temp_name: str, content: bytes) -> None:
    """Atomically create a local file. A hard link fails if the target exists, whereas a rename would overwrite it."""
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target.with_name(temp_name)
    temp_path.write_bytes(content)
    try:
        os.link(temp_path, target)
    finally:
        temp_path.unlink()
