"""Helpers for file metadata and small JSON files on any file system Spark is configured to access."""

import json
import re
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SCHEME_SLASHES_PATTERN = r":/+"


class FileInfo(NamedTuple):
    """A file's normalized URI (see ``scanned_uri``), full ``address``, size and a ``version`` for change detection."""

    uri: str
    address: str
    size: int
    version: str


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for an absolute URI. Unlike Hadoop's, these can be used on executors."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def file_info(spark: SparkSession, path: str) -> FileInfo | None:
    """Return a file's metadata, or None if there is no file at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    full_uri = status.getPath().toUri().toString()
    size = status.getLen()
    return FileInfo(
        re.sub(SCHEME_SLASHES_PATTERN, ":/", full_uri),
        full_uri,
        size,
        f"{size}@{status.getModificationTime()}",
    )


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return a file's size in bytes, or None if there is no file at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def scanned_uri(path_column: str) -> Column:
    """Normalize a scan's ``_metadata.file_path`` to match ``FileInfo.uri``."""
    return F.regexp_replace(path_column, SCHEME_SLASHES_PATTERN, ":/")


def escape_glob_path(path: str) -> str:
    """Escape glob characters in a path so that Spark reads exactly that file."""
    if path.rsplit("/", 1)[-1].startswith(("_", ".")):
        raise ValueError(f"Spark skips files whose names start with '_' or '.': {path}")
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._files, self._location = _resolve_hadoop_path(spark, self.path)

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._location).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry name matches a glob pattern."""
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self._files.listStatus(self._location, glob_filter)) > 0

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another directory on the same file system, failing if it already exists there."""
        rename_paths = self._location.suffix(f"/{name}"), target._location.suffix(
            f"/{name}"
        )
        if target.has(name) or not self._files.rename(*rename_paths):
            raise OSError(f"{self.path}/{name} could not be moved to {target.path}")

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file in the directory."""
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._location.suffix(f"/_draft-{uuid.uuid4().hex}")
        target_path = self._location.suffix(f"/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} exists already")

    def create(self) -> None:
        """Create the directory, failing if it already exists."""
        if self._files.exists(self._location):
            raise FileExistsError(f"{self.path} exists already")
        self._files.mkdirs(self._location)


class TemporaryFolder(Folder):
    """A uniquely named directory, created on instantiation and deleted on application exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
