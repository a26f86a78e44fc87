"""Basic file operations for any file system that Spark is configured to use."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Iterable
from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession

# Splits a URI into its optional scheme and authority, and its path.
_URI_PATTERN = re.compile(r"(?s)([A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*|(?=/)))?(.*)")
LOCAL_SCHEME = r"^file:/+"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the percent-encoded absolute URI, matching how Spark reports input files."""
        return self._path(self.absolute(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_at_once(self, path: str, content: bytes) -> None:
        """Create ``path`` atomically, without overwriting an existing file."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        self.create(temp_path, content)
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


class ManagedFolder:
    """A uniquely named folder owned by this run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self, keep: Collection[str] = ()) -> None:
        """Delete the folder or, if ``keep`` is non-empty, only the entries not listed in it."""
        fs = FileSystem(self._spark, self.path)
        for name in set(fs.names_in(self.path)).difference(keep) if keep else [""]:
            fs._fs.delete(fs._path(f"{self.path}/{name}"), True)


def qualify_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Normalize paths or globs to match Spark's listings, giving each file one canonical path.

    Paths without a scheme resolve against Spark's default file system. The ``file:`` scheme is
    stripped from local paths.
    """

    @cache
    def qualify_base(base: str) -> str:
        return FileSystem(spark, base).absolute(base).rstrip("/")

    def normalize_path(path: str) -> str:
        root, uri_path = _URI_PATTERN.fullmatch(path).groups("")
        if not root and not uri_path.startswith("/"):
            return normalize_path(f"{qualify_base('.')}/{path}")
        qualified_path = qualify_base(f"{root}/") + posixpath.normpath(
            "/" + uri_path.lstrip("/")
        )
        return re.sub(LOCAL_SCHEME, "/", qualified_path)

    return [normalize_path(str(path)) for path in paths]
