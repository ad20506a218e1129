"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import SparkSession


def new_version_name() -> str:
    """Generate a unique name for a new version folder. Names sort by creation time."""
    return f"v{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:12]}"


def is_edition(name: str) -> bool:
    """Return whether ``name`` matches the format generated by ``new_version_name``."""
    return re.fullmatch(r"v\d{8}T\d{6}_[0-9a-f]{12}", name) is not None


class FileSystemClient:
    """Hadoop FileSystem wrapper for listing folders and reading and writing small text files."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path

    def size(self, path: str) -> int:
        """Return the total size of ``path`` in bytes, or 0 if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def children(self, path: str) -> list[str]:
        """Return the sorted names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small UTF-8 file, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically, so that readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(".draft")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings).rename(
            temp_path, hadoop_path, options
        )

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path
