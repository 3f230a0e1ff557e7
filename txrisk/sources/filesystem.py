"""File and directory operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

from txrisk.errors import MissingInputError

SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]{0,119}"


def join(base_path: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def safe_name(text: str | None) -> str:
    """Return a safe directory name: ``text`` if already safe, ``~null`` for null, else a hash."""
    if text is None:
        return "~null"
    return (
        text
        if re.fullmatch(SAFE_NAME_PATTERN, text)
        else f"~{hashlib.sha1(text.encode()).hexdigest()}"
    )


def safe_name_sql(column: str) -> str:
    """Return a SQL expression that computes :func:`safe_name` for ``column``."""
    hash_expr = f"'~' || coalesce(sha1({column}), 'null')"
    return rf"if({column} RLIKE r'^{SAFE_NAME_PATTERN}\z', {column}, {hash_expr})"


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its file system's scheme and host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise if ``path`` does not exist. ``description`` names the expected input in the error."""
    if not exists(spark, path):
        raise MissingInputError(f"There is no {description} at {path}.")


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Concatenate in the JVM so that the number of Py4J calls does not grow with directory size.
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
    return sorted(name for name in names if not name.startswith((".", "_")))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def version(spark: SparkSession, path: str) -> str:
    """Return a ``<size>@<mtime>`` fingerprint that changes when ``path`` is rewritten."""
    fs, hadoop_path = _resolve(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{size}@{fs.getFileStatus(hadoop_path).getModificationTime()}"


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    fs.mkdirs(hadoop_path)


@dataclass(frozen=True)
class PersistentMarker:
    """An integer persisted across jobs, encoded in directory names so that updates are atomic."""

    spark: SparkSession
    folder: str

    def get(self) -> int | None:
        """Return the latest value, or ``None`` if it is unset or unknown."""
        latest = max(list_entry_names(self.spark, self.folder), default="").partition(
            "="
        )[2]
        return int(latest) if latest else None

    def set(self, value: int | None) -> None:
        """Store a new value; ``None`` marks it as unknown."""
        sequence_no = len(list_entry_names(self.spark, self.folder))
        name = f"{sequence_no:012}={'' if value is None else value}"
        make_dirs(self.spark, join(self.folder, name))


class TemporaryDir:
    """A randomly named temporary directory, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self.path = join(parent_dir, f"{label}-{uuid.uuid4().hex}")
        self._system, self._hadoop_path = _resolve(spark, self.path)
        self._system.mkdirs(self._hadoop_path)
        self._system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._system.delete(self._hadoop_path, True)
        self._system.cancelDeleteOnExit(self._hadoop_path)
