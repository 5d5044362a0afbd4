"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Looking up the class by its fully qualified name takes one JVM call instead of one per package.
_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class FileEntry(NamedTuple):
    """A file or directory and its size in bytes."""

    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory).rstrip('/')}/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory at ``path`` if the path does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def _iter_entries(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return (
        FileEntry(status.getPath().toString(), status.getLen()) for status in statuses
    )


def entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory, sorted by name. A file returns its own entry and a missing path returns an empty list."""
    return sorted(_iter_entries(spark, path))


def any_entry(spark: SparkSession, path: str) -> FileEntry | None:
    """Return an arbitrary entry of ``path``, or ``None`` if it has none, without fetching the rest from the JVM."""
    return next(_iter_entries(spark, path), None)


def first_line(spark: SparkSession, path: str) -> bytes:
    """Read only the first non-empty line of a plain or gzip file, stripping any byte order mark."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        with closing(fs.open(hadoop_path)) as stream:
            content = (
                getattr(spark._jvm, "java.util.zip.GZIPInputStream")(stream)
                if path.endswith(".gz")
                else stream
            )
            reader = getattr(spark._jvm, "java.io.InputStreamReader")(
                content, "ISO-8859-1"
            )
            lines = iter(
                getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine, None
            )
            return next(
                filter(
                    None,
                    (line.encode("latin-1").removeprefix(BOM_UTF8) for line in lines),
                ),
                b"",
            )
    except Py4JJavaError as error:
        raise OSError(f"cannot read {path}") from error
