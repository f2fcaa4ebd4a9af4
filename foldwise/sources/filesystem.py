"""Utilities for any file system that Spark can read (local, HDFS, object stores)."""

import re
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents, for file systems that both support.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "gs": "gs", "s3": "s3", "s3a": "s3"}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def safe_join(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, validating each name to prevent path traversal."""
    for name in names:
        if not re.fullmatch(r"\w[\w.+-]*", name):
            raise ValueError(
                f"{name!r} cannot name a file: use letters, digits, '_', '.', '+' and '-'"
            )
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the basenames of the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create or overwrite a small file, creating parent folders as needed. Return its fully qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file, creating parent folders as needed."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def chunked_read_condition(spark: SparkSession, path: str, threshold_bytes: int) -> str:
    """Return a SQL predicate for binary files over ``threshold_bytes`` that :func:`open_in_task` can open."""
    fs, _ = resolve_hadoop_path(spark, path)
    return (
        f"length > {threshold_bytes}"
        if fs.getUri().getScheme() in _ARROW_SCHEMES
        else "false"
    )


def open_in_task(uri: str) -> pa.NativeFile:
    """Open the file at a scan's ``_metadata.file_path`` for random access.

    Spark only passes whole binary files to tasks, so this uses Arrow file systems, which have their own credentials.
    """
    scheme, host, path, *_ = urlsplit(uri)
    fs, arrow_path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES[scheme]}://{host}{quote(unquote(path))}"
    )
    return fs.open_input_file(arrow_path)
