"""Small file-system helpers over the Hadoop FileSystem of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _fs(spark, path)
    fs.create(p).close()


def modified(spark: SparkSession, uri: str) -> int | None:
    """Time of a file's last change in milliseconds, None if it does not exist. ``uri`` is URL-encoded."""
    fs, p = _fs(spark, spark._jvm.java.net.URI(uri))
    return int(fs.getFileStatus(p).getModificationTime()) if fs.exists(p) else None
