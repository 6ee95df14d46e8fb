"""File-system helpers for the tables the jobs maintain.

Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Last path component of every path matching ``pattern``."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [st.getPath().getName() for st in (found or [])]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def staging_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex[:12]}"
