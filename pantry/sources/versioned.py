"""Tables replaced by adding versions instead of deleting files.

Replacing a table writes a complete new version beside the old ones,
``<table>/version=<time>-<id>``; readers take the newest version whose write
committed (it has the ``_SUCCESS`` marker). Nothing is ever deleted, so a
failed replacement leaves the previous version in place, and old versions can
be cleaned up by whoever owns the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from pantry.session import path_exists


def new_version_name() -> str:
    t = time.time()
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(t))}{int(t % 1 * 1e6):06d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table: str) -> str:
    """Writes ``df`` as a new version of ``table``; returns the version's path."""
    path = f"{table.rstrip('/')}/version={new_version_name()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed version of ``table``, or None."""
    base = table.rstrip("/")
    names = sorted(
        (n for n in list_dirs(spark, base) if n.startswith("version=")),
        reverse=True,
    )
    for n in names:
        if path_exists(spark, f"{base}/{n}/_SUCCESS"):
            return f"{base}/{n}"
    return None


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return spark.read.parquet(path)
