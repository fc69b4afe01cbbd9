"""Write-once output folders.

Jobs never overwrite or delete: every write goes to a folder that does not exist
yet, in Spark's default ``errorifexists`` mode.

* A batch run writes under ``<out>/run=<stamp>-<id>/``; a rerun writes a new run
  folder with identical contents, and readers take the newest complete run.
* A micro-batch (or table version) written by a stream goes to
  ``<folder>/attempt=<id>/``.  A batch replayed after a failure adds another
  attempt with the same rows; readers use the first committed attempt (one holding
  ``_SUCCESS``), so each batch counts exactly once.

Listing goes through Hadoop's FileSystem, so any supported store works.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``, sorted."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS}")


def new_run(out_dir: str) -> str:
    """A new run folder under ``out_dir``; names sort by start time."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{out_dir.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, out_dir: str, marker: str) -> str | None:
    """The newest run folder under ``out_dir`` whose ``marker`` output is committed."""
    for name in reversed(children(spark, out_dir, "run=")):
        if is_committed(spark, f"{out_dir.rstrip('/')}/{name}/{marker}"):
            return f"{out_dir.rstrip('/')}/{name}"
    return None


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt under ``folder`` and return its path."""
    path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed attempt under ``folder``, or None."""
    for name in children(spark, folder, "attempt="):
        path = f"{folder.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def committed_keys(spark: SparkSession, base: str, key: str) -> dict[int, str]:
    """For a folder of ``<key>=<n>/attempt=...`` outputs: n -> first committed attempt."""
    out = {}
    for name in children(spark, base, f"{key}="):
        path = committed_attempt(spark, f"{base.rstrip('/')}/{name}")
        if path is not None:
            out[int(name.split("=", 1)[1])] = path
    return out


def read_committed(spark: SparkSession, base: str, key: str, schema=None) -> DataFrame | None:
    """Rows of every committed ``<key>=<n>`` output under ``base``, with column ``key``."""
    paths = committed_keys(spark, base, key)
    if not paths:
        return None
    reader = spark.read.option("basePath", base)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths.values()).drop("attempt")
