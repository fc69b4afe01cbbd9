"""Session-level helpers: where jobs keep checkpoints and written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROWS_PER_FILE = 100_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3, ...),
    so an unset value is an error there.  In local mode, where every task runs in
    one process, a fresh private folder is created and registered instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    Used for intermediate tables and for job outputs when the caller does not
    name a location.  The folder is not created; writers create it.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/marketlens-{name}-{uuid.uuid4().hex[:12]}"



def compact_checkpoint(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of about ``rows`` narrow rows at most, checkpointed in no more files than these need.

    A shuffle can leave hundreds of partitions of a small table.  Each would become a file, and on
    a local disk an executor starts several processes for every file to set its permissions.
    """
    return df.coalesce(rows // _ROWS_PER_FILE + 1).checkpoint()
