"""Tables that a stream keeps by merging what each micro-batch adds.

Every job reads Parquet files as they arrive in a source folder, keeps its progress in a checkpoint
folder, and runs with the ``availableNow`` trigger: it processes what has arrived and stops, and a
later run with the same checkpoint resumes exactly where it stopped.  A micro-batch takes
``files_per_batch`` files; more make fewer, larger batches.

A micro-batch is reduced on its own and written as a new attempt under its batch id
(``sources.outputs``).  Readers use the first committed attempt of every batch, so a batch replayed
after a failure counts once and nothing is overwritten.  The table is the merge of all batches.  A
merge gives the same rows in whatever order and grouping it gets them (sums, firsts and lasts, joined
spans), so late rows are like any others: no window closes, and one row dated far ahead
changes nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.outputs import committed_keys, write_attempt

Merge = Callable[[DataFrame], DataFrame]


def read_arrivals(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handler`` on each micro-batch until the available input is consumed."""
    query = (stream.writeStream.outputMode("append").foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def sums(*keys: str) -> Merge:
    """The merge that adds up all columns but ``keys``."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys]).select(*rows.columns)
    return merge


def fold(stream: DataFrame, merge: Merge, log_dir: str, checkpoint: str, seed: DataFrame | None = None,
         rows_of: Callable[[DataFrame, int], DataFrame] | None = None) -> DataFrame:
    """Reduce each arriving batch, then return the merged table.

    ``rows_of`` turns a batch and its id into rows to merge, where the stream itself doesn't yet; ``seed``
    holds the table's rows from before the first batch."""
    spark = stream.sparkSession
    if seed is not None and not committed_keys(spark, f"{log_dir}/_base", "upto"):
        write_attempt(merge(seed), f"{log_dir}/_base/upto=-1")

    def reduce(batch: DataFrame, batch_id: int) -> None:
        rows = batch if rows_of is None else rows_of(batch, batch_id)
        write_attempt(merge(rows), f"{log_dir}/batch_id={batch_id}")

    run_batches(stream, reduce, checkpoint)
    compact(spark, log_dir, merge)
    return merged(spark, log_dir, merge)


def _parts(spark: SparkSession, log_dir: str) -> tuple[list[DataFrame], int, int]:
    """The newest compacted base and the batches after it, the last batch the base covers, and the last of all."""
    bases = committed_keys(spark, f"{log_dir}/_base", "upto")
    upto = max(bases, default=-2)
    later = {b: path for b, path in committed_keys(spark, log_dir, "batch_id").items() if b > upto}
    parts = [spark.read.parquet(bases[upto])] if bases else []
    if later:
        parts.append(spark.read.parquet(*later.values()))
    if not parts:
        raise ValueError(f"no committed batches under {log_dir}: the stream has not processed any input yet")
    return parts, upto, max([upto, *later])


def merged(spark: SparkSession, log_dir: str, merge: Merge) -> DataFrame:
    """The current table, also while a stream is running."""
    parts, upto, last = _parts(spark, log_dir)
    return parts[0] if last == upto else merge(_union(parts))


def compact(spark: SparkSession, log_dir: str, merge: Merge) -> None:
    """Write the current table as a new base, so that later reads skip the batches it covers.
    Earlier folders are left as they are."""
    parts, upto, last = _parts(spark, log_dir)
    if last > upto:
        write_attempt(merge(_union(parts)), f"{log_dir}/_base/upto={last}")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
