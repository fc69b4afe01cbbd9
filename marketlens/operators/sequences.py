"""Ordered-sequence helpers that stay parallel when one key holds many rows.

A window partitioned by lead sorts all of a lead's rows in one task; a shared
seed inbox holding a tenth of all events would then run in a single task.  These
helpers split each key's rows into ordered buckets (for example by day), work
within ``(key, bucket)`` partitions, and stitch bucket boundaries with a second
window over one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    value_cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<col>`` for each of ``value_cols``: the value on the previous row of
    the same key in ``order_cols`` order (null on a key's first row).

    ``bucket`` must be non-decreasing along ``order_cols`` within a key (a day of
    the ordering timestamp, or a block of a sequence number)."""
    key_cols, order_cols, value_cols = list(key_cols), list(order_cols), list(value_cols)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*key_cols, "_bucket").orderBy(*order_cols)
    lagged = b.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in value_cols}).withColumn(
        "_pos", F.row_number().over(w))
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    last = b.groupBy(*key_cols, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), order_struct).alias("_last"))
    wb = Window.partitionBy(*key_cols).orderBy("_bucket")
    carried = last.withColumn("_carry", F.lag("_last").over(wb)).select(*key_cols, "_bucket", "_carry")
    joined = lagged.join(carried, [*key_cols, "_bucket"], "left")
    first = F.col("_pos") == 1
    return joined.withColumns(
        {f"{prefix}{c}": F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")) for c in value_cols}
    ).drop("_bucket", "_pos", "_carry")


def first_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], bucket: Column, n: int
) -> DataFrame:
    """The first ``n`` rows of each key in ``order_cols`` order, numbered ``_n`` = 1..n.

    The first ``n`` of each ``(key, bucket)`` are kept first, so the per-key window
    sees at most ``n`` rows per bucket."""
    key_cols, order_cols = list(key_cols), list(order_cols)
    b = df.withColumn("_bucket", bucket)
    w1 = Window.partitionBy(*key_cols, "_bucket").orderBy(*order_cols)
    kept = b.withColumn("_n", F.row_number().over(w1)).filter(F.col("_n") <= n)
    w2 = Window.partitionBy(*key_cols).orderBy("_bucket", *order_cols)
    return kept.withColumn("_n", F.row_number().over(w2)).filter(F.col("_n") <= n).drop("_bucket")


def joined_spans(spans: DataFrame, key_cols: Sequence[str], gap: int, bucket: int) -> DataFrame:
    """Join the spans of a key that lie at most ``gap`` apart or overlap.

    ``spans`` has the key columns, ``start`` and ``end`` as whole numbers, and ``events``, which are added up.
    Spans that start in the same ``bucket`` of that length are joined first, so a key with very many of
    them is worked off in parts.  Joining joined spans with further ones gives the same as joining all at once."""
    def step(rows: DataFrame, keys: list[str]) -> DataFrame:
        so_far = Window.partitionBy(*keys).orderBy("start", "end")
        reached = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.when(F.col("start") - reached <= gap, 0).otherwise(1)
        numbered = rows.withColumn("_opens", opens).withColumn("_span", F.sum("_opens").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "_span").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events")).drop("_span")

    keys = list(key_cols)
    within = step(spans.withColumn("_bucket", F.floor(F.col("start") / F.lit(bucket))), [*keys, "_bucket"])
    return step(within.drop("_bucket"), keys).select(*spans.columns)


def _carried(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], bucket: Column, value: str, name: str,
    running: Callable[[Column], Column], summary: Column,
) -> DataFrame:
    """Add ``name``: a running aggregate of ``value`` per key up to and including the row.

    Rows look back within their bucket; only one ``summary`` per bucket is carried on to later ones.  ``bucket``
    must be non-decreasing along ``order_cols`` within a key."""
    keys, order = list(key_cols), list(order_cols)
    b = df.withColumn("_bucket", bucket)
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = b.withColumn("_within", running(F.col(value)).over(so_far))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = b.groupBy(*keys, "_bucket").agg(summary.alias("_summary")).withColumn(
        "_carry", running(F.col("_summary")).over(before)).drop("_summary")
    return within.join(carried, [*keys, "_bucket"], "left").drop("_bucket").withColumn(name, F.struct("_carry", "_within")).drop("_carry", "_within")


def with_latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], bucket: Column, value: str, name: str
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the key up to and including the row, in ``order_cols`` order."""
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order_cols)))
    out = _carried(df, key_cols, order_cols, bucket, value, name, lambda c: F.last(c, ignorenulls=True), latest)
    return out.withColumn(name, F.coalesce(F.col(name)["_within"], F.col(name)["_carry"]))


def with_highest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], bucket: Column, value: str, name: str
) -> DataFrame:
    """Add ``name``: the largest ``value`` of the key up to and including the row, in ``order_cols`` order."""
    out = _carried(df, key_cols, order_cols, bucket, value, name, F.max, F.max(value))
    return out.withColumn(name, F.greatest(F.col(name)["_within"], F.col(name)["_carry"]))
