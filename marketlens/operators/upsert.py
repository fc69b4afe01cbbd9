"""Keyed merge (last record wins) and distributed sequential ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

_LOW_BITS = 33


def latest_per_key(batch: DataFrame, key: str, order_col: str, columns: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the record with the largest ``order_col``.

    ``max_by`` is a partial aggregate, so a key repeated throughout a batch is
    reduced inside each task before the shuffle."""
    packed = F.struct(*[F.col(c) for c in columns])
    winners = batch.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(packed, F.col(order_col)).alias("_w"))
    return winners.select(*[F.col(f"_w.{c}").alias(c) for c in columns])


def upsert(
    current: DataFrame, batch: DataFrame, key: str, order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Merge ``batch`` into ``current`` by ``key``: the batch record with the largest
    ``order_col`` replaces the whole row (nulls included) or adds one; rows no
    record names are kept; records with a null key match nothing and are each added as
    their own row, unless ``current`` already holds that very row from an earlier merge.
    Applying the same batch twice gives the same table."""
    cols = list(columns)
    winners = latest_per_key(batch, key, order_col, cols)
    # exceptAll counts repeats: two equal records without a key stay two rows
    null_keyed = batch.filter(F.col(key).isNull()).select(*cols).exceptAll(
        current.filter(F.col(key).isNull()).select(*cols))
    kept = current.select(*cols).join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners).unionByName(null_keyed)


def with_sequential_ids(
    df: DataFrame, order_cols: Sequence[str], start: int = 1, id_col: str = "id"
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending ``order_cols`` order.

    Rows are range-partitioned and sorted within partitions, tagged with their
    position, and materialised with ``checkpoint`` (range bounds are sampled, so
    the numbering must be read from one materialisation).  Per-partition counts,
    one small row per partition, give each partition's offset; ids are then a
    lookup by partition number in a literal array of those offsets, with no join and no
    single-task sort.
    """
    checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    tagged = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_rid", _LOW_BITS)
    counts = {r["p"]: r["n"] for r in tagged.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect()}
    offsets, running = [], start
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return tagged.drop("_rid").withColumn(id_col, F.lit(None).cast("long"))
    base = F.get(F.lit(offsets).cast("array<bigint>"), part.cast("int"))
    local = F.col("_rid") - F.shiftleft(part, _LOW_BITS)
    return tagged.withColumn(id_col, (base + local).cast("long")).drop("_rid")
