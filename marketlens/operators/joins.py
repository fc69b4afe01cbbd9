"""Many-to-one lookups that stay balanced when one key owns a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

# Broadcast the lookup side up to this many bytes of column values (measured, not estimated).
BROADCAST_BYTES = 64 << 20
# Buckets a hot key's fact rows are spread over when the lookup side is too large.
SALT_BUCKETS = 32


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``facts`` to ``dim`` (unique ``key``) without a skewed partition.

    ``dim`` is written to the checkpoint folder once and measured there; up to ``broadcast_bytes`` it is
    broadcast.  Beyond that, fact rows get a salt from a hash of their own columns and every
    ``dim`` row is repeated once per salt value, so the rows of one hot key are
    split over ``salt_buckets`` join partitions.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    checkpoint_dir(dim.sparkSession)
    dim = dim.checkpoint()
    # a row takes 16 bytes besides its values
    width = F.lit(16)
    for column in dim.columns:
        width += F.coalesce(F.octet_length(F.col(column).cast("string")), F.lit(0)) + 8
    if (dim.agg(F.sum(width).alias("bytes")).first()["bytes"] or 0) <= broadcast_bytes:
        return facts.join(F.broadcast(dim), key, how)
    cols: Sequence[str] = facts.columns
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salt_buckets)))
    spread = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted.join(spread, [key, "_salt"], how).drop("_salt")
