"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir, compact_checkpoint


def _with_lowest(links: DataFrame) -> DataFrame:
    """``links`` (``node``, ``other``) with the lowest of each node and its others."""
    # a node with very many links is split: its minimum is summed up before it is joined back
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    return links.join(lowest, "node").withColumn("lowest", F.least("node", "lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the lowest node of its neighbourhood."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _with_lowest(both).filter("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node's smaller neighbours, and the node itself, to the lowest of them."""
    spokes = _with_lowest(links.filter("other < node"))
    # the neighbours' own rows and the nodes' rows, each once
    return spokes.select(F.inline(F.array(
        F.struct(F.col("other").alias("node"), F.col("lowest").alias("other")),
        F.struct("node", F.col("lowest").alias("other"))))).filter("node != other").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node that isn't its component's lowest.

    ``links`` has two columns of integers.  Links of a node to itself, links given twice or both
    ways and nulls change nothing.  Each step is checkpointed; steps go on until nothing changes.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    state = None
    while True:
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if sums == state or not sums[0]:
            return edges.select("node", F.col("other").alias("component"))
        state = sums
        edges = compact_checkpoint(_small_star(_large_star(edges)), 2 * sums[0])  # two rows a link at most
