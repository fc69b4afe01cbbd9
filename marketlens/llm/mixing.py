"""Mix sources to target weights by systematic sampling of whole documents.

Each source gets a target number of words from its weight.  A source's documents are put in
order of length, their expected numbers of copies are summed up along that order, and a
document is emitted once for every integer that the running sum, moved by one random offset
per source, crosses.  Neighbours in that order have nearly the same length, so the words taken
differ from the target by about the longest document at most; of a few evenly spaced offsets,
starting at a random one, the nearest to the target is used.

The running sum needs a document's position within its source.  Rows are sorted across the
cluster with a unique key last, so that a source, or copies of one text, spread over many
partitions; positions then follow from the row counts per partition and source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import without
from marketlens.session import compact_checkpoint, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
_LOW_BITS = 33
_OFFSETS = 16


def word_count(text: str = "text") -> Column:
    """Number of words, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS
) -> dict[str | None, float]:
    """Words to take per source.

    Sources in order of their names' code points, null last, take the weights in turn and share
    the sum of all sizes.  A source whose share exceeds ``max_repeats`` times its size is held
    there, and the excess is shared by weight among the others, until none exceeds it.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    free, left = [s for s in order if sizes[s] > 0], float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        share = {s: left * weight[s] / total for s in free}
        full = [s for s in free if share[s] > max_repeats * sizes[s]]
        if not full:
            target.update(share)
            break
        for s in full:
            target[s] = max_repeats * sizes[s]
            left -= target[s]
        free = [s for s in free if s not in target]
    return {s: target.get(s, 0.0) for s in order}


def _source_table(spark: SparkSession, sizes: dict, weights, max_repeats: float) -> DataFrame:
    targets = source_targets(sizes, weights, max_repeats)
    rows = [(s, int(sizes[s]), float(targets[s])) for s in targets]
    return spark.createDataFrame(rows, "__source string, source_size bigint, target double")


def plan_copies(
    docs: DataFrame, columns: list[str], weights: tuple[float, ...] = WEIGHTS,
    max_repeats: float = MAX_REPEATS, seed: int = 0,
) -> DataFrame:
    """``columns`` of ``docs`` with ``size`` (words), its source's ``source_size`` and ``target``,
    and the document's ``copies``; the four replace columns of those names.

    Needs ``doc_id``, ``text`` and ``source``.  A null source is a source of its own.  Null and
    blank texts have size 0 and get the copies that their source's rate gives; a source without
    any word gets none.  Repeated rows are separate documents.  Reruns give each document the
    same copies; only rows with equal ``doc_id`` may swap theirs.  The number of sources must be
    small enough for the driver; documents stay on the cluster.
    """
    spark = docs.sparkSession
    kept = without(docs.select(*[F.col(f"`{c}`") for c in columns], F.col("doc_id").alias("__id"),
                               F.col("source").alias("__source"), word_count().alias("__size")),
                   ("size", "source_size", "target", "copies"))
    tie = F.xxhash64("__id", F.lit(seed))
    order = [F.col("__source"), F.col("__size"), tie, F.col("__id")]
    ordered = kept.repartitionByRange(*order).sortWithinPartitions(*order)
    path = scratch_path(spark, "mix")
    tie = F.xxhash64("doc_id", F.lit(seed))
    # range bounds come from a sample: all that follows must refer to one written copy
    ordered.withColumn("__order", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    part = F.shiftright("__order", _LOW_BITS)
    runs = compact_checkpoint(rows.groupBy(part.alias("__part"), "__source").agg(
        F.count("*").alias("n"), F.min("__order").alias("first"), F.sum("__size").alias("words")), rows.count())
    sizes = {r["__source"]: r["words"] for r in runs.groupBy("__source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(sizes, weights, max_repeats)
    totals = spark.createDataFrame([(s, int(sizes[s]), float(t)) for s, t in targets.items()],
                                   "__name string, source_size bigint, target double")
    # one row per partition and source: the windows and joins below meet counts, not documents
    before = F.coalesce(F.sum("n").over(Window.partitionBy("__source").orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    facts = runs.withColumn("__shift", F.col("first") - before).join(
        totals, F.col("__source").eqNullSafe(F.col("__name"))).select(
        F.col("__part").alias("__run"), "__name", "__shift", "source_size", "target")
    joined = rows.join(facts, (part == F.col("__run")) & F.col("__source").eqNullSafe(F.col("__name")))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole, rest = F.floor(rate), rate - F.floor(rate)
    position = F.col("__order") - F.col("__shift")

    def copies(offset: Column) -> Column:
        crossed = F.floor(offset + rest * (position + 1)) - F.floor(offset + rest * position)
        return (whole + F.least(crossed, F.lit(1))).cast("bigint")

    start = F.pmod(F.xxhash64(F.col("__source"), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    offsets = [(start + k / _OFFSETS) % 1.0 for k in range(_OFFSETS)]
    taken = joined.groupBy("__source").agg(
        F.first("target").alias("target"), *[F.sum(F.col("__size") * copies(o)).alias(f"t{k}") for k, o in enumerate(offsets)])
    best = {r["__source"]: min(range(_OFFSETS), key=lambda k: abs(r[f"t{k}"] - r["target"])) for r in taken.collect()}
    chosen = spark.createDataFrame([(s, k / _OFFSETS) for s, k in best.items()], "__of string, __turn double")
    placed = joined.join(chosen, F.col("__source").eqNullSafe(F.col("__of")))
    return placed.withColumns({"copies": copies((start + F.col("__turn")) % 1.0), "size": F.col("__size")}).drop(
        "__order", "__run", "__source", "__name", "__shift", "__size", "__id", "__of", "__turn")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as :func:`plan_copies` says, with its own columns."""
    boxed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__doc"), "doc_id", "text", "source")
    copied = plan_copies(boxed, ["__doc"], weights, max_repeats, seed).filter(F.col("copies") > 0)
    repeated = copied.select("__doc", F.explode(F.expr("sequence(1, copies)")))
    return repeated.select("__doc.*")
