"""Bottom-k sketches of documents: small samples of their shingles that can be compared and merged.

A sketch keeps the k smallest hashes of a text's word shingles.  Those of two texts are a fair
sample of the shingles of both, so they tell how alike the texts are, how much of one is in the
other, and how many distinct shingles a text or a group of texts has.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shingles import shingle_hashes
from marketlens.llm.texts import map_texts

SIZE = 128
WORDS = 5
_RANGE = float(1 << 63)


def sketch(text: str | None, size: int = SIZE, words: int = WORDS) -> np.ndarray:
    """The ``size`` smallest shingle hashes in ascending order, as integers below 2**63."""
    return np.unique(shingle_hashes(text, words) >> np.uint64(1))[:size].astype(np.int64)


def merged(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of shared shingles among all of both; 1 for two empty sketches."""
    both = merged(a, b, size)
    if not len(both):
        return 1.0
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True).sum() / len(both))


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * _RANGE / float(a[-1])


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 if it has none."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def encoded(a: np.ndarray) -> str:
    """A sketch as text."""
    return base64.b64encode(a.astype(">i8").tobytes()).decode()


def decoded(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">i8").astype(np.int64)


def with_sketches(docs: DataFrame, size: int = SIZE, words: int = WORDS) -> DataFrame:
    """``docs`` with ``sketch`` (array of long) of each whole ``text``; empty for null and blank texts."""
    return map_texts(docs, lambda: lambda text: (sketch(text, size, words),), {"sketch": "array<bigint>"})


def merge_sketches(sketches: DataFrame, by: list[str], size: int = SIZE) -> DataFrame:
    """One ``sketch`` per group ``by`` (at least one column), of all its documents together.

    Only each task's smallest hashes per group are shuffled, so a group may hold any share of the
    rows.  Groups whose sketches are all empty are left out.
    """
    hashes = sketches.select(*by, F.explode("sketch").alias("hash"))
    place = F.dense_rank().over(Window.partitionBy(*by).orderBy("hash"))
    smallest = hashes.distinct().withColumn("place", place).filter(F.col("place") <= size)
    return smallest.groupBy(*by).agg(F.array_sort(F.collect_list("hash")).alias("sketch"))


def with_next_text(docs: DataFrame, rows_per_block: int = 2_000) -> DataFrame:
    """``doc_id`` and ``text`` with ``next_text``: that of the next larger ``doc_id``, after the last the first's.

    Null ids come before all others, null texts count as empty, and rows with equal ids follow
    each other by text.  Ids are cut into blocks at their quantiles; each block is sorted by
    itself and also receives the first document of the next one.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = docs.select("doc_id", key.alias("key"), key.cast("double").alias("at"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = min(4_000, rows.count() // rows_per_block + 1)
    cuts = rows.approxQuantile("at", [k / blocks for k in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    cuts = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    placed = Bucketizer(splits=cuts, inputCol="at", outputCol="block").transform(rows)
    # one row per block: its first id, and the block before it, which needs that document too
    firsts = [(r["first"], r["block"]) for r in placed.groupBy("block").agg(F.min("key").alias("first")).orderBy("block").collect()]
    before = [(first, firsts[k - 1][1]) for k, (first, _) in enumerate(firsts)]
    before = F.broadcast(spark.createDataFrame(before, "key bigint, before double"))
    places = F.when(F.col("before").isNull(), F.array(F.struct(F.col("block").alias("block"), F.lit(False).alias("extra")))).otherwise(
        F.array(F.struct("block", F.lit(False).alias("extra")), F.struct(F.col("before").alias("block"), F.lit(True).alias("extra"))))
    spread = placed.join(before, "key", "left").select("doc_id", "key", "text", F.inline(places))
    following = F.lead("text").over(Window.partitionBy("block").orderBy("extra", "key", "text"))
    return spread.withColumn("next_text", following).filter(~F.col("extra")).select("doc_id", "text", "next_text")


def compare_with_edits(docs: DataFrame, size: int = SIZE, words: int = WORDS) -> DataFrame:
    """Fingerprint each document and a copy whose second half is replaced by the next document's start.

    Per document: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of its fingerprint to the edited copy's
    (``near_edited``) and to the next document's (``near_next``).
    """
    def make():
        last = [None, None]  # a block is in order: the next text is mostly the following row's own

        def compare(text, next_text):
            own = last[1] if text == last[0] else sketch(text, size, words)
            following = sketch(next_text, size, words)
            last[:] = next_text, following
            half = len(text) // 2
            edited = text[:len(text) - half] + next_text[:half]
            changed = sketch(edited, size, words)
            return (len(text), hashlib.sha256(edited.encode()).hexdigest(), encoded(own), encoded(changed),
                    resemblance(own, changed, size), resemblance(own, following, size))

        return compare

    return map_texts(with_next_text(docs), make, {
        "n_chars": "bigint", "edited_sha256": "string", "fingerprint": "string", "edited_fingerprint": "string",
        "near_edited": "double", "near_next": "double"}, inputs=("text", "next_text"), drop=("text", "next_text"))
