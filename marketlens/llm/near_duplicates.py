"""Group near-duplicate documents: MinHash signatures, banding, checks on full sets, components.

Every text gets the minima of many universal hashes over its word shingles.  Texts that agree in
all hashes of a band share a bucket, and links are looked for within buckets only; there are
enough bands to miss a link at the threshold about once in a million.  Texts with equal shingle
sets are one from the start.

A bucket may hold very many texts, so its pairs are never listed.  First every text is compared
with one leader of each of its buckets, by signature and then on the full shingle sets, and the
links found join components.  In most buckets that leaves one component.  In the others, the
texts outside the largest component are compared with all texts of the bucket, block against
block inside the tasks, where one link between a text and a component is enough.  The components
are the same as after a comparison of all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected
from marketlens.llm.shingles import mixed, shingle_hashes
from marketlens.llm.texts import in_slices, map_texts
from marketlens.session import compact_checkpoint, scratch_path

ROWS = 5
_MISSED = 1e-6
_BLOCK, _SHARE = 256, 1024


def _least_share(similarity: float, hashes: int) -> float:
    """Share of equal minima below which the similarity is ruled out, by 5.5 standard errors."""
    return similarity - 5.5 * math.sqrt(similarity * (1 - similarity) / hashes)


def bands_for(similarity: float, rows: int = ROWS) -> int:
    """Bands of ``rows`` hashes that miss a pair of this similarity once in a million times."""
    return math.ceil(math.log(_MISSED) / math.log(1 - similarity**rows)) if similarity < 1 else 1


class MinHash:
    """Signatures from universal hashes x -> (a x + b) mod 2**64, of which the upper half counts."""

    def __init__(self, bands: int, rows: int = ROWS, seed: int = 1):
        self.bands, self.rows = bands, rows
        rng = np.random.default_rng(seed)
        self.a = rng.integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.b = rng.integers(0, 1 << 63, bands * rows, np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.a), np.uint64(2**64 - 1))
        for at in range(0, len(shingles), 2048):
            np.minimum(lowest, (shingles[at:at + 2048, None] * self.a + self.b).min(axis=0), out=lowest)
        return lowest >> np.uint64(32)

    def buckets(self, signature: np.ndarray) -> np.ndarray:
        """One key per band, from the band's number and its hashes."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in signature.reshape(self.bands, self.rows).T:
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        return keys.astype(np.int64)


def profile(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """Per document: ``n_shingles``, a key of its shingle set, a short signature and its buckets.

    The short signature keeps the last byte of each minimum.  Texts without words have null keys.
    """
    def make():
        hashes = MinHash(bands)

        def describe(text):
            shingles = shingle_hashes(text, words)
            if not len(shingles):
                return 0, None, None, None
            signature = hashes.signature(shingles)
            whole = [int(np.bitwise_xor.reduce(mixed(shingles + np.uint64(k)))) for k in (1, 2)]
            return len(shingles), f"{whole[0]:016x}{whole[1]:016x}", signature.astype(np.uint8).tobytes(), hashes.buckets(signature)

        return describe

    return map_texts(docs.select("doc_id", "text"), make, {
        "n_shingles": "bigint", "same": "string", "signature": "binary", "buckets": "array<bigint>"}, drop=("text",))


def _alike(pairs: DataFrame, signatures: DataFrame, similarity: float, hashes: int) -> DataFrame:
    """Pairs whose signatures don't rule the similarity out."""
    least = _least_share(similarity, hashes)
    both = pairs.join(signatures.withColumnRenamed("signature", "s"), "doc_id").join(
        signatures.select(F.col("doc_id").alias("leader"), F.col("signature").alias("t")), "leader")

    def make():
        def share(s, t):
            return (float(np.mean(np.frombuffer(s, np.uint8) == np.frombuffer(t, np.uint8))),)
        return share

    return map_texts(both, make, {"share": "double"}, inputs=("s", "t"), drop=("s", "t")).filter(
        F.col("share") >= least).select("doc_id", "leader")


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float, words: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    percent = round(similarity * 10_000)
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text")), "leader")

    def make():
        last = [None, None]  # a leader's pairs mostly follow each other

        def linked(text, leader_text):
            if leader_text != last[0]:
                last[:] = leader_text, shingle_hashes(leader_text, words)
            own = shingle_hashes(text, words)
            shared = len(np.intersect1d(own, last[1], assume_unique=True))
            return (10_000 * shared >= percent * (len(own) + len(last[1]) - shared),)

        return linked

    return map_texts(both, make, {"linked": "boolean"}, inputs=("text", "leader_text"), drop=("text", "leader_text")).filter(
        "linked").select("doc_id", "leader")


def _open_buckets(members: DataFrame) -> DataFrame:
    """Members (``bucket``, ``doc_id``, ``component``) of the buckets with several components."""
    several = members.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b")
    return members.join(several.select("bucket"), "bucket", "left_semi")


def _across(
    members: DataFrame, signatures: DataFrame, texts: DataFrame, similarity: float, words: int, hashes: int,
) -> DataFrame:
    """Links (``a``, ``b``) between the components of each bucket, one per text and component at least.

    The texts outside a bucket's largest component meet all its texts.  They are dealt into blocks
    and the bucket's texts into shares; each block meets each share in one task, which holds the
    block and streams the share.
    """
    groups = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = groups.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most"))
    facts = largest.select("bucket", "largest", F.ceil((F.col("all") - F.col("most")) / _BLOCK).alias("blocks"),
                           F.ceil(F.col("all") / _SHARE).alias("shares"))
    placed = members.join(facts, "bucket").withColumn("hash", F.xxhash64("doc_id", "bucket"))
    every = placed.select("bucket", "doc_id", "component", F.lit(1).alias("role"), F.pmod("hash", "shares").alias("share"),
                          F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    outside = placed.filter("component != largest").select(
        "bucket", "doc_id", "component", F.lit(0).alias("role"), F.explode(F.expr("sequence(0, shares - 1)")).alias("share"),
        F.pmod("hash", "blocks").alias("block"))
    rows = every.unionByName(outside).join(signatures, "doc_id").join(texts.dropDuplicates(["doc_id"]), "doc_id")
    meeting = ["bucket", "block", "share"]
    least = _least_share(similarity, hashes)
    percent = round(similarity * 10_000)

    def run(parts):
        at, held, sets, marks, done = None, [], [], None, set()
        for part in parts:
            found = []
            for row in part.to_pylist():
                here = (row["bucket"], row["block"], row["share"])
                if here != at:
                    at, held, sets, marks, done = here, [], [], None, set()
                signature = np.frombuffer(row["signature"], np.uint8)
                if row["role"] == 0:
                    held.append((row["doc_id"], row["component"], signature))
                    sets.append(shingle_hashes(row["text"], words))
                    continue
                if not held:
                    continue
                if marks is None:
                    marks = np.stack([h[2] for h in held])
                own = None
                for k in np.flatnonzero((marks == signature).mean(axis=1) >= least):
                    other, component, _ = held[k]
                    if component == row["component"] or (k, row["component"]) in done:
                        continue
                    own = shingle_hashes(row["text"], words) if own is None else own
                    shared = len(np.intersect1d(own, sets[k], assume_unique=True))
                    if 10_000 * shared >= percent * (len(own) + len(sets[k]) - shared):
                        done.add((k, row["component"]))
                        found.append((row["doc_id"], other))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return rows.repartition(*meeting).sortWithinPartitions(*meeting, "role").mapInArrow(in_slices(run), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of word shingles have at least ``similarity`` in common
    (intersection by union).  ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks the document that has it.  Null and blank texts are linked with nothing.
    ``doc_id`` identifies documents: rows that repeat one share its group.  Rows without one are
    kept and have no group.
    """
    spark = docs.sparkSession
    bands = bands_for(similarity)
    path = scratch_path(spark, "near-duplicates")
    profile(docs, words, bands).write.parquet(path)  # read by every step below
    rows = spark.read.parquet(path)
    n_rows = rows.count()

    known = rows.filter("same is not null and doc_id is not null")
    first = known.groupBy("same").agg(F.min("doc_id").alias("first"))
    # one document for each shingle set; its copies follow it at the end
    single = known.select("doc_id", "same", "signature", "buckets").join(
        first, (F.col("doc_id") == F.col("first")) & (known["same"] == first["same"])).select("doc_id", "signature", "buckets")
    listed = single.select(F.explode("buckets").alias("bucket"), "doc_id", F.col("doc_id").alias("component"))
    members = compact_checkpoint(_open_buckets(listed), n_rows * bands)
    candidates = members.select("doc_id").distinct()
    signatures = compact_checkpoint(
        single.select("doc_id", "signature").join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]), n_rows)
    texts_path = scratch_path(spark, "near-duplicate-texts")
    docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi").write.parquet(texts_path)
    texts = spark.read.parquet(texts_path)

    leaders = members.groupBy("bucket").agg(F.min("doc_id").alias("leader"))
    pairs = members.join(leaders, "bucket").filter("doc_id != leader").select("doc_id", "leader").distinct()
    links = _confirmed(_alike(pairs, signatures, similarity, bands * ROWS), texts, similarity, words)
    components = connected(links)
    members = compact_checkpoint(_open_buckets(members.select("bucket", "doc_id").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))), n_rows * bands)
    if not members.isEmpty():
        more = _across(members, signatures, texts, similarity, words, bands * ROWS)
        components = connected(more.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    found = rows.select("doc_id", "n_shingles", "same").join(first, "same", "left")
    found = found.join(components, F.col("first") == F.col("node"), "left")
    group = F.coalesce("component", "first", "doc_id")
    return found.select("doc_id", "n_shingles", group.alias("component_id"), F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """``docs`` without the documents that :func:`near_duplicates` doesn't keep."""
    dropped = near_duplicates(docs, similarity, words).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
