"""Remove long passages that occur more than once, with a logarithmic family of suffix indexes.

A full suffix array of a corpus is many times its size, so only some suffixes are indexed: in
every window of ``LENGTH`` bytes the one that starts with the smallest hash.  Equal windows choose
the same suffix, so a repeated passage always shows up as two suffixes with an equal start.  Each
indexed suffix stands for a stretch of neighbouring windows and carries a hash of that stretch.

A new batch is sorted into an array of its own and scanned against the arrays that are there;
arrays of equal rank are then merged, as in a binary counter.  Only suffixes whose start turned up
in such a scan, or twice in a batch, are looked at again.  Stretches that occur twice are repeated
as a whole.  Where only the start is equal, the windows of the stretches are compared one by one: in one task,
or, where very many different stretches share the start, by counting each window over all tasks.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shingles import mixed
from marketlens.llm.texts import map_texts
from marketlens.operators.joins import lookup_join
from marketlens.session import scratch_path

LENGTH = 200
_START = 32
_LARGE = 20_000


def stretches(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The indexed suffixes of a text: ``first`` and ``last`` window they stand for, start and its hash."""
    starts = len(data) - length + 1
    if starts < 1:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    raw = np.frombuffer(data, np.uint8)
    eight = np.lib.stride_tricks.as_strided(raw, (len(data) - 7, 8), (1, 1)).copy().view(np.uint64)[:, 0]
    places = len(data) - _START + 1
    hashes = np.zeros(places, np.uint64)
    for k in range(0, _START, 8):
        hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + eight[k:k + places])
    # smallest hash in each window, ties to the left: running minima from both ends of fixed blocks
    width = length - _START + 1
    order = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(places, dtype=np.uint64)
    blocks = np.append(order, np.full(-places % width, np.uint64(2**64 - 1))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    return first, np.append(first[1:] - 1, starts - 1), chosen[first], hashes[chosen[first]]


def suffixes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The indexed suffixes of ``docs`` (``id``, ``text``): ``start`` and ``stretch`` hashes, and where."""
    def run(batches):
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                first, last, at, starts = stretches(data, length)
                whole = [xxhash.xxh3_64_intdigest(data[a:b + length], int(c - a)) for a, b, c in zip(first, last, at)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(starts.astype(np.int64)), pa.array(np.array(whole, np.uint64).astype(np.int64)), pa.array([doc] * len(at), pa.int64()),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], names=["start", "stretch", "id", "first", "last"])

    return docs.select("id", "text").mapInArrow(run, "start bigint, stretch bigint, id bigint, first int, last int")


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` kept as Parquet in the shared folder, so that later steps don't compute them again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class IndexFamily:
    """Sorted arrays of the starts of indexed suffixes; the k-th holds 2**k batches or is absent."""

    def __init__(self):
        self.levels: dict[int, DataFrame] = {}

    def add(self, batch: DataFrame) -> DataFrame:
        """Take in the suffixes of a batch; returns each ``start`` among them that isn't the first of its kind.

        The batch's array is merged with those of equal rank after it was scanned against every level.
        """
        counted = _written(batch.groupBy("start").agg(F.count("*").alias("n")).sortWithinPartitions("start"), "batch")
        rows, rank = counted.select("start"), 0
        found = counted.filter("n > 1").select("start")
        for level in self.levels.values():
            found = found.unionByName(rows.join(level.hint("merge"), "start", "left_semi"))
        found = _written(found.distinct(), "matches")
        while rank in self.levels:
            rows, rank = rows.unionByName(self.levels.pop(rank)), rank + 1
        self.levels[rank] = _written(rows.distinct().sortWithinPartitions("start"), f"suffixes-{rank}") if rank else rows
        return found


def _pieces(places: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The bytes of the stretches in ``places`` (``start``, ``n``, ``id``, ``first``, ``last``), one row each."""
    by_text = places.groupBy("id").agg(F.collect_list(F.struct("start", "n", "first", "last")).alias("places"))

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode("utf-8", "surrogatepass")
                p = row["places"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["start"] for x in p], pa.int64()), pa.array([x["n"] for x in p], pa.int64()),
                     pa.array([row["id"]] * len(p), pa.int64()), pa.array([x["first"] for x in p], pa.int32()),
                     pa.array([data[x["first"]:x["last"] + length] for x in p], pa.binary())],
                    names=["start", "n", "id", "first", "bytes"])

    return docs.join(by_text, "id").mapInArrow(cut, "start bigint, n bigint, id bigint, first int, bytes binary")


def _joined(found) -> pa.RecordBatch:
    """Windows (``id``, ``a``, ``b``) with those that follow each other and touch made one."""
    rows = []
    for doc, a, b in found:
        if rows and rows[-1][0] == doc and rows[-1][1] <= a <= rows[-1][2]:
            rows[-1][2] = max(b, rows[-1][2])
        else:
            rows.append([doc, a, b])
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["id", "a", "b"])


def _compared_by_start(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows of ``pieces``; all pieces of a start are compared in one task."""
    def repeated(held):
        hashes = np.concatenate([h for _, _, h in held])
        values, counts = np.unique(hashes, return_counts=True)
        many = counts[np.searchsorted(values, hashes)] > 1
        done = 0
        for doc, first, own in held:
            here = many[done:done + len(own)]
            done += len(own)
            if doc is not None:
                for k in np.flatnonzero(here):
                    yield doc, int(k) + first, int(k) + first + length

    def compare(batches):
        here, held = None, []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["start"] != here:
                    if len(held) > 1:
                        found += repeated(held)
                    here, held = row["start"], []
                data = row["bytes"]
                own = np.array([xxhash.xxh3_64_intdigest(data[k:k + length]) for k in range(len(data) - length + 1)], np.uint64)
                held.append((row["id"] if row["n"] == 1 else None, row["first"], own))
            yield _joined(found)
        if len(held) > 1:
            yield _joined(repeated(held))

    return pieces.repartition("start").sortWithinPartitions("start").mapInArrow(compare, "id bigint, a bigint, b bigint")


def _compared_by_window(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows of ``pieces``, counted one by one, so that no task holds the pieces of a start."""
    def split(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data, count = row["bytes"], len(row["bytes"]) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh3_128_digest(data[k:k + length]) for k in range(count)], pa.binary()),
                     pa.array([row["n"]] * count, pa.int64()), pa.array([row["id"]] * count, pa.int64()),
                     pa.array([row["first"]] * count, pa.int32()), pa.array(range(row["first"], row["first"] + count), pa.int32())],
                    names=["window", "n", "id", "first", "at"])

    def runs(batches):
        for batch in batches:
            yield _joined((doc, a, a + length) for doc, places in zip(*(c.to_pylist() for c in batch.columns)) for a in places)

    windows = pieces.mapInArrow(split, "window binary, n bigint, id bigint, first int, at int")
    repeated = _written(windows.groupBy("window").agg(F.count("*").alias("times")).filter("times > 1").select("window"), "windows")
    # copied stretches are repeated as a whole already
    found = lookup_join(windows.filter("n = 1").drop("n"), repeated, "window")
    return found.groupBy("id", "first").agg(F.sort_array(F.collect_list("at")).alias("at")).select("id", "at").mapInArrow(
        runs, "id bigint, a bigint, b bigint")


def _single_windows(counts: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Repeated windows (``id``, ``a``, ``b``) of stretches that are not repeated as a whole.

    ``counts`` has one row per different stretch of the starts to compare, with a place where it lies.
    """
    open_ = counts.select("start", "kinds", "n", "place.*")
    few, many = open_.filter(F.col("kinds") <= _LARGE), open_.filter(F.col("kinds") > _LARGE)
    found = _compared_by_start(_pieces(few, docs, length), length)
    if many.isEmpty():
        return found
    return found.unionByName(_compared_by_window(_written(_pieces(many, docs, length), "pieces"), length))


def repeated_passages(docs: DataFrame, length: int = LENGTH, batches: int = 4) -> DataFrame:
    """``doc_id``, ``text`` and ``passages`` of each row: the bytes that repeated strings cover.

    A string of ``length`` bytes is repeated if it also starts anywhere else, in the same or
    another document.  ``passages`` lists the start and end of each maximal run of such bytes in
    the UTF-8 text, one after the other.  Null texts count as empty and short texts have none.
    ``doc_id`` identifies a text, and a row that occurs twice is repeated as a whole; rows
    without one take no part.  The corpus goes through the index in ``batches`` batches.
    """
    named = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    indexed = _written(suffixes(named.filter("id is not null"), length), "suffixes")  # read for every batch, and at the end
    family = IndexFamily()
    matches = [family.add(indexed.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == k)) for k in range(batches)]

    # suffixes with a start of their own are done with; what is joined is written first, so that the join can split a common start
    shared = _written(reduce(DataFrame.unionByName, matches).distinct(), "shared")
    marked = _written(indexed.join(shared, "start"), "marked")
    counts = _written(marked.groupBy("start", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("place")), "counts")
    # where all stretches of a start have copies, nothing is left to compare
    differing = _written(counts.groupBy("start").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter(
        "kinds > 1 and least = 1").drop("least"), "differing")
    whole = marked.join(counts.filter("n > 1").select("start", "stretch"), ["start", "stretch"]).select(
        "id", F.col("first").cast("bigint").alias("a"), (F.col("last") + length).cast("bigint").alias("b"))
    # both joins with the texts read the same shuffle
    texts = named.filter("id is not null")
    found = whole.unionByName(_single_windows(counts.join(differing, "start"), texts, length)).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("a", "b"))).alias("found"))
    unnamed = named.filter("id is null").withColumn("found", F.lit(None).cast(found.schema["found"].dataType))

    def merge(found):
        runs: list[int] = []
        for span in found or ():
            if runs and span["a"] <= runs[-1]:
                runs[-1] = max(runs[-1], span["b"])
            else:
                runs += [span["a"], span["b"]]
        return (runs,)

    return map_texts(texts.join(found, "id", "left").unionByName(unnamed), lambda: merge, {"passages": "array<bigint>"}, inputs=("found",), drop=("found",)).withColumnRenamed(
        "id", "doc_id")


def digest_of_rest(text: str, passages: list[int]) -> tuple[int, int, int, str]:
    """Bytes of a text, bytes and number of its passages, and the SHA-256 of what they leave."""
    data = text.encode("utf-8", "surrogatepass")
    ends = [0, *passages, len(data)]
    rest = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
    return len(data), len(data) - len(rest), len(passages) // 2, hashlib.sha256(rest).hexdigest()
