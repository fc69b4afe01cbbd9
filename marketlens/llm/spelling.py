"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Two words are near exactly if their common prefix and their common suffix together reach the longer
length minus one.  Whatever the edit, it falls into one of a few segments of the longer word and
leaves all others alone, so near words meet under a key made of the rest.  Words under one key stand in
padded matrices of code points, from the left and from the right, and blocks of these matrices are
compared with each other as a whole.  Only near pairs leave a task.  A large group is dealt out
in several blocks, so that no task holds it.

A word's form is the near word that occurs most often, if it is far more frequent.  Frequency
grows with every step from word to form, so the forms end at a root.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

RUN = "[a-z\\u00C0-\\u00FF]+"
SEGMENTS = 4
_TILE = 512
_TILE_CELLS = 1 << 18


def runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run`` for each maximal run of letters in the whole texts, A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(RUN), F.lit(0))).alias("run"))


def with_slips(found: DataFrame, every: int = 31) -> DataFrame:
    """``found`` with ``word``: the run, or, for one in ``every`` runs of a document, the run less one character.

    Which run and which character depend on the document's id and the run alone; a run without an id is left as it is.
    """
    draw, size = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("run"))), F.length("run")
    at = (draw % size).cast("int")
    shorter = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    return found.withColumn("word", F.when(draw % every == 0, shorter).otherwise(F.col("run")))


def vocabulary(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for long enough words that occur often enough."""
    return words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _keys(word: Column) -> Column:
    """The groups in which a word may meet near ones: ``key``, the longer length ``longest``, and the edit's segment ``low`` to ``high``.

    The word may be the longer one or lack one character of it, so it has keys for both lengths.
    """
    size, found = F.length(word), []
    for extra in (0, 1):
        longest = size + extra
        for k in range(SEGMENTS):
            low, high = (F.floor(longest * i / SEGMENTS).cast("int") for i in (k, k + 1))
            rest = F.concat(F.substr(word, F.lit(1), low), F.lit(" "), F.substr(word, size - (longest - high) + 1))
            found.append(F.struct(F.xxhash64(rest, longest, F.lit(k)).alias("key"), longest.alias("longest"), low.alias("low"), high.alias("high")))
    return F.array(*found)


def _matrix(words: list[str], width: int, from_right: bool) -> np.ndarray:
    """Code points of the words, one row each; places beyond a word hold 0."""
    padded = [w.rjust(width, "\0") if from_right else w.ljust(width, "\0") for w in words]
    return np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).reshape(len(words), width)


def near_in_blocks(one: list[str], other: list[str], longest: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both blocks of near words of which the longer has ``longest`` characters.

    Only pairs whose common prefix ends in ``low`` to ``high - 1`` count, so each pair comes from one segment.
    """
    def common(from_right: bool) -> np.ndarray:
        a, b = (_matrix(words, longest, from_right) for words in (one, other))
        same = a[:, None, :] == b[None, :, :]
        if from_right:
            same = same[:, :, ::-1]
        return np.where(same.all(axis=2), longest, np.argmin(same, axis=2))

    prefix, suffix = common(False), common(True)
    sizes = [np.array([len(w) for w in words]) for words in (one, other)]
    full = np.maximum.outer(*sizes) == longest
    return np.nonzero(full & (prefix < longest) & (prefix + suffix >= longest - 1) & (low <= prefix) & (prefix < high))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of near words of ``words`` (``word`` and its count ``n``)."""
    keyed = words.select("word", "n", F.explode(_keys(F.col("word"))).alias("k")).select("word", "n", "k.*")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    # a block has fewer rows where words are long
    rows = F.greatest(F.lit(1), F.least(F.lit(_TILE), F.floor(F.lit(_TILE_CELLS) / F.col("longest"))))
    blocks = F.ceil(F.col("members") / rows).cast("int")
    dealt = keyed.join(sizes, "key").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    meets = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = meets.select("key", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"),
                         "block", "longest", "low", "high", "word", "n")

    def compared(at, held):
        _, a, b, longest, low, high = at
        one = [(w, n) for block, w, n in held if block == a]
        other = one if a == b else [(w, n) for block, w, n in held if block == b]
        if not one or not other or len(held) < 2:
            return
        for start in range(0, len(one), 64):
            part = one[start:start + 64]
            for i, j in zip(*near_in_blocks([w for w, _ in part], [w for w, _ in other], longest, low, high)):
                yield part[i][0], *other[j]
                if a != b:
                    yield other[j][0], *part[i]

    def run(batches):
        at, held = None, []
        for batch in batches:
            out = []
            columns = [c.to_pylist() for c in batch.columns]
            for key, a, b, block, longest, low, high, word, n in zip(*columns):
                if (key, a, b, longest, low, high) != at:
                    if at:
                        out += compared(at, held)
                    at, held = (key, a, b, longest, low, high), []
                held.append((block, word, n))
            yield _pairs(out)
        if at:
            yield _pairs(list(compared(at, held)))

    order = ["key", "a", "b", "longest", "low", "high"]
    return tiles.repartition("key", "a", "b").sortWithinPartitions(*order).mapInArrow(run, "word string, near string, near_n bigint")


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                      names=["word", "near", "near_n"])


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with ``root``, the word that ends the chain of forms; every round doubles the steps taken."""
    words = forms.withColumn("root", F.coalesce("form", "word")).checkpoint()
    while True:
        ahead = words.filter("root != word").select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = words.join(ahead, "root", "left")
        if moved.filter("further IS NOT NULL").isEmpty():
            return words
        words = moved.withColumn("root", F.coalesce("further", "root")).drop("further").checkpoint()


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``words``.

    ``words`` has one row for each different ``word`` with its count ``n``; other columns don't matter, and an
    empty table gives an empty one.  ``form`` is the near word with the largest count (the first in code-point
    order of several) if that is at least ``times`` the word's own, else null.  A word without a form is its own root.
    """
    checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first"))
    far_more = -F.col("first.less") >= F.col("n") * times
    forms = words.join(best, "word", "left").select(
        "word", F.when(far_more, F.col("first.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(far_more, -F.col("first.less")).alias("form_n"))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
