"""Identify languages by the ranks of their most frequent character n-grams.

A profile lists a language's most frequent n-grams of one to three letters, most frequent
first.  A document gets the same kind of list from its whole text; its distance to a language
adds up how far each n-gram is out of place in that language's profile, and the nearest language
wins.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import in_slices, map_texts, sample_about

UNKNOWN = "und"
PROFILE_SIZE = 400
_NO_LETTERS = re.compile(r"[\W\d_]+")
_BITS = 21  # of a code point; three of them fit one signed 64-bit integer
_SPACE = 32


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, as integers, and their counts.

    Text is lower-cased; each run of other characters than letters counts as one space, which
    marks a word's start or end but is no n-gram by itself.
    """
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not words.replace(" ", "").isalpha():  # signs such as a half or a circled two are word characters, but no letters
        words = " ".join("".join(c if c.isalpha() else " " for c in words).split())
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    c = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    pairs = (c[:-1] << _BITS) | c[1:]
    return np.unique(np.concatenate([c[c != _SPACE], pairs, (pairs[:-1] << _BITS) | c[2:]]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties to the smaller integer."""
    if len(grams) > size:
        enough = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= enough], counts[counts >= enough]
    return grams[np.lexsort((grams, -counts))][:size]


def learn_profiles(labelled: DataFrame, training_rows: int = 40_000, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profiles from about ``training_rows`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows with a null ``lang`` or text teach nothing.  Only the profiles reach the driver.
    """
    rows = sample_about(labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()), training_rows)

    def count(parts):
        # one sum per language and task, so that neither the shuffle nor the task holds counts of single documents
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in parts:
            texts = {lang: [so_far] for lang, so_far in sums.items()}
            for lang, text in zip(part.column(0).to_pylist(), part.column(1)):
                texts.setdefault(lang, []).append(ngram_counts(text.as_py()))
            for lang, found in texts.items():
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                sums[lang] = grams, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)
        for lang, (grams, n) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"])

    counts = rows.select("lang", "text").mapInArrow(in_slices(count), "lang string, gram bigint, n bigint")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in totals.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


class RankOrder:
    """Out-of-place distances to a set of profiles."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for lang in self.langs for g in profiles[lang]], np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)
        for k, lang in enumerate(self.langs):
            self.places[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: how much nearer than the largest possible distance.

        Equal distances go to the language that sorts first.  ``und`` with score 0 if the text is
        null or has no letter, or if no language was learned.
        """
        found = most_frequent(*ngram_counts(text), self.size)
        if not len(found) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, found)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != found)] = len(self.grams)
        places = self.places[at]
        out = np.where(places < 0, self.size, np.abs(places - np.arange(len(found))[:, None]))
        distance = out.sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.size * len(found)))


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from each whole text."""
    return map_texts(docs, lambda: RankOrder(profiles, size), {"lang_pred": "string", "score": "double"})
