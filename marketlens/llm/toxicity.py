"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of words that mark toxic texts is learned from labelled texts.  Trees then learn from
lexicon density, nearness of such words to a second-person pronoun, and rates of capitals,
emphatic punctuation and obfuscated spellings.  They see each training text through a lexicon
from the other half of the sample, so that they learn how far to trust one.  An isotonic curve,
fitted on texts that the trees have not seen, turns their output into a probability.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import map_texts, sample_about
from marketlens.session import checkpoint_dir

FEATURES = ("lexicon_density", "lexicon_words", "near_you", "capitals", "emphasis", "obfuscated")
# second-person pronouns in English, French, German and Spanish
SECOND_PERSON = frozenset("you your yours you're u tu te toi ton ta tes vous votre vos du dich dir dein deine "
                          "ihr euch euer sie tú ti tus usted ustedes vosotros".split())
_WORD = re.compile(r"\S+")
_INNER = re.compile(r"[^\w\s]|_")
_EMPHASIS = re.compile(r"[!?*#$%&]")
_SWAPPED = re.compile(r"[0-9@$!*._-]")
_CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
# digits and signs written in place of letters
_LETTERS = str.maketrans("013457@$!", "oieastasi")
_NEAR = 6


def bare(word: str) -> str:
    """The word in lower case without any punctuation."""
    return _INNER.sub("", word.lower())


def features(text: str | None, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a whole text; all 0 for null or blank texts."""
    words = (text or "").split()
    if not words:
        return (0.0,) * len(FEATURES)
    hits, pronouns, hidden, seen = [], [], 0, set()
    plain = _INNER.sub("", text.lower()).split()
    aligned = len(plain) == len(words)
    for i, word in enumerate(plain if aligned else map(bare, words)):
        if word in lexicon:
            hits.append(i)
            seen.add(word)
        elif word in SECOND_PERSON:
            pronouns.append(i)
    if _SWAPPED.search(text):
        for i, word in enumerate(words):
            if len(word) < 40 and not word.isalpha() and bare(word) not in lexicon:
                guess = _INNER.sub("", word.lower().strip(".,;:!?\"'()").translate(_LETTERS))
                if guess in lexicon:
                    hits.append(i)
                    seen.add(guess)
                    hidden += 1
    near = 0
    if hits and pronouns:
        close = {p + d for p in pronouns for d in range(-_NEAR, _NEAR + 1)}
        near = sum(h in close for h in hits)
    n = len(words)
    return (len(hits) / n, math.log1p(len(seen)), near / n, len(_CAPITAL.findall(text)) / len(text),
            len(_EMPHASIS.findall(text)) / len(text), hidden / n)


def learn_lexicon(rows: DataFrame, size: int = 500, least: int = 4) -> frozenset[str]:
    """Up to ``size`` words that mark toxic texts: in ``least`` toxic texts or more, and at least
    eight times as frequent there as elsewhere by the lower end of a rough confidence band."""
    words = F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\s]|_", ""), r"\s+"))
    by_word = rows.select("toxic", F.explode(words).alias("word")).filter("word != ''").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).filter(F.col("bad") >= least)
    n = rows.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    if not n["bad"] or not n["good"]:
        return frozenset()
    odds = F.log((F.col("bad") + 0.5) / (n["bad"] + 1)) - F.log((F.col("good") + 0.5) / (n["good"] + 1))
    low = odds - F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    top = by_word.select("word", low.alias("low")).filter(F.col("low") >= math.log(8)).orderBy(F.desc("low"), "word")
    return frozenset(r["word"] for r in top.limit(size).collect())


class ToxicityModel:
    """A lexicon, trees over ``FEATURES`` and an isotonic curve; or one constant score."""

    def __init__(self, lexicon=frozenset(), trees=None, curve=None, constant: float = 0.0):
        self.lexicon, self.trees, self.curve, self.constant = lexicon, trees, curve, constant

    def with_features(self, docs: DataFrame) -> DataFrame:
        lexicon = self.lexicon
        return map_texts(docs, lambda: lambda text: features(text, lexicon), dict.fromkeys(FEATURES, "double"),
                         drop=("text",))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` without ``text``, with ``score`` from 0 to 1 (replacing a column of that name)."""
        kept = [c for c in docs.columns if c.lower() not in {"text", "score"}]
        if self.trees is None:
            return docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(self.constant).alias("score"))
        boxed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "text")
        scored = self.curve.transform(_raw(self.trees, self.with_features(boxed)))
        return scored.select("row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def _raw(trees, rows: DataFrame) -> DataFrame:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return trees.transform(vectors).withColumn("margin", vector_to_array("probability")[1])


def train(docs: DataFrame, labels: DataFrame, training_rows: int = 12_000, seed: int = 7) -> ToxicityModel:
    """Learn from about ``training_rows`` labelled documents at most.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null
    labels and texts teach nothing, and a document labelled both ways counts as toxic).  Without
    examples of both kinds every text gets the score of the only kind, or 0.
    """
    checkpoint_dir(docs.sparkSession)
    chosen = sample_about(labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()), training_rows)
    chosen = chosen.groupBy("doc_id").agg(F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
    # the sample's size is bounded by training_rows, whatever the tables hold
    rows = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(10))).checkpoint()
    counts = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return ToxicityModel(constant=float(counts.get(1, 0) > 0))
    halves = rows.filter("part < 5"), rows.filter("part >= 5")
    crossed = [ToxicityModel(learn_lexicon(other)).with_features(half) for half, other in (halves, halves[::-1])]
    table = crossed[0].unionByName(crossed[1]).repartition(4).checkpoint()
    fit, check = table.filter("part not in (4, 8, 9)"), table.filter("part in (4, 8, 9)")
    if any(part.select("toxic").distinct().count() < 2 for part in (fit, check)):
        fit = check = table  # a handful of examples: both steps need all of them
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=seed).fit(vectors.transform(fit))
    curve = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="calibrated").fit(_raw(trees, check))
    return ToxicityModel(learn_lexicon(rows), trees, curve)
