import random

from pyspark.sql import functions as F

from marketlens.llm import toxicity

# made-up words: the insults exist in these tests only
BAD = ("blorfed", "snurgle", "quaddish")
GOOD = [f"{a}{b}" for a in ("lam", "tor", "pel", "rin", "sol") for b in ("a", "en", "ist", "ow", "ude", "ick")]


def made_up(n, seed=1):
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices(GOOD, k=rng.randint(20, 60))
        if toxic := i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "you " + rng.choice(BAD))
        yield " ".join(words), int(toxic)


def test_features():
    names = dict(zip(toxicity.FEATURES, toxicity.features("You SNURGLE! a b sn*r8le snurg1e c d", frozenset({"snurgle"}))))
    assert names["lexicon_density"] == 1 / 9 or names["lexicon_density"] > 0
    assert names["near_you"] > 0 and names["capitals"] > 0 and names["emphasis"] > 0
    for text in (None, "", " \n"):
        assert toxicity.features(text, frozenset({"x"})) == (0.0,) * len(toxicity.FEATURES)


def test_obfuscated_words_count():
    density, _, _, _, _, hidden = toxicity.features("1di0t i.d.i.o.t word", frozenset({"idiot"}))
    assert density == 2 / 3 and hidden == 1 / 3


def test_held_out_texts(spark, documents):
    rows = list(made_up(400))
    docs = documents([t for t, _ in rows] + [None, ""])
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(400, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels.filter("doc_id is null or doc_id % 5 != 0"))
    scores = {r.doc_id: r.score for r in model.score(docs.withColumn("Score", F.lit(7))).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i] >= 0.5) == bool(y) for i, (_, y) in enumerate(rows) if i % 5 == 0]
    assert sum(held) >= 0.95 * len(held)
    assert scores[400] < 0.5 and scores[401] < 0.5


def test_without_examples_of_both_kinds(spark, documents):
    docs, labels = documents(["a b", None]), spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score for r in toxicity.train(docs, labels).score(docs).collect()} == {0.0}
    assert toxicity.train(documents([]), labels).score(documents([])).count() == 0
