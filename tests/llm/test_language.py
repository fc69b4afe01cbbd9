from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import language

EN = "the cat sat on the mat and then the other cat went to the house with the dog "
DE = "die Katze und der Hund gehen nicht in das Haus weil die Tür geschlossen ist "


def by_hand(text, size):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = " " + " ".join(words) + " "
    counts = Counter(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    counts.pop(" ")
    value = lambda g: sum(ord(c) << 21 * k for k, c in enumerate(reversed(g)))
    return [value(g) for g in sorted(counts, key=lambda g: (-counts[g], value(g)))[:size]]


def test_ranks_equal_a_count_by_hand():
    for text in (EN, DE, "a", "A--b  c1d", EN * 30):
        assert language.most_frequent(*language.ngram_counts(text), 50).tolist() == by_hand(text, 50)


def test_held_out_texts_get_their_language(documents):
    rows = [(" ".join(t.split()[i % 5:] * (1 + i % 3)), lang, None) for i in range(20) for t, lang in ((EN, "en"), (DE, "de"))]
    docs = documents(rows + [("text without a label", None, None), (None, "en", None)])
    profiles = language.learn_profiles(docs.filter("doc_id % 4 != 0"))
    assert sorted(profiles) == ["de", "en"]
    found = language.identify(docs, profiles).filter("doc_id < 40 and doc_id % 4 = 0").collect()
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found)


def test_odd_texts_and_clashing_columns(documents):
    docs = documents([None, "", "½ ② 123 !!", "x" * 300_000]).withColumn("SCORE", F.lit("mine")).withColumn("extra", F.lit(1))
    found = language.identify(docs, {"en": by_hand(EN, 100)})
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "extra", "lang_pred", "score"]
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_empty_table(documents):
    docs = documents([])
    assert language.learn_profiles(docs) == {}
    assert language.identify(docs, {}).count() == 0


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark, documents):
    kept = corpus_pipeline.identified(spark, documents([EN, DE, "漢字", "123 !!", "", None]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
