import random
import re
import zlib
from collections import Counter

from marketlens.llm import spelling

WORDS = "word string, n bigint"


def near(a, b):
    """True if one insertion, deletion or replacement turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(counts, times=10):
    forms, found = {}, {}
    for word, n in counts.items():
        close = sorted((-m, other) for other, m in counts.items() if near(word, other))
        forms[word] = close[0][1] if close and -close[0][0] >= times * n else None
        found[word] = (forms[word], n, len(close), -close[0][0] if forms[word] else None)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (found[word][0], root, *found[word][1:])
    return found


def got(table):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in table.collect()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(3, 12)))
        counts[word] = rng.choice([2, 30, 400, 5000])
        for _ in range(6):
            at = rng.randrange(len(word))
            other = rng.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "é" + word[at + 1:]])
            counts.setdefault(other, rng.choice([2, 30, 400]))
    table = spelling.variants(spark.createDataFrame(list(counts.items()), WORDS))
    assert got(table) == by_hand(counts)


def test_a_group_of_several_blocks_loses_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_TILE", 7)
    counts = {f"common{a}{b}ending": 2 for a in "abcdefgh" for b in "abcdefgh"}
    counts["commonaending"] = 90
    assert got(spelling.variants(spark.createDataFrame(list(counts.items()), WORDS))) == by_hand(counts)


def test_words_of_whole_texts(spark, documents):
    texts = [None, "", "1 2", "Über-maßen STRASSENBAHN straßenbahn, strassenbahn", "x" * 60_000, "strassenbahn " * 300, "Strassenbahn×naïveté"]
    docs = documents(texts * 12)
    counts = Counter()
    for key, text in enumerate(texts * 12):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for run in re.findall("[A-Za-zÀ-ÿ]+", lowered):
            draw = zlib.crc32(f"{key}:{run}".encode())
            at = draw % len(run)
            counts[run[:at] + run[at + 1:] if draw % 31 == 0 else run] += 1
    expected = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    words = spelling.vocabulary(spelling.with_slips(spelling.runs(docs)))
    assert {r.word: r.n for r in words.collect()} == expected and len(expected) > 3
    assert got(spelling.variants(words)) == by_hand(expected)
    assert spelling.variants(spelling.vocabulary(spelling.with_slips(spelling.runs(documents([]))))).count() == 0
