import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm import near_duplicates as nd
from marketlens.llm.components import connected


def by_hand(texts, percent, words):
    def shingles(text):
        parts = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def corpus(seed):
    """Texts with copies, chains of small edits and texts that share half their words."""
    rng = random.Random(seed)
    texts = [None, "", "One", "one", "two words", "a b c", "A B C", "c b a"]
    for size in (30, 80, 200):
        for _ in range(6):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            for _ in range(14):
                texts.append(" ".join(base))
                if rng.random() < 0.2:
                    base = base[:size // 2] + [f"w{rng.randrange(5000)}" for _ in range(size // 2)]
                elif rng.random() < 0.8:
                    base[rng.randrange(len(base))] = f"w{rng.randrange(5000)}"
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity, words", [(0.85, 3), (0.8, 5)])
def test_groups_equal_a_comparison_of_all_pairs(documents, similarity, words):
    texts = corpus(words)
    found = nd.near_duplicates(documents(texts), similarity, words).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == by_hand(texts, round(similarity * 100), words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_large_group_of_texts_that_are_not_all_linked(documents):
    rng = random.Random(3)
    base, texts = [f"w{i}" for i in range(120)], []
    for _ in range(300):
        words = list(base)
        for at in rng.sample(range(120), rng.randrange(9)):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    found = nd.near_duplicates(documents(texts), 0.85, 3).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [g for _, g in by_hand(texts, 85, 3)]


def test_keep_one_keeps_columns_and_odd_rows(documents):
    docs = documents(["a b c d e f", "a b c d e f", None, "", "other text"]).withColumn("kept", F.lit("own")).withColumn("same", F.lit(1))
    kept = nd.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert nd.keep_one(documents([])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    links = chain + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (200, 201), (201, 202), (202, 200), (None, 5)]
    rows = connected(spark.createDataFrame(links, "x bigint, y bigint")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200, 202: 200}


def test_small_tables_of_links_make_few_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = connected(spark.createDataFrame([(i, i + 1) for i in range(20)], "a bigint, b bigint"))
        assert found.rdd.getNumPartitions() == 1
        assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 21)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
