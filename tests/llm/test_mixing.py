from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import mixing


def test_targets_share_all_words_and_stop_at_three_times_the_size():
    sizes = {"b": 100, "a": 10, None: 1000, "empty": 0}
    targets = mixing.source_targets(sizes)
    # weights by name: a 5, b 2, empty 1, null 5
    assert targets["a"] == 30 and targets["empty"] == 0
    assert targets["b"] == 300
    assert targets[None] == pytest.approx(1110 - 330)


def test_targets_of_no_or_wordless_sources():
    assert mixing.source_targets({}) == {}
    assert mixing.source_targets({"a": 0}) == {"a": 0.0}


def test_words_taken_come_near_the_targets(documents):
    rows = [("w " * (1 + i % 37), None, "hot" if i % 3 else f"s{i % 2}") for i in range(3000)] + [(None, None, None), ("", None, "s0")]
    plan = mixing.plan_copies(documents(rows), ["doc_id", "source"]).collect()
    assert sorted(r.doc_id for r in plan) == list(range(3002))
    taken = Counter()
    for r in plan:
        assert r.size == len((rows[r.doc_id][0] or "").split()) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for source, target in {(r.source, r.target) for r in plan}:
        assert abs(taken[source] - target) <= 37


def test_equal_texts_and_reruns(documents):
    docs = documents([("same words here", None, "a")] * 50 + [("other", None, "b")] * 10)
    once, again = (sorted(mixing.plan_copies(docs, ["doc_id"]).collect()) for _ in range(2))
    assert once == again


def test_mix_repeats_whole_rows_and_keeps_columns(documents):
    docs = documents([("one two", "en", "a"), ("three", "en", "b")] * 20).withColumn("size", F.lit("own")).withColumn("copies", F.lit(None).cast("int"))
    copies = {r.doc_id: r.copies for r in mixing.plan_copies(docs, ["doc_id"]).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert Counter(r.doc_id for r in rows) == Counter({k: v for k, v in copies.items() if v})
    assert {r["size"] for r in rows} == {"own"}


def test_empty_table(documents):
    docs = documents([])
    assert mixing.plan_copies(docs, ["doc_id"]).count() == 0
    assert mixing.mix(docs).count() == 0
