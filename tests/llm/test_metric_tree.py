import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import metric_tree

VECTORS = "vec_id bigint, vector array<double>"


def by_hand(rows, query, k):
    good = {i: v for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    if query not in good:
        return []
    scores = [(-sum(int(a) * int(b) for a, b in zip(v, good[query])), i) for i, v in good.items() if i != query]
    return [(n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]


def check(spark, rows, every, k):
    found = {}
    for r in metric_tree.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % every == 0, k).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for query in {i for i, _ in rows if i % every == 0}:
        assert sorted(found.get(query, [])) == by_hand(rows, query, k), query


@pytest.mark.parametrize("sort", ["even", "clusters", "lengths", "copies"])
def test_equals_brute_force_over_many_trees(spark, monkeypatch, sort):
    monkeypatch.setattr(metric_tree, "TREE_ROWS", 150)
    monkeypatch.setattr(metric_tree, "PAGE_ROWS", 16)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 6)) * 100
    if sort == "clusters":
        x = x[rng.integers(0, 12, 900)] + rng.normal(size=x.shape)
    elif sort == "lengths":
        x *= np.exp(rng.normal(size=(900, 1)) * 2)
    elif sort == "copies":
        x[rng.random(900) < 0.5] = x[0]
    check(spark, [(i, v.tolist()) for i, v in enumerate(np.floor(x))], 9, 10)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 1.0]),
            (6, []), (7, [3.0]), (8, [-5.0, 1.0, 9.0]), (9, [2.0 ** 40, 1.0]), (10, [2.0 ** 20, 3.0])]
    check(spark, rows, 1, 3)
    check(spark, rows[:1], 1, 3)
    repeated = spark.createDataFrame(rows[:1] * 2 + rows[7:] * 2, VECTORS).withColumn("score", F.lit("x"))
    assert metric_tree.top_k(repeated, F.col("vec_id") == 0, 9).count() == 4
    assert metric_tree.top_k(spark.createDataFrame([], VECTORS), F.lit(True), 3).count() == 0
