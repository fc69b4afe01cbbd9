import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import neighbours

VECTORS = "vec_id bigint, embedding array<float>"


def by_hand(rows, query, k):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    if query not in good:
        return []
    return sorted(((-float(v @ good[query]), i) for i, v in good.items() if i != query))[:k]


def test_few_odd_rows_are_searched_exactly(spark):
    rows = [(i, [float(i % 3), 1.0, 0.5 * i]) for i in range(12)] + [(12, None), (13, [0.0, 0.0, 0.0]), (14, [1.0, float("nan"), 0.0]), (15, [1.0, None, 0.0])]
    rows += [(20 + i, [3.0, 1.0, 0.25]) for i in range(9)]
    found = neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0, k=5).collect()
    for query in range(0, 30, 2):
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [(i, pytest.approx(-s)) for s, i in by_hand(rows, query, 5)] == [(i, s) for _, i, s in mine]
    assert neighbours.nearest(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_recall_against_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(1500, 24)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0, k=10).collect()
    hits = sum(r.vec_id in {i for _, i in by_hand(rows, r.query_id, 10)} for r in found)
    assert len(found) == 300 and hits >= 270


@pytest.mark.parametrize("sort", ["one much longer", "near copies", "groups of near copies", "groups of mixed lengths"])
def test_recall_where_products_differ_little(spark, monkeypatch, sort):
    # small cells, parts and entries, so that the graph has to carry the walk
    for name, value in {"CELL_ROWS": 32, "PART_ROWS": 400, "ENTRIES": 256}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 24))
    if sort == "near copies":
        x = x[0] + 0.001 * x
    elif sort == "one much longer":
        x[7] *= 300
    else:
        x = x[np.arange(1500) % 25] + 0.01 * rng.normal(size=x.shape)
        if sort == "groups of mixed lengths":
            x *= np.exp(rng.normal(size=(1500, 1)))
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    found = neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, k=20).collect()
    hits = sum(r.vec_id in {i for _, i in by_hand(rows, r.query_id, 20)} for r in found)
    print(sort, hits / 1500)
    assert len(found) == 1500 and hits >= 1350
