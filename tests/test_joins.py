"""Lookup joins give the same rows whether the lookup side is broadcast or salted."""

from __future__ import annotations

from marketlens.operators.joins import lookup_join


def test_broadcast_and_salted_paths_agree(spark):
    facts = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)],
                                  "id long, key string")
    dim = spark.createDataFrame([("hot", "A"), ("k0", "B"), ("k3", "C"), ("k6", None)], "key string, label string")
    for how in ("inner", "left"):
        broadcast = sorted(map(tuple, lookup_join(facts, dim, "key", how).collect()), key=str)
        salted = sorted(map(tuple, lookup_join(facts, dim, "key", how, broadcast_bytes=0, salt_buckets=5).collect()),
                        key=str)
        expected = sorted(map(tuple, facts.join(dim, "key", how).collect()), key=str)
        assert broadcast == salted == expected
