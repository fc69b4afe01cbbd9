"""Per-key ordered helpers against brute force, and attribution on a worked example."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.operators import attribution
from marketlens.operators.sequences import first_n_per_key, with_previous


def test_with_previous_matches_lag(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "hot", "hot", "hot"]), rng.randint(0, 400), i, rng.choice("xyz")) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v string")
    got = {(r.k, r.id): r.prev_v for r in with_previous(df, ["k"], ["t", "id"], (F.col("t") / 50).cast("int"),
                                                          ["v"]).collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        prev = None
        for r in seq:
            assert got[(k, r[2])] == prev
            prev = r[3]


def test_first_n_per_key(spark):
    rows = [("hot", t, t) for t in range(300)] + [("cold", 5, 1)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    got = first_n_per_key(df, ["k"], ["t", "id"], (F.col("t") / 37).cast("int"), 3).collect()
    assert sorted((r.k, r.t, r._n) for r in got) == [("cold", 5, 1), ("hot", 0, 1), ("hot", 1, 2), ("hot", 2, 3)]


LEADS = [("L1", 1, "2024-01-10", 100.0), ("L2", 1, "2024-01-10", None), ("L3", 1, "2024-01-10", 50.0),
         ("L4", 0, None, 0.0), ("L5", 1, "not a date", 70.0)]
EVENTS = [
    (1, "L1", "email_open", "2024-01-01 10:00:00", '{"campaign_id":"A"}'),
    (2, "L1", "email_click", "2024-01-01 10:00:00", '{"campaign_id":"B"}'),
    (3, "L1", "page_view", "2024-01-10T23:59:59Z", '{"campaign_id":"C"}'),
    (4, "L1", "page_view", "2024-01-11 00:00:00", '{"campaign_id":"D"}'),
    (3, "L1", "page_view", "2024-01-10T23:59:59Z", '{"campaign_id":"C"}'),
    (5, "L2", "email_open", "n/a", '{"campaign_id":"A"}'),
    (6, "L3", "email_open", "2024-01-05 00:00:00", "{}"),
]


def _inputs(spark):
    leads = spark.createDataFrame(LEADS, "lead_id string, converted int, converted_at string, deal_value double")
    events = spark.createDataFrame(EVENTS, "event_id long, lead_id string, event_type string, occurred_at string, "
                                           "metadata string")
    return leads, events


def test_first_last_linear(spark):
    leads, events = _inputs(spark)
    first = {r.campaign_id: (r.conversions, r.revenue) for r in attribution.single_touch(leads, events, "first").collect()}
    assert first == {"A": (1.0, 100.0), None: (2.0, 50.0)}
    last = {r.campaign_id: (r.conversions, r.revenue) for r in attribution.single_touch(leads, events, "last").collect()}
    assert last == {"C": (1.0, 100.0), None: (2.0, 50.0)}
    lin = {r.campaign_id: (round(r.conversions, 9), round(r.revenue, 9))
           for r in attribution.linear(leads, events).collect()}
    third = round(1 / 3, 9)
    assert lin == {"A": (third, round(100 / 3, 9)), "B": (third, round(100 / 3, 9)), "C": (third, round(100 / 3, 9)),
                   None: (2.0, 50.0)}


def test_linear_with_one_dominant_lead(spark):
    leads = spark.createDataFrame([("hot", 1, "2024-03-01", 300.0), ("cold", 1, "2024-03-01", 10.0)],
                                  "lead_id string, converted int, converted_at string, deal_value double")
    rows = [(i, "hot", "page_view", f"2024-02-{i % 28 + 1:02d} 08:00:00", f'{{"campaign_id":"C{i % 3}"}}')
            for i in range(3000)] + [(3000, "cold", "page_view", "2024-02-01 08:00:00", '{"campaign_id":"C0"}')]
    events = spark.createDataFrame(rows, "event_id long, lead_id string, event_type string, occurred_at string, "
                                         "metadata string")
    got = {r.campaign_id: (round(r.conversions, 9), round(r.revenue, 6))
           for r in attribution.linear(leads, events).collect()}
    third = round(1 / 3, 9)
    assert got == {"C0": (round(1 + 1 / 3, 9), 110.0), "C1": (third, 100.0), "C2": (third, 100.0)}


def test_removal_effects_two_channel_chain():
    rows = [("(start)", "a", 10), ("a", "(conversion)", 5), ("a", "(null)", 5), ("(start)", "b", 10),
            ("b", "(null)", 10)]
    effects = attribution.removal_effects(rows)
    assert abs(effects["a"] - 1.0) < 1e-12 and effects["b"] == 0.0
