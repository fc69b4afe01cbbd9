"""Identity groups against union-find, and closed-loop revenue on a small example."""

from __future__ import annotations

import random

from marketlens.operators import identity

LINK_SCHEMA = "link_id long, left_kind string, left_id string, right_kind string, right_id string"


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(i, "cookie", f"ck{rng.randint(0, 60)}", "lead", f"L{rng.randint(0, 60)}") for i in range(80)]
    links += [(100 + i, "lead", f"L{i}", "lead", f"L{i + 1}") for i in range(30)]  # a long chain
    links += [(200, "email", "  Ann@X.example ", "customer", "C1"), (201, "email", "ann@x.example", "cookie", "ck1"),
              (202, "email", None, "customer", "C9"), (203, "cookie", "ck5", "cookie", "ck5"),
              (204, "email", "  ", "lead", "L1")]
    df = spark.createDataFrame(links, LINK_SCHEMA)
    got = {(r.id_kind, r.id_value): (r.group_key, r.group_size) for r in identity.stitch(df).collect()}
    norm = []
    for _, lk, li, rk, ri in links:
        if li is None or ri is None or not li.strip() or not ri.strip():
            continue
        li, ri = li.strip(), ri.strip()
        li, ri = (li.lower() if lk == "email" else li), (ri.lower() if rk == "email" else ri)
        norm.append((f"{lk}:{li}", f"{rk}:{ri}"))
    expected = _union_find(norm)
    assert {f"{k}:{v}": g for (k, v), g in got.items()} == expected
    assert ("customer", "C9") not in got


def test_closed_loop_revenue(spark):
    campaigns = spark.createDataFrame([("A",), ("B",)], "campaign_id string")
    leads = spark.createDataFrame([("L1", "A"), ("L2", "A"), ("L3", "B")], "lead_id string, campaign_id string")
    links = spark.createDataFrame([(1, "lead", "L1", "customer", "C1"), (2, "lead", "L2", "customer", "C1"),
                                   (3, "lead", "L2", "customer", "C2")], LINK_SCHEMA)
    purchases = spark.createDataFrame([(1, "C1", 10.0), (1, "C1", 10.0), (2, "C2", 5.0), (3, "C3", 7.0),
                                       (4, "C1", None)], "purchase_id long, customer_id string, amount double")
    got = {r.campaign_id: tuple(r)[1:] for r in identity.closed_loop_revenue(
        campaigns, leads, identity.stitch(links), purchases).collect()}
    assert got == {"A": (2, 2, 15.0), "B": (0, 0, 0.0)}


def test_group_health_counts_kinds(spark):
    links = spark.createDataFrame([(1, "cookie", "ck1", "customer", "C1"), (2, "cookie", "ck1", "customer", "C2"),
                                   (3, "lead", "L1", "email", "a@x.example"), (4, "email", "A@X.example ", "customer", "C3")],
                                  LINK_SCHEMA)
    got = {r.group_key: tuple(r)[1:] for r in identity.group_health(identity.stitch(links)).collect()}
    assert got == {"cookie:ck1": (3, 0, 0, 2, 1, True), "customer:C3": (3, 1, 1, 1, 0, False)}
