"""Person tables over whole table sets, against plain Python over the same rows."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.operators.events import engagement_events
from marketlens.plans import person_jobs, rfm_jobs
from marketlens.sources.outputs import latest_run


def _text(kind, value):
    clean = (value or "").strip(" ")
    clean = clean.lower() if kind == "email" else clean
    return f"{kind}:{clean}" if clean else None


class Groups:
    """Union-find over identifier texts."""

    def __init__(self, pairs):
        self.up = {}
        for a, b in pairs:
            if a and b:
                self.up[max(self.key(a), self.key(b))] = min(self.key(a), self.key(b))

    def key(self, node):
        self.up.setdefault(node, node)
        while self.up[node] != node:
            node = self.up[node]
        return node


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    names = ("identity_links", "leads", "lead_events", "purchases", "lead_updates")
    return folder, {t: spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in names}


def _links(rows):
    return [(_text(r.left_kind, r.left_id), _text(r.right_kind, r.right_id)) for r in rows]


def test_profiles_hold_every_usable_row_once(spark, tables, out_dir):
    folder, rows = tables
    groups = Groups(_links(rows["identity_links"]))
    expected = defaultdict(Counter, {groups.key(n): Counter() for n in list(groups.up)})
    for r in rows["leads"]:
        if who := _text("lead", r.lead_id):
            expected[groups.key(who)].update(leads=1, conversions=int(r.converted == 1))
    for _, lead, kind in {(r.event_id, r.lead_id, r.event_type) for r in rows["lead_events"]}:
        if who := _text("lead", lead):
            expected[groups.key(who)].update({kind: 1})
    kept = {(r.purchase_id, r.customer_id, r.amount) for r in rfm_jobs.transactions(spark, folder).collect()}
    for _, customer, amount in kept:
        if who := _text("customer", customer):
            expected[groups.key(who)].update(purchases=1, revenue=amount or 0)
    got = {r.person_key: r for r in person_jobs.person_profiles_refresh(spark, folder, out_dir).collect()}
    assert set(got) == set(expected)
    for key, c in expected.items():
        r = got[key]
        assert (r.leads, r.conversions, r.purchases) == (c["leads"], c["conversions"], c["purchases"])
        assert (r.sent, r.opens, r.clicks, r.replies, r.bounces) == tuple(c[f"email_{k}"] for k in ("sent", "open", "click", "reply", "bounce"))
        assert r.revenue == pytest.approx(float(c["revenue"]))
    rejected = Counter(r.table_name for r in spark.read.parquet(latest_run(spark, out_dir, "quarantine") + "/quarantine").collect())
    usable = sum(1 for r in rfm_jobs.transactions(spark, folder).collect() if _text("customer", r.customer_id))
    assert rejected["purchases"] == len(rows["purchases"]) - usable
    assert rejected["lead_events"] == sum(not _text("lead", r.lead_id) for r in rows["lead_events"])
    assert rejected["identity_links"] == sum(None in pair for pair in _links(rows["identity_links"]))


def test_segments_count_shared_leads_once(spark, tables):
    folder, rows = tables
    groups = Groups(_links(rows["identity_links"]))
    leads_of = defaultdict(list)
    for r in rows["leads"]:
        if (who := _text("lead", r.lead_id)) in groups.up:
            leads_of[groups.key(who)].append(r)
    active = Counter(r.lead_id for r in engagement_events(spark.read.parquet(f"{folder}/lead_events.parquet")).collect())
    expected = defaultdict(lambda: [0, 0.0, {}])
    for c in rfm_jobs.rfm_segments_job(spark, folder).collect():
        who = _text("customer", c.customer_id)
        mine = leads_of[groups.key(who)] if who in groups.up else []
        cell = expected[c.segment, any(active[r.lead_id] for r in mine)]
        cell[0] += 1
        cell[1] += c.monetary
        cell[2].update({r.lead_id: r for r in mine})
    got = {(r.segment, r.engaged): r for r in person_jobs.segment_activity_outcomes_job(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (customers, revenue, leads) in expected.items():
        r = got[key]
        assert (r.customers, r.leads, r.converted_leads) == (customers, len(leads), sum(x.converted == 1 for x in leads.values()))
        assert r.engagement_events == sum(active[i] for i in leads) and r.revenue == pytest.approx(revenue)


def test_nothing_names_an_erased_person(spark, tables, out_dir):
    folder, rows = tables
    groups = Groups([*_links(rows["identity_links"]), *[(_text("lead", r.lead_id), _text("email", r.email)) for r in rows["leads"]]])
    gone = {groups.key(_text("lead", r.lead_id)) for r in rows["lead_events"] if r.event_type == "unsubscribe" and _text("lead", r.lead_id)}

    def payload_lead(text):
        try:
            value = json.loads(text or "")
        except ValueError:
            return None
        value = value.get("lead_id") if isinstance(value, dict) else None
        return value if isinstance(value, str) else None

    named = {"identity_links": lambda r: [_text(r.left_kind, r.left_id), _text(r.right_kind, r.right_id)],
             "leads": lambda r: [_text("lead", r.lead_id), _text("email", r.email)], "lead_events": lambda r: [_text("lead", r.lead_id)],
             "lead_updates": lambda r: [_text("lead", payload_lead(r.payload))], "purchases": lambda r: [_text("customer", r.customer_id)]}
    report = {r.table_name: (r.records, r.erased) for r in person_jobs.person_erasure_job(spark, folder, out_dir).collect()}
    written = latest_run(spark, out_dir, "purchases.parquet")
    for name, who in named.items():
        kept = [r for r in rows[name] if not any(n and groups.key(n) in gone for n in who(r))]
        assert report[name] == (len(rows[name]), len(rows[name]) - len(kept))
        assert Counter(map(str, spark.read.parquet(f"{written}/{name}.parquet").collect())) == Counter(map(str, kept))
    assert report["leads"][1] and report["lead_events"][1]
    again = person_jobs.person_erasure_job(spark, written, f"{out_dir}/again").agg(F.sum("erased")).first()[0]
    assert again == 0
