"""Campaign KPIs on a small worked example with odd rows (unknown campaign, bad date,
lost stage, a campaign without leads, zero spend)."""

from __future__ import annotations

import json

import pytest

from marketlens.operators import kpis

CAMPAIGNS = [("A", "Alpha", "email", 100.0), ("B", "Beta", "email", 50.0), ("C", "Gamma", "social", 0.0),
             ("D", "Delta", "search", 200.0), ("E", "Epsilon", "referral", 30.0)]
LEADS = [("L1", "A", "2024-01-05", "new", 0, 0.0), ("L2", "A", "2024-01-20", "won", 1, 400.0),
         ("L3", "A", "2024-02-01", "mql", 0, 0.0), ("L4", "C", "2024-02-10", "won", 1, 90.0),
         ("L5", "D", "2024-02-11", "lost", 0, 0.0), ("L6", "Z", "2024-03-01", "mql", 0, 60.0),
         ("L7", "D", "not a date", "mql", 0, 0.0)]


@pytest.fixture()
def tables(spark):
    c = spark.createDataFrame(CAMPAIGNS, "campaign_id string, name string, channel string, spend double")
    ld = spark.createDataFrame(
        LEADS, "lead_id string, campaign_id string, created_at string, stage string, converted int, deal_value double")
    return c, ld


def test_channel_performance_per_lead(tables):
    got = {r.channel: tuple(r)[1:] for r in kpis.channel_performance(*tables).collect()}
    assert got["email"] == (2, 350.0, 3, 1, 400.0, 116.67, 350.0, 33.33, 1.14)
    assert got["referral"] == (1, 30.0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert got["search"] == (1, 400.0, 2, 0, 0.0, 200.0, 0.0, 0.0, 0.0)
    assert got["social"] == (1, 0.0, 1, 1, 90.0, 0.0, 0.0, 100.0, 0.0)


def test_channel_performance_per_campaign(tables):
    got = {r.channel: r for r in kpis.channel_performance(*tables, spend_mode="per_campaign").collect()}
    e = got["email"]
    assert (e.total_spend, e.cpl, e.cac, e.roas) == (150.0, 50.0, 150.0, 2.67)
    assert (got["search"].total_spend, got["search"].cpl) == (200.0, 100.0)


def test_funnel(tables):
    got = [tuple(r) for r in kpis.funnel_metrics(tables[1]).collect()]
    assert got == [("new", 1, 0.0), ("mql", 3, -200.0), ("sql", 0, 100.0), ("opportunity", 0, 0.0), ("won", 2, 0.0)]


def test_cohorts(tables):
    got = [tuple(r) for r in kpis.cohort_conversion(tables[1]).collect()]
    assert got == [(None, 1, 0, 0.0, 0.0), ("2024-01", 2, 1, 200.0, 50.0), ("2024-02", 3, 1, 30.0, 33.33),
                   ("2024-03", 1, 0, 60.0, 0.0)]


def test_campaign_roi(tables):
    got = [(r.campaign_id, r.spend, r.leads, r.won, r.revenue, r.roi_pct) for r in kpis.campaign_roi(*tables).collect()]
    assert got == [("A", 100.0, 3, 1, 400.0, 300.0), ("B", 50.0, 0, 0, 0.0, 0.0), ("C", 0.0, 1, 1, 90.0, 0.0),
                   ("E", 30.0, 0, 0, 0.0, 0.0), ("D", 200.0, 2, 0, 0.0, -100.0)]


def test_snapshot(tables):
    r = kpis.dashboard_snapshot(*tables).collect()[0]
    assert (r.total_spend, r.total_leads, r.total_conversions, r.blended_cpl, r.blended_cac, r.pipeline_value) == (
        780.0, 6, 2, 130.0, 390.0, 490.0)
    assert [tuple(s) for s in r.funnel_stages][1] == ("mql", 3, -200.0)
    doc = json.loads(kpis.snapshot_document(kpis.dashboard_snapshot(*tables)).collect()[0].snapshot)
    assert doc["total_spend"] == 780.0 and doc["funnel_stages"][0] == {"stage": "new", "count": 1, "drop_off_pct": 0.0}


def test_rollup_and_funnel_by_channel(tables):
    rows = kpis.channel_rollup(*tables).collect()
    total = [r for r in rows if r.level == "total"][0]
    assert (total.campaigns, total.spend, total.leads, total.conversions, total.pipeline_value) == (5, 380.0, 6, 2, 490.0)
    assert len([r for r in rows if r.level == "campaign"]) == 5
    by = [tuple(r) for r in kpis.funnel_by_channel(*tables).collect() if r.channel == "email"]
    assert by == [("email", "new", 1, 0.0), ("email", "mql", 1, 0.0), ("email", "sql", 0, 100.0),
                  ("email", "opportunity", 0, 0.0), ("email", "won", 1, 0.0)]


def test_top_campaigns(tables):
    got = [tuple(r) for r in kpis.top_campaigns_per_channel(*tables, k=1).collect() if r.channel == "email"]
    assert got == [("email", 1, "A", 300.0)]


def test_reached_stage(tables):
    got = [tuple(r) for r in kpis.funnel_reached_stage(tables[1]).collect()]
    assert got == [("new", 6, 100.0), ("mql", 5, 83.3), ("sql", 2, 40.0), ("opportunity", 2, 100.0), ("won", 2, 100.0)]


def test_null_channel_is_its_own_group(spark):
    c = spark.createDataFrame([("A", "x", None, 10.0), ("B", "y", "email", 5.0)],
                              "campaign_id string, name string, channel string, spend double")
    ld = spark.createDataFrame(
        [("L1", "A", "2024-01-01", "won", 1, "2024-01-11", 5.0), ("L2", "B", "2024-01-01", "won", 1, "2024-01-04", 1.0)],
        "lead_id string, campaign_id string, created_at string, stage string, converted int, converted_at string, "
        "deal_value double")
    got = {r.channel: (r.won_leads, r.avg_days, r.median_days) for r in kpis.time_to_conversion(c, ld).collect()}
    assert got == {None: (1, 10.0, 10.0), "email": (1, 3.0, 3.0)}
    assert {r.channel for r in kpis.channel_performance(c, ld).collect()} == {None, "email"}


def test_snapshot_json_writes_one_document(spark, sf0001, out_dir):
    from marketlens.plans.kpi_jobs import snapshot_json_job

    path = f"{out_dir}/snapshot"
    got = snapshot_json_job(spark, sf0001, out_path=path).collect()
    written = spark.read.text(path).collect()
    assert len(got) == len(written) == 1
    doc = json.loads(written[0].value)
    assert set(doc) == {"total_spend", "total_leads", "total_conversions", "blended_cpl", "blended_cac",
                        "pipeline_value", "funnel_stages"}
    assert [s["stage"] for s in doc["funnel_stages"]] == ["new", "mql", "sql", "opportunity", "won"]


def test_budget_pacing_edge_cases(spark):
    rows = [("ok", "email", "2024-12-01", "2025-01-30", 100.0, 150.0),   # running, overspent
            ("back", "email", "2024-12-01", "2024-11-01", 100.0, 50.0),  # end before start
            ("bad", "email", "", "2024-02-30", 100.0, 50.0),             # blank and impossible dates
            ("zero", "email", "2024-01-01", "2024-01-31", 0.0, 10.0),    # zero budget
            ("none", "email", "2025-02-01", "2025-02-10", None, None),   # not started, no money
            ("done", "email", "2024-01-01", "2024-01-10", 200.0, 50.0)]  # finished
    df = spark.createDataFrame(rows, "campaign_id string, channel string, start_date string, end_date string, "
                                     "budget double, spend double")
    got = {r.campaign_id: (r.days_total, r.days_elapsed, r.budget_used_pct, r.over_budget)
           for r in kpis.campaign_budget_pacing(df, as_of="2025-01-01").collect()}
    assert got == {"ok": (61, 31, 150.0, True), "back": (None, None, 50.0, False), "bad": (None, None, 50.0, False),
                   "zero": (31, 31, None, True), "none": (10, 0, None, None), "done": (10, 10, 25.0, False)}


def test_reached_stage_with_no_staged_leads(spark):
    ld = spark.createDataFrame([("L1", "lost"), ("L2", "Won"), ("L3", None)], "lead_id string, stage string")
    got = [tuple(r) for r in kpis.funnel_reached_stage(ld).collect()]
    assert got == [("new", 0, 100.0), ("mql", 0, 0.0), ("sql", 0, 0.0), ("opportunity", 0, 0.0), ("won", 0, 0.0)]
    drops = [tuple(r) for r in kpis.funnel_metrics(ld).collect()]
    assert drops == [("new", 0, 0.0), ("mql", 0, 0.0), ("sql", 0, 0.0), ("opportunity", 0, 0.0), ("won", 0, 0.0)]
