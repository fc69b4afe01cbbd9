"""Reports on a few made-up rows, with the expected results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from marketlens.operators import events as ev
from marketlens.operators import kpis
from marketlens.operators.quality import quality_report
from marketlens.plans import analytics_jobs, rfm_jobs
from marketlens.streaming.activity import ACTIVITY_SCHEMA


def _events(spark, spec):
    """Events from (lead, type, time); each is delivered twice."""
    rows = [(i, lead, kind, at, None, "{}") for i, (lead, kind, at) in enumerate(spec)]
    return spark.createDataFrame(rows + rows, ACTIVITY_SCHEMA)


def test_open_balance_carries_over_days_without_leads(spark):
    leads = spark.createDataFrame(
        [("2024-02-27", 0, None), ("2024-02-27", 1, "2024-03-01"), ("2024-03-01", 1, "soon"), ("never", 1, "2024-02-28")],
        "created_at string, converted int, converted_at string")
    got = [(str(r.day), *r[1:]) for r in kpis.open_close_health(leads).orderBy("day").collect()]
    assert got == [("2024-02-27", 0, 2, 0, 2), ("2024-02-28", 2, 0, 0, 2), ("2024-02-29", 2, 0, 0, 2), ("2024-03-01", 2, 1, 1, 2)]


def test_trailing_active_leads_leave_after_thirty_days(spark):
    got = ev.monthly_active_leads(_events(spark, [
        ("a", "email_open", "2024-01-01 23:59:59"), ("a", "email_sent", "2024-01-20 08:00:00"), ("b", "page_view", "2024-01-03 00:00:00"),
        ("b", "page_view", "2024-02-02 00:00:00"), (None, "page_view", "2024-01-05 00:00:00")]))
    days = {str(r.day): r.active_leads_30d for r in got.collect()}
    assert len(days) == 33
    assert [days[d] for d in ("2024-01-01", "2024-01-03", "2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02")] == [1, 2, 2, 1, 1, 1]


def test_an_alert_needs_a_full_window_and_three_deviations(spark):
    def views(day, count):
        return [("a", "page_view", f"{dt.date(2024, 1, 1) + dt.timedelta(day)} 10:00:00")] * count

    spec = [e for day in range(28) for e in views(day, 1 + day % 2 * 2)] + views(28, 9)
    spec += [("a", "unsubscribe", "2024-01-01 10:00:00")] + [("a", "unsubscribe", "2024-01-20 10:00:00")] * 50
    row, = ev.anomaly_alerts_daily(_events(spark, spec)).collect()
    deviation = math.sqrt(28 / 27)
    assert (str(row.day), row.event_type, row["count"], row.mean_28d) == ("2024-01-29", "page_view", 9, 2.0)
    assert row.std_28d == pytest.approx(deviation) and row.z == pytest.approx(7 / deviation)


def test_first_action_hours_are_interpolated(spark):
    leads = spark.createDataFrame([(i, "2024-03-01") for i in "abcd"] + [("e", "2024-04-01"), ("f", "")], "lead_id string, created_at string")
    events = _events(spark, [
        ("a", "email_open", "2024-02-29 23:00:00"), ("a", "email_open", "2024-03-01 01:00:00"), ("a", "email_open", "2024-03-01 09:00:00"),
        ("b", "email_click", "2024-03-01 02:00:00"), ("c", "page_view", "2024-03-01 04:00:00"), ("d", "email_sent", "2024-03-01 01:00:00")])
    march, april = ev.time_to_first_action(leads, events).orderBy("cohort").collect()
    assert march[:3] == ("2024-03", 4, 3) and march[3:] == (pytest.approx(2.0), pytest.approx(3.6))
    assert tuple(april) == ("2024-04", 1, 0, None, None)


def test_journeys_skip_repeats_and_stop_after_five_steps(spark):
    leads = spark.createDataFrame([("a", 1), ("b", 0), ("c", 1)], "lead_id string, converted int")
    steps = ["email_sent", "email_sent", "email_open", "email_click", "email_open", "page_view", "form_submit"]
    spec = [(lead, kind, f"2024-03-01 10:0{k}:00") for lead in "ab" for k, kind in enumerate(steps)]
    spec += [("c", "page_view", "2024-03-01 10:00:00"), ("c", "test_ping", "2024-03-01 10:01:00"), ("c", "page_view", "2024-03-01 10:02:00")]
    got = [tuple(r) for r in ev.lead_journey_paths(leads, _events(spark, spec)).orderBy("rank").collect()]
    assert got == [(1, "email_sent > email_open > email_click > email_open > page_view", 2, 1), (2, "page_view", 1, 1)]


def test_shared_addresses_ignore_case_and_blanks(spark, out_dir):
    rows = [("L3", " Jo@mail.example"), ("L1", "jo@MAIL.example "), ("L2", "al@mail.example"), ("L4", " "), ("L5", ""), ("L6", None)]
    spark.createDataFrame(rows, "lead_id string, email string").write.parquet(f"{out_dir}/leads.parquet")
    got = [tuple(r) for r in analytics_jobs.duplicate_lead_emails_job(spark, out_dir).collect()]
    assert got == [("jo@mail.example", 2, ["L1", "L3"])]


def test_retention_lists_months_without_purchases(spark, out_dir):
    rows = [("a", "2024-01-31 23:00:00"), ("a", "2024-03-01"), ("b", "2024-01-02"), ("c", "2024-01-02"), ("d", "2024-03-05"), (None, "2024-05-01"), ("a", "unknown")]
    spark.createDataFrame([(i, c, d, None, "web") for i, (c, d) in enumerate(rows)],
                          "purchase_id bigint, customer_id string, transaction_date string, amount decimal(18,2), store string"
                          ).write.parquet(f"{out_dir}/purchases.parquet")
    got = sorted(tuple(r) for r in rfm_jobs.purchase_cohort_retention_job(spark, out_dir).collect())
    assert got == [("2024-01", 0, 3, 3, 100.0), ("2024-01", 1, 3, 0, 0.0), ("2024-01", 2, 3, 1, 33.33), ("2024-03", 0, 1, 1, 100.0)]


def test_segment_moves_add_up(spark, sf001):
    moves = rfm_jobs.rfm_segment_migration_job(spark, sf001).collect()
    arrived, left = Counter(), Counter()
    for r in moves:
        arrived[r.segment_to] += r.customers
        left[r.segment_from] += r.customers
    now = Counter(r.segment for r in rfm_jobs.rfm_segments_job(spark, sf001).select("segment").collect())
    first = {}
    for r in rfm_jobs.transactions(spark, sf001).selectExpr(
            "customer_id", "transaction_date < timestamp'2024-07-01 00:00:00Z' AS early").distinct().collect():
        first[r.customer_id] = first.get(r.customer_id, False) or r.early
    assert arrived == now and left[None] == sum(not early for early in first.values())


def test_quality_counts_weigh_repeated_rows(spark):
    leads = spark.createDataFrame([("L1", "C1", "2024-01-01")] * 3 + [("L2", "C9", "soon")] * 2 + [("L3", None, None)],
                                  "lead_id string, campaign_id string, created_at string")
    campaigns = spark.createDataFrame([("C1",)], "campaign_id string")
    empty = spark.createDataFrame([], "update_seq bigint, payload string")
    got = {tuple(r)[:3]: r.value for r in quality_report({"leads": leads, "campaigns": campaigns, "lead_updates": empty}).collect()}
    assert {k[1:]: v for k, v in got.items() if k[0] == "leads"} == {
        ("rows", None): 6, ("duplicate_rows", None): 3, ("nulls", "lead_id"): 0, ("nulls", "campaign_id"): 1, ("nulls", "created_at"): 1,
        ("unparseable", "created_at"): 2, ("orphans", "campaign_id"): 2}
    assert {v for k, v in got.items() if k[0] == "lead_updates"} == {0}
