"""Outreach jobs on a few hand-built events, with the expected rows written out."""

from __future__ import annotations

import json

from marketlens.operators import outreach
from marketlens.plans.outreach_jobs import followup_dispatch_job
from marketlens.sources.outputs import latest_run
from marketlens.streaming.activity import ACTIVITY_SCHEMA

LEADS = "lead_id string, campaign_id string, stage string, converted int, email string"


def _events(spark, spec):
    """Events from (id, lead, type, day and time, campaign); each is delivered twice."""
    rows = [(i, lead, kind, at and f"2024-03-{at}", None, json.dumps({"campaign_id": campaign} if campaign else {})) for i, lead, kind, at, campaign in spec]
    return spark.createDataFrame(rows + rows, ACTIVITY_SCHEMA)


def test_answers_go_to_the_latest_earlier_email(spark):
    events = _events(spark, [
        (1, "a", "email_sent", "01 09:00:00", "A"), (2, "a", "email_sent", "01 09:00:00", "A"), (3, "a", "email_sent", "04 00:00:00", "A"),
        (4, "a", "email_open", "01 09:00:00", "A"),   # answers 2, at once
        (5, "a", "email_click", "03 09:00:00", "A"),  # still 2, two days on
        (6, "a", "email_open", "04 02:00:00", "A"), (7, "a", "email_open", "04 03:00:00", "A"),  # 3, twice
        (8, "b", "email_reply", "05 00:00:00", "A"), (9, "a", "email_reply", "05 00:00:00", "B"),  # no such email
        (10, "b", "email_sent", None, "A"), (11, "b", "email_sent", "06 00:00:00", "C"), (12, "b", "email_open", "05 23:59:59", "C")])
    got = {r.campaign_id: tuple(r)[1:] for r in outreach.response_times(events).collect()}
    assert got == {"A": (4, 2, 1, 0, 1.0), "C": (1, 0, 0, 0, None)}


def test_medians_of_odd_and_even_counts(spark):
    rows = spark.createDataFrame([("a", 5), ("a", 1), ("a", 1), ("b", 1), ("b", 4), ("b", 4), ("b", 9), ("c", 7), ("c", 2)], "g string, v bigint")
    assert {r.g: r.m for r in outreach.medians(rows, ["g"], "v", "m").collect()} == {"a": 1.0, "b": 4.0, "c": 4.5}


def test_each_address_gets_one_email_or_none(spark, out_dir):
    leads = [("1", "A", "mql", 0, " One@x.example "), ("2", "A", "sql", None, "one@x.example"), ("3", "A", "mql", 0, "  "), ("4", "A", "mql", 0, None),
             ("5", "A", "mql", 0, "two@x.example"), ("6", "A", "won", 1, "TWO@x.example"), ("7", "A", "new", 0, "three@x.example")]
    spark.createDataFrame(leads, LEADS).write.parquet(f"{out_dir}/leads.parquet")
    _events(spark, [(1, "6", "unsubscribe", "01 00:00:00", "A")]).write.parquet(f"{out_dir}/lead_events.parquet")
    got = {r.lead_id: (r.email, r.decision) for r in followup_dispatch_job(spark, out_dir, f"{out_dir}/out").collect()}
    assert got == {"1": ("one@x.example", "send"), "2": ("one@x.example", "duplicate"), "3": (None, "no_address"), "4": (None, "no_address"),
                   "5": ("two@x.example", "suppressed")}
    mails = spark.read.parquet(latest_run(spark, f"{out_dir}/out", "mail_list") + "/mail_list")
    assert [tuple(r) for r in mails.collect()] == [("1", "one@x.example")]


def test_opt_outs_hold_for_all_leads_of_an_address(spark):
    leads = spark.createDataFrame([("1", "A", "mql", 0, "One@x.example"), ("2", "A", "mql", 0, "one@x.example"), ("3", "A", "mql", 0, " ")], LEADS)
    events = _events(spark, [
        (1, "1", "email_bounce", "02 00:00:00", None), (2, "1", "unsubscribe", "02 00:00:00", None), (3, "2", "email_sent", "02 00:00:00", "A"),
        (4, "2", "email_sent", "02 00:00:01", None), (5, "3", "email_bounce", "01 00:00:00", None), (6, "3", "email_sent", "03 00:00:00", "A"),
        (7, "9", "unsubscribe", "01 00:00:00", None), (8, "9", "email_sent", "01 00:00:05", "A"), (9, "8", "email_sent", "09 00:00:00", "A")])
    got = {(r.event_id, r.campaign_id, r.reason) for r in outreach.optout_violations(leads, events).collect()}
    assert got == {(4, None, "unsubscribe"), (6, "A", "bounce"), (8, "A", "unsubscribe")}
