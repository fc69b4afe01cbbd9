"""Histories loaded at once and in parts, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.events import daily_active_leads, engagement_events
from marketlens.plans import history_jobs, ingest_jobs
from marketlens.session import checkpoint_dir
from marketlens.sources.feeds import parse_lead_feed
from marketlens.sources.outputs import committed_keys

FIELDS = ("campaign_id", "created_at", "stage", "converted", "converted_at", "deal_value")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(table):
    return sorted(str(tuple(r)) for r in table.collect())


def test_versions_follow_the_feed(spark, folder, out_dir):
    leads, updates = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("leads", "lead_updates"))
    versions = {r.lead_id: [[None, tuple(r[f] for f in FIELDS), None, None]] for r in leads.collect()}
    alone, newest = [], {}
    for r in sorted(parse_lead_feed(updates)[0].collect(), key=lambda r: r.update_seq):
        state = tuple(r[f] for f in FIELDS)
        if r.lead_id is None:
            alone.append((None, r.update_seq, state, r.received_at, None))
            continue
        newest[r.lead_id] = max(newest.get(r.lead_id, r.received_at), r.received_at)
        known = versions.setdefault(r.lead_id, [])
        if not known or known[-1][1] != state:
            if known:
                known[-1][3] = newest[r.lead_id]
            known.append([r.update_seq, state, newest[r.lead_id], None])
    expected = sorted(map(str, [(lead, *v) for lead, vs in versions.items() for v in vs] + alone))
    whole = history_jobs.refresh_lead_history(spark, leads, updates, f"{out_dir}/whole")
    assert sorted(str((r.lead_id, r.update_seq, tuple(r[f] for f in FIELDS), r.valid_from, r.valid_to)) for r in whole.collect()) == expected
    columns = ingest_jobs.LEAD_COLUMNS
    assert _rows(whole.filter("valid_to IS NULL").select(*columns)) == _rows(ingest_jobs.leads_upsert_job(spark, folder).select(*columns))
    again = history_jobs.refresh_lead_history(spark, leads, updates, f"{out_dir}/whole")
    assert again.count() == len(expected)


def test_a_feed_in_two_parts_gives_the_same_versions(spark, out_dir):
    checkpoint_dir(spark)
    leads = spark.createDataFrame([("L1", "A", "", "new", 0, None, 0.0), ("L2", "A", "", "new", 0, None, 0.0)],
                                  "lead_id string, campaign_id string, created_at string, stage string, converted int, converted_at string, deal_value double")
    stages = ["mql", "mql", "new", "new", "won", "won", "mql"]
    feed = spark.createDataFrame(
        [(i, dt.datetime(2024, 12, 1 + i), "crm_sync", '{"lead_id": "L1", "campaign_id": "A", "created_at": "", "stage": "%s"}' % s) for i, s in enumerate(stages)],
        "update_seq bigint, received_at timestamp, source string, payload string")
    whole = history_jobs.refresh_lead_history(spark, leads, feed, f"{out_dir}/whole")
    for upto in (1, 4, 7):
        parts = history_jobs.refresh_lead_history(spark, leads, feed.filter(F.col("update_seq") < upto), f"{out_dir}/parts")
    assert _rows(parts) == _rows(whole)
    assert [(r.update_seq, r.stage) for r in whole.filter("lead_id = 'L1'").orderBy(F.asc_nulls_first("update_seq")).collect()] == [
        (None, "new"), (0, "mql"), (2, "new"), (4, "won"), (6, "mql")]


def test_figures_change_date_by_date(spark, folder, out_dir):
    events = spark.read.parquet(f"{folder}/lead_events.parquet")
    arrived = {r.event_id: r.ingested_at.astimezone(dt.timezone.utc).date() if r.ingested_at.tzinfo else r.ingested_at.date() for r in events.select("event_id", "ingested_at").collect()}
    known, expected = {}, []
    by_date = {}
    for r in engagement_events(events).collect():
        by_date.setdefault(arrived[r.event_id], []).append(r)
    for date in sorted(by_date):
        before = {day: (n, len(leads)) for day, (n, leads) in known.items()}
        for r in by_date[date]:
            n, leads = known.get(r.day, (0, set()))
            known[r.day] = (n + 1, leads | {r.lead_id})
        for day in {r.day for r in by_date[date]}:
            (b, bl), (a, al) = before.get(day, (0, 0)), known[day]
            expected.append((date, day, b, a, bl, len(al)))
    half = sorted(by_date)[len(by_date) // 2]
    history_jobs.load_engagement(spark, events.filter(F.to_date("ingested_at") < F.lit(half)), out_dir)
    for _ in range(2):  # loading again changes nothing
        log = history_jobs.load_engagement(spark, events, out_dir)
        assert sorted(tuple(r) for r in log.collect()) == sorted(expected)
    newest = committed_keys(spark, f"{out_dir}/daily", "load")
    columns = ["day", "events", "active_leads"]
    assert len(newest) == 2 and _rows(spark.read.parquet(newest[1]).select(*columns)) == _rows(daily_active_leads(events).select(*columns))
