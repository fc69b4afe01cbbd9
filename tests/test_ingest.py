"""Store, merges, lead-feed validation and event appends on small hand-built batches."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from marketlens.functions.jsonfields import is_json_object, metadata_struct
from marketlens.operators.upsert import upsert, with_sequential_ids
from marketlens.plans.ingest_jobs import (
    CHANNEL_SPEND_SQL,
    LEAD_COLUMNS,
    append_events,
    merge_campaigns,
    merge_lead_feed,
    run_sql,
)
from marketlens.sources.feeds import parse_lead_feed
from marketlens.sources.store import MarketingStore

FEED_SCHEMA = "update_seq long, received_at timestamp, source string, payload string"


def _feed(spark, payloads):
    rows = [(i + 1, None, "webhook", p if p is None or isinstance(p, str) else json.dumps(p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_feed_validation_defaults_and_quarantine(spark):
    feed = _feed(spark, [
        {"lead_id": "L1", "campaign_id": "A", "created_at": "2024-01-01", "stage": "mql", "deal_value": 10},
        {"lead_id": "L2", "campaign_id": "A", "created_at": "2024-01-01"},
        {"lead_id": "L3", "campaign_id": "A", "created_at": "2024-01-01", "converted": True, "stage": None},
        {"lead_id": "L4", "campaign_id": "A", "created_at": "2024-01-01", "converted": "false", "deal_value": None},
        {"lead_id": "L5", "created_at": "2024-01-01"},
        '{"lead_id": "L6", "campaign_id": "A", "created_at": "2024-',  # truncated JSON, made up for the test
        None,
        "[1, 2]",
    ])
    valid, rejected = parse_lead_feed(feed)
    got = {r.lead_id: r for r in valid.collect()}
    assert set(got) == {"L1", "L2", "L3", "L4"}
    assert (got["L1"].stage, got["L1"].converted, got["L1"].deal_value) == ("mql", 0, 10.0)
    assert (got["L2"].stage, got["L2"].converted, got["L2"].converted_at, got["L2"].deal_value) == ("new", 0, None, 0.0)
    assert (got["L3"].stage, got["L3"].converted) == (None, 1)
    assert (got["L4"].converted, got["L4"].deal_value) == (0, None)
    assert sorted(r.update_seq for r in rejected.collect()) == [5, 6, 7, 8]


def test_text_around_a_json_object_makes_it_invalid(spark):
    record = '{"lead_id": "L1", "campaign_id": "A", "created_at": "2024-01-01"}'
    feed = _feed(spark, [record, f" {record} ", record + " x", f"{record},{record}", record + "],[", record.replace('"', "'")])
    valid, rejected = parse_lead_feed(feed)
    assert sorted(r.update_seq for r in valid.collect()) == [1, 2]
    assert {r.reason for r in rejected.collect()} == {"not a JSON object"}


def test_metadata_gives_strings_only(spark):
    texts = ['{"campaign_id": "\\u0041"}', '{"campaign_id": {"a": 1}}', '{"campaign_id": 5}', '{"campaign_id": "A"} x', "null", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", metadata_struct(F.col("t")).getField("campaign_id").alias("c"), is_json_object(F.col("t")).alias("ok"))
    assert [(r.c, r.ok) for r in got.orderBy("i").collect()] == [
        ("A", True), (None, True), (None, True), (None, False), (None, False), (None, None)]


def test_upsert_last_record_wins_whole_row_and_is_idempotent(spark):
    cols = ["k", "a", "b"]
    current = spark.createDataFrame([("x", "old", "keep"), ("y", "old", "old")], "k string, a string, b string")
    batch = spark.createDataFrame([(1, "x", "first", "v"), (3, "x", "last", None), (2, "z", "new", "n"),
                                   (4, None, "nullkey", "n")], "seq long, k string, a string, b string")
    once = upsert(current, batch, "k", "seq", cols)
    rows = sorted((r.k or "", r.a, r.b) for r in once.collect())
    assert rows == [("", "nullkey", "n"), ("x", "last", None), ("y", "old", "old"), ("z", "new", "n")]
    twice = upsert(once, batch, "k", "seq", cols)
    assert sorted((r.k or "", r.a, r.b) for r in twice.collect()) == rows


def test_sequential_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5)
    got = with_sequential_ids(df, ["v"], start=11).orderBy("id").collect()
    assert [r.id for r in got] == list(range(11, 1011))
    assert [r.v for r in got] == sorted(r.v for r in got)


def test_store_open_reopen_and_append(spark, out_dir):
    store = MarketingStore.open(spark, out_dir)
    assert {r.table_name: r.row_count for r in store.row_counts().collect()} == {"campaigns": 0, "leads": 0, "events": 0}
    events = spark.createDataFrame(
        [(5, "L1", "email_open", "2024-01-01 00:00:00", None, None), (2, "L1", "email_open", "x", None, "{\"a\":1}")],
        "event_id long, lead_id string, event_type string, occurred_at string, ingested_at timestamp, metadata string")
    assert append_events(store, events) == 2
    assert append_events(MarketingStore.open(spark, out_dir), events) == 2
    rows = MarketingStore.open(spark, out_dir).read("events").orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2, 3, 4]
    assert sorted(r.metadata for r in rows) == ["{\"a\":1}", "{\"a\":1}", "{}", "{}"]


def test_lead_merge_writes_versions_and_quarantine(spark, out_dir):
    store = MarketingStore.open(spark, f"{out_dir}/store")
    feed = _feed(spark, [{"lead_id": "L1", "campaign_id": "A", "created_at": "2024-01-01", "stage": "mql"},
                         {"lead_id": "L1", "campaign_id": "B", "created_at": "2024-01-01", "stage": "sql"},
                         {"campaign_id": "A", "created_at": "2024-01-01"}])
    report = merge_lead_feed(store, feed, f"{out_dir}/quarantine")
    assert (report.applied, report.quarantined) == (2, 1)
    assert store.versions("leads") == [0, 1]
    rows = store.read("leads").collect()
    assert [(r.lead_id, r.campaign_id, r.stage) for r in rows] == [("L1", "B", "sql")]
    assert run_sql(spark, store, "SELECT count(*) AS n FROM leads WHERE stage = ?", ("sql",)).collect()[0].n == 1
    assert set(LEAD_COLUMNS) == set(store.read("leads").columns)


def test_campaign_merge_is_repeatable_fills_defaults_and_reports(spark, out_dir):
    store = MarketingStore.open(spark, out_dir)
    batch = spark.createDataFrame(
        [(1, "A", "old", "email"), (2, "A", "new", "email"), (3, None, "x", None), (4, None, "x", None)],
        "update_seq long, campaign_id string, name string, channel string")
    assert merge_campaigns(store, batch).applied == 4
    once = sorted(map(str, store.read("campaigns").collect()))
    merge_campaigns(store, batch)
    assert sorted(map(str, store.read("campaigns").collect())) == once and len(once) == 3
    row = store.read("campaigns").filter("campaign_id = 'A'").first()
    assert (row.name, row.start_date, row.end_date, row.budget, row.spend) == ("new", "", "", 0.0, 0.0)
    report = spark.read.parquet(f"{out_dir}/merge_reports/campaigns-v000001").first()
    assert (report.applied, report.quarantined) == (4, 0)
    with pytest.raises(ValueError, match="channel"):
        merge_campaigns(store, batch.drop("channel"))
    assert store.versions("campaigns") == [0, 1, 2]


def test_structured_and_absent_metadata(spark, out_dir):
    store = MarketingStore.open(spark, out_dir)
    events = spark.createDataFrame(
        [(1, None, "L1", "email_open", "2024-01-01 00:00:00", ("A", 3))],
        "event_id long, ingested_at timestamp, lead_id string, event_type string, occurred_at string, metadata struct<campaign_id:string,n:int>")
    append_events(store, events)
    append_events(store, events.drop("metadata"))
    assert [r.metadata for r in store.read("events").orderBy("id").collect()] == ['{"campaign_id":"A","n":3}', "{}"]
    with pytest.raises(ValueError, match="occurred_at"):
        append_events(store, events.drop("occurred_at"))
    assert store.read("events").count() == 2


def test_channel_spend_statement_counts_each_campaign_once(spark, out_dir):
    campaigns = spark.createDataFrame([("A", "email", 2000.0), ("B", "email", 3000.0), ("C", "email", 10.0)], "campaign_id string, channel string, spend double")
    leads = spark.createDataFrame([("A", "won")] * 3 + [("B", "lost"), ("C", "won")], "campaign_id string, stage string")
    full = [t.select("*", *[F.lit(None).alias(c) for c in names if c not in t.columns]) for t, names in (
        (campaigns, ["name", "start_date", "end_date", "budget"]), (leads, LEAD_COLUMNS))]
    store = MarketingStore.open(spark, out_dir, seed=dict(zip(("campaigns", "leads"), full)))
    assert [tuple(r) for r in run_sql(spark, store, CHANNEL_SPEND_SQL, ("won", 1000.0)).collect()] == [("email", 2, 5000.0, 3)]
