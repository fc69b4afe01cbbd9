"""Record batches load as a whole or not at all."""

from __future__ import annotations

import json

from marketlens.plans.batch_load import load_campaign_batches, load_event_batches
from marketlens.sources.store import MarketingStore

CAMPAIGNS = "batch_id bigint, update_seq bigint, campaign_id string, name string, channel string, start_date string, end_date string, budget double, spend double"
EVENTS = "batch_id bigint, event_id bigint, ingested_at timestamp, lead_id string, event_type string, occurred_at string, metadata struct<a: int, b: array<string>>"


def _report(rows):
    return {r.batch_id: tuple(r)[2:] for r in rows.collect()}


def test_one_incomplete_record_keeps_its_batch_out(spark, out_dir):
    store = MarketingStore.open(spark, out_dir)
    records = spark.createDataFrame([
        (0, 1, "A", "first", "email", None, "", None, 5.0), (0, 2, "A", "last", "email", "2024-01-01", None, 9.0, None), (0, 3, "B", " ", "social", "", "", 0.0, 0.0),
        (1, 4, "A", "rejected", "email", "", "", 1.0, 1.0), (1, 5, "C", "no channel", None, "", "", 1.0, 1.0), (1, 6, None, None, None, None, None, None, None)], CAMPAIGNS)
    assert _report(load_campaign_batches(store, records)) == {0: (3, 0, 3, 4), 1: (3, 2, 0, 0)}
    assert {tuple(r) for r in store.read("campaigns").collect()} == {
        ("A", "last", "email", "2024-01-01", "", 9.0, 0.0), ("B", " ", "social", "", "", 0.0, 0.0)}
    # nothing is written for a batch without any complete record
    load_campaign_batches(store, records.filter("batch_id = 1"))
    assert store.read("campaigns").count() == 2


def test_event_metadata_is_stored_as_json(spark, out_dir):
    store = MarketingStore.open(spark, out_dir)
    records = spark.createDataFrame([
        (0, 1, None, "L", "email_open", "2024-01-01", (1, ["x", "é"])), (0, 2, None, "L", "email_open", "", None),
        (1, 3, None, None, "email_open", "", None), (1, 4, None, "L", "email_open", "", None)], EVENTS)
    assert _report(load_event_batches(store, records)) == {0: (2, 0, 2, 1), 1: (2, 1, 0, 0)}
    assert [(r.id, json.loads(r.metadata)) for r in store.read("events").orderBy("id").collect()] == [(1, {"a": 1, "b": ["x", "é"]}), (2, {})]
    assert _report(load_event_batches(store, records.drop("metadata").filter("batch_id = 0"))) == {0: (2, 0, 2, 2)}
