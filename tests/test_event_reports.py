"""Activity reports on a few hand-built events, with the expected rows written out."""

from __future__ import annotations

import json

from marketlens.operators import events as ev
from marketlens.streaming.activity import ACTIVITY_SCHEMA


def _events(spark, spec):
    """Events from (id, lead, type, time of day, url); each is delivered twice."""
    rows = [(i, lead, kind, f"2024-03-01 {time}" if time else "n/a", None, json.dumps({"url": url} if url else {}))
            for i, lead, kind, time, url in spec]
    return spark.createDataFrame(rows + rows, ACTIVITY_SCHEMA)


def test_top_pages_ignore_queries_and_copies(spark):
    urls = ["https://a.example/x?u=1", "https://a.example/x?u=2", "https://a.example/z", "https://a.example/y", None]
    events = _events(spark, [(i, "a", "page_view", "09:00:00", url) for i, url in enumerate(urls)])
    got = [tuple(r) for r in ev.top_pages(events, top=2).collect()]
    # y and z tie on one visit: the smaller name wins the last place
    assert sorted(got) == [(1, "https://a.example/x", 2), (2, "https://a.example/y", 1)]


def test_suppression_prefers_unsubscribes_and_their_first_time(spark):
    events = _events(spark, [
        (1, "a", "email_bounce", "08:00:00", None), (2, "a", "unsubscribe", "10:00:00", None),
        (3, "a", "unsubscribe", "09:00:00", None), (4, "b", "email_bounce", "11:00:00", None),
        (5, "c", "unsubscribe", None, None), (6, "d", "email_open", "09:00:00", None), (7, None, "unsubscribe", "09:00:00", None)])
    got = {r.lead_id: (r.reason, r.at) for r in ev.suppression_list(events).selectExpr(
        "lead_id", "reason", "date_format(to_utc_timestamp(first_at, current_timezone()), 'HH:mm') AS at").collect()}
    assert got == {"a": ("unsubscribe", "09:00"), "b": ("bounce", "11:00"), "c": ("unsubscribe", None)}


def test_activity_pivot_counts_known_and_other_types(spark):
    events = _events(spark, [(1, "a", "email_open", "09:00:00", None), (2, "a", "email_open", "09:30:00", None),
                             (3, "a", "test_ping", "10:00:00", None), (4, "b", "page_view", None, None)])
    got = {r.lead_id: (r.email_open, r.page_view, r.other_events, r.first_event_at is None)
           for r in ev.lead_activity_pivot(events).collect()}
    assert got == {"a": (2, 0, 1, False), "b": (0, 1, 0, True)}
