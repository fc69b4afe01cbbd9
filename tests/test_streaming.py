"""Library streams on hand-built arrival files: two runs over one checkpoint (stop and
resume), a late row that bridges two sessions, events exactly 30 minutes apart, and
redelivered copies."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens.streaming import activity

T0 = dt.datetime(2024, 3, 1, 9, 0, tzinfo=dt.timezone.utc)


def _at(minutes: int) -> str:
    return (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")


def _rows(spec):
    out = []
    for event_id, lead, kind, minute, arrive in spec:
        out.append((event_id, lead, kind, _at(minute), T0 + dt.timedelta(minutes=arrive),
                    '{"campaign_id":"CMP-1"}'))
    return out


FIRST = [(1, "a", "email_open", 0, 1), (2, "a", "page_view", 30, 31), (3, "a", "email_click", 80, 101),
         (3, "a", "email_click", 80, 101), (4, "b", "email_sent", 5, 6)]
# arrives later: minute 55 lies within 30 minutes of both of lead a's sessions (30 and 80)
SECOND = [(5, "a", "form_submit", 55, 200), (6, "b", "email_open", 0, 201), (7, "c", "bogus", 10, 202)]


def _stage(spark, folder, name, spec):
    spark.createDataFrame(_rows(spec), activity.ACTIVITY_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_sessions_merge_across_runs(spark, out_dir):
    src = f"{out_dir}/src"
    _stage(spark, src, "f1", FIRST)
    first = activity.lead_sessions(spark, f"{src}/*", f"{out_dir}/out", f"{out_dir}/ck").collect()
    got1 = sorted((r.lead_id, r.session_start.minute + 60 * (r.session_start.hour - 9), r.events) for r in first)
    # 0 and 30 are exactly 30 minutes apart: one session; 80 starts another
    assert got1 == [("a", 0, 2), ("a", 80, 1)]
    _stage(spark, src, "f2", SECOND)
    second = activity.lead_sessions(spark, f"{src}/*", f"{out_dir}/out", f"{out_dir}/ck").collect()
    got2 = sorted((r.lead_id, r.events) for r in second)
    # the late row at 55 bridges both sessions: one session of 4, the absorbed one is gone
    assert got2 == [("a", 4), ("b", 1)]


def test_counts_and_ingest_ids_across_runs(spark, out_dir):
    src = f"{out_dir}/src"
    _stage(spark, src, "f1", FIRST)
    activity.event_counts_tumbling(spark, f"{src}/*", f"{out_dir}/counts", f"{out_dir}/ck1")
    activity.ingest_events(spark, f"{src}/*", f"{out_dir}/events", f"{out_dir}/ck2")
    _stage(spark, src, "f2", SECOND)
    counts = activity.event_counts_tumbling(spark, f"{src}/*", f"{out_dir}/counts", f"{out_dir}/ck1")
    got = {(r.window_start.hour, r.event_type): r.events for r in counts.collect()}
    assert got == {(9, "email_open"): 2, (9, "page_view"): 1, (10, "email_click"): 1, (9, "email_sent"): 1,
                   (9, "form_submit"): 1, (9, "bogus"): 1}
    events = activity.ingest_events(spark, f"{src}/*", f"{out_dir}/events", f"{out_dir}/ck2")
    ids = sorted(r.id for r in events.collect())
    assert ids == list(range(1, 9))
    late_ids = {r.id for r in events.filter(F.col("event_type").isin("form_submit", "bogus")).collect()}
    assert min(late_ids) > 5


def test_campaign_totals_count_copies_once(spark, out_dir):
    src = f"{out_dir}/src"
    _stage(spark, src, "f1", FIRST)
    _stage(spark, src, "f2", SECOND)
    totals = activity.campaign_engagement(spark, f"{src}/*", f"{out_dir}/out", f"{out_dir}/ck").collect()
    r = totals[0]
    assert (r.campaign_id, r.sent, r.opens, r.clicks, r.open_rate_pct) == ("CMP-1", 1, 2, 1, 200.0)


def test_sliding_windows_count_opens_clicks_and_leads(spark, out_dir):
    src = f"{out_dir}/src"
    _stage(spark, src, "f1", FIRST)
    _stage(spark, src, "f2", SECOND)
    rows = activity.engagement_sliding(spark, f"{src}/*", f"{out_dir}/out", f"{out_dir}/ck").collect()
    got = [(r.opens, r.clicks, r.leads) for r in sorted(rows, key=lambda r: r.window_start)]
    # two opens at 9:00 and one click at 10:20: the first window ends before the click, the last starts after the opens
    assert got == [(2, 0, 2)] + [(2, 1, 2)] * 23 + [(0, 1, 1)]


def test_one_date_far_ahead_changes_no_other_count(spark, out_dir):
    ahead = 60 * 24 * 3650
    plain, odd = [*FIRST, *SECOND], [*FIRST, (90, "z", "email_open", ahead, 150), *SECOND]
    jobs = {"counts": activity.event_counts_tumbling, "sliding": activity.engagement_sliding,
            "daily": activity.daily_active_leads, "sessions": activity.lead_sessions}
    tables = {}
    for name, rows in (("plain", plain), ("odd", odd)):
        for i, row in enumerate(rows):
            _stage(spark, f"{out_dir}/{name}", f"f{i:02d}", [row])
        for job, run in jobs.items():
            table = run(spark, f"{out_dir}/{name}/*", f"{out_dir}/{name}-{job}", f"{out_dir}/{name}-{job}-ck", files_per_batch=4)
            time = next(c for c in table.columns if c in ("window_start", "day", "session_start"))
            tables[name, job] = sorted(map(str, table.filter(F.year(time) < 2030).collect()))
    for job in jobs:
        assert tables["odd", job] == tables["plain", job], job


def test_a_batch_takes_as_many_files_as_asked(spark, out_dir):
    src = f"{out_dir}/src"
    _stage(spark, src, "f1", FIRST)
    _stage(spark, src, "f2", SECOND)
    for files, batches in ((1, 2), (2, 1)):
        table = f"{out_dir}/by-{files}"
        events = activity.ingest_events(spark, f"{src}/*", table, f"{out_dir}/ck-{files}", files_per_batch=files)
        assert sorted(r.id for r in events.collect()) == list(range(1, 9))
        assert sum(name.startswith("batch_id=") for name in os.listdir(f"{table}/data")) == batches
