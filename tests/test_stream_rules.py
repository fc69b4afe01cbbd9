"""Streaming rules on small arrival files in several orders and batch sizes, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from marketlens.sources.outputs import latest_run
from marketlens.streaming import rules
from marketlens.streaming.activity import ACTIVITY_SCHEMA

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
HOUR = 3600


def _event(event_id, lead, kind, seconds):
    at = T0 + dt.timedelta(seconds=seconds)
    return event_id, lead, kind, at.strftime("%Y-%m-%d %H:%M:%S"), at, "{}"


def _stage(spark, folder, batches, schema):
    for name, rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _clicks(table):
    return {r.event_id for r in table.collect()}


def test_silence_of_exactly_the_limit_is_broken(spark, out_dir):
    rows = [_event(1, "a", "email_click", 0), _event(2, "a", "page_view", 72 * HOUR),
            _event(3, "b", "email_click", 0), _event(4, "b", "page_view", 72 * HOUR + 1),
            _event(5, "c", "email_click", 50), _event(6, "c", "email_click", 50), _event(7, "c", "email_sent", 60),
            _event(8, "d", "email_click", 305 * 24 * HOUR), _event(9, None, "email_click", 0)]
    _stage(spark, f"{out_dir}/src", [("f", rows + rows)], ACTIVITY_SCHEMA)
    table = rules.quiet_click_triggers(spark, f"{out_dir}/src/*", f"{out_dir}/out", f"{out_dir}/ck")
    # the click at day 305 is due after the end of 2024
    assert _clicks(table) == {3, 6}


def test_a_late_event_withdraws_a_trigger(spark, out_dir):
    def run():
        table = rules.quiet_click_triggers(spark, f"{out_dir}/src/*", f"{out_dir}/out", f"{out_dir}/ck")
        changes = spark.read.parquet(latest_run(spark, f"{out_dir}/out", "changes") + "/changes")
        return _clicks(table), {(r.event_id, r.change) for r in changes.collect()}

    _stage(spark, f"{out_dir}/src", [("f1", [_event(1, "a", "email_click", 0), _event(2, "b", "email_click", 0)])], ACTIVITY_SCHEMA)
    assert run() == ({1, 2}, {(1, "raised"), (2, "raised")})
    _stage(spark, f"{out_dir}/src", [("f2", [_event(3, "a", "meeting_booked", 5 * HOUR)])], ACTIVITY_SCHEMA)
    assert run() == ({2}, {(1, "withdrawn")})


@pytest.mark.parametrize("files", [1, 3])
def test_any_arrival_order_gives_the_batch_result(spark, out_dir, files):
    rng = random.Random(files)
    kinds = ["email_click", "email_click", "page_view", "email_sent"]
    rows = [_event(i, rng.choice("abc"), rng.choice(kinds), rng.randrange(0, 60 * 24) * HOUR) for i in range(120)]
    expected = set()
    for event_id, lead, kind, _, at, _ in rows:
        later = [t - at for i, other, k, _, t, _ in rows if other == lead and k != "email_sent" and (t, i) > (at, event_id)]
        if kind == "email_click" and all(gap > dt.timedelta(hours=72) for gap in later):
            expected.add(event_id)
    rng.shuffle(rows)
    _stage(spark, f"{out_dir}/src", [(f"f{k}", rows[k::6] + rows[:3]) for k in range(6)], ACTIVITY_SCHEMA)
    table = rules.quiet_click_triggers(spark, f"{out_dir}/src/*", f"{out_dir}/out", f"{out_dir}/ck", files_per_batch=files)
    assert _clicks(table) == expected and expected


def test_budget_alerts_move_and_go_with_late_postings(spark, out_dir):
    campaigns = spark.createDataFrame([("A", 100.0), ("B", 0.0), ("C", None), ("D", 50.0)], "campaign_id string, budget double")

    def run(name, postings):
        rows = [(i, c, day, None if amount is None else Decimal(amount)) for i, c, day, amount in postings]
        _stage(spark, f"{out_dir}/src", [(name, rows)], rules.COSTS_SCHEMA)
        alerts = rules.budget_guard(spark, f"{out_dir}/src/*", campaigns, f"{out_dir}/out", f"{out_dir}/ck").collect()
        return {r.campaign_id: (str(r.exceeded_on), r.spend) for r in alerts}

    first = [(1, "A", "2024-01-05", "60.10"), (1, "A", "2024-01-05", "60.10"), (2, "A", "2024-01-09", "50"), (3, "B", "2024-01-01", "0.01"),
             (4, "C", "2024-01-01", "9"), (5, "D", "05/01/2024", "99"), (6, "D", "2024-01-02", None), (7, "X", "2024-01-02", "5")]
    assert run("f1", first) == {"A": ("2024-01-09", 110.1), "B": ("2024-01-01", 0.01)}
    # an earlier cost moves A's day; a credit before B's first cost withdraws its alert; a repeated id changes nothing
    assert run("f2", [(8, "A", "2024-01-01", "40"), (9, "B", "2023-12-31", "-5"), (2, "A", "2024-01-09", "50")]) == {"A": ("2024-01-05", 150.1)}
