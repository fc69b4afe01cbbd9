"""Activity-log analytics: deduplication, typed events, engagement and health reports.

Redelivered events repeat their whole row under the same ``event_id``; reports
count each event once.  Typing parses the event time and extracts metadata fields
*before* the deduplicating shuffle, so the shuffle carries a few short columns
instead of the raw JSON text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.jsonfields import METADATA_FIELDS, metadata_struct
from marketlens.functions.numeric import ratio, rnd
from marketlens.functions.timeparse import (
    MICROS_PER_DAY,
    instant_micros,
    parse_created_time,
    parse_event_time,
    seconds_between,
    utc_date,
    utc_month,
    whole_days_between,
)
from marketlens.operators.ranking import exact_percentiles
from marketlens.operators.sequences import first_n_per_key, with_previous

# Event types, exact text.
EVENT_TYPES = (
    "email_sent", "email_open", "email_click", "email_reply", "email_bounce",
    "page_view", "form_submit", "unsubscribe", "meeting_booked",
)
EMAIL_TYPES = ("email_sent", "email_open", "email_click", "email_reply", "email_bounce")
ENGAGEMENT_TYPES = ("email_open", "email_click", "email_reply", "page_view", "form_submit", "meeting_booked")


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``.

    Redelivered copies repeat the whole row, so the distinct rows of any projection
    are the distinct events.  A plain ``distinct`` groups by the row itself in a hash
    aggregate; ``dropDuplicates`` on the id alone keeps its other columns with
    ``first``, which forces a sort-based aggregate."""
    return events.distinct()


TYPED_COLUMNS = ("event_id", "lead_id", "event_type", "event_time", "campaign_id", "subject", "url")


def typed_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct events with ``event_time`` (UTC instant or null) and the metadata's
    ``campaign_id``, ``subject`` and ``url``.

    ``columns`` names the typed columns a caller needs (``event_id`` is always kept);
    deduplicating only those keeps the shuffle narrow and skips unused parsing."""
    wanted = ["event_id"] + [c for c in (columns or TYPED_COLUMNS) if c != "event_id"]
    from_metadata = [c for c in wanted if c in METADATA_FIELDS]
    m = metadata_struct(F.col("metadata"), from_metadata)
    exprs = {
        "event_id": F.col("event_id"), "lead_id": F.col("lead_id"), "event_type": F.col("event_type"),
        "event_time": parse_event_time(F.col("occurred_at")), **{c: m.getField(c) for c in from_metadata},
    }
    return dedup_events(events.select(*[exprs[c].alias(c) for c in wanted]))


def engagement_events(events: DataFrame) -> DataFrame:
    """Distinct engagement events (opens, clicks, replies, page views, form submits,
    meetings) with a lead and a parseable event time, with their UTC ``day``."""
    return typed_events(events, ["lead_id", "event_type", "event_time"]).filter(
        F.col("event_type").isin(list(ENGAGEMENT_TYPES)) & F.col("lead_id").isNotNull()
        & F.col("event_time").isNotNull()
    ).withColumn("day", utc_date(F.col("event_time")))


def _small_result(out: DataFrame, cached: DataFrame) -> DataFrame:
    """Collect a result of one row per group, rebuild it, and release ``cached``."""
    rows = out.collect()
    small = out.sparkSession.createDataFrame(rows, out.schema)
    cached.unpersist()
    return small


def _type_counts(types) -> list[Column]:
    return [F.count(F.when(F.col("event_type") == t, True)).alias(t) for t in types]


def email_engagement_by_campaign(events: DataFrame) -> DataFrame:
    """Per metadata campaign: email sends, opens, clicks, replies, bounces and rates per send."""
    e = typed_events(events, ["campaign_id", "event_type"]).filter(
        F.col("campaign_id").isNotNull() & F.col("event_type").isin(list(EMAIL_TYPES)))
    return engagement_rates(e.groupBy("campaign_id").agg(*_type_counts(EMAIL_TYPES)))


def engagement_rates(counts: DataFrame) -> DataFrame:
    """Name the email counts and add the rates per send (null when nothing was sent)."""
    def rate(c: str) -> Column:
        return rnd(ratio(F.col(c), F.col("email_sent")) * 100, 2)

    return counts.select(
        "campaign_id",
        F.col("email_sent").cast("bigint").alias("sent"),
        F.col("email_open").cast("bigint").alias("opens"),
        F.col("email_click").cast("bigint").alias("clicks"),
        F.col("email_reply").cast("bigint").alias("replies"),
        F.col("email_bounce").cast("bigint").alias("bounces"),
        rate("email_open").alias("open_rate_pct"),
        rate("email_click").alias("click_rate_pct"),
        rate("email_reply").alias("reply_rate_pct"),
        rate("email_bounce").alias("bounce_rate_pct"),
    )


def email_engagement_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and email event type: events and distinct leads reached."""
    e = typed_events(events, ["lead_id", "event_type", "event_time"]).filter(
        F.col("event_time").isNotNull() & F.col("event_type").isin(list(EMAIL_TYPES)))
    return e.groupBy(utc_date(F.col("event_time")).alias("day"), "event_type").agg(
        F.count("*").alias("events"), F.count_distinct("lead_id").alias("leads"))


def daily_active_leads(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct engaged leads and engagement events."""
    return engagement_events(events).groupBy("day").agg(
        F.count_distinct("lead_id").alias("active_leads"), F.count("*").alias("events"))


def active_leads_trailing(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Every day from the first to the last engagement day: ``dau`` (distinct leads that
    day) and ``mau`` (distinct leads engaged in the trailing ``window_days`` days).

    Each lead's engagement days are merged into covered intervals
    ``[first, last + window_days - 1]`` (days closer than the window join one
    interval), so the trailing count is a running sum of interval starts and ends
    over the day series - no per-day fan-out of leads."""
    lead_days = engagement_events(events).select("lead_id", "day").distinct()
    # after the distinct, a lead has at most one row per calendar day
    per_lead = Window.partitionBy("lead_id").orderBy("day")
    gap = F.datediff(F.col("day"), F.lag("day").over(per_lead))
    starts = lead_days.withColumn("_new", F.coalesce((gap > window_days).cast("int"), F.lit(1)))
    blocks = starts.withColumn("_block", F.sum("_new").over(per_lead))
    spans = blocks.groupBy("lead_id", "_block").agg(F.min("day").alias("s"), F.max("day").alias("e"))
    deltas = spans.select(F.col("s").alias("day"), F.lit(1).alias("d")).unionByName(
        spans.select(F.date_add("e", window_days).alias("day"), F.lit(-1).alias("d"))
    ).groupBy("day").agg(F.sum("d").alias("d"))
    dau = lead_days.groupBy("day").agg(F.count("*").alias("dau"))
    series = lead_days.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("day"))
    daily = series.join(deltas, "day", "left").join(dau, "day", "left")
    # the running sum walks the day series, one row per calendar day
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day",
        F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
        F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).cast("bigint").alias("mau"),
    )


def monthly_active_leads(events: DataFrame) -> DataFrame:
    return active_leads_trailing(events).select("day", F.col("mau").alias("active_leads_30d"))


def dau_mau_stickiness(events: DataFrame) -> DataFrame:
    t = active_leads_trailing(events)
    return t.select("day", "dau", "mau",
                    F.when(F.col("dau") == 0, F.lit(0.0)).otherwise(rnd(ratio(F.col("dau"), F.col("mau")) * 100, 2))
                    .alias("stickiness_pct"))


def first_action_after(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Per lead with a parseable creation time: ``created`` and ``first_action``, its
    earliest engagement event at or after creation (null if none).

    Events are reduced to one row per (lead, day) before meeting the leads, and the
    creation day itself - where time of day matters - joins on (lead, day), so a
    lead with a very large share of events is spread over its days."""
    lead_times = leads.select("lead_id", parse_created_time(F.col("created_at")).alias("created")).filter(
        F.col("created").isNotNull() & F.col("lead_id").isNotNull()).withColumn("cday", utc_date(F.col("created")))
    eng = engagement_events(events).select("lead_id", "day", "event_time")
    per_day = eng.groupBy("lead_id", "day").agg(F.min("event_time").alias("t"))
    later_days = per_day.join(lead_times.select("lead_id", "cday"), "lead_id").filter(
        F.col("day") > F.col("cday")).groupBy("lead_id").agg(F.min("t").alias("t_later"))
    same_day = eng.join(lead_times, (eng["lead_id"] == lead_times["lead_id"]) & (eng["day"] == lead_times["cday"])
                        ).filter(F.col("event_time") >= F.col("created")).groupBy(eng["lead_id"]).agg(
        F.min("event_time").alias("t_same"))
    return lead_times.join(later_days, "lead_id", "left").join(same_day, "lead_id", "left").select(
        "lead_id", "created", F.least("t_same", "t_later").alias("first_action"))


def time_to_first_action(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Per creation month: leads, leads that acted, and median and 90th percentile hours
    to the first engagement (exact, linearly interpolated)."""
    # the first-action table feeds three passes (counts, range sampling, ranking): keep it once
    fa = first_action_after(leads, events).withColumn("cohort", utc_month(F.col("created"))).withColumn(
        "hours", (F.unix_micros("first_action") - F.unix_micros("created")) / F.lit(3.6e9)).persist()
    counts = fa.groupBy("cohort").agg(F.count("*").alias("leads"), F.count("first_action").alias("acted"))
    pct = exact_percentiles(fa.filter(F.col("hours").isNotNull()), ["cohort"], "hours", [0.5, 0.9],
                            ["p50_hours", "p90_hours"], tie_col="lead_id")
    out = counts.join(pct, "cohort", "left").select(
        "cohort", F.col("leads").cast("bigint"), F.col("acted").cast("bigint"), "p50_hours", "p90_hours")
    return _small_result(out, fa)


def followup_due(leads: DataFrame, events: DataFrame, as_of: str = "2025-01-01T00:00:00Z",
                 idle_days: int = 14) -> DataFrame:
    """Open leads (mql, sql or opportunity, not converted) whose last engagement before
    the as-of instant is missing or more than ``idle_days`` old."""
    as_of_us = instant_micros(as_of)
    open_leads = leads.filter(F.col("stage").isin("mql", "sql", "opportunity") & (
        F.col("converted").isNull() | (F.col("converted") != 1)))
    last = engagement_events(events).filter(F.unix_micros("event_time") < F.lit(as_of_us)).groupBy(
        "lead_id").agg(F.max("event_time").alias("last_activity_at"))
    j = open_leads.select("lead_id", "campaign_id", "stage").join(last, "lead_id", "left")
    due = F.col("last_activity_at").isNull() | (
        F.unix_micros("last_activity_at") < F.lit(as_of_us - idle_days * MICROS_PER_DAY))
    return j.filter(due).select(
        "lead_id", "campaign_id", "stage", "last_activity_at",
        whole_days_between(F.col("last_activity_at"), as_of_us).alias("days_idle"))


def suppression_list(events: DataFrame) -> DataFrame:
    """Leads never to email again: any unsubscribe, else any bounce; with the earliest
    parseable time of the chosen reason."""
    e = typed_events(events, ["lead_id", "event_type", "event_time"]).filter(
        F.col("lead_id").isNotNull() & F.col("event_type").isin("unsubscribe", "email_bounce"))
    agg = e.groupBy("lead_id").agg(
        F.count(F.when(F.col("event_type") == "unsubscribe", True)).alias("_u"),
        F.min(F.when(F.col("event_type") == "unsubscribe", F.col("event_time"))).alias("_tu"),
        F.min(F.when(F.col("event_type") == "email_bounce", F.col("event_time"))).alias("_tb"),
    )
    unsub = F.col("_u") > 0
    return agg.select("lead_id", F.when(unsub, "unsubscribe").otherwise("bounce").alias("reason"),
                      F.when(unsub, F.col("_tu")).otherwise(F.col("_tb")).alias("first_at"))


def lead_activity_pivot(events: DataFrame) -> DataFrame:
    """One row per lead: first and last event time and a count per event type."""
    e = typed_events(events, ["lead_id", "event_type", "event_time"]).filter(F.col("lead_id").isNotNull())
    other = F.count(F.when(~F.coalesce(F.col("event_type").isin(list(EVENT_TYPES)), F.lit(False)), True))
    agg = e.groupBy("lead_id").agg(
        F.min("event_time").alias("first_event_at"), F.max("event_time").alias("last_event_at"),
        *_type_counts(EVENT_TYPES), other.alias("other_events"))
    return agg.select("lead_id", "first_event_at", "last_event_at",
                      *[F.col(t).cast("bigint") for t in EVENT_TYPES], F.col("other_events").cast("bigint"))


def throughput_latency_daily(events: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, distinct events, delivery latency percentiles (exact,
    interpolated) and arrivals more than an hour late.  Every row counts."""
    # the narrow latency table feeds three passes (counts, range sampling, ranking): keep it once
    e = events.select("event_id", "ingested_at", parse_event_time(F.col("occurred_at")).alias("t")).withColumn(
        "day", utc_date(F.col("ingested_at"))).withColumn(
        "latency", seconds_between(F.col("t"), F.col("ingested_at"))).select("event_id", "day", "latency").persist()
    counts = e.groupBy("day").agg(
        F.count("*").alias("events"), F.count_distinct("event_id").alias("distinct_events"),
        F.count(F.when(F.col("latency") > 3600, True)).alias("late_events"))
    pct = exact_percentiles(e.filter(F.col("latency").isNotNull()), ["day"], "latency", [0.5, 0.95],
                            ["p50_latency_s", "p95_latency_s"], tie_col="event_id")
    out = counts.join(pct, "day", "left").select(
        "day", F.col("events").cast("bigint"), F.col("distinct_events").cast("bigint"),
        "p50_latency_s", "p95_latency_s", F.col("late_events").cast("bigint"))
    return _small_result(out, e)


def anomaly_alerts_daily(events: DataFrame, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose per-type event count is at least ``threshold`` sample standard
    deviations from the mean of the previous ``window`` days."""
    e = typed_events(events, ["event_type", "event_time"]).filter(F.col("event_time").isNotNull()).withColumn(
        "day", utc_date(F.col("event_time")))
    counts = e.groupBy("event_type", "day").agg(F.count("*").alias("count"))
    spans = counts.groupBy("event_type").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    series = spans.select("event_type", "a", F.explode(F.sequence("a", "b")).alias("day"))
    s, c = series.alias("s"), counts.alias("c")
    cond = [F.col("s.event_type").eqNullSafe(F.col("c.event_type")), F.col("s.day") == F.col("c.day")]
    full = s.join(c, cond, "left").select(
        F.col("s.event_type").alias("event_type"), F.col("s.a").alias("a"), F.col("s.day").alias("day"),
        F.coalesce(F.col("c.count"), F.lit(0)).alias("count"))
    w = Window.partitionBy("event_type").orderBy("day").rowsBetween(-window, -1)
    stats = full.withColumns({
        "mean_28d": F.avg(F.col("count").cast("double")).over(w),
        "std_28d": F.stddev_samp(F.col("count").cast("double")).over(w),
        "_ok": F.datediff("day", "a") >= window,
    })
    z = (F.col("count") - F.col("mean_28d")) / F.col("std_28d")
    return stats.filter(F.col("_ok") & (F.col("std_28d") > 0)).withColumn("z", z).filter(
        F.abs(F.col("z")) >= threshold).select(
        "day", "event_type", F.col("count").cast("bigint"), "mean_28d", "std_28d", "z")


def lead_journey_paths(leads: DataFrame, events: DataFrame, top: int = 20, steps: int = 5) -> DataFrame:
    """The ``top`` most common engagement paths: per lead, event types in time order with
    repeats of the previous type dropped, first ``steps`` joined by `` > ``."""
    e = typed_events(events, ["lead_id", "event_type", "event_time"]).filter(
        F.col("lead_id").isNotNull() & F.col("event_time").isNotNull() & F.col("event_type").isin(list(EVENT_TYPES)))
    day = utc_date(F.col("event_time"))
    prev = with_previous(e.select("lead_id", "event_time", "event_id", "event_type"), ["lead_id"],
                         ["event_time", "event_id"], day, ["event_type"])
    changes = prev.filter(F.col("prev_event_type").isNull() | (F.col("prev_event_type") != F.col("event_type")))
    firsts = first_n_per_key(changes, ["lead_id"], ["event_time", "event_id"], utc_date(F.col("event_time")), steps)
    paths = firsts.groupBy("lead_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_n", "event_type"))),
                                 lambda s: s.getField("event_type")), " > ").alias("path"))
    won = leads.select("lead_id", (F.col("converted") == 1).alias("_won"))
    per_path = paths.join(won, "lead_id", "left").groupBy("path").agg(
        F.count("*").alias("leads"), F.count(F.when(F.col("_won"), True)).alias("converted_leads"))
    ranked = per_path.orderBy(F.desc("leads"), F.asc("path")).limit(top)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("leads"), F.asc("path")))).select(
        F.col("rank").cast("int"), "path", F.col("leads").cast("bigint"), F.col("converted_leads").cast("bigint"))


def top_pages(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most visited landing pages (url before any ``?``) over distinct events."""
    e = typed_events(events, ["url"]).filter(F.col("url").isNotNull()).select(
        F.substring_index(F.col("url"), "?", 1).alias("page"))
    counts = e.groupBy("page").agg(F.count("*").alias("events_estimate"))
    ranked = counts.orderBy(F.desc("events_estimate"), F.asc("page")).limit(top)
    return ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("events_estimate"), F.asc("page")))).select(
        F.col("rank").cast("int"), "page", F.col("events_estimate").cast("bigint"))


def deliverability_by_domain(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Per recipient email domain (lower-cased, from the lead's address): email sends,
    opens, bounces and unsubscribes with rates per send.

    Events are counted per lead first, so the join to leads is one row per lead."""
    per_lead = typed_events(events, ["lead_id", "event_type"]).filter(F.col("lead_id").isNotNull()).groupBy(
        "lead_id").agg(*_type_counts(("email_sent", "email_open", "email_bounce", "unsubscribe")))
    domains = leads.select("lead_id", F.lower(F.trim(F.substring_index(F.col("email"), "@", -1))).alias("domain")
                           ).filter(F.col("email").contains("@"))
    agg = per_lead.join(domains, "lead_id").groupBy("domain").agg(
        F.count("*").alias("leads"),
        *[F.sum(t).alias(t) for t in ("email_sent", "email_open", "email_bounce", "unsubscribe")])

    def rate(c: str) -> Column:
        return rnd(ratio(F.col(c), F.col("email_sent")) * 100, 2)

    return agg.select(
        "domain", F.col("leads").cast("bigint"), F.col("email_sent").cast("bigint").alias("sent"),
        F.col("email_open").cast("bigint").alias("opens"), F.col("email_bounce").cast("bigint").alias("bounces"),
        F.col("unsubscribe").cast("bigint").alias("unsubscribes"),
        rate("email_open").alias("open_rate_pct"), rate("email_bounce").alias("bounce_rate_pct"),
        rate("unsubscribe").alias("unsubscribe_rate_pct"))
