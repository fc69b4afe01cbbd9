"""Conversion attribution to campaigns (first touch, last touch, linear) and to
channels (Markov removal effect).

A touch is a distinct event of the lead with a parseable event time and a
metadata campaign.  A conversion is a lead with ``converted = 1`` and a valid
``converted_at`` date; touches count up to the end of that UTC day, that is on
any day up to and including it.  Because the cutoff is a whole day, events are
first reduced to one row per (lead, day) - the day's earliest and latest touch
and its per-campaign touch counts - so a lead with a very large share of all
events meets its conversion as a few rows per day.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timeparse import parse_iso_date, utc_date
from marketlens.operators.events import typed_events
from marketlens.operators.joins import lookup_join
from marketlens.operators.sequences import with_previous
from marketlens.session import checkpoint_dir

START, CONVERSION, NO_CONVERSION = "(start)", "(conversion)", "(null)"


def conversions(leads: DataFrame) -> DataFrame:
    """Converted leads with their conversion day and deal value (null as 0)."""
    return leads.filter((F.col("converted") == 1) & F.col("lead_id").isNotNull()).select(
        "lead_id", parse_iso_date(F.col("converted_at")).alias("conv_day"),
        F.coalesce(F.col("deal_value").cast("double"), F.lit(0.0)).alias("deal"),
    ).filter(F.col("conv_day").isNotNull())


def touches(events: DataFrame) -> DataFrame:
    return typed_events(events, ["lead_id", "event_time", "campaign_id"]).filter(
        F.col("lead_id").isNotNull() & F.col("event_time").isNotNull() & F.col("campaign_id").isNotNull()
    ).withColumn("day", utc_date(F.col("event_time")))


def _sum_credit(shares: DataFrame) -> DataFrame:
    """Conversions and revenue per campaign; conversions without a touch have a null campaign."""
    return shares.groupBy("campaign_id").agg(
        F.sum("share").alias("conversions"), F.sum(F.col("share") * F.col("deal")).alias("revenue"))


def single_touch(leads: DataFrame, events: DataFrame, which: str = "first") -> DataFrame:
    """Credit each conversion wholly to its first (earliest; ties by smallest event id) or
    last (latest; ties by largest event id) touch up to the conversion day."""
    if which not in ("first", "last"):
        raise ValueError("which must be 'first' or 'last'")
    pick = F.min if which == "first" else F.max
    key = F.struct("event_time", "event_id", "campaign_id")
    per_day = touches(events).groupBy("lead_id", "day").agg(pick(key).alias("t"))
    conv = conversions(leads)
    chosen = per_day.join(conv.select("lead_id", "conv_day"), "lead_id").filter(
        F.col("day") <= F.col("conv_day")).groupBy("lead_id").agg(pick("t").alias("t"))
    credited = chosen.select("lead_id", F.col("t.campaign_id").alias("campaign_id"))
    return _sum_credit(conv.join(credited, "lead_id", "left").withColumn("share", F.lit(1.0)))


def linear(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Split each conversion and its deal value equally over its touches up to the
    conversion day; several touches of one campaign add up.

    A lead with a large share of all touches has many (day, campaign) rows, so these
    meet their conversion through a lookup that spreads a hot key."""
    checkpoint_dir(leads.sparkSession)
    per_day = touches(events).groupBy("lead_id", "day", "campaign_id").agg(F.count("*").alias("n"))
    conv = conversions(leads)
    mine = lookup_join(per_day, conv.select("lead_id", "conv_day"), "lead_id").filter(F.col("day") <= F.col("conv_day"))
    per_campaign = mine.groupBy("lead_id", "campaign_id").agg(F.sum("n").alias("n")).checkpoint()
    totals = per_campaign.groupBy("lead_id").agg(F.sum("n").alias("k"))
    worth = conv.join(totals, "lead_id", "left").select("lead_id", "deal", "k")
    touched = lookup_join(per_campaign, worth.filter("k is not null"), "lead_id").select(
        "campaign_id", (F.col("n") / F.col("k")).alias("share"), "deal")
    untouched = worth.filter("k is null").select(
        F.lit(None).cast("string").alias("campaign_id"), F.lit(1.0).alias("share"), "deal")
    return _sum_credit(touched.unionByName(untouched))


def channel_transitions(campaigns: DataFrame, leads: DataFrame, events: DataFrame) -> DataFrame:
    """Counts of transitions between states of each lead's channel path.

    A lead's path starts at ``(start)``, visits the channel of each touch in time
    order (touches up to the conversion day for converted leads) and ends in
    ``(conversion)`` or ``(null)``.  Touches of campaigns missing from the campaign
    table use the channel ``(unknown)``."""
    conv = conversions(leads).select("lead_id", "conv_day")
    channel = campaigns.select("campaign_id", F.coalesce(F.col("channel"), F.lit("(none)")).alias("channel"))
    t = lookup_join(touches(events), conv, "lead_id", "left").filter(
        F.col("conv_day").isNull() | (F.col("day") <= F.col("conv_day")))
    t = lookup_join(t, channel, "campaign_id", "left").withColumn(
        "channel", F.coalesce("channel", F.lit("(unknown)")))
    steps = with_previous(t.select("lead_id", "event_time", "event_id", "day", "channel"), ["lead_id"],
                          ["event_time", "event_id"], F.col("day"), ["channel"])
    inner = steps.select(F.coalesce(F.col("prev_channel"), F.lit(START)).alias("src"), F.col("channel").alias("dst"))
    last = t.groupBy("lead_id").agg(F.max(F.struct("event_time", "event_id", "channel")).alias("l")).join(
        conv, "lead_id", "left").select(
        F.col("l.channel").alias("src"),
        F.when(F.col("conv_day").isNotNull(), F.lit(CONVERSION)).otherwise(F.lit(NO_CONVERSION)).alias("dst"))
    return inner.unionByName(last).groupBy("src", "dst").agg(F.count("*").alias("n"))


def removal_effects(transitions: list[tuple[str, str, int]]) -> dict[str, float]:
    """Removal effect of each channel in the absorbing Markov chain of transitions.

    The chain has one state per channel plus start, conversion and null; removing
    a channel sends every transition into it to null.  The matrix size is the
    number of channels, so this small solve runs on the driver."""
    states = {s for s, _, _ in transitions} | {d for _, d, _ in transitions}
    channels = sorted(states - {START, CONVERSION, NO_CONVERSION})
    transient = [START] + channels
    idx = {s: i for i, s in enumerate(transient)}
    counts = np.zeros((len(transient), len(transient) + 2))
    for s, d, n in transitions:
        col = idx[d] if d in idx else len(transient) + (0 if d == CONVERSION else 1)
        counts[idx[s], col] += n

    def p_conversion(removed: str | None) -> float:
        m = counts.copy()
        if removed is not None:
            r = idx[removed]
            m[:, len(transient) + 1] += m[:, r]
            m[:, r] = 0
            m[r, :] = 0
            m[r, len(transient) + 1] = 1
        sums = m.sum(axis=1, keepdims=True)
        sums[sums == 0] = 1
        p = m / sums
        q, r_conv = p[:, : len(transient)], p[:, len(transient)]
        try:
            absorb = np.linalg.solve(np.eye(len(transient)) - q, r_conv)
        except np.linalg.LinAlgError:
            absorb = np.linalg.lstsq(np.eye(len(transient)) - q, r_conv, rcond=None)[0]
        return float(absorb[0])

    base = p_conversion(None)
    if base <= 0:
        return {c: 0.0 for c in channels}
    return {c: max(0.0, 1.0 - p_conversion(c) / base) for c in channels}


def markov_channel_attribution(campaigns: DataFrame, leads: DataFrame, events: DataFrame) -> DataFrame:
    """Per channel: removal effect, and the conversions and revenue credited in
    proportion to it.  Transition counting runs distributed; only the transition
    table (channels squared rows) reaches the driver."""
    spark = leads.sparkSession
    rows = [(r["src"], r["dst"], int(r["n"])) for r in channel_transitions(campaigns, leads, events).collect()]
    effects = removal_effects(rows)
    total = sum(effects.values())
    conv = conversions(leads).agg(F.count("*").alias("c"), F.sum("deal").alias("v")).collect()[0]
    n_conv, value = float(conv["c"] or 0), float(conv["v"] or 0.0)
    out = [(c, e, (e / total * n_conv) if total else 0.0, (e / total * value) if total else 0.0)
           for c, e in sorted(effects.items())]
    return spark.createDataFrame(out, "channel string, removal_effect double, conversions double, revenue double")
