"""Campaign KPIs: channel performance, funnel, cohorts, return on investment, snapshot.

Every report starts from ``lead_rollup``: one row per ``campaign_id`` with lead
counts, conversions, deal sums and per-stage counts.  Aggregating leads before the
join keeps the join one-to-one on campaign keys, so a campaign that owns a large
share of all leads costs one row, not a skewed join partition.  Campaign keys are
unique (the store keeps them so), which lets counts stand in for distinct counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio, rnd
from marketlens.functions.timeparse import (
    parse_created_time,
    parse_iso_date,
    utc_date,
    utc_month,
    utc_week_monday,
)
from marketlens.operators.ranking import value_stats_frame
from marketlens.operators.sequences import with_previous
from marketlens.sources.feeds import parse_lead_feed

FUNNEL_STAGES = ("new", "mql", "sql", "opportunity", "won")
# Money is summed exactly in decimal and turned into a double only in the output, so
# totals do not depend on how rows are split into partitions or on summation order.
MONEY = "decimal(38,10)"
SPEND_MODES = ("per_lead", "per_campaign")


def _stage_col(stage: str) -> str:
    return f"n_{stage}"


def lead_rollup(leads: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per campaign_id (and ``extra_keys``): lead rows, leads, conversions, deal sum and
    count, and a count per funnel stage (exact stage text)."""
    stage_counts = [
        F.count(F.when(F.col("stage") == s, True)).alias(_stage_col(s)) for s in FUNNEL_STAGES
    ]
    return leads.groupBy("campaign_id", *extra_keys).agg(
        F.count("*").alias("lead_rows"),
        F.count("lead_id").alias("leads"),
        F.sum(F.col("converted").cast("long")).alias("won"),
        F.sum(F.col("deal_value").cast(MONEY)).alias("revenue"),
        F.count("deal_value").alias("deal_count"),
        *stage_counts,
    )


def campaign_facts(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Campaigns left-joined to their lead rollup (exact ``campaign_id`` match)."""
    rollup = lead_rollup(leads.filter(F.col("campaign_id").isNotNull()))
    return campaigns.select("campaign_id", "name", "channel", F.col("spend").cast(MONEY).alias("spend")).join(
        rollup, "campaign_id", "left"
    )


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def channel_performance(campaigns: DataFrame, leads: DataFrame, spend_mode: str = "per_lead") -> DataFrame:
    """Per channel: campaigns, spend, leads, conversions, pipeline value and ratios.

    ``spend_mode="per_lead"`` (default) repeats each campaign's spend once per lead,
    as a spend sum taken after joining campaigns to leads does; ``"per_campaign"``
    counts it once, which is what real reporting wants.  Ratios are rounded half
    to even at 2 places and are 0 when the denominator is 0.
    """
    if spend_mode not in SPEND_MODES:
        raise ValueError(f"spend_mode must be one of {SPEND_MODES}")
    facts = campaign_facts(campaigns, leads)
    weight = F.greatest(F.lit(1), _zero(F.col("lead_rows"))) if spend_mode == "per_lead" else F.lit(1)
    agg = facts.groupBy("channel").agg(
        F.count("campaign_id").alias("campaigns"),
        F.sum(F.col("spend") * weight).alias("total_spend"),
        F.sum("leads").alias("total_leads"),
        F.sum("won").alias("conversions"),
        F.sum("revenue").alias("pipeline_value"),
    )
    agg = agg.select(
        "channel",
        F.col("campaigns").cast("bigint"),
        _zero(F.col("total_spend")).cast("double").alias("total_spend"),
        _zero(F.col("total_leads")).cast("bigint").alias("total_leads"),
        _zero(F.col("conversions")).cast("bigint").alias("conversions"),
        _zero(F.col("pipeline_value")).cast("double").alias("pipeline_value"),
    )
    return agg.withColumns({
        "cpl": _zero(rnd(ratio(F.col("total_spend"), F.col("total_leads")), 2)),
        "cac": _zero(rnd(ratio(F.col("total_spend"), F.col("conversions")), 2)),
        "cvr_pct": _zero(rnd(ratio(F.col("conversions"), F.col("total_leads")) * 100, 2)),
        "roas": _zero(rnd(ratio(F.col("pipeline_value"), F.col("total_spend")), 2)),
    })


def _funnel_structs(counts: Sequence[Column]) -> Column:
    """Array of (stage, count, drop_off_pct) structs from the five stage counts."""
    items = []
    prev = None
    for stage, c in zip(FUNNEL_STAGES, counts):
        if prev is None:
            drop = F.lit(0.0)
        else:
            drop = F.when(prev > 0, rnd((F.lit(1.0) - ratio(c, prev)) * 100, 1)).otherwise(F.lit(0.0))
        items.append(F.struct(F.lit(stage).alias("stage"), c.cast("bigint").alias("count"),
                              drop.cast("double").alias("drop_off_pct")))
        prev = c
    return F.array(*items)


def funnel_metrics(leads: DataFrame) -> DataFrame:
    """Five rows, one per stage in funnel order: leads currently at that exact stage
    and the drop-off from the stage before (negative when a stage holds more)."""
    counts = leads.agg(*[F.count(F.when(F.col("stage") == s, True)).alias(_stage_col(s)) for s in FUNNEL_STAGES])
    return counts.select(F.inline(_funnel_structs([F.col(_stage_col(s)) for s in FUNNEL_STAGES])))


def funnel_by_channel(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """The five-stage funnel per campaign channel; leads of unknown campaigns left out."""
    facts = campaign_facts(campaigns, leads)
    agg = facts.groupBy("channel").agg(*[_zero(F.sum(_stage_col(s))).alias(_stage_col(s)) for s in FUNNEL_STAGES])
    return agg.select("channel", F.inline(_funnel_structs([F.col(_stage_col(s)) for s in FUNNEL_STAGES])))


def funnel_reached_stage(leads: DataFrame) -> DataFrame:
    """Cumulative funnel: leads that reached at least each stage, with step conversion."""
    counts = [F.count(F.when(F.col("stage") == s, True)) for s in FUNNEL_STAGES]
    agg = leads.agg(*[c.alias(_stage_col(s)) for c, s in zip(counts, FUNNEL_STAGES)])
    reached = []
    for i in range(len(FUNNEL_STAGES)):
        total = F.lit(0)
        for s in FUNNEL_STAGES[i:]:
            total = total + F.col(_stage_col(s))
        reached.append(total)
    items, prev = [], None
    for stage, r in zip(FUNNEL_STAGES, reached):
        step = F.lit(100.0) if prev is None else F.when(prev > 0, rnd(ratio(r, prev) * 100, 1)).otherwise(0.0)
        items.append(F.struct(F.lit(stage).alias("stage"), r.cast("bigint").alias("reached"),
                              step.cast("double").alias("step_pct")))
        prev = r
    return agg.select(F.inline(F.array(*items)))


def _cohort_label(period: str) -> Column:
    ts = parse_created_time(F.col("created_at"))
    if period == "month":
        return utc_month(ts)
    if period == "week":
        return utc_week_monday(ts)
    if period == "day":
        return F.date_format(utc_date(ts), "yyyy-MM-dd")
    if period == "quarter":
        return F.concat(F.date_format(utc_date(ts), "yyyy"), F.lit("-Q"), F.quarter(utc_date(ts)))
    if period == "year":
        return F.date_format(utc_date(ts), "yyyy")
    raise ValueError("period must be 'year', 'quarter', 'month', 'week' or 'day'")


def _cohort_measures(grouped) -> DataFrame:
    return grouped.agg(
        F.sum("lead_rows").alias("leads"),
        F.sum("won").alias("converted"),
        F.sum("revenue").alias("_deal_sum"),
        F.sum("deal_count").alias("_deal_n"),
    )


def _cohort_finish(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *keys,
        F.col("leads").cast("bigint"),
        _zero(F.col("converted")).cast("bigint").alias("converted"),
        _zero(ratio(F.col("_deal_sum"), F.col("_deal_n"))).alias("avg_deal_value"),
        _zero(rnd(ratio(_zero(F.col("converted")), F.col("leads")) * 100, 2)).alias("conversion_rate_pct"),
    )


def cohort_conversion(leads: DataFrame, period: str = "month") -> DataFrame:
    """Per creation period (UTC month by default, or ISO week starting Monday):
    leads, conversions, mean deal value (unrounded) and conversion rate.
    Unparseable creation times form one cohort with a null label, sorted first."""
    labelled = leads.withColumn("cohort", _cohort_label(period))
    measures = labelled.groupBy("cohort").agg(
        F.count("*").alias("leads"),
        F.sum(F.col("converted").cast("long")).alias("converted"),
        F.sum(F.col("deal_value").cast(MONEY)).alias("_deal_sum"),
        F.count("deal_value").alias("_deal_n"),
    )
    return _cohort_finish(measures, ["cohort"]).orderBy(F.asc_nulls_first("cohort"))


def cohort_conversion_by_channel(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Monthly cohorts split by campaign channel; leads of unknown campaigns left out.

    Leads are first reduced to (campaign, cohort) rows, so the join to campaigns
    sees at most one row per campaign and month."""
    labelled = leads.filter(F.col("campaign_id").isNotNull()).withColumn("cohort", _cohort_label("month"))
    per_campaign = lead_rollup(labelled, ["cohort"])
    joined = per_campaign.join(campaigns.select("campaign_id", "channel"), "campaign_id", "inner")
    return _cohort_finish(_cohort_measures(joined.groupBy("channel", "cohort")), ["channel", "cohort"])


def _roi(facts: DataFrame | None = None) -> Column:
    return _zero(rnd(ratio(F.col("revenue") - F.col("spend"), F.col("spend")) * 100, 1))


def campaign_roi(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Per campaign: leads, wins, revenue and return on investment, best first.

    The ratio is taken before filling nulls: no leads or no deal values give 0, as
    do zero or null spend, while leads whose deals are all 0 give -100."""
    facts = campaign_facts(campaigns, leads)
    return facts.select(
        "campaign_id", "name", "channel",
        _zero(F.col("spend")).cast("double").alias("spend"),
        _zero(F.col("leads")).cast("bigint").alias("leads"),
        _zero(F.col("won")).cast("bigint").alias("won"),
        _zero(F.col("revenue")).cast("double").alias("revenue"),
        _roi(facts).alias("roi_pct"),
    ).orderBy(F.desc("roi_pct"), F.asc("campaign_id"))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """First ``k`` rows of each group under ``order``, numbered 1..k.

    Two phases: the top ``k`` within each (group, salt) slice, then within each
    group over at most ``k * salt_buckets`` survivors, so a group holding a large
    share of all rows is ranked by many tasks.  ``order`` must be total (end it
    with a key) for the result to be deterministic.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)


def top_campaigns_per_channel(campaigns: DataFrame, leads: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` campaigns with the best return on investment in each channel."""
    facts = campaign_facts(campaigns, leads)
    roi = facts.select("channel", "campaign_id", _roi(facts).alias("roi_pct"))
    top = top_k_per_group(roi, ["channel"], [F.desc("roi_pct"), F.asc("campaign_id")], k)
    return top.select("channel", F.col("rank").cast("int"), "campaign_id", "roi_pct")


def channel_rollup(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Campaign measures with drill-down subtotals per channel and overall."""
    facts = campaign_facts(campaigns, leads)
    agg = facts.rollup("channel", "campaign_id").agg(
        F.grouping_id().alias("_gid"),
        F.count("campaign_id").alias("campaigns"),
        F.sum("spend").alias("spend"),
        F.sum("leads").alias("leads"),
        F.sum("won").alias("conversions"),
        F.sum("revenue").alias("pipeline_value"),
    )
    level = F.when(F.col("_gid") == 0, "campaign").when(F.col("_gid") == 1, "channel").otherwise("total")
    return agg.filter(F.col("_gid").isin(0, 1, 3)).select(
        level.alias("level"),
        F.when(F.col("_gid") < 3, F.col("channel")).alias("channel"),
        F.when(F.col("_gid") == 0, F.col("campaign_id")).alias("campaign_id"),
        F.col("campaigns").cast("bigint"),
        _zero(F.col("spend")).cast("double").alias("spend"),
        _zero(F.col("leads")).cast("bigint").alias("leads"),
        _zero(F.col("conversions")).cast("bigint").alias("conversions"),
        _zero(F.col("pipeline_value")).cast("double").alias("pipeline_value"),
    )


def dashboard_snapshot(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """One row: grand totals over the channel report (spend repeated per lead, leads of
    unknown campaigns left out), blended costs, and the funnel over every lead.

    Campaigns are full-outer-joined to the lead rollup so that one aggregate yields
    both the matched totals and the funnel counts of all leads."""
    rollup = lead_rollup(leads)
    camp = campaigns.select("campaign_id", F.col("spend").cast(MONEY).alias("spend"), F.lit(True).alias("_c"))
    both = camp.join(rollup, "campaign_id", "full_outer")
    matched = F.col("_c").isNotNull()
    agg = both.agg(
        F.sum(F.when(matched, F.col("spend") * F.greatest(F.lit(1), _zero(F.col("lead_rows"))))).alias("ts"),
        F.sum(F.when(matched, F.col("leads"))).alias("tl"),
        F.sum(F.when(matched, F.col("won"))).alias("tc"),
        F.sum(F.when(matched, F.col("revenue"))).alias("pv"),
        *[_zero(F.sum(_stage_col(s))).alias(_stage_col(s)) for s in FUNNEL_STAGES],
    )
    ts, tl, tc = _zero(F.col("ts")).cast("double"), _zero(F.col("tl")).cast("bigint"), _zero(F.col("tc")).cast("bigint")
    return agg.select(
        rnd(ts, 2).alias("total_spend"),
        tl.alias("total_leads"),
        tc.alias("total_conversions"),
        rnd(ts / F.greatest(tl, F.lit(1)).cast("double"), 2).alias("blended_cpl"),
        rnd(ts / F.greatest(tc, F.lit(1)).cast("double"), 2).alias("blended_cac"),
        rnd(_zero(F.col("pv")).cast("double"), 2).alias("pipeline_value"),
        _funnel_structs([F.col(_stage_col(s)) for s in FUNNEL_STAGES]).alias("funnel_stages"),
    )


def snapshot_document(snapshot: DataFrame) -> DataFrame:
    """The snapshot as one JSON document in column ``snapshot``."""
    return snapshot.select(F.to_json(F.struct(*snapshot.columns)).alias("snapshot"))


def campaign_budget_pacing(campaigns: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Budget use against elapsed flight time per campaign, flagging overspend.

    Flight dates count only as valid ``YYYY-MM-DD`` dates; elapsed days are kept
    between 0 and the flight length."""
    start, end = parse_iso_date(F.col("start_date")), parse_iso_date(F.col("end_date"))
    total = F.when(end >= start, F.datediff(end, start) + 1)
    elapsed = F.least(F.greatest(F.datediff(F.to_date(F.lit(as_of)), start), F.lit(0)), total)
    budget, spend = F.col("budget").cast("double"), F.col("spend").cast("double")
    return campaigns.select(
        "campaign_id", "channel", budget.alias("budget"), spend.alias("spend"),
        total.cast("int").alias("days_total"),
        F.when(total.isNotNull(), elapsed).cast("int").alias("days_elapsed"),
        rnd(ratio(spend, budget) * 100, 2).alias("budget_used_pct"),
        (spend > budget).alias("over_budget"),
    )


def _won_leads(leads: DataFrame) -> DataFrame:
    created = parse_created_time(F.col("created_at"))
    won_on = parse_iso_date(F.col("converted_at"))
    return leads.filter(F.col("converted") == 1).select(
        "lead_id", "campaign_id", utc_date(created).alias("open_day"), won_on.alias("close_day"),
        "deal_value",
    ).filter(F.col("open_day").isNotNull() & F.col("close_day").isNotNull())


def time_to_conversion(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Per channel: won leads and the mean and median whole days from creation to conversion.

    Leads are reduced to a (campaign, days) histogram before the join, and the
    median is read from the per-channel histogram of day counts."""
    won = _won_leads(leads.filter(F.col("campaign_id").isNotNull()))
    per_campaign = won.groupBy("campaign_id", F.datediff("close_day", "open_day").alias("days")).agg(
        F.count("*").alias("n"))
    hist = per_campaign.join(campaigns.select("campaign_id", "channel"), "campaign_id").groupBy(
        "channel", "days").agg(F.sum("n").alias("n"))
    expanded_mean = hist.groupBy("channel").agg(
        F.sum("n").alias("won_leads"), (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"))
    mid = value_stats_frame(
        hist, ["channel"], "days",
        [lambda n: F.floor((n - 1) / 2), lambda n: F.floor(n / 2)], weight_col="n",
    )
    # channel may be null (its own group), so the two per-channel halves join null-safely
    joined = expanded_mean.join(mid, expanded_mean["channel"].eqNullSafe(mid["channel"]))
    return joined.select(
        expanded_mean["channel"], F.col("won_leads").cast("bigint"), F.col("avg_days").cast("double"),
        ((F.col("_v0") + F.col("_v1")) / F.lit(2.0)).alias("median_days"),
    )


def open_close_health(leads: DataFrame) -> DataFrame:
    """Leads opened and closed per UTC day with the running open balance, every day
    from the first to the last open or close date."""
    created = parse_created_time(F.col("created_at"))
    opens = leads.select(utc_date(created).alias("day")).filter(F.col("day").isNotNull())
    closes = leads.filter(created.isNotNull() & (F.col("converted") == 1)).select(
        parse_iso_date(F.col("converted_at")).alias("day")).filter(F.col("day").isNotNull())
    flows = opens.select("day", F.lit(1).alias("o"), F.lit(0).alias("c")).unionByName(
        closes.select("day", F.lit(0).alias("o"), F.lit(1).alias("c"))
    ).groupBy("day").agg(F.sum("o").alias("opened"), F.sum("c").alias("closed"))
    days = flows.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("day"))
    daily = days.join(flows, "day", "left").select(
        "day", _zero(F.col("opened")).alias("opened"), _zero(F.col("closed")).alias("closed"))
    # one row per calendar day: the running sums walk the day series, bounded by its span
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = _zero(F.sum(F.col("opened") - F.col("closed")).over(w))
    return daily.select(
        "day", start.cast("bigint").alias("open_at_start"), F.col("opened").cast("bigint"),
        F.col("closed").cast("bigint"),
        (start + F.col("opened") - F.col("closed")).cast("bigint").alias("open_at_end"),
    )


def stage_transitions(updates: DataFrame, block: int = 1 << 16) -> DataFrame:
    """From the lead feed: per (from_stage, to_stage), how often a lead's stage changed
    between consecutive valid records and the mean hours between those records.

    Records count when the feed would accept them and carry a lead id and a stage
    given as a JSON string.  Consecutive records are paired within blocks of
    ``update_seq`` and stitched across block edges, so a lead updated very often
    is not sorted in one task."""
    valid, _ = parse_lead_feed(updates)
    recs = valid.filter(F.col("stage_given") & F.col("lead_id").isNotNull()).select("lead_id", "update_seq", "received_at", "stage")
    paired = with_previous(recs, ["lead_id"], ["update_seq"], F.floor(F.col("update_seq") / block),
                           ["stage", "received_at"])
    moves = paired.filter(F.col("prev_stage").isNotNull() & (F.col("prev_stage") != F.col("stage")))
    hours = (F.unix_micros("received_at") - F.unix_micros("prev_received_at")) / F.lit(3.6e9)
    return moves.groupBy(F.col("prev_stage").alias("from_stage"), F.col("stage").alias("to_stage")).agg(
        F.count("*").alias("transitions"), F.avg(hours).alias("avg_hours"))
