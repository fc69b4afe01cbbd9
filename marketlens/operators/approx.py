"""Approximate aggregates: sketch-based distinct counts and quantiles.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): exact
coupon lists while a group is small, a fixed-size register array after, with a
relative standard error of about ``1.04 / sqrt(2^lgConfigK)``.  Quantiles use
``percentile_approx`` (Greenwald-Khanna summaries).  Both keep a bounded,
mergeable buffer per group, so they aggregate partially in every task and never
gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.jsonfields import metadata_struct
from marketlens.operators.events import engagement_events
from marketlens.operators.joins import lookup_join

# log2 of the HLL register count: 13 gives about 1.1% standard error, 14 about 0.8%.
CAMPAIGN_LG_K = 13
DAILY_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_leads_per_campaign(events: DataFrame) -> DataFrame:
    """Estimated distinct leads touched per metadata campaign.  Distinct counts ignore
    redelivered copies, so no deduplicating shuffle is needed."""
    touched = events.select("lead_id", metadata_struct(F.col("metadata"), ["campaign_id"]).getField("campaign_id").alias("campaign_id"))
    return touched.filter(F.col("lead_id").isNotNull() & F.col("campaign_id").isNotNull()).groupBy(
        "campaign_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("lead_id", CAMPAIGN_LG_K)).cast("double").alias("leads_estimate"))


def daily_active_leads(events: DataFrame) -> DataFrame:
    """Per UTC day: estimated distinct engaged leads and the exact engagement event count."""
    return engagement_events(events).groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("lead_id", DAILY_LG_K)).cast("double").alias("active_leads_estimate"),
        F.count("*").alias("events"))


def deal_value_quantiles(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Per channel: won deals and approximate quartiles and 90th percentile of their value."""
    won = leads.filter((F.col("converted") == 1) & F.col("deal_value").isNotNull()).select("campaign_id", "deal_value")
    joined = lookup_join(won, campaigns.select("campaign_id", "channel"), "campaign_id")
    q = F.percentile_approx("deal_value", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    agg = joined.groupBy("channel").agg(F.count("*").alias("won_leads"), q.alias("q"))
    return agg.select("channel", F.col("won_leads").cast("bigint"),
                      *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def purchase_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Per store: purchases with an amount and approximate median, 90th and 99th percentiles."""
    rows = transactions.filter(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("store").agg(F.count("*").alias("purchases"), q.alias("q"))
    return agg.select("store", F.col("purchases").cast("bigint"),
                      *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
