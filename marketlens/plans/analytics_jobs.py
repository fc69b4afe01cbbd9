"""Attribution, identity, approximate, quality and model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import approx, attribution, identity, models, quality
from marketlens.plans.rfm_jobs import customer_values, transactions
from marketlens.sources.tables import read_table

QUALITY_TABLES = ("campaigns", "campaign_updates", "leads", "lead_updates", "lead_events", "purchases",
                  "identity_links")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def attribution_first_touch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions and deal value credited to the campaign of each lead's first touch up to its conversion day."""
    return attribution.single_touch(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "lead_events"), "first")


def attribution_last_touch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions and deal value credited to the campaign of each lead's last touch up to its conversion day."""
    return attribution.single_touch(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "lead_events"), "last")


def attribution_linear_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions and deal value split equally over each lead's touches up to its conversion day."""
    return attribution.linear(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "lead_events"))


def markov_channel_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: removal effect in the Markov chain of touch paths and the conversions and revenue it earns."""
    return attribution.markov_channel_attribution(
        _t(spark, tables_dir, "campaigns"), _t(spark, tables_dir, "leads"), _t(spark, tables_dir, "lead_events"))


def id_stitching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity groups: every identifier node with its group key and group size."""
    return identity.stitch(_t(spark, tables_dir, "identity_links"))


def closed_loop_campaign_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: leads matched to customers through identity groups and those customers' purchase revenue."""
    groups = identity.stitch(_t(spark, tables_dir, "identity_links"))
    return identity.closed_loop_revenue(
        _t(spark, tables_dir, "campaigns"), _t(spark, tables_dir, "leads"), groups, _t(spark, tables_dir, "purchases"))


def duplicate_lead_emails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact addresses shared by several leads, with the sorted lead ids, as merge candidates."""
    return identity.duplicate_emails(_t(spark, tables_dir, "leads"))


def approx_distinct_leads_per_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct leads touched per metadata campaign (HLL sketch)."""
    return approx.distinct_leads_per_campaign(_t(spark, tables_dir, "lead_events"))


def approx_daily_active_leads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct engaged leads per day (HLL sketch) with exact event counts."""
    return approx.daily_active_leads(_t(spark, tables_dir, "lead_events"))


def approx_deal_value_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of won deal values per channel."""
    return approx.deal_value_quantiles(_t(spark, tables_dir, "campaigns"), _t(spark, tables_dir, "leads"))


def approx_purchase_amount_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile purchase amounts per store."""
    return approx.purchase_amount_percentiles(transactions(spark, tables_dir))


def data_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, duplicate, null, unparseable, invalid-JSON and orphan counts across the input tables."""
    return quality.quality_report({n: _t(spark, tables_dir, n) for n in QUALITY_TABLES})


def lead_conversion_propensity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion probability for every lead from a model trained outside the holdout."""
    return models.lead_conversion_propensity(_t(spark, tables_dir, "leads"), _t(spark, tables_dir, "lead_events"))


def customer_churn_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each customer buys nothing in the quarter after 2024-10-01."""
    return models.customer_churn(transactions(spark, tables_dir))


def rfm_kmeans_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five k-means clusters of customers on scaled recency, frequency and monetary value."""
    return models.rfm_kmeans(customer_values(spark, tables_dir).withColumn(
        "monetary", F.col("monetary").cast("double")))


def identity_group_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stitched identity group: size, nodes per kind, and whether it joins several customers."""
    return identity.group_health(identity.stitch(_t(spark, tables_dir, "identity_links")))


def propensity_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed conversion against predicted propensity, per decile of held-out leads."""
    leads = _t(spark, tables_dir, "leads")
    scores = models.lead_conversion_propensity(leads, _t(spark, tables_dir, "lead_events"))
    return models.propensity_calibration(scores, leads)
