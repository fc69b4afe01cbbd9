"""Cost reports over ``campaign_costs_daily``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import identity, spend
from marketlens.plans.rfm_jobs import scored_customers
from marketlens.sources.tables import read_table


def campaign_weekly_efficiency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and ISO week: spend, leads, conversions and cost per conversion."""
    return spend.weekly_efficiency(*[read_table(spark, tables_dir, t) for t in ("campaigns", "campaign_costs_daily", "leads")])


def campaign_payback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: the day from which its won deals cover its spend for good."""
    return spend.payback(*[read_table(spark, tables_dir, t) for t in ("campaigns", "campaign_costs_daily", "leads")])


def segment_acquisition_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer segment: the marketing cost of winning its customers against what they spent."""
    groups = identity.stitch(read_table(spark, tables_dir, "identity_links"))
    return spend.acquisition_return(read_table(spark, tables_dir, "campaign_costs_daily"), read_table(spark, tables_dir, "leads"),
                                    groups, scored_customers(spark, tables_dir))
