"""Campaign KPI jobs over the ``campaigns`` and ``leads`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import kpis
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table


def _cl(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "campaigns"), read_table(spark, tables_dir, "leads")


def channel_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel report with spend repeated once per lead (the historical reading)."""
    return kpis.channel_performance(*_cl(spark, tables_dir), spend_mode="per_lead")


def channel_performance_per_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel report with each campaign's spend counted once."""
    return kpis.channel_performance(*_cl(spark, tables_dir), spend_mode="per_campaign")


def funnel_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads at each of the five funnel stages and the drop-off from the stage before."""
    return kpis.funnel_metrics(read_table(spark, tables_dir, "leads"))


def cohort_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead-creation month: leads, conversions, mean deal value and conversion rate."""
    return kpis.cohort_conversion(read_table(spark, tables_dir, "leads"), "month")


def cohort_conversion_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead-creation ISO week: leads, conversions, mean deal value and conversion rate."""
    return kpis.cohort_conversion(read_table(spark, tables_dir, "leads"), "week")


def cohort_conversion_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lead cohorts per campaign channel."""
    return kpis.cohort_conversion_by_channel(*_cl(spark, tables_dir))


def campaign_roi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: leads, wins, revenue and return on investment, best first."""
    return kpis.campaign_roi(*_cl(spark, tables_dir))


def dashboard_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record of grand totals, blended costs and the funnel."""
    return kpis.dashboard_snapshot(*_cl(spark, tables_dir))


def snapshot_json_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the dashboard snapshot as one JSON document and return it.

    ``out_path`` (a folder that must not exist yet) defaults to a new folder under the
    session's checkpoint folder."""
    doc = kpis.snapshot_document(kpis.dashboard_snapshot(*_cl(spark, tables_dir)))
    path = out_path or scratch_path(spark, "snapshot")
    doc.coalesce(1).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "snapshot")


def channel_rollup_drilldown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign measures with per-channel and overall subtotals."""
    return kpis.channel_rollup(*_cl(spark, tables_dir))


def funnel_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-stage funnel per campaign channel."""
    return kpis.funnel_by_channel(*_cl(spark, tables_dir))


def funnel_reached_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads that reached at least each stage, with step conversion."""
    return kpis.funnel_reached_stage(read_table(spark, tables_dir, "leads"))


def top_campaigns_per_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three campaigns with the best return on investment in each channel."""
    return kpis.top_campaigns_per_channel(*_cl(spark, tables_dir), k=3)


def campaign_budget_pacing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget use against elapsed flight time per campaign, flagging overspend."""
    return kpis.campaign_budget_pacing(read_table(spark, tables_dir, "campaigns"), as_of="2025-01-01")


def time_to_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: won leads and mean and median days from creation to conversion."""
    return kpis.time_to_conversion(*_cl(spark, tables_dir))


def sod_eod_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads opened and closed per day with the running open balance."""
    return kpis.open_close_health(read_table(spark, tables_dir, "leads"))


def stage_transition_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage changes in the lead feed with how long leads stayed before moving."""
    return kpis.stage_transitions(read_table(spark, tables_dir, "lead_updates"))
