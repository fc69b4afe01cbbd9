"""Activity-log jobs over ``lead_events`` (and ``leads`` where a report needs them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import events as ev
from marketlens.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lead_events")


def _leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leads")


def events_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity log with redelivered copies removed: one row per event id."""
    return ev.dedup_events(_events(spark, tables_dir)).select(
        "event_id", "lead_id", "event_type", "occurred_at", "ingested_at", "metadata")


def events_metadata_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events: parsed event time and the metadata's campaign, subject and url."""
    return ev.typed_events(_events(spark, tables_dir)).select(
        "event_id", "lead_id", "event_type", "event_time", "campaign_id", "subject", "url")


def email_engagement_by_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: email sends, opens, clicks, replies, bounces and rates per send."""
    return ev.email_engagement_by_campaign(_events(spark, tables_dir))


def email_engagement_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and email event type: events and distinct leads reached."""
    return ev.email_engagement_daily(_events(spark, tables_dir))


def daily_active_leads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct engaged leads and engagement events."""
    return ev.daily_active_leads(_events(spark, tables_dir))


def monthly_active_leads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct leads engaged in the trailing 30 days."""
    return ev.monthly_active_leads(_events(spark, tables_dir))


def dau_mau_stickiness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: daily and trailing-30-day active leads and their ratio."""
    return ev.dau_mau_stickiness(_events(spark, tables_dir))


def time_to_first_action_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation month: leads, leads that engaged, and median and 90th percentile hours to first engagement."""
    return ev.time_to_first_action(_leads(spark, tables_dir), _events(spark, tables_dir))


def followup_due_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open leads idle for more than 14 days before 2025-01-01, due a follow-up."""
    return ev.followup_due(_leads(spark, tables_dir), _events(spark, tables_dir))


def suppression_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads never to email again: unsubscribed or bounced, with the first such time."""
    return ev.suppression_list(_events(spark, tables_dir))


def lead_activity_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead: first and last activity and a count for each event type."""
    return ev.lead_activity_pivot(_events(spark, tables_dir))


def throughput_latency_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: rows, distinct events, delivery latency percentiles and late arrivals."""
    return ev.throughput_latency_daily(_events(spark, tables_dir))


def anomaly_alerts_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose per-type event count is three standard deviations from its trailing 28 days."""
    return ev.anomaly_alerts_daily(_events(spark, tables_dir))


def lead_journey_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most common engagement paths with how many of their leads converted."""
    return ev.lead_journey_paths(_leads(spark, tables_dir), _events(spark, tables_dir))


def approx_top_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most visited landing pages (url before any query string)."""
    return ev.top_pages(_events(spark, tables_dir))


def email_deliverability_by_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends, opens, bounces and unsubscribes per recipient email domain."""
    return ev.deliverability_by_domain(_leads(spark, tables_dir), _events(spark, tables_dir))
