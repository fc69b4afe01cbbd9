"""Outreach jobs over the activity log and the leads' addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import outreach
from marketlens.session import scratch_path
from marketlens.sources.outputs import new_run
from marketlens.sources.tables import read_table


def email_response_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: emails sent and answered, and the median time to the first answer."""
    return outreach.response_times(read_table(spark, tables_dir, "lead_events"))


def followup_dispatch_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide on every lead due a follow-up; writes all decisions and the list of addresses to mail."""
    out = new_run(out_dir or scratch_path(spark, "followups"))
    outreach.followup_decisions(read_table(spark, tables_dir, "leads"), read_table(spark, tables_dir, "lead_events")).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    decisions.filter("decision = 'send'").select("lead_id", "email").write.parquet(f"{out}/mail_list")
    return decisions


def optout_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails that went to an address after it had unsubscribed or bounced."""
    return outreach.optout_violations(read_table(spark, tables_dir, "leads"), read_table(spark, tables_dir, "lead_events"))
