"""Daily batch jobs that merge the day's updates and rewrite the reports.

Outputs go to a new run folder ``<out_dir>/run=<start time>-<id>/`` (``out_dir``
defaults to a new folder under the session's checkpoint folder); nothing is
overwritten, and a rerun on the same inputs writes a new run folder with identical
contents.  ``outputs.latest_run`` finds the newest complete run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import kpis, rfm
from marketlens.plans.ingest_jobs import merge_campaigns, merge_lead_feed
from marketlens.plans.rfm_jobs import AS_OF, transactions
from marketlens.session import scratch_path
from marketlens.sources.outputs import new_run
from marketlens.sources.store import MarketingStore
from marketlens.sources.tables import read_table


def kpi_daily_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge campaign and lead updates, then rewrite the channel, funnel, cohort and ROI
    reports and the snapshot document.  Returns the snapshot over the merged tables."""
    base = (out_dir or scratch_path(spark, "kpi-refresh")).rstrip("/")
    out = new_run(base)
    store = MarketingStore.open(spark, f"{base}/store", seed={
        "campaigns": read_table(spark, tables_dir, "campaigns"), "leads": read_table(spark, tables_dir, "leads")})
    merge_campaigns(store, read_table(spark, tables_dir, "campaign_updates"))
    merge_lead_feed(store, read_table(spark, tables_dir, "lead_updates"), f"{out}/lead_quarantine")
    campaigns, leads = store.read("campaigns"), store.read("leads")
    reports = {
        "channel_performance": kpis.channel_performance(campaigns, leads),
        "funnel_metrics": kpis.funnel_metrics(leads),
        "cohort_conversion": kpis.cohort_conversion(leads),
        "campaign_roi": kpis.campaign_roi(campaigns, leads),
    }
    for name, df in reports.items():
        # one row per channel, stage or month fits one file; one per campaign may not
        (df if name == "campaign_roi" else df.coalesce(1)).write.parquet(f"{out}/reports/{name}")
    snapshot = kpis.dashboard_snapshot(campaigns, leads)
    kpis.snapshot_document(snapshot).coalesce(1).write.text(f"{out}/reports/snapshot_json")
    return snapshot


def rfm_daily_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw purchases to scored customers; writes the scored table (with lifetime value),
    the segment summary and the high-value and churn-risk lists.  Scoring runs first,
    so when it fails nothing is written."""
    out = new_run((out_dir or scratch_path(spark, "rfm-refresh")).rstrip("/"))
    tx = transactions(spark, tables_dir).select("customer_id", "transaction_date", "amount")
    scored = rfm.rfm_score(rfm.rfm_compute(tx, AS_OF))
    with_ltv = rfm.output_columns(rfm.ltv_estimate(scored))
    with_ltv.write.parquet(f"{out}/scored_customers")
    saved = spark.read.parquet(f"{out}/scored_customers")
    rfm.segment_summary(saved).coalesce(1).write.parquet(f"{out}/segment_summary")
    rfm.high_value(saved).write.parquet(f"{out}/high_value")
    rfm.churn_risk(saved).write.parquet(f"{out}/churn_risk")
    return saved
