"""Daily batches: a rerun rewrites identical outputs; failed scoring writes nothing."""

from __future__ import annotations

import os

import pytest

from marketlens.operators.rfm import ScoringError
from marketlens.plans import refresh_jobs
from marketlens.sources.outputs import children, latest_run


def _rows(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


NAMES = ("channel_performance", "funnel_metrics", "cohort_conversion", "campaign_roi")


def test_kpi_refresh_rerun_is_identical(spark, sf0001, out_dir):
    first = refresh_jobs.kpi_daily_refresh(spark, sf0001, out_dir).collect()
    run1 = latest_run(spark, out_dir, "reports/snapshot_json")
    reports = {n: _rows(spark, f"{run1}/reports/{n}") for n in NAMES}
    doc = spark.read.text(f"{run1}/reports/snapshot_json").collect()
    second = refresh_jobs.kpi_daily_refresh(spark, sf0001, out_dir).collect()
    run2 = latest_run(spark, out_dir, "reports/snapshot_json")
    assert run2 != run1 and len(children(spark, out_dir, "run=")) == 2
    assert first == second
    assert doc == spark.read.text(f"{run2}/reports/snapshot_json").collect()
    for n, rows in reports.items():
        assert rows == _rows(spark, f"{run2}/reports/{n}")
    assert os.path.isdir(f"{run2}/lead_quarantine")


def test_rfm_refresh_writes_outputs(spark, sf0001, out_dir):
    scored = refresh_jobs.rfm_daily_refresh(spark, sf0001, out_dir)
    run = latest_run(spark, out_dir, "churn_risk")
    assert scored.count() == spark.read.parquet(f"{run}/scored_customers").count() > 0
    for name in ("segment_summary", "high_value", "churn_risk"):
        assert os.path.isdir(f"{run}/{name}")


def test_rfm_refresh_failure_writes_nothing(spark, out_dir, tmp_path):
    # a purchases table with a single customer: scoring is undefined
    one = spark.createDataFrame([(1, "CU-1", "2024-01-01", 10, "web"), (2, "CU-1", "2024-02-01", 5, "app")],
                                "purchase_id long, customer_id string, transaction_date string, amount int, store string")
    tables = str(tmp_path)
    one.selectExpr("purchase_id", "customer_id", "transaction_date", "CAST(amount AS DECIMAL(18,2)) AS amount",
                   "store").write.parquet(f"{tables}/purchases.parquet")
    with pytest.raises(ScoringError):
        refresh_jobs.rfm_daily_refresh(spark, tables, out_dir)
    assert children(spark, out_dir, "run=") == []
