"""Sketch queries within their error bounds and the learned scores on held-out rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.operators import events as ev
from marketlens.operators.models import churn_features
from marketlens.plans import analytics_jobs, event_jobs, rfm_jobs


def _auc(labels, scores) -> float:
    y = np.asarray(labels)
    r = pd.Series(np.asarray(scores)).rank(method="average").values
    n1 = y.sum()
    n0 = len(y) - n1
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_approx_distinct_and_daily_within_bounds(spark, sf001):
    est = {r.campaign_id: r.leads_estimate for r in
           analytics_jobs.approx_distinct_leads_per_campaign_job(spark, sf001).collect()}
    events = ev.typed_events(spark.read.parquet(f"{sf001}/lead_events.parquet"))
    exact = {r.campaign_id: r.n for r in events.filter(F.col("lead_id").isNotNull() & F.col("campaign_id").isNotNull())
             .groupBy("campaign_id").agg(F.count_distinct("lead_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.08 * exact[k] for k in exact)
    daily = {r.day: (r.active_leads_estimate, r.events) for r in
             analytics_jobs.approx_daily_active_leads_job(spark, sf001).collect()}
    truth = {r.day: (r.active_leads, r.events) for r in event_jobs.daily_active_leads_job(spark, sf001).collect()}
    assert set(daily) == set(truth)
    assert all(abs(daily[d][0] - truth[d][0]) <= 0.05 * truth[d][0] and daily[d][1] == truth[d][1] for d in truth)


def test_purchase_percentiles_rank_error(spark, sf001):
    got = analytics_jobs.approx_purchase_amount_percentiles_job(spark, sf001).collect()
    tx = rfm_jobs.transactions(spark, sf001).filter(F.col("amount").isNotNull()).select(
        "store", F.col("amount").cast("double").alias("a")).toPandas()
    for r in got:
        values = sorted(tx[tx.store == r.store].a)
        n = len(values)
        assert r.purchases == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= math.ceil(0.005 * n)


def test_propensity_and_churn_auc_on_holdout(spark, sf001):
    p = analytics_jobs.lead_conversion_propensity_job(spark, sf001).toPandas()
    leads = spark.read.parquet(f"{sf001}/leads.parquet").select("lead_id", "converted").toPandas()
    m = p.merge(leads, on="lead_id")
    assert len(p) == len(leads) and p.propensity.between(0, 1).all()
    m = m[m.lead_id.str[-1].isin(["0", "1"]) & m.converted.isin([0, 1])]
    assert _auc(m.converted.values, m.propensity.values) >= 0.60
    c = analytics_jobs.customer_churn_prediction_job(spark, sf001).toPandas()
    f = churn_features(rfm_jobs.transactions(spark, sf001), "2024-10-01T00:00:00Z", "2025-01-01T00:00:00Z").select(
        "customer_id", "churned").toPandas()
    m = c.merge(f, on="customer_id")
    assert len(c) == len(f)
    m = m[m.customer_id.str[-1].isin(["0", "1"])]
    assert _auc(m.churned.values, m.churn_probability.values) >= 0.58


def test_kmeans_is_a_fixed_point(spark, sf001):
    clusters = analytics_jobs.rfm_kmeans_segments_job(spark, sf001).toPandas()
    v = rfm_jobs.rfm_compute_job(spark, sf001).toPandas()
    x = pd.DataFrame({"customer_id": v.customer_id, "r": v.recency.astype(float),
                      "f": np.log1p(v.frequency.astype(float)), "m": np.log1p(v.monetary.astype(float))})
    for c in "rfm":
        x[c] = (x[c] - x[c].mean()) / x[c].std(ddof=0)
    x = x.merge(clusters, on="customer_id")
    assert sorted(x.cluster.unique()) == [0, 1, 2, 3, 4]
    cent = x.groupby("cluster")[["r", "f", "m"]].mean()
    d = np.stack([((x[["r", "f", "m"]].values - cent.loc[k].values) ** 2).sum(axis=1) for k in cent.index], axis=1)
    own = d[np.arange(len(x)), x.cluster.values]
    assert (own <= d.min(axis=1) + 1e-9).all()
    money = v.set_index("customer_id").monetary
    means = x.assign(mon=x.customer_id.map(money)).groupby("cluster").mon.mean()
    assert list(means.sort_values().index) == [0, 1, 2, 3, 4]


def test_deal_value_quantiles_rank_error(spark, sf001):
    got = analytics_jobs.approx_deal_value_quantiles_job(spark, sf001).collect()
    leads = spark.read.parquet(f"{sf001}/leads.parquet")
    camps = spark.read.parquet(f"{sf001}/campaigns.parquet").select("campaign_id", "channel")
    won = leads.filter((F.col("converted") == 1) & F.col("deal_value").isNotNull()).join(camps, "campaign_id").select(
        "channel", "deal_value").toPandas()
    assert len(got) == won.channel.nunique(dropna=False)
    for r in got:
        values = sorted(won[won.channel.isna()].deal_value if r.channel is None
                        else won[won.channel == r.channel].deal_value)
        n = len(values)
        assert r.won_leads == n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= math.ceil(0.01 * n)


def test_propensity_calibration_covers_holdout(spark, sf001):
    got = analytics_jobs.propensity_calibration_job(spark, sf001).orderBy("decile").collect()
    leads = spark.read.parquet(f"{sf001}/leads.parquet")
    labelled = leads.filter(F.substring("lead_id", -1, 1).isin("0", "1") & F.col("converted").isin(0, 1)).count()
    assert sum(r.leads for r in got) == labelled
    means = [r.mean_propensity for r in got]
    assert means == sorted(means) and all(0.0 <= r.conversion_rate <= 1.0 for r in got)
