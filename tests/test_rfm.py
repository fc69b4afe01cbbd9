"""RFM scoring: worked example, brute force against pandas qcut, failure cases."""

from __future__ import annotations

import math
import pathlib
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import rfm
from marketlens.plans import rfm_jobs
from marketlens.sources.transactions import clean_transactions

AS_OF = "2025-01-01T00:00:00Z"

TX = [
    ("c1", "2024-12-31 23:00:00", 500), ("c1", "2024-12-01 00:00:00", 300), ("c1", "2024-11-01 00:00:00", 200),
    ("c2", "2024-12-22 00:00:00", 100), ("c2", "2024-10-01 00:00:00", 100),
    ("c3", "2024-12-02 00:00:00", 50), ("c3", "2024-06-01 00:00:00", None),
    ("c4", "2024-11-02 00:00:00", 400),
    ("c5", "2024-10-03 00:00:00", 20), ("c5", "2024-09-01 00:00:00", -70),
    ("c6", "2024-09-03 00:00:00", 200),
    ("c7", "2024-03-07 00:00:00", 10),
    ("c8", "not a date", 999),
    (None, "2024-12-01 00:00:00", 999),
]

EXPECTED = {
    "c1": (0, 3, 1000, 5, 5, 5, 555, 5, "Champions", 2400.0),
    "c2": (10, 2, 200, 5, 3, 3, 533, 3, "Recent Customers", 480.0),
    "c3": (30, 2, 50, 4, 4, 2, 442, 3, "Promising", 120.0),
    "c4": (60, 1, 400, 3, 1, 5, 315, 3, "Needs Attention", 960.0),
    "c5": (90, 2, 0, 2, 5, 1, 251, 3, "About to Sleep", 0.0),
    "c6": (120, 1, 200, 1, 1, 4, 114, 2, "At Risk", 480.0),
    "c7": (300, 1, 10, 1, 2, 1, 121, 2, "At Risk", 24.0),
}


def _tx(spark, rows):
    df = spark.createDataFrame(rows, "customer_id string, transaction_date string, amount int")
    return clean_transactions(df.withColumn("amount", F.col("amount").cast("decimal(18,2)")))


def test_worked_example(spark):
    values = rfm.rfm_compute(_tx(spark, TX), AS_OF)
    scored = rfm.ltv_estimate(rfm.rfm_score(values))
    got = {r["customer_id"]: r for r in rfm.output_columns(scored).collect()}
    assert set(got) == set(EXPECTED)
    for cid, exp in EXPECTED.items():
        r = got[cid]
        assert (r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.rfm_score,
                r.fm_avg, r.segment, r.ltv) == exp, cid
    summary = rfm.segment_summary(scored).collect()
    assert (summary[0].segment, summary[0].customer_count, summary[0].avg_monetary,
            summary[0].avg_recency_days, summary[0].avg_frequency) == ("At Risk", 2, 105.0, 210.0, 1.0)
    assert {r.customer_id for r in rfm.high_value(scored).collect()} == {"c1"}
    assert {r.customer_id for r in rfm.churn_risk(scored).collect()} == {"c5", "c6", "c7"}
    assert rfm.high_value(scored, []).count() == 0
    fixed = rfm.ltv_estimate(scored, 50, 2).collect()
    assert {r.ltv for r in fixed} == {2400.0}
    fallback = rfm.ltv_estimate(scored, 0, 2).collect()
    assert {r.customer_id: r.ltv for r in fallback}["c4"] == 960.0


def test_single_customer_fails(spark):
    values = rfm.rfm_compute(_tx(spark, [("a", "2024-01-01", 5)]), AS_OF)
    with pytest.raises(rfm.ScoringError):
        rfm.rfm_score(values).collect()


def test_coinciding_recency_edges_fail(spark):
    days = [1, 1, 1, 1, 1, 1, 1, 1, 2, 3]
    rows = [(f"k{i}", i + 1, d, 10) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "customer_id string, frequency long, recency int, monetary int")
    with pytest.raises(rfm.ScoringError):
        rfm.rfm_score(df.select("customer_id", "recency", "frequency", "monetary")).collect()


def _qcut_scores(pdf: pd.DataFrame, q: int) -> pd.DataFrame:
    pdf = pdf.sort_values("customer_id").reset_index(drop=True)
    labels = list(range(1, q + 1))
    pdf["r_ref"] = pd.qcut(pdf["recency"], q=q, labels=labels[::-1]).astype(int)
    pdf["f_ref"] = pd.qcut(pdf["frequency"].rank(method="first"), q=q, labels=labels).astype(int)
    pdf["m_ref"] = pd.qcut(pdf["monetary"].rank(method="first"), q=q, labels=labels).astype(int)
    return pdf


@pytest.mark.parametrize("q", [4, 5])
def test_scores_match_qcut_on_tables(spark, sf001, q):
    scored = rfm_jobs.scored_customers(spark, sf001, q=q)
    pdf = rfm.output_columns(scored).toPandas()
    ref = _qcut_scores(pdf[["customer_id", "recency", "frequency", "monetary"]].copy(), q)
    merged = pdf.merge(ref, on="customer_id")
    assert len(merged) == len(pdf)
    assert (merged["r_score"] == merged["r_ref"]).all()
    assert (merged["f_score"] == merged["f_ref"]).all()
    assert (merged["m_score"] == merged["m_ref"]).all()


@pytest.mark.parametrize("n", [2, 3, 7, 11, 23, 50])
def test_rank_formula_small_populations(spark, n):
    rows = [(f"u{i:03d}", i % 3, (i * 7) % 5, i) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, frequency long, monetary long, recency int")
    got = {r.customer_id: (r.f_score, r.m_score) for r in rfm.rfm_score(df, q=5).collect()}
    ordered_f = sorted(rows, key=lambda r: (r[1], r[0]))
    ordered_m = sorted(rows, key=lambda r: (r[2], r[0]))
    for rank, r in enumerate(ordered_f, 1):
        assert got[r[0]][0] == max(1, math.ceil(5 * (rank - 1) / (n - 1)))
    for rank, r in enumerate(ordered_m, 1):
        assert got[r[0]][1] == max(1, math.ceil(5 * (rank - 1) / (n - 1)))


def test_seven_customers_not_equal_count(spark):
    rows = [(f"u{i}", i, i, 7 - i) for i in range(7)]
    df = spark.createDataFrame(rows, "customer_id string, frequency long, monetary long, recency int")
    got = [r.f_score for r in rfm.rfm_score(df).orderBy("frequency").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_per_cohort_scores_and_null_groups(spark):
    rows = [(f"a{i}", i, i, i, "2024-01") for i in range(10)] + [("solo", 1, 1, 1, "2024-02")]
    df = spark.createDataFrame(rows, "customer_id string, frequency long, monetary long, recency int, cohort string")
    got = {r.customer_id: r for r in rfm.rfm_score(df, group_cols=["cohort"]).collect()}
    assert got["solo"].segment is None and got["solo"].r_score is None
    alone = rfm.rfm_score(df.filter("cohort = '2024-01'").drop("cohort")).collect()
    for r in alone:
        assert (got[r.customer_id].r_score, got[r.customer_id].f_score, got[r.customer_id].m_score) == (
            r.r_score, r.f_score, r.m_score)


def test_threshold_scores(spark):
    rows = [("a", 30, 1, 100), ("b", 31, 2, 101), ("c", 400, 9, 5000)]
    df = spark.createDataFrame(rows, "customer_id string, recency int, frequency long, monetary long")
    got = {r.customer_id: r for r in rfm.threshold_score(df, (30, 90, 180, 365), (1, 2, 4, 8),
                                                           (100, 300, 1000, 3000)).collect()}
    assert (got["a"].r_score, got["a"].f_score, got["a"].m_score) == (5, 1, 1)
    assert (got["b"].r_score, got["b"].f_score, got["b"].m_score) == (4, 2, 2)
    assert (got["c"].r_score, got["c"].f_score, got["c"].m_score) == (1, 5, 5)


def test_transactions_clean_layouts(spark):
    rows = [("a", "2024-01-02"), ("a", "2024-01-02 03:04:05"), ("a", "2024-01-02T03:04:05Z"),
            ("a", "2024-01-02T03:04:05"), ("a", "31/02/2024"), ("a", "unknown"), ("a", ""), ("a", None),
            ("a", "2024-02-30"), (None, "2024-01-02")]
    df = spark.createDataFrame(rows, "customer_id string, transaction_date string")
    assert clean_transactions(df).count() == 3


def test_separate_scores_equal_the_combined_ones_and_rank_scores_allow_tied_recencies(spark):
    values = rfm.rfm_compute(_tx(spark, TX), AS_OF)
    assert {r.customer_id: r.r_score for r in rfm.recency_score(values).collect()} == {k: v[3] for k, v in EXPECTED.items()}
    assert {r.customer_id: (r.f_score, r.m_score) for r in rfm.rank_scores(values).collect()} == {
        k: v[4:6] for k, v in EXPECTED.items()}
    tied = values.withColumn("recency", F.lit(7))
    assert rfm.rank_scores(tied).count() == 7
    with pytest.raises(rfm.ScoringError):
        rfm.recency_score(tied)
    with pytest.raises(rfm.ScoringError):
        rfm.rank_scores(values.limit(1))


def test_scoring_again_sees_files_added_since(spark, out_dir):
    folder = f"{out_dir}/tables"
    rows = [(f"d{i}", f"2024-{1 + i % 12:02d}-{1 + i:02d} 00:00:00", i + 1) for i in range(20)]
    write = lambda part, name: spark.createDataFrame(part, "customer_id string, transaction_date string, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)")).withColumns(
        {"purchase_id": F.xxhash64("customer_id"), "store": F.lit("web")}).coalesce(1).write.parquet(name)
    write(rows[:10], f"{folder}/purchases.parquet")
    assert rfm_jobs.rfm_segments_job(spark, folder).count() == 10
    write(rows[10:], f"{out_dir}/more")
    for file in pathlib.Path(f"{out_dir}/more").glob("part-*.parquet"):
        shutil.copy(file, f"{folder}/purchases.parquet/")
    assert rfm_jobs.rfm_segments_job(spark, folder).count() == 20
    assert rfm_jobs.rfm_compute_job(spark, folder).count() == 20


def test_timestamp_and_date_columns_keep_their_instant(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.sql("""SELECT 'a' AS customer_id, timestamp'2024-03-01 10:00:00.25 UTC' AS t, date'2024-03-01' AS d,
                           timestamp_ntz'2024-03-01 10:00:00.25' AS n, '2024-03-01 10:00:00' AS s""")
        got = [clean_transactions(raw, date_col=c).select(F.unix_micros(c)).first()[0] for c in "tnds"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    noon = 1_709_287_200_000_000
    assert got == [noon + 250_000, noon + 250_000, noon - 36_000_000_000, noon]


def test_recency_counts_from_now_by_default(spark):
    tx = spark.sql("SELECT 'a' AS customer_id, current_timestamp() - INTERVAL 50 HOURS AS transaction_date, 1 AS amount")
    assert rfm.rfm_compute(tx).first().recency == 2
