"""Customer scoring jobs over the ``purchases`` table, as of 2025-01-01 00:00 UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timeparse import instant_lit, utc_month
from marketlens.operators import rfm
from marketlens.sources.tables import read_table
from marketlens.sources.transactions import clean_transactions

AS_OF = "2025-01-01T00:00:00Z"
MIGRATION_FROM = "2024-07-01T00:00:00Z"
# Caller thresholds used by the threshold-scoring job: recency days, purchase counts, spend.
RECENCY_CUTS = (30, 90, 180, 365)
FREQUENCY_CUTS = (1, 2, 4, 8)
MONETARY_CUTS = (100, 300, 1000, 3000)


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases bound as transactions: parsed dates, rows without customer or date dropped."""
    cleaned = clean_transactions(read_table(spark, tables_dir, "purchases"))
    return cleaned.select(
        F.col("purchase_id").cast("bigint"), "customer_id", "transaction_date",
        F.col("amount").cast("decimal(18,2)"), "store",
    )


def customer_values(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per customer recency, frequency and monetary (monetary kept decimal)."""
    tx = transactions(spark, tables_dir).select("customer_id", "transaction_date", "amount")
    return rfm.rfm_compute(tx, as_of)


def rfm_compute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: recency in whole days, purchase count and spend floored at zero."""
    v = customer_values(spark, tables_dir)
    return v.select("customer_id", F.col("recency").cast("int"), F.col("frequency").cast("bigint"),
                    F.col("monetary").cast("double"))


def scored_customers(spark: SparkSession, tables_dir: str, q: int = 5) -> DataFrame:
    """Customers with RFM quantile scores and segments (``q`` bins)."""
    return rfm.rfm_score(customer_values(spark, tables_dir), q=q)


def rfm_recency_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency quintile score per customer, recent buyers high."""
    s = rfm.recency_score(customer_values(spark, tables_dir))
    return s.select("customer_id", F.col("recency").cast("int"), "r_score")


def rfm_rank_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and monetary quintile scores per customer, ties split by customer id."""
    s = rfm.rank_scores(customer_values(spark, tables_dir))
    return s.select("customer_id", F.col("frequency").cast("bigint"), F.col("monetary").cast("double"),
                    "f_score", "m_score")


def rfm_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores, code, frequency-monetary average and named segment per customer."""
    return rfm.output_columns(scored_customers(spark, tables_dir))


def rfm_segment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: customers and mean monetary value, recency and frequency."""
    return rfm.segment_summary(scored_customers(spark, tables_dir))


def rfm_high_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in the Champions, Loyal Customers and Can't Lose Them segments."""
    return rfm.output_columns(rfm.high_value(scored_customers(spark, tables_dir)))


def rfm_churn_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in the At Risk, About to Sleep, Hibernating and Lost segments."""
    return rfm.output_columns(rfm.churn_risk(scored_customers(spark, tables_dir)))


def ltv_observed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value per customer from observed spend over a 24-month lifespan."""
    return rfm.output_columns(rfm.ltv_estimate(scored_customers(spark, tables_dir)))


def ltv_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One assumed lifetime value (order value 50, two orders a month, 24 months) for every customer."""
    scored = scored_customers(spark, tables_dir)
    return rfm.output_columns(rfm.ltv_estimate(scored, avg_order_value=50.0, purchase_freq_monthly=2.0))


def rfm_quartile_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores and segments with four bins on the same segment grid."""
    return rfm.output_columns(scored_customers(spark, tables_dir, q=4))


def rfm_threshold_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores against fixed thresholds, then segments."""
    v = customer_values(spark, tables_dir)
    return rfm.output_columns(rfm.threshold_score(v, RECENCY_CUTS, FREQUENCY_CUTS, MONETARY_CUTS))


def rfm_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer counts per (recency score, frequency-monetary average) cell."""
    return rfm.heatmap(scored_customers(spark, tables_dir)).select(
        "r_score", "fm_avg", "segment", F.col("customers").cast("bigint")
    )


def rfm_segments_per_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores computed separately within each first-purchase month (UTC)."""
    tx = transactions(spark, tables_dir).select("customer_id", "transaction_date", "amount")
    values = rfm.rfm_compute(tx, AS_OF)
    first = tx.groupBy("customer_id").agg(utc_month(F.min("transaction_date")).alias("cohort"))
    with_cohort = values.join(first, "customer_id")
    scored = rfm.rfm_score(with_cohort, group_cols=["cohort"])
    return rfm.output_columns(scored, extra=["cohort"])


def rfm_segment_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between segments from a mid-2024 snapshot to the start of 2025."""
    tx = transactions(spark, tables_dir).select("customer_id", "transaction_date", "amount")
    before = tx.filter(F.col("transaction_date") < instant_lit(MIGRATION_FROM))
    seg_a = rfm.rfm_score(rfm.rfm_compute(before, MIGRATION_FROM)).select(
        "customer_id", F.col("segment").alias("segment_from"))
    seg_b = rfm.rfm_score(rfm.rfm_compute(tx, AS_OF)).select("customer_id", F.col("segment").alias("segment_to"))
    moves = seg_b.join(seg_a, "customer_id", "left")
    return moves.groupBy("segment_from", "segment_to").agg(F.count("*").alias("customers"))


def purchase_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of customers by the month of their first kept purchase."""
    return rfm.cohort_retention(transactions(spark, tables_dir))


def customer_revenue_curves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average cumulative revenue per customer by month since first purchase, per cohort."""
    return rfm.revenue_curves(transactions(spark, tables_dir))
