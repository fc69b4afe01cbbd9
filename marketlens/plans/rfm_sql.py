"""Reference SQL (DuckDB) for the customer scoring jobs, as of 2025-01-01 00:00 UTC."""

from __future__ import annotations

from marketlens.plans.sql_fragments import rnd, transaction_time, utc_day

AS_OF_US = 1735689600000000

CLEAN_TRANSACTIONS_SQL = f"""
SELECT CAST(purchase_id AS BIGINT) AS purchase_id, customer_id, {transaction_time('transaction_date')} AS transaction_date,
       CAST(amount AS DECIMAL(18,2)) AS amount, store
FROM purchases
WHERE customer_id IS NOT NULL AND {transaction_time('transaction_date')} IS NOT NULL
"""

_VALUES = f"""
t AS ({CLEAN_TRANSACTIONS_SQL}),
c AS (
  SELECT customer_id,
         CAST(floor(({AS_OF_US} - epoch_us(max(transaction_date))) / 86400000000.0) AS INTEGER) AS recency,
         CAST(count(*) AS BIGINT) AS frequency,
         CAST(greatest(coalesce(sum(amount), 0), 0) AS DOUBLE) AS monetary
  FROM t GROUP BY customer_id)
"""

CUSTOMER_VALUES_SQL = f"WITH {_VALUES} SELECT * FROM c"


def _scored(q: int) -> str:
    grid = """CASE
      WHEN r_score = 5 AND fm_avg IN (1, 2) THEN 'Promising' WHEN r_score = 5 AND fm_avg = 3 THEN 'Recent Customers'
      WHEN r_score = 5 AND fm_avg = 4 THEN 'Loyal Customers' WHEN r_score = 5 AND fm_avg = 5 THEN 'Champions'
      WHEN r_score = 4 AND fm_avg = 1 THEN 'Hibernating' WHEN r_score = 4 AND fm_avg = 2 THEN 'Needs Attention'
      WHEN r_score = 4 AND fm_avg = 3 THEN 'Promising' WHEN r_score = 4 AND fm_avg = 4 THEN 'Loyal Customers'
      WHEN r_score = 4 AND fm_avg = 5 THEN 'Champions'
      WHEN r_score = 3 AND fm_avg IN (1, 2) THEN 'Hibernating' WHEN r_score = 3 AND fm_avg = 3 THEN 'Needs Attention'
      WHEN r_score = 3 AND fm_avg IN (4, 5) THEN 'Potential Loyalist'
      WHEN r_score = 2 AND fm_avg = 1 THEN 'Hibernating' WHEN r_score = 2 AND fm_avg IN (2, 3) THEN 'About to Sleep'
      WHEN r_score = 2 AND fm_avg IN (4, 5) THEN 'Can''t Lose Them'
      WHEN r_score = 1 AND fm_avg = 1 THEN 'Lost' WHEN r_score = 1 AND fm_avg IN (2, 3, 4) THEN 'At Risk'
      WHEN r_score = 1 AND fm_avg = 5 THEN 'Can''t Lose Them' ELSE 'Other' END"""
    return f"""
WITH {_VALUES},
n AS (SELECT count(*) AS n FROM c),
r AS (SELECT recency, row_number() OVER (ORDER BY recency) - 1 AS pos FROM c),
cuts AS (SELECT k, (SELECT r.recency FROM r WHERE r.pos = (k * (n.n - 1)) // {q}) AS cut FROM range(1, {q}) t(k), n),
ranked AS (
  SELECT c.*,
         row_number() OVER (ORDER BY frequency, customer_id) AS fr,
         row_number() OVER (ORDER BY monetary, customer_id) AS mr
  FROM c),
s AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST({q} - (SELECT count(*) FROM cuts WHERE ranked.recency > cuts.cut) AS INTEGER) AS r_score,
         CAST(greatest(1, ({q} * (fr - 1) + (n.n - 1) - 1) // (n.n - 1)) AS INTEGER) AS f_score,
         CAST(greatest(1, ({q} * (mr - 1) + (n.n - 1) - 1) // (n.n - 1)) AS INTEGER) AS m_score
  FROM ranked, n),
f AS (SELECT *, CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_score,
             CAST(round_even((f_score + m_score) / 2.0, 0) AS INTEGER) AS fm_avg FROM s)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, fm_avg, {grid} AS segment
FROM f
"""


RFM_SEGMENTS_SQL = _scored(5)
RFM_QUARTILE_SEGMENTS_SQL = _scored(4)
RFM_RECENCY_SCORE_SQL = f"SELECT customer_id, recency, r_score FROM ({RFM_SEGMENTS_SQL})"
RFM_RANK_SCORES_SQL = f"SELECT customer_id, frequency, monetary, f_score, m_score FROM ({RFM_SEGMENTS_SQL})"
RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT segment, CAST(count(*) AS BIGINT) AS customer_count, {rnd('avg(monetary)', 2)} AS avg_monetary,
       {rnd('avg(recency)', 2)} AS avg_recency_days, {rnd('avg(frequency)', 2)} AS avg_frequency
FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment ORDER BY customer_count DESC, segment
"""
RFM_HIGH_VALUE_SQL = f"""SELECT * FROM ({RFM_SEGMENTS_SQL})
WHERE segment IN ('Champions', 'Loyal Customers', 'Can''t Lose Them')"""
RFM_CHURN_RISK_SQL = f"""SELECT * FROM ({RFM_SEGMENTS_SQL})
WHERE segment IN ('At Risk', 'About to Sleep', 'Hibernating', 'Lost')"""
LTV_OBSERVED_SQL = f"""
SELECT s.*, {rnd('s.monetary / greatest(1.0, m.mx / 30.0) * 24.0', 2)} AS ltv
FROM ({RFM_SEGMENTS_SQL}) s, (SELECT max(recency) AS mx FROM ({RFM_SEGMENTS_SQL})) m
"""
LTV_FIXED_SQL = f"SELECT *, 2400.0 AS ltv FROM ({RFM_SEGMENTS_SQL})"
RFM_HEATMAP_SQL = f"""
SELECT r_score, fm_avg, min(segment) AS segment, CAST(count(*) AS BIGINT) AS customers
FROM ({RFM_SEGMENTS_SQL}) GROUP BY r_score, fm_avg
"""
RFM_THRESHOLD_SCORES_SQL = f"""
WITH {_VALUES},
s AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(5 - ((recency > 30)::INT + (recency > 90)::INT + (recency > 180)::INT + (recency > 365)::INT) AS INTEGER) AS r_score,
         CAST(1 + (frequency > 1)::INT + (frequency > 2)::INT + (frequency > 4)::INT + (frequency > 8)::INT AS INTEGER) AS f_score,
         CAST(1 + (monetary > 100)::INT + (monetary > 300)::INT + (monetary > 1000)::INT + (monetary > 3000)::INT AS INTEGER)
           AS m_score
  FROM c)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_score,
       CAST(round_even((f_score + m_score) / 2.0, 0) AS INTEGER) AS fm_avg,
       segment
FROM (SELECT *, CAST(round_even((f_score + m_score) / 2.0, 0) AS INTEGER) AS fm_avg_ FROM s) x
JOIN (SELECT * FROM (VALUES
  (5, 1, 'Promising'), (5, 2, 'Promising'), (5, 3, 'Recent Customers'), (5, 4, 'Loyal Customers'), (5, 5, 'Champions'),
  (4, 1, 'Hibernating'), (4, 2, 'Needs Attention'), (4, 3, 'Promising'), (4, 4, 'Loyal Customers'), (4, 5, 'Champions'),
  (3, 1, 'Hibernating'), (3, 2, 'Hibernating'), (3, 3, 'Needs Attention'), (3, 4, 'Potential Loyalist'),
  (3, 5, 'Potential Loyalist'), (2, 1, 'Hibernating'), (2, 2, 'About to Sleep'), (2, 3, 'About to Sleep'),
  (2, 4, 'Can''t Lose Them'), (2, 5, 'Can''t Lose Them'), (1, 1, 'Lost'), (1, 2, 'At Risk'), (1, 3, 'At Risk'),
  (1, 4, 'At Risk'), (1, 5, 'Can''t Lose Them')) g(gr, gf, segment)) grid
ON grid.gr = x.r_score AND grid.gf = x.fm_avg_
"""

PURCHASE_COHORT_RETENTION_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}),
a AS (SELECT DISTINCT customer_id, year(d) * 12 + month(d) - 1 AS m
      FROM (SELECT customer_id, {utc_day('transaction_date')} AS d FROM t)),
f AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY customer_id),
s AS (SELECT cm, count(*) AS size FROM f GROUP BY cm),
lst AS (SELECT max(m) AS last FROM a),
g AS (SELECT s.cm, s.size, unnest(range(0, lst.last - s.cm + 1)) AS k FROM s, lst),
c AS (SELECT f.cm, a.m - f.cm AS k, count(*) AS n FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', g.cm // 12, g.cm % 12 + 1) AS cohort, CAST(g.k AS INTEGER) AS month_offset,
       CAST(g.size AS BIGINT) AS cohort_size, CAST(coalesce(c.n, 0) AS BIGINT) AS active_customers,
       {rnd('coalesce(c.n, 0) / g.size * 100', 2)} AS retention_pct
FROM g LEFT JOIN c ON c.cm = g.cm AND c.k = g.k
"""

RFM_SEGMENTS_PER_COHORT_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}),
c AS (
  SELECT customer_id, strftime(DATE '1970-01-01' + CAST(floor(epoch_us(min(transaction_date)) / 86400000000.0) AS INTEGER),
                               '%Y-%m') AS cohort,
         CAST(floor(({AS_OF_US} - epoch_us(max(transaction_date))) / 86400000000.0) AS INTEGER) AS recency,
         CAST(count(*) AS BIGINT) AS frequency,
         CAST(greatest(coalesce(sum(amount), 0), 0) AS DOUBLE) AS monetary
  FROM t GROUP BY customer_id),
stats AS (SELECT cohort, count(*) AS n, quantile_cont(recency, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS e FROM c GROUP BY cohort),
ok AS (SELECT cohort, n FROM stats WHERE n >= 2 AND e[1] < e[2] AND e[2] < e[3] AND e[3] < e[4] AND e[4] < e[5]
                                      AND e[5] < e[6]),
r AS (SELECT cohort, recency, row_number() OVER (PARTITION BY cohort ORDER BY recency) - 1 AS pos FROM c),
cuts AS (SELECT ok.cohort, k, (SELECT r.recency FROM r WHERE r.cohort = ok.cohort AND r.pos = (k * (ok.n - 1)) // 5) AS cut
         FROM ok, range(1, 5) t(k)),
ranked AS (SELECT c.*, row_number() OVER (PARTITION BY cohort ORDER BY frequency, customer_id) AS fr,
                  row_number() OVER (PARTITION BY cohort ORDER BY monetary, customer_id) AS mr FROM c),
s AS (
  SELECT ranked.cohort, customer_id, recency, frequency, monetary,
         CASE WHEN ok.n IS NOT NULL THEN CAST(5 - (SELECT count(*) FROM cuts WHERE cuts.cohort = ranked.cohort
                                                   AND ranked.recency > cuts.cut) AS INTEGER) END AS r_score,
         CASE WHEN ok.n IS NOT NULL THEN CAST(greatest(1, (5 * (fr - 1) + (ok.n - 1) - 1) // (ok.n - 1)) AS INTEGER)
         END AS f_score,
         CASE WHEN ok.n IS NOT NULL THEN CAST(greatest(1, (5 * (mr - 1) + (ok.n - 1) - 1) // (ok.n - 1)) AS INTEGER)
         END AS m_score
  FROM ranked LEFT JOIN ok ON ok.cohort = ranked.cohort),
f AS (SELECT *, CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_score,
             CAST(round_even((f_score + m_score) / 2.0, 0) AS INTEGER) AS fm_avg FROM s)
SELECT f.cohort, customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, f.fm_avg,
       CASE WHEN r_score IS NULL THEN NULL ELSE coalesce(g.segment, 'Other') END AS segment
FROM f LEFT JOIN (SELECT * FROM (VALUES
  (5, 1, 'Promising'), (5, 2, 'Promising'), (5, 3, 'Recent Customers'), (5, 4, 'Loyal Customers'), (5, 5, 'Champions'),
  (4, 1, 'Hibernating'), (4, 2, 'Needs Attention'), (4, 3, 'Promising'), (4, 4, 'Loyal Customers'), (4, 5, 'Champions'),
  (3, 1, 'Hibernating'), (3, 2, 'Hibernating'), (3, 3, 'Needs Attention'), (3, 4, 'Potential Loyalist'),
  (3, 5, 'Potential Loyalist'), (2, 1, 'Hibernating'), (2, 2, 'About to Sleep'), (2, 3, 'About to Sleep'),
  (2, 4, 'Can''t Lose Them'), (2, 5, 'Can''t Lose Them'), (1, 1, 'Lost'), (1, 2, 'At Risk'), (1, 3, 'At Risk'),
  (1, 4, 'At Risk'), (1, 5, 'Can''t Lose Them')) v(gr, gf, segment)) g ON g.gr = f.r_score AND g.gf = f.fm_avg
"""

CUSTOMER_REVENUE_CURVES_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}),
a AS (SELECT customer_id, year(d) * 12 + month(d) - 1 AS m, sum(CAST(amount AS DECIMAL(38,10))) AS r
      FROM (SELECT customer_id, amount, {utc_day('transaction_date')} AS d FROM t) GROUP BY 1, 2),
f AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY customer_id),
s AS (SELECT cm, count(*) AS size FROM f GROUP BY cm),
lst AS (SELECT max(m) AS last FROM a),
g AS (SELECT s.cm, s.size, unnest(range(0, lst.last - s.cm + 1)) AS k FROM s, lst),
c AS (SELECT f.cm, a.m - f.cm AS k, sum(a.r) AS r FROM a JOIN f USING (customer_id) GROUP BY 1, 2),
j AS (SELECT g.cm, g.k, g.size, coalesce(c.r, 0) AS r FROM g LEFT JOIN c ON c.cm = g.cm AND c.k = g.k)
SELECT printf('%04d-%02d', cm // 12, cm % 12 + 1) AS cohort, CAST(k AS INTEGER) AS month_offset,
       CAST(size AS BIGINT) AS cohort_size, CAST(r AS DOUBLE) AS revenue,
       {rnd('CAST(sum(r) OVER (PARTITION BY cm ORDER BY k) AS DOUBLE) / size', 2)} AS cumulative_revenue_per_customer
FROM j
"""

SQL = {
    "customer_revenue_curves": CUSTOMER_REVENUE_CURVES_SQL,
    "rfm_segments_per_cohort": RFM_SEGMENTS_PER_COHORT_SQL,
    "transactions_clean": CLEAN_TRANSACTIONS_SQL,
    "purchase_cohort_retention": PURCHASE_COHORT_RETENTION_SQL,
    "rfm_compute": CUSTOMER_VALUES_SQL,
    "rfm_recency_score": RFM_RECENCY_SCORE_SQL,
    "rfm_rank_scores": RFM_RANK_SCORES_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "rfm_quartile_segments": RFM_QUARTILE_SEGMENTS_SQL,
    "rfm_segment_summary": RFM_SEGMENT_SUMMARY_SQL,
    "rfm_high_value": RFM_HIGH_VALUE_SQL,
    "rfm_churn_risk": RFM_CHURN_RISK_SQL,
    "ltv_observed": LTV_OBSERVED_SQL,
    "ltv_fixed": LTV_FIXED_SQL,
    "rfm_heatmap": RFM_HEATMAP_SQL,
    "rfm_threshold_scores": RFM_THRESHOLD_SCORES_SQL,
}
