"""Reference SQL (DuckDB) for the cost reports."""

from __future__ import annotations

from marketlens.plans.sql_fragments import created_time, iso_date, rnd, utc_day

_POSTINGS = f"(SELECT DISTINCT cost_id, campaign_id, {iso_date('cost_date')} AS day, coalesce(amount, 0) AS amount FROM campaign_costs_daily)"
_WON = f"""(SELECT campaign_id, {iso_date('converted_at')} AS day, coalesce(CAST(deal_value AS DECIMAL(38, 2)), 0) AS amount
  FROM leads WHERE converted = 1 AND {iso_date('converted_at')} IS NOT NULL)"""

CAMPAIGN_WEEKLY_EFFICIENCY_SQL = f"""
WITH x AS (
  SELECT campaign_id, day, amount AS spend, 0 AS leads, 0 AS conversions FROM {_POSTINGS}
  UNION ALL SELECT campaign_id, {utc_day(created_time('created_at'))}, 0, 1, 0 FROM leads
  UNION ALL SELECT campaign_id, day, 0, 0, 1 FROM {_WON})
SELECT channel, CAST(date_trunc('week', day) AS DATE) AS week, CAST(sum(x.spend) AS DOUBLE) AS spend, CAST(sum(leads) AS BIGINT) AS leads,
       CAST(sum(conversions) AS BIGINT) AS conversions, coalesce({rnd('CAST(sum(x.spend) AS DOUBLE) / nullif(sum(conversions), 0)', 2)}, 0) AS cac
FROM x JOIN campaigns USING (campaign_id) WHERE day IS NOT NULL GROUP BY 1, 2
"""

CAMPAIGN_PAYBACK_SQL = f"""
WITH r AS (SELECT campaign_id, day, -amount AS net, amount AS cost, 0 AS income FROM {_POSTINGS} WHERE day IS NOT NULL
           UNION ALL SELECT campaign_id, day, amount, NULL, amount FROM {_WON}),
f AS (SELECT campaign_id, min(day) FILTER (WHERE cost IS NOT NULL) AS first_cost_date, CAST(sum(cost) AS DOUBLE) AS spend,
             CAST(sum(income) AS DOUBLE) AS income FROM r GROUP BY 1),
b AS (SELECT DISTINCT d.campaign_id, d.day, (SELECT sum(net) FROM r WHERE r.campaign_id = d.campaign_id AND r.day <= d.day) AS balance FROM r d),
p AS (SELECT f.campaign_id, min(b.day) AS payback_date FROM f JOIN b ON b.campaign_id = f.campaign_id AND b.day >= f.first_cost_date
      WHERE NOT EXISTS (SELECT 1 FROM b l WHERE l.campaign_id = b.campaign_id AND l.day >= b.day AND l.balance < 0) GROUP BY 1)
SELECT campaign_id, first_cost_date, f.spend, f.income, payback_date, CAST(payback_date - first_cost_date AS INTEGER) AS payback_days
FROM f JOIN campaigns USING (campaign_id) LEFT JOIN p USING (campaign_id) WHERE first_cost_date IS NOT NULL
"""

SQL = {
    "campaign_weekly_efficiency": CAMPAIGN_WEEKLY_EFFICIENCY_SQL,
    "campaign_payback": CAMPAIGN_PAYBACK_SQL,
}
