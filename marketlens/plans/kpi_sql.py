"""Reference SQL (DuckDB) for the campaign KPI jobs: join first, then aggregate."""

from __future__ import annotations

from marketlens.plans.sql_fragments import created_time, iso_date, rnd, utc_day, utc_month

_JOINED = """
SELECT c.campaign_id, c.name, c.channel, CAST(c.spend AS DECIMAL(38,10)) AS spend, l.lead_id, l.converted,
       CAST(l.deal_value AS DECIMAL(38,10)) AS deal_value, l.stage
FROM campaigns c LEFT JOIN leads l ON l.campaign_id = c.campaign_id
"""


def _channel(spend_expr: str) -> str:
    return f"""
WITH a AS (
  SELECT channel, CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns,
         CAST(coalesce({spend_expr}, 0) AS DOUBLE) AS total_spend,
         CAST(count(DISTINCT lead_id) AS BIGINT) AS total_leads,
         CAST(coalesce(sum(converted), 0) AS BIGINT) AS conversions,
         CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS pipeline_value
  FROM ({_JOINED}) j GROUP BY channel)
SELECT *, coalesce({rnd('total_spend / nullif(total_leads, 0)', 2)}, 0) AS cpl,
       coalesce({rnd('total_spend / nullif(conversions, 0)', 2)}, 0) AS cac,
       coalesce({rnd('conversions / nullif(total_leads, 0) * 100', 2)}, 0) AS cvr_pct,
       coalesce({rnd('pipeline_value / nullif(total_spend, 0)', 2)}, 0) AS roas
FROM a
"""


CHANNEL_PERFORMANCE_SQL = _channel("sum(spend)")
CHANNEL_PERFORMANCE_PER_CAMPAIGN_SQL = f"""
WITH per_channel_spend AS (SELECT channel, CAST(coalesce(sum(CAST(spend AS DECIMAL(38,10))), 0) AS DOUBLE) AS s
                           FROM campaigns GROUP BY channel),
a AS (
  SELECT channel, CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns,
         CAST(count(DISTINCT lead_id) AS BIGINT) AS total_leads,
         CAST(coalesce(sum(converted), 0) AS BIGINT) AS conversions,
         CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS pipeline_value
  FROM ({_JOINED}) j GROUP BY channel),
b AS (SELECT a.channel, campaigns, p.s AS total_spend, total_leads, conversions, pipeline_value
      FROM a JOIN per_channel_spend p ON p.channel IS NOT DISTINCT FROM a.channel)
SELECT *, coalesce({rnd('total_spend / nullif(total_leads, 0)', 2)}, 0) AS cpl,
       coalesce({rnd('total_spend / nullif(conversions, 0)', 2)}, 0) AS cac,
       coalesce({rnd('conversions / nullif(total_leads, 0) * 100', 2)}, 0) AS cvr_pct,
       coalesce({rnd('pipeline_value / nullif(total_spend, 0)', 2)}, 0) AS roas
FROM b
"""

_STAGES = "(VALUES (1, 'new'), (2, 'mql'), (3, 'sql'), (4, 'opportunity'), (5, 'won')) s(pos, stage)"

FUNNEL_METRICS_SQL = f"""
WITH c AS (SELECT s.pos, s.stage, CAST((SELECT count(*) FROM leads l WHERE l.stage = s.stage) AS BIGINT) AS count
           FROM {_STAGES}),
p AS (SELECT *, lag(count) OVER (ORDER BY pos) AS prev FROM c)
SELECT stage, count, CASE WHEN prev > 0 THEN {rnd('(1 - count / prev) * 100', 1)} ELSE 0.0 END AS drop_off_pct
FROM p ORDER BY pos
"""

FUNNEL_REACHED_STAGE_SQL = f"""
WITH pos AS (SELECT CASE stage WHEN 'new' THEN 1 WHEN 'mql' THEN 2 WHEN 'sql' THEN 3 WHEN 'opportunity' THEN 4
                                WHEN 'won' THEN 5 END AS p FROM leads),
c AS (SELECT s.pos, s.stage, CAST((SELECT count(*) FROM pos WHERE pos.p >= s.pos) AS BIGINT) AS reached FROM {_STAGES}),
q AS (SELECT *, lag(reached) OVER (ORDER BY pos) AS prev FROM c)
SELECT stage, reached, CASE WHEN prev IS NULL THEN 100.0 WHEN prev > 0 THEN {rnd('reached / prev * 100', 1)} ELSE 0.0 END
       AS step_pct
FROM q ORDER BY pos
"""


def _cohort(label: str, extra_key: str = "", source: str = "leads") -> str:
    keys = f"{extra_key + ', ' if extra_key else ''}cohort"
    return f"""
WITH l AS (SELECT *, {label} AS cohort FROM {source})
SELECT {keys}, CAST(count(*) AS BIGINT) AS leads, CAST(coalesce(sum(converted), 0) AS BIGINT) AS converted,
       CAST(coalesce(sum(CAST(deal_value AS DECIMAL(38,10))) / count(deal_value), 0) AS DOUBLE) AS avg_deal_value,
       coalesce({rnd('coalesce(sum(converted), 0) / count(*) * 100', 2)}, 0) AS conversion_rate_pct
FROM l GROUP BY {keys} ORDER BY {keys} NULLS FIRST
"""


COHORT_CONVERSION_SQL = _cohort(utc_month(created_time("created_at")))
COHORT_CONVERSION_WEEKLY_SQL = _cohort(
    f"strftime(date_trunc('week', {utc_day(created_time('created_at'))}), '%Y-%m-%d')")
COHORT_CONVERSION_BY_CHANNEL_SQL = _cohort(
    utc_month(created_time("created_at")), "channel",
    "(SELECT l0.*, c.channel FROM leads l0 JOIN campaigns c ON c.campaign_id = l0.campaign_id)")

_ROI = f"""
WITH g AS (
  SELECT c.campaign_id, c.name, c.channel, CAST(c.spend AS DOUBLE) AS spend, count(l.lead_id) AS leads,
         sum(l.converted) AS won, CAST(sum(CAST(l.deal_value AS DECIMAL(38,10))) AS DOUBLE) AS revenue
  FROM campaigns c LEFT JOIN leads l ON l.campaign_id = c.campaign_id
  GROUP BY c.campaign_id, c.name, c.channel, c.spend)
SELECT campaign_id, name, channel, CAST(coalesce(spend, 0) AS DOUBLE) AS spend, CAST(leads AS BIGINT) AS leads,
       CAST(coalesce(won, 0) AS BIGINT) AS won, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue,
       coalesce({rnd('(revenue - spend) / nullif(spend, 0) * 100', 1)}, 0) AS roi_pct
FROM g
"""
CAMPAIGN_ROI_SQL = _ROI + " ORDER BY roi_pct DESC, campaign_id"

TOP_CAMPAIGNS_PER_CHANNEL_SQL = f"""
SELECT channel, CAST(rank AS INTEGER) AS rank, campaign_id, roi_pct FROM (
  SELECT channel, campaign_id, roi_pct,
         row_number() OVER (PARTITION BY channel ORDER BY roi_pct DESC, campaign_id) AS rank
  FROM ({_ROI})) WHERE rank <= 3
"""

DASHBOARD_SNAPSHOT_SQL = f"""
WITH ch AS ({CHANNEL_PERFORMANCE_SQL}),
t AS (SELECT sum(total_spend) AS ts, sum(total_leads) AS tl, sum(conversions) AS tc, sum(pipeline_value) AS pv FROM ch),
f AS ({FUNNEL_METRICS_SQL})
SELECT {rnd('coalesce(ts, 0)', 2)} AS total_spend, CAST(coalesce(tl, 0) AS BIGINT) AS total_leads,
       CAST(coalesce(tc, 0) AS BIGINT) AS total_conversions,
       {rnd('coalesce(ts, 0) / greatest(coalesce(tl, 0), 1)', 2)} AS blended_cpl,
       {rnd('coalesce(ts, 0) / greatest(coalesce(tc, 0), 1)', 2)} AS blended_cac,
       {rnd('coalesce(pv, 0)', 2)} AS pipeline_value,
       (SELECT list({{'stage': stage, 'count': count, 'drop_off_pct': drop_off_pct}}
               ORDER BY CASE stage WHEN 'new' THEN 1 WHEN 'mql' THEN 2 WHEN 'sql' THEN 3 WHEN 'opportunity' THEN 4
                                   ELSE 5 END) FROM f) AS funnel_stages
FROM t
"""

FUNNEL_BY_CHANNEL_SQL = f"""
WITH ch AS (SELECT DISTINCT channel FROM campaigns),
c AS (
  SELECT ch.channel, s.pos, s.stage,
         CAST((SELECT count(*) FROM leads l JOIN campaigns k ON k.campaign_id = l.campaign_id
               WHERE k.channel IS NOT DISTINCT FROM ch.channel AND l.stage = s.stage) AS BIGINT) AS count
  FROM ch, {_STAGES}),
p AS (SELECT *, lag(count) OVER (PARTITION BY channel ORDER BY pos) AS prev FROM c)
SELECT channel, stage, count, CASE WHEN prev > 0 THEN {rnd('(1 - count / prev) * 100', 1)} ELSE 0.0 END AS drop_off_pct
FROM p
"""

CHANNEL_ROLLUP_DRILLDOWN_SQL = f"""
WITH per AS (
  SELECT c.campaign_id, c.channel, CAST(c.spend AS DOUBLE) AS spend, count(l.lead_id) AS leads,
         coalesce(sum(l.converted), 0) AS conversions,
         CAST(coalesce(sum(CAST(l.deal_value AS DECIMAL(38,10))), 0) AS DOUBLE) AS pipeline_value
  FROM campaigns c LEFT JOIN leads l ON l.campaign_id = c.campaign_id GROUP BY c.campaign_id, c.channel, c.spend)
SELECT 'campaign' AS level, channel, campaign_id, CAST(1 AS BIGINT) AS campaigns, CAST(coalesce(spend, 0) AS DOUBLE) AS spend,
       CAST(leads AS BIGINT) AS leads, CAST(conversions AS BIGINT) AS conversions, pipeline_value FROM per
UNION ALL
SELECT 'channel', channel, NULL, CAST(count(*) AS BIGINT), CAST(coalesce(sum(spend), 0) AS DOUBLE), CAST(sum(leads) AS BIGINT),
       CAST(sum(conversions) AS BIGINT), CAST(sum(pipeline_value) AS DOUBLE) FROM per GROUP BY channel
UNION ALL
SELECT 'total', NULL, NULL, CAST(count(*) AS BIGINT), CAST(coalesce(sum(spend), 0) AS DOUBLE), CAST(sum(leads) AS BIGINT),
       CAST(sum(conversions) AS BIGINT), CAST(sum(pipeline_value) AS DOUBLE) FROM per
"""

CAMPAIGN_BUDGET_PACING_SQL = f"""
WITH d AS (SELECT *, {iso_date('start_date')} AS s, {iso_date('end_date')} AS e FROM campaigns),
t AS (SELECT *, CASE WHEN e >= s THEN CAST(e - s + 1 AS INTEGER) END AS days_total FROM d)
SELECT campaign_id, channel, CAST(budget AS DOUBLE) AS budget, CAST(spend AS DOUBLE) AS spend, days_total,
       CASE WHEN days_total IS NOT NULL THEN CAST(least(greatest(DATE '2025-01-01' - s, 0), days_total) AS INTEGER) END
         AS days_elapsed,
       {rnd('spend / nullif(budget, 0) * 100', 2)} AS budget_used_pct,
       spend > budget AS over_budget
FROM t
"""

TIME_TO_CONVERSION_SQL = f"""
WITH w AS (
  SELECT k.channel, {iso_date('l.converted_at')} - {utc_day(created_time('l.created_at'))} AS days
  FROM leads l JOIN campaigns k ON k.campaign_id = l.campaign_id
  WHERE l.converted = 1 AND {iso_date('l.converted_at')} IS NOT NULL AND {created_time('l.created_at')} IS NOT NULL)
SELECT channel, CAST(count(*) AS BIGINT) AS won_leads, avg(days) AS avg_days, CAST(median(days) AS DOUBLE) AS median_days
FROM w GROUP BY channel
"""

SOD_EOD_HEALTH_SQL = f"""
WITH l AS (SELECT *, {utc_day(created_time('created_at'))} AS open_day,
                  CASE WHEN converted = 1 THEN {iso_date('converted_at')} END AS close_day
           FROM leads WHERE {created_time('created_at')} IS NOT NULL),
o AS (SELECT open_day AS day, count(*) AS n FROM l GROUP BY 1),
c AS (SELECT close_day AS day, count(*) AS n FROM l WHERE close_day IS NOT NULL GROUP BY 1),
span AS (SELECT least(min(open_day), (SELECT min(close_day) FROM l)) AS a,
                greatest(max(open_day), (SELECT max(close_day) FROM l)) AS b FROM l),
days AS (SELECT CAST(g AS DATE) AS day FROM (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY)) AS g FROM span)),
f AS (SELECT days.day, coalesce(o.n, 0) AS opened, coalesce(c.n, 0) AS closed FROM days
      LEFT JOIN o ON o.day = days.day LEFT JOIN c ON c.day = days.day),
r AS (SELECT *, coalesce(sum(opened - closed) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS open_at_start FROM f)
SELECT day, CAST(open_at_start AS BIGINT) AS open_at_start, CAST(opened AS BIGINT) AS opened, CAST(closed AS BIGINT) AS closed,
       CAST(open_at_start + opened - closed AS BIGINT) AS open_at_end
FROM r
"""

SQL = {
    "channel_performance": CHANNEL_PERFORMANCE_SQL,
    "channel_performance_per_campaign": CHANNEL_PERFORMANCE_PER_CAMPAIGN_SQL,
    "funnel_metrics": FUNNEL_METRICS_SQL,
    "funnel_reached_stage": FUNNEL_REACHED_STAGE_SQL,
    "cohort_conversion": COHORT_CONVERSION_SQL,
    "cohort_conversion_weekly": COHORT_CONVERSION_WEEKLY_SQL,
    "cohort_conversion_by_channel": COHORT_CONVERSION_BY_CHANNEL_SQL,
    "campaign_roi": CAMPAIGN_ROI_SQL,
    "top_campaigns_per_channel": TOP_CAMPAIGNS_PER_CHANNEL_SQL,
    "dashboard_snapshot": DASHBOARD_SNAPSHOT_SQL,
    "funnel_by_channel": FUNNEL_BY_CHANNEL_SQL,
    "channel_rollup_drilldown": CHANNEL_ROLLUP_DRILLDOWN_SQL,
    "campaign_budget_pacing": CAMPAIGN_BUDGET_PACING_SQL,
    "time_to_conversion": TIME_TO_CONVERSION_SQL,
    "sod_eod_health": SOD_EOD_HEALTH_SQL,
}
