"""Reference SQL (DuckDB) for the activity-log jobs."""

from __future__ import annotations

from marketlens.plans.sql_fragments import created_time, event_time, iso_date, meta, rnd, utc_day, utc_month

_DISTINCT = "(SELECT * FROM lead_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1)"
_TYPED = f"""(SELECT event_id, lead_id, event_type, {event_time('occurred_at')} AS event_time,
       {meta('metadata', 'campaign_id')} AS campaign_id, {meta('metadata', 'subject')} AS subject,
       {meta('metadata', 'url')} AS url
  FROM {_DISTINCT})"""
_ENGAGED = f"""(SELECT *, {utc_day('event_time')} AS day FROM {_TYPED}
  WHERE event_type IN ('email_open', 'email_click', 'email_reply', 'page_view', 'form_submit', 'meeting_booked')
    AND lead_id IS NOT NULL AND event_time IS NOT NULL)"""

EVENTS_DEDUP_SQL = f"SELECT event_id, lead_id, event_type, occurred_at, ingested_at, metadata FROM {_DISTINCT}"
EVENTS_METADATA_EXTRACT_SQL = f"SELECT * FROM {_TYPED}"

EMAIL_ENGAGEMENT_BY_CAMPAIGN_SQL = f"""
WITH c AS (
  SELECT campaign_id,
         count(*) FILTER (WHERE event_type = 'email_sent') AS sent, count(*) FILTER (WHERE event_type = 'email_open') AS opens,
         count(*) FILTER (WHERE event_type = 'email_click') AS clicks,
         count(*) FILTER (WHERE event_type = 'email_reply') AS replies,
         count(*) FILTER (WHERE event_type = 'email_bounce') AS bounces
  FROM {_TYPED} WHERE campaign_id IS NOT NULL
    AND event_type IN ('email_sent', 'email_open', 'email_click', 'email_reply', 'email_bounce')
  GROUP BY campaign_id)
SELECT campaign_id, CAST(sent AS BIGINT) AS sent, CAST(opens AS BIGINT) AS opens, CAST(clicks AS BIGINT) AS clicks,
       CAST(replies AS BIGINT) AS replies, CAST(bounces AS BIGINT) AS bounces,
       {rnd('opens / nullif(sent, 0) * 100', 2)} AS open_rate_pct, {rnd('clicks / nullif(sent, 0) * 100', 2)} AS click_rate_pct,
       {rnd('replies / nullif(sent, 0) * 100', 2)} AS reply_rate_pct,
       {rnd('bounces / nullif(sent, 0) * 100', 2)} AS bounce_rate_pct
FROM c
"""

EMAIL_ENGAGEMENT_DAILY_SQL = f"""
SELECT {utc_day('event_time')} AS day, event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT lead_id) AS BIGINT) AS leads
FROM {_TYPED} WHERE event_time IS NOT NULL
  AND event_type IN ('email_sent', 'email_open', 'email_click', 'email_reply', 'email_bounce')
GROUP BY 1, 2
"""

DAILY_ACTIVE_LEADS_SQL = f"""
SELECT day, CAST(count(DISTINCT lead_id) AS BIGINT) AS active_leads, CAST(count(*) AS BIGINT) AS events
FROM {_ENGAGED} GROUP BY day
"""

_TRAILING = f"""
WITH e AS {_ENGAGED},
span AS (SELECT min(day) AS a, max(day) AS b FROM e),
days AS (SELECT CAST(g AS DATE) AS day FROM (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY)) AS g FROM span)),
t AS (SELECT d.day,
             (SELECT count(DISTINCT lead_id) FROM e WHERE e.day = d.day) AS dau,
             (SELECT count(DISTINCT lead_id) FROM e WHERE e.day BETWEEN d.day - 29 AND d.day) AS mau
      FROM days d)
"""
MONTHLY_ACTIVE_LEADS_SQL = _TRAILING + "SELECT day, CAST(mau AS BIGINT) AS active_leads_30d FROM t"
DAU_MAU_STICKINESS_SQL = _TRAILING + f"""
SELECT day, CAST(dau AS BIGINT) AS dau, CAST(mau AS BIGINT) AS mau,
       CASE WHEN dau = 0 THEN 0.0 ELSE {rnd('dau / mau * 100', 2)} END AS stickiness_pct FROM t
"""

FOLLOWUP_DUE_SQL = f"""
WITH last AS (SELECT lead_id, max(event_time) AS last_activity_at FROM {_ENGAGED}
              WHERE epoch_us(event_time) < 1735689600000000 GROUP BY lead_id)
SELECT l.lead_id, l.campaign_id, l.stage, last.last_activity_at,
       CAST(floor((1735689600000000 - epoch_us(last.last_activity_at)) / 86400000000.0) AS INTEGER) AS days_idle
FROM leads l LEFT JOIN last ON last.lead_id = l.lead_id
WHERE l.stage IN ('mql', 'sql', 'opportunity') AND (l.converted IS NULL OR l.converted <> 1)
  AND (last.last_activity_at IS NULL OR epoch_us(last.last_activity_at) < 1735689600000000 - 14 * 86400000000)
"""

SUPPRESSION_LIST_SQL = f"""
SELECT lead_id, CASE WHEN count(*) FILTER (WHERE event_type = 'unsubscribe') > 0 THEN 'unsubscribe' ELSE 'bounce' END AS reason,
       CASE WHEN count(*) FILTER (WHERE event_type = 'unsubscribe') > 0
            THEN min(event_time) FILTER (WHERE event_type = 'unsubscribe')
            ELSE min(event_time) FILTER (WHERE event_type = 'email_bounce') END AS first_at
FROM {_TYPED} WHERE lead_id IS NOT NULL AND event_type IN ('unsubscribe', 'email_bounce') GROUP BY lead_id
"""

_TYPES = ["email_sent", "email_open", "email_click", "email_reply", "email_bounce", "page_view", "form_submit",
          "unsubscribe", "meeting_booked"]
LEAD_ACTIVITY_PIVOT_SQL = f"""
SELECT lead_id, min(event_time) AS first_event_at, max(event_time) AS last_event_at,
       {', '.join(f"CAST(count(*) FILTER (WHERE event_type = '{t}') AS BIGINT) AS {t}" for t in _TYPES)},
       CAST(count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ({', '.join(repr(t) for t in _TYPES)}))
            AS BIGINT) AS other_events
FROM {_TYPED} WHERE lead_id IS NOT NULL GROUP BY lead_id
"""

THROUGHPUT_LATENCY_DAILY_SQL = f"""
WITH e AS (SELECT event_id, {utc_day('ingested_at')} AS day,
                  (epoch_us(ingested_at) - epoch_us({event_time('occurred_at')})) / 1e6 AS latency FROM lead_events)
SELECT day, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events,
       quantile_cont(latency, 0.5) AS p50_latency_s, quantile_cont(latency, 0.95) AS p95_latency_s,
       CAST(count(*) FILTER (WHERE latency > 3600) AS BIGINT) AS late_events
FROM e GROUP BY day
"""

TIME_TO_FIRST_ACTION_SQL = f"""
WITH l AS (SELECT lead_id, {created_time('created_at')} AS created FROM leads WHERE {created_time('created_at')} IS NOT NULL),
f AS (SELECT l.lead_id, l.created, min(e.event_time) AS first_action
      FROM l LEFT JOIN {_ENGAGED} e ON e.lead_id = l.lead_id AND e.event_time >= l.created GROUP BY l.lead_id, l.created),
h AS (SELECT {utc_month('created')} AS cohort, first_action,
             (epoch_us(first_action) - epoch_us(created)) / 3.6e9 AS hours FROM f)
SELECT cohort, CAST(count(*) AS BIGINT) AS leads, CAST(count(first_action) AS BIGINT) AS acted,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY cohort
"""

ANOMALY_ALERTS_DAILY_SQL = f"""
WITH c AS (SELECT event_type, {utc_day('event_time')} AS day, count(*) AS n FROM {_TYPED}
           WHERE event_time IS NOT NULL GROUP BY 1, 2),
span AS (SELECT event_type, min(day) AS a, max(day) AS b FROM c GROUP BY 1),
days AS (SELECT event_type, a, CAST(g AS DATE) AS day
         FROM (SELECT event_type, a, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS g FROM span)),
f AS (SELECT d.event_type, d.day, d.a, coalesce(c.n, 0) AS count FROM days d
      LEFT JOIN c ON c.event_type IS NOT DISTINCT FROM d.event_type AND c.day = d.day),
w AS (SELECT *, avg(count) OVER (PARTITION BY event_type ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28d,
             stddev_samp(count) OVER (PARTITION BY event_type ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
               AS std_28d
      FROM f)
SELECT day, event_type, CAST(count AS BIGINT) AS count, mean_28d, std_28d, (count - mean_28d) / std_28d AS z
FROM w WHERE day - a >= 28 AND std_28d > 0 AND abs((count - mean_28d) / std_28d) >= 3
"""

ATTRIBUTION_FIRST_TOUCH_SQL = f"""
WITH conv AS (SELECT lead_id, {iso_date('converted_at')} AS d, coalesce(CAST(deal_value AS DOUBLE), 0) AS deal FROM leads
              WHERE converted = 1 AND {iso_date('converted_at')} IS NOT NULL),
t AS (SELECT * FROM {_TYPED} WHERE lead_id IS NOT NULL AND event_time IS NOT NULL AND campaign_id IS NOT NULL),
firsts AS (SELECT conv.lead_id, conv.deal,
                  (SELECT t.campaign_id FROM t WHERE t.lead_id = conv.lead_id AND {utc_day('t.event_time')} <= conv.d
                   ORDER BY t.event_time, t.event_id LIMIT 1) AS campaign_id
           FROM conv)
SELECT campaign_id, CAST(count(*) AS DOUBLE) AS conversions, sum(deal) AS revenue FROM firsts GROUP BY campaign_id
"""
ATTRIBUTION_LAST_TOUCH_SQL = ATTRIBUTION_FIRST_TOUCH_SQL.replace(
    "ORDER BY t.event_time, t.event_id LIMIT 1", "ORDER BY t.event_time DESC, t.event_id DESC LIMIT 1")
ATTRIBUTION_LINEAR_SQL = f"""
WITH conv AS (SELECT lead_id, {iso_date('converted_at')} AS d, coalesce(CAST(deal_value AS DOUBLE), 0) AS deal FROM leads
              WHERE converted = 1 AND {iso_date('converted_at')} IS NOT NULL),
t AS (SELECT * FROM {_TYPED} WHERE lead_id IS NOT NULL AND event_time IS NOT NULL AND campaign_id IS NOT NULL),
m AS (SELECT conv.lead_id, conv.deal, t.campaign_id FROM conv JOIN t ON t.lead_id = conv.lead_id
      AND {utc_day('t.event_time')} <= conv.d),
k AS (SELECT lead_id, count(*) AS k FROM m GROUP BY lead_id),
credit AS (SELECT m.campaign_id, 1.0 / k.k AS share, m.deal FROM m JOIN k USING (lead_id)
           UNION ALL SELECT NULL, 1.0, deal FROM conv WHERE lead_id NOT IN (SELECT lead_id FROM k))
SELECT campaign_id, sum(share) AS conversions, sum(share * deal) AS revenue FROM credit GROUP BY campaign_id
"""

DUPLICATE_LEAD_EMAILS_SQL = """
SELECT lower(trim(email)) AS email, CAST(count(*) AS BIGINT) AS lead_count, list_sort(list(lead_id)) AS lead_ids
FROM leads WHERE email IS NOT NULL AND trim(email) <> '' GROUP BY 1 HAVING count(*) >= 2
"""

SQL = {
    "events_dedup": EVENTS_DEDUP_SQL,
    "events_metadata_extract": EVENTS_METADATA_EXTRACT_SQL,
    "email_engagement_by_campaign": EMAIL_ENGAGEMENT_BY_CAMPAIGN_SQL,
    "email_engagement_daily": EMAIL_ENGAGEMENT_DAILY_SQL,
    "daily_active_leads": DAILY_ACTIVE_LEADS_SQL,
    "monthly_active_leads": MONTHLY_ACTIVE_LEADS_SQL,
    "dau_mau_stickiness": DAU_MAU_STICKINESS_SQL,
    "followup_due": FOLLOWUP_DUE_SQL,
    "suppression_list": SUPPRESSION_LIST_SQL,
    "lead_activity_pivot": LEAD_ACTIVITY_PIVOT_SQL,
    "throughput_latency_daily": THROUGHPUT_LATENCY_DAILY_SQL,
    "time_to_first_action": TIME_TO_FIRST_ACTION_SQL,
    "anomaly_alerts_daily": ANOMALY_ALERTS_DAILY_SQL,
    "attribution_first_touch": ATTRIBUTION_FIRST_TOUCH_SQL,
    "attribution_last_touch": ATTRIBUTION_LAST_TOUCH_SQL,
    "attribution_linear": ATTRIBUTION_LINEAR_SQL,
    "duplicate_lead_emails": DUPLICATE_LEAD_EMAILS_SQL,
}


# Columns of the input tables checked by the data quality report.
QUALITY_COLUMNS = {
    "campaigns": ["campaign_id", "name", "channel", "start_date", "end_date", "budget", "spend", "updated_at"],
    "campaign_updates": ["update_seq", "loaded_at", "campaign_id", "name", "channel", "start_date", "end_date",
                         "budget", "spend"],
    "leads": ["lead_id", "campaign_id", "created_at", "stage", "converted", "converted_at", "deal_value", "email",
              "updated_at"],
    "lead_updates": ["update_seq", "received_at", "source", "payload"],
    "lead_events": ["event_id", "lead_id", "event_type", "occurred_at", "ingested_at", "metadata"],
    "purchases": ["purchase_id", "customer_id", "transaction_date", "amount", "store"],
    "identity_links": ["link_id", "left_kind", "left_id", "right_kind", "right_id", "observed_at", "source"],
}


def _quality_sql() -> str:
    from marketlens.plans.sql_fragments import transaction_time

    parts = []
    for t, cols in QUALITY_COLUMNS.items():
        parts.append(f"SELECT '{t}', 'rows', NULL, count(*) FROM {t}")
        parts.append(f"SELECT '{t}', 'duplicate_rows', NULL, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
                     f"FROM {t}")
        parts += [f"SELECT '{t}', 'nulls', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}" for c in cols]
    parts.append(f"SELECT 'leads', 'unparseable', 'created_at', count(*) FILTER (WHERE created_at IS NOT NULL AND "
                 f"{created_time('created_at')} IS NULL) FROM leads")
    parts.append(f"SELECT 'lead_events', 'unparseable', 'occurred_at', count(*) FILTER (WHERE occurred_at IS NOT NULL AND "
                 f"{event_time('occurred_at')} IS NULL) FROM lead_events")
    parts.append(f"SELECT 'purchases', 'unparseable', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NOT "
                 f"NULL AND {transaction_time('transaction_date')} IS NULL) FROM purchases")
    for t, c in (("lead_updates", "payload"), ("lead_events", "metadata")):
        parts.append(f"SELECT '{t}', 'invalid_json', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT "
                     f"(CASE WHEN json_valid({c}) THEN json_type({c}) = 'OBJECT' ELSE false END)) FROM {t}")
    parts.append("SELECT 'leads', 'orphans', 'campaign_id', count(*) FROM leads WHERE campaign_id IS NOT NULL AND "
                 "campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)")
    parts.append("SELECT 'lead_events', 'orphans', 'lead_id', count(*) FROM lead_events WHERE lead_id IS NOT NULL AND "
                 "lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT CAST(t AS VARCHAR) AS table_name, CAST(k AS VARCHAR) AS check_name, "
            f"CAST(c AS VARCHAR) AS column_name, CAST(v AS BIGINT) AS value FROM ({body}) x(t, k, c, v)")


DATA_QUALITY_REPORT_SQL = _quality_sql()
SQL["data_quality_report"] = DATA_QUALITY_REPORT_SQL

_CANONICAL_TYPES = ", ".join(repr(t) for t in _TYPES)
LEAD_JOURNEY_PATHS_SQL = f"""
WITH e AS (SELECT lead_id, event_id, event_type, event_time FROM {_TYPED}
           WHERE lead_id IS NOT NULL AND event_time IS NOT NULL AND event_type IN ({_CANONICAL_TYPES})),
p AS (SELECT *, lag(event_type) OVER (PARTITION BY lead_id ORDER BY event_time, event_id) AS prev FROM e),
c AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY event_time, event_id) AS n FROM p
      WHERE prev IS NULL OR prev <> event_type),
paths AS (SELECT lead_id, string_agg(event_type, ' > ' ORDER BY n) AS path FROM c WHERE n <= 5 GROUP BY lead_id),
agg AS (SELECT path, count(*) AS leads, count(*) FILTER (WHERE l.converted = 1) AS converted_leads
        FROM paths LEFT JOIN leads l USING (lead_id) GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY leads DESC, path) AS INTEGER) AS rank, path, CAST(leads AS BIGINT) AS leads,
       CAST(converted_leads AS BIGINT) AS converted_leads
FROM agg ORDER BY leads DESC, path LIMIT 20
"""
SQL["lead_journey_paths"] = LEAD_JOURNEY_PATHS_SQL

EMAIL_DELIVERABILITY_BY_DOMAIN_SQL = f"""
WITH per_lead AS (SELECT lead_id, count(*) FILTER (WHERE event_type = 'email_sent') AS sent,
                         count(*) FILTER (WHERE event_type = 'email_open') AS opens,
                         count(*) FILTER (WHERE event_type = 'email_bounce') AS bounces,
                         count(*) FILTER (WHERE event_type = 'unsubscribe') AS unsubs
                  FROM {_TYPED} WHERE lead_id IS NOT NULL GROUP BY lead_id),
d AS (SELECT lead_id, lower(trim(split_part(email, '@', -1))) AS domain FROM leads WHERE contains(email, '@')),
a AS (SELECT domain, count(*) AS leads, sum(sent) AS sent, sum(opens) AS opens, sum(bounces) AS bounces,
             sum(unsubs) AS unsubs FROM per_lead JOIN d USING (lead_id) GROUP BY domain)
SELECT domain, CAST(leads AS BIGINT) AS leads, CAST(sent AS BIGINT) AS sent, CAST(opens AS BIGINT) AS opens,
       CAST(bounces AS BIGINT) AS bounces, CAST(unsubs AS BIGINT) AS unsubscribes,
       {rnd('opens / nullif(sent, 0) * 100', 2)} AS open_rate_pct, {rnd('bounces / nullif(sent, 0) * 100', 2)} AS bounce_rate_pct,
       {rnd('unsubs / nullif(sent, 0) * 100', 2)} AS unsubscribe_rate_pct
FROM a
"""
SQL["email_deliverability_by_domain"] = EMAIL_DELIVERABILITY_BY_DOMAIN_SQL
