"""Reference SQL (DuckDB) for the store and ingest jobs."""

from __future__ import annotations

CAMPAIGNS_UPSERT_SQL = """
WITH w AS (SELECT * FROM campaign_updates WHERE campaign_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY update_seq DESC) = 1)
SELECT campaign_id, name, channel, start_date, end_date, CAST(budget AS DOUBLE) AS budget, CAST(spend AS DOUBLE) AS spend
FROM campaigns WHERE campaign_id NOT IN (SELECT campaign_id FROM w)
UNION ALL SELECT campaign_id, name, channel, start_date, end_date, budget, spend FROM w
UNION ALL SELECT campaign_id, name, channel, start_date, end_date, budget, spend FROM campaign_updates WHERE campaign_id IS NULL
"""

_VALID_FEED = """
(SELECT update_seq, payload, json_keys(payload) AS k FROM
   (SELECT * FROM lead_updates WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
 WHERE list_contains(json_keys(payload), 'lead_id') AND list_contains(json_keys(payload), 'campaign_id')
   AND list_contains(json_keys(payload), 'created_at'))
"""

_RECORDS = f"""
(SELECT update_seq,
        json_extract_string(payload, '$.lead_id') AS lead_id,
        json_extract_string(payload, '$.campaign_id') AS campaign_id,
        json_extract_string(payload, '$.created_at') AS created_at,
        CASE WHEN list_contains(k, 'stage') THEN json_extract_string(payload, '$.stage') ELSE 'new' END AS stage,
        CASE WHEN NOT list_contains(k, 'converted') THEN 0
             WHEN lower(json_extract_string(payload, '$.converted')) IN ('1', 'true') THEN 1
             WHEN lower(json_extract_string(payload, '$.converted')) IN ('0', 'false') THEN 0 END AS converted,
        CASE WHEN list_contains(k, 'converted_at') THEN json_extract_string(payload, '$.converted_at') END AS converted_at,
        CASE WHEN list_contains(k, 'deal_value') THEN TRY_CAST(json_extract(payload, '$.deal_value') AS DOUBLE)
             ELSE 0.0 END AS deal_value
 FROM {_VALID_FEED})
"""

LEADS_UPSERT_SQL = f"""
WITH r AS {_RECORDS},
w AS (SELECT * FROM r WHERE lead_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY update_seq DESC) = 1)
SELECT lead_id, campaign_id, created_at, stage, CAST(converted AS INTEGER) AS converted, converted_at,
       CAST(deal_value AS DOUBLE) AS deal_value
FROM leads WHERE lead_id NOT IN (SELECT lead_id FROM w)
UNION ALL SELECT lead_id, campaign_id, created_at, stage, converted, converted_at, deal_value FROM w
UNION ALL SELECT lead_id, campaign_id, created_at, stage, converted, converted_at, deal_value FROM r WHERE lead_id IS NULL
"""

EVENTS_APPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at, event_id) AS BIGINT) AS id, lead_id, event_type, occurred_at,
       coalesce(metadata, '{}') AS metadata
FROM lead_events
"""

MARKETING_STORE_OPEN_SQL = """
SELECT 'campaigns' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM campaigns
UNION ALL SELECT 'leads', CAST(count(*) AS BIGINT) FROM leads
UNION ALL SELECT 'events', CAST(0 AS BIGINT)
"""

STAGE_TRANSITION_DURATIONS_SQL = f"""
WITH v AS (SELECT update_seq, u.received_at, json_extract_string(f.payload, '$.lead_id') AS lead_id,
                  json_extract_string(f.payload, '$.stage') AS stage
           FROM {_VALID_FEED} f JOIN lead_updates u USING (update_seq)
           WHERE json_type(f.payload, '$.stage') = 'VARCHAR'),
p AS (SELECT *, lag(stage) OVER w AS ps, lag(received_at) OVER w AS pr FROM v WHERE lead_id IS NOT NULL
      WINDOW w AS (PARTITION BY lead_id ORDER BY update_seq))
SELECT ps AS from_stage, stage AS to_stage, CAST(count(*) AS BIGINT) AS transitions,
       avg((epoch_us(received_at) - epoch_us(pr)) / 3.6e9) AS avg_hours
FROM p WHERE ps IS NOT NULL AND ps <> stage GROUP BY 1, 2
"""

SQL = {
    "stage_transition_durations": STAGE_TRANSITION_DURATIONS_SQL,
    "campaigns_upsert": CAMPAIGNS_UPSERT_SQL,
    "leads_upsert": LEADS_UPSERT_SQL,
    "events_append": EVENTS_APPEND_SQL,
    "marketing_store_open": MARKETING_STORE_OPEN_SQL,
}
