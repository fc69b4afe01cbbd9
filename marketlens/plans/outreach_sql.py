"""Reference SQL (DuckDB) for the outreach jobs."""

from __future__ import annotations

from marketlens.plans.event_sql import EVENTS_METADATA_EXTRACT_SQL, FOLLOWUP_DUE_SQL, SUPPRESSION_LIST_SQL

_ADDRESSES = "(SELECT lead_id, nullif(lower(trim(email)), '') AS email FROM leads)"

EMAIL_RESPONSE_TIMES_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_METADATA_EXTRACT_SQL}) WHERE lead_id IS NOT NULL AND campaign_id IS NOT NULL),
s AS (SELECT * FROM e WHERE event_type = 'email_sent'),
a AS (SELECT r.campaign_id, r.event_type, r.event_time,
             (SELECT max(struct_pack(t := s.event_time, i := s.event_id)) FROM s WHERE s.lead_id = r.lead_id AND s.campaign_id = r.campaign_id
                AND s.event_time <= r.event_time) AS send
      FROM e r WHERE event_type IN ('email_open', 'email_click', 'email_reply') AND event_time IS NOT NULL),
p AS (SELECT campaign_id, send, (epoch_us(min(event_time)) - epoch_us(send.t)) / 3.6e9 AS hours, bool_or(event_type = 'email_open') AS o,
             bool_or(event_type = 'email_click') AS c, bool_or(event_type = 'email_reply') AS r FROM a WHERE send IS NOT NULL GROUP BY 1, 2),
q AS (SELECT campaign_id, count(*) FILTER (WHERE o) AS opened, count(*) FILTER (WHERE c) AS clicked, count(*) FILTER (WHERE r) AS replied,
             median(hours) AS median_response_hours FROM p GROUP BY 1)
SELECT campaign_id, n AS sent, coalesce(opened, 0) AS opened, coalesce(clicked, 0) AS clicked, coalesce(replied, 0) AS replied, median_response_hours
FROM (SELECT campaign_id, count(*) AS n FROM s GROUP BY 1) LEFT JOIN q USING (campaign_id)
"""

FOLLOWUP_DISPATCH_SQL = f"""
WITH d AS (SELECT lead_id, email FROM ({FOLLOWUP_DUE_SQL}) JOIN {_ADDRESSES} USING (lead_id)),
s AS (SELECT DISTINCT email FROM ({SUPPRESSION_LIST_SQL}) JOIN {_ADDRESSES} USING (lead_id) WHERE email IS NOT NULL)
SELECT lead_id, email, CASE WHEN email IS NULL THEN 'no_address' WHEN email IN (SELECT email FROM s) THEN 'suppressed'
       WHEN EXISTS (SELECT 1 FROM d o WHERE o.email = d.email AND o.lead_id < d.lead_id) THEN 'duplicate' ELSE 'send' END AS decision
FROM d
"""

OPTOUT_AUDIT_SQL = f"""
WITH e AS (SELECT t.*, coalesce('a:' || a.email, 'l:' || t.lead_id) AS holder FROM ({EVENTS_METADATA_EXTRACT_SQL}) t
           LEFT JOIN {_ADDRESSES} a USING (lead_id) WHERE t.lead_id IS NOT NULL AND event_time IS NOT NULL),
o AS (SELECT holder, event_time, bool_or(event_type = 'unsubscribe') AS u FROM e WHERE event_type IN ('unsubscribe', 'email_bounce') GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY holder ORDER BY event_time) = 1)
SELECT event_id, lead_id, campaign_id, e.event_time AS sent_at, o.event_time AS opted_out_at, CASE WHEN u THEN 'unsubscribe' ELSE 'bounce' END AS reason
FROM e JOIN o USING (holder) WHERE event_type = 'email_sent' AND o.event_time < e.event_time
"""

SQL = {
    "email_response_times": EMAIL_RESPONSE_TIMES_SQL,
    "followup_dispatch": FOLLOWUP_DISPATCH_SQL,
    "optout_audit": OPTOUT_AUDIT_SQL,
}
