"""All reference SQL statements, keyed by the name of the job they restate."""

from marketlens.plans import event_sql, ingest_sql, kpi_sql, outreach_sql, rfm_sql, spend_sql

REFERENCE_SQL = {**rfm_sql.SQL, **kpi_sql.SQL, **event_sql.SQL, **ingest_sql.SQL, **spend_sql.SQL, **outreach_sql.SQL}
