"""Load batches of records into the store, each batch as a whole or not at all.

A record may lack fields: an absent optional one takes its default, and one absent required field
rejects the batch that the record came in.  All accepted batches of a call are written together, campaigns
as one new table version and events as one append, so readers never see a part of a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.operators.upsert import upsert
from marketlens.plans.ingest_jobs import CAMPAIGN_COLUMNS, append_events
from marketlens.sources.store import MarketingStore
from marketlens.sources.tables import CAMPAIGN_DEFAULTS, CAMPAIGN_REQUIRED, EVENT_REQUIRED

EVENT_DEFAULTS = {"metadata": "{}"}


def checked(records: DataFrame, required: tuple[str, ...], optional: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """The records of complete batches, and a report with one row per batch.

    ``records`` has ``batch_id`` and a column per field; null, or a missing column, means that a record lacks the field."""
    absent = [f for f in (*required, *optional) if f not in records.columns]
    rows = records.withColumns({f: F.lit(None).cast("string") for f in absent})

    def missing(fields: tuple[str, ...]):
        return sum((F.col(f).isNull().cast("bigint") for f in fields), F.lit(0))

    report = rows.groupBy("batch_id").agg(
        F.count("*").alias("records"), F.count(F.when(missing(required) > 0, True)).alias("incomplete"), F.sum(missing(optional)).alias("absent"))
    whole = F.col("incomplete") == 0
    report = report.select("batch_id", "records", "incomplete", F.when(whole, F.col("records")).otherwise(0).alias("loaded"),
                           F.when(whole, F.col("absent")).otherwise(0).alias("defaults_filled")).checkpoint()
    return lookup_join(rows, report.filter(whole).select("batch_id"), "batch_id"), report


def load_campaign_batches(store: MarketingStore, records: DataFrame) -> DataFrame:
    """Merge complete batches of campaign records by ``campaign_id``, the record with the largest ``update_seq``
    winning; returns a report with one row per batch."""
    complete, report = checked(records, CAMPAIGN_REQUIRED, tuple(CAMPAIGN_DEFAULTS))
    filled = complete.withColumns({f: F.coalesce(f, F.lit(default)) for f, default in CAMPAIGN_DEFAULTS.items()})
    store.write_new_version("campaigns", upsert(store.read("campaigns"), filled, "campaign_id", "update_seq", CAMPAIGN_COLUMNS))
    return report.select(F.lit("campaigns").alias("table_name"), "*")


def load_event_batches(store: MarketingStore, records: DataFrame) -> DataFrame:
    """Append complete batches of event records, ``metadata`` as JSON text; returns a report with one row per batch.

    ``metadata`` may be a structure, a map or a variant, which are written as JSON, or JSON text.  ``event_id`` and
    ``ingested_at`` give the order in which events get their ids in the store."""
    complete, report = checked(records, EVENT_REQUIRED, tuple(EVENT_DEFAULTS))
    append_events(store, complete)
    return report.select(F.lit("events").alias("table_name"), "*")
