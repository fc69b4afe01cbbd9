"""Tables that remember: every state a lead has had, and every published figure that late events changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timeparse import parse_event_time, utc_date
from marketlens.operators.events import ENGAGEMENT_TYPES
from marketlens.operators.sequences import with_highest, with_previous
from marketlens.sources.tables import LEADS

LEAD_COLUMNS = [f.name for f in LEADS.fields]
_ORDER = ["lead_id", "update_seq", *LEAD_COLUMNS[1:], "valid_from", "valid_to"]


def first_versions(leads: DataFrame) -> DataFrame:
    """The lead table as the first version of every lead, valid from the beginning."""
    return leads.select(*LEAD_COLUMNS).withColumns({
        "update_seq": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp"), "valid_to": F.lit(None).cast("timestamp")}).select(*_ORDER)


def with_updates(history: DataFrame, records: DataFrame, block: int = 1 << 16) -> DataFrame:
    """``history`` after the valid feed ``records``, which all come after those it already holds.

    A record that changes none of a lead's fields makes no version.  A version is valid from the latest arrival among the lead's
    records so far, until the next one (of earlier runs, only records that made a version count here); records without a lead id
    are leads of their own.  Only the open versions of
    leads meet the records, and a lead with very many records is worked off in blocks of ``update_seq``."""
    feed = records.select(*LEAD_COLUMNS, "update_seq", "received_at")
    alone = feed.filter("lead_id IS NULL").withColumnRenamed("received_at", "valid_from").withColumn("valid_to", F.lit(None).cast("timestamp"))
    feed = feed.filter("lead_id IS NOT NULL")
    touched = history.join(feed.select("lead_id").distinct(), "lead_id", "left_semi").filter("valid_to IS NULL")
    untouched = history.join(touched.select("lead_id", F.lit(True).alias("_open")), "lead_id", "left").filter(
        "_open IS NULL OR valid_to IS NOT NULL").select(*_ORDER)
    # the open version comes before all new records, whatever its number
    steps = touched.select(*LEAD_COLUMNS, F.lit(-1).cast("bigint").alias("place"), "update_seq", F.col("valid_from").alias("received_at")).unionByName(
        feed.withColumn("place", F.col("update_seq")))
    blocks = F.floor(F.col("place") / F.lit(block))
    state = steps.withColumn("state", F.struct(*LEAD_COLUMNS[1:]))
    compared = with_previous(state, ["lead_id"], ["place"], blocks, ["state", "place"])
    dated = with_highest(compared, ["lead_id"], ["place"], blocks, "received_at", "valid_from")
    versions = dated.filter(F.col("prev_place").isNull() | ~F.col("state").eqNullSafe(F.col("prev_state")))
    back = with_previous(versions.withColumn("back", -F.col("place")).drop("prev_state", "prev_place"), ["lead_id"], ["back"],
                         F.floor(F.col("back") / F.lit(block)), ["valid_from"], prefix="next_")
    current = back.withColumn("valid_to", F.col("next_valid_from")).select(*_ORDER)
    return untouched.unionByName(current).unionByName(alone.select(*_ORDER))


def arrivals(events: DataFrame) -> DataFrame:
    """Engagement events once each: the UTC date they were ``loaded_on``, their own ``day``, and the lead."""
    at = parse_event_time(F.col("occurred_at"))
    wanted = F.col("event_type").isin(list(ENGAGEMENT_TYPES)) & F.col("lead_id").isNotNull() & at.isNotNull()
    return events.filter(wanted).select("event_id", utc_date(F.col("ingested_at")).alias("loaded_on"), utc_date(at).alias("day"), "lead_id").distinct()


def restatements(fresh: DataFrame, seen: DataFrame, daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each arrival date changed in the daily engagement figures, as if the dates had been loaded one by one.

    ``fresh`` comes from ``arrivals``; ``seen`` has the ``day`` and ``lead_id`` pairs counted before, ``daily`` the
    figures published before.  A lead counts on the first date that brings an event of it for that day, so the figures after
    each date are running sums and no date waits for another.  Returns the changes and the new pairs."""
    first = fresh.groupBy("day", "lead_id").agg(F.min("loaded_on").alias("loaded_on")).join(seen, ["day", "lead_id"], "left_anti")
    added = fresh.groupBy("loaded_on", "day").agg(F.count("*").alias("events")).join(
        first.groupBy("loaded_on", "day").agg(F.count("*").alias("leads")), ["loaded_on", "day"], "left").join(
        daily.select("day", F.col("events").alias("_events"), F.col("active_leads").alias("_leads")), "day", "left")
    before = Window.partitionBy("day").orderBy("loaded_on").rowsBetween(Window.unboundedPreceding, -1)

    def figure(start: str, change: str):
        return F.coalesce(start, F.lit(0)) + F.coalesce(F.sum(change).over(before), F.lit(0))

    changes = added.withColumns({"events_before": figure("_events", "events"), "active_leads_before": figure("_leads", "leads")}).select(
        "loaded_on", "day", "events_before", (F.col("events_before") + F.col("events")).alias("events_after"), "active_leads_before",
        (F.col("active_leads_before") + F.coalesce("leads", F.lit(0))).alias("active_leads_after"))
    return changes, first.select("day", "lead_id")
