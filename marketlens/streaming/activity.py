"""Structured Streaming jobs over the activity log and the lead feed.

Each job keeps a table by merging what every micro-batch adds (``streaming.folding``).  Redelivered
copies of an event share their arrival time, so ids are remembered for ``LATENESS`` of
arrivals.  Event times play no part in that: rows count however late they are, and whatever dates others carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.jsonfields import metadata_struct
from marketlens.functions.timeparse import MICROS_PER_DAY, MICROS_PER_HOUR, parse_event_time, utc_date, utc_hour_start
from marketlens.operators.events import EMAIL_TYPES, ENGAGEMENT_TYPES, engagement_rates
from marketlens.operators.sequences import joined_spans
from marketlens.operators.upsert import with_sequential_ids
from marketlens.sources.feeds import parse_lead_feed
from marketlens.sources.outputs import committed_attempt, new_run, read_committed, write_attempt
from marketlens.sources.tables import LEADS, conform
from marketlens.streaming.folding import fold, read_arrivals, run_batches, sums

LATENESS = "12 days"
SESSION_GAP_US = 30 * 60 * 1_000_000

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("occurred_at", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])
FEED_SCHEMA = T.StructType([
    T.StructField("update_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def _distinct(rows: DataFrame) -> DataFrame:
    """Each event once; ``rows`` has ``event_id`` and ``ingested_at``."""
    return rows.withWatermark("ingested_at", LATENESS).dropDuplicatesWithinWatermark(["event_id"])


def timed_events(spark: SparkSession, source_dir: str, files_per_batch: int, wanted: Column | None = None) -> DataFrame:
    """The arriving events with a parseable event time that ``wanted`` selects, redelivered copies included."""
    rows = read_arrivals(spark, source_dir, ACTIVITY_SCHEMA, files_per_batch).select(
        "event_id", "lead_id", "event_type", parse_event_time(F.col("occurred_at")).alias("event_time"), "ingested_at")
    rows = rows.filter(F.col("event_time").isNotNull())
    return rows if wanted is None else rows.filter(wanted)


def is_engagement() -> Column:
    return F.col("event_type").isin(list(ENGAGEMENT_TYPES)) & F.col("lead_id").isNotNull()


def _written(table: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``table`` under a new run folder and return what was written."""
    path = f"{new_run(out_dir)}/{name}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def event_counts_tumbling(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Hourly event counts per exact event type over event time; returns the window table."""
    events = _distinct(timed_events(spark, source_dir, files_per_batch)).select(
        utc_hour_start(F.col("event_time")).alias("window_start"), "event_type", F.lit(1).cast("bigint").alias("events"))
    return _written(fold(events, sums("window_start", "event_type"), f"{out_dir}/log", checkpoint), out_dir, "table")


def engagement_sliding(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int = 1) -> DataFrame:
    """24-hour windows sliding hourly: opens, clicks and distinct engaged leads.

    The stream keeps one row per hour and lead; windows are put together from these."""
    def is_type(name: str) -> Column:
        return (F.col("event_type") == name).cast("bigint")

    events = _distinct(timed_events(spark, source_dir, files_per_batch, F.col("event_type").isin("email_open", "email_click"))).select(
        F.floor(F.unix_micros("event_time") / F.lit(float(MICROS_PER_HOUR))).alias("hour"), "lead_id",
        is_type("email_open").alias("opens"), is_type("email_click").alias("clicks"))
    return sliding_windows(fold(events, sums("hour", "lead_id"), f"{out_dir}/log", checkpoint))


def sliding_windows(hours: DataFrame, length: int = 24) -> DataFrame:
    """Windows of ``length`` hours, one for each hour at which one with an event starts, from hourly ``opens`` and
    ``clicks`` per lead.

    A lead with an event in hour h is in the windows that start in the hours h - length + 1 to h.  Its hours are joined to
    spans of such starts, so the leads of a window are the spans begun before its end less those over."""
    totals = hours.groupBy("hour").agg(F.sum("opens").alias("opens"), F.sum("clicks").alias("clicks"))
    windows = totals.select(F.explode(F.sequence(F.col("hour") - (length - 1), F.col("hour"))).alias("at"), "opens", "clicks").groupBy("at").agg(
        F.sum("opens").alias("opens"), F.sum("clicks").alias("clicks"))
    spans = joined_spans(hours.filter(F.col("lead_id").isNotNull()).select(
        "lead_id", F.col("hour").alias("start"), F.col("hour").alias("end"), F.lit(1).alias("events")), ["lead_id"], length, 24 * 30)
    changes = spans.select((F.col("start") - (length - 1)).alias("at"), F.lit(1).alias("change")).unionByName(
        spans.select((F.col("end") + 1).alias("at"), F.lit(-1).alias("change"))).groupBy("at").agg(F.sum("change").alias("change"))
    # the running sum walks the hours with activity, one row each
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    counted = windows.join(changes, "at", "full").withColumn("leads", running).filter(F.col("opens").isNotNull())

    def instant(hour: Column) -> Column:
        return F.timestamp_micros(hour * MICROS_PER_HOUR)

    return counted.select(instant(F.col("at")).alias("window_start"), instant(F.col("at") + length).alias("window_end"),
                          "opens", "clicks", F.col("leads").cast("bigint"))


def daily_active_leads(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Daily active leads and engagement events, kept by a stream; writes the daily table."""
    events = _distinct(timed_events(spark, source_dir, files_per_batch, is_engagement())).select(
        utc_date(F.col("event_time")).alias("day"), "lead_id", F.lit(1).cast("bigint").alias("events"))
    current = fold(events, sums("day", "lead_id"), f"{out_dir}/log", checkpoint)
    daily = current.groupBy("day").agg(F.count("*").alias("active_leads"), F.sum("events").alias("events"))
    return _written(daily, out_dir, "daily")


def campaign_engagement(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Running per-campaign email totals and rates; each event counts once however often it is redelivered."""
    arrivals = read_arrivals(spark, source_dir, ACTIVITY_SCHEMA, files_per_batch).select(
        "event_id", "event_type", "ingested_at",
        metadata_struct(F.col("metadata"), ["campaign_id"]).getField("campaign_id").alias("campaign_id"))
    emails = _distinct(arrivals.filter(F.col("campaign_id").isNotNull() & F.col("event_type").isin(list(EMAIL_TYPES)))).select(
        "campaign_id", *[(F.col("event_type") == t).cast("bigint").alias(t) for t in EMAIL_TYPES])
    totals = fold(emails, sums("campaign_id"), f"{out_dir}/log", checkpoint)
    return _written(engagement_rates(totals), out_dir, "totals")


def lead_sessions(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                  files_per_batch: int = 1) -> DataFrame:
    """Per-lead engagement sessions with a 30-minute inactivity gap (events exactly 30 minutes apart share a session).

    Each event is a session of its own at first; joining them gives the same sessions in any order, so a
    late event that bridges two sessions makes them one."""
    at = F.unix_micros("event_time")
    events = _distinct(timed_events(spark, source_dir, files_per_batch, is_engagement())).select(
        "lead_id", at.alias("start"), at.alias("end"), F.lit(1).cast("bigint").alias("events"))

    def join(rows: DataFrame) -> DataFrame:
        return joined_spans(rows, ["lead_id"], SESSION_GAP_US, MICROS_PER_DAY)

    return fold(events, join, f"{out_dir}/log", checkpoint).select(
        "lead_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "events")


def ingest_events(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                  files_per_batch: int = 1) -> DataFrame:
    """Append arriving activity rows to the events table with ids 1..N and no gaps.

    Each batch numbers its rows after those of all earlier batches.  Their total stands in
    the ledger entry of the batch before it, so a replayed batch gets the same ids."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = 0
        if batch_id > 0:
            ledger = committed_attempt(spark, f"{table_dir}/ledger/batch_id={batch_id - 1}")
            earlier = spark.read.parquet(ledger).first()["total"]
        rows = batch.select("event_id", "ingested_at", "lead_id", "event_type", "occurred_at",
                            F.coalesce(F.col("metadata"), F.lit("{}")).alias("metadata"))
        numbered = with_sequential_ids(rows, ["ingested_at", "event_id"], start=earlier + 1).select(
            "id", "lead_id", "event_type", "occurred_at", "metadata")
        written = write_attempt(numbered, f"{table_dir}/data/batch_id={batch_id}")
        n = spark.read.parquet(written).count()
        write_attempt(spark.createDataFrame([(n, earlier + n)], "rows long, total long"), f"{table_dir}/ledger/batch_id={batch_id}")

    run_batches(read_arrivals(spark, source_dir, ACTIVITY_SCHEMA, files_per_batch), handle, checkpoint)
    return read_committed(spark, f"{table_dir}/data", "batch_id").drop("batch_id")


LEAD_COLUMNS = [f.name for f in LEADS.fields]


def _last_records(records: DataFrame) -> DataFrame:
    """Per lead the record with the largest ``_seq``, one without it being the oldest; null ids stay as they are."""
    columns = [*LEAD_COLUMNS, "_seq"]
    keyed = records.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.max_by(F.struct(*columns), F.coalesce("_seq", F.lit(-1))).alias("last"))
    return keyed.select("last.*").unionByName(records.filter(F.col("lead_id").isNull()).select(*columns))


def upsert_leads(spark: SparkSession, source_dir: str, seed: DataFrame, table_dir: str, checkpoint: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Apply the arriving lead feed to the lead table, which starts as ``seed``.

    A batch adds its last record per lead to ``changes`` and its rejected ones to ``quarantine``; the
    table is written anew once per run, not once per batch."""
    def valid_records(batch: DataFrame, batch_id: int) -> DataFrame:
        valid, rejected = parse_lead_feed(batch)
        write_attempt(rejected, f"{table_dir}/quarantine/batch_id={batch_id}")
        return valid.select(*LEAD_COLUMNS, F.col("update_seq").alias("_seq"))

    start = conform(seed, LEADS).withColumn("_seq", F.lit(None).cast("bigint"))
    feed = read_arrivals(spark, source_dir, FEED_SCHEMA, files_per_batch)
    return fold(feed, _last_records, f"{table_dir}/changes", checkpoint, seed=start, rows_of=valid_records).select(*LEAD_COLUMNS)
