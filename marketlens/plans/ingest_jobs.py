"""Loading jobs: open the store, merge update batches, append the activity log, run SQL."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.upsert import upsert, with_sequential_ids
from marketlens.session import scratch_path
from marketlens.sources.feeds import parse_lead_feed
from marketlens.sources.store import MarketingStore
from marketlens.sources.tables import CAMPAIGN_DEFAULTS, CAMPAIGN_REQUIRED, CAMPAIGNS, EVENT_REQUIRED, LEADS, read_table

CAMPAIGN_COLUMNS = [f.name for f in CAMPAIGNS.fields]
LEAD_COLUMNS = [f.name for f in LEADS.fields]


@dataclass
class MergeReport:
    table: str
    version: int
    applied: int
    quarantined: int = 0


def _require(batch: DataFrame, columns: tuple[str, ...]) -> None:
    missing = [c for c in columns if c not in batch.columns]
    if missing:
        raise ValueError(f"the batch lacks required columns: {', '.join(missing)}")


def _reported(store: MarketingStore, report: MergeReport) -> MergeReport:
    """Write the merge's record counts beside the table versions and return them."""
    store.spark.createDataFrame([asdict(report)], "table string, version int, applied bigint, quarantined bigint").coalesce(
        1).write.parquet(f"{store.root}/merge_reports/{report.table}-v{report.version:06d}")
    return report


def merge_campaigns(store: MarketingStore, updates: DataFrame) -> MergeReport:
    """Merge a campaign update batch (ordered by ``update_seq``) into the store.

    A batch without one of the optional columns takes its default in every record; one
    without a required column raises ``ValueError`` and changes nothing."""
    _require(updates, ("update_seq", *CAMPAIGN_REQUIRED))
    batch = updates.select(F.col("update_seq"), *[
        (F.col(f.name) if f.name in updates.columns else F.lit(CAMPAIGN_DEFAULTS[f.name])).cast(f.dataType).alias(f.name)
        for f in CAMPAIGNS.fields])
    merged = upsert(store.read("campaigns"), batch, "campaign_id", "update_seq", CAMPAIGN_COLUMNS)
    version = store.write_new_version("campaigns", merged)
    return _reported(store, MergeReport("campaigns", version, updates.count()))


def merge_lead_feed(store: MarketingStore, updates: DataFrame, quarantine_path: str) -> MergeReport:
    """Validate the lead feed, quarantine bad records and merge the rest into the store.

    ``quarantine_path`` must not exist yet; the rejected records are written there."""
    valid, rejected = parse_lead_feed(updates)
    rejected.write.parquet(quarantine_path)
    merged = upsert(store.read("leads"), valid, "lead_id", "update_seq", LEAD_COLUMNS)
    version = store.write_new_version("leads", merged)
    n_rejected = store.spark.read.parquet(quarantine_path).count()
    return _reported(store, MergeReport("leads", version, updates.count() - n_rejected, n_rejected))


def append_events(store: MarketingStore, activity: DataFrame) -> int:
    """Append activity rows to the events table with ids continuing after the largest id.

    Ids follow ascending ``(ingested_at, event_id)``; nothing is deduplicated.  Metadata may be
    JSON text or a structure, which is stored as JSON; null or absent metadata is stored as
    ``{}``.  A batch without a required column raises ``ValueError`` and writes nothing.
    Returns the number of rows appended."""
    _require(activity, ("event_id", "ingested_at", *EVENT_REQUIRED))
    metadata = F.col("metadata") if "metadata" in activity.columns else F.lit(None).cast("string")
    if "metadata" in activity.columns and not isinstance(activity.schema["metadata"].dataType, T.StringType):
        metadata = F.to_json(metadata)
    start = store.max_event_id() + 1
    rows = activity.select("event_id", "ingested_at", "lead_id", "event_type", "occurred_at",
                           F.coalesce(metadata, F.lit("{}")).alias("metadata"))
    numbered = with_sequential_ids(rows, ["ingested_at", "event_id"], start=start)
    store.append("events", numbered)
    return numbered.count()


def _seeded_store(spark: SparkSession, tables_dir: str, name: str,
                  tables: tuple[str, ...] = ("campaigns", "leads")) -> MarketingStore:
    """A new store whose keyed tables start from the given input tables."""
    seed = {t: read_table(spark, tables_dir, t) for t in tables}
    return MarketingStore.open(spark, scratch_path(spark, name), seed=seed)


def campaigns_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign table after merging the update batch by campaign id, last record winning."""
    store = _seeded_store(spark, tables_dir, "store", ("campaigns",))
    merge_campaigns(store, read_table(spark, tables_dir, "campaign_updates"))
    return store.read("campaigns")


def leads_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead table after validating and merging the lead feed by lead id, last record winning."""
    store = _seeded_store(spark, tables_dir, "store", ("leads",))
    merge_lead_feed(store, read_table(spark, tables_dir, "lead_updates"), f"{store.root}/lead_quarantine")
    return store.read("leads")


def events_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table after appending the activity log with sequential ids."""
    store = MarketingStore.open(spark, scratch_path(spark, "store"))
    append_events(store, read_table(spark, tables_dir, "lead_events"))
    return store.read("events")


def marketing_store_open_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open a new store, load campaigns and leads, reopen it and report row counts."""
    root = scratch_path(spark, "store")
    store = MarketingStore.open(spark, root)
    store.write_new_version("campaigns", read_table(spark, tables_dir, "campaigns"))
    store.write_new_version("leads", read_table(spark, tables_dir, "leads"))
    return MarketingStore.open(spark, root).row_counts()


def run_sql(spark: SparkSession, store: MarketingStore, sql: str, params: tuple | list = ()) -> DataFrame:
    """Run a caller's statement with positional ``?`` parameters over the store tables."""
    store.register_views()
    return spark.sql(sql, args=list(params)) if params else spark.sql(sql)


CHANNEL_SPEND_SQL = """
WITH staged AS (
  SELECT campaign_id, COUNT(*) AS leads FROM leads WHERE stage = ? GROUP BY campaign_id
)
SELECT c.channel, COUNT(*) AS campaigns, SUM(c.spend) AS spend, COALESCE(SUM(s.leads), 0) AS leads
FROM campaigns c LEFT JOIN staged s ON s.campaign_id = c.campaign_id
WHERE c.spend > ?
GROUP BY c.channel
"""


def sql_parameterized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example caller statement: per channel, campaigns with spend above a bound and
    their leads at a given stage."""
    store = _seeded_store(spark, tables_dir, "store")
    return run_sql(spark, store, CHANNEL_SPEND_SQL, ("won", 1000.0))
