"""Streaming rules: act when a lead goes quiet after a click, and when a campaign outspends its budget.

Both rules depend on what comes before and after in time, while rows arrive in any order.  What they
keep per key merges in any order (``streaming.folding``), so a late row moves, adds or withdraws an
alert just as if it had come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timeparse import MICROS_PER_HOUR, instant_micros, parse_iso_date
from marketlens.sources.outputs import latest_run, new_run
from marketlens.streaming.activity import is_engagement, timed_events
from marketlens.streaming.folding import fold, read_arrivals

QUIET_HOURS = 72
COSTS_SCHEMA = "cost_id bigint, campaign_id string, cost_date string, amount decimal(18,2)"


def publish(alerts: DataFrame, out_dir: str, key: str) -> DataFrame:
    """Write ``alerts`` as the newest table under ``out_dir``, and beside it the ``changes`` to act on.

    Compared with the run before, an alert is ``raised`` if it is new or differs, and ``withdrawn`` if its ``key`` is gone."""
    spark, out = alerts.sparkSession, new_run(out_dir)
    before = latest_run(spark, out_dir, "alerts")
    alerts.write.parquet(f"{out}/alerts")
    current = spark.read.parquet(f"{out}/alerts")
    known = spark.read.parquet(f"{before}/alerts") if before else current.limit(0)
    raised = current.exceptAll(known).withColumn("change", F.lit("raised"))
    withdrawn = known.join(current.select(key), key, "left_anti").withColumn("change", F.lit("withdrawn"))
    raised.unionByName(withdrawn).write.parquet(f"{out}/changes")
    return current


def _first_and_last(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("lead_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def quiet_after_click(stretches: DataFrame, quiet_us: int) -> DataFrame:
    """Clicks that no engagement event of their lead follows within ``quiet_us``, from each stretch's first and last event.

    Stretches are as long as the silence asked for.  So only a stretch's last event can be followed by silence, and only
    the first event of the next stretch can break it."""
    following = stretches.select("lead_id", (F.col("stretch") - 1).alias("stretch"), F.col("first.us").alias("next_us"))
    due = F.col("last.us") + quiet_us
    return stretches.filter("last.is_click").join(following, ["lead_id", "stretch"], "left").filter(
        F.col("next_us").isNull() | (F.col("next_us") > due)).select(
        F.col("last.event_id").alias("event_id"), "lead_id", F.timestamp_micros("last.us").alias("clicked_at"), F.timestamp_micros(due).alias("due_at"))


def quiet_click_triggers(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 1,
                         quiet_hours: int = QUIET_HOURS, as_of: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Leads to nudge: they clicked an email and then did nothing for ``quiet_hours``; one row per such click due by ``as_of``.

    An event exactly ``quiet_hours`` after the click still prevents the nudge.  The stream keeps two events per lead and
    stretch of that length, however many there are; copies of an event change neither.  Each run also writes which
    triggers are new and which ones a late event has withdrawn."""
    quiet_us = quiet_hours * MICROS_PER_HOUR
    at = F.unix_micros("event_time").alias("us")
    event = F.struct(at, "event_id", (F.col("event_type") == "email_click").alias("is_click"))
    events = timed_events(spark, source_dir, files_per_batch, is_engagement()).select(
        "lead_id", F.floor(F.unix_micros("event_time") / F.lit(quiet_us)).alias("stretch"), event.alias("first"), event.alias("last"))
    triggers = quiet_after_click(fold(events, _first_and_last, f"{out_dir}/log", checkpoint), quiet_us)
    return publish(triggers.filter(F.unix_micros("due_at") <= instant_micros(as_of)), out_dir, "event_id")


def _daily_costs(costs: DataFrame) -> DataFrame:
    return costs.groupBy("campaign_id", "day").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))


def over_budget(campaigns: DataFrame, daily_costs: DataFrame) -> DataFrame:
    """Campaigns whose running cost exceeds their budget on a day with a posting: the first such day and the cost to date.

    A campaign has one row per day here, so its running sum stays small however many postings it has."""
    by_day = Window.partitionBy("campaign_id").orderBy("day")
    running = daily_costs.join(campaigns.select("campaign_id", "budget").filter("budget IS NOT NULL"), "campaign_id").withColumn(
        "cost", F.sum("amount").over(by_day).cast("double"))
    return running.groupBy("campaign_id", "budget").agg(
        F.min(F.when(F.col("cost") > F.col("budget"), F.col("day"))).alias("exceeded_on"), F.max_by("cost", "day").alias("spend")
    ).filter("exceeded_on IS NOT NULL").select("campaign_id", F.col("budget").cast("double").alias("budget"), "exceeded_on", "spend")


def budget_guard(spark: SparkSession, source_dir: str, campaigns: DataFrame, out_dir: str, checkpoint: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Alerts for campaigns whose posted costs pass their budget, kept current by a stream of cost postings.

    Each posting counts once, on its own date, however late it comes; a late credit can withdraw an alert.  Since
    postings carry no arrival time, the stream remembers all their ids; on a cluster let it use the RocksDB state store.
    Postings without a valid date are left out, and a null budget gives no alert."""
    postings = read_arrivals(spark, source_dir, COSTS_SCHEMA, files_per_batch).dropDuplicates(["cost_id"]).select(
        "campaign_id", parse_iso_date(F.col("cost_date")).alias("day"), F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"))
    usable = postings.filter(F.col("campaign_id").isNotNull() & F.col("day").isNotNull())
    costs = fold(usable, _daily_costs, f"{out_dir}/log", checkpoint)
    return publish(over_budget(campaigns, costs), out_dir, "campaign_id")
