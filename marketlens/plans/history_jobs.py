"""Incremental jobs that keep a history.

Each run adds a numbered load under the table's folder.  A load counts once its last output is committed, so a run
that was cut short leaves no trace, and one repeated with the same input adds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import history
from marketlens.session import scratch_path
from marketlens.sources.feeds import parse_lead_feed
from marketlens.sources.outputs import committed_keys, write_attempt
from marketlens.sources.tables import read_table


def refresh_lead_history(spark: SparkSession, leads: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Apply the feed records that the history under ``out_dir`` doesn't cover yet, and return it.

    The first run starts from ``leads``.  Feed records come in ascending ``update_seq``, so the largest one
    applied, kept with each load, tells what is new."""
    loads = committed_keys(spark, f"{out_dir}/applied", "load")
    last = max(loads, default=-1)
    upto = spark.read.parquet(loads[last]).first()["upto"] if loads else None
    current = spark.read.parquet(committed_keys(spark, f"{out_dir}/versions", "load")[last]) if loads else history.first_versions(leads)
    fresh = updates if upto is None else updates.filter(F.col("update_seq") > upto)
    newest = fresh.agg(F.max("update_seq").alias("upto")).first()["upto"]
    if loads and newest is None:
        return current
    valid, _ = parse_lead_feed(fresh)
    path = write_attempt(history.with_updates(current, valid), f"{out_dir}/versions/load={last + 1}")
    write_attempt(spark.createDataFrame([(newest,)], "upto bigint"), f"{out_dir}/applied/load={last + 1}")
    return spark.read.parquet(path)


def lead_history_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state of every lead with the period in which it held."""
    return refresh_lead_history(spark, read_table(spark, tables_dir, "leads"), read_table(spark, tables_dir, "lead_updates"),
                                out_dir or scratch_path(spark, "lead-history"))


def load_engagement(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Add the arrival dates in ``events`` that aren't loaded yet; returns the log of all changed figures.

    ``daily`` under ``out_dir`` holds the figures after each load, the newest being current."""
    logs = committed_keys(spark, f"{out_dir}/log", "load")
    last = max(logs, default=-1)
    seen = [path for load, path in committed_keys(spark, f"{out_dir}/lead_days", "load").items() if load <= last]
    fresh, pairs = history.arrivals(events), spark.createDataFrame([], "day date, lead_id string")
    daily = spark.createDataFrame([], "day date, events bigint, active_leads bigint")
    if logs:
        fresh = fresh.join(spark.read.parquet(*logs.values()).select("loaded_on").distinct(), "loaded_on", "left_anti")
        pairs = spark.read.parquet(*seen)
        daily = spark.read.parquet(committed_keys(spark, f"{out_dir}/daily", "load")[last])
    if not logs or not fresh.isEmpty():
        changes, first = history.restatements(fresh, pairs, daily)
        write_attempt(first, f"{out_dir}/lead_days/load={last + 1}")
        changes = changes.checkpoint()
        corrected = changes.groupBy("day").agg(F.max("events_after").alias("events"), F.max("active_leads_after").alias("active_leads"))
        write_attempt(daily.join(corrected, "day", "left_anti").unionByName(corrected), f"{out_dir}/daily/load={last + 1}")
        write_attempt(changes, f"{out_dir}/log/load={last + 1}")
    return spark.read.parquet(*committed_keys(spark, f"{out_dir}/log", "load").values())


def engagement_restatements(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per arrival date and day: the daily engagement figures before and after the events of that date."""
    return load_engagement(spark, read_table(spark, tables_dir, "lead_events"), out_dir or scratch_path(spark, "restatements"))
