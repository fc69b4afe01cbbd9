"""Parsing and validation of update feeds before they are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.jsonfields import json_keys
from marketlens.sources.tables import LEAD_DEFAULTS, LEAD_REQUIRED

_PAYLOAD_SCHEMA = (
    "lead_id string, campaign_id string, created_at string, stage string, converted string, "
    "converted_at string, deal_value double"
)
_STAGE_AS_SENT = "stage variant"


def _flag(text: Column) -> Column:
    lowered = F.lower(F.trim(text))
    return F.when(lowered.isin("1", "true"), F.lit(1)).when(lowered.isin("0", "false"), F.lit(0))


def parse_lead_feed(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lead feed into valid lead records and quarantined records.

    A record is valid when its payload is a JSON object holding the keys
    ``lead_id``, ``campaign_id`` and ``created_at`` (values may be null).  Absent
    optional keys take defaults (stage ``new``, converted 0, converted_at null,
    deal_value 0); a present null stays null; ``converted`` maps true/1 to 1 and
    false/0 to 0.  Returns ``(valid, quarantine)``: ``valid`` has ``update_seq``,
    ``received_at``, the lead columns and ``stage_given``, true if the record itself names
    a stage as a string; ``quarantine`` keeps the raw record with a ``reason``.
    """
    keys = json_keys(F.col("payload"))
    missing = [F.when(~F.array_contains(keys, k), F.lit(k)) for k in LEAD_REQUIRED]
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null payload"))
        .when(keys.isNull(), F.lit("not a JSON object"))
        .otherwise(F.concat_ws(",", *missing))
    )
    tagged = updates.withColumn("_keys", keys).withColumn("reason", reason)
    quarantine = tagged.filter(F.col("reason") != "").select(
        "update_seq", "received_at", "source", "payload", "reason")
    quarantine = quarantine.withColumn(
        "reason",
        F.when(F.col("reason").isin("null payload", "not a JSON object"), F.col("reason"))
        .otherwise(F.concat(F.lit("missing key "), F.col("reason"))),
    )
    ok = tagged.filter(F.col("reason") == "").withColumn("_p", F.from_json("payload", _PAYLOAD_SCHEMA))

    def field(name: str, default) -> Column:
        present = F.array_contains(F.col("_keys"), name)
        return F.when(present, F.col(f"_p.{name}")).otherwise(F.lit(default))

    valid = ok.select(
        "update_seq", "received_at",
        F.col("_p.lead_id").alias("lead_id"),
        F.col("_p.campaign_id").alias("campaign_id"),
        F.col("_p.created_at").alias("created_at"),
        field("stage", LEAD_DEFAULTS["stage"]).cast("string").alias("stage"),
        F.when(F.array_contains(F.col("_keys"), "converted"), _flag(F.col("_p.converted")))
        .otherwise(F.lit(LEAD_DEFAULTS["converted"])).cast("int").alias("converted"),
        field("converted_at", LEAD_DEFAULTS["converted_at"]).cast("string").alias("converted_at"),
        field("deal_value", LEAD_DEFAULTS["deal_value"]).cast("double").alias("deal_value"),
        F.coalesce(F.schema_of_variant(F.from_json("payload", _STAGE_AS_SENT).getField("stage")) == "STRING", F.lit(False))
        .alias("stage_given"),
    )
    return valid, quarantine
