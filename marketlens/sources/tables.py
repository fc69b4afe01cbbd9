"""Schemas of the input and store tables and a reader for a folder of Parquet tables.

Raw input tables are read as they are (one Parquet dataset per table name in a
folder).  The marketing store tables have fixed schemas, shown here, which the
loaders conform batches to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("spend", T.DoubleType()),
])

LEADS = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("converted", T.IntegerType()),
    T.StructField("converted_at", T.StringType()),
    T.StructField("deal_value", T.DoubleType()),
])

EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("occurred_at", T.StringType()),
    T.StructField("metadata", T.StringType()),
])

STORE_SCHEMAS = {"campaigns": CAMPAIGNS, "leads": LEADS, "events": EVENTS}

# Keys of the store tables and the defaults a batch record takes for an absent field.
CAMPAIGN_DEFAULTS = {"start_date": "", "end_date": "", "budget": 0.0, "spend": 0.0}
LEAD_DEFAULTS = {"stage": "new", "converted": 0, "converted_at": None, "deal_value": 0.0}
CAMPAIGN_REQUIRED = ("campaign_id", "name", "channel")
LEAD_REQUIRED = ("lead_id", "campaign_id", "created_at")
EVENT_REQUIRED = ("lead_id", "event_type", "occurred_at")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in its order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
