"""Prepare the documents table for training: five stages, each a step of the corpus package.

Each stage takes all that its predecessor kept.  ``run`` writes every stage's result as Parquet
below the shared folder that ``spark.checkpoint.dir`` names, and reads it again for the next one,
so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import language, mixing, near_duplicates, personal_data, subwords
from marketlens.session import scratch_path


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages, or in any if none is labelled; texts without any letter go."""
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs, profiles).filter(f"lang_pred != '{language.UNKNOWN}'").select(*docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and ``n_chars`` to match."""
    return personal_data.mask(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the subword ids of their texts, and whether decoding them restores the text."""
    return subwords.encode_and_decode(docs, subwords.read_model()).drop("decoded")


STAGES = [
    ("language", identified),
    ("near-duplicates", deduplicated),
    ("personal data", masked),
    ("source mix", mixed),
    ("subwords", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
