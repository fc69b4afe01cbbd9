"""Jobs of this package over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    fill_in_middle, fingerprints, language, metric_tree, mixing, near_duplicates, neighbours, personal_data, repeats, secrets,
    spelling, subwords, toxicity,
)
from marketlens.llm.spans import digest, in_order, joined
from marketlens.llm.texts import held_out, map_texts


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that a mix by source weight takes from it."""
    plan = mixing.plan_copies(_documents(spark, tables_dir), ["doc_id"])
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its language by n-gram ranks; profiles come from the rows that aren't held out."""
    docs = _documents(spark, tables_dir)
    profiles = language.learn_profiles(docs.filter(~held_out()))
    return language.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a toxicity score and decision; the model learns from the rows that aren't held out."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out())
    model = toxicity.train(docs, labels)
    scored = model.score(docs.select("doc_id", held_out().alias("held_out"), "text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _span_columns(kinds: tuple[str, ...], base: list, every: list) -> tuple:
    """Findings per kind, a digest of the fixed patterns' spans, and all spans as text."""
    return (*(sum(s[0] == k for s in base) for k in kinds), digest(base), joined(every))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the credentials in its text, by fixed patterns and by a learned tagger."""
    docs = _documents(spark, tables_dir)
    field, kinds = secrets.learn(docs), secrets.KINDS[:3]
    return map_texts(
        docs.select("doc_id", "text"), lambda: lambda text: _span_columns(kinds, *secrets.find(text, field)),
        {**{f"n_{k}": "bigint" for k in kinds}, "base_sha256": "string", "spans": "string"}, drop=("text",))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the personal data in its text, by fixed patterns and by learned contexts."""
    found = personal_data.find(_documents(spark, tables_dir), ["doc_id"])
    kinds = personal_data.KINDS

    def columns(*arrays):
        base, every = (in_order(list(zip(*spans)), kinds) for spans in (arrays[:3], arrays[3:]))
        return _span_columns(kinds, base, every)

    names = [f"{c}_{f}" for c in ("base", "spans") for f in ("kind", "start", "end")]
    flat = found.select("doc_id", *[F.col(n.replace("_", ".", 1)).alias(n) for n in names])
    return map_texts(flat, lambda: columns, {**{f"n_{k}": "bigint" for k in kinds}, "base_sha256": "string", "spans": "string"},
                     inputs=tuple(names), drop=tuple(names))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and how it compares with an edited copy and the next document."""
    return fingerprints.compare_with_edits(_documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near-duplicates, by three-word shingles and a similarity of 0.85."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir), similarity=0.85, words=3)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its subword ids and their number, the text they decode to, and whether it equals the document's."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    return subwords.encode_and_decode(docs, subwords.read_model()).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth id of the embeddings table."""
    return neighbours.nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what goes when every 200-byte string that occurs twice is removed."""
    found = repeats.repeated_passages(_documents(spark, tables_dir))
    return map_texts(found, lambda: repeats.digest_of_rest, {
        "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"},
        inputs=("text", "passages"), drop=("text", "passages"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth id of the embeddings table, in steps of 1/1024 per component."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    # numbers that aren't finite have no whole number, but must stay to be seen
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 1024).cast("double")).otherwise(x))
    return metric_tree.top_k(vectors.withColumn("vector", whole), F.col("vec_id") % 100 == 0, 10)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the documents, some with a character lost, each with the frequent word that it is a variant of."""
    words = spelling.vocabulary(spelling.with_slips(spelling.runs(_documents(spark, tables_dir))))
    return spelling.variants(words)


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how its text is rearranged for filling in the middle, with digests of the output and the text restored from it."""
    cut = fill_in_middle.fill_in_middle(_documents(spark, tables_dir).select("doc_id", "text"))
    return fill_in_middle.with_digests(cut)
