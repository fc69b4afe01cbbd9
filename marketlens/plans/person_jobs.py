"""Jobs over all that is known of a person, under any linked identifier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import persons
from marketlens.operators.events import suppression_list
from marketlens.operators.identity import connected_components, used_links
from marketlens.plans.rfm_jobs import scored_customers
from marketlens.session import scratch_path
from marketlens.sources.outputs import new_run
from marketlens.sources.tables import read_table


def _nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connected_components(used_links(read_table(spark, tables_dir, "identity_links")))


def person_profiles_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unite each person's leads, email activity and purchases; writes the person table and, with the reason, every
    row that belongs to nobody."""
    out = new_run(out_dir or scratch_path(spark, "persons"))
    links, leads, events, purchases = (read_table(spark, tables_dir, t) for t in ("identity_links", "leads", "lead_events", "purchases"))
    persons.unusable(links, leads, events, purchases).write.parquet(f"{out}/quarantine")
    persons.profiles(_nodes(spark, tables_dir), leads, events, purchases).write.parquet(f"{out}/persons")
    return spark.read.parquet(f"{out}/persons")


def segment_activity_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer segment: customers with an engaged lead against those without, and their outcomes."""
    return persons.segment_outcomes(scored_customers(spark, tables_dir), _nodes(spark, tables_dir),
                                    read_table(spark, tables_dir, "leads"), read_table(spark, tables_dir, "lead_events"))


def erase_persons(spark: SparkSession, tables_dir: str, requested: DataFrame, out_dir: str) -> DataFrame:
    """Write the five tables that name persons to ``out_dir`` without the rows of those who ask to be forgotten.

    ``requested`` has ``node``, any identifier of each.  Returns a row per table with its records and how many were erased."""
    tables = {t: read_table(spark, tables_dir, t) for t in ("identity_links", "leads", "lead_events", "lead_updates", "purchases")}
    forgotten = persons.identifiers_of(requested, persons.links_with_addresses(tables["identity_links"], tables["leads"])).checkpoint()
    kinds = ("lead", "email", "customer", "cookie")

    def side(name: str):
        return F.coalesce(*[F.when(F.col(f"{name}_kind") == k, persons.node(k, F.col(f"{name}_id"))) for k in kinds])

    named = {
        "identity_links": [side("left"), side("right")], "leads": [persons.node("lead", F.col("lead_id")), persons.node("email", F.col("email"))],
        "lead_events": [persons.node("lead", F.col("lead_id"))], "lead_updates": [persons.node("lead", persons.payload_lead(F.col("payload")))],
        "purchases": [persons.node("customer", F.col("customer_id"))]}
    reports = []
    for name, table in tables.items():
        marked = persons.erasable(table, named[name], forgotten)
        marked.filter("NOT erase").drop("erase").write.parquet(f"{out_dir}/{name}.parquet")
        kept = spark.read.parquet(f"{out_dir}/{name}.parquet").agg(F.count("*").alias("kept"))
        reports.append(table.agg(F.count("*").alias("records")).crossJoin(kept).select(  # one row each
            F.lit(name).alias("table_name"), "records", (F.col("records") - F.col("kept")).alias("erased")))
    return reduce(DataFrame.unionByName, reports)


def person_erasure_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase everyone who has unsubscribed, under all their identifiers, and account for each table."""
    asked = suppression_list(read_table(spark, tables_dir, "lead_events")).filter("reason = 'unsubscribe'")
    requested = asked.select(persons.node("lead", F.col("lead_id")).alias("node")).filter("node IS NOT NULL")
    return erase_persons(spark, tables_dir, requested, new_run(out_dir or scratch_path(spark, "erasure")))
