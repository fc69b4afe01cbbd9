"""Reports and duties that concern whole persons: everything known under any of their linked identifiers.

``nodes`` is a table of identifiers with the group that ``identity.connected_components`` finds for them: ``node``,
a text like ``lead:LD-1``, and ``component``.  An identifier without links is a person of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.jsonfields import json_object
from marketlens.functions.timeparse import parse_transaction_time
from marketlens.operators.events import engagement_events, typed_events
from marketlens.operators.identity import connected_components, normalise_id, used_links
from marketlens.operators.joins import lookup_join
from marketlens.sources.transactions import clean_transactions

MONEY = "decimal(38,2)"
EMAIL_COUNTS = {"email_sent": "sent", "email_open": "opens", "email_click": "clicks", "email_reply": "replies", "email_bounce": "bounces"}


def node(kind: str, value: Column) -> Column:
    """An identifier as text with its kind; null if it is null or blank, since such a one identifies nobody."""
    clean = normalise_id(F.lit(kind), value)
    return F.when(clean != "", F.concat(F.lit(f"{kind}:"), clean))


def unusable(links: DataFrame, leads: DataFrame, events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rows that belong to no person: ``table_name``, ``reason`` and the ``record`` as JSON."""
    def rejected(name: str, rows: DataFrame, reason: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), reason.alias("reason"), F.to_json(F.struct(*rows.columns)).alias("record")).filter("reason IS NOT NULL")

    def lacks(kind: str, column: str) -> Column:
        return F.when(node(kind, F.col(column)).isNull(), f"no {column}")

    parts = [
        rejected("identity_links", links, F.when(F.coalesce(F.trim("left_id"), F.lit("")) == "", "no left_id").when(
            F.coalesce(F.trim("right_id"), F.lit("")) == "", "no right_id")),
        rejected("leads", leads, lacks("lead", "lead_id")), rejected("lead_events", events, lacks("lead", "lead_id")),
        rejected("purchases", purchases, F.coalesce(lacks("customer", "customer_id"), F.when(
            parse_transaction_time(F.col("transaction_date").cast("string")).isNull(), "no valid transaction_date")))]
    return reduce(DataFrame.unionByName, parts)


def profiles(nodes: DataFrame, leads: DataFrame, events: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per person: leads and conversions, email activity, last activity, purchases and revenue.

    Each source is summed per identifier before it meets the groups, so an identifier with very many rows is one
    row there, and every usable row counts for exactly one person."""
    one = F.lit(1).cast("bigint")
    per_lead = leads.groupBy(node("lead", F.col("lead_id")).alias("node")).agg(
        F.count("*").alias("leads"), F.count(F.when(F.col("converted") == 1, True)).alias("conversions"))
    activity = typed_events(events, ["lead_id", "event_type", "event_time"]).groupBy(node("lead", F.col("lead_id")).alias("node")).agg(
        *[F.count(F.when(F.col("event_type") == kind, True)).alias(name) for kind, name in EMAIL_COUNTS.items()],
        F.max("event_time").alias("last_activity_at"))
    bought = clean_transactions(purchases).select("purchase_id", "customer_id", "amount").distinct().groupBy(
        node("customer", F.col("customer_id")).alias("node")).agg(F.sum(one).alias("purchases"), F.sum(F.col("amount").cast(MONEY)).alias("revenue"))
    every = per_lead.unionByName(activity, allowMissingColumns=True).unionByName(bought, allowMissingColumns=True).filter("node IS NOT NULL")
    counts = ("leads", "conversions", *EMAIL_COUNTS.values(), "purchases", "revenue")

    def total(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in counts], F.max("last_activity_at").alias("last_activity_at"))

    placed = total(every, "node").join(nodes, "node", "left").withColumn("person_key", F.coalesce("component", "node"))
    known = nodes.select(F.col("component").alias("person_key")).distinct()
    persons = total(placed.select("person_key", *counts, "last_activity_at").unionByName(known, allowMissingColumns=True), "person_key")
    filled = {c: F.coalesce(c, F.lit(0)).cast("double" if c == "revenue" else "bigint") for c in counts}
    return persons.select("person_key", *[filled[c].alias(c) for c in counts[:7]], "last_activity_at",
                          *[filled[c].alias(c) for c in counts[7:]])


def segment_outcomes(customers: DataFrame, nodes: DataFrame, leads: DataFrame, events: DataFrame) -> DataFrame:
    """Per customer segment, those with an engaged lead against those without: customers, revenue, and their leads' outcomes.

    Customers and leads match through their group.  Leads are summed per group, and a group counts once for each
    segment, so a lead that matches several customers counts once and no pairs are formed."""
    active = engagement_events(events).groupBy("lead_id").agg(F.count("*").alias("events"))
    groups = leads.select("lead_id", "converted", node("lead", F.col("lead_id")).alias("node")).join(nodes, "node").join(active, "lead_id", "left").groupBy(
        "component").agg(F.count("*").alias("leads"), F.count(F.when(F.col("converted") == 1, True)).alias("converted_leads"),
                         F.coalesce(F.sum("events"), F.lit(0)).alias("engagement_events"))
    placed = customers.select("segment", "monetary", node("customer", F.col("customer_id")).alias("node")).join(nodes, "node", "left")
    # a segment has one row per group here, however many of its customers the group holds
    members = placed.groupBy("segment", "component").agg(F.count("*").alias("customers"), F.sum("monetary").alias("revenue"))
    outcome = ("leads", "converted_leads", "engagement_events")
    return members.join(groups, "component", "left").groupBy("segment", (F.coalesce("engagement_events", F.lit(0)) > 0).alias("engaged")).agg(
        F.sum("customers").alias("customers"), F.sum("revenue").cast("double").alias("revenue"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in outcome])


def links_with_addresses(links: DataFrame, leads: DataFrame) -> DataFrame:
    """Observed links, and one between each lead and its email address."""
    own = leads.select(node("lead", F.col("lead_id")).alias("src"), node("email", F.col("email")).alias("dst"))
    return used_links(links).unionByName(own.filter("src IS NOT NULL AND dst IS NOT NULL"))


def identifiers_of(requested: DataFrame, links: DataFrame) -> DataFrame:
    """All identifiers (``node``) of the persons that hold any of the ``requested`` ones."""
    nodes = connected_components(links)
    wanted = requested.select("node").distinct()
    persons = nodes.join(wanted, "node").select("component").distinct()
    return nodes.join(persons, "component").select("node").unionByName(wanted).distinct()


def erasable(table: DataFrame, named: list[Column], forgotten: DataFrame) -> DataFrame:
    """``table`` with ``erase``: true where one of the identifiers that a row names is ``forgotten``."""
    out = table.withColumn("erase", F.lit(False))
    for who in named:
        found = forgotten.select(F.col("node").alias("_who"), F.lit(True).alias("_found"))
        out = lookup_join(out.withColumn("_who", who), found, "_who", "left").withColumn(
            "erase", F.col("erase") | F.col("_found").isNotNull()).drop("_who", "_found")
    return out.select(*table.columns, "erase")


def payload_lead(payload: Column) -> Column:
    """The lead id that a feed record names as a string."""
    value = json_object(payload, "struct<lead_id: variant>").getField("lead_id")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
