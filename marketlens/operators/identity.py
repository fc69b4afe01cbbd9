"""Identity stitching: connected groups over observed identifier pairs.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a few grouped minimums and joins over the edge list, the number
of rounds grows with the logarithm of the component size, and every round's
edge list is checkpointed so lineage stays short.  At the fixed point each
component is a star around its smallest node, which becomes the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir


def normalise_id(kind: Column, value: Column) -> Column:
    """Trim surrounding blanks; lower-case email addresses; other ids stay exact."""
    trimmed = F.trim(value)
    return F.when(kind == "email", F.lower(trimmed)).otherwise(trimmed)


def used_links(links: DataFrame) -> DataFrame:
    """Links with both ids present and non-blank, as ``src``/``dst`` node texts ``kind:id``."""
    left = normalise_id(F.col("left_kind"), F.col("left_id"))
    right = normalise_id(F.col("right_kind"), F.col("right_id"))
    ok = left.isNotNull() & (left != "") & right.isNotNull() & (right != "") & F.col("left_kind").isNotNull() & \
        F.col("right_kind").isNotNull()
    return links.filter(ok).select(
        F.concat_ws(":", F.col("left_kind"), left).alias("src"),
        F.concat_ws(":", F.col("right_kind"), right).alias("dst"),
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b")))


def _canonical(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("u"), F.greatest(x, y).alias("v")]


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    mins = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    out = both.join(mins, "a").filter(F.col("b") > F.col("a")).select(*_canonical(F.col("b"), F.col("m")))
    # repeated edges change no minimum; the small-star step that follows removes them
    return out.filter(F.col("u") != F.col("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    lower = both.filter(F.col("b") < F.col("a"))
    mins = lower.groupBy("a").agg(F.min("b").alias("m"))
    spokes = lower.join(mins, "a").select(*_canonical(F.col("b"), F.col("m")))
    centre = mins.select(*_canonical(F.col("a"), F.col("m")))
    out = spokes.unionByName(centre)
    return out.filter(F.col("u") != F.col("v")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum of an edge list, in one aggregate."""
    r = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).collect()[0]
    return r["n"], r["h"]


def connected_components(pairs: DataFrame) -> DataFrame:
    """Per node in ``pairs`` (columns ``src``, ``dst``): ``node`` and ``component``, the
    smallest node text of its connected component (byte order)."""
    checkpoint_dir(pairs.sparkSession)
    nodes = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node"))).distinct()
    edges = pairs.select(*_canonical(F.col("src"), F.col("dst"))).filter(F.col("u") != F.col("v")).distinct()
    edges = edges.checkpoint(eager=True)
    signature = _signature(edges)
    while True:
        nxt = _small_star(_large_star(edges)).checkpoint(eager=True)
        nxt_signature = _signature(nxt)
        # equal edge sets have equal signatures; confirm exactly before stopping
        if nxt_signature == signature and nxt.exceptAll(edges).isEmpty():
            edges = nxt
            break
        edges, signature = nxt, nxt_signature
    labels = _both_ways(edges).groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))


def stitch(links: DataFrame) -> DataFrame:
    """One row per node in a used link: ``id_kind``, ``id_value`` (normalised),
    ``group_key`` (smallest ``kind:id`` of its group) and ``group_size``."""
    comp = connected_components(used_links(links))
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    return comp.join(sizes, "component").select(
        F.substring_index(F.col("node"), ":", 1).alias("id_kind"),
        F.expr("substr(node, instr(node, ':') + 1)").alias("id_value"),
        F.col("component").alias("group_key"),
        F.col("group_size").cast("bigint"),
    )


def closed_loop_revenue(
    campaigns: DataFrame, leads: DataFrame, groups: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Per campaign: leads matched to a customer through identity groups, the distinct
    matched customers and their purchase revenue.

    No lead-customer pairs are formed: each group's customer count and revenue are
    summed once per (campaign, group), since groups are disjoint."""
    # duplicated purchase rows are whole-row copies: distinct rows are distinct purchases
    customer_rev = purchases.filter(F.col("customer_id").isNotNull() & F.col("amount").isNotNull()).select(
        "purchase_id", "customer_id", "amount").distinct().groupBy("customer_id").agg(F.sum("amount").alias("rev"))
    cust_nodes = groups.filter(F.col("id_kind") == "customer").select(
        F.col("id_value").alias("customer_id"), "group_key")
    group_stats = cust_nodes.join(customer_rev, "customer_id", "left").groupBy("group_key").agg(
        F.count("*").alias("customers"), F.sum("rev").alias("revenue"))
    lead_nodes = groups.filter(F.col("id_kind") == "lead").select(F.col("id_value").alias("lead_id"), "group_key")
    matched = leads.select("lead_id", "campaign_id").join(lead_nodes, "lead_id").join(group_stats, "group_key")
    per_group = matched.groupBy("campaign_id", "group_key").agg(
        F.count("*").alias("leads"), F.first("customers").alias("customers"), F.first("revenue").alias("revenue"))
    per_campaign = per_group.groupBy("campaign_id").agg(
        F.sum("leads").alias("matched_leads"), F.sum("customers").alias("customers"),
        F.sum("revenue").alias("revenue"))
    return campaigns.select("campaign_id").join(per_campaign, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce(F.col("matched_leads"), F.lit(0)).cast("bigint").alias("matched_leads"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def duplicate_emails(leads: DataFrame) -> DataFrame:
    """Addresses (trimmed, lower-cased) held by two or more leads, with the sorted lead ids."""
    e = leads.select("lead_id", F.lower(F.trim(F.col("email"))).alias("email")).filter(
        F.col("email").isNotNull() & (F.col("email") != ""))
    return e.groupBy("email").agg(
        F.count("*").alias("lead_count"), F.array_sort(F.collect_list("lead_id")).alias("lead_ids")
    ).filter(F.col("lead_count") >= 2)


def group_health(groups: DataFrame) -> DataFrame:
    """Per identity group: its size, the number of nodes of each kind, and whether it ties
    together more than one customer id (typically a shared device merging people)."""
    kinds = ("lead", "email", "customer", "cookie")
    agg = groups.groupBy("group_key").agg(
        F.first("group_size").alias("group_size"),
        *[F.count(F.when(F.col("id_kind") == k, True)).alias(f"{k}s") for k in kinds])
    return agg.select("group_key", F.col("group_size").cast("bigint"), *[F.col(f"{k}s").cast("bigint") for k in kinds],
                      (F.col("customers") > 1).alias("shared_customers"))
