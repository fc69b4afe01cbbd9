"""Cost reports over daily postings: weekly efficiency, payback, and what customers of a segment cost to win.

Postings, leads and deals are dated by columns of their own.  Each source is first summed per campaign
and day or week, so that a campaign with very many rows meets the others as a few, and money is summed
exactly before it becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio, rnd
from marketlens.functions.timeparse import parse_created_time, parse_iso_date, utc_date

MONEY = "decimal(38,2)"


def postings(costs: DataFrame) -> DataFrame:
    """Each cost posting once: ``campaign_id``, ``day`` (null unless a valid date) and ``amount`` (null as 0)."""
    return costs.select("cost_id", "campaign_id", parse_iso_date(F.col("cost_date")).alias("day"),
                        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount")).distinct().drop("cost_id")


def _won(leads: DataFrame) -> DataFrame:
    """Converted leads with a valid conversion date: ``campaign_id``, ``day`` and ``amount``, the deal value in cents."""
    day = parse_iso_date(F.col("converted_at"))
    return leads.filter((F.col("converted") == 1) & day.isNotNull()).select(
        "campaign_id", day.alias("day"), F.coalesce(F.col("deal_value").cast(MONEY), F.lit(0).cast(MONEY)).alias("amount"))


def _week(day: Column) -> Column:
    return F.trunc(day, "week")


def weekly_efficiency(campaigns: DataFrame, costs: DataFrame, leads: DataFrame) -> DataFrame:
    """Per channel and ISO week (its Monday): spend by cost date, leads by creation, conversions by their own date, and
    the cost per conversion.

    What has no usable date is missing from that measure only; so over all weeks each measure adds up to its total."""
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    no_money = F.lit(0).cast(MONEY)
    created = utc_date(parse_created_time(F.col("created_at")))
    parts = [
        postings(costs).select("campaign_id", _week(F.col("day")).alias("week"), F.col("amount").alias("spend"), none.alias("leads"), none.alias("conversions")),
        leads.select("campaign_id", _week(created).alias("week"), no_money.alias("spend"), one.alias("leads"), none.alias("conversions")),
        _won(leads).select("campaign_id", _week(F.col("day")).alias("week"), no_money.alias("spend"), none.alias("leads"), one.alias("conversions"))]

    def total(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("spend", "leads", "conversions")])

    per_campaign = [total(p.filter(F.col("week").isNotNull() & F.col("campaign_id").isNotNull()), "campaign_id", "week") for p in parts]
    joined = total(per_campaign[0].unionByName(per_campaign[1]).unionByName(per_campaign[2]), "campaign_id", "week").join(
        campaigns.select("campaign_id", "channel"), "campaign_id")
    cac = F.coalesce(rnd(ratio(F.col("spend"), F.col("conversions")), 2), F.lit(0.0))
    return total(joined, "channel", "week").select("channel", "week", F.col("spend").cast("double"), "leads", "conversions", cac.alias("cac"))


def payback(campaigns: DataFrame, costs: DataFrame, leads: DataFrame) -> DataFrame:
    """Per campaign with a dated cost: spend, income from won deals, and the day from which income covers spend for good.

    The balance is a running sum over a campaign's days.  Its lowest value from a day on tells whether it will
    drop below 0 again, so a dip after an early recovery moves the date."""
    spent = postings(costs).groupBy("campaign_id", "day").agg(F.sum("amount").alias("cost")).withColumn("income", F.lit(0).cast(MONEY))
    earned = _won(leads).groupBy("campaign_id", "day").agg(F.sum("amount").alias("income")).withColumn("cost", F.lit(None).cast(MONEY))
    days = spent.unionByName(earned).filter(F.col("campaign_id").isNotNull() & F.col("day").isNotNull()).groupBy("campaign_id", "day").agg(
        F.sum("cost").alias("cost"), F.sum("income").alias("income"))
    by_day = Window.partitionBy("campaign_id").orderBy("day")
    to_date = by_day.rowsBetween(Window.unboundedPreceding, 0)
    from_now_on = by_day.rowsBetween(0, Window.unboundedFollowing)
    balances = days.withColumns({
        "balance": F.sum(F.col("income") - F.coalesce("cost", F.lit(0))).over(to_date),
        # a day of income alone has no cost
        "first_cost": F.min(F.when(F.col("cost").isNotNull(), F.col("day"))).over(Window.partitionBy("campaign_id")),
    }).withColumn("lowest", F.min("balance").over(from_now_on))
    repaid = F.min(F.when((F.col("lowest") >= 0) & (F.col("day") >= F.col("first_cost")), F.col("day")))
    found = balances.filter("first_cost IS NOT NULL").groupBy("campaign_id").agg(
        F.first("first_cost").alias("first_cost_date"), F.sum("cost").cast("double").alias("spend"),
        F.sum("income").cast("double").alias("income"), repaid.alias("payback_date"))
    return found.join(campaigns.select("campaign_id"), "campaign_id").withColumn(
        "payback_days", F.datediff("payback_date", "first_cost_date"))


def acquisition_return(costs: DataFrame, leads: DataFrame, groups: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer segment: what winning its customers cost, what they spent, and the return.

    A campaign's cost is shared equally by its leads, and a lead's share by the customers of its identity group.  Cost that reaches
    no customer stands in a row without a segment, so the costs of all rows add up to all that was posted.
    ``customers`` has ``customer_id``, ``segment`` and ``monetary``; ``groups`` is the result of ``identity.stitch``."""
    cost = postings(costs).groupBy("campaign_id").agg(F.sum("amount").alias("cost"))
    nodes = {kind: groups.filter(F.col("id_kind") == kind).select(F.col("id_value").alias(f"{kind}_id"), "group_key") for kind in ("lead", "customer")}
    members = customers.join(nodes["customer"], "customer_id")
    known = members.groupBy("group_key").agg(F.count("*").alias("members"))
    # leads per campaign and group: a lead's group takes its share, one without a customer leaves it unassigned
    placed = leads.select("campaign_id", "lead_id").join(nodes["lead"], "lead_id", "left").groupBy(
        "campaign_id", "group_key").agg(F.count("*").alias("leads"))
    size = placed.groupBy("campaign_id").agg(F.sum("leads").alias("all_leads"))
    shares = placed.filter("group_key IS NOT NULL").join(cost, "campaign_id").join(size, "campaign_id").groupBy("group_key").agg(
        F.sum(F.col("cost").cast("double") * F.col("leads") / F.col("all_leads")).alias("cost"))
    with_leads = placed.filter("group_key IS NOT NULL").select("group_key").distinct()
    matched = members.join(known, "group_key").join(with_leads, "group_key").join(shares, "group_key", "left")
    per_segment = matched.groupBy("segment").agg(
        F.count("*").alias("customers"), F.coalesce(F.sum(F.col("cost") / F.col("members")), F.lit(0.0)).alias("cost"),
        F.sum("monetary").cast("double").alias("revenue"))
    per_segment = per_segment.withColumn("roas", F.when(F.col("cost") == 0, 0.0).otherwise(rnd(ratio(F.col("revenue"), F.col("cost")), 2)))
    posted = cost.agg(F.coalesce(F.sum("cost").cast("double"), F.lit(0.0)).alias("posted"))
    assigned = per_segment.agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("assigned"))
    rest = posted.crossJoin(assigned).select(  # one row each
        F.lit(None).cast("string").alias("segment"), F.lit(0).cast("bigint").alias("customers"), (F.col("posted") - F.col("assigned")).alias("cost"),
        F.lit(0.0).alias("revenue"), F.lit(0.0).alias("roas"))
    return per_segment.unionByName(rest)
