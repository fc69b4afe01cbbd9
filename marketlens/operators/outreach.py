"""Email outreach: which emails get answers and how fast, whom to write to next, and who should not have been written to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timeparse import MICROS_PER_HOUR, utc_date
from marketlens.operators.events import followup_due, suppression_list, typed_events
from marketlens.operators.joins import lookup_join
from marketlens.operators.sequences import with_latest

ANSWERS = {"email_open": "opened", "email_click": "clicked", "email_reply": "replied"}


def address(email: Column) -> Column:
    """An email address without surrounding blanks and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def medians(rows: DataFrame, group_cols: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of a whole-number column per group, the mean of the two middle ones of an even count.

    Values are counted first, so a group's running count walks its different values, not its rows."""
    counts = rows.groupBy(*group_cols, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*group_cols)
    running = counts.withColumns({
        "_upto": F.sum("_n").over(group.orderBy(value)), "_all": F.sum("_n").over(group)})

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("_upto") > position, F.col(value)))

    middle = (at(F.floor((F.col("_all") - 1) / 2)) + at(F.floor(F.col("_all") / 2))) / 2.0
    return running.groupBy(*group_cols).agg(middle.alias(name))


def response_times(events: DataFrame) -> DataFrame:
    """Per campaign: emails sent, how many were opened, clicked and replied to, and the median hours to the first answer.

    An open, click or reply answers the latest email sent to the same lead for the same campaign up to its own time.
    Every answer looks that one up in time order; sends and answers are never paired with each other."""
    kinds = ["email_sent", *ANSWERS]
    mails = typed_events(events, ["lead_id", "event_type", "event_time", "campaign_id"]).filter(
        F.col("event_type").isin(kinds) & F.col("lead_id").isNotNull() & F.col("campaign_id").isNotNull())
    is_send, at = F.col("event_type") == "email_sent", F.unix_micros("event_time")
    # at one time, an email comes before its answers
    timed = mails.filter(F.col("event_time").isNotNull()).select(
        "event_id", "lead_id", "campaign_id", "event_type", "event_time", (~is_send).alias("answers"),
        F.when(is_send, F.struct(F.col("event_id").alias("id"), at.alias("us"))).alias("send"))
    matched = with_latest(timed, ["lead_id", "campaign_id"], ["event_time", "answers", "event_id"], utc_date(F.col("event_time")), "send", "answered")
    per_send = matched.filter(F.col("answers") & F.col("answered").isNotNull()).groupBy("campaign_id", "answered").agg(
        (F.min(at) - F.col("answered.us")).alias("delay"),
        *[F.max(F.col("event_type") == kind).cast("bigint").alias(name) for kind, name in ANSWERS.items()])
    answered = per_send.groupBy("campaign_id").agg(*[F.sum(name).alias(name) for name in ANSWERS.values()])
    sent = mails.filter(is_send).groupBy("campaign_id").agg(F.count("*").alias("sent"))
    return sent.join(answered, "campaign_id", "left").join(medians(per_send, ["campaign_id"], "delay", "median"), "campaign_id", "left").select(
        "campaign_id", "sent", *[F.coalesce(name, F.lit(0)).alias(name) for name in ANSWERS.values()],
        (F.col("median") / F.lit(float(MICROS_PER_HOUR))).alias("median_response_hours"))


def followup_decisions(leads: DataFrame, events: DataFrame) -> DataFrame:
    """One row per lead due a follow-up with its address and the ``decision``: ``send``, or why not.

    An address is ``suppressed`` if any lead that holds it has unsubscribed or bounced.  Of several due leads with one
    address the smallest id gets the email, the others are ``duplicate``."""
    addresses = leads.select("lead_id", address(F.col("email")).alias("email"))
    due = followup_due(leads, events).select("lead_id").join(addresses, "lead_id")
    suppressed = suppression_list(events).select("lead_id").join(addresses.filter("email IS NOT NULL"), "lead_id").select(
        "email", F.lit(True).alias("suppressed")).distinct()
    chosen = due.filter("email IS NOT NULL").groupBy("email").agg(F.min("lead_id").alias("chosen"))
    # one row per address, so one that very many leads share is no burden
    decided = lookup_join(due, chosen.join(suppressed, "email", "left"), "email", "left")
    decision = F.when(F.col("email").isNull(), "no_address").when(F.col("suppressed"), "suppressed").when(
        F.col("lead_id") != F.col("chosen"), "duplicate").otherwise("send")
    return decided.select("lead_id", "email", decision.alias("decision"))


def optout_violations(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Emails sent to an address after an unsubscribe or a bounce of any lead that holds it, with the first such time.

    Leads without an address answer for themselves alone."""
    mails = typed_events(events, ["lead_id", "event_type", "event_time", "campaign_id"]).filter(
        F.col("lead_id").isNotNull() & F.col("event_time").isNotNull())
    # of one time, an unsubscribe counts before a bounce
    first = F.min(F.struct("event_time", (F.col("event_type") == "email_bounce").alias("bounced")))
    own = mails.filter(F.col("event_type").isin("unsubscribe", "email_bounce")).groupBy("lead_id").agg(first.alias("first"))
    addresses = leads.select("lead_id", address(F.col("email")).alias("email")).filter("email IS NOT NULL")
    shared = own.join(addresses, "lead_id").groupBy("email").agg(F.min("first").alias("first")).join(addresses, "email").select("lead_id", "first")
    optouts = own.join(addresses, "lead_id", "left_anti").unionByName(shared)
    sends = mails.filter(F.col("event_type") == "email_sent").select("event_id", "lead_id", "campaign_id", F.col("event_time").alias("sent_at"))
    return lookup_join(sends, optouts, "lead_id").filter(F.col("first.event_time") < F.col("sent_at")).select(
        "event_id", "lead_id", "campaign_id", "sent_at", F.col("first.event_time").alias("opted_out_at"),
        F.when(F.col("first.bounced"), "bounce").otherwise("unsubscribe").alias("reason"))
