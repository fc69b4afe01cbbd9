"""Data quality report across the input tables.

Each table is read once: equal rows are counted first, and every check then looks
at a distinct row once and weighs it by its copies.  Orphan counts group
the referencing keys first, so a key shared by many rows is one row in the
anti join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.jsonfields import is_json_object
from marketlens.functions.timeparse import parse_created_time, parse_event_time, parse_transaction_time

# (table, column) -> parser whose null result on a non-null value means unparseable
UNPARSEABLE = {
    ("leads", "created_at"): parse_created_time,
    ("lead_events", "occurred_at"): parse_event_time,
    ("purchases", "transaction_date"): parse_transaction_time,
}
JSON_COLUMNS = {("lead_updates", "payload"), ("lead_events", "metadata")}


def _row(table: str, check: str, column: str | None, value: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.lit(column).cast("string").alias("column_name"), value.cast("bigint").alias("value"))


def table_checks(name: str, df: DataFrame) -> DataFrame:
    """Rows, duplicate rows, per-column nulls and the format checks of one table."""
    copies = F.col("_copies")
    checks = [("rows", None, copies), ("duplicate_rows", None, copies - 1)]
    checks += [("nulls", c, F.when(F.col(c).isNull(), copies)) for c in df.columns]
    checks += [("unparseable", c, F.when(F.col(c).isNotNull() & parser(F.col(c)).isNull(), copies))
               for (t, c), parser in UNPARSEABLE.items() if t == name]
    checks += [("invalid_json", c, F.when(F.col(c).isNotNull() & ~is_json_object(F.col(c)), copies))
               for t, c in sorted(JSON_COLUMNS) if t == name]
    totals = df.groupBy(*df.columns).agg(F.count("*").alias("_copies")).agg(
        *[F.coalesce(F.sum(value), F.lit(0)).alias(f"_{k}") for k, (_, _, value) in enumerate(checks)])
    return totals.select(F.inline(F.array(*[_row(name, check, c, F.col(f"_{k}")) for k, (check, c, _) in enumerate(checks)])))


def orphan_count(name: str, column: str, child: DataFrame, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` value is absent from ``parent``."""
    keys = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    missing = keys.join(parent.select(F.col(parent_key).alias(column)).distinct(), column, "left_anti")
    total = missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
    return total.select(F.inline(F.array(_row(name, "orphans", column, F.col("v")))))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One report over all given tables, plus orphan checks of leads to campaigns and
    of activity to leads when those tables are present."""
    parts = [table_checks(n, df) for n, df in tables.items()]
    if "leads" in tables and "campaigns" in tables:
        parts.append(orphan_count("leads", "campaign_id", tables["leads"], tables["campaigns"], "campaign_id"))
    if "lead_events" in tables and "leads" in tables:
        parts.append(orphan_count("lead_events", "lead_id", tables["lead_events"], tables["leads"], "lead_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
