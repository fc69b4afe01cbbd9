"""Recency, frequency and monetary (RFM) scoring of customers.

Pipeline: ``rfm_compute`` (one row per customer) -> ``rfm_score`` (quantile
scores, code, frequency-monetary average, segment) -> consumers
(``segment_summary``, ``high_value``, ``churn_risk``, ``ltv_estimate``, ...).

Scores follow quantile binning of the customer table:

* recency is binned by value: with ``n`` customers and ``q`` bins, ``cut_k`` is the
  recency at 0-based position ``floor(k(n-1)/q)`` of the sorted list and
  ``r_score = q - #{k: recency > cut_k}``, so equal recencies share a score;
* frequency and monetary are binned by rank, ties split by customer key:
  ``score = max(1, ceil(q(rank-1)/(n-1)))``.  That equals
  ``1 + #{k: (value, key) > element at position floor(k(n-1)/q)}``, so only
  ``q-1`` elements of the sorted order are needed (see ``ranking``), and each
  score is a handful of comparisons with literals, evaluated in place.

Scoring fails (``ValueError``) when ``n < 2`` or when two interpolated recency bin
edges coincide; with ``group_cols`` a failing group gets null scores instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.numeric import ratio, rnd
from marketlens.functions.timeparse import instant_micros, utc_date, whole_days_between
from marketlens.operators.ranking import select_positions, value_order_statistics
from marketlens.session import checkpoint_dir

# Segment names by (r_score, fm_avg) on the five-bin grid.
SEGMENT_GRID = {
    (5, 5): "Champions",
    (4, 5): "Champions",
    (5, 4): "Loyal Customers",
    (4, 4): "Loyal Customers",
    (3, 5): "Potential Loyalist",
    (3, 4): "Potential Loyalist",
    (5, 3): "Recent Customers",
    (4, 3): "Promising",
    (5, 2): "Promising",
    (3, 3): "Needs Attention",
    (4, 2): "Needs Attention",
    (2, 3): "About to Sleep",
    (2, 2): "About to Sleep",
    (1, 2): "At Risk",
    (2, 5): "Can't Lose Them",
    (1, 5): "Can't Lose Them",
    (1, 4): "At Risk",
    (1, 3): "At Risk",
    (2, 4): "Can't Lose Them",
    (1, 1): "Lost",
    (2, 1): "Hibernating",
    (3, 2): "Hibernating",
    (3, 1): "Hibernating",
    (4, 1): "Hibernating",
    (5, 1): "Promising",
}
OTHER_SEGMENT = "Other"
HIGH_VALUE_SEGMENTS = ("Champions", "Loyal Customers", "Can't Lose Them")
CHURN_RISK_SEGMENTS = ("At Risk", "About to Sleep", "Hibernating", "Lost")

SCORED_COLUMNS = (
    "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score", "fm_avg", "segment",
)


class ScoringError(ValueError):
    """Quantile scoring is undefined for this customer table."""


def rfm_compute(
    transactions: DataFrame,
    as_of: datetime | str | None = None,
    customer_col: str = "customer_id",
    date_col: str = "transaction_date",
    amount_col: str = "amount",
) -> DataFrame:
    """Per customer: recency (whole days since the last transaction, floored),
    frequency (transaction rows, any amount) and monetary (sum of amounts,
    nulls skipped, floored at 0; 0 when all are null).

    ``as_of`` is the instant that recency counts back from, by default the current time.
    ``transactions`` holds parsed timestamps with no null customer or date (see
    ``sources.transactions.clean_transactions``).  Monetary keeps the input's
    numeric type (decimal stays exact); the aggregation is partial per task, so a
    customer holding a large share of rows costs one row per task in the shuffle.
    """
    as_of_us = instant_micros(as_of if as_of is not None else datetime.now(timezone.utc))
    agg = transactions.groupBy(customer_col).agg(
        F.max(date_col).alias("_last"),
        F.count("*").alias("frequency"),
        F.sum(amount_col).alias("_sum"),
    )
    zero = F.lit(0).cast(agg.schema["_sum"].dataType)
    return agg.select(
        F.col(customer_col),
        whole_days_between(F.col("_last"), as_of_us).alias("recency"),
        F.col("frequency"),
        F.greatest(F.coalesce(F.col("_sum"), zero), zero).alias("monetary"),
    )


def _edges_times_q(n: int, q: int, vals: list) -> list[int]:
    """``q`` times the interpolated recency edges at quantiles 0, 1/q, ..., 1, exactly."""
    out = []
    for j in range(q + 1):
        lo, rem = divmod(j * (n - 1), q)
        v_lo = vals[2 * j]
        v_hi = vals[2 * j + 1] if rem else v_lo
        out.append(q * v_lo + rem * (v_hi - v_lo))
    return out


def recency_cuts(rfm: DataFrame, q: int, group_cols: Sequence[str] = ()) -> dict[tuple, tuple[int, list | None]]:
    """Per group: ``(n, cuts)``; ``cuts`` is None when scoring that group must fail."""
    exprs = []
    for j in range(q + 1):
        exprs.append(lambda n, j=j: F.floor(F.lit(j) * (n - 1) / F.lit(q)))
        exprs.append(lambda n, j=j: F.least(F.floor(F.lit(j) * (n - 1) / F.lit(q)) + 1, n - 1))
    for k in range(1, q):
        exprs.append(lambda n, k=k: F.floor(F.lit(k) * (n - 1) / F.lit(q)))
    stats = value_order_statistics(rfm, group_cols, "recency", exprs)
    out = {}
    for g, (n, vals) in stats.items():
        if n < 2:
            out[g] = (n, None)
            continue
        edges = _edges_times_q(n, q, vals)
        if len(set(edges)) < len(edges):
            out[g] = (n, None)
            continue
        out[g] = (n, vals[2 * (q + 1):])
    return out


def _rank_positions(n: int, q: int) -> list[int]:
    return [(k * (n - 1)) // q for k in range(1, q)]


def _count_above(value: Column, key: Column, cuts: list[tuple]) -> Column:
    total = F.lit(0)
    for cv, ck in cuts:
        above = (value > F.lit(cv)) | ((value == F.lit(cv)) & (key > F.lit(ck)))
        total = total + above.cast("int")
    return total


def _lit_for(value, dtype: T.DataType) -> Column:
    return F.lit(value).cast(dtype)


def _kept(rfm: DataFrame) -> DataFrame:
    """Customers written once for several passes; unlike a cache, later queries never see them."""
    checkpoint_dir(rfm.sparkSession)
    return rfm.checkpoint()


def recency_score(rfm: DataFrame, q: int = 5) -> DataFrame:
    """Add ``r_score`` alone: ``q`` for the most recent buyers, equal recencies sharing a score.

    Raises ``ScoringError`` with fewer than two customers or when two bin edges coincide."""
    base = _kept(rfm)
    n, cuts = recency_cuts(base, q).get((), (0, None))
    if cuts is None:
        raise ScoringError(f"recency scores of {n} customers are undefined: too few, or bin edges coincide")
    above = sum(((F.col("recency") > F.lit(c)).cast("int") for c in cuts), F.lit(0))
    return base.withColumn("r_score", (F.lit(q) - above).cast("int"))


def rank_scores(rfm: DataFrame, q: int = 5, key: str = "customer_id") -> DataFrame:
    """Add ``f_score`` and ``m_score`` alone, by rank with ties split by ``key``; recencies play no part.

    Raises ``ScoringError`` with fewer than two customers."""
    base = _kept(rfm)
    n = base.count()
    if n < 2:
        raise ScoringError(f"quantile scoring needs at least two customers, got {n}")
    scores = {}
    for name, value in (("f_score", "frequency"), ("m_score", "monetary")):
        cuts = select_positions(base, [], [value, key], {(): _rank_positions(n, q)})[()]
        kind = base.schema[value].dataType
        scores[name] = (F.lit(1) + _count_above(F.col(value), F.col(key), [(_lit_for(v, kind), k) for v, k in cuts])).cast("int")
    return base.withColumns(scores)


def rfm_score(
    rfm: DataFrame,
    q: int = 5,
    key: str = "customer_id",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``r_score, f_score, m_score, rfm_score, fm_avg, segment`` to an RFM table.

    Without ``group_cols`` the whole table is one population and an undefined
    scoring raises ``ScoringError``.  With ``group_cols`` each group is scored on
    its own customers and a group whose scoring is undefined gets nulls.
    """
    group_cols = list(group_cols)
    base = _kept(rfm)
    r_stats = recency_cuts(base, q, group_cols)
    if not group_cols:
        n, cuts = r_stats.get((), (0, None))
        if n < 2:
            raise ScoringError(f"quantile scoring needs at least two customers, got {n}")
        if cuts is None:
            raise ScoringError("recency bin edges coincide; quantile scoring is undefined")
    ok_groups = {g: (n, c) for g, (n, c) in r_stats.items() if c is not None}
    positions = {g: _rank_positions(n, q) for g, (n, _) in ok_groups.items()}
    # the two selections are independent Spark jobs; submit them together
    with ThreadPoolExecutor(max_workers=2) as pool:
        f_job = pool.submit(select_positions, base, group_cols, ["frequency", key], positions)
        m_job = pool.submit(select_positions, base, group_cols, ["monetary", key], positions)
        f_cuts, m_cuts = f_job.result(), m_job.result()

    value_types = {f.name: f.dataType for f in base.schema.fields}

    def scores_for(r_c: list, f_c: list[tuple], m_c: list[tuple]) -> tuple[Column, Column, Column]:
        r = F.lit(q) - sum(
            ((F.col("recency") > F.lit(c)).cast("int") for c in r_c), F.lit(0)
        )
        f = F.lit(1) + _count_above(F.col("frequency"), F.col(key), f_c)
        m = F.lit(1) + _count_above(
            F.col("monetary"), F.col(key), [(_lit_for(v, value_types["monetary"]), k) for v, k in m_c]
        )
        return r, f, m

    if not group_cols:
        _, r_c = ok_groups[()]
        r, f, m = scores_for(r_c, f_cuts[()], m_cuts[()])
        scored = base.withColumns({"r_score": r.cast("int"), "f_score": f.cast("int"), "m_score": m.cast("int")})
    else:
        # Cut values per scorable group as one small table (one row per group, built
        # from values already on the driver), broadcast to the customers; the scores
        # are array comparisons on each row.
        m_type = value_types["monetary"].simpleString()
        k_type = value_types[key].simpleString()
        f_type = value_types["frequency"].simpleString()
        group_fields = [f"`{c}` {value_types[c].simpleString()}" for c in group_cols]
        schema = ", ".join(group_fields + [
            "_r array<int>", f"_f array<struct<v:{f_type},k:{k_type}>>", f"_m array<struct<v:{m_type},k:{k_type}>>"])
        rows = [(*g, [int(c) for c in r_c], [tuple(x) for x in f_cuts[g]], [tuple(x) for x in m_cuts[g]])
                for g, (_, r_c) in ok_groups.items()]
        cuts = F.broadcast(base.sparkSession.createDataFrame(rows, schema))
        cond = [base[c].eqNullSafe(cuts[c]) for c in group_cols]
        joined = base.join(cuts, cond, "left").select(base["*"], cuts["_r"], cuts["_f"], cuts["_m"])

        def above(values: str, col: str) -> Column:
            return F.size(F.filter(F.col(values), lambda c: (F.col(col) > c["v"]) | (
                (F.col(col) == c["v"]) & (F.col(key) > c["k"]))))

        scored = joined.withColumns({
            "r_score": (F.lit(q) - F.size(F.filter(F.col("_r"), lambda c: F.col("recency") > c))).cast("int"),
            "f_score": (F.lit(1) + above("_f", "frequency")).cast("int"),
            "m_score": (F.lit(1) + above("_m", "monetary")).cast("int"),
        }).drop("_r", "_f", "_m")
    return assign_segments(scored)


def segment_of(r_score: Column, fm_avg: Column) -> Column:
    """Segment name for ``(r_score, fm_avg)``; ``Other`` off the grid, null for null scores."""
    grid = F.create_map(*[x for (r, fm), name in SEGMENT_GRID.items() for x in (F.lit(r * 10 + fm), F.lit(name))])
    code = r_score * 10 + fm_avg
    return F.when(code.isNotNull(), F.coalesce(F.try_element_at(grid, code), F.lit(OTHER_SEGMENT)))


def assign_segments(scored: DataFrame) -> DataFrame:
    """Add ``rfm_score = 100r + 10f + m``, ``fm_avg`` (mean of f and m, half to even)
    and ``segment`` to a table holding ``r_score, f_score, m_score``."""
    fm = F.rint((F.col("f_score") + F.col("m_score")) / F.lit(2.0)).cast("int")
    return scored.withColumns({
        "rfm_score": (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"),
        "fm_avg": fm,
    }).withColumn("segment", segment_of(F.col("r_score"), F.col("fm_avg")))


def threshold_score(
    rfm: DataFrame,
    recency_cuts_days: Sequence[float],
    frequency_cuts: Sequence[float],
    monetary_cuts: Sequence[float],
) -> DataFrame:
    """Score against caller-given thresholds instead of quantiles, then segment.

    ``r_score = (len(cuts)+1) - #{cuts below recency}``; ``f_score`` and ``m_score`` are
    ``1 + #{cuts below value}``, so a value equal to a cut stays in the lower bin.
    Never fails, whatever the number of customers.
    """
    def below(col: str, cuts: Sequence[float]) -> Column:
        return sum(((F.col(col) > F.lit(c)).cast("int") for c in cuts), F.lit(0))

    scored = rfm.withColumns({
        "r_score": (F.lit(len(recency_cuts_days) + 1) - below("recency", recency_cuts_days)).cast("int"),
        "f_score": (F.lit(1) + below("frequency", frequency_cuts)).cast("int"),
        "m_score": (F.lit(1) + below("monetary", monetary_cuts)).cast("int"),
    })
    return assign_segments(scored)


def segment_summary(scored: DataFrame) -> DataFrame:
    """Per segment with customers: count and means of monetary, recency and frequency
    (half to even at 2 places), largest first, ties by segment name."""
    return (
        scored.groupBy("segment")
        .agg(
            F.count("*").alias("customer_count"),
            F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
            F.avg(F.col("recency").cast("double")).alias("avg_recency_days"),
            F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        )
        .select(
            "segment",
            "customer_count",
            rnd(F.col("avg_monetary"), 2).alias("avg_monetary"),
            rnd(F.col("avg_recency_days"), 2).alias("avg_recency_days"),
            rnd(F.col("avg_frequency"), 2).alias("avg_frequency"),
        )
        .orderBy(F.desc("customer_count"), F.asc("segment"))
    )


def high_value(scored: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """Customers in the given segments (default: Champions, Loyal Customers, Can't Lose Them)."""
    chosen = list(HIGH_VALUE_SEGMENTS if segments is None else segments)
    if not chosen:
        return scored.limit(0)
    return scored.filter(F.col("segment").isin(chosen))


def churn_risk(scored: DataFrame) -> DataFrame:
    """Customers in At Risk, About to Sleep, Hibernating or Lost."""
    return scored.filter(F.col("segment").isin(list(CHURN_RISK_SEGMENTS)))


def ltv_estimate(
    scored: DataFrame,
    avg_order_value: float | None = None,
    purchase_freq_monthly: float | None = None,
    lifespan_months: float = 24.0,
) -> DataFrame:
    """Add ``ltv``.

    With both ``avg_order_value`` and ``purchase_freq_monthly`` non-zero, every row
    gets their product with the lifespan, unrounded.  Otherwise
    ``ltv = monetary / max(1, M/30) * lifespan`` rounded half to even at 2 places,
    where ``M`` is the largest recency in ``scored`` (one scalar aggregate).
    """
    if avg_order_value and purchase_freq_monthly:
        return scored.withColumn("ltv", F.lit(float(avg_order_value * purchase_freq_monthly * lifespan_months)))
    max_recency = scored.agg(F.max("recency").alias("m")).collect()[0]["m"]
    observation_months = max(1.0, (max_recency or 0) / 30.0)
    ltv = F.col("monetary").cast("double") / F.lit(observation_months) * F.lit(float(lifespan_months))
    return scored.withColumn("ltv", rnd(ltv, 2))


def heatmap(scored: DataFrame) -> DataFrame:
    """Customer counts per populated ``(r_score, fm_avg)`` cell with its segment."""
    return scored.groupBy("r_score", "fm_avg").agg(
        F.first("segment").alias("segment"), F.count("*").alias("customers")
    )


def output_columns(scored: DataFrame, key: str = "customer_id", extra: Sequence[str] = ()) -> DataFrame:
    """Project a scored table to its published columns and types."""
    types = {
        "recency": "int", "frequency": "bigint", "monetary": "double", "r_score": "int",
        "f_score": "int", "m_score": "int", "rfm_score": "int", "fm_avg": "int", "segment": "string",
        "ltv": "double", "cohort": "string",
    }
    cols = [*extra, key, *SCORED_COLUMNS]
    if "ltv" in scored.columns:
        cols.append("ltv")
    return scored.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in cols])


def cohort_retention(transactions: DataFrame, customer_col: str = "customer_id",
                     date_col: str = "transaction_date") -> DataFrame:
    """Monthly retention by first-purchase month (UTC).

    For each cohort and each month offset up to the last month with any purchase:
    cohort size, customers active in that month and their share, half to even at
    2 places; offsets without activity get 0.  Purchases are first reduced to one
    row per (customer, month)."""
    month = F.year(F.col("_d")) * 12 + F.month(F.col("_d")) - 1
    active = transactions.select(F.col(customer_col).alias("c"), utc_date(F.col(date_col)).alias("_d")).select(
        "c", month.alias("m")).distinct()
    first = active.groupBy("c").agg(F.min("m").alias("cm"))
    sizes = first.groupBy("cm").agg(F.count("*").alias("cohort_size"))
    counts = active.join(first, "c").groupBy("cm", (F.col("m") - F.col("cm")).alias("month_offset")).agg(
        F.count("*").alias("active_customers"))
    last = active.agg(F.max("m").alias("last"))
    grid = sizes.join(last, how="inner").select(
        "cm", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cm"))).alias("month_offset"))
    out = grid.join(counts, ["cm", "month_offset"], "left").withColumn(
        "active_customers", F.coalesce(F.col("active_customers"), F.lit(0)))
    label = F.format_string("%04d-%02d", F.floor(F.col("cm") / 12).cast("int"), (F.col("cm") % 12 + 1).cast("int"))
    return out.select(
        label.alias("cohort"), F.col("month_offset").cast("int"), F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        rnd(ratio(F.col("active_customers"), F.col("cohort_size")) * 100, 2).alias("retention_pct"),
    )


def revenue_curves(transactions: DataFrame, customer_col: str = "customer_id",
                   date_col: str = "transaction_date", amount_col: str = "amount") -> DataFrame:
    """Average cumulative revenue per customer by month since first purchase, per
    first-purchase month cohort, for every offset up to the last month with a purchase.

    Purchases are reduced to one row per (customer, month) before anything is joined;
    amounts are summed exactly (null amounts add nothing)."""
    month = F.year(F.col("_d")) * 12 + F.month(F.col("_d")) - 1
    monthly = transactions.select(F.col(customer_col).alias("c"), utc_date(F.col(date_col)).alias("_d"),
                                  F.col(amount_col).cast("decimal(38,10)").alias("a")).groupBy(
        "c", month.alias("m")).agg(F.sum("a").alias("a"))
    first = monthly.groupBy("c").agg(F.min("m").alias("cm"))
    sizes = first.groupBy("cm").agg(F.count("*").alias("cohort_size"))
    revenue = monthly.join(first, "c").groupBy("cm", (F.col("m") - F.col("cm")).alias("month_offset")).agg(
        F.sum("a").alias("revenue"))
    last = monthly.agg(F.max("m").alias("last"))
    grid = sizes.join(last, how="inner").select(
        "cm", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cm"))).alias("month_offset"))
    filled = grid.join(revenue, ["cm", "month_offset"], "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,10)")))
    # one row per (cohort, offset): the running sum walks a cohort's months, bounded by the span
    running = Window.partitionBy("cm").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    label = F.format_string("%04d-%02d", F.floor(F.col("cm") / 12).cast("int"), (F.col("cm") % 12 + 1).cast("int"))
    return filled.select(
        label.alias("cohort"), F.col("month_offset").cast("int"), F.col("cohort_size").cast("bigint"),
        F.col("revenue").cast("double").alias("revenue"),
        rnd(F.sum("revenue").over(running).cast("double") / F.col("cohort_size"), 2).alias("cumulative_revenue_per_customer"))
