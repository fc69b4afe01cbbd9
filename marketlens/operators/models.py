"""Learned scores: lead conversion propensity, customer churn, and k-means RFM clusters.

Features are built with DataFrame aggregations; the models are Spark ML
estimators (logistic regression) trained on the labelled rows outside a holdout
set, whose labels are never used.  Target encodings of high-cardinality keys
(campaign, email domain) are computed from training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timeparse import instant_micros, parse_created_time, utc_month
from marketlens.operators.events import EVENT_TYPES, typed_events
from marketlens.operators.joins import lookup_join
from marketlens.session import checkpoint_dir

SEED = 7


def holdout_flag(key: Column) -> Column:
    """Rows whose key ends in digit 0 or 1 form the holdout set."""
    return F.substring(key, -1, 1).isin("0", "1")


def _target_encode(train: DataFrame, full: DataFrame, key: str, label: str, prior_weight: float = 20.0) -> DataFrame:
    """Smoothed mean label per ``key`` from ``train`` rows, joined onto ``full``."""
    overall = train.agg(F.avg(label).alias("p")).collect()[0]["p"] or 0.0
    stats = train.groupBy(key).agg(F.sum(label).alias("_s"), F.count("*").alias("_n")).select(
        key, ((F.col("_s") + F.lit(prior_weight * overall)) / (F.col("_n") + F.lit(prior_weight))).alias(f"te_{key}"))
    return lookup_join(full, stats, key, "left").withColumn(f"te_{key}", F.coalesce(F.col(f"te_{key}"), F.lit(overall)))


def _fit_logistic(train: DataFrame, features: list[str], label: str, reg: float = 0.01):
    assembler = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_x", labelCol=label, maxIter=100, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def lead_features(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Per lead: creation month index, email domain, campaign, and counts of its
    distinct events per type (campaign, time and contact only - never stage,
    conversion or deal fields)."""
    counts = typed_events(events, ["lead_id", "event_type"]).filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        *[F.count(F.when(F.col("event_type") == t, True)).alias(f"n_{t}") for t in EVENT_TYPES],
        F.count("*").alias("n_events"))
    created = parse_created_time(F.col("created_at"))
    base = leads.select(
        "lead_id", "converted",
        F.coalesce(F.col("campaign_id"), F.lit("(none)")).alias("campaign_id"),
        F.coalesce(F.lower(F.substring_index(F.trim(F.col("email")), "@", -1)), F.lit("(none)")).alias("domain"),
        F.coalesce(F.year(F.to_date(utc_month(created), "yyyy-MM")) * 12 + F.month(F.to_date(utc_month(created),
                   "yyyy-MM")), F.lit(0)).cast("double").alias("month_index"),
        created.isNull().cast("double").alias("bad_created"),
    )
    out = base.join(counts, "lead_id", "left")
    return out.fillna(0, subset=[f"n_{t}" for t in EVENT_TYPES] + ["n_events"])


def _kept(rows: DataFrame) -> DataFrame:
    """``rows`` written once for several passes; unlike a cache, later queries never see it."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def lead_conversion_propensity(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Probability of conversion for every lead, from a logistic regression trained on
    labelled leads outside the holdout (lead ids ending in 0 or 1)."""
    counts = ["n_events"] + [f"n_{t}" for t in EVENT_TYPES]
    feats = lead_features(leads, events).withColumn("_hold", holdout_flag(F.col("lead_id"))).withColumns(
        {c: F.log1p(F.col(c).cast("double")) for c in counts})
    labelled = feats.filter(~F.col("_hold") & F.col("converted").isin(0, 1)).withColumn(
        "label", F.col("converted").cast("double"))
    feats = _target_encode(labelled, feats, "campaign_id", "label", prior_weight=200.0)
    labelled = _target_encode(labelled, labelled, "campaign_id", "label", prior_weight=200.0)
    cols = ["te_campaign_id", "month_index", "bad_created"] + counts
    model = _fit_logistic(_kept(labelled), cols, "label")
    scored = model.transform(feats)
    return scored.select("lead_id", vector_to_array("probability")[1].alias("propensity"))


def churn_features(transactions: DataFrame, cutoff: str, horizon_end: str) -> DataFrame:
    """Per customer with a transaction before ``cutoff``: history features before the
    cutoff and ``churned`` (no transaction from the cutoff to ``horizon_end``)."""
    cut, end = instant_micros(cutoff), instant_micros(horizon_end)
    t = transactions.withColumn("_us", F.unix_micros("transaction_date"))
    day = 86_400_000_000
    before = F.col("_us") < F.lit(cut)
    agg = t.groupBy("customer_id").agg(
        F.count(F.when(before, True)).alias("n_before"),
        F.max(F.when(before, F.col("_us"))).alias("last_us"),
        F.min(F.when(before, F.col("_us"))).alias("first_us"),
        F.sum(F.when(before, F.col("amount"))).cast("double").alias("spend"),
        F.count(F.when(before & (F.col("_us") >= F.lit(cut - 90 * day)), True)).alias("n_90d"),
        F.count(F.when(before & (F.col("_us") >= F.lit(cut - 30 * day)), True)).alias("n_30d"),
        F.countDistinct(F.when(before, F.col("store"))).alias("stores"),
        F.count(F.when((F.col("_us") >= F.lit(cut)) & (F.col("_us") < F.lit(end)), True)).alias("n_after"),
    ).filter(F.col("n_before") > 0)
    return agg.select(
        "customer_id",
        ((F.lit(cut) - F.col("last_us")) / F.lit(float(day))).alias("recency_days"),
        ((F.lit(cut) - F.col("first_us")) / F.lit(float(day))).alias("tenure_days"),
        F.col("n_before").cast("double").alias("frequency"),
        F.log1p(F.greatest(F.coalesce(F.col("spend"), F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        F.col("n_90d").cast("double"), F.col("n_30d").cast("double"), F.col("stores").cast("double"),
        (F.col("n_after") == 0).cast("double").alias("churned"),
    )


def customer_churn(transactions: DataFrame, cutoff: str = "2024-10-01T00:00:00Z",
                   horizon_end: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Probability that each customer with earlier purchases buys nothing in the
    quarter after ``cutoff``; trained outside the holdout (ids ending in 0 or 1)."""
    feats = churn_features(transactions, cutoff, horizon_end).withColumn("_hold", holdout_flag(F.col("customer_id")))
    # recency and recent activity carry the signal; more history features only add noise
    cols = ["recency_days", "n_90d", "frequency"]
    feats = feats.withColumns({c: F.log1p(F.col(c)) for c in cols})
    model = _fit_logistic(_kept(feats.filter(~F.col("_hold"))), cols, "churned", reg=1.0)
    return model.transform(feats).select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def _nearest(features: list[str], centroids: list[list[float]]) -> Column:
    dists = [
        sum(((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)), F.lit(0.0)) for c in centroids
    ]
    best, best_d = F.lit(0), dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def kmeans_fixed_point(points: DataFrame, features: list[str], k: int = 5) -> DataFrame:
    """Assign ``cluster`` by k-means iterated to an exact fixed point: every point sits
    in its nearest centroid's cluster and every centroid is its members' mean.

    Spark ML's k-means|| gives the start; Lloyd rounds then repeat until no point
    changes cluster.  Means come from exact decimal sums, so they don't depend on the order
    of summation and the rounds come to an end.  Each round is one aggregate over the kept
    points and only ``k`` centroids reach the driver."""
    pts = _kept(points)
    start = KMeans(k=k, seed=SEED, featuresCol="_v", maxIter=50, tol=0.0).fit(
        VectorAssembler(inputCols=features, outputCol="_v").transform(pts))
    centroids = [list(map(float, c)) for c in start.clusterCenters()]
    assign = _nearest(features, centroids)
    exact = [F.sum(F.col(f).cast("decimal(28,18)")).alias(f) for f in features]
    while True:
        means = pts.groupBy(assign.alias("_c")).agg(F.count("*").alias("_n"), *exact).collect()
        new = [list(c) for c in centroids]
        for r in means:
            new[r["_c"]] = [float(r[f] / r["_n"]) for f in features]
        new_assign = _nearest(features, new)
        moved = not pts.filter(assign != new_assign).isEmpty()
        centroids, assign = new, new_assign
        if not moved:
            break
    return pts.withColumn("cluster", assign)


def rfm_kmeans(rfm: DataFrame, k: int = 5) -> DataFrame:
    """Cluster customers on standardised recency, ln(1 + frequency), ln(1 + monetary);
    clusters are numbered by ascending mean monetary of their members."""
    raw = rfm.select("customer_id", F.col("recency").cast("double").alias("r"),
                     F.log1p(F.col("frequency").cast("double")).alias("f"),
                     F.log1p(F.col("monetary").cast("double")).alias("m"),
                     F.col("monetary").cast("double").alias("monetary"))
    stats = raw.agg(*[x for c in "rfm" for x in (F.avg(c).alias(f"mu_{c}"), F.stddev_pop(c).alias(f"sd_{c}"))]
                    ).collect()[0]
    scaled = raw.select("customer_id", "monetary", *[
        ((F.col(c) - F.lit(stats[f"mu_{c}"])) / F.lit(stats[f"sd_{c}"] or 1.0)).alias(f"z{c}") for c in "rfm"])
    clustered = kmeans_fixed_point(scaled, ["zr", "zf", "zm"], k)
    order = clustered.groupBy("cluster").agg(F.avg("monetary").alias("mm")).collect()
    ranked = sorted(order, key=lambda r: (r["mm"], r["cluster"]))
    mapping = F.create_map(*[x for i, r in enumerate(ranked) for x in (F.lit(r["cluster"]), F.lit(i))])
    return clustered.select("customer_id", F.element_at(mapping, F.col("cluster")).cast("int").alias("cluster"))


def propensity_calibration(scores: DataFrame, leads: DataFrame, buckets: int = 10) -> DataFrame:
    """Per propensity decile of labelled holdout leads: leads, mean propensity and the
    observed conversion rate, to check that scores read as probabilities.

    Decile edges come from ``percentile_approx``, a mergeable summary, so no global
    sort runs in one task; ties at an edge fall into the lower decile."""
    held = scores.join(leads.select("lead_id", "converted"), "lead_id").filter(
        holdout_flag(F.col("lead_id")) & F.col("converted").isin(0, 1))
    probs = [i / buckets for i in range(1, buckets)]
    edges = held.agg(F.percentile_approx("propensity", probs, 10_000).alias("e")).collect()[0]["e"] or []
    decile = sum(((F.col("propensity") > F.lit(float(e))).cast("int") for e in edges), F.lit(0)) + 1
    return held.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("leads"), F.avg("propensity").alias("mean_propensity"),
        F.avg(F.col("converted").cast("double")).alias("conversion_rate"))
