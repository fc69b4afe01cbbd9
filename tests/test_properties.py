"""Property tests: scores follow the rank formula on random tables and do not depend on
partitioning; segment counts add up; no batch job evaluates Python."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators import rfm
from marketlens.plans import analytics_jobs, event_jobs, ingest_jobs, kpi_jobs, rfm_jobs

rows_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 40), st.integers(0, 400)), min_size=2, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_rank_scores_follow_formula(spark, rows):
    data = [(f"k{i:03d}", f, m, r) for i, (f, m, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "customer_id string, frequency long, monetary long, recency int")
    try:
        got = {r.customer_id: (r.f_score, r.m_score) for r in rfm.rfm_score(df).collect()}
    except rfm.ScoringError:
        return  # coinciding recency edges: scoring is undefined for this table
    n = len(data)
    for col, idx in ((1, 0), (2, 1)):
        for rank, row in enumerate(sorted(data, key=lambda x: (x[col], x[0])), 1):
            assert got[row[0]][idx] == max(1, math.ceil(5 * (rank - 1) / (n - 1)))


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    values = rfm_jobs.customer_values(spark, sf001)
    a = sorted(map(tuple, rfm.output_columns(rfm.rfm_score(values.repartition(1))).collect()))
    b = sorted(map(tuple, rfm.output_columns(rfm.rfm_score(values.repartition(13, "monetary"))).collect()))
    assert a == b
    summary = rfm.segment_summary(rfm.rfm_score(values)).collect()
    assert sum(r.customer_count for r in summary) == values.count()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_batch_jobs_run_no_python(spark, sf0001):
    skip = {"lead_conversion_propensity_job", "customer_churn_prediction_job", "rfm_kmeans_segments_job",
            "markov_channel_attribution_job", "snapshot_json_job", "marketing_store_open_job",
            "campaigns_upsert_job", "leads_upsert_job", "events_append_job", "sql_parameterized_job"}
    for module in (rfm_jobs, kpi_jobs, event_jobs, ingest_jobs, analytics_jobs):
        for name in dir(module):
            if name.endswith("_job") and name not in skip:
                plan = getattr(module, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
                assert not any(node in plan for node in PYTHON_NODES), name
