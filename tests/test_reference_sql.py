"""Every job with a reference statement returns the same rows as DuckDB, at sf0.01 and
on the odd table set (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import analytics_jobs, event_jobs, ingest_jobs, kpi_jobs, outreach_jobs, rfm_jobs, spend_jobs
from marketlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duckdb_over

JOBS = {}
for module in (rfm_jobs, kpi_jobs, event_jobs, ingest_jobs, analytics_jobs, spend_jobs, outreach_jobs):
    for attr in dir(module):
        if attr.endswith("_job"):
            JOBS[attr[: -len("_job")]] = getattr(module, attr)
JOBS["transactions_clean"] = rfm_jobs.transactions

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duckdb_over(os.path.join(data_root, s)) for s in SETS if os.path.isdir(os.path.join(data_root, s))}


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, connections, table_set, name):
    if table_set not in connections:
        pytest.skip(f"no {table_set} tables")
    assert_same(JOBS[name](spark, os.path.join(data_root, table_set)), connections[table_set], REFERENCE_SQL[name])
