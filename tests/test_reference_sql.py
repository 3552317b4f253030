"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables (sf0.01, and the small tables with nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from reviewlens.plans import feature_jobs, ingest_jobs, prepare_jobs, scoring_jobs, stream_jobs, text_jobs
from reviewlens.plans.sql import oracle_queries
from tests.compare import assert_same, duckdb_result

MODULES = (text_jobs, prepare_jobs, feature_jobs, scoring_jobs, ingest_jobs, stream_jobs)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    expected = duckdb_result(oracle_queries()[name], root)
    assert_same(job(name)(spark, root), expected)
