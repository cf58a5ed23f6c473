"""Each job with reference SQL gives the same rows as the SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from civic_reports.plans import jobs, reference_sql
from compare import diff, duckdb_result

def job_for(name):
    return getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = job_for(name)(spark, base).toPandas()
    want = duckdb_result(base, reference_sql.QUERIES[name])
    assert set(got.columns) == set(want.columns)
    problem = diff(got, want, list(got.columns))
    assert problem is None, problem
