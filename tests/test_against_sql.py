"""Check that each job with a reference SQL query returns the same schema and rows as that query."""

from __future__ import annotations

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from sealbook.catalog import JOBS, defining_sql
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if defining_sql(job)]
)
def test_job_matches_reference_sql(spark, source, name):
    expected = run_sql(source, defining_sql(JOBS[name]))
    actual = JOBS[name](spark, source)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected.to_pylist())
