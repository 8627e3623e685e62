"""Every job with a stated expected result matches it on the sample and odd tables."""

import os

import pytest

from txnlake.plans import jobs
from txnlake.plans.expected_sql import EXPECTED_SQL

from .compare import diff, duckdb_rows, spark_rows


def _job(name):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, data_root, scale, name):
    source = os.path.join(data_root, scale)
    got = spark_rows(_job(name)(spark, source))
    want = duckdb_rows(EXPECTED_SQL[name], source)
    assert diff(got, want) is None, diff(got, want)
