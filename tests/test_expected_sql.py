"""Every job with expected-result SQL returns exactly what the SQL returns, in DuckDB."""

from __future__ import annotations

import os

import pytest

from dugout.plans import expected_sql, jobs
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_root

JOB_NAMES = expected_sql.names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_expected_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duck_rows(duck(tables_dir), expected_sql.query(name))
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
