"""Every job that has reference SQL returns the same bag of rows as DuckDB."""

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import tables_dir
from tradelens.plans import jobs
from tradelens.plans.sql import available, reference_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if hasattr(jobs, n)])
def test_job_matches_reference_sql(spark, name, scale):
    job = getattr(jobs, name)
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), reference_sql(name), folder)
