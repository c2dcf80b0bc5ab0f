"""Each job with reference SQL returns exactly what that SQL returns on DuckDB."""

import os

import pytest

from tests.compare import assert_same, duck
from timeclerk.plans.catalog import JOBS
from timeclerk.plans.sql import available, reference_sql

WITH_SQL = [n for n in available() if n in JOBS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, folder, con, name):
    df = JOBS[name](spark, folder)
    assert_same(df, con, reference_sql(name), ordered=False)
