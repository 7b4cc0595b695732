"""Every report with a SQL statement agrees with it, row for row, on two samples."""

import os

import pytest

from storepulse import jobs
from storepulse.oracles import oracle_sql

from tests.compare import assert_same_rows, duck

STATEMENTS = oracle_sql()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql(spark, data_root, sample, name):
    base = os.path.join(data_root, sample)
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, duck(base), STATEMENTS[name])
