"""Reports against their reference SQL run by DuckDB on the same tables."""

import pytest

from conftest import data_dir
from grantflow import jobs
from grantflow.plans.sql import available, read_sql
from helpers import duck, same_rows


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, name):
    folder = data_dir("sf0.01")
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(read_sql(name))
    cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert got.columns == cols
    same_rows(got.collect(), exp_rows)


@pytest.mark.parametrize("name", available())
def test_report_on_odd_rows(spark, name):
    folder = data_dir("odd")
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(read_sql(name)).fetchall()
    same_rows(got.collect(), expected)
