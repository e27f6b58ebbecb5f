"""Every query with oracle SQL agrees with it, on the smallest tables and the odd ones."""

import os

import pytest

from compare import diff, duckdb_over
from precinct import jobs
from precinct.plans.oracles import ORACLES


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duckdb_over(os.path.join(data_root, name)) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle_sql(spark, data_root, connections, folder, name):
    data_dir = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, data_dir)
    problem = diff(result, connections[folder], ORACLES[name])
    assert problem is None, problem


def test_calendar_matches_oracle_sql(spark, connections):
    from precinct.plans.dimensions import dim_date
    from precinct.plans.oracles import DIM_DATE_SQL

    problem = diff(dim_date(spark), connections["sf0.001"], f"WITH {DIM_DATE_SQL} SELECT * FROM dim_date")
    assert problem is None, problem
