"""The command-line runner offers every query function."""

import inspect

from precinct import jobs
from precinct.__main__ import available


def test_runner_lists_every_query():
    names = set(available())
    assert {"build_warehouse", "incidents_by_year_category", "ingest_csv_extract"} <= names
    for name in names:
        params = list(inspect.signature(getattr(jobs, name)).parameters)
        assert params[:2] == ["spark", "data_dir"], name
