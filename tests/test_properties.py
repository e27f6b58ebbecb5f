"""Properties of the star on the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from precinct import jobs

ROLLUPS = [
    "incidents_by_year_category", "incidents_by_month", "incidents_by_district", "incidents_by_ward",
    "incidents_by_location_category", "incidents_by_severity_year", "incidents_by_day_of_week",
    "incidents_by_hour_of_day", "arrest_rate_by_crime_type", "weekend_vs_weekday_by_category",
    "monthly_trend_by_district",
]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_exact_lookup_gives_one_fact_row_per_valid_record(spark, odd):
    fact = jobs.build_fact_incidents_exact_location(spark, odd)
    valid = jobs.staged(spark, odd).where(F.col("data_quality_flag") == "VALID")
    assert fact.count() == valid.count()
    assert fact.where(F.col("location_key").isNull()).count() == 0


@pytest.mark.parametrize("name", ROLLUPS)
def test_rollups_preserve_fact_totals(spark, odd, name):
    totals = jobs.star_for(spark, odd).fact.agg(F.sum("incident_count"), F.sum("arrest_count")).first()
    got = getattr(jobs, name)(spark, odd).agg(F.sum("incidents"), F.sum("arrests")).first()
    assert tuple(got) == tuple(totals)


def test_case_rollup_counts_each_version(spark, odd):
    star = jobs.star_for(spark, odd)
    per_key = star.dim_case.groupBy("case_key").agg(F.count(F.lit(1)).alias("versions"))
    expected = star.fact.join(per_key, "case_key", "left").agg(
        F.sum(F.coalesce(F.col("versions"), F.lit(1)))).first()[0]
    got = jobs.incidents_by_case_classification(spark, odd).agg(F.sum("incidents")).first()[0]
    assert got == expected


def test_location_keys_are_one_to_n(spark, odd):
    keys = [r.location_key for r in jobs.build_dim_location(spark, odd).select("location_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
