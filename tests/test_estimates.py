"""Queries without oracle SQL, checked against exact brute-force computations."""

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import bag
from precinct import jobs
from precinct.functions.labels import crime_category

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_case_estimates_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    est = {r.district: r.distinct_cases for r in jobs.approx_distinct_cases_by_district(spark, d).collect()}
    stg = jobs.staged(spark, d)
    exact = {r.district: r.n for r in stg.groupBy(F.coalesce("district", F.lit("-1")).alias("district"))
             .agg(F.countDistinct("case_number").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_quantiles_are_within_rank_tolerance(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.crime_category: r for r in jobs.approx_update_lag_quantiles(spark, d).collect()}
    stg = jobs.staged(spark, d).where(F.col("incident_datetime").isNotNull() & F.col("last_updated_at").isNotNull())
    lag = (F.unix_timestamp("last_updated_at") - F.unix_timestamp("incident_datetime")) / 3600.0
    lags = {}
    for r in stg.select(crime_category("primary_crime_type").alias("c"), lag.alias("l")).collect():
        lags.setdefault(r.c, []).append(r.l)
    assert set(got) == set(lags)
    for cat, values in lags.items():
        values.sort()
        n = len(values)
        assert got[cat].n_rows == n
        for q, value in ((0.5, got[cat].p50_lag_hours), (0.9, got[cat].p90_lag_hours), (0.99, got[cat].p99_lag_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (cat, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_versions_pick_a_newest_row_per_record(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = jobs.latest_incident_versions(spark, d).collect()
    stg = jobs.staged(spark, d)
    assert len(got) == len({r.crime_id for r in got}) == stg.select("crime_id").distinct().count()
    staged_rows = bag(stg.collect())
    newest = {r.crime_id: r.t for r in stg.groupBy("crime_id").agg(F.max("last_updated_at").alias("t")).collect()}
    for r in got:
        assert bag([r]) - staged_rows == bag([])
        assert r.last_updated_at == newest[r.crime_id]


def test_union_keeps_every_row(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    union = jobs.union_extracts(spark, d)
    loaded = jobs.ingest_csv_extract(spark, d)
    assert union.count() == jobs.raw_incidents(spark, d).count() + loaded.count()
    assert union.columns == loaded.columns
    bad_files = {r.file_name for r in jobs.quarantine_malformed_lines(spark, d).collect()}
    assert bad_files  # the extract holds malformed lines on purpose


def test_table_stats_count_stored_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    stats = jobs.table_stats(spark, d).collect()
    counts = {r.model_name: r.row_count for r in jobs.build_report(spark, jobs.star_for(spark, d)).collect()}
    assert {r.table_name: r.row_count for r in stats} == counts
    sizes = [r.size_mb for r in stats]
    assert sizes == sorted(sizes, reverse=True)
