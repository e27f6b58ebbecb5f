"""Stored builds: layered, resumable, swapped in whole; plans stay distributed."""

import os

import pytest
from pyspark.sql import functions as F

from compare import bag
from precinct import jobs
from precinct.plans.warehouse import DIMENSION_SORT, build_report, build_tables
from precinct.session import prepare_session
from precinct.sources.storage import Warehouse, stored_positions
from precinct.sources.tables import read_raw_incidents
from rows import raw


def _files(path):
    return sorted(os.listdir(path.replace("file:", "")))


def test_interrupted_build_resumes_with_same_tables(spark, data_root, scratch):
    prepare_session(spark)
    raw = read_raw_incidents(spark, os.path.join(data_root, "sf0.001"))
    resumed = Warehouse(spark, scratch + "/a", run_id="r1")
    build_tables(spark, raw, resumed, layers=["staging"])
    staging_files = _files(resumed.location("staging", "stg_incidents"))
    star = build_tables(spark, raw, resumed)  # the restart: staging is kept, the rest is built
    assert _files(resumed.location("staging", "stg_incidents")) == staging_files
    fresh = build_tables(spark, raw, Warehouse(spark, scratch + "/b", run_id="r2"))
    for name, df in star.tables().items():
        assert bag(df.collect()) == bag(fresh.tables()[name].collect()), name
    report = {r.model_name: r.row_count for r in build_report(spark, star).collect()}
    assert report["dim_date"] == 7669 and set(report) == set(star.tables())
    assert spark.table("dw.fact_incidents").count() == star.fact.count()


def test_layer_selection_reads_earlier_layers_from_storage(spark, data_root, scratch):
    prepare_session(spark)
    raw = read_raw_incidents(spark, os.path.join(data_root, "sf0.001"))
    wh = Warehouse(spark, scratch, run_id="r")
    build_tables(spark, raw, wh, layers=["staging", "dimensions"])
    star = build_tables(spark, None, wh, layers=["fact"])
    assert star.fact.count() > 0


def test_dimensions_are_stored_in_order_with_null_last(spark, data_root, scratch):
    prepare_session(spark)
    raw = read_raw_incidents(spark, os.path.join(data_root, "odd"))
    star = build_tables(spark, raw, Warehouse(spark, scratch, run_id="sorted"), layers=["staging", "dimensions"])
    for table, columns in DIMENSION_SORT.items():
        files = sorted(star.tables()[table].inputFiles())
        rows = [tuple(r) for f in files for r in spark.read.parquet(f).select(*columns).collect()]
        assert rows == sorted(rows, key=lambda row: [(v is None, 0 if v is None else v) for v in row]), table
    assert star.location_keys.count() == star.dim_location.count()


def test_clustered_fact_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    stored = jobs.write_clustered_fact(spark, data_dir)
    fact = jobs.star_for(spark, data_dir).fact
    assert stored.schema == fact.schema
    assert bag(stored.collect()) == bag(fact.collect())
    folders = {os.path.basename(os.path.dirname(p)) for p in stored.inputFiles()}
    assert all(f.startswith("incident_year=") for f in folders)


PYTHON_OR_PAIRS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", [
    "build_fact_incidents_exact_location", "star_join_incidents", "incidents_by_year_category",
    "monthly_trend_by_district", "upsert_incident_updates", "load_audit", "update_batch_summary",
    "ingest_csv_extract", "validate_raw_incidents", "latest_incident_versions", "run_quality_checks",
])
def test_plans_have_no_python_rows_or_pair_products(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in PYTHON_OR_PAIRS), plan


def test_staging_filter_reaches_the_scan(spark, data_root):
    plan = jobs.stage_incidents(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ID)]" in plan


def test_bucketed_staging_is_read_without_a_shuffle(spark, data_root, scratch):
    from precinct.plans.warehouse import STAGING_BUCKETS_CONF
    prepare_session(spark)
    raw = read_raw_incidents(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set(STAGING_BUCKETS_CONF, "4")
    try:
        stg = build_tables(spark, raw, Warehouse(spark, scratch, run_id="b"), layers=["staging"]).stg
    finally:
        spark.conf.unset(STAGING_BUCKETS_CONF)
    plan = stg.groupBy("crime_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan, plan
    assert bag(stg.collect()) == bag(jobs.stage_incidents(spark, os.path.join(data_root, "sf0.001")).collect())


def test_quality_report_on_built_warehouse(spark, data_root):
    report = jobs.run_quality_checks(spark, os.path.join(data_root, "sf0.001"))
    rows = report.collect()
    assert len(rows) == 23 and {r.status for r in rows} <= {"pass", "fail"}
    by_rule = {(r.model_name, r.column_name, r.check_kind): r.failures for r in rows}
    assert by_rule[("dim_date", "date_key", "unique")] == 0
    assert by_rule[("stg_incidents", "crime_id", "unique")] == \
        jobs.check_unique(spark, os.path.join(data_root, "sf0.001")).count()
    assert report.where(F.col("failures") > 0).where(F.col("status") != "fail").count() == 0


def test_clustered_files_are_sorted_within(spark, data_root):
    import pyarrow.parquet as pq

    stored = jobs.write_clustered_fact(spark, os.path.join(data_root, "sf0.01"))
    files = stored.inputFiles()
    assert files
    for f in files:
        t = pq.read_table(f.replace("file:", ""), columns=["incident_date_key", "crime_type_key", "location_key"])
        keys = list(zip(*(t.column(c).to_pylist() for c in t.column_names)))
        ordered = sorted(keys, key=lambda k: tuple((v is not None, v) for v in k))
        assert keys == ordered, f


def test_swap_keeps_old_readers_and_shows_new_copy(spark, scratch):
    wh = Warehouse(spark, scratch, run_id="one")
    first = wh.publish(spark.range(3), "swaptest", "t")
    held = spark.table("swaptest.t")
    assert held.count() == 3
    Warehouse(spark, scratch, run_id="two").publish(spark.range(5), "swaptest", "t")
    assert held.count() == 3 and first.count() == 3
    assert spark.table("swaptest.t").count() == 5


@pytest.mark.parametrize("name", ["incidents_by_year_category", "monthly_trend_by_district", "star_join_incidents",
                                  "top_crime_types_per_year", "check_unique", "latest_incident_versions"])
def test_dashboard_queries_read_stored_tables_not_raw_text(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "raw_incidents.parquet" not in plan and "try_cast" not in plan, plan


def _invented_source(spark, scratch):
    """A source made up for the test: repeated records, and places that differ only where coordinates are missing."""
    half = [{"ID": str(i), "Case_Number": f"C{i % 7}", "Longitude": None, "Latitude": f"41.{i:09d}", "Beat": str(i % 3)} for i in range(60)]
    whole = [{"ID": str(i), "Case_Number": None if i % 9 == 0 else f"C{i}", "Beat": str(i % 5), "Description": f"D{i % 4}"} for i in range(50, 160)]
    raw(spark, *half, *whole).write.parquet(scratch + "/raw_incidents.parquet")
    return scratch


def test_duplicate_keys_are_found_without_storing_the_fact(spark, scratch):
    d = _invented_source(spark, scratch)
    found = bag(jobs.fact_duplicate_incident_keys(spark, d).collect())
    assert not os.path.exists(jobs.warehouse(spark, d).root + "/dw/fact_incidents")
    held = jobs.star_for(spark, d).fact.groupBy("incident_key").count().where("count > 1")
    assert found == bag(held.collect()) and len(found) >= 10
    assert bag(jobs.fact_duplicate_incident_keys(spark, d).collect()) == found


def test_clustered_fact_is_the_only_copy_written(spark, scratch):
    d = _invented_source(spark, scratch)
    rows = bag(jobs.write_clustered_fact(spark, d).collect())
    assert not os.path.exists(jobs.warehouse(spark, d).root + "/dw/fact_incidents")
    assert rows == bag(jobs.star_for(spark, d).fact.collect())


def test_positions_come_from_the_stored_order(spark, scratch):
    d = _invented_source(spark, scratch)
    listed = jobs.dimensions_in_stored_order(spark, d)
    assert not os.path.exists(jobs.warehouse(spark, d).root + "/dw/fact_incidents")
    assert "rangepartitioning" not in listed._jdf.queryExecution().toString()
    rows = sorted(listed.collect())
    star = jobs.star_for(spark, d)
    for name in ("dim_crime_type", "dim_location", "dim_case"):
        own = [r for r in rows if r.model_name == name]
        assert [r.position for r in own] == list(range(1, star.tables()[name].count() + 1))
        order = [tuple((v is None, v or "") for v in (r.sort_1, r.sort_2, r.sort_3)) for r in own]
        assert order == sorted(order)


def test_positions_over_several_files(spark, scratch):
    df = spark.range(1000).selectExpr("nullif(id % 300, 7) as a", "id as b")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    df.repartitionByRange(7, *order).sortWithinPartitions(*order).write.parquet(scratch + "/t")
    rows = stored_positions(spark.read.parquet(scratch + "/t"), order, "place").orderBy("place").collect()
    wanted = sorted(((None if i % 300 == 7 else i % 300, i) for i in range(1000)), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert [tuple(r) for r in rows] == [(*r, n) for n, r in enumerate(wanted, 1)]
    assert len(os.listdir(scratch + "/t")) > 7
