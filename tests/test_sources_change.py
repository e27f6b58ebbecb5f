"""Sources stored in other layouts, reloaded, or holding values and headers that must not pass."""

import os
from datetime import datetime

import pytest
from compare import bag
from pyspark.sql import functions as F

from precinct import jobs
from precinct.operators.quality import Check, check_suite
from precinct.plans.staging import stage_incidents
from precinct.sources import csv_lines
from precinct.sources.csv_files import read_csv_extract
from precinct.sources.tables import RAW_COLUMNS, RAW_SCHEMA

STREAMED = ["raw_incidents", "incident_updates", "incident_arrivals"]


def store(spark, data_root, folder, parts):
    """The streamed tables as folders of ``parts`` files each."""
    for name in STREAMED:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def layouts(spark, data_root, tmp_path_factory):
    # 120 files are more than one micro-batch takes.
    return [store(spark, data_root, str(tmp_path_factory.mktemp("layout")), n) for n in (3, 120)]


@pytest.mark.parametrize("query", ["stream_stage_incidents", "stream_quality_flag_counts", "stream_upsert_incident_updates",
                                   "windowed_daily_counts_late_data"])
def test_streams_do_not_depend_on_the_layout(spark, data_root, layouts, query):
    run = getattr(jobs, query)
    wanted = bag(run(spark, f"{data_root}/sf0.001").collect())
    assert len(wanted) > 1
    for folder in layouts:
        assert bag(run(spark, folder).collect()) == wanted


def test_streams_equal_their_batch_jobs(spark, layouts):
    pairs = [("stream_stage_incidents", "stage_incidents"), ("stream_upsert_incident_updates", "upsert_incident_updates")]
    for stream, batch in pairs:
        assert bag(getattr(jobs, stream)(spark, layouts[0]).collect()) == bag(getattr(jobs, batch)(spark, layouts[0]).collect())


def test_a_stream_called_again_adds_nothing(spark, layouts):
    first = jobs.stream_stage_incidents(spark, layouts[0], run_id="again").count()
    assert jobs.stream_stage_incidents(spark, layouts[0], run_id="again").count() == first


def test_late_records_are_judged_by_their_own_times(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/incident_arrivals.parquet")
    staged = stage_incidents(rows, keep=["arrived_at"]).where("incident_date is not null").toPandas()
    timely = staged[(staged.arrived_at - staged.incident_datetime).dt.total_seconds() <= 30 * 86400]
    found = {r["incident_date"]: r["incidents"] for r in jobs.windowed_daily_counts_late_data(spark, f"{data_root}/sf0.001").collect()}
    assert found == timely.groupby("incident_date").size().to_dict() and sum(found.values()) < len(staged)


def test_a_reloaded_source_is_noticed(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_incidents.parquet")
    def counts():
        staged = jobs.quality_flag_summary(spark, scratch).agg(F.sum("n_rows")).first()[0]
        return staged, jobs.incidents_by_month(spark, scratch).agg(F.sum("incidents")).first()[0]

    raw.where("ID % 2 = 0").write.parquet(f"{scratch}/raw_incidents.parquet")
    before = counts()
    raw.write.mode("overwrite").parquet(f"{scratch}/raw_incidents.parquet")
    after = counts()
    assert after[0] == stage_incidents(raw).count() and after[0] > before[0] and after[1] > before[1]


@pytest.mark.parametrize("year", ["2014", None, "2016"])
def test_a_bad_value_fails_staging_in_any_year(spark, year):
    def row(**values):
        return spark.createDataFrame([tuple(values.get(f.name) for f in RAW_SCHEMA.fields)], RAW_SCHEMA)

    with pytest.raises(Exception, match="cannot convert Latitude: 'abc'"):
        stage_incidents(row(ID="1", Year=year, Latitude="abc")).collect()
    assert stage_incidents(row(ID=None, Year=year, Latitude="abc")).count() == 0
    assert stage_incidents(row(ID="1", Year="2014", Latitude="1.5")).count() == 0


def extract(spark, header, *lines, name="a.csv"):
    return spark.createDataFrame([(name, i, x) for i, x in enumerate([header, *lines], 1)], "file_name string, line_number long, line string")


def test_a_header_without_a_column_is_malformed(spark):
    header = ",".join(c.replace("_", " ") for c in RAW_COLUMNS if c != "Arrest")
    lines = extract(spark, header, "," * 20)
    assert csv_lines.malformed_lines(lines).where("line_number = 1").count() == 1
    assert csv_lines.accepted_records(lines).count() == 0


def test_line_breaks_inside_quotes_are_kept(spark):
    header = ",".join(c.replace("_", " ") for c in RAW_COLUMNS)
    text = 'a\rb\u0085c\nd "e"'
    fields = ['"' + text.replace('"', '""') + '"' if c == "Description" else "" for c in RAW_COLUMNS]
    (row,) = csv_lines.accepted_records(extract(spark, header, ",".join(fields))).collect()
    assert row["Description"] == text


def test_csv_files_with_other_headers_fail(spark, scratch):
    for i, names in enumerate((["ID", "Block"], ["Block", "ID"])):
        with open(os.path.join(scratch, f"{i}.csv"), "w") as f:
            f.write(",".join(names) + "\n" + ",".join(f"{n} {i}" for n in names) + "\n")
    with pytest.raises(Exception, match="CSV|header"):
        read_csv_extract(spark, scratch, ["ID", "Block"], []).collect()


def test_a_build_resumes_and_takes_layers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    run = f"resume-{datetime.now():%H%M%S%f}"
    staged = jobs.build_warehouse(spark, folder, run, ["staging"]).collect()
    assert [r["model_name"] for r in staged] == ["stg_incidents"]
    with pytest.raises(ValueError, match="needs stored staging and dimensions"):
        jobs.build_warehouse(spark, folder, run, ["fact"])
    jobs.build_warehouse(spark, folder, run, ["dimensions"])
    assert bag(jobs.build_warehouse(spark, folder, run).collect()) == bag(jobs.build_warehouse(spark, folder).collect())


def test_checks_by_model_and_kind(spark):
    tables = {"a": spark.createDataFrame([(1,), (1,), (None,)], "x int"), "b": spark.createDataFrame([(None,)], "x int")}
    checks = [Check(1, "a", "x", "unique"), Check(2, "a", "x", "not_null"), Check(3, "b", "x", "not_null")]
    def ids(**chosen):
        return sorted(r["rule_id"] for r in check_suite(spark, tables, checks, **chosen).collect())

    assert (ids(), ids(model="a"), ids(kind="not_null"), ids(model="a", kind="not_null"), ids(model="c")) == ([1, 2, 3], [1, 2], [2, 3], [2], [])


def test_small_districts_are_estimated_within_five_percent(spark, monkeypatch):
    rows = spark.range(45_000).select((F.col("id") % 3000).cast("string").alias("district"), F.concat(F.lit("J"), "id").alias("case_number"))
    monkeypatch.setattr(jobs, "staged", lambda *_: rows)
    worst = jobs.approx_distinct_cases_by_district(spark, "").agg(F.max(F.abs(F.col("distinct_cases") - 15))).first()[0]
    assert worst <= 0.05 * 15
