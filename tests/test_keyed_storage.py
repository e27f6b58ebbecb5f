"""Lasting keys, upserts that leave files alone, and totals of the past."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import bag
from precinct.plans.feed import totals_as_known
from precinct.plans.staging import stage_incidents
from precinct.sources import keyed_table
from precinct.sources.keyed_table import KeyedTable
from precinct.sources.registry import KeyRegistry
from precinct.sources.storage import grid_write, read_grid
from rows import raw


def test_an_upsert_keeps_files_without_an_updated_key(spark, scratch):
    rng = random.Random(1)
    rows = [(rng.randrange(0, 20_000, 2), f"v{i}") for i in range(6000)] + [(7000, "hot")] * 3000 + [(None, "none")]
    table = KeyedTable(spark, scratch + "/t", "k", rows_per_file=300)
    table.create(spark.createDataFrame(rows, "k long, v string").repartition(5))
    before = {r["file"]: (r["low"], r["high"]) for r in table.manifest().collect()}
    assert len(before) >= 20 and bag(table.read().collect()) == bag(rows)
    # Keys 2 to 40 and 7000 are there; odd ones are new, and lie in the ranges of other files.
    known = {k for k, _ in rows}
    updates = [(k, "new") for k in (*(k for k in range(2, 42, 2) if k in known), 7000, 12_001, 15_003)] + [(7000, "twice")]
    wanted = [r for r in rows if r[0] not in {k for k, _ in updates}] + updates
    changed = spark.createDataFrame(updates, "k long, v string")
    touched = table.upsert(changed)
    needed = {f for f, (low, high) in before.items() if low is not None and (low <= 40 or low <= 7000 <= high)}
    assert needed <= set(touched) and len(touched) <= len(needed) + 1 < len(before)
    assert set(before) - set(touched) <= {r["file"] for r in table.manifest().collect()}
    assert bag(table.read().collect()) == bag(wanted)
    table.upsert(changed)
    table.create(changed)                       # the table is there already
    assert bag(table.read().collect()) == bag(wanted)


@pytest.mark.parametrize("most_sent", [2, 2_000_000])
def test_an_upsert_sorts_only_new_rows_anew(spark, scratch, monkeypatch, most_sent):
    monkeypatch.setattr(keyed_table, "MOST_KEYS_SENT", most_sent)
    table = KeyedTable(spark, scratch + "/t", "k", rows_per_file=500)
    table.create(spark.range(5000).selectExpr("id as k", "'old' as v"))
    moved, in_ranges = [], table._in_ranges
    monkeypatch.setattr(table, "_in_ranges", lambda rows, count: moved.append(rows.count()) or in_ranges(rows, count))
    for first, v in enumerate("ab"):            # every old file holds an updated key
        touched = table.upsert(spark.range(first, 5002, 100).selectExpr("id as k", f"'{v}' as v"))
        assert len(touched) >= 10
    assert bag(table.read().groupBy("v").count().collect()) == bag([("old", 4900), ("a", 51), ("b", 51)])
    assert table.manifest().agg(F.sum("n_rows")).first()[0] == 5002
    if most_sent > 51:
        assert max(moved) <= 102


def test_a_stopped_upsert_is_not_seen(spark, scratch):
    table = KeyedTable(spark, scratch + "/t", "k", rows_per_file=10)
    table.create(spark.range(100).selectExpr("id as k", "'old' as v"))
    # What a stop leaves behind: a manifest folder without its completion marker.
    half = Path(scratch, "t", "manifest-000001")
    half.mkdir()
    (half / "part-0.parquet").write_bytes(b"half")
    assert table.read().where("v = 'old'").count() == 100
    table.upsert(spark.range(5).selectExpr("id as k", "'new' as v"))
    assert bag(table.read().groupBy("v").count().collect()) == bag([("old", 95), ("new", 5)])


def test_keys_last(spark, scratch):
    def places(*names):
        return spark.createDataFrame([(n, "x") for n in names], "name string, kind string")

    registry = KeyRegistry(spark, scratch + "/r", ["name", "kind"], "key")
    assert registry.read() is None
    for _ in range(2):                          # the second time is a restart
        registry.add(places("m", "c", "m"))
        registry.add(places("z", "a", "c"))
        registry.add(places())
        registry.add(places("b"))
        assert bag(registry.read().select("key", "name").collect()) == bag([(1, "c"), (2, "m"), (3, "a"), (4, "z"), (5, "b")])


@pytest.mark.parametrize("moments", [[date(2020, 1, 1)], [date(2020, 3, 1), date(2019, 1, 1), date(2020, 2, 2), date(2020, 2, 2)]])
def test_totals_of_any_day(spark, moments):
    # Versions made up for the test: two records, one that changes its kind, and one whose first time is unknown.
    times = [None, datetime(2020, 1, 1), datetime(2020, 2, 2, 1)]
    rows = [(1, times[1], times[2], False, "THEFT", "STREET", False), (1, times[2], None, True, "THEFT", "STREET", True),
            (2, None, times[1], False, "NARCOTICS", None, None), (2, times[1], None, True, "ASSAULT", None, None)]
    history = spark.createDataFrame(rows, "crime_id int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
                                          "primary_crime_type string, location_description string, was_arrest_made boolean")
    kinds = {"THEFT": ("Property Crime", "Street/Public Area"), "NARCOTICS": ("Drug Related", "Other"), "ASSAULT": ("Violent Crime", "Other")}
    wanted = []
    for day in set(moments):
        at = datetime(day.year, day.month, day.day)
        for _, start, end, current, kind, _, arrest in rows:
            if (start is None or start <= at) and (end is None or end > at):
                wanted.append((day, *kinds[kind], 1, int(bool(arrest)), int(not current)))
    assert bag(totals_as_known(history, moments).collect()) == bag(wanted)


def test_a_filter_on_any_column_reads_few_files(spark, scratch):
    # Made up for the test: a date, a type of which one is hot and some are null, and a place; each filter alone must skip most files.
    df = spark.range(60_000).select(
        F.expr("cast(pmod(xxhash64(id, 1), 900) as int) as day"), F.expr("nullif('t' || floor(pow(pmod(xxhash64(id, 2), 1000) / 1000D, 2) * 40), 't3') as type"),
        F.expr("pmod(xxhash64(id, 3), 5000) as spot"), F.col("id").alias("place"))
    grid_write(df, scratch + "/out", ["day", "type", "spot"], 216)
    stored = read_grid(spark, scratch + "/out")
    assert stored.columns == df.columns and bag(stored.collect()) == bag(df.collect())
    for column in ("day", "type", "spot"):
        files = stored.groupBy(F.col("_metadata.file_path")).agg(F.min(column).alias("low"), F.max(column).alias("high")).collect()
        values = [r[0] for r in df.select(column).where(f"{column} is not null").distinct().orderBy(column).collect()]
        read = [sum(f["low"] is not None and f["low"] <= v <= f["high"] for f in files) for v in values]
        assert len(files) >= 150 and sum(read) / len(read) < 0.25 * len(files)
    plan = stored.where("spot = 7")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(spot), EqualTo(spot,7)]" in plan


@pytest.mark.parametrize("column", ["Ward", "Latitude", "Updated_On", "Date", "Year"])
def test_a_bad_value_fails_queries_that_do_not_read_it(spark, column):
    table = stage_incidents(raw(spark, {}, {column: "bad"}))
    with pytest.raises(PySparkException, match=f"cannot convert {column}: 'bad'"):
        table.groupBy("data_quality_flag").count().collect()
