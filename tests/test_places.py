"""Edges of the map queries, column profiles, histories and the order dimensions are browsed in."""

import os

from compare import bag
from precinct import jobs
from precinct.operators.relational import with_next
from precinct.operators.stats import profile_columns
from precinct.plans import places
from precinct.plans.staging import stage_incidents
from precinct.session import prepare_session
from rows import raw


def burglary(number, date, x="1000", y="5000"):
    return {"ID": str(number), "Primary_Type": "BURGLARY", "Date": date, "X_Coordinate": x, "Y_Coordinate": y}


def test_near_repeats_at_the_limits_of_distance_and_time(spark):
    prepare_session(spark)
    stg = stage_incidents(raw(
        spark,
        burglary(1, "2016-03-01 00:00:00"),
        burglary(2, "2016-03-31 00:00:00", x="2000"),                      # exactly 720 hours and 1,000 feet
        burglary(3, "2016-03-31 00:00:01", x="1600", y="5800"),            # a second too late for 1; exactly 1,000 feet
        burglary(4, "2016-03-31 00:00:00", x="2000.000000001"),            # the moment of 2; too far from 1
        burglary(2, "2016-03-31 00:00:00", x="2000"),                      # repeated
        burglary(5, "2016-03-31 00:00:00", x="0"),
    ))
    found = {r.crime_id: (r.n_near, str(r.last_near_at)) for r in places.near_repeats(stg).collect()}
    assert found == {1: (0, "None"), 2: (1, "2016-03-01 00:00:00"), 3: (2, "2016-03-31 00:00:00"), 4: (0, "None")}


def test_a_single_cell_has_no_score(spark):
    prepare_session(spark)
    rows = places.hotspots(stage_incidents(raw(spark, {}, {"ID": "2"}, {"ID": "2"}))).collect()
    assert [tuple(r) for r in rows] == [(1176, 1900, 2, 2, None)]


def test_no_incidents_give_no_cells(spark):
    prepare_session(spark)
    assert places.hotspots(stage_incidents(raw(spark, {"X_Coordinate": None}))).collect() == []


def test_profile_of_empty_and_blank_columns(spark):
    df = spark.createDataFrame([("b", None), (" ", None), ("a", None), ("", None)], "x string, y boolean")
    found = {r.column_name: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert found == {"x": (4, 0, 2, 4, 0, 1, "", 1), "y": (4, 4, 0, 0, None, None, None, 0)}
    assert {tuple(r) for r in profile_columns(df.limit(0)).collect()} == {
        (c, 0, 0, 0, 0, None, None, None, 0) for c in ("x", "y")}


def test_next_value_across_partitions(spark):
    rows = [(k, v) for k in (1, 2, 3) for v in ([None, *range(400)] if k == 2 else [5])]
    found = {(r.k, r.v): r.n for r in with_next(spark.createDataFrame(rows, "k int, v int"), "k", "v", "n").collect()}
    assert found == {(k, v): (None if k != 2 or v == 399 else 0 if v is None else v + 1) for k, v in rows}


def test_dimensions_are_numbered_in_stored_order(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = jobs.dimensions_in_stored_order(spark, data_dir).collect()
    star = jobs.star_for(spark, data_dir)
    for name in ("dim_crime_type", "dim_location", "dim_case"):
        own = sorted((r for r in rows if r.model_name == name), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, star.tables()[name].count() + 1))
        sorts = [tuple((v is None, v or "") for v in (r.sort_1, r.sort_2, r.sort_3)) for r in own]
        assert sorts == sorted(sorts), name


def test_applying_the_feed_again_keeps_the_summary(spark, data_root):
    from precinct.plans import feed
    from precinct.sources.tables import read_incident_updates

    data_dir = os.path.join(data_root, "odd")
    updates = read_incident_updates(spark, data_dir)
    once = jobs.refresh_daily_summary(spark, data_dir)
    again = feed.refreshed_summary(once, feed.upsert_incident_updates(jobs.staged(spark, data_dir), updates), updates)
    assert bag(once.drop("refreshed").collect()) == bag(again.drop("refreshed").collect())
