"""Staging, dimensions and fact on tiny hand-built tables with known answers."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from precinct.plans import dimensions as dims
from precinct.plans.fact import fact_incidents
from precinct.plans.staging import raw_conversion_errors, stage_incidents, stage_incidents_minimal
from rows import raw


def star(spark, *changes, exact=False):
    stg = stage_incidents(raw(spark, *changes))
    types = dims.dim_crime_type(stg)
    keyed = dims.sequence_location_keys(stg)
    places = dims.dim_location(stg, keyed=keyed)
    fact = fact_incidents(stg, types, places, location_tuples=keyed if exact else None)
    return stg, types, places, dims.dim_case(stg), fact


def test_base_record_through_the_star(spark):
    stg, types, places, cases, fact = star(spark, {})
    s = stg.first()
    assert s.crime_id == 1 and s.data_quality_flag == "VALID"
    assert s.incident_datetime == datetime(2016, 3, 7, 13, 5) and s.incident_date == date(2016, 3, 7)
    assert s.latitude == Decimal("41.881832123")
    f = fact.first()
    assert f.incident_date_key == 20160307
    assert f.incident_key == f.case_key == "c4ca4238a0b923820dcc509a6f75849b"
    assert f.crime_type_key == "3fe5931f1736753f9a145c897fc63bf4"
    assert f.location_key == 1
    assert (f.incident_count, f.arrest_count, f.domestic_violence_count) == (1, 0, 0)
    t = types.first()
    assert (t.crime_category, t.severity_level) == ("Property Crime", "Low Severity")
    assert places.first().location_category == "Street/Public Area"
    assert cases.first().case_classification == "Non-Domestic without Arrest"


@pytest.mark.parametrize("change", [{"ID": None}, {"Year": "2014"}, {"Year": None}])
def test_records_not_staged(spark, change):
    assert stage_incidents(raw(spark, change)).count() == 0


def test_blanks_around_integers_are_ignored(spark):
    s = stage_incidents(raw(spark, {"ID": " 7 ", "Ward": " 3", "Year": "2016 "})).first()
    assert (s.crime_id, s.ward, s.incident_year) == (7, 3, 2016)


def test_iso_times_are_accepted(spark):
    s = stage_incidents(raw(spark, {"Date": "2016-03-07 13:05:00"})).first()
    assert s.incident_datetime == datetime(2016, 3, 7, 13, 5)


def test_flag_order(spark):
    stg = stage_incidents(raw(spark, {"Date": None, "Primary_Type": None}, {"Location_Description": None},
                              {"Primary_Type": None}))
    assert sorted(r.data_quality_flag for r in stg.collect()) == ["MISSING_CRIME_TYPE", "MISSING_DATE", "MISSING_LOCATION"]


def test_flagged_rows_reach_case_and_location_but_not_the_fact(spark):
    stg, _, places, cases, fact = star(spark, {"Location_Description": None})
    assert fact.count() == 0 and cases.count() == 1
    p = places.first()
    assert (p.location_description, p.location_category) == ("Unknown", "Other")


def test_missing_code_gives_no_type_row_and_null_key(spark):
    _, types, _, _, fact = star(spark, {"IUCR": None})
    assert types.count() == 0
    assert fact.first().crime_type_key is None


def test_most_frequent_fbi_code_ties_and_nulls(spark):
    groups = {"A": ["06", "06", "05"], "B": ["06", "05"], "C": [None, "06"], "D": [None, None, "06"]}
    changes = [{"IUCR": k, "FBI_Code": code} for k, codes in groups.items() for code in codes]
    types = dims.dim_crime_type(stage_incidents(raw(spark, *changes)))
    got = {r.iucr_code: r.fbi_code for r in types.collect()}
    assert got == {"A": "06", "B": "05", "C": "06", "D": None}


def test_missing_coordinates_still_find_their_location(spark):
    none = {"X_Coordinate": None, "Y_Coordinate": None, "Latitude": None, "Longitude": None}
    _, _, places, _, fact = star(spark, none)
    p = places.first()
    assert p.latitude is None and p.x_coordinate is None and p.has_coordinates is True
    assert fact.first().location_key == 1


def test_half_a_coordinate_pair_finds_no_location(spark):
    _, _, places, _, fact = star(spark, {"Longitude": None})
    p = places.first()
    assert p.latitude is None and p.longitude is None
    f = fact.first()
    assert f.location_key is None and f.latitude == Decimal("41.881832123")


def test_locations_differing_only_in_x_duplicate_facts(spark):
    _, _, places, _, fact = star(spark, {"ID": "1"}, {"ID": "2", "X_Coordinate": "1176001"})
    assert places.count() == 2 and fact.count() == 4
    assert fact.groupBy("incident_key").count().where("count > 1").count() == 2


def test_exact_location_lookup_gives_one_row_per_record(spark):
    _, _, _, _, fact = star(spark, {"ID": "1"}, {"ID": "2", "X_Coordinate": "1176001"}, {"ID": "3", "Longitude": None},
                            exact=True)
    assert fact.count() == 3 and fact.where(F.col("location_key").isNull()).count() == 0


def test_record_versions_and_shared_case_numbers(spark):
    _, _, _, cases, fact = star(spark, {"Arrest": True}, {"Arrest": False})
    assert cases.count() == 2 and cases.select("case_key").distinct().count() == 1 and fact.count() == 2
    _, _, _, cases, fact = star(spark, {"ID": "1"}, {"ID": "2"})
    assert cases.count() == 2 and fact.count() == 2


def test_null_arrest_is_unknown(spark):
    _, _, _, cases, fact = star(spark, {"Arrest": None})
    assert cases.first().case_classification == "Unknown" and fact.first().arrest_count == 0


def test_location_keys_follow_binary_text_order(spark):
    _, _, places, _, _ = star(spark, {"ID": "1", "Beat": None}, {"ID": "2", "Beat": "10"}, {"ID": "3", "Beat": "2"})
    got = [(r.location_key, r.beat, r.beat_name) for r in places.orderBy("location_key").collect()]
    assert got == [(1, "-1", "Unknown Beat"), (2, "10", "Beat 10"), (3, "2", "Beat 2")]


def test_location_categories(spark):
    places = ["PARKING LOT", "STREET PARKING", "sidewalk", "RESIDENTIAL YARD"]
    stg = stage_incidents(raw(spark, *[{"ID": str(i), "Location_Description": p} for i, p in enumerate(places)]))
    got = {r.location_description: r.location_category for r in dims.dim_location(stg).collect()}
    assert got == {"PARKING LOT": "Recreational", "STREET PARKING": "Street/Public Area",
                   "sidewalk": "Street/Public Area", "RESIDENTIAL YARD": "Other"}


def test_crime_categories_are_case_sensitive(spark):
    stg = stage_incidents(raw(spark, {"Primary_Type": "ROBBERY"}, {"Primary_Type": "theft"}))
    got = {r.primary_crime_type: (r.crime_category, r.severity_level) for r in dims.dim_crime_type(stg).collect()}
    assert got == {"ROBBERY": ("Property Crime", "Medium Severity"), "theft": ("Other", "Low Severity")}


def test_true_coordinate_flag(spark):
    stg = stage_incidents(raw(spark, {"ID": "1"}, {"ID": "2", "Longitude": "0"}))
    got = {r.longitude is None: r.has_coordinates for r in dims.dim_location(stg, true_coordinate_flag=True).collect()}
    assert got == {False: True, True: False}


@pytest.mark.parametrize("change", [{"ID": "abc"}, {"Ward": "4.5"}, {"Latitude": "41.8818321234"},
                                    {"Date": "02/30/2016 01:05:00 PM"}])
def test_unconvertible_values_fail_staging_and_are_reported(spark, change):
    frame = raw(spark, change)
    with pytest.raises(PySparkException):
        stage_incidents(frame).collect()
    bad = raw_conversion_errors(frame).collect()
    assert [(r.bad_value, r.n) for r in bad] == [(list(change.values())[0], 1)]


def test_minimal_staging_keeps_everything(spark):
    out = stage_incidents_minimal(raw(spark, {"ID": None, "Arrest": True}, {"Date": None, "Arrest": None})).collect()
    assert len(out) == 2
    assert {(r.is_arrest, r.event_datetime is None) for r in out} == {(True, False), (None, True)}


CALENDAR = [
    (date(2016, 1, 3), "Q1 2016", "M01 2016", "January  ", "Sunday   ", 0, 53, 3, True),
    (date(2016, 2, 29), "Q1 2016", "M02 2016", "February ", "Monday   ", 1, 9, 60, False),
    (date(2016, 9, 7), "Q3 2016", "M09 2016", "September", "Wednesday", 3, 36, 251, False),
    (date(2022, 5, 7), "Q2 2022", "M05 2022", "May      ", "Saturday ", 6, 18, 127, True),
    (date(2024, 12, 30), "Q4 2024", "M12 2024", "December ", "Monday   ", 1, 1, 365, False),
]


def test_calendar(spark):
    cal = dims.dim_date(spark)
    assert cal.count() == 7669
    assert cal.agg(F.max("calendar_date")).first()[0] == date(2030, 12, 30)
    rows = {r.calendar_date: r for r in cal.where(F.col("calendar_date").isin([c[0] for c in CALENDAR])).collect()}
    for d, quarter, month_year, month, day, dow, week, doy, weekend in CALENDAR:
        r = rows[d]
        assert (r.quarter_name, r.month_year_name, r.month_name, r.day_of_week_name) == (quarter, month_year, month, day)
        assert (r.day_of_week_number, r.week_of_year, r.day_of_year, r.is_weekend) == (dow, week, doy, weekend)
        assert r.is_weekday is not weekend


def test_early_incident_reported_later_fails_the_calendar_check(spark):
    from precinct.operators.quality import check_relationships

    _, _, _, _, fact = star(spark, {"Year": "2015", "Date": "06/01/2009 10:00:00 AM"})
    assert fact.count() == 1 and fact.first().incident_date_key == 20090601
    missing = check_relationships(fact, "incident_date_key", dims.dim_date(spark), "date_key")
    assert missing.count() == 1
