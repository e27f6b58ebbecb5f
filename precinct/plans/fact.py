"""The incident fact and its denormalised star view."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.functions.keys import date_key, hash_key
from precinct.functions.labels import QUALITY_FLAG_DEFAULT, indicator
from precinct.plans.dimensions import (
    LOCATION_COLUMNS, TYPE_KEY_COLUMNS, audit_timestamp, filled_location,
)
from precinct.session import DEFAULT_AS_OF

FACT_COLUMNS = [
    "incident_key", "crime_id", "incident_date_key", "crime_type_key", "location_key",
    "case_key", "case_number", "block_address", "incident_datetime", "incident_date",
    "incident_year", "incident_count", "arrest_count", "domestic_violence_count",
    "latitude", "longitude", "last_updated_at", "fact_created_at",
]

# The location lookup compares these filled parts; x and y are not part of it.
LOOKUP_COLUMNS = ["beat", "district", "ward", "community_area", "location_description", "latitude", "longitude"]


def location_lookup(dim_location: DataFrame) -> DataFrame:
    """(lookup parts, location_key) of the published location dimension.

    The dimension's coordinates are already masked; a NULL counts as 0 here, so a row
    with half a coordinate pair is looked up as (0, 0).
    """
    zero = F.lit(0).cast("decimal(18,9)")
    return dim_location.select(
        *[F.col(c).alias(f"_lk_{c}") for c in LOOKUP_COLUMNS[:5]],
        F.coalesce(F.col("latitude"), zero).alias("_lk_latitude"),
        F.coalesce(F.col("longitude"), zero).alias("_lk_longitude"),
        "location_key",
    )


def exact_location_lookup(location_tuples: DataFrame) -> DataFrame:
    """(all nine filled parts, location_key) of the numbered tuples before masking."""
    return location_tuples.select(*[F.col(c).alias(f"_lk_{c}") for c in LOCATION_COLUMNS], "location_key")


def fact_incidents(stg: DataFrame, dim_crime_type: DataFrame, dim_location: DataFrame | None = None,
                   as_of: datetime = DEFAULT_AS_OF, location_tuples: DataFrame | None = None) -> DataFrame:
    """VALID staged incidents with date, type, location and case keys and three measures.

    The offence type is looked up on its exact triple. The location lookup matches the
    filled beat, district, ward, community area, place and coordinate pair against the
    published dimension, so an incident can match several locations (rows that differ
    only in x or y) and gets one fact row per match. Passing ``location_tuples`` (the
    numbered tuples before masking) switches to the exact lookup on all nine filled
    parts: exactly one fact row per VALID staged row. The case key is the hashed
    crime_id, the same key the case dimension carries, so no join is needed for it.
    """
    valid = stg.where(F.col("data_quality_flag") == F.lit(QUALITY_FLAG_DEFAULT))
    types = dim_crime_type.select(*TYPE_KEY_COLUMNS, "crime_type_key")
    with_type = valid.join(types, TYPE_KEY_COLUMNS, "left")

    if location_tuples is not None:
        lookup = exact_location_lookup(location_tuples)
        key_names = [f"_lk_{c}" for c in LOCATION_COLUMNS]
        cols = filled_location()
        probe = with_type.select("*", *[c.alias(f"_lk_{n}") for n, c in zip(LOCATION_COLUMNS, cols)])
    else:
        lookup = location_lookup(dim_location)
        key_names = [f"_lk_{c}" for c in LOOKUP_COLUMNS]
        by_name = dict(zip(LOCATION_COLUMNS, filled_location()))
        probe = with_type.select("*", *[by_name[c].alias(f"_lk_{c}") for c in LOOKUP_COLUMNS])
    located = probe.join(lookup, key_names, "left")

    return located.select(
        hash_key("crime_id").alias("incident_key"),
        "crime_id",
        date_key("incident_date").alias("incident_date_key"),
        "crime_type_key",
        F.col("location_key").cast("long").alias("location_key"),
        hash_key("crime_id").alias("case_key"),
        "case_number", "block_address", "incident_datetime", "incident_date", "incident_year",
        F.lit(1).alias("incident_count"),
        indicator("was_arrest_made").alias("arrest_count"),
        indicator("is_domestic_violence").alias("domestic_violence_count"),
        "latitude", "longitude", "last_updated_at",
        audit_timestamp(as_of).alias("fact_created_at"),
    )


STAR_COLUMNS = [
    "incident_key", "crime_id", "calendar_date", "year_number", "month_year_name",
    "day_of_week_name", "is_weekend", "primary_crime_type", "crime_category", "severity_level",
    "location_category", "beat", "district", "ward", "community_area", "case_classification",
    "incident_count", "arrest_count", "domestic_violence_count",
]


def star_join(fact: DataFrame, dim_date: DataFrame, dim_crime_type: DataFrame,
              dim_location: DataFrame, dim_case: DataFrame) -> DataFrame:
    """The fact left-joined to its four dimensions for dashboards.

    The calendar has a fixed number of days, so it is broadcast; the other dimensions
    grow with the data and are left to the planner, which broadcasts them only when
    their measured size allows. A case key held by two case versions yields two rows.
    """
    dates = dim_date.select(F.col("date_key").alias("incident_date_key"), "calendar_date", "year_number",
                            "month_year_name", "day_of_week_name", "is_weekend")
    types = dim_crime_type.select("crime_type_key", "primary_crime_type", "crime_category", "severity_level")
    places = dim_location.select("location_key", "location_category", "beat", "district", "ward", "community_area")
    cases = dim_case.select("case_key", "case_classification")
    return (fact.join(F.broadcast(dates), "incident_date_key", "left")
                .join(types, "crime_type_key", "left")
                .join(places, "location_key", "left")
                .join(cases, "case_key", "left")
                .select(*STAR_COLUMNS))
