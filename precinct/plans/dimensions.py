"""Dimensions of the incident star: calendar, offence type, location and case."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions import labels
from precinct.functions.calendar import calendar_columns
from precinct.functions.keys import hash_key
from precinct.operators.relational import group_count, most_frequent, sequence_rows
from precinct.session import DEFAULT_AS_OF, as_of_epoch

CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2030, 12, 31)  # excluded

TYPE_KEY_COLUMNS = ["iucr_code", "primary_crime_type", "crime_description"]

# Location tuple: five text parts, then four coordinates; also the key order.
LOCATION_TEXT_COLUMNS = ["beat", "district", "ward", "community_area", "location_description"]
LOCATION_COORDINATE_COLUMNS = ["latitude", "longitude", "x_coordinate", "y_coordinate"]
LOCATION_COLUMNS = LOCATION_TEXT_COLUMNS + LOCATION_COORDINATE_COLUMNS
UNKNOWN_AREA = "-1"
UNKNOWN_PLACE = "Unknown"

CASE_COLUMNS = ["crime_id", "case_number", "was_arrest_made", "is_domestic_violence", "data_quality_flag"]


def audit_timestamp(as_of: datetime = DEFAULT_AS_OF) -> Column:
    """The build instant stamped on every row of a build (timestamp with zone)."""
    return F.timestamp_seconds(F.lit(as_of_epoch(as_of)))


def date_spine(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to, but excluding, ``end``."""
    days = (end - start).days
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END,
             as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Calendar dimension keyed by YYYYMMDD; relative flags compare with ``as_of``'s day."""
    today = as_of.date()
    return date_spine(spark, start, end).select(*calendar_columns(F.col("date_day"), today))


def crime_type_counts(stg: DataFrame) -> DataFrame:
    """Rows per (iucr_code, primary_crime_type, crime_description, fbi_code) of complete triples."""
    complete = stg.where(F.col("iucr_code").isNotNull() & F.col("primary_crime_type").isNotNull()
                         & F.col("crime_description").isNotNull())
    return group_count(complete, [*TYPE_KEY_COLUMNS, "fbi_code"], "n")


def most_frequent_fbi_code(stg: DataFrame) -> DataFrame:
    """Each complete offence triple with its commonest FBI code and that code's count."""
    complete = stg.where(F.col("iucr_code").isNotNull() & F.col("primary_crime_type").isNotNull()
                         & F.col("crime_description").isNotNull())
    return most_frequent(complete, TYPE_KEY_COLUMNS, "fbi_code", "fbi_code_count")


def dim_crime_type(stg: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Offence-type dimension: one row per complete triple, any quality flag."""
    best = most_frequent_fbi_code(stg)
    return best.select(
        hash_key(*TYPE_KEY_COLUMNS).alias("crime_type_key"),
        "iucr_code", "fbi_code", "primary_crime_type", "crime_description",
        labels.crime_category("primary_crime_type").alias("crime_category"),
        labels.severity_level("primary_crime_type").alias("severity_level"),
        audit_timestamp(as_of).alias("created_at"),
    )


def filled_location(prefix: str = "") -> list[Column]:
    """The nine location parts of a staging row with NULLs replaced by sentinels.

    Areas become '-1' (the ward as decimal text), a missing place 'Unknown' and missing
    coordinates 0, so that incidents lacking a part still share one location.
    """
    zero = F.lit(0).cast("decimal(18,9)")
    out = [F.coalesce(F.col(f"{prefix}{c}").cast("string"), F.lit(UNKNOWN_AREA)).alias(c)
           for c in ["beat", "district", "ward", "community_area"]]
    out.append(F.coalesce(F.col(f"{prefix}location_description"), F.lit(UNKNOWN_PLACE)).alias("location_description"))
    out += [F.coalesce(F.col(f"{prefix}{c}"), zero).alias(c) for c in LOCATION_COORDINATE_COLUMNS]
    return out


def distinct_locations(stg: DataFrame) -> DataFrame:
    """Distinct filled 9-tuples of staged incidents, with their row counts."""
    return group_count(stg.select(*filled_location()), LOCATION_COLUMNS, "n_rows")


def sequence_location_keys(stg: DataFrame) -> DataFrame:
    """Distinct filled location tuples numbered 1..N in the dimension's fixed order."""
    tuples = stg.select(*filled_location()).distinct()
    order = [F.col(c).asc() for c in LOCATION_COLUMNS]
    keyed = sequence_rows(tuples, order, "location_key")
    return keyed.select("location_key", *LOCATION_COLUMNS)


def dim_location(stg: DataFrame, as_of: datetime = DEFAULT_AS_OF, true_coordinate_flag: bool = False,
                 keyed: DataFrame | None = None) -> DataFrame:
    """Location dimension: numbered filled tuples, categorised, masked and labelled.

    The published latitude and longitude are NULL unless both are non-zero; x and y are
    NULL where zero. ``has_coordinates`` tests the filled values and is therefore always
    true; ``true_coordinate_flag`` makes it test the masked pair instead.
    """
    keyed = keyed if keyed is not None else sequence_location_keys(stg)
    lat, lon = F.col("latitude"), F.col("longitude")
    pair_present = (lat != 0) & (lon != 0)
    masked_lat = F.when(pair_present, lat)
    masked_lon = F.when(pair_present, lon)
    if true_coordinate_flag:
        has_coordinates = labels.never_null(masked_lat.isNotNull() & masked_lon.isNotNull())
    else:
        has_coordinates = labels.never_null(lat.isNotNull() & lon.isNotNull())
    return keyed.select(
        "location_key", "beat", "district", "ward", "community_area", "location_description",
        labels.location_category("location_description").alias("location_category"),
        masked_lat.alias("latitude"),
        masked_lon.alias("longitude"),
        F.nullif(F.col("x_coordinate"), F.lit(0)).alias("x_coordinate"),
        F.nullif(F.col("y_coordinate"), F.lit(0)).alias("y_coordinate"),
        labels.hierarchy_label("beat", "Beat").alias("beat_name"),
        labels.hierarchy_label("district", "District").alias("district_name"),
        labels.hierarchy_label("ward", "Ward").alias("ward_name"),
        has_coordinates.alias("has_coordinates"),
        audit_timestamp(as_of).alias("created_at"),
    )


def case_versions(stg: DataFrame) -> DataFrame:
    """Distinct incident versions: what the case dimension has a row for."""
    return stg.select(*CASE_COLUMNS).distinct()


def dim_case(stg: DataFrame, as_of: datetime = DEFAULT_AS_OF, versions: DataFrame | None = None) -> DataFrame:
    """Case dimension: distinct incident versions keyed by the hashed crime_id."""
    versions = versions if versions is not None else case_versions(stg)
    return versions.select(
        hash_key("crime_id").alias("case_key"),
        "crime_id", "case_number", "was_arrest_made", "is_domestic_violence",
        labels.classify_flags("was_arrest_made", "is_domestic_violence").alias("case_classification"),
        "data_quality_flag",
        labels.never_null(F.col("data_quality_flag") == F.lit(labels.QUALITY_FLAG_DEFAULT)).alias("is_high_quality"),
        audit_timestamp(as_of).alias("created_at"),
    )
