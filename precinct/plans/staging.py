"""Staging: type, rename and quality-flag raw incident records.

Staging keeps every raw record that has an ID and a reporting year from ``min_year`` on.
It does not deduplicate, trim or drop flagged records; the dimensions and the fact decide
what they keep. Conversion is strict: a value that does not convert fails the job with a
message naming the column, so bad loads are caught instead of silently nulled.
``raw_conversion_errors`` reports those values ahead of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precinct.functions import casts
from precinct.functions.labels import quality_flag

MIN_YEAR = 2015

STAGING_SCHEMA = T.StructType([
    T.StructField("crime_id", T.IntegerType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("incident_datetime", T.TimestampNTZType()),
    T.StructField("incident_year", T.IntegerType()),
    T.StructField("incident_date", T.DateType()),
    T.StructField("iucr_code", T.StringType()),
    T.StructField("primary_crime_type", T.StringType()),
    T.StructField("crime_description", T.StringType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("block_address", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("beat", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.StringType()),
    T.StructField("x_coordinate", T.DecimalType(18, 9)),
    T.StructField("y_coordinate", T.DecimalType(18, 9)),
    T.StructField("latitude", T.DecimalType(18, 9)),
    T.StructField("longitude", T.DecimalType(18, 9)),
    T.StructField("was_arrest_made", T.BooleanType()),
    T.StructField("is_domestic_violence", T.BooleanType()),
    T.StructField("last_updated_at", T.TimestampNTZType()),
    T.StructField("data_quality_flag", T.StringType()),
])
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

# Raw text columns copied unchanged, raw name -> staging name.
TEXT_RENAMES = {
    "Case_Number": "case_number",
    "IUCR": "iucr_code",
    "Primary_Type": "primary_crime_type",
    "Description": "crime_description",
    "FBI_Code": "fbi_code",
    "Block": "block_address",
    "Location_Description": "location_description",
    "Beat": "beat",
    "District": "district",
    "Community_Area": "community_area",
}
COORDINATE_RENAMES = {
    "X_Coordinate": "x_coordinate",
    "Y_Coordinate": "y_coordinate",
    "Latitude": "latitude",
    "Longitude": "longitude",
}


def staging_columns() -> list[Column]:
    """The typed staging projection of a raw record, in output order."""
    incident_datetime = casts.to_wall_clock("Date", "Date")
    exprs = {
        "crime_id": casts.to_integer("ID", "ID"),
        "incident_datetime": incident_datetime,
        "incident_year": casts.to_integer("Year", "Year"),
        "incident_date": incident_datetime.cast("date"),
        "ward": casts.to_integer("Ward", "Ward"),
        "was_arrest_made": F.col("Arrest"),
        "is_domestic_violence": F.col("Domestic"),
        "last_updated_at": casts.to_wall_clock("Updated_On", "Updated_On"),
        "data_quality_flag": quality_flag(),
    }
    exprs.update({dst: F.col(src) for src, dst in TEXT_RENAMES.items()})
    exprs.update({dst: casts.to_coordinate(src, src) for src, dst in COORDINATE_RENAMES.items()})
    return [exprs[name].alias(name) for name in STAGING_COLUMNS]


def staged_filter(min_year: int = MIN_YEAR) -> Column:
    """Raw records staging keeps: an ID, and a reporting year of at least ``min_year``.

    Every record with an ID must convert, also one that is left out for its year. The filter sees to that, not the typed
    columns, since Spark drops those that a query doesn't read, and their errors with them.
    """
    problem = F.coalesce(*[
        F.when(failing(F.col(c)), F.concat(F.lit(f"cannot convert {c}: '"), F.col(c), F.lit("'")))
        for c, failing in CONVERSION_RULES.items()
    ])
    recent = F.coalesce(casts.try_integer("Year") >= F.lit(min_year), F.lit(False))
    return F.col("ID").isNotNull() & (
        F.when(F.col("ID").isNull(), False).when(problem.isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(recent))


def stage_incidents(raw: DataFrame, min_year: int = MIN_YEAR, keep: list[str] | None = None) -> DataFrame:
    """Staged incidents from raw records; ``keep`` passes extra raw columns through at the end."""
    extra = [F.col(c) for c in keep or []]
    return raw.where(staged_filter(min_year)).select(*staging_columns(), *extra)


def stage_incidents_minimal(raw: DataFrame) -> DataFrame:
    """The earlier eight-column staging: unfiltered, flags compared as text."""
    event = casts.to_wall_clock("Date", "Date")
    return raw.select(
        F.col("Case_Number").alias("case_id"),
        event.alias("event_datetime"),
        event.cast("date").alias("crime_date"),
        F.col("Primary_Type").alias("crime_type"),
        F.col("Description").alias("description"),
        F.col("Location_Description").alias("location"),
        casts.text_flag(F.col("Arrest").cast("string")).alias("is_arrest"),
        casts.text_flag(F.col("Domestic").cast("string")).alias("is_domestic"),
    )


# Raw column -> predicate telling that its non-NULL value cannot be staged.
CONVERSION_RULES = {
    "ID": casts.integer_fails,
    "Year": casts.integer_fails,
    "Ward": casts.integer_fails,
    "X_Coordinate": casts.coordinate_fails,
    "Y_Coordinate": casts.coordinate_fails,
    "Latitude": casts.coordinate_fails,
    "Longitude": casts.coordinate_fails,
    "Date": casts.wall_clock_fails,
    "Updated_On": casts.wall_clock_fails,
}


def raw_conversion_errors(raw: DataFrame) -> DataFrame:
    """(column_name, bad_value, n): raw values of records with an ID that staging rejects.

    One narrow pass: each record emits only its failing cells, which are then counted, so
    the shuffle carries failures, not records.
    """
    cells = F.array(*[
        F.when(failing(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")))
        for c, failing in CONVERSION_RULES.items()
    ])
    return (raw.where(F.col("ID").isNotNull())
               .select(F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("cell"))
               .groupBy(F.col("cell.column_name").alias("column_name"),
                        F.col("cell.bad_value").alias("bad_value"))
               .agg(F.count(F.lit(1)).alias("n")))
