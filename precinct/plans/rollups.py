"""Dashboard rollups over the incident star.

Every rollup counts every fact row, including rows repeated by the location lookup.
Attributes come from a left join on the dimension's key, so a NULL or unmatched key
contributes to a NULL group. Aggregations are partial (map-side) before their shuffle,
so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.operators.relational import top_k, top_k_per_group

MEASURES = {
    "incidents": "incident_count",
    "arrests": "arrest_count",
    "domestic_incidents": "domestic_violence_count",
}


def measure_sums(names: Sequence[str] = tuple(MEASURES)) -> list[Column]:
    return [F.sum(MEASURES[n]).cast("long").alias(n) for n in names]


def with_attributes(fact: DataFrame, dim: DataFrame, key: str, attributes: Sequence[str],
                    fact_key: str | None = None, broadcast: bool = False) -> DataFrame:
    """The fact with dimension attributes from a left join on the key."""
    right = dim.select(F.col(key).alias(fact_key or key), *attributes)
    if broadcast:
        right = F.broadcast(right)
    return fact.join(right, fact_key or key, "left")


def with_dates(fact: DataFrame, dim_date: DataFrame, attributes: Sequence[str]) -> DataFrame:
    # The calendar has a fixed number of days, so broadcasting it is always safe.
    return with_attributes(fact, dim_date, "date_key", attributes, fact_key="incident_date_key", broadcast=True)


def with_types(fact: DataFrame, dim_crime_type: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return with_attributes(fact, dim_crime_type, "crime_type_key", attributes)


def with_locations(fact: DataFrame, dim_location: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return with_attributes(fact, dim_location, "location_key", attributes)


def measure_rollup(rows: DataFrame, groups: Sequence[str], measures: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """Sum the additive measures per group."""
    return rows.groupBy(*groups).agg(*measure_sums(measures))


def incidents_by_year_category(fact, dim_crime_type):
    rows = with_types(fact, dim_crime_type, ["crime_category"])
    return measure_rollup(rows, ["incident_year", "crime_category"])


def incidents_by_month(fact, dim_date):
    rows = with_dates(fact, dim_date, ["year_number", "month_number", "month_year_name"])
    return measure_rollup(rows, ["year_number", "month_number", "month_year_name"])


def incidents_by_district(fact, dim_location):
    rows = with_locations(fact, dim_location, ["district", "district_name"])
    return measure_rollup(rows, ["district", "district_name"])


def incidents_by_ward(fact, dim_location):
    rows = with_locations(fact, dim_location, ["ward", "ward_name"])
    return measure_rollup(rows, ["ward", "ward_name"])


def incidents_by_location_category(fact, dim_location):
    rows = with_locations(fact, dim_location, ["location_category"])
    return measure_rollup(rows, ["location_category"])


def incidents_by_severity_year(fact, dim_crime_type):
    rows = with_types(fact, dim_crime_type, ["severity_level"])
    return measure_rollup(rows, ["severity_level", "incident_year"])


def incidents_by_day_of_week(fact, dim_date):
    rows = with_dates(fact, dim_date, ["day_of_week_number", "day_of_week_name"])
    return measure_rollup(rows, ["day_of_week_number", "day_of_week_name"])


def incidents_by_case_classification(fact, dim_case):
    # Every case version matching the key contributes, so this is a plain left join.
    rows = fact.join(dim_case.select("case_key", "case_classification"), "case_key", "left")
    return measure_rollup(rows, ["case_classification"])


def incidents_by_hour_of_day(fact):
    rows = fact.where(F.col("incident_datetime").isNotNull()).withColumn(
        "hour_of_day", F.hour("incident_datetime").cast("int"))
    return measure_rollup(rows, ["hour_of_day"], ["incidents", "arrests"])


def arrest_rate_by_crime_type(fact, dim_crime_type):
    rows = with_types(fact, dim_crime_type, ["primary_crime_type"])
    sums = measure_rollup(rows, ["primary_crime_type"], ["incidents", "arrests"])
    return sums.withColumn("arrest_rate", F.col("arrests").cast("double") / F.col("incidents"))


def domestic_share_by_community_area(fact, dim_location):
    rows = with_locations(fact, dim_location, ["community_area"])
    sums = measure_rollup(rows, ["community_area"], ["incidents", "domestic_incidents"])
    return sums.withColumn("domestic_share", F.col("domestic_incidents").cast("double") / F.col("incidents"))


def weekend_vs_weekday_by_category(fact, dim_date, dim_crime_type):
    rows = with_types(with_dates(fact, dim_date, ["is_weekend"]), dim_crime_type, ["crime_category"])
    return measure_rollup(rows, ["crime_category", "is_weekend"])


def monthly_trend_by_district(fact, dim_date, dim_location):
    rows = with_locations(with_dates(fact, dim_date, ["year_number", "month_number"]), dim_location, ["district"])
    return measure_rollup(rows, ["district", "year_number", "month_number"], ["incidents", "arrests"])


def year_over_year_by_category(fact, dim_crime_type):
    """Incidents per category and year beside the same category's previous-year total."""
    rows = with_types(fact.where(F.col("incident_year").isNotNull()), dim_crime_type, ["crime_category"])
    yearly = measure_rollup(rows, ["crime_category", "incident_year"], ["incidents"])
    prior = yearly.select(
        "crime_category",
        (F.col("incident_year") + 1).alias("incident_year"),
        F.col("incidents").alias("prior_incidents"),
    ).alias("p")
    cur = yearly.alias("y")
    joined = cur.join(prior, F.col("y.crime_category").eqNullSafe(F.col("p.crime_category"))
                      & (F.col("y.incident_year") == F.col("p.incident_year")), "left")
    return joined.select(
        F.col("y.crime_category").alias("crime_category"),
        F.col("y.incident_year").alias("incident_year"),
        F.col("y.incidents").alias("incidents"),
        F.col("p.prior_incidents").alias("prior_incidents"),
        (F.col("y.incidents") / F.col("p.prior_incidents") - 1).alias("change_ratio"),
    )


def top_beats_by_incidents(fact, dim_location, k: int = 10):
    rows = with_locations(fact.where(F.col("location_key").isNotNull()), dim_location, ["beat"])
    per_beat = measure_rollup(rows.where(F.col("beat").isNotNull()), ["beat"], ["incidents"])
    ranked = top_k(per_beat, [F.col("incidents").desc(), F.col("beat").asc()], k, "rank")
    return ranked.select("rank", "beat", "incidents")


def top_blocks_by_incidents(fact, k: int = 20):
    per_block = measure_rollup(fact.where(F.col("block_address").isNotNull()), ["block_address"], ["incidents"])
    ranked = top_k(per_block, [F.col("incidents").desc(), F.col("block_address").asc()], k, "rank")
    return ranked.select("rank", "block_address", "incidents")


def top_crime_types_per_year(fact, dim_crime_type, k: int = 5):
    rows = with_types(fact.where(F.col("crime_type_key").isNotNull()), dim_crime_type, ["primary_crime_type"])
    per_type = measure_rollup(rows.where(F.col("primary_crime_type").isNotNull()),
                              ["incident_year", "primary_crime_type"], ["incidents"])
    ranked = top_k_per_group(per_type, ["incident_year"],
                             [F.col("incidents").desc(), F.col("primary_crime_type").asc()], k, "rank")
    return ranked.select("incident_year", "rank", "primary_crime_type", "incidents")


def latest_incidents(fact, k: int = 100):
    order = [F.col("incident_datetime").desc_nulls_last(), F.col("crime_id").asc_nulls_last(),
             F.col("location_key").asc_nulls_first(), F.col("crime_type_key").asc_nulls_first()]
    ranked = top_k(fact.select("incident_key", "crime_id", "incident_datetime", "location_key", "crime_type_key"),
                   order, k, "position")
    return ranked.select("position", "incident_key", "crime_id", "incident_datetime", "location_key", "crime_type_key")


