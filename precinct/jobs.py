"""One function per query: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the source tables as ``<name>.parquet``. Jobs that
store tables write them under the shared folder named by ``spark.checkpoint.dir`` (see
``precinct.session.shared_dir``). Clock-dependent columns use ``DEFAULT_AS_OF``.

Queries over staging read the stored staging of their source (``staged``) and rollups
read the stored star (``star_for``); each is built once per Spark application and source
folder, so raw text is parsed once. ``build_warehouse`` and ``build_fact_incidents``
always build afresh.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.casts import to_wall_clock
from precinct.functions.labels import QUALITY_FLAGS, crime_category, location_category, severity_level
from precinct.operators import quality
from precinct.operators.relational import broadcast_small, group_count, latest_per_key, sort_ascending, top_k
from precinct.operators.stats import profile_columns, row_count, stored_table_stats
from precinct.operators.versions import version_diff
from precinct.plans import dimensions as dims
from precinct.plans import feed, places, rollups
from precinct.plans.fact import fact_incidents, star_join
from precinct.plans.staging import (
    STAGING_COLUMNS, raw_conversion_errors, stage_incidents as stage, stage_incidents_minimal as stage_minimal,
)
from precinct.plans.warehouse import (
    ALL_LAYERS, BROWSABLE, DIMENSION_SORT, LAYERS, MART_NS, STAGING_KEY, STAGING_NS, Star, build_report, build_tables, dimensions_in_order, run_concurrently,
    run_quality_checks as run_checks, staging_buckets,
)
from precinct.session import DEFAULT_AS_OF, prepare_session
from precinct.sources import csv_lines
from precinct.sources.keyed_table import KeyedTable
from precinct.sources.registry import KeyRegistry
from precinct.sources.storage import Warehouse, clustered_write, grid_write, publish_view, read_clustered, read_grid, warehouse_root
from precinct.sources.tables import (
    RAW_COLUMNS, read_export_lines, read_incident_updates, read_quality_rules, read_raw_incidents, table_version,
)
from precinct.streaming import jobs as streams
from precinct.streaming.epochs import read_latest_epoch

# Freshness check of the raw source: the instant it is judged at and the warn/error ages.
FRESHNESS_AS_OF = datetime(2025, 7, 3, 0, 0, 0)
FRESHNESS_WARN_S = 24 * 3600
FRESHNESS_ERROR_S = 7 * 24 * 3600


# ---------------------------------------------------------------- shared inputs

def raw_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_raw_incidents(spark, data_dir)


def warehouse(spark: SparkSession, data_dir: str, run_id: str | None = None) -> Warehouse:
    return Warehouse(spark, warehouse_root(spark, data_dir), run_id)


# Builds done in this session, per application, source folder, version of its files and
# as_of: the warehouse holding them and the stored tables. A reloaded source is built anew. Later queries read the stored tables instead of
# re-parsing raw text; a rebuild starts a new run.
_STAGED: dict[tuple, tuple[Warehouse, DataFrame]] = {}
_STARS: dict[tuple, Star] = {}


def _key(spark: SparkSession, data_dir: str, as_of: datetime) -> tuple:
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), table_version(spark, data_dir, "raw_incidents"), as_of)


def staged(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored staging built from ``data_dir``, built once per session."""
    key = _key(spark, data_dir, as_of)
    if key in _STARS:
        return _STARS[key].stg
    if key not in _STAGED:
        wh = warehouse(spark, data_dir)
        star = build_tables(spark, raw_incidents(spark, data_dir), wh, as_of, layers=["staging"])
        _STAGED[key] = (wh, star.stg)
    return _STAGED[key][1]


def star_for(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, rebuild: bool = False) -> Star:
    """The stored star built from ``data_dir``, built in this session if not yet done."""
    key = _key(spark, data_dir, as_of)
    if rebuild or key not in _STARS:
        wh = _STAGED[key][0] if (not rebuild and key in _STAGED) else warehouse(spark, data_dir)
        _STARS[key] = build_tables(spark, raw_incidents(spark, data_dir), wh, as_of)
        _STAGED[key] = (wh, _STARS[key].stg)
    return _STARS[key]


def dimensions_for(spark: SparkSession, data_dir: str, tables: Sequence[str], as_of: datetime = DEFAULT_AS_OF) -> Star:
    """Stored staging and the dimensions ``tables`` built from ``data_dir``, without a fact unless this session has stored it.

    The fact can be many times as long as staging, since an incident without coordinates matches every place that lacks
    them. A later ``star_for`` keeps the tables stored here.
    """
    key = _key(spark, data_dir, as_of)
    if key in _STARS:
        return _STARS[key]
    staged(spark, data_dir, as_of)
    return build_tables(spark, None, _STAGED[key][0], as_of, ["dimensions"], dimensions=tables)


def fact_for(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The rows of the fact: as this session has stored them, else worked out by each reader, for one that needs them once."""
    s = dimensions_for(spark, data_dir, ["dim_crime_type", "dim_location"], as_of)
    return s.fact if s.fact is not None else fact_incidents(s.stg, s.dim_crime_type, s.dim_location, as_of)


# ---------------------------------------------------------------- staging

def stage_incidents(spark, data_dir):
    """Typed, renamed, quality-flagged raw records with an ID reported from 2015 on."""
    return publish_view(stage(raw_incidents(spark, data_dir)), "stg_incidents")


def stage_incidents_minimal(spark, data_dir):
    """The earlier eight-column staging: unfiltered, flags compared as text."""
    return stage_minimal(raw_incidents(spark, data_dir))


def validate_raw_incidents(spark, data_dir):
    """Raw values that staging cannot convert, counted per column and value."""
    return raw_conversion_errors(raw_incidents(spark, data_dir))


def profile_raw_incidents(spark, data_dir):
    """Every column of the loaded extract: missing, blank and distinct values, lengths and the commonest value."""
    return profile_columns(raw_incidents(spark, data_dir).select(*RAW_COLUMNS))


def incident_hotspots(spark, data_dir):
    """Map cells scored by how far the incidents in and around them exceed the city's average."""
    return places.hotspots(staged(spark, data_dir))


def near_repeat_burglaries(spark, data_dir):
    """Each burglary with the number of others close by in the month before it."""
    return places.near_repeats(staged(spark, data_dir))


def quality_flag_summary(spark, data_dir):
    """Staged rows per reporting year and quality flag: how complete each year's records are."""
    return group_count(staged(spark, data_dir), ["incident_year", "data_quality_flag"], "n_rows")


def coordinate_gaps_by_district(spark, data_dir):
    """Staged rows per district lacking a usable coordinate pair or grid position."""
    stg = staged(spark, data_dir)
    lat, lon, x, y = (F.col(c) for c in ["latitude", "longitude", "x_coordinate", "y_coordinate"])
    missing_pair = lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0)
    missing_grid = x.isNull() | y.isNull() | (x == 0) | (y == 0)
    return (stg.groupBy(F.coalesce(F.col("district"), F.lit(dims.UNKNOWN_AREA)).alias("district"))
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(missing_pair).cast("long").alias("n_missing_pair"),
                    F.count_if(missing_grid).cast("long").alias("n_missing_grid")))


def latest_incident_versions(spark, data_dir):
    """One staged row per record: its most recently updated version."""
    return latest_per_key(staged(spark, data_dir), "crime_id", ["last_updated_at"])


def most_recently_updated(spark, data_dir):
    """The ten staged records changed most recently at the source."""
    stg = staged(spark, data_dir).select("crime_id", "last_updated_at")
    return top_k(stg, [F.col("last_updated_at").desc_nulls_last(), F.col("crime_id").asc()], 10, "position")


def repeat_case_numbers(spark, data_dir):
    """Case numbers shared by more than one record, with record and row counts."""
    stg = staged(spark, data_dir).where(F.col("case_number").isNotNull())
    per_pair = stg.groupBy("case_number", "crime_id").agg(F.count(F.lit(1)).alias("rows"))
    return (per_pair.groupBy("case_number")
                    .agg(F.count(F.lit(1)).alias("n_incidents"), F.sum("rows").cast("long").alias("n_rows"))
                    .where(F.col("n_incidents") > 1))


def approx_distinct_cases_by_district(spark, data_dir):
    """Distinct case numbers per district, estimated within 5% by a sketch that is near exact for small districts."""
    stg = staged(spark, data_dir)
    return (stg.groupBy(F.coalesce(F.col("district"), F.lit(dims.UNKNOWN_AREA)).alias("district"))
               .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("case_number", 14)), F.lit(0)).cast("double").alias("distinct_cases")))


def approx_update_lag_quantiles(spark, data_dir):
    """Median, 90th and 99th percentile update lag in hours per crime category."""
    stg = staged(spark, data_dir).where(F.col("incident_datetime").isNotNull() & F.col("last_updated_at").isNotNull())
    lag = (F.unix_timestamp("last_updated_at") - F.unix_timestamp("incident_datetime")) / 3600.0
    rows = stg.select(crime_category("primary_crime_type").alias("crime_category"), lag.alias("lag_hours"))
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("crime_category").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
                .select("crime_category", "n_rows",
                        F.col("_q")[0].alias("p50_lag_hours"), F.col("_q")[1].alias("p90_lag_hours"),
                        F.col("_q")[2].alias("p99_lag_hours")))


def crime_type_counts(spark, data_dir):
    """Staged rows per offence code, type, description and FBI code."""
    return dims.crime_type_counts(staged(spark, data_dir))


def most_frequent_fbi_code(spark, data_dir):
    """The commonest FBI code of each offence triple, with its count."""
    return dims.most_frequent_fbi_code(staged(spark, data_dir))


def distinct_locations(spark, data_dir):
    """Distinct NULL-filled location tuples of staging with their row counts."""
    return dims.distinct_locations(staged(spark, data_dir))


def sequence_location_keys(spark, data_dir):
    """Distinct location tuples numbered 1..N in the dimension's fixed order."""
    return dims.sequence_location_keys(staged(spark, data_dir))


def classify_locations(spark, data_dir):
    """Each distinct place description with its location category and row count."""
    stg = staged(spark, data_dir).where(F.col("location_description").isNotNull())
    return (group_count(stg, ["location_description"], "n_rows")
            .select("location_description", location_category("location_description").alias("location_category"), "n_rows"))


def classify_crime_types(spark, data_dir):
    """Each distinct offence type with its crime category, severity and row count."""
    stg = staged(spark, data_dir).where(F.col("primary_crime_type").isNotNull())
    return (group_count(stg, ["primary_crime_type"], "n_rows")
            .select("primary_crime_type", crime_category("primary_crime_type").alias("crime_category"),
                    severity_level("primary_crime_type").alias("severity_level"), "n_rows"))


# ---------------------------------------------------------------- checks on staging

def check_not_null(spark, data_dir):
    """Staged rows without a case number (the not-null rule on case_number)."""
    return quality.check_not_null(staged(spark, data_dir), "case_number")


def check_unique(spark, data_dir):
    """crime_id values held by more than one staged row (the uniqueness rule)."""
    return quality.check_unique(staged(spark, data_dir), "crime_id")


def check_accepted_values(spark, data_dir):
    """Quality-flag values outside the declared list, with their counts."""
    return quality.check_accepted_values(staged(spark, data_dir), "data_quality_flag", QUALITY_FLAGS)


def failing_records(spark, data_dir):
    """Every staged row behind the failed uniqueness rule on crime_id."""
    return quality.failing_records(staged(spark, data_dir), "crime_id")


def source_freshness(spark, data_dir):
    """Age of the newest source update and whether it is fresh enough."""
    raw = raw_incidents(spark, data_dir)
    return quality.source_freshness(to_wall_clock("Updated_On", "Updated_On"), raw, FRESHNESS_AS_OF,
                                    FRESHNESS_WARN_S, FRESHNESS_ERROR_S)


def confirm_load_count(spark, data_dir):
    """Number of rows in the loaded raw table."""
    return row_count(raw_incidents(spark, data_dir))


# ---------------------------------------------------------------- dimensions and fact

def _publish_dimension(spark, data_dir, name: str, rows: DataFrame) -> DataFrame:
    return warehouse(spark, data_dir).publish(sort_ascending(rows, DIMENSION_SORT[name]), MART_NS, name)


def build_dim_crime_type(spark, data_dir):
    """The offence-type dimension, stored in its browsing order as dw.dim_crime_type."""
    return _publish_dimension(spark, data_dir, "dim_crime_type", dims.dim_crime_type(staged(spark, data_dir)))


def build_dim_location(spark, data_dir):
    """The location dimension, stored in its browsing order as dw.dim_location."""
    return _publish_dimension(spark, data_dir, "dim_location", dims.dim_location(staged(spark, data_dir)))


def build_dim_location_true_coordinates(spark, data_dir):
    """The location dimension with has_coordinates testing the published pair."""
    star = star_for(spark, data_dir)
    return dims.dim_location(star.stg, true_coordinate_flag=True, keyed=star.location_keys)


def build_dim_case(spark, data_dir):
    """The case dimension, stored in its browsing order as dw.dim_case."""
    return _publish_dimension(spark, data_dir, "dim_case", dims.dim_case(staged(spark, data_dir)))


def build_fact_incidents(spark, data_dir):
    """The incident fact, built with the whole warehouse and stored as dw.fact_incidents."""
    return star_for(spark, data_dir, rebuild=True).fact


def build_fact_incidents_exact_location(spark, data_dir):
    """The incident fact with the location looked up on all nine parts."""
    star = star_for(spark, data_dir)
    return fact_incidents(star.stg, star.dim_crime_type, as_of=DEFAULT_AS_OF, location_tuples=star.location_keys)


def build_warehouse(spark, data_dir, run_id: str | None = None, layers: Sequence[str] = ALL_LAYERS):
    """Build and store staging, the dimensions and the fact; report each table's rows.

    A build that stopped is finished by calling it again with its ``run_id``: tables it had
    completed are kept. ``layers`` builds only those, on the earlier layers of the same run.
    """
    if run_id is None and set(layers) == set(ALL_LAYERS):
        return build_report(spark, star_for(spark, data_dir, rebuild=True))
    star = build_tables(spark, raw_incidents(spark, data_dir), warehouse(spark, data_dir, run_id), DEFAULT_AS_OF, layers)
    return build_report(spark, star, layers)


def resume_warehouse_build(spark, data_dir, run_id: str | None = None):
    """Build the warehouse in two starts of one run, and report which tables the second one kept.

    The first start stores staging and the dimensions; the second asks for everything and only
    builds the fact, from the tables that are there. With the ``run_id`` of an earlier build that
    stopped, its tables are kept too.
    """
    run = warehouse(spark, data_dir, run_id)
    raw = raw_incidents(spark, data_dir)
    build_tables(spark, raw, run, DEFAULT_AS_OF, ["staging", "dimensions"])
    kept = [table for layer in ALL_LAYERS for namespace, table in LAYERS[layer] if run.has(namespace, table)]
    report = build_report(spark, build_tables(spark, raw, run, DEFAULT_AS_OF))
    return report.withColumn("reused", F.col("model_name").isin(kept))


def dimensions_in_stored_order(spark, data_dir):
    """The offence-type, location and case dimensions as they are browsed: in stored order, with positions."""
    return dimensions_in_order(dimensions_for(spark, data_dir, BROWSABLE))


def run_quality_checks(spark, data_dir, model: str | None = None, kind: str | None = None):
    """Every enabled declared rule evaluated on the stored warehouse, or those of one table or kind."""
    star = star_for(spark, data_dir)
    return run_checks(spark, star, read_quality_rules(spark, data_dir), model, kind)


def run_selected_checks(spark, data_dir):
    """The declared rules of the offence-type table, and those of three kinds, each as its own selection."""
    selections = [{"model": "dim_crime_type"}, {"kind": "unique"}, {"kind": "not_null"}, {"kind": "relationships"}]
    reports = [run_quality_checks(spark, data_dir, **s).select(F.lit(":".join(*s.items())).alias("selection"), "*") for s in selections]
    return reduce(DataFrame.unionByName, reports)


def table_stats(spark, data_dir):
    """Rows and stored size of each warehouse table, largest first."""
    star = star_for(spark, data_dir)
    tables = [(namespace, name, folder) for name, (namespace, folder) in star.locations.items()]
    return stored_table_stats(spark, tables)


def check_relationships(spark, data_dir):
    """Fact rows whose date key is missing from the calendar."""
    star = star_for(spark, data_dir)
    bad = quality.check_relationships(star.fact, "incident_date_key", star.dim_date, "date_key")
    return bad.select("incident_key", "crime_id", "incident_date_key", "incident_date")


def fact_duplicate_incident_keys(spark, data_dir):
    """Incident keys held by more than one fact row."""
    return quality.check_unique(fact_for(spark, data_dir), "incident_key")


def star_join_incidents(spark, data_dir):
    """The fact with its date, offence-type, location and case attributes."""
    s = star_for(spark, data_dir)
    return star_join(s.fact, s.dim_date, s.dim_crime_type, s.dim_location, s.dim_case)


def write_clustered_fact(spark, data_dir):
    """The fact stored partitioned by incident_year and sorted by date, type and location keys."""
    fact = fact_for(spark, data_dir)
    path = warehouse(spark, data_dir).location(MART_NS, "fact_incidents_clustered")
    clustered_write(fact, path, "incident_year", ["incident_date_key", "crime_type_key", "location_key"])
    return read_clustered(spark, path, fact.schema)


def write_fact_for_lookups(spark, data_dir, n_cells: int = 64):
    """The fact stored so that a lookup by date, by offence type or by place alone skips most files."""
    s = star_for(spark, data_dir)
    path = warehouse(spark, data_dir).location(MART_NS, "fact_incidents_by_lookup")
    grid_write(s.fact, path, ["incident_date_key", "crime_type_key", "location_key"], n_cells)
    return read_grid(spark, path)


# ---------------------------------------------------------------- rollups

def incidents_by_year_category(spark, data_dir):
    """Incidents, arrests and domestic incidents per reporting year and crime category."""
    s = star_for(spark, data_dir)
    return rollups.incidents_by_year_category(s.fact, s.dim_crime_type)


def incidents_by_month(spark, data_dir):
    """Incident, arrest and domestic totals per calendar month."""
    s = star_for(spark, data_dir)
    return rollups.incidents_by_month(s.fact, s.dim_date)


def incidents_by_district(spark, data_dir):
    """Incident, arrest and domestic totals per police district."""
    s = star_for(spark, data_dir)
    return rollups.incidents_by_district(s.fact, s.dim_location)


def incidents_by_ward(spark, data_dir):
    """Incident, arrest and domestic totals per ward."""
    s = star_for(spark, data_dir)
    return rollups.incidents_by_ward(s.fact, s.dim_location)


def incidents_by_location_category(spark, data_dir):
    """Incident, arrest and domestic totals per kind of place."""
    s = star_for(spark, data_dir)
    return rollups.incidents_by_location_category(s.fact, s.dim_location)


def incidents_by_severity_year(spark, data_dir):
    """Incident, arrest and domestic totals per severity level and year."""
    s = star_for(spark, data_dir)
    return rollups.incidents_by_severity_year(s.fact, s.dim_crime_type)


def incidents_by_day_of_week(spark, data_dir):
    """Incident, arrest and domestic totals per day of the week."""
    s = star_for(spark, data_dir)
    return rollups.incidents_by_day_of_week(s.fact, s.dim_date)


def incidents_by_case_classification(spark, data_dir):
    """Incident totals per arrest-and-domestic classification, once per record version."""
    s = star_for(spark, data_dir)
    return rollups.incidents_by_case_classification(s.fact, s.dim_case)


def incidents_by_hour_of_day(spark, data_dir):
    """Incident and arrest totals per hour of the day."""
    return rollups.incidents_by_hour_of_day(star_for(spark, data_dir).fact)


def arrest_rate_by_crime_type(spark, data_dir):
    """Share of incidents with an arrest per offence type."""
    s = star_for(spark, data_dir)
    return rollups.arrest_rate_by_crime_type(s.fact, s.dim_crime_type)


def domestic_share_by_community_area(spark, data_dir):
    """Share of domestic incidents per community area."""
    s = star_for(spark, data_dir)
    return rollups.domestic_share_by_community_area(s.fact, s.dim_location)


def weekend_vs_weekday_by_category(spark, data_dir):
    """Incident totals per crime category, weekend against weekday."""
    s = star_for(spark, data_dir)
    return rollups.weekend_vs_weekday_by_category(s.fact, s.dim_date, s.dim_crime_type)


def monthly_trend_by_district(spark, data_dir):
    """Monthly incident and arrest totals per district."""
    s = star_for(spark, data_dir)
    return rollups.monthly_trend_by_district(s.fact, s.dim_date, s.dim_location)


def year_over_year_by_category(spark, data_dir):
    """Incidents per category and year beside the previous year's."""
    s = star_for(spark, data_dir)
    return rollups.year_over_year_by_category(s.fact, s.dim_crime_type)


def top_beats_by_incidents(spark, data_dir):
    """The ten beats with the most incidents."""
    s = star_for(spark, data_dir)
    return rollups.top_beats_by_incidents(s.fact, s.dim_location)


def top_blocks_by_incidents(spark, data_dir):
    """The twenty block addresses with the most incidents."""
    return rollups.top_blocks_by_incidents(star_for(spark, data_dir).fact)


def top_crime_types_per_year(spark, data_dir):
    """The five commonest offence types of each year."""
    s = star_for(spark, data_dir)
    return rollups.top_crime_types_per_year(s.fact, s.dim_crime_type)


def latest_incidents(spark, data_dir):
    """The hundred most recent fact rows, newest first."""
    return rollups.latest_incidents(star_for(spark, data_dir).fact)


# ---------------------------------------------------------------- change feed

def update_batch_summary(spark, data_dir):
    """Per change-feed batch: rows, records, first-seen records and exact repeats."""
    return feed.update_batch_summary(raw_incidents(spark, data_dir), read_incident_updates(spark, data_dir))


def stale_updates_report(spark, data_dir):
    """Change-feed rows older than the version already staged for their record."""
    return feed.stale_updates(staged(spark, data_dir), read_incident_updates(spark, data_dir))


def _merged_staging(spark, data_dir) -> DataFrame:
    return feed.upsert_incident_updates(staged(spark, data_dir), read_incident_updates(spark, data_dir))


def upsert_incident_updates(spark, data_dir):
    """Staging with the change feed merged, written to a new folder and swapped in whole."""
    wh = warehouse(spark, data_dir)
    n_buckets = staging_buckets(spark)
    return wh.publish(_merged_staging(spark, data_dir), STAGING_NS, "stg_incidents",
                      bucket_by=(STAGING_KEY, n_buckets) if n_buckets else None)


def upsert_changed_files(spark, data_dir, run_id: str | None = None):
    """Staging with the change feed merged batch by batch, each rewriting only the files that hold a revised record."""
    table = KeyedTable(spark, warehouse(spark, data_dir, run_id).location(STAGING_NS, "incidents_by_id"), STAGING_KEY)
    table.create(staged(spark, data_dir))
    updates = feed.stage_updates(read_incident_updates(spark, data_dir)).checkpoint()
    for (batch,) in updates.select("batch_id").distinct().orderBy("batch_id").collect():
        table.upsert(latest_per_key(updates.where(F.col("batch_id") == batch), STAGING_KEY, feed.UPDATE_ORDER).select(*STAGING_COLUMNS))
    return table.read()


def keep_location_keys(spark, data_dir, run_id: str | None = None):
    """Every place that any delivery named, with a key that later deliveries don't change.

    The extract comes first, then the feed's batches in order. Calling it again with the same ``run_id`` keeps all keys, and numbers only places
    that are new since.
    """
    registry = KeyRegistry(spark, warehouse(spark, data_dir, run_id).location(MART_NS, "kept_location_keys"), dims.LOCATION_COLUMNS, "location_key")
    registry.add(staged(spark, data_dir).select(*dims.filled_location()), first_batch=F.lit(None).cast("long"))
    updates = feed.stage_updates(read_incident_updates(spark, data_dir)).select("batch_id", *dims.filled_location()).distinct().checkpoint()
    for (batch,) in updates.select("batch_id").distinct().orderBy("batch_id").collect():
        registry.add(updates.where(F.col("batch_id") == batch), first_batch=F.lit(batch).cast("long"))
    return registry.read()


def incident_version_history(spark, data_dir):
    """Every known version of every record, with the period in which it was the latest."""
    return feed.version_history(staged(spark, data_dir), read_incident_updates(spark, data_dir))


# The first of every month from 2016-01 to 2025-07.
MONTHS = [date(year, month, 1) for year in range(2016, 2026) for month in range(1, 13) if (year, month) <= (2025, 7)]


def totals_as_known(spark, data_dir, moments: Sequence[date] = MONTHS):
    """Totals per crime and location category as they were known at the start of each month, or of any other days."""
    return feed.totals_as_known(incident_version_history(spark, data_dir), moments)


def refresh_daily_summary(spark, data_dir):
    """The stored daily summary per offence type, brought up to date from the change feed.

    Days that the feed doesn't affect are carried over. The new summary takes the old one's place in the
    catalog when it is complete, so readers find a whole one at any time.
    """
    stg, wh = staged(spark, data_dir), warehouse(spark, data_dir)
    before = wh.publish(feed.daily_summary(stg), MART_NS, "daily_summary", version=f"{wh.run_id}-before")
    return wh.publish(feed.refreshed_summary(before, stg, read_incident_updates(spark, data_dir)), MART_NS, "daily_summary")


def load_audit(spark, data_dir):
    """Inserted, updated and deleted records between staging and staging with the feed merged.

    The merge only touches records present in the staged feed; every other record is
    carried over unchanged. So both versions are first narrowed to those records (a semi
    join), and only they are compared row by row -- exact, and a fraction of the work.
    """
    touched = feed.stage_updates(read_incident_updates(spark, data_dir)).select("crime_id").distinct()
    before = staged(spark, data_dir).join(touched, "crime_id", "left_semi")
    after = _merged_staging(spark, data_dir).join(touched, "crime_id", "left_semi")
    diff = version_diff(before.select(*STAGING_COLUMNS), after.select(*STAGING_COLUMNS), "crime_id")
    return diff.select(F.lit(STAGING_NS).alias("schema_name"), F.lit("stg_incidents").alias("table_name"), "*")


def rebuild_after_upsert(spark, data_dir):
    """Merge the change feed into staging, then rebuild the dimensions and the fact from it."""
    wh = warehouse(spark, data_dir)
    star = build_tables(spark, None, wh, DEFAULT_AS_OF, staged=_merged_staging(spark, data_dir))
    return star.fact


# ---------------------------------------------------------------- CSV extracts

def quarantine_malformed_lines(spark, data_dir):
    """Malformed lines of the CSV extract files, the reason a file is rejected."""
    return csv_lines.malformed_lines(read_export_lines(spark, data_dir))


def ingest_csv_extract(spark, data_dir):
    """Full refresh of raw.raw_incidents from the accepted extract files.

    Rejected files are listed with their malformed line numbers in raw.rejected_lines,
    and the load is confirmed by counting the stored table.
    """
    prepare_session(spark)
    lines = read_export_lines(spark, data_dir)
    wh = warehouse(spark, data_dir)
    run_concurrently([
        lambda: wh.publish(csv_lines.malformed_lines(lines).select("file_name", "line_number"), "raw", "rejected_lines"),
        lambda: wh.publish(csv_lines.accepted_records(lines), "raw", "raw_incidents"),
    ], threads=2)
    loaded = wh.read("raw", "raw_incidents")
    rejected = broadcast_small(wh.read("raw", "rejected_lines").select("file_name").distinct())
    expected = lines.where((F.col("line_number") > 1) & (F.col("line") != "")).join(rejected, "file_name", "left_anti").count()
    if (stored := loaded.count()) != expected:
        raise RuntimeError(f"the load stored {stored} records of {expected} accepted lines")
    return loaded


def union_extracts(spark, data_dir):
    """The loaded raw table together with the records of accepted CSV files."""
    raw = raw_incidents(spark, data_dir).select(*RAW_COLUMNS)
    return raw.unionByName(csv_lines.accepted_records(read_export_lines(spark, data_dir)))


# ---------------------------------------------------------------- streaming

def _stream_dirs(spark, data_dir, name, run_id):
    """Table and checkpoint folder of a stream: the same ``run_id`` resumes where that run stopped."""
    wh = warehouse(spark, data_dir, run_id)
    base = f"{wh.root}/streams/{name}/run={wh.run_id}"
    return f"{base}/table", f"{base}/checkpoint"


def stream_stage_incidents(spark, data_dir, run_id: str | None = None):
    """Staging produced by a restartable stream over the raw files.

    Readers of the staging table keep its earlier copy until the stream has caught up with the files.
    """
    prepare_session(spark)
    table, ckpt = _stream_dirs(spark, data_dir, "stg_incidents", run_id)
    streams.stream_stage_incidents(spark, *streams.stream_source(spark, data_dir, "raw_incidents"), table, ckpt).awaitTermination()
    warehouse(spark, data_dir, run_id).swap_in(STAGING_NS, "stg_incidents", table)
    return spark.read.parquet(table).select(*STAGING_COLUMNS)


def stream_quality_flag_counts(spark, data_dir, run_id: str | None = None):
    """Running staged-row counts per quality flag from a restartable stream."""
    prepare_session(spark)
    table, ckpt = _stream_dirs(spark, data_dir, "quality_flag_counts", run_id)
    streams.stream_quality_flag_counts(spark, *streams.stream_source(spark, data_dir, "raw_incidents"), table, ckpt).awaitTermination()
    return read_latest_epoch(spark, table, ["data_quality_flag", "n_rows"])


def windowed_daily_counts_late_data(spark, data_dir, run_id: str | None = None):
    """Daily incident counts from a stream that drops records arriving too late."""
    prepare_session(spark)
    table, ckpt = _stream_dirs(spark, data_dir, "daily_counts", run_id)
    streams.stream_daily_counts(spark, *streams.stream_source(spark, data_dir, "incident_arrivals"), table, ckpt).awaitTermination()
    return read_latest_epoch(spark, table, ["incident_date", "incidents"])


def stream_upsert_incident_updates(spark, data_dir, run_id: str | None = None):
    """Staging with the change feed merged into a stored table by a restartable stream."""
    prepare_session(spark)
    root, ckpt = _stream_dirs(spark, data_dir, "merged_incidents", run_id)
    table = streams.merged_table(spark, root, staged(spark, data_dir))
    streams.stream_apply_updates(spark, *streams.stream_source(spark, data_dir, "incident_updates"), table, ckpt).awaitTermination()
    return table.read().select(*STAGING_COLUMNS)


def stream_unmatched_updates(spark, data_dir, run_id: str | None = None):
    """Records of the change feed that the extract lacks, after both have streamed in."""
    prepare_session(spark)
    table, ckpt = _stream_dirs(spark, data_dir, "record_ids", run_id)
    sources = [streams.stream_source(spark, data_dir, name) for name in ("raw_incidents", "incident_updates")]
    streams.stream_record_ids(spark, *sources, table, ckpt).awaitTermination()
    return streams.unmatched_updates(spark, table)
