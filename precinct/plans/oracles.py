"""Oracle SQL, in the DuckDB dialect, stating what the incident queries return.

Tests run these statements over the source tables (registered as views under their own
names) and compare the results with the Spark jobs. They are written independently of
the DataFrame code, straight from the rules the jobs implement, so a disagreement points
at one side or the other. Queries whose result is an estimate, a stored layout or a
stream have no statement here; they are tested against exact computations instead.
"""

from __future__ import annotations

import re

# Typed, flagged staging rows of records with an ID reported from 2015 on.
STAGED_INCIDENTS_SQL = """
stg AS (
  SELECT
    CAST(trim("ID") AS INTEGER) AS crime_id,
    "Case_Number" AS case_number,
    coalesce(try_strptime("Date", '%m/%d/%Y %I:%M:%S %p'), try_strptime("Date", '%Y-%m-%d %H:%M:%S')) AS incident_datetime,
    CAST(trim("Year") AS INTEGER) AS incident_year,
    CAST(coalesce(try_strptime("Date", '%m/%d/%Y %I:%M:%S %p'), try_strptime("Date", '%Y-%m-%d %H:%M:%S')) AS DATE) AS incident_date,
    "IUCR" AS iucr_code,
    "Primary_Type" AS primary_crime_type,
    "Description" AS crime_description,
    "FBI_Code" AS fbi_code,
    "Block" AS block_address,
    "Location_Description" AS location_description,
    "Beat" AS beat,
    "District" AS district,
    CAST(trim("Ward") AS INTEGER) AS ward,
    "Community_Area" AS community_area,
    CAST("X_Coordinate" AS DECIMAL(18,9)) AS x_coordinate,
    CAST("Y_Coordinate" AS DECIMAL(18,9)) AS y_coordinate,
    CAST("Latitude" AS DECIMAL(18,9)) AS latitude,
    CAST("Longitude" AS DECIMAL(18,9)) AS longitude,
    "Arrest" AS was_arrest_made,
    "Domestic" AS is_domestic_violence,
    coalesce(try_strptime("Updated_On", '%m/%d/%Y %I:%M:%S %p'), try_strptime("Updated_On", '%Y-%m-%d %H:%M:%S')) AS last_updated_at,
    CASE WHEN "Date" IS NULL THEN 'MISSING_DATE'
         WHEN "Primary_Type" IS NULL THEN 'MISSING_CRIME_TYPE'
         WHEN "Location_Description" IS NULL THEN 'MISSING_LOCATION'
         ELSE 'VALID' END AS data_quality_flag
  FROM raw_incidents
  WHERE "ID" IS NOT NULL AND CAST(trim("Year") AS INTEGER) >= 2015
)"""

# Offence-type dimension: commonest FBI code per complete triple (NULL loses ties).
DIM_CRIME_TYPE_SQL = """
type_counts AS (
  SELECT iucr_code, primary_crime_type, crime_description, fbi_code, count(*) AS n
  FROM stg
  WHERE iucr_code IS NOT NULL AND primary_crime_type IS NOT NULL AND crime_description IS NOT NULL
  GROUP BY ALL
),
type_best AS (
  SELECT *, row_number() OVER (PARTITION BY iucr_code, primary_crime_type, crime_description
                               ORDER BY n DESC, fbi_code ASC NULLS LAST) AS rn
  FROM type_counts
),
dim_crime_type AS (
  SELECT md5(iucr_code || '-' || primary_crime_type || '-' || crime_description) AS crime_type_key,
         iucr_code, fbi_code, primary_crime_type, crime_description,
         CASE WHEN primary_crime_type IN ('HOMICIDE', 'ASSAULT', 'BATTERY', 'CRIMINAL SEXUAL ASSAULT') THEN 'Violent Crime'
              WHEN primary_crime_type IN ('BURGLARY', 'THEFT', 'MOTOR VEHICLE THEFT', 'ROBBERY') THEN 'Property Crime'
              WHEN primary_crime_type IN ('NARCOTICS', 'OTHER NARCOTIC VIOLATION') THEN 'Drug Related'
              WHEN primary_crime_type IN ('PUBLIC PEACE VIOLATION', 'DISORDERLY CONDUCT') THEN 'Public Order'
              ELSE 'Other' END AS crime_category,
         CASE WHEN primary_crime_type IN ('HOMICIDE', 'CRIMINAL SEXUAL ASSAULT') THEN 'High Severity'
              WHEN primary_crime_type IN ('ASSAULT', 'BATTERY', 'ROBBERY', 'BURGLARY') THEN 'Medium Severity'
              ELSE 'Low Severity' END AS severity_level,
         TIMESTAMP '2018-08-15 00:00:00' AS created_at
  FROM type_best WHERE rn = 1
)"""

# Location dimension: distinct filled tuples numbered in binary text order, masked, labelled.
DIM_LOCATION_SQL = """
filled AS (
  SELECT coalesce(beat, '-1') AS beat, coalesce(district, '-1') AS district,
         coalesce(CAST(ward AS VARCHAR), '-1') AS ward, coalesce(community_area, '-1') AS community_area,
         coalesce(location_description, 'Unknown') AS location_description,
         coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
         coalesce(x_coordinate, 0) AS x_coordinate, coalesce(y_coordinate, 0) AS y_coordinate
  FROM stg
),
location_tuples AS (
  SELECT CAST(row_number() OVER (ORDER BY beat, district, ward, community_area, location_description,
                                  latitude, longitude, x_coordinate, y_coordinate) AS BIGINT) AS location_key, *
  FROM (SELECT DISTINCT * FROM filled)
),
dim_location AS (
  SELECT location_key, beat, district, ward, community_area, location_description,
         CASE WHEN location_description ILIKE '%STREET%' OR location_description ILIKE '%SIDEWALK%' THEN 'Street/Public Area'
              WHEN location_description ILIKE '%RESIDENCE%' OR location_description ILIKE '%APARTMENT%' THEN 'Residential'
              WHEN location_description ILIKE '%STORE%' OR location_description ILIKE '%RESTAURANT%' THEN 'Commercial'
              WHEN location_description ILIKE '%SCHOOL%' OR location_description ILIKE '%COLLEGE%' THEN 'Educational'
              WHEN location_description ILIKE '%PARK%' OR location_description ILIKE '%BEACH%' THEN 'Recreational'
              ELSE 'Other' END AS location_category,
         CASE WHEN latitude <> 0 AND longitude <> 0 THEN latitude END AS latitude,
         CASE WHEN latitude <> 0 AND longitude <> 0 THEN longitude END AS longitude,
         nullif(x_coordinate, 0) AS x_coordinate,
         nullif(y_coordinate, 0) AS y_coordinate,
         CASE WHEN beat = '-1' THEN 'Unknown Beat' ELSE 'Beat ' || beat END AS beat_name,
         CASE WHEN district = '-1' THEN 'Unknown District' ELSE 'District ' || district END AS district_name,
         CASE WHEN ward = '-1' THEN 'Unknown Ward' ELSE 'Ward ' || ward END AS ward_name,
         TRUE AS has_coordinates,
         TIMESTAMP '2018-08-15 00:00:00' AS created_at
  FROM location_tuples
)"""

# Case dimension: distinct record versions keyed by the hashed crime_id.
DIM_CASE_SQL = """
dim_case AS (
  SELECT md5(CAST(crime_id AS VARCHAR)) AS case_key, crime_id, case_number, was_arrest_made, is_domestic_violence,
         CASE WHEN was_arrest_made AND is_domestic_violence THEN 'Domestic with Arrest'
              WHEN was_arrest_made AND NOT is_domestic_violence THEN 'Non-Domestic with Arrest'
              WHEN NOT was_arrest_made AND is_domestic_violence THEN 'Domestic without Arrest'
              WHEN NOT was_arrest_made AND NOT is_domestic_violence THEN 'Non-Domestic without Arrest'
              ELSE 'Unknown' END AS case_classification,
         data_quality_flag,
         coalesce(data_quality_flag = 'VALID', FALSE) AS is_high_quality,
         TIMESTAMP '2018-08-15 00:00:00' AS created_at
  FROM (SELECT DISTINCT crime_id, case_number, was_arrest_made, is_domestic_violence, data_quality_flag FROM stg)
)"""

# Calendar from 2010-01-01 up to, but excluding, 2030-12-31.
DIM_DATE_SQL = """
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
         CAST(d AS DATE) AS calendar_date,
         CAST(year(d) AS INTEGER) AS year_number,
         'Y' || year(d) AS year_name,
         CAST(quarter(d) AS INTEGER) AS quarter_number,
         'Q' || quarter(d) || ' ' || year(d) AS quarter_name,
         CAST(month(d) AS INTEGER) AS month_number,
         rpad(strftime(d, '%B'), 9, ' ') AS month_name,
         strftime(d, '%b') AS month_short_name,
         'M' || lpad(CAST(month(d) AS VARCHAR), 2, '0') || ' ' || year(d) AS month_year_name,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         CAST(dayofweek(d) AS INTEGER) AS day_of_week_number,
         rpad(strftime(d, '%A'), 9, ' ') AS day_of_week_name,
         strftime(d, '%a') AS day_of_week_short_name,
         CAST(day(d) AS INTEGER) AS day_of_month,
         CAST(dayofyear(d) AS INTEGER) AS day_of_year,
         dayofweek(d) NOT IN (0, 6) AS is_weekday,
         dayofweek(d) IN (0, 6) AS is_weekend,
         CAST(d AS DATE) = DATE '2018-08-15' AS is_current_day,
         year(d) = 2018 AS is_current_year
  FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2030-12-30', INTERVAL 1 DAY) AS t(d)
)"""

# Fact: VALID rows, offence type by exact triple, location by the seven filled parts.
FACT_INCIDENTS_SQL = """
fact AS (
  SELECT md5(CAST(s.crime_id AS VARCHAR)) AS incident_key, s.crime_id,
         CAST(year(s.incident_date) * 10000 + month(s.incident_date) * 100 + day(s.incident_date) AS INTEGER) AS incident_date_key,
         t.crime_type_key, l.location_key, md5(CAST(s.crime_id AS VARCHAR)) AS case_key,
         s.case_number, s.block_address, s.incident_datetime, s.incident_date, s.incident_year,
         1 AS incident_count,
         CASE WHEN s.was_arrest_made THEN 1 ELSE 0 END AS arrest_count,
         CASE WHEN s.is_domestic_violence THEN 1 ELSE 0 END AS domestic_violence_count,
         s.latitude, s.longitude, s.last_updated_at,
         TIMESTAMP '2018-08-15 00:00:00' AS fact_created_at
  FROM stg s
  LEFT JOIN dim_crime_type t
    ON s.iucr_code = t.iucr_code AND s.primary_crime_type = t.primary_crime_type AND s.crime_description = t.crime_description
  LEFT JOIN dim_location l
    ON coalesce(s.beat, '-1') = l.beat AND coalesce(s.district, '-1') = l.district
   AND coalesce(CAST(s.ward AS VARCHAR), '-1') = l.ward AND coalesce(s.community_area, '-1') = l.community_area
   AND coalesce(s.location_description, 'Unknown') = l.location_description
   AND coalesce(s.latitude, 0) = coalesce(l.latitude, 0) AND coalesce(s.longitude, 0) = coalesce(l.longitude, 0)
  WHERE s.data_quality_flag = 'VALID'
)"""

STAR_CTES = ",".join([STAGED_INCIDENTS_SQL, DIM_CRIME_TYPE_SQL, DIM_LOCATION_SQL, DIM_CASE_SQL, DIM_DATE_SQL,
                      FACT_INCIDENTS_SQL])


def _with(body: str, ctes: str = STAR_CTES) -> str:
    return f"WITH {ctes}\n{body}"


def _rollup(dim: str, fact_key: str, dim_key: str, groups: str,
            measures: str = "incidents, arrests, domestic_incidents") -> str:
    sums = {
        "incidents": "CAST(sum(incident_count) AS BIGINT) AS incidents",
        "arrests": "CAST(sum(arrest_count) AS BIGINT) AS arrests",
        "domestic_incidents": "CAST(sum(domestic_violence_count) AS BIGINT) AS domestic_incidents",
    }
    picked = ", ".join(sums[m.strip()] for m in measures.split(","))
    return _with(f"SELECT {groups}, {picked} FROM fact f LEFT JOIN {dim} d ON f.{fact_key} = d.{dim_key} GROUP BY {groups}")


STAGING_ONLY = STAGED_INCIDENTS_SQL

ORACLES: dict[str, str] = {
    "stage_incidents": _with("SELECT * FROM stg", STAGING_ONLY),
    "stage_incidents_minimal": """
        SELECT "Case_Number" AS case_id,
               coalesce(try_strptime("Date", '%m/%d/%Y %I:%M:%S %p'), try_strptime("Date", '%Y-%m-%d %H:%M:%S')) AS event_datetime,
               CAST(coalesce(try_strptime("Date", '%m/%d/%Y %I:%M:%S %p'), try_strptime("Date", '%Y-%m-%d %H:%M:%S')) AS DATE) AS crime_date,
               "Primary_Type" AS crime_type, "Description" AS description, "Location_Description" AS location,
               CAST("Arrest" AS VARCHAR) = 'true' AS is_arrest, CAST("Domestic" AS VARCHAR) = 'true' AS is_domestic
        FROM raw_incidents""",
    "quality_flag_summary": _with(
        "SELECT incident_year, data_quality_flag, count(*) AS n_rows FROM stg GROUP BY ALL", STAGING_ONLY),
    "check_not_null": _with("SELECT * FROM stg WHERE case_number IS NULL", STAGING_ONLY),
    "check_unique": _with(
        "SELECT crime_id, count(*) AS n FROM stg WHERE crime_id IS NOT NULL GROUP BY crime_id HAVING count(*) > 1",
        STAGING_ONLY),
    "check_accepted_values": _with(
        "SELECT data_quality_flag AS value, count(*) AS n FROM stg WHERE data_quality_flag NOT IN "
        "('VALID', 'MISSING_DATE', 'MISSING_CRIME_TYPE', 'MISSING_LOCATION') GROUP BY 1", STAGING_ONLY),
    "failing_records": _with(
        "SELECT * FROM stg WHERE crime_id IN (SELECT crime_id FROM stg GROUP BY crime_id HAVING count(*) > 1)",
        STAGING_ONLY),
    "coordinate_gaps_by_district": _with("""
        SELECT coalesce(district, '-1') AS district, count(*) AS n_rows,
               count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR latitude = 0 OR longitude = 0) AS n_missing_pair,
               count(*) FILTER (WHERE x_coordinate IS NULL OR y_coordinate IS NULL OR x_coordinate = 0 OR y_coordinate = 0) AS n_missing_grid
        FROM stg GROUP BY 1""", STAGING_ONLY),
    "repeat_case_numbers": _with("""
        SELECT case_number, count(DISTINCT crime_id) AS n_incidents, count(*) AS n_rows
        FROM stg WHERE case_number IS NOT NULL GROUP BY 1 HAVING count(DISTINCT crime_id) > 1""", STAGING_ONLY),
    "most_recently_updated": _with("""
        SELECT CAST(row_number() OVER (ORDER BY last_updated_at DESC NULLS LAST, crime_id) AS INTEGER) AS position,
               crime_id, last_updated_at
        FROM stg ORDER BY last_updated_at DESC NULLS LAST, crime_id LIMIT 10""", STAGING_ONLY),
    "classify_crime_types": _with("""
        SELECT primary_crime_type, crime_category, severity_level, count(*) AS n_rows FROM (
          SELECT primary_crime_type,
            CASE WHEN primary_crime_type IN ('HOMICIDE', 'ASSAULT', 'BATTERY', 'CRIMINAL SEXUAL ASSAULT') THEN 'Violent Crime'
                 WHEN primary_crime_type IN ('BURGLARY', 'THEFT', 'MOTOR VEHICLE THEFT', 'ROBBERY') THEN 'Property Crime'
                 WHEN primary_crime_type IN ('NARCOTICS', 'OTHER NARCOTIC VIOLATION') THEN 'Drug Related'
                 WHEN primary_crime_type IN ('PUBLIC PEACE VIOLATION', 'DISORDERLY CONDUCT') THEN 'Public Order'
                 ELSE 'Other' END AS crime_category,
            CASE WHEN primary_crime_type IN ('HOMICIDE', 'CRIMINAL SEXUAL ASSAULT') THEN 'High Severity'
                 WHEN primary_crime_type IN ('ASSAULT', 'BATTERY', 'ROBBERY', 'BURGLARY') THEN 'Medium Severity'
                 ELSE 'Low Severity' END AS severity_level
          FROM stg WHERE primary_crime_type IS NOT NULL) GROUP BY ALL""", STAGING_ONLY),
    "confirm_load_count": "SELECT count(*) AS n_rows FROM raw_incidents",
    "crime_type_counts": _with("SELECT * FROM type_counts"),
    "most_frequent_fbi_code": _with(
        "SELECT iucr_code, primary_crime_type, crime_description, fbi_code, n AS fbi_code_count FROM type_best WHERE rn = 1"),
    "build_dim_crime_type": _with("SELECT * FROM dim_crime_type"),
    "distinct_locations": _with("SELECT *, count(*) AS n_rows FROM filled GROUP BY ALL"),
    "sequence_location_keys": _with("SELECT * FROM location_tuples"),
    "build_dim_location": _with("SELECT * FROM dim_location"),
    "build_dim_case": _with("SELECT * FROM dim_case"),
    "build_fact_incidents": _with("SELECT * FROM fact"),
    "fact_duplicate_incident_keys": _with(
        "SELECT incident_key, count(*) AS n FROM fact WHERE incident_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1"),
    "check_relationships": _with("""
        SELECT incident_key, crime_id, incident_date_key, incident_date FROM fact
        WHERE incident_date_key IS NOT NULL AND incident_date_key NOT IN (SELECT date_key FROM dim_date)"""),
    "incidents_by_year_category": _rollup("dim_crime_type", "crime_type_key", "crime_type_key",
                                          "f.incident_year, d.crime_category"),
    "incidents_by_severity_year": _rollup("dim_crime_type", "crime_type_key", "crime_type_key",
                                          "d.severity_level, f.incident_year"),
    "incidents_by_month": _rollup("dim_date", "incident_date_key", "date_key",
                                  "d.year_number, d.month_number, d.month_year_name"),
    "incidents_by_day_of_week": _rollup("dim_date", "incident_date_key", "date_key",
                                        "d.day_of_week_number, d.day_of_week_name"),
    "incidents_by_district": _rollup("dim_location", "location_key", "location_key", "d.district, d.district_name"),
    "incidents_by_ward": _rollup("dim_location", "location_key", "location_key", "d.ward, d.ward_name"),
    "incidents_by_location_category": _rollup("dim_location", "location_key", "location_key", "d.location_category"),
    "incidents_by_case_classification": _rollup("dim_case", "case_key", "case_key", "d.case_classification"),
    "incidents_by_hour_of_day": _with("""
        SELECT CAST(hour(incident_datetime) AS INTEGER) AS hour_of_day, CAST(sum(incident_count) AS BIGINT) AS incidents,
               CAST(sum(arrest_count) AS BIGINT) AS arrests
        FROM fact WHERE incident_datetime IS NOT NULL GROUP BY 1"""),
    "arrest_rate_by_crime_type": _with("""
        SELECT d.primary_crime_type, CAST(sum(incident_count) AS BIGINT) AS incidents, CAST(sum(arrest_count) AS BIGINT) AS arrests,
               CAST(sum(arrest_count) AS DOUBLE) / sum(incident_count) AS arrest_rate
        FROM fact f LEFT JOIN dim_crime_type d ON f.crime_type_key = d.crime_type_key GROUP BY 1"""),
    "domestic_share_by_community_area": _with("""
        SELECT d.community_area, CAST(sum(incident_count) AS BIGINT) AS incidents,
               CAST(sum(domestic_violence_count) AS BIGINT) AS domestic_incidents,
               CAST(sum(domestic_violence_count) AS DOUBLE) / sum(incident_count) AS domestic_share
        FROM fact f LEFT JOIN dim_location d ON f.location_key = d.location_key GROUP BY 1"""),
    "weekend_vs_weekday_by_category": _with("""
        SELECT t.crime_category, d.is_weekend, CAST(sum(incident_count) AS BIGINT) AS incidents,
               CAST(sum(arrest_count) AS BIGINT) AS arrests, CAST(sum(domestic_violence_count) AS BIGINT) AS domestic_incidents
        FROM fact f LEFT JOIN dim_date d ON f.incident_date_key = d.date_key
        LEFT JOIN dim_crime_type t ON f.crime_type_key = t.crime_type_key GROUP BY 1, 2"""),
    "monthly_trend_by_district": _with("""
        SELECT l.district, d.year_number, d.month_number, CAST(sum(incident_count) AS BIGINT) AS incidents,
               CAST(sum(arrest_count) AS BIGINT) AS arrests
        FROM fact f LEFT JOIN dim_date d ON f.incident_date_key = d.date_key
        LEFT JOIN dim_location l ON f.location_key = l.location_key GROUP BY 1, 2, 3"""),
    "year_over_year_by_category": _with("""
        , yearly AS (
          SELECT d.crime_category, f.incident_year, CAST(sum(incident_count) AS BIGINT) AS incidents
          FROM fact f LEFT JOIN dim_crime_type d ON f.crime_type_key = d.crime_type_key
          WHERE f.incident_year IS NOT NULL GROUP BY 1, 2)
        SELECT y.crime_category, y.incident_year, y.incidents, p.incidents AS prior_incidents,
               y.incidents / p.incidents - 1 AS change_ratio
        FROM yearly y LEFT JOIN yearly p
          ON y.crime_category IS NOT DISTINCT FROM p.crime_category AND p.incident_year = y.incident_year - 1"""
        .replace("\n        , yearly", ", yearly", 1)),
    "top_beats_by_incidents": _with("""
        SELECT CAST(row_number() OVER (ORDER BY incidents DESC, beat) AS INTEGER) AS rank, beat, incidents FROM (
          SELECT l.beat, CAST(sum(incident_count) AS BIGINT) AS incidents
          FROM fact f JOIN dim_location l ON f.location_key = l.location_key GROUP BY 1)
        ORDER BY incidents DESC, beat LIMIT 10"""),
    "top_blocks_by_incidents": _with("""
        SELECT CAST(row_number() OVER (ORDER BY incidents DESC, block_address) AS INTEGER) AS rank, block_address, incidents FROM (
          SELECT block_address, CAST(sum(incident_count) AS BIGINT) AS incidents
          FROM fact WHERE block_address IS NOT NULL GROUP BY 1)
        ORDER BY incidents DESC, block_address LIMIT 20"""),
    "top_crime_types_per_year": _with("""
        SELECT * FROM (
          SELECT incident_year, CAST(row_number() OVER (PARTITION BY incident_year ORDER BY incidents DESC, primary_crime_type) AS INTEGER) AS rank,
                 primary_crime_type, incidents FROM (
            SELECT f.incident_year, t.primary_crime_type, CAST(sum(incident_count) AS BIGINT) AS incidents
            FROM fact f JOIN dim_crime_type t ON f.crime_type_key = t.crime_type_key GROUP BY 1, 2))
        WHERE rank <= 5"""),
}

# Staged change-feed rows, keeping the batch and the raw update text.
STAGED_UPDATES_SQL = STAGED_INCIDENTS_SQL.replace("stg AS (", "upd AS (", 1).replace(
    "FROM raw_incidents", "FROM incident_updates").replace(
    "ELSE 'VALID' END AS data_quality_flag",
    "ELSE 'VALID' END AS data_quality_flag, batch_id, \"Updated_On\" AS updated_on_text")

_UPSERT_BODY = """
, winners AS (
  SELECT * EXCLUDE (batch_id, updated_on_text) FROM (
    SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY batch_id DESC, last_updated_at DESC NULLS LAST,
                                 updated_on_text DESC) AS rn FROM upd) WHERE rn = 1
)
, merged AS (
  SELECT * FROM stg WHERE crime_id NOT IN (SELECT crime_id FROM winners)
  UNION ALL SELECT * EXCLUDE (rn) FROM winners
)"""

ORACLES.update({
    "classify_locations": _with("""
        SELECT location_description,
               CASE WHEN location_description ILIKE '%STREET%' OR location_description ILIKE '%SIDEWALK%' THEN 'Street/Public Area'
                    WHEN location_description ILIKE '%RESIDENCE%' OR location_description ILIKE '%APARTMENT%' THEN 'Residential'
                    WHEN location_description ILIKE '%STORE%' OR location_description ILIKE '%RESTAURANT%' THEN 'Commercial'
                    WHEN location_description ILIKE '%SCHOOL%' OR location_description ILIKE '%COLLEGE%' THEN 'Educational'
                    WHEN location_description ILIKE '%PARK%' OR location_description ILIKE '%BEACH%' THEN 'Recreational'
                    ELSE 'Other' END AS location_category,
               count(*) AS n_rows
        FROM stg WHERE location_description IS NOT NULL GROUP BY 1""", STAGING_ONLY),
    "source_freshness": """
        SELECT max_loaded_at, CAST(epoch(TIMESTAMP '2025-07-03 00:00:00') - epoch(max_loaded_at) AS BIGINT) AS age_s,
               CASE WHEN max_loaded_at IS NULL OR epoch(TIMESTAMP '2025-07-03 00:00:00') - epoch(max_loaded_at) > 604800 THEN 'error'
                    WHEN epoch(TIMESTAMP '2025-07-03 00:00:00') - epoch(max_loaded_at) > 86400 THEN 'warn'
                    ELSE 'pass' END AS status
        FROM (SELECT max(coalesce(try_strptime("Updated_On", '%m/%d/%Y %I:%M:%S %p'),
                                  try_strptime("Updated_On", '%Y-%m-%d %H:%M:%S'))) AS max_loaded_at FROM raw_incidents)""",
    "update_batch_summary": """
        WITH u AS (SELECT *, CAST(trim("ID") AS INTEGER) AS rid FROM incident_updates),
        first_seen AS (
          SELECT rid, min(batch_id) AS batch_id FROM u GROUP BY rid
          HAVING rid NOT IN (SELECT CAST(trim("ID") AS INTEGER) FROM raw_incidents WHERE "ID" IS NOT NULL)),
        distinct_rows AS (SELECT batch_id, count(*) AS d FROM (SELECT DISTINCT * EXCLUDE (rid) FROM u) GROUP BY 1)
        SELECT b.batch_id, count(*) AS n_rows, count(DISTINCT rid) AS n_ids,
               coalesce(any_value(f.n), 0) AS n_new_ids, count(*) - any_value(dr.d) AS n_repeated_rows
        FROM u b
        LEFT JOIN (SELECT batch_id, count(*) AS n FROM first_seen GROUP BY 1) f ON f.batch_id = b.batch_id
        LEFT JOIN distinct_rows dr ON dr.batch_id = b.batch_id
        GROUP BY b.batch_id""",
    "stale_updates_report": _with("""
        SELECT DISTINCT u.crime_id, u.batch_id, u.last_updated_at, t.target_latest
        FROM upd u JOIN (SELECT crime_id, max(last_updated_at) AS target_latest FROM stg GROUP BY 1) t
          ON u.crime_id = t.crime_id
        WHERE u.last_updated_at < t.target_latest""", STAGED_INCIDENTS_SQL + "," + STAGED_UPDATES_SQL),
    "upsert_incident_updates": _with(_UPSERT_BODY.replace("\n, winners", ", winners", 1) + "\nSELECT * FROM merged",
                                     STAGED_INCIDENTS_SQL + "," + STAGED_UPDATES_SQL),
    "load_audit": _with(_UPSERT_BODY.replace("\n, winners", ", winners", 1) + """
        , before_rows AS (SELECT *, count(*) AS n FROM stg GROUP BY ALL)
        , after_rows AS (SELECT *, count(*) AS n FROM merged GROUP BY ALL)
        , changed AS (
          SELECT DISTINCT crime_id FROM (
            (SELECT * FROM before_rows EXCEPT SELECT * FROM after_rows)
            UNION ALL (SELECT * FROM after_rows EXCEPT SELECT * FROM before_rows)))
        SELECT 'staging' AS schema_name, 'stg_incidents' AS table_name,
          (SELECT count(DISTINCT crime_id) FROM merged WHERE crime_id NOT IN (SELECT crime_id FROM stg)) AS total_inserts,
          (SELECT count(*) FROM changed WHERE crime_id IN (SELECT crime_id FROM stg) AND crime_id IN (SELECT crime_id FROM merged)) AS total_updates,
          (SELECT count(DISTINCT crime_id) FROM stg WHERE crime_id NOT IN (SELECT crime_id FROM merged)) AS total_deletes""",
                        STAGED_INCIDENTS_SQL + "," + STAGED_UPDATES_SQL),
    "star_join_incidents": _with("""
        SELECT f.incident_key, f.crime_id, d.calendar_date, d.year_number, d.month_year_name, d.day_of_week_name, d.is_weekend,
               t.primary_crime_type, t.crime_category, t.severity_level, l.location_category, l.beat, l.district, l.ward,
               l.community_area, c.case_classification, f.incident_count, f.arrest_count, f.domestic_violence_count
        FROM fact f
        LEFT JOIN dim_date d ON f.incident_date_key = d.date_key
        LEFT JOIN dim_crime_type t ON f.crime_type_key = t.crime_type_key
        LEFT JOIN dim_location l ON f.location_key = l.location_key
        LEFT JOIN dim_case c ON f.case_key = c.case_key"""),
    "build_dim_location_true_coordinates": _with(
        "SELECT * REPLACE (latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates) FROM dim_location"),
    "build_fact_incidents_exact_location": _with(
        FACT_INCIDENTS_SQL.replace("fact AS (", "", 1).rstrip().rstrip(")")
        .replace("LEFT JOIN dim_location l", "LEFT JOIN location_tuples l")
        .replace("AND coalesce(s.latitude, 0) = coalesce(l.latitude, 0) AND coalesce(s.longitude, 0) = coalesce(l.longitude, 0)",
                 "AND coalesce(s.latitude, 0) = l.latitude AND coalesce(s.longitude, 0) = l.longitude"
                 " AND coalesce(s.x_coordinate, 0) = l.x_coordinate AND coalesce(s.y_coordinate, 0) = l.y_coordinate")),
})

# The star rebuilt from staging with the change feed merged in.
_MERGED_STAGING_CTES = (
    STAGED_INCIDENTS_SQL.replace("stg AS (", "stg0 AS (", 1) + "," + STAGED_UPDATES_SQL
    + _UPSERT_BODY.replace("SELECT * FROM stg WHERE", "SELECT * FROM stg0 WHERE") + ",\nstg AS (SELECT * FROM merged)"
)
ORACLES["rebuild_after_upsert"] = _with(
    "SELECT * FROM fact",
    ",".join([_MERGED_STAGING_CTES, DIM_CRIME_TYPE_SQL, DIM_LOCATION_SQL, DIM_CASE_SQL, DIM_DATE_SQL, FACT_INCIDENTS_SQL]),
)

# Streams end in the same tables as their batch counterparts; the clustered fact holds the fact's rows.
ORACLES["stream_stage_incidents"] = ORACLES["stage_incidents"]
ORACLES["stream_upsert_incident_updates"] = ORACLES["upsert_incident_updates"]
ORACLES["stream_quality_flag_counts"] = _with(
    "SELECT data_quality_flag, count(*) AS n_rows FROM stg GROUP BY 1", STAGING_ONLY)
ORACLES["write_clustered_fact"] = ORACLES["write_fact_for_lookups"] = ORACLES["build_fact_incidents"]
ORACLES["latest_incidents"] = _with("""
    SELECT CAST(row_number() OVER (ORDER BY incident_datetime DESC, crime_id, location_key NULLS FIRST,
                                   crime_type_key NULLS FIRST) AS INTEGER) AS position,
           incident_key, crime_id, incident_datetime, location_key, crime_type_key
    FROM fact
    ORDER BY incident_datetime DESC, crime_id, location_key NULLS FIRST, crime_type_key NULLS FIRST
    LIMIT 100""")

# Every declared rule evaluated on the built warehouse: all tables are unpivoted into
# (model_name, column_name, value-as-text) cells of their non-NULL values, which each rule
# then counts; NULLs are the table's rows minus the column's cells.
_MODELS = [("stg_incidents", "stg"), ("dim_date", "dim_date"), ("dim_crime_type", "dim_crime_type"),
           ("dim_location", "dim_location"), ("dim_case", "dim_case"), ("fact_incidents", "fact")]
_AS_TEXT = ",\n".join(f"text_{cte} AS (SELECT COLUMNS(*)::VARCHAR FROM {cte})" for _, cte in _MODELS)
_CELLS = " UNION ALL ".join(
    f"SELECT '{model}' AS model_name, * FROM (UNPIVOT text_{cte} ON COLUMNS(*) INTO NAME column_name VALUE v)"
    for model, cte in _MODELS)
_SIZES = " UNION ALL ".join(f"SELECT '{model}' AS model_name, count(*) AS n FROM {cte}" for model, cte in _MODELS)
ORACLES["run_quality_checks"] = _with(f"""
, {_AS_TEXT}
, cells AS ({_CELLS})
, sizes AS ({_SIZES})
, checks AS (
  SELECT r.rule_id, r.model_name, r.column_name, r.check_kind,
    CAST(CASE r.check_kind
      WHEN 'not_null' THEN (SELECT n FROM sizes z WHERE z.model_name = r.model_name)
                           - (SELECT count(*) FROM cells c WHERE c.model_name = r.model_name AND c.column_name = r.column_name)
      WHEN 'unique' THEN (SELECT count(*) FROM (
                            SELECT c.v FROM cells c WHERE c.model_name = r.model_name AND c.column_name = r.column_name
                            GROUP BY c.v HAVING count(*) > 1))
      WHEN 'accepted_values' THEN (SELECT count(DISTINCT c.v) FROM cells c
                            WHERE c.model_name = r.model_name AND c.column_name = r.column_name
                              AND NOT list_contains(r.accepted_values, c.v))
      WHEN 'relationships' THEN (SELECT count(*) FROM cells c
                            WHERE c.model_name = r.model_name AND c.column_name = r.column_name
                              AND NOT EXISTS (SELECT 1 FROM cells p WHERE p.model_name = r.parent_model
                                              AND p.column_name = r.parent_column AND p.v = c.v))
    END AS BIGINT) AS failures
  FROM quality_rules r WHERE r.enabled
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks""".replace("\n, text_", ", text_", 1))

ORACLES["build_warehouse"] = _with(" UNION ALL ".join(
    f"SELECT '{model}' AS model_name, count(*) AS row_count FROM {cte}" for model, cte in _MODELS))

# Raw values of records with an ID that staging cannot convert.
_TS = "coalesce(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p'), try_strptime({c}, '%Y-%m-%d %H:%M:%S'))"
_CONVERSION_FAILS = {
    **{c: f'TRY_CAST(trim("{c}") AS INTEGER) IS NULL' for c in ["ID", "Year", "Ward"]},
    **{c: f'(TRY_CAST("{c}" AS DECIMAL(18,9)) IS NULL OR TRY_CAST("{c}" AS DECIMAL(38,18)) <> TRY_CAST("{c}" AS DECIMAL(18,9)))'
       for c in ["X_Coordinate", "Y_Coordinate", "Latitude", "Longitude"]},
    **{c: _TS.format(c=f'"{c}"') + " IS NULL" for c in ["Date", "Updated_On"]},
}
ORACLES["validate_raw_incidents"] = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, "{c}" AS bad_value, count(*) AS n FROM raw_incidents
        WHERE "ID" IS NOT NULL AND "{c}" IS NOT NULL AND {cond} GROUP BY 2"""
    for c, cond in _CONVERSION_FAILS.items())

_WITH_UPDATES = STAGED_INCIDENTS_SQL + "," + STAGED_UPDATES_SQL
_HISTORY = "iucr_code, primary_crime_type, location_description, was_arrest_made"
ORACLES["incident_version_history"] = _with(f"""
, known AS (
  SELECT crime_id, last_updated_at, {_HISTORY}, 0 AS batch_id FROM stg
  UNION ALL SELECT crime_id, last_updated_at, {_HISTORY}, batch_id FROM upd)
, versions AS (
  SELECT *, row_number() OVER (PARTITION BY crime_id, last_updated_at ORDER BY batch_id DESC, iucr_code DESC NULLS LAST,
    primary_crime_type DESC NULLS LAST, location_description DESC NULLS LAST, was_arrest_made DESC NULLS LAST) AS rn FROM known)
, periods AS (
  SELECT *, lead(last_updated_at) OVER (PARTITION BY crime_id ORDER BY last_updated_at NULLS FIRST) AS valid_to FROM versions WHERE rn = 1)
SELECT crime_id, last_updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current, {_HISTORY}, batch_id FROM periods""", _WITH_UPDATES)

ORACLES["refresh_daily_summary"] = _with(_UPSERT_BODY + """
, days AS (
  SELECT incident_date FROM stg WHERE crime_id IN (SELECT crime_id FROM upd)
  UNION SELECT incident_date FROM merged WHERE crime_id IN (SELECT crime_id FROM upd))
SELECT m.incident_date, primary_crime_type, count(*) AS incidents, count(*) FILTER (WHERE was_arrest_made) AS arrests,
       EXISTS (SELECT 1 FROM days d WHERE d.incident_date IS NOT DISTINCT FROM m.incident_date) AS refreshed
FROM merged m GROUP BY ALL""", _WITH_UPDATES)

ORACLES["incident_hotspots"] = _with("""
, cells AS (
  SELECT CAST(floor(x_coordinate / 1000) AS INTEGER) AS cell_x, CAST(floor(y_coordinate / 1000) AS INTEGER) AS cell_y,
         count(DISTINCT crime_id) AS incidents
  FROM stg WHERE data_quality_flag = 'VALID' AND x_coordinate <> 0 AND y_coordinate <> 0 GROUP BY 1, 2)
, city AS (SELECT count(*) AS m, avg(incidents) AS a, stddev_pop(incidents) AS s FROM cells)
, blocks AS (
  SELECT c.cell_x, c.cell_y, c.incidents, CAST(sum(o.incidents) AS BIGINT) AS l, count(*) AS w
  FROM cells c JOIN cells o ON abs(c.cell_x - o.cell_x) <= 1 AND abs(c.cell_y - o.cell_y) <= 1 GROUP BY ALL)
SELECT cell_x, cell_y, incidents, l AS block_incidents,
       CASE WHEN m > 1 AND s > 0 AND m > w THEN (l - a * w) / (s * sqrt((m * w - w * w) / (m - 1))) END AS z_score
FROM blocks, city""", STAGING_ONLY)

ORACLES["near_repeat_burglaries"] = _with("""
, burglaries AS (
  SELECT DISTINCT crime_id, incident_datetime, x_coordinate, y_coordinate FROM stg
  WHERE primary_crime_type = 'BURGLARY' AND crime_id IS NOT NULL AND incident_datetime IS NOT NULL
    AND x_coordinate <> 0 AND y_coordinate <> 0)
SELECT b.*, count(DISTINCT o.crime_id) AS n_near, max(o.incident_datetime) AS last_near_at
FROM burglaries b LEFT JOIN burglaries o
  ON o.crime_id <> b.crime_id AND o.incident_datetime < b.incident_datetime
 AND o.incident_datetime >= b.incident_datetime - INTERVAL 720 HOURS
 AND (CAST(b.x_coordinate AS DOUBLE) - CAST(o.x_coordinate AS DOUBLE)) ** 2
   + (CAST(b.y_coordinate AS DOUBLE) - CAST(o.y_coordinate AS DOUBLE)) ** 2 <= 1000000
GROUP BY ALL""", STAGING_ONLY)

ORACLES["profile_raw_incidents"] = """
WITH texts AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_incidents)
, cells AS (SELECT * FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
, counts AS (SELECT column_name, v, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, CAST(sum(n) AS BIGINT) AS n_rows, CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS n_null,
       CAST(coalesce(sum(n) FILTER (WHERE trim(v, ' ') = ''), 0) AS BIGINT) AS n_blank, count(v) AS n_distinct,
       min(length(v)) AS min_length, max(length(v)) AS max_length,
       first(v ORDER BY n DESC, v) FILTER (WHERE v IS NOT NULL) AS top_value, coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_count
FROM counts GROUP BY column_name"""

ORACLES["resume_warehouse_build"] = f"SELECT *, model_name <> 'fact_incidents' AS reused FROM ({ORACLES['build_warehouse']})"

ORACLES["upsert_changed_files"] = ORACLES["upsert_incident_updates"]

_PLACE = "beat, district, ward, community_area, location_description, latitude, longitude, x_coordinate, y_coordinate"
ORACLES["keep_location_keys"] = _with(f"""
, named AS (
  SELECT *, NULL AS first_batch FROM filled
  UNION ALL SELECT * FROM (
    SELECT coalesce(beat, '-1'), coalesce(district, '-1'), coalesce(CAST(ward AS VARCHAR), '-1'), coalesce(community_area, '-1'),
           coalesce(location_description, 'Unknown'), coalesce(latitude, 0), coalesce(longitude, 0), coalesce(x_coordinate, 0), coalesce(y_coordinate, 0), batch_id
    FROM upd))
, places AS (SELECT {_PLACE}, CASE WHEN count(*) = count(first_batch) THEN min(first_batch) END AS first_batch FROM named GROUP BY ALL)
SELECT row_number() OVER (ORDER BY first_batch NULLS FIRST, {_PLACE}) AS location_key, * FROM places""", _WITH_UPDATES + "," + DIM_LOCATION_SQL)

ORACLES["stream_unmatched_updates"] = """
SELECT CAST(trim("ID") AS INTEGER) AS crime_id, min(batch_id) AS first_batch, count(*) AS n_rows FROM incident_updates
WHERE CAST(trim("ID") AS INTEGER) NOT IN (SELECT CAST(trim("ID") AS INTEGER) FROM raw_incidents WHERE "ID" IS NOT NULL)
GROUP BY 1"""

_CATEGORIES = {name: re.search(rf"CASE(?:(?!CASE)[\s\S])*?END(?= AS {name})", sql)[0]
               for name, sql in (("crime_category", DIM_CRIME_TYPE_SQL), ("location_category", DIM_LOCATION_SQL))}
ORACLES["totals_as_known"] = f"""
WITH history AS ({ORACLES["incident_version_history"]})
, named AS (SELECT *, {_CATEGORIES["crime_category"]} AS crime_category, {_CATEGORIES["location_category"]} AS location_category FROM history)
SELECT CAST(m.start AS DATE) AS as_of, v.crime_category, v.location_category, count(*) AS incidents, count(*) FILTER (WHERE v.was_arrest_made) AS arrests,
       count(*) FILTER (WHERE (v.crime_category, v.location_category) <> (c.crime_category, c.location_category)
                           OR v.was_arrest_made IS DISTINCT FROM c.was_arrest_made) AS since_changed
FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) m(start)
JOIN named v ON (v.valid_from IS NULL OR v.valid_from <= m.start) AND (v.valid_to IS NULL OR v.valid_to > m.start)
JOIN named c ON c.crime_id = v.crime_id AND c.is_current
GROUP BY ALL"""
