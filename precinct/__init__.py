"""precinct: an incident warehouse built as Spark DataFrame jobs.

Raw police-incident extracts are typed and quality-flagged (staging), shaped into a
star schema (calendar, offence-type, location and case dimensions around an incident
fact), checked with declarative data-quality rules and rolled up for dashboards.

Sub-packages:

* ``functions``  -- Column expressions: strict casts, rule-table labels, keys, calendar.
* ``operators``  -- generic DataFrame operators: ranking, gap-free numbering, top-k,
  data-quality checks, version merging and table statistics.
* ``sources``    -- table readers, CSV-line ingestion, catalog publishing, JDBC.
* ``plans``      -- the incident models: staging, dimensions, fact, rollups, change feed,
  warehouse build.
* ``streaming``  -- Structured Streaming versions of staging and the change-feed merge.
* ``jobs``       -- one function per query, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
