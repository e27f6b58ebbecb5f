"""Building the stored warehouse: staging, four dimensions and the fact.

Layers build in dependency order -- staging, then the dimensions, then the fact -- and
each reads its inputs back from storage, so every table is computed once and later
layers scan typed Parquet rather than re-parsing raw text. Each table is written whole
to a folder of its run and swapped into the catalog only when complete (see
``precinct.sources.storage``); a build restarted with the same run id keeps the tables
it already finished.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.keys import hash_key
from precinct.operators.quality import check_suite, checks_from_rules
from precinct.operators.relational import sort_ascending
from precinct.plans import dimensions as dims
from precinct.plans.fact import fact_incidents
from precinct.plans.staging import stage_incidents
from precinct.session import DEFAULT_AS_OF
from precinct.sources.storage import Warehouse, stored_positions

STAGING_NS = "staging"
MART_NS = "dw"
LAYERS = {
    "staging": [(STAGING_NS, "stg_incidents")],
    "dimensions": [(MART_NS, "dim_date"), (MART_NS, "dim_crime_type"), (MART_NS, "dim_location"), (MART_NS, "dim_case")],
    "fact": [(MART_NS, "fact_incidents")],
}
ALL_LAYERS = ("staging", "dimensions", "fact")
DIMENSIONS = tuple(table for _, table in LAYERS["dimensions"])
MODEL_ORDER = [t for layer in ALL_LAYERS for t in LAYERS[layer]]
STAGING_KEY = "crime_id"
LOCATION_KEYS = (STAGING_NS, "location_keys")


STAGING_BUCKETS_CONF = "spark.precinct.staging.buckets"


def staging_buckets(spark: SparkSession) -> int | None:
    """crime_id buckets for stored staging, from ``spark.precinct.staging.buckets``; off by default.

    Bucketed staging lets the case dimension, record-level checks and change-feed merges
    join and group on crime_id without shuffling staging, but it pins every record to one
    bucket: a crime_id holding a large share of the rows would then be read by a single
    task, and adaptive execution cannot split a bucketed scan the way it splits a skewed
    shuffle partition. Turn it on (size a bucket at about a gigabyte) when no record
    dominates; leave it off otherwise, so that partial aggregation and skew-join handling
    keep hot records balanced.
    """
    configured = spark.conf.get(STAGING_BUCKETS_CONF, None)
    return int(configured) if configured else None


# Order of each stored dimension, NULL last, its key coming last: neighbours in a browsed list sit
# together, so the Parquet min/max statistics let a page of it skip most files.
DIMENSION_SORT = {
    "dim_date": ["date_key"],
    "dim_crime_type": ["primary_crime_type", "crime_description", "crime_type_key"],
    "dim_location": ["district", "beat", "location_description", "location_key"],
    "dim_case": ["case_number", "case_key"],
}
BROWSABLE = ("dim_crime_type", "dim_location", "dim_case")


@dataclass
class Star:
    """The stored warehouse tables of one build."""

    stg: DataFrame | None
    dim_date: DataFrame | None
    dim_crime_type: DataFrame | None
    dim_location: DataFrame | None
    dim_case: DataFrame | None
    fact: DataFrame | None
    location_keys: DataFrame | None = None               # numbered location tuples before masking
    locations: dict[str, tuple[str, str]] | None = None  # table -> (namespace, folder)

    def tables(self) -> dict[str, DataFrame]:
        return {"stg_incidents": self.stg, "dim_date": self.dim_date, "dim_crime_type": self.dim_crime_type,
                "dim_location": self.dim_location, "dim_case": self.dim_case, "fact_incidents": self.fact}


def _stored(spark: SparkSession, wh: Warehouse, namespace: str, table: str,
            bucket_by: tuple[str, int] | None = None) -> DataFrame | None:
    """This run's copy of a table if complete, else None: tables of other builds number their keys differently."""
    if wh.has(namespace, table):
        if bucket_by:
            wh.swap_in(namespace, table, wh.location(namespace, table), bucket_by)
            return spark.table(f"{namespace}.{table}")
        return wh.read(namespace, table)
    return None


def run_concurrently(builders, threads: int) -> None:
    """Run independent builds, each submitting its own Spark jobs, on ``threads`` threads.

    Small jobs then share the executors instead of waiting for one another; the first
    failure is raised after all have finished, so no build is left half-submitted.
    """
    if threads <= 1:
        for build in builders:
            build()
        return
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [pool.submit(build) for build in builders]
    for f in futures:
        f.result()


def build_tables(spark: SparkSession, raw: DataFrame | None, wh: Warehouse,
                 as_of: datetime = DEFAULT_AS_OF, layers: Sequence[str] = ALL_LAYERS,
                 staged: DataFrame | None = None, threads: int = 4, dimensions: Sequence[str] = DIMENSIONS) -> Star:
    """Build the selected layers into ``wh``; earlier layers are read from storage.

    The dimension layer can be narrowed to some of its tables with ``dimensions``.

    Staging can be stored bucketed by crime_id (see ``staging_buckets``). ``staged``
    replaces staging computed from ``raw`` (for a merged staging table). The four
    dimensions depend only on staging and are built on ``threads`` threads at once.
    """
    layers = set(layers)
    n_buckets = staging_buckets(spark)
    buckets = (STAGING_KEY, n_buckets) if n_buckets else None
    if "staging" in layers:
        source = staged if staged is not None else stage_incidents(raw)
        stg = wh.publish(source, STAGING_NS, "stg_incidents", bucket_by=buckets)
    else:
        stg = _stored(spark, wh, STAGING_NS, "stg_incidents", buckets)

    if "dimensions" in layers:
        def publish(table: str, rows: DataFrame) -> None:
            wh.publish(sort_ascending(rows, DIMENSION_SORT[table]), MART_NS, table)

        def build_location() -> None:
            # Numbering runs jobs of its own, so a resumed build must not start it again.
            keyed = _stored(spark, wh, *LOCATION_KEYS)
            if keyed is None:
                keyed = wh.publish(dims.sequence_location_keys(stg), *LOCATION_KEYS)
            wh.publish(dims.dim_location(stg, as_of, keyed=sort_ascending(keyed, DIMENSION_SORT["dim_location"])), MART_NS, "dim_location")

        def build_case() -> None:
            cases = sort_ascending(dims.case_versions(stg), ["case_number", hash_key("crime_id")])
            wh.publish(dims.dim_case(stg, as_of, versions=cases), MART_NS, "dim_case")

        # Places and cases are sorted before they get their derived columns, since sorting moves every row.
        builders = {
            "dim_date": lambda: publish("dim_date", dims.dim_date(spark, as_of=as_of)),
            "dim_crime_type": lambda: publish("dim_crime_type", dims.dim_crime_type(stg, as_of)),
            "dim_location": build_location,
            "dim_case": build_case,
        }
        run_concurrently([builders[table] for table in dimensions], threads)
    dim_date = _stored(spark, wh, MART_NS, "dim_date")
    dim_crime_type = _stored(spark, wh, MART_NS, "dim_crime_type")
    dim_location = _stored(spark, wh, MART_NS, "dim_location")
    dim_case = _stored(spark, wh, MART_NS, "dim_case")

    if "fact" in layers:
        if stg is None or dim_crime_type is None or dim_location is None:
            raise ValueError("the fact needs stored staging and dimensions; build those layers first")
        wh.publish(fact_incidents(stg, dim_crime_type, dim_location, as_of), MART_NS, "fact_incidents")
    fact = _stored(spark, wh, MART_NS, "fact_incidents")
    locations = {t: (ns, wh.location(ns, t)) for ns, t in MODEL_ORDER if wh.has(ns, t)}
    return Star(stg, dim_date, dim_crime_type, dim_location, dim_case, fact, _stored(spark, wh, *LOCATION_KEYS), locations)


def dimensions_in_order(star: Star) -> DataFrame:
    """(model_name, position, sort_1 to sort_3, row_key) of the browsable dimensions' rows in their stored order."""
    parts = []
    for name in BROWSABLE:
        *order, key = DIMENSION_SORT[name]
        numbered = stored_positions(star.tables()[name], [F.col(c).asc_nulls_last() for c in (*order, key)], "position")
        sorts = [F.col(c) if c else F.lit(None).cast("string") for c in (*order, None, None)[:3]]
        parts.append(numbered.select(F.lit(name).alias("model_name"), "position", *[c.alias(f"sort_{i}") for i, c in enumerate(sorts, 1)],
                                     F.col(key).cast("string").alias("row_key")))
    return reduce(DataFrame.unionByName, parts)


def build_report(spark: SparkSession, star: Star, layers: Sequence[str] = ALL_LAYERS) -> DataFrame:
    """(model_name, row_count) of the tables the selected layers built."""
    tables = star.tables()
    names = [t for layer in ALL_LAYERS if layer in layers for _, t in LAYERS[layer] if tables[t] is not None]
    parts = [tables[n].agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(n).alias("model_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_quality_checks(spark: SparkSession, star: Star, rules: DataFrame,
                       model: str | None = None, kind: str | None = None) -> DataFrame:
    """The enabled declared checks evaluated on the stored warehouse, or those of one table or kind."""
    return check_suite(spark, star.tables(), checks_from_rules(rules), model, kind)
