"""The change feed: batches of revised and new incident records.

Update rows are staged by the same rules as the extract. Batches apply in increasing
``batch_id``; inside a batch the row with the greatest ``last_updated_at`` (then the
greatest ``Updated_On`` text) wins for its record.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.functions import casts
from precinct.functions.labels import crime_category, location_category
from precinct.operators.relational import latest_per_key, with_next
from precinct.operators.versions import apply_updates
from precinct.plans.staging import STAGING_COLUMNS, stage_incidents

# Order that picks the applied version of a record among update rows.
UPDATE_ORDER = ["batch_id", "last_updated_at", "updated_on_text"]


def stage_updates(updates: DataFrame) -> DataFrame:
    """Staged update rows, keeping ``batch_id`` and the raw ``Updated_On`` text."""
    staged = stage_incidents(updates, keep=["batch_id", "Updated_On"])
    return staged.withColumnRenamed("Updated_On", "updated_on_text")


def upsert_incident_updates(stg: DataFrame, updates: DataFrame) -> DataFrame:
    """Staging with every record present in a staged update row replaced by its winner."""
    return apply_updates(stg, stage_updates(updates), "crime_id", UPDATE_ORDER, STAGING_COLUMNS)


def update_batch_summary(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Per batch: rows, distinct records, first-seen records and exact repeated rows."""
    typed = updates.withColumn("_id", casts.to_integer("ID", "ID"))
    per_batch = typed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("_id").alias("n_ids"),
    )
    distinct_rows = (updates.groupBy(*updates.columns).agg(F.lit(1).alias("_one"))
                            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("_distinct_rows")))
    # Only the feed's own IDs matter, so the large table is narrowed to them before anything else.
    known = (raw.where(F.col("ID").isNotNull()).select(casts.to_integer("ID", "ID").alias("_id"))
                .join(typed.select("_id").distinct(), "_id", "left_semi").distinct())
    first_seen = (typed.groupBy("_id").agg(F.min("batch_id").alias("batch_id"))
                       .join(known, "_id", "left_anti")
                       .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_new_ids")))
    return (per_batch.join(distinct_rows, "batch_id", "left").join(first_seen, "batch_id", "left")
                     .select("batch_id",
                             F.col("n_rows").cast("long"),
                             F.col("n_ids").cast("long"),
                             F.coalesce("n_new_ids", F.lit(0)).cast("long").alias("n_new_ids"),
                             (F.col("n_rows") - F.col("_distinct_rows")).cast("long").alias("n_repeated_rows")))


def stale_updates(stg: DataFrame, updates: DataFrame) -> DataFrame:
    """Update rows older than the newest version already staged for the same record."""
    staged = stage_updates(updates).select("crime_id", "batch_id", "last_updated_at")
    latest = (stg.where(F.col("last_updated_at").isNotNull())
                 .join(staged.select("crime_id").distinct(), "crime_id", "left_semi")
                 .groupBy("crime_id").agg(F.max("last_updated_at").alias("target_latest")))
    return (staged.join(latest, "crime_id")
                  .where(F.col("last_updated_at") < F.col("target_latest"))
                  .distinct()
                  .select("crime_id", "batch_id", "last_updated_at", "target_latest"))


# What a record's history shows of each version; the greatest values win between rows of one time.
HISTORY_COLUMNS = ["iucr_code", "primary_crime_type", "location_description", "was_arrest_made"]


def version_history(stg: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every record with the period in which it was the latest known.

    A version is a distinct update time of a record, from the extract (batch 0) or the feed. Late deliveries
    of old versions take their place by time. An unknown time is older than any other.
    """
    columns = ["crime_id", "last_updated_at", "batch_id", *HISTORY_COLUMNS]
    rows = stg.withColumn("batch_id", F.lit(0).cast("long")).select(*columns).unionByName(stage_updates(updates).select(*columns))
    versions = rows.groupBy("crime_id", "last_updated_at").agg(F.max(F.struct("batch_id", *HISTORY_COLUMNS)).alias("v"))
    return with_next(versions, "crime_id", "last_updated_at", "valid_to").select(
        "crime_id", F.col("last_updated_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"v.{c}").alias(c) for c in (*HISTORY_COLUMNS, "batch_id")])


def totals_as_known(history: DataFrame, moments: Sequence[date]) -> DataFrame:
    """Incidents, arrests and records changed since, per crime and location category, as known at the start of each day in ``moments``.

    ``history`` has the versions of ``version_history``. A version isn't repeated for every moment at which it was known: it counts
    from the first of them on, and is taken off again from the first at which another one was known. The totals are the running
    sums of these changes, of which there are no more than moments for each pair of categories.
    """
    compared = {"crime_category": crime_category("primary_crime_type"), "location_category": location_category("location_description"),
                "was_arrest_made": F.col("was_arrest_made")}
    versions = history.select("crime_id", "valid_from", "valid_to", "is_current", *[c.alias(name) for name, c in compared.items()])
    latest = versions.where("is_current").select("crime_id", F.struct(*compared).alias("latest"))
    changed = ~F.struct(*compared).eqNullSafe(F.col("latest"))
    asked = sorted(set(moments))
    starts = F.array(*[F.lit(datetime.combine(day, time())).cast("timestamp_ntz") for day in asked])

    def reached(at: str, unknown: int) -> Column:
        """Number of moments before ``at``, which is also the position of the first one from then on."""
        return F.when(F.col(at).isNull(), unknown).otherwise(F.size(F.filter(starts, lambda start: start < F.col(at))))

    known = versions.join(latest, "crime_id").select(
        "crime_category", "location_category", F.lit(1).alias("incidents"), F.when(F.col("was_arrest_made"), 1).otherwise(0).alias("arrests"),
        changed.cast("int").alias("since_changed"), reached("valid_from", 0).alias("first"), reached("valid_to", len(asked)).alias("end")).where("first < end")
    sums, groups = ["incidents", "arrests", "since_changed"], ["crime_category", "location_category"]
    ends = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("sign"))))
    changes = known.select("*", ends.alias("edge")).groupBy(*groups, F.col("edge.at").alias("at")).agg(*[F.sum(F.col(c) * F.col("edge.sign")).alias(c) for c in sums])
    every = changes.select(*groups).distinct().select("*", F.posexplode(F.array(*[F.lit(day) for day in asked])).alias("at", "as_of"))
    so_far = Window.partitionBy(*groups).orderBy("at")
    totals = every.join(changes, [*groups, "at"], "left").select("as_of", *groups, *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in sums])
    return totals.where("incidents > 0")


SUMMARY_KEY = ["incident_date", "primary_crime_type"]


def daily_summary(stg: DataFrame) -> DataFrame:
    """Staged rows and arrests per day and offence type, NULL being a value of its own."""
    return stg.groupBy(*SUMMARY_KEY).agg(F.count(F.lit(1)).alias("incidents"), F.count_if("was_arrest_made").alias("arrests"),
                                         F.lit(False).alias("refreshed"))


def refreshed_summary(summary: DataFrame, stg: DataFrame, updates: DataFrame) -> DataFrame:
    """``summary`` of ``stg`` after the change feed, with ``refreshed`` telling the days that the feed affects.

    Rows that the feed replaces are taken off their days and the versions it brings are added to theirs, so
    the work grows with the feed and not with staging.
    """
    winners = latest_per_key(stage_updates(updates), "crime_id", UPDATE_ORDER)
    arrests = F.when(F.col("was_arrest_made"), 1).otherwise(0)
    gone = stg.join(winners.select("crime_id"), "crime_id", "left_semi").select(*SUMMARY_KEY, F.lit(-1).alias("rows"), (-arrests).alias("arrests"))
    come = winners.select(*SUMMARY_KEY, F.lit(1).alias("rows"), arrests.alias("arrests"))
    change = gone.unionByName(come).groupBy(*SUMMARY_KEY).agg(F.sum("rows").alias("incidents"), F.sum("arrests").alias("arrests")).checkpoint()
    days = change.select(F.col("incident_date").alias("day"), F.lit(True).alias("touched")).distinct()
    after = (summary.select(*SUMMARY_KEY, "incidents", "arrests").unionByName(change)
                    .groupBy(*SUMMARY_KEY).agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"))
                    .where("incidents > 0"))
    return after.join(days, F.col("incident_date").eqNullSafe(F.col("day")), "left").select(
        *SUMMARY_KEY, "incidents", "arrests", F.coalesce("touched", F.lit(False)).alias("refreshed"))
