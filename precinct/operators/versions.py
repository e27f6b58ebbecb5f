"""Merging record versions and auditing the difference between two table versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.operators.relational import latest_per_key


def apply_updates(target: DataFrame, updates: DataFrame, key: str, order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Upsert: per key present in ``updates``, its greatest row by ``order`` replaces every
    target row of that key; target rows of other keys are kept unchanged, repeats included.

    The winner is picked with a partially aggregated ``max``, and the replaced keys are
    removed with an anti join on the key; nothing is gathered per key. Applying the same
    updates again yields the same table.
    """
    columns = list(columns or target.columns)
    winners = latest_per_key(updates.select(*columns, *[c for c in order if c not in columns]), key, order)
    kept = target.join(winners.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(winners.select(*columns))


def version_diff(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Counts of keys inserted, updated and deleted between two versions of a table.

    A key is updated when it is in both versions and its bag of rows differs, comparing
    every column with NULL equal to NULL. Both versions are tagged and unioned; one
    aggregation counts each distinct row's multiplicity on either side (grouping treats
    NULLs as equal), a second reduces those to per-key flags. Both are partially
    aggregated, so a key with many rows is combined map-side and never gathered whole.
    """
    cols = before.columns
    tagged = (before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a"))
                    .unionByName(after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_b").alias("_nb"), F.sum("_a").alias("_na"))
    per_key = per_row.groupBy(key).agg(
        F.max(F.col("_nb") > 0).alias("_in_b"),
        F.max(F.col("_na") > 0).alias("_in_a"),
        F.max(F.col("_nb") != F.col("_na")).alias("_changed"),
    )
    return per_key.agg(
        F.count_if(F.col("_in_a") & ~F.col("_in_b")).cast("long").alias("total_inserts"),
        F.count_if(F.col("_in_a") & F.col("_in_b") & F.col("_changed")).cast("long").alias("total_updates"),
        F.count_if(F.col("_in_b") & ~F.col("_in_a")).cast("long").alias("total_deletes"),
    )
