"""Declarative data-quality checks.

A check returns its violations as a DataFrame and passes when that is empty; a suite
turns a list of declared checks into one pass/fail report without stopping at the first
failure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL, whole and unchanged."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """One row per non-NULL value held by more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str],
                          value_name: str = "value", count_name: str = "n") -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact text), with its row count."""
    col = F.col(column)
    return (df.where(col.isNotNull() & ~col.isin(list(values)))
              .groupBy(col.alias(value_name)).agg(F.count(F.lit(1)).alias(count_name)))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``field`` value of the parent."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def failing_records(df: DataFrame, column: str) -> DataFrame:
    """Every row behind a failed uniqueness check on ``column``, all repeats included."""
    repeated = check_unique(df, column).select(column)
    return df.join(repeated, column, "left_semi")


def source_freshness(loaded_at: Column, df: DataFrame, as_of: datetime,
                     warn_after_s: int, error_after_s: int) -> DataFrame:
    """Age of the newest record and a pass/warn/error status; no record is an error."""
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    as_of_lit = F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")
    age = (F.unix_timestamp(as_of_lit) - F.unix_timestamp(F.col("max_loaded_at"))).cast("long")
    return newest.select(
        "max_loaded_at",
        age.alias("age_s"),
        F.when(F.col("age_s").isNull() | (F.col("age_s") > error_after_s), "error")
         .when(F.col("age_s") > warn_after_s, "warn")
         .otherwise("pass").alias("status"),
    )


@dataclass(frozen=True)
class Check:
    """One declared check on ``model.column``."""

    rule_id: int
    model: str
    column: str
    kind: str  # not_null, unique, accepted_values or relationships
    accepted_values: tuple[str, ...] | None = None
    parent_model: str | None = None
    parent_column: str | None = None


def _failure_counts(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row (rule_id, failures) for a non-null-type check."""
    df = tables[check.model]
    col = F.col(check.column)
    if check.kind == "unique":
        failing = check_unique(df, check.column)
        n = failing.agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "accepted_values":
        failing = check_accepted_values(df, check.column, check.accepted_values or ())
        n = failing.agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "relationships":
        failing = check_relationships(df.select(col.alias("_child")), "_child",
                                      tables[check.parent_model], check.parent_column)
        n = failing.agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return n.select(F.lit(check.rule_id).cast("long").alias("rule_id"), F.col("failures").cast("long"))


def check_suite(spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check],
                model: str | None = None, kind: str | None = None) -> DataFrame:
    """Evaluate ``checks`` into (rule_id, model_name, column_name, check_kind, failures, status).

    All not-null checks of one table are answered by a single aggregation over it; each
    other check is its own small aggregate. The parts are unioned into one plan, so one
    action runs them all, and a failing check never stops the others. ``model`` and ``kind`` run
    only the checks of that table or kind, or of both.
    """
    checks = [c for c in checks if model in (None, c.model) and kind in (None, c.kind)]
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_model.setdefault(c.model, []).append(c)
        else:
            parts.append(_failure_counts(c, tables))
    for model, group in by_model.items():
        counts = tables[model].agg(*[
            F.count_if(F.col(c.column).isNull()).alias(f"_r{i}") for i, c in enumerate(group)
        ])
        stacked = F.array(*[
            F.struct(F.lit(c.rule_id).cast("long").alias("rule_id"), F.col(f"_r{i}").cast("long").alias("failures"))
            for i, c in enumerate(group)
        ])
        parts.append(counts.select(F.inline(stacked)))
    meta = spark.createDataFrame(
        [(c.rule_id, c.model, c.column, c.kind) for c in checks],
        "rule_id long, model_name string, column_name string, check_kind string",
    )
    if not parts:
        return meta.select("*", F.lit(0).cast("long").alias("failures"), F.lit("pass").alias("status"))
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    return (meta.join(F.broadcast(failures), "rule_id", "left")
                .select("rule_id", "model_name", "column_name", "check_kind",
                        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
                .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


def checks_from_rules(rules: DataFrame) -> list[Check]:
    """The enabled rules of a declared-checks table, as ``Check`` objects.

    The rules table is configuration -- one row per declared check -- so it is read to
    the driver to shape the plan; the data being checked never leaves the executors.
    """
    out = []
    for r in rules.where(F.col("enabled")).collect():
        out.append(Check(
            rule_id=r["rule_id"], model=r["model_name"], column=r["column_name"], kind=r["check_kind"],
            accepted_values=tuple(r["accepted_values"]) if r["accepted_values"] is not None else None,
            parent_model=r["parent_model"], parent_column=r["parent_column"],
        ))
    return out
