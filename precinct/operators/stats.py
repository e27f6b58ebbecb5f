"""Row counts and stored sizes of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024


def stored_table_stats(spark: SparkSession, tables: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(schema_name, table_name, row_count, size_mb) for stored Parquet tables, largest first.

    ``tables`` lists (schema, table, path). Rows and bytes come from one scan of the file
    metadata per table: each row carries its file's path and size, rows are counted per
    file, and file sizes are summed once per file.
    """
    parts = []
    for schema, table, path in tables:
        per_file = (spark.read.parquet(path)
                         .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
                         .groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.max("s").alias("bytes")))
        parts.append(per_file.agg(F.sum("rows").alias("row_count"), F.sum("bytes").alias("bytes"))
                             .select(F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"),
                                     F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                                     F.round(F.coalesce(F.col("bytes"), F.lit(0)).cast("decimal(20,0)") / BYTES_PER_MB, 2)
                                      .cast("decimal(20,2)").alias("size_mb")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("size_mb").desc(), "schema_name", "table_name")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, blanks, distinct values, text lengths and the commonest value.

    Values are compared as text, exactly. All columns are counted in one pass: rows are first reduced to
    counts per column and value, so a frequent value costs one row per task.
    """
    cells = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).unpivot([], df.columns, "column_name", "value")
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Columns of an empty table have a row as well.
    names = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n long")
    known = F.col("value").isNotNull()
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("rank"), "value")))
    return counts.unionByName(names).groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("n_null"),
        F.sum(F.when(F.trim("value") == "", F.col("n")).otherwise(0)).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        top.alias("top"),
    ).select("*", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.rank"), F.lit(0)).cast("long").alias("top_count")).drop("top")


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))
