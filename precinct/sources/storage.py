"""Stored tables: versioned writes, whole-table swaps, clustered layouts.

A table's data lives in a folder per build run, ``<root>/<namespace>/<table>/run=<id>``.
A build writes the new folder completely (Spark's commit protocol marks it with
``_SUCCESS``) and only then points the catalog table at it with
``ALTER TABLE ... SET LOCATION``, so a reader sees either the old copy or the new one,
never a half-written table. Re-running a build with the same run id keeps every folder
that is already complete, which makes an interrupted build resumable.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from precinct.session import shared_dir


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for tables built from ``source_dir``, inside the shared folder."""
    tag = hashlib.md5(os.path.abspath(source_dir).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/precinct-warehouse/{tag}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a committed Spark write exists at ``path`` (its ``_SUCCESS`` marker).

    Where a cluster turns the marker off, every folder counts as incomplete: builds then
    rewrite instead of resuming, which is slower but still correct.
    """
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


class Warehouse:
    """Catalog namespaces whose tables are swapped in whole, one folder per run."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex[:16]

    def location(self, namespace: str, table: str, version: str | None = None) -> str:
        return f"{self.root}/{namespace}/{table}/run={version or self.run_id}"

    def ensure_namespace(self, namespace: str) -> None:
        # Tables carry their own locations; the namespace folder sits beside them rather
        # than in the process's working directory.
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/{namespace}'")

    def write(self, df: DataFrame, namespace: str, table: str, *, resume: bool = True,
              version: str | None = None, partition_by: Sequence[str] = (),
              bucket_by: tuple[str, int] | None = None) -> str:
        """Write ``df`` to this run's folder unless a completed copy is already there.

        ``bucket_by=(column, n)`` stores ``n`` hash buckets of ``column``, one file per
        bucket, so that later joins and aggregations on that column read the table
        already partitioned instead of shuffling it.
        """
        path = self.location(namespace, table, version)
        if resume and is_complete(self.spark, path):
            return path
        if bucket_by:
            column, n = bucket_by
            self.ensure_namespace(namespace)
            # Bucketed files can only be written through a catalog table; this one names
            # the new folder for the duration of the write and is dropped afterwards
            # (dropping an external table keeps its files).
            writer_table = f"{namespace}.{table}__write_{version or self.run_id}"
            self.spark.sql(f"DROP TABLE IF EXISTS {writer_table}")
            (df.repartition(n, column).write.mode("overwrite")
               .bucketBy(n, column).sortBy(column)
               .option("path", path)
               .saveAsTable(writer_table))
            self.spark.sql(f"DROP TABLE {writer_table}")
            return path
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def _bucket_spec(self, name: str) -> tuple[str, int] | None:
        info = {r["col_name"]: r["data_type"]
                for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if "Num Buckets" not in info:
            return None
        column = info["Bucket Columns"].strip("[]`")
        return column, int(info["Num Buckets"])

    def swap_in(self, namespace: str, table: str, path: str, bucket_by: tuple[str, int] | None = None) -> None:
        """Point catalog table ``namespace.table`` at the completed folder ``path``.

        When the table already exists with the same columns and bucketing, this is a
        single ``ALTER TABLE ... SET LOCATION``: readers see the old copy or the new one.
        """
        self.ensure_namespace(namespace)
        name = f"{namespace}.{table}"
        new_schema = self.spark.read.parquet(path).schema
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).schema == new_schema and self._bucket_spec(name) == bucket_by:
                # Also invalidates the catalog's cached relation for the table.
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                return
            self.spark.sql(f"DROP TABLE {name}")
        if bucket_by:
            column, n = bucket_by
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_schema.fields)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                           f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {n} BUCKETS LOCATION '{path}'")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def publish(self, df: DataFrame, namespace: str, table: str, *, resume: bool = True,
                version: str | None = None, partition_by: Sequence[str] = (),
                bucket_by: tuple[str, int] | None = None) -> DataFrame:
        """Store ``df`` as ``namespace.table`` replacing any earlier copy; return the stored rows."""
        path = self.write(df, namespace, table, resume=resume, version=version,
                          partition_by=partition_by, bucket_by=bucket_by)
        self.swap_in(namespace, table, path, bucket_by)
        if bucket_by:
            # Through the catalog, so the bucketing is known to the planner.
            return self.spark.table(f"{namespace}.{table}")
        return self.read(namespace, table, version)

    def read(self, namespace: str, table: str, version: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self.location(namespace, table, version))

    def has(self, namespace: str, table: str, version: str | None = None) -> bool:
        return is_complete(self.spark, self.location(namespace, table, version))


def stored_positions(table: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """The rows of a stored ``table`` with ``name``: their place in it, from 1.

    The table must have been written in ``order``, so that each file holds a range of it. A row's place in its file is
    known to the reader, and the files are put in order by their first rows, one for each. No row moves.
    """
    at = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    rows = at.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per file: a bounded table, so the unpartitioned window is harmless.
    before = F.sum("_rows").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    offsets = at.where(F.col("_index") == 0).join(rows, "_file").select("_file", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (at.join(F.broadcast(offsets), "_file").withColumn(name, (F.col("_offset") + F.col("_index") + 1).cast("long"))
              .drop("_file", "_index", "_offset"))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model without storing it: a session view recomputed by each reader."""
    df.createOrReplaceTempView(name)
    return df


def clustered_write(df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str],
                    max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` partitioned by ``partition_by`` with rows sorted inside each file.

    Rows are range-partitioned on the partition column, the sort columns and finally a
    hash of the whole row. The range bounds therefore split even a single hot key value
    (one day, say) over several tasks, while each task still covers a contiguous key range
    and writes few files, each sorted on ``sort_by``.
    """
    spread_key = F.xxhash64(*[F.col(c) for c in df.columns])
    (df.repartitionByRange(F.col(partition_by), *[F.col(c) for c in sort_by], spread_key)
       .sortWithinPartitions(partition_by, *sort_by)
       .write.mode("overwrite")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(partition_by)
       .parquet(path))


def read_clustered(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a clustered table back with the declared types and column order."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


SAMPLED_ROWS = 50_000       # from which steps of equal size are estimated; they only shape the files


def grid_write(df: DataFrame, path: str, columns: Sequence[str], n_cells: int = 64, max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` so that a filter on any one of ``columns`` finds its rows in a small share of the files.

    Sorting by several columns serves the first of them alone. Here the ranks of each column are cut into a few steps of about equal size, and
    each cell of the grid that these span is stored in a folder of its own. A value lies in one step of its column, so with 64 cells over
    three columns a filter reads a quarter of the files: Parquet's lowest and highest values tell Spark to skip the others. NULL ranks
    first. A cell with many rows is written by many tasks.
    """
    steps = max(1, round(n_cells ** (1 / len(columns))))
    share = min(1.0, SAMPLED_ROWS / max(1, df.count()))
    sample = df.select(*columns).sample(share, seed=1).collect()
    cell = F.lit(0)
    for i, column in enumerate(columns):
        values = sorted(r[i] for r in sample if r[i] is not None)
        for bound in sorted({values[len(values) * k // steps] for k in range(1, steps)} if values else ()):
            cell = cell + F.when(F.col(column) >= F.lit(bound), steps ** i).otherwise(0)
    placed = df.select(F.struct("*").alias("row"), cell.alias("grid_cell"), F.xxhash64(*df.columns).alias("spread"))
    (placed.repartitionByRange("grid_cell", "spread").sortWithinPartitions("grid_cell").select("grid_cell", "row.*")
           .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).partitionBy("grid_cell").parquet(path))


def read_grid(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table that ``grid_write`` stored."""
    return spark.read.parquet(path).drop("grid_cell")
