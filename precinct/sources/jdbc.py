"""Copying the star into a relational database that dashboard tools query.

Writes replace earlier copies; the fact is read back in parallel, split into ranges of
a numeric column so that each task reads one slice over its own connection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tables(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None,
                 batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Write each DataFrame to the table of the same name, replacing earlier copies.

    ``num_partitions`` bounds the number of concurrent connections.
    """
    for name, df in tables.items():
        out = df.coalesce(num_partitions) if num_partitions else df
        (out.write.mode("overwrite")
            .option("batchsize", batch_size)
            .option("truncate", "false")
            .jdbc(url, name, properties=dict(properties or {})))


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of the numeric ``column``.

    The bounds come from one small min/max query, so the ranges cover every row; rows
    with a NULL in ``column`` are read by the first range.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def export_star(star_tables: Mapping[str, DataFrame], spark: SparkSession, url: str,
                properties: Mapping[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Write staging, the dimensions and the fact, then return the fact read back by crime_id ranges."""
    write_tables(star_tables, url, properties)
    fact = read_partitioned(spark, url, "fact_incidents", "crime_id", num_partitions, properties)
    return fact.select(*[F.col(c) for c in star_tables["fact_incidents"].columns])
