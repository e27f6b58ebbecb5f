"""Grouping, ranking, numbering and top-k operators.

All of them aggregate before they rank, so a hot key is reduced map-side before any
shuffle, and none of them ever gathers a whole table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Row count per group; NULL forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, count_name: str = "n") -> DataFrame:
    """Commonest ``value`` per group of ``keys``, with its count.

    NULL is a candidate value; ties go to the smallest value in binary order and NULL
    loses every tie. The pick is a single ``min`` over (-count, is-null, value), so it
    runs as a partially aggregated hash aggregate rather than a sort and window.
    """
    counts = group_count(df, [*keys, value], count_name)
    best = F.min(F.struct(
        (-F.col(count_name)).alias("neg_n"),
        F.col(value).isNull().alias("is_null"),
        F.col(value).alias("value"),
    ))
    return (counts.groupBy(*keys).agg(best.alias("_best"))
                  .select(*keys,
                          F.col("_best.value").alias(value),
                          (-F.col("_best.neg_n")).alias(count_name)))


def sequence_rows(df: DataFrame, order: Sequence[Column | str], key: str = "row_key",
                  num_partitions: int | None = None) -> DataFrame:
    """Number the rows 1..N without gaps in the given total order, at any size.

    A global ``row_number`` would pull every row through one task. Instead the rows are
    range-partitioned on the full order (balanced even when a leading column is skewed,
    because the sampled bounds split on the whole key), sorted inside each partition and
    checkpointed to the shared folder so that the layout is fixed. Per-partition counts
    -- one row per partition -- give each partition its starting offset, which is
    broadcast back; each row's key is its offset plus its position in the partition.
    The result depends only on the rows and the order, not on how the input was split,
    provided the order is total.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper 31 bits and the
    # position inside the partition in the lower 33 bits.
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a bounded table, so the unpartitioned window is harmless.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(key, (F.col("_offset") + position + 1).cast("long"))
                  .drop("_part", "_mono", "_offset"))


def with_next(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """``df`` with ``name``: the next greater ``order`` value of the same ``key``, NULL for its last row.

    Pairs of key and order must be unique; a NULL order comes first. Rows are range-partitioned on both, so a
    key that holds a large share of the rows is spread over many tasks. Only a partition's last row needs
    the first one of the next partition, and those are one row per partition.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    heads = ranged.groupBy("_part").agg(F.min(F.struct(F.col(key).alias("key"), F.col(order).alias("at"))).alias("_head"))
    # One row per partition: a bounded table, so the unpartitioned window is harmless.
    heads = heads.select("_part", F.lead("_head").over(Window.orderBy("_part")).alias("_next"))
    inside = F.lead(order).over(Window.partitionBy("_part", key).orderBy(F.col(order).asc_nulls_first()))
    across = F.when(F.col("_next.key") == F.col(key), F.col("_next.at"))
    return (ranged.withColumn("_inside", inside).join(F.broadcast(heads), "_part")
                  .select(*df.columns, F.coalesce("_inside", across).alias(name)))


def sort_ascending(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Rows in ascending order of ``columns``, NULL last, in range partitions of even size."""
    return df.orderBy(*[(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns])


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only those candidates move.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), "*")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k within the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.select("*", F.row_number().over(w).cast("int").alias(rank))
              .where(F.col(rank) <= k))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: a row with the greatest ``order`` values (NULL is oldest).

    Picks with ``max`` over a struct of the order columns followed by the whole row, a
    partially aggregated reduce that stays balanced when one key holds many rows. Rows
    equal on the order columns are broken by the remaining columns, so the choice is
    deterministic.
    """
    rest = [c for c in df.columns if c != key]
    payload = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       F.struct(*rest).alias("_row"))
    return (df.groupBy(key).agg(F.max(payload).alias("_best"))
              .select(key, *[F.col(f"_best._row.{c}").alias(c) for c in rest])
              .select(*df.columns))


def broadcast_small(df: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, else left to the planner.

    For tables whose real size the planner cannot tell, such as one row per source file.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
