"""Tables rewritten by streaming micro-batches.

A micro-batch writes its complete result as partition ``epoch=<batch id>`` with dynamic
partition overwrite, so a batch replayed after a restart rewrites the same partition
instead of adding to it. Readers take the greatest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

EPOCH = "epoch"


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn(EPOCH, F.lit(epoch).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(EPOCH)
       .parquet(path))


def read_latest_epoch(spark: SparkSession, path: str, columns: list[str],
                      before: int | None = None) -> DataFrame | None:
    """Rows of the greatest committed epoch (below ``before`` if given), or None if none."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    epochs = stored.select(EPOCH).distinct()
    if before is not None:
        epochs = epochs.where(F.col(EPOCH) < before)
    latest = epochs.agg(F.max(EPOCH)).first()[0]
    if latest is None:
        return None
    return stored.where(F.col(EPOCH) == latest).select(*columns)
