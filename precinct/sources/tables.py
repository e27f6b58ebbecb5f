"""Declared schemas of the raw incident tables and their readers.

Every raw column is text except the two flags; typing happens in staging, so a malformed
value is reported against its column instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 22 columns of a raw incident record, in source order.
RAW_COLUMNS = [
    "ID", "Case_Number", "Date", "Block", "IUCR", "Primary_Type", "Description",
    "Location_Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community_Area", "FBI_Code", "X_Coordinate", "Y_Coordinate", "Year", "Updated_On",
    "Latitude", "Longitude", "Location",
]
RAW_FLAG_COLUMNS = ["Arrest", "Domestic"]

RAW_SCHEMA = T.StructType([
    T.StructField(c, T.BooleanType() if c in RAW_FLAG_COLUMNS else T.StringType(), True)
    for c in RAW_COLUMNS
])

UPDATE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("batch_id", T.LongType(), True),
       T.StructField("extracted_at", T.TimestampType(), True)]
)

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

ARRIVAL_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("arrived_at", T.TimestampType(), True)])

QUALITY_RULE_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType(), True),
    T.StructField("model_name", T.StringType(), True),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("check_kind", T.StringType(), True),
    T.StructField("accepted_values", T.ArrayType(T.StringType()), True),
    T.StructField("parent_model", T.StringType(), True),
    T.StructField("parent_column", T.StringType(), True),
    T.StructField("enabled", T.BooleanType(), True),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Parquet table ``name`` under ``data_dir`` with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def _file_system(spark: SparkSession, path: str):
    """The storage behind ``path``, as Spark's own readers see it, and the path in it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def is_folder(spark: SparkSession, path: str) -> bool:
    files, at = _file_system(spark, path)
    return files.getFileStatus(at).isDirectory()


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Names, sizes and modification times of a table's files: it changes when the table is reloaded."""
    files, at = _file_system(spark, table_path(data_dir, name))
    found, listed = [], files.listFiles(at, True)
    while listed.hasNext():
        f = listed.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over all cores when its scan yields fewer partitions than cores.

    Parsing raw text is CPU-bound and a single large row group scans as one task. A big
    input already scans as many partitions as it has row groups, so this only ever
    shuffles inputs smaller than one partition per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_raw_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "raw_incidents", RAW_SCHEMA))


def read_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "incident_updates", UPDATE_SCHEMA))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "export_lines", EXPORT_LINE_SCHEMA))


def read_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quality_rules", QUALITY_RULE_SCHEMA)
