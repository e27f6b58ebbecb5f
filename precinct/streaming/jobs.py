"""Streaming jobs over incident records.

Sources are folders of Parquet files read as they arrive; ``stream_source`` tells the folder
and file pattern of a stored table. Every job keeps its progress and state in a checkpoint folder, so a
query stopped at any point and started again with the same checkpoint resumes without
losing or repeating input. ``trigger`` defaults to processing everything available and
stopping; pass a processing-time trigger to run continuously.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from precinct.functions import casts
from precinct.plans.feed import UPDATE_ORDER, stage_updates
from precinct.plans.staging import STAGING_COLUMNS, stage_incidents
from precinct.operators.relational import latest_per_key
from precinct.sources.keyed_table import ROWS_PER_FILE, KeyedTable
from precinct.sources.tables import ARRIVAL_SCHEMA, RAW_SCHEMA, UPDATE_SCHEMA, is_folder, table_path
from precinct.streaming.epochs import write_epoch

AVAILABLE_NOW = {"availableNow": True}


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) that stream table ``name``: its own folder, or its one file in ``data_dir``."""
    path = table_path(data_dir, name)
    return (path, "*") if is_folder(spark, path) else (data_dir, path.rsplit("/", 1)[1])


def read_stream(spark: SparkSession, source_dir: str, file_glob: str, schema,
                max_files_per_trigger: int = 100) -> DataFrame:
    """New files of ``source_dir`` matching ``file_glob``, at most ``max_files_per_trigger`` per micro-batch."""
    return (spark.readStream.schema(schema)
                 .option("pathGlobFilter", file_glob)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(source_dir))


def stream_stage_incidents(spark: SparkSession, source_dir: str, file_glob: str, sink_path: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stage raw records as they arrive and append them to the Parquet table at ``sink_path``.

    The file sink commits each micro-batch in its own log, so a replayed batch is never
    appended twice, and readers see only committed batches; a value that does not convert
    fails the query.
    """
    staged = stage_incidents(read_stream(spark, source_dir, file_glob, RAW_SCHEMA))
    return (staged.writeStream.format("parquet")
                  .option("path", sink_path)
                  .option("checkpointLocation", checkpoint)
                  .outputMode("append")
                  .trigger(**(trigger or AVAILABLE_NOW))
                  .start())


def stream_quality_flag_counts(spark: SparkSession, source_dir: str, file_glob: str, table_path: str,
                               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running staged-row counts per quality flag, republished after every micro-batch.

    The counts live in the streaming state store (in the checkpoint); each micro-batch
    writes the complete, small result table as a new epoch.
    """
    counts = (stage_incidents(read_stream(spark, source_dir, file_glob, RAW_SCHEMA))
              .groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("n_rows")))
    return (counts.writeStream.outputMode("complete")
                  .foreachBatch(lambda df, epoch: write_epoch(df, table_path, epoch))
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or AVAILABLE_NOW))
                  .start())


def stream_daily_counts(spark: SparkSession, source_dir: str, file_glob: str, table_path: str,
                        checkpoint: str, lateness: str = "30 days",
                        trigger: dict | None = None) -> StreamingQuery:
    """Daily incident counts, without records that arrived more than ``lateness`` after their incident.

    Each record is judged by its own two times (``Date`` and ``arrived_at``), so the counts do not
    depend on how the records are split into files or in which order those are read. A watermark
    would: it follows the newest incident read so far, and one mistyped date in the future would
    make all others late. The state holds one count per day.
    """
    staged = stage_incidents(read_stream(spark, source_dir, file_glob, ARRIVAL_SCHEMA), keep=["arrived_at"])
    limit = F.col("incident_datetime").cast("timestamp") + F.expr(f"INTERVAL {lateness}")
    daily = (staged.where(F.col("incident_date").isNotNull() & (F.col("arrived_at") <= limit))
                   .groupBy("incident_date").agg(F.count(F.lit(1)).alias("incidents")))
    return (daily.writeStream.outputMode("complete")
                 .foreachBatch(lambda df, epoch: write_epoch(df, table_path, epoch))
                 .option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or AVAILABLE_NOW))
                 .start())


MERGED_COLUMNS = STAGING_COLUMNS + ["batch_id", "updated_on_text"]


def merged_table(spark: SparkSession, root: str, stg: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> KeyedTable:
    """The stored table in folder ``root`` that a stream of updates is merged into; a new one begins as ``stg``."""
    table = KeyedTable(spark, root, "crime_id", rows_per_file)
    table.create(stg.select(*STAGING_COLUMNS, F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("string").alias("updated_on_text")))
    return table


def stream_apply_updates(spark: SparkSession, source_dir: str, file_glob: str, table: KeyedTable,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge change-feed rows, as they arrive, into a stored table (see ``merged_table``).

    Each micro-batch reduces its rows to one winner per crime_id by (batch_id,
    last_updated_at, Updated_On text), and rewrites only the files that hold one of these records. The table keeps each
    applied row's place in that order, so a row that arrives after a newer one for its record changes nothing, the
    result does not depend on how the feed was split, and a micro-batch replayed after a restart has no second
    effect. Readers see the table as it was after the last complete micro-batch.
    """
    rows = read_stream(spark, source_dir, file_glob, UPDATE_SCHEMA)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.upsert(latest_per_key(stage_updates(batch).select(*MERGED_COLUMNS), "crime_id", UPDATE_ORDER), UPDATE_ORDER)

    return (rows.writeStream.foreachBatch(merge)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or AVAILABLE_NOW))
                .start())


def stream_record_ids(spark: SparkSession, extract: tuple[str, str], feed: tuple[str, str], log_path: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Note which record IDs the extract and the change feed deliver, as both stream in.

    ``extract`` and ``feed`` are each a folder and a file pattern. A micro-batch is reduced to one row per ID and written as its own
    epoch partition, so a replay after a restart overwrites it. Nothing is kept in memory between micro-batches, and a record's
    two deliveries may be any time apart. An ID that is no integer stops the stream.
    """
    record = casts.to_integer("ID", "ID").alias("crime_id")
    none = F.lit(None).cast("long").alias("batch_id")
    ids = (read_stream(spark, *extract, RAW_SCHEMA).select(record, none)
           .union(read_stream(spark, *feed, UPDATE_SCHEMA).select(record, "batch_id")).where("crime_id is not null"))

    def note(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.groupBy("crime_id").agg(*_delivered(F.col("batch_id").isNull(), F.col("batch_id"), F.when(F.col("batch_id").isNotNull(), 1))), log_path, epoch)

    return (ids.writeStream.foreachBatch(note)
               .option("checkpointLocation", checkpoint)
               .trigger(**(trigger or AVAILABLE_NOW))
               .start())


def _delivered(in_extract: Column, first_batch: Column, n_rows: Column) -> list[Column]:
    return [F.max(in_extract).alias("in_extract"), F.min(first_batch).alias("first_batch"), F.coalesce(F.sum(n_rows), F.lit(0)).alias("n_rows")]


def unmatched_updates(spark: SparkSession, log_path: str) -> DataFrame:
    """(crime_id, first_batch, n_rows): the records that only the feed has delivered so far, each once."""
    log = spark.read.schema("crime_id int, in_extract boolean, first_batch long, n_rows long").parquet(log_path)
    merged = log.groupBy("crime_id").agg(*_delivered(F.col("in_extract"), F.col("first_batch"), F.col("n_rows")))
    return merged.where("not in_extract").drop("in_extract")
