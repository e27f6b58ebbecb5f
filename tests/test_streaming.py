"""Streams stopped and restarted end where a single run ends."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import bag
from precinct.plans.feed import upsert_incident_updates
from precinct.plans.staging import STAGING_COLUMNS, stage_incidents
from precinct.session import prepare_session
from precinct.sources.tables import RAW_SCHEMA, read_incident_updates, read_raw_incidents
from precinct.streaming import jobs as streams
from precinct.streaming.epochs import read_latest_epoch


def _arrive(df, folder, file_name):
    """Place ``df`` in ``folder`` as the single Parquet file ``file_name`` (one arrival)."""
    staging = tempfile.mkdtemp(prefix="precinct-arrival-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    os.makedirs(folder, exist_ok=True)
    (part,) = glob.glob(staging + "/out/part-*.parquet")
    shutil.move(part, os.path.join(folder, file_name))


def _split_into_files(df, folder, name, parts):
    """Write ``df`` as ``parts`` files named <name>-<i>.parquet (a stream's arrivals)."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        _arrive(piece, folder, f"{name}-{i}.parquet")


def test_stream_staging_survives_a_restart(spark, data_root, scratch):
    prepare_session(spark)
    raw = read_raw_incidents(spark, os.path.join(data_root, "sf0.001"))
    arrivals = os.path.join(scratch, "arrivals")
    first = raw.limit(600)
    rest = raw.exceptAll(first)
    _arrive(first, arrivals, "raw-0.parquet")
    table, ckpt = os.path.join(scratch, "stg"), os.path.join(scratch, "ckpt")
    streams.stream_stage_incidents(spark, arrivals, "raw-*", table, ckpt).awaitTermination()
    _arrive(rest, arrivals, "raw-1.parquet")
    streams.stream_stage_incidents(spark, arrivals, "raw-*", table, ckpt).awaitTermination()
    # Running again with nothing new adds nothing.
    streams.stream_stage_incidents(spark, arrivals, "raw-*", table, ckpt).awaitTermination()
    assert bag(spark.read.parquet(table).collect()) == bag(stage_incidents(raw).collect())


def test_stream_counts_survive_a_restart(spark, data_root, scratch):
    prepare_session(spark)
    raw = read_raw_incidents(spark, os.path.join(data_root, "sf0.001"))
    arrivals = os.path.join(scratch, "arrivals")
    _split_into_files(raw, arrivals, "raw", 3)
    table, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    streams.stream_quality_flag_counts(spark, arrivals, "raw-0*", table, ckpt).awaitTermination()
    streams.stream_quality_flag_counts(spark, arrivals, "raw-*", table, ckpt).awaitTermination()
    got = read_latest_epoch(spark, table, ["data_quality_flag", "n_rows"])
    want = stage_incidents(raw).groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("n_rows"))
    assert bag(got.collect()) == bag(want.collect())


def test_stream_upsert_equals_batch_upsert_in_any_arrival_order(spark, data_root, scratch):
    prepare_session(spark)
    data_dir = os.path.join(data_root, "odd")
    updates = read_incident_updates(spark, data_dir)
    arrivals = os.path.join(scratch, "arrivals")
    # Later batches arrive first.
    for i, batch in enumerate(sorted({r.batch_id for r in updates.select("batch_id").distinct().collect()}, reverse=True)):
        _arrive(updates.where(F.col("batch_id") == batch), arrivals, f"upd-{i}.parquet")
    stg = stage_incidents(read_raw_incidents(spark, data_dir))
    table, ckpt = streams.merged_table(spark, os.path.join(scratch, "merged"), stg, rows_per_file=200), os.path.join(scratch, "ckpt")
    for arrived in ("upd-[012]*", "upd-*", "upd-*"):
        streams.stream_apply_updates(spark, arrivals, arrived, table, ckpt).awaitTermination()
        # The stored table can be read at any time, and is whole.
        seen = updates.where(F.col("batch_id").isin([r.batch_id for r in spark.read.option("pathGlobFilter", arrived).parquet(arrivals).select("batch_id").distinct().collect()]))
        assert bag(table.read().select(*STAGING_COLUMNS).collect()) == bag(upsert_incident_updates(stg, seen).collect())
    # A micro-batch that is replayed has no second effect, and neither has an old one.
    again = os.path.join(scratch, "again")
    streams.stream_apply_updates(spark, arrivals, "upd-[23]*", table, again).awaitTermination()
    assert bag(table.read().select(*STAGING_COLUMNS).collect()) == bag(upsert_incident_updates(stg, updates).collect())


def test_unmatched_updates_are_reported_once_after_a_restart(spark, data_root, scratch):
    prepare_session(spark)
    data_dir = os.path.join(data_root, "odd")
    raw, updates = read_raw_incidents(spark, data_dir), read_incident_updates(spark, data_dir)
    extract, feed = os.path.join(scratch, "extract"), os.path.join(scratch, "feed")
    table, ckpt = os.path.join(scratch, "ids"), os.path.join(scratch, "ckpt")
    _split_into_files(updates, feed, "upd", 2)
    _split_into_files(raw.limit(500), extract, "early", 1)

    def run():
        streams.stream_record_ids(spark, (extract, "*"), (feed, "*"), table, ckpt).awaitTermination()
        found = streams.unmatched_updates(spark, table).collect()
        assert len(found) == len({r.crime_id for r in found})
        return bag(found)

    assert sum(run().values()) > 0
    # The rest of the extract comes long after the feed; then nothing new comes.
    _split_into_files(raw.exceptAll(raw.limit(500)), extract, "late", 2)
    known = {int(r.ID) for r in raw.where("ID is not null").select("ID").collect()}
    rows = [(int(r.ID), r.batch_id) for r in updates.select("ID", "batch_id").collect() if int(r.ID) not in known]
    wanted = bag((i, min(b for j, b in rows if j == i), sum(j == i for j, _ in rows)) for i in {i for i, _ in rows})
    assert run() == wanted and run() == wanted
