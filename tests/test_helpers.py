"""Small helpers: scan spreading, epoch tables, hashed keys, date keys."""

import hashlib
from datetime import date

from pyspark.sql import functions as F

from precinct.functions.keys import NULL_KEY_TOKEN, date_key, hash_key
from precinct.sources.tables import spread
from precinct.streaming.epochs import read_latest_epoch, write_epoch


def test_spread_leaves_parallel_inputs_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(1000).coalesce(1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == cores and spread_out.count() == 1000


def test_latest_epoch_respects_before(spark, scratch):
    path = scratch + "/epochs"
    assert read_latest_epoch(spark, path, ["v"]) is None
    for epoch in (0, 1, 2):
        write_epoch(spark.createDataFrame([(epoch * 10,)], "v int"), path, epoch)
    write_epoch(spark.createDataFrame([(11,)], "v int"), path, 1)  # a replayed epoch overwrites itself
    assert [r.v for r in read_latest_epoch(spark, path, ["v"]).collect()] == [20]
    assert [r.v for r in read_latest_epoch(spark, path, ["v"], before=2).collect()] == [11]
    assert read_latest_epoch(spark, path, ["v"], before=0) is None


def test_hash_key_text_and_nulls(spark):
    row = spark.createDataFrame([("a-b", "c", None)], "x string, y string, z string").select(
        hash_key("x", "y").alias("k1"), hash_key(F.lit("a"), F.lit("b-c")).alias("k2"),
        hash_key("x", "z").alias("k3")).first()
    assert row.k1 == row.k2 == hashlib.md5(b"a-b-c").hexdigest()
    assert row.k3 == hashlib.md5(f"a-b-{NULL_KEY_TOKEN}".encode()).hexdigest()


def test_date_key(spark):
    got = spark.createDataFrame([(date(2016, 3, 7),), (None,)], "d date").select(date_key("d").alias("k")).collect()
    assert [r.k for r in got] == [20160307, None]


def test_freshness_statuses(spark):
    from datetime import datetime

    from precinct.operators.quality import source_freshness

    as_of = datetime(2025, 7, 3)
    times = spark.createDataFrame([(datetime(2025, 7, 2, 12),), (None,)], "t timestamp_ntz")
    r = source_freshness(F.col("t"), times, as_of, 86400, 7 * 86400).first()
    assert (r.age_s, r.status) == (43200, "pass")
    r = source_freshness(F.col("t"), times.where("t is null"), as_of, 86400, 7 * 86400).first()
    assert (r.max_loaded_at, r.age_s, r.status) == (None, None, "error")
    old = spark.createDataFrame([(datetime(2025, 6, 30),)], "t timestamp_ntz")
    assert source_freshness(F.col("t"), old, as_of, 86400, 7 * 86400).first().status == "warn"


def test_csv_file_with_a_bad_flag_fails(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    from precinct.sources.csv_files import read_csv_extract
    from precinct.sources.tables import RAW_COLUMNS

    # A made-up extract file whose Arrest flag holds text that is not a flag.
    values = {c: "" for c in RAW_COLUMNS}
    values.update({"ID": "1", "Arrest": "yes"})
    path = scratch + "/bad.csv"
    with open(path, "w") as f:
        f.write(",".join(c.replace("_", " ") for c in RAW_COLUMNS) + "\n")
        f.write(",".join(values[c] for c in RAW_COLUMNS) + "\n")
    with pytest.raises(PySparkException):
        read_csv_extract(spark, path).collect()
