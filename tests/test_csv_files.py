"""CSV files written and read back, split into blocks at every place."""

import csv
import os
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import bag
from precinct.sources.csv_files import read_csv_extract, write_csv_extract

# Values made up for the test: all that a CSV field can trip over.
VALUES = ["a", "", None, " a ", 'q"x', "l\nm", "\n", "c\rd\r\n", "e,f", "\\", 'x\\"', '"', '""', '"\n"', ",", "é \U0001F600", "007", "#x", "null", "word " * 40 + "\n" * 9]


@pytest.fixture()
def small_blocks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    yield lambda size: [spark.conf.set(k, size) for k in before]
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("size", [37, 64, 301, 5000])
def test_any_blocks_give_the_rows_written(spark, scratch, small_blocks, size):
    rng = random.Random(size)
    rows = [(str(i), rng.choice(VALUES), rng.choice(VALUES), rng.choice([True, False, None])) for i in range(400)] + [("7", None, "\n", True)] * 3
    df = spark.createDataFrame(rows, "A_B string, C string, D string, E boolean").repartition(3)
    write_csv_extract(df, scratch + "/out")
    small_blocks(size)
    again = read_csv_extract(spark, scratch + "/out", ["A_B", "C", "D", "E"], ["E"])
    assert again.schema == df.schema and bag(again.collect()) == bag(rows)
    assert spark.read.text(scratch + "/out").rdd.getNumPartitions() > (3 if size < 5000 else 0)


def test_equals_a_plain_csv_reader(spark, data_root, scratch, small_blocks):
    raw = spark.read.parquet(f"{data_root}/odd/raw_incidents.parquet").withColumn("Description", F.replace("Description", F.lit(" - "), F.lit("\n")))
    write_csv_extract(raw, scratch + "/out")
    small_blocks(20_000)
    found = read_csv_extract(spark, scratch + "/out")
    assert bag(found.collect()) == bag(raw.collect())
    plain = []
    for name in os.listdir(scratch + "/out"):
        if name.endswith(".csv"):
            with open(f"{scratch}/out/{name}", newline="", encoding="utf-8") as file:
                plain += list(csv.reader(file))[1:]
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in found.columns]
    assert bag(found.select(*text).collect()) == bag(plain)


@pytest.mark.parametrize("text", ['A,B\n1,"x\n2,y\n', "A,B\n1,x,y\n", "A,B\n1\n", 'A,B\n1,"x"\n"\n'])
def test_broken_files_fail_the_load(spark, scratch, text):
    with open(scratch + "/broken.csv", "w") as file:
        file.write(text)
    with pytest.raises((ValueError, PySparkException)):
        read_csv_extract(spark, scratch, ["A", "B"], []).collect()


def test_line_ends_and_blank_lines_of_other_writers(spark, scratch):
    with open(scratch + "/a.csv", "w", newline="") as file:
        file.write('B,A B\r\nx,"1\r\n2"\r\n\r\n,""')
    assert bag(read_csv_extract(spark, scratch, ["A_B", "B"], []).collect()) == bag([("1\r\n2", "x"), ("", None)])
