"""Generic operators: checks, upserts, version audits, numbering, CSV lines."""

import pytest
from pyspark.sql import functions as F

from precinct.operators import quality
from precinct.operators.relational import latest_per_key, sequence_rows, top_k
from precinct.operators.versions import apply_updates, version_diff
from precinct.sources import csv_lines
from precinct.sources.tables import RAW_COLUMNS


@pytest.fixture()
def values(spark):
    return spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "v int")


def test_checks(spark, values):
    assert quality.check_not_null(values, "v").count() == 2
    assert [tuple(r) for r in quality.check_unique(values, "v").collect()] == [(1, 3)]
    accepted = quality.check_accepted_values(values.select(F.col("v").cast("string").alias("v")), "v", ["2"])
    assert [tuple(r) for r in accepted.collect()] == [("1", 3)]
    parent = spark.createDataFrame([(2,)], "k int")
    assert quality.check_relationships(values, "v", parent, "k").count() == 3
    assert quality.failing_records(values, "v").count() == 3


def test_check_suite_reports_every_check(spark):
    first = spark.createDataFrame([(1,), (None,)], "id int")
    second = spark.createDataFrame([(1,)], "id int")
    checks = [quality.Check(1, "first", "id", "not_null"), quality.Check(2, "first", "id", "unique"),
              quality.Check(3, "second", "id", "not_null"), quality.Check(4, "second", "id", "unique")]
    report = {r.rule_id: (r.failures, r.status) for r in
              quality.check_suite(spark, {"first": first, "second": second}, checks).collect()}
    assert report == {1: (1, "fail"), 2: (0, "pass"), 3: (0, "pass"), 4: (0, "pass")}


def test_upsert_replaces_keys_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "k int, v string, o int")
    batch = spark.createDataFrame([(2, "c", 1), (3, "d", 1)], "k int, v string, o int")
    once = apply_updates(target, batch, "k", ["o"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a", 0), (2, "c", 1), (3, "d", 1)]
    twice = apply_updates(once, batch, "k", ["o"])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_version_diff(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    after = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    assert tuple(version_diff(before, after, "k").first()) == (1, 1, 1)
    same_bag = spark.createDataFrame([(1, None), (1, None)], "k int, v string")
    assert tuple(version_diff(same_bag, same_bag, "k").first()) == (0, 0, 0)
    fewer = spark.createDataFrame([(1, None)], "k int, v string")
    assert tuple(version_diff(same_bag, fewer, "k").first()) == (0, 1, 0)


def test_latest_per_key_treats_null_as_oldest(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 5, "y"), (2, None, "z")], "k int, t int, v string")
    assert sorted(tuple(r) for r in latest_per_key(df, "k", ["t"]).collect()) == [(1, 5, "y"), (2, None, "z")]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_sequence_rows_is_gap_free_and_independent_of_partitioning(spark, partitions):
    # A skewed leading column: one value holds half of the rows.
    df = spark.range(2000).select((F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 7)).alias("a"),
                                  F.col("id").alias("b"))
    keyed = sequence_rows(df.repartition(partitions), [F.col("a"), F.col("b")], "key", num_partitions=partitions)
    got = [(r.key, r.a, r.b) for r in keyed.orderBy("key").collect()]
    expected = sorted((r.a, r.b) for r in df.collect())
    assert [g[0] for g in got] == list(range(1, 2001))
    assert [(g[1], g[2]) for g in got] == expected


def test_top_k_positions(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "v int, g int")
    out = top_k(df, [F.col("v").desc()], 3, "position").collect()
    assert [(r.position, r.v) for r in out] == [(1, 9), (2, 8), (3, 7)]


def _file(name, header, *lines):
    return [(name, i + 1, text) for i, text in enumerate([header, *lines])]


HEADER = ",".join(c.replace("_", " ") for c in RAW_COLUMNS)
GOOD = ",".join(["5", "JA5", "03/07/2016 01:05:00 PM", '"001XX W MAIN ST"', "0820", "THEFT",
                 '"x, ""y"""', "STREET", "true", "", "0111", "1", "42", "32", "06", "1", "2", "2016",
                 "03/14/2016 01:05:00 PM", "41.1", "-87.1", '""'])


def test_csv_lines(spark):
    # Made-up extract files: one clean, one with a short line, one with a bad flag.
    reordered = ",".join(reversed(HEADER.split(",")))
    good_reordered = ",".join(reversed(csv_lines_split(GOOD)))
    lines = (_file("a.csv", HEADER, GOOD, "")
             + _file("b.csv", HEADER, GOOD, "1,2,3")
             + _file("c.csv", HEADER, GOOD.replace(",true,", ",yes,"))
             + _file("d.csv", reordered, good_reordered)
             + _file("e.csv", HEADER + ",Extra", GOOD + ",x")
             + _file("g.csv", HEADER.replace("Ward", "Beat"), GOOD)
             + _file("f.csv", HEADER, GOOD.replace('"001XX W MAIN ST"', '"001XX" W'))
             )
    df = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    bad = sorted((r.file_name, r.line_number) for r in csv_lines.malformed_lines(df).collect())
    assert bad == [("b.csv", 3), ("c.csv", 2), ("f.csv", 2), ("g.csv", 1)]
    recs = csv_lines.accepted_records(df).collect()
    assert len(recs) == 3
    for r in recs:
        assert r.Description == 'x, "y"' and r.Arrest is True and r.Domestic is None and r.Location is None
        assert r.Block == "001XX W MAIN ST" and r.ID == "5"


def csv_lines_split(line):
    import re
    return [m for m in re.findall(r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)', line)]


def test_csv_files_bind_by_header_and_undouble_quotes(spark, scratch):
    # A made-up extract file with the header in its own order.
    header = ["Description"] + [c for c in RAW_COLUMNS if c != "Description"]
    values = {c: "" for c in RAW_COLUMNS}
    values.update({"ID": "9", "Arrest": "true", "Domestic": "false", "Block": "001XX W MAIN ST"})
    line = ",".join(['"x, ""y"""'] + [values[c] for c in header[1:]])
    path = scratch + "/extract.csv"
    with open(path, "w") as f:
        f.write(",".join(c.replace("_", " ") for c in header) + "\n" + line + "\n")
    from precinct.sources.csv_files import read_csv_extract
    (row,) = read_csv_extract(spark, path).collect()
    assert row.Description == 'x, "y"' and row.ID == "9" and row.Case_Number is None
    assert row.Arrest is True and row.Domestic is False and row.Block == "001XX W MAIN ST"


def test_check_suite_on_two_small_models(spark):
    # Two tiny models: the first holds ids 1 and NULL, the second keeps only id 1.
    first = spark.createDataFrame([(1,), (None,)], "id int")
    second = first.where(F.col("id") == 1)
    checks = [quality.Check(1, "first", "id", "not_null"), quality.Check(2, "first", "id", "unique"),
              quality.Check(3, "second", "id", "not_null"), quality.Check(4, "second", "id", "unique")]
    report = quality.check_suite(spark, {"first": first, "second": second}, checks).collect()
    assert sorted((r.rule_id, r.failures, r.status) for r in report) == [
        (1, 1, "fail"), (2, 0, "pass"), (3, 0, "pass"), (4, 0, "pass")]
    union = first.union(second)
    assert sorted(union.collect(), key=lambda r: (r.id is None, r.id)) == [(1,), (1,), (None,)]
