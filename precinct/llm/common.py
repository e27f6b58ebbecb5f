"""Helpers shared by the text jobs: reading tables, storing results, mapping a text function."""

from __future__ import annotations

import shutil
import tempfile
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precinct.session import shared_dir
from precinct.sources.tables import spread, table_path

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "array<int>": pa.list_(pa.int32())}

# Rows of a batch handed to the text function at once, so that its results stay small.
ROWS_AT_ONCE = 1024
# Rows of a table of short rows, such as one per source, that may be broadcast.
BROADCAST_ROWS = 100_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``data_dir``, spread over all cores when it is a single small file."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, so that a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@cache
def _shipped(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    folder = tempfile.mkdtemp(prefix="package-")
    context.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))


def ship_package(df: DataFrame) -> None:
    """Sends this package's code to the executors, once per application, so that they need no install."""
    _shipped(df.sparkSession.sparkContext)


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows; else the planner decides.

    It counts ``df``, so pass a stored one.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_hot(rows: DataFrame, table: DataFrame, key: str, hot: Column) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per ``key``, without gathering a frequent key in one task.

    ``hot`` is a condition on ``table`` that holds for the keys that many rows share. There must be few of them, such as those that each have
    over a thousandth of all rows. They are broadcast, and only the other keys are shuffled.
    """
    frequent = F.broadcast(table.where(hot))
    rest = rows.join(F.broadcast(table.where(hot).select(key)), key, "left_anti").join(table.where(~hot), key)
    return rows.join(frequent, key).unionByName(rest)


def overlap_test(spans: Iterable[tuple]) -> Callable[[int, int], bool]:
    """Tells whether a stretch (start, end) overlaps any of ``spans`` (start, end, ...), in logarithmic time."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end, *_ in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def overlaps(start: int, end: int) -> bool:
        at = bisect_right(ends, start)
        return at < len(starts) and starts[at] < end

    return overlaps


def map_texts(df: DataFrame, column: str, keep: Sequence[str], fields: dict[str, str],
              start: Callable[[], Callable[[list], list[tuple]]]) -> DataFrame:
    """The columns ``keep`` and new ``fields`` computed from ``column`` in Arrow batches.

    ``start`` runs once per task and returns a function from a list of values to one tuple
    of ``fields`` values for each. Other columns of ``df`` are never read, and a new field
    replaces a kept column of its name.
    """
    ship_package(df)
    keep = [c for c in keep if c not in fields]
    wanted = list(dict.fromkeys([*keep, column]))
    new = T._parse_datatype_string(", ".join(f"`{k}` {v}" for k, v in fields.items()))
    schema = T.StructType([*(df.schema[c] for c in keep), *new.fields])
    arrow = [ARROW_TYPES[kind] for kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                made = zip(*work(batch.column(column).to_pylist()))
                arrays = [pa.array(values, kind) for values, kind in zip(made, arrow)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *arrays], [*keep, *fields])

    return df.select(*wanted).mapInArrow(run, schema)
