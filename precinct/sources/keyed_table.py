"""A stored table in which an upsert rewrites only the files that hold an updated key.

A manifest describes each file by its lowest and highest key and by a Bloom filter of its keys, a bit field that
tells for sure of most keys that the file lacks them. Updates look there first. Files without an updated key are kept as they
are and only named again in the next manifest. The others are written again without the updated keys, each where it is read, and the
new rows go to files of their own. Readers take the newest complete manifest, so they
see the table before or after an upsert, and one that stopped halfway is simply applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precinct.session import shared_dir
from precinct.sources.storage import is_complete

ROWS_PER_FILE = 1_000_000
MOST_KEYS_SENT = 2_000_000              # updated keys that are sent to all tasks; more are joined by a shuffle
BITS_PER_KEY, PROBES = 10, 7            # about one key in a hundred is taken for present though it isn't


class KeyedTable:
    """The table in the folder ``root``, whose rows are found by the column ``key``; several rows may share a key."""

    def __init__(self, spark: SparkSession, root: str, key: str, rows_per_file: int = ROWS_PER_FILE):
        self.spark, self.root, self.key, self.rows_per_file = spark, root.rstrip("/"), key, rows_per_file
        shared_dir(spark)

    def _version(self) -> int:
        """Number of complete manifests."""
        count = 0
        while is_complete(self.spark, f"{self.root}/manifest-{count:06d}"):
            count += 1
        return count

    def manifest(self) -> DataFrame:
        """(file, low, high, n_rows, bits) of every file of the table."""
        return self.spark.read.parquet(f"{self.root}/manifest-{self._version() - 1:06d}")

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        return self._rows([r["file"] for r in self.manifest().select("file").collect()])

    def _rows(self, files: Sequence[str]) -> DataFrame:
        schema = T.StructType.fromJson(self.spark.read.parquet(f"{self.root}/columns").schema.jsonValue())
        return self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)

    def create(self, rows: DataFrame) -> None:
        """Stores ``rows`` as the first version, unless that is there already."""
        if not self._version():
            rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/columns")
            self._commit(self._described(self._in_ranges(rows, rows.count())), 0)

    def _in_ranges(self, rows: DataFrame, count: int) -> DataFrame:
        """``rows``, about ``count`` of them, in one partition per file, each with its own range of keys."""
        spread = F.xxhash64(*rows.columns)              # so that one key with many rows fills several files
        parts = max(1, -(-count // self.rows_per_file))
        return rows.repartitionByRange(parts, self.key, spread).sortWithinPartitions(self.key)

    def _described(self, rows: DataFrame, rewritten: DataFrame | None = None) -> DataFrame:
        """Writes each partition of ``rows``, and each ``old_file`` of ``rewritten``, to a new file, and describes these."""
        folders = [f"{self.root}/rows-{uuid.uuid4()}"]
        rows.write.parquet(folders[0])
        if rewritten is not None:
            folders.append(f"{self.root}/rows-{uuid.uuid4()}")
            # A task may read several files; sorting inside it keeps them apart.
            rewritten.sortWithinPartitions("old_file", self.key).write.partitionBy("old_file").parquet(folders[1])
        probes, bits_per_key = PROBES, BITS_PER_KEY

        def describe(keys: pd.DataFrame) -> pd.DataFrame:
            hashes = np.unique(keys["hash"].to_numpy(np.int64)).view(np.uint64)
            field = np.zeros(max(64, -(-len(hashes) * bits_per_key // 8) * 8), bool)
            for i in range(probes):
                field[((hashes >> np.uint64(32)) + np.uint64(i) * (hashes & np.uint64(0xFFFFFFFF))) % np.uint64(len(field))] = True
            return pd.DataFrame({"file": keys["file"][:1], "bits": [np.packbits(field).tobytes()]})

        stored = reduce(DataFrame.unionByName, [
            self.spark.read.parquet(f).select(F.col("_metadata.file_path").alias("file"), F.col(self.key).alias("key")) for f in folders])
        ranges = stored.groupBy("file").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n_rows"))
        hashed = stored.where("key is not null").select("file", F.xxhash64("key").alias("hash"))
        return ranges.join(hashed.groupBy("file").applyInPandas(describe, "file string, bits binary"), "file", "left")

    def _commit(self, manifest: DataFrame, version: int) -> None:
        manifest.write.mode("overwrite").parquet(f"{self.root}/manifest-{version:06d}")

    def _candidates(self, manifest: DataFrame, keys: DataFrame) -> DataFrame:
        """(asked, hash): each key's hash with every file whose range holds it.

        The ends of all ranges cut the keys into stretches, and a key's stretch, found by binary search, tells its files. The
        ranges are one short row per file, like the list of files that Spark plans a scan with.
        """
        ranges = manifest.where("low is not null").select("file", "low", "high").collect()
        edges = sorted({r["low"] for r in ranges} | {r["high"] for r in ranges})
        at = {edge: i for i, edge in enumerate(edges)}
        # Stretch 2i + 1 is the end number i itself, and 2i lies before it.
        files: list[list[str]] = [[] for _ in range(2 * len(edges) + 1)]
        for r in ranges:
            for stretch in range(2 * at[r["low"]] + 1, 2 * at[r["high"]] + 2):
                files[stretch].append(r["file"])
        shared = self.spark.sparkContext.broadcast((np.array(edges, np.int64 if edges and isinstance(edges[0], int) else object), files))

        def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ends, by_stretch = shared.value
            for frame in frames:
                wanted = frame["key"].to_numpy(ends.dtype)
                after = np.searchsorted(ends, wanted)
                exact = np.array([i < len(ends) and ends[i] == key for i, key in zip(after, wanted)], int)
                found = frame[["hash"]].assign(asked=[by_stretch[i] for i in 2 * after + exact])
                yield found.explode("asked").dropna()[["asked", "hash"]]

        return keys.select("key", F.xxhash64("key").alias("hash")).mapInPandas(locate, "asked string, hash long")

    def files_with(self, keys: DataFrame) -> list[str]:
        """The files that may hold one of ``keys``: all that do, and few others."""
        probes = PROBES

        def test(asked: pd.DataFrame, files: pd.DataFrame) -> pd.DataFrame:
            if asked.empty or files.empty:
                return pd.DataFrame({"file": []}, dtype=str)
            field = np.unpackbits(np.frombuffer(files["bits"].iloc[0], np.uint8)).astype(bool)
            hashes, found = asked["hash"].to_numpy(np.int64).view(np.uint64), np.ones(len(asked), bool)
            for i in range(probes):
                found &= field[((hashes >> np.uint64(32)) + np.uint64(i) * (hashes & np.uint64(0xFFFFFFFF))) % np.uint64(len(field))]
            return files[["file"]][:1] if found.any() else files[["file"]][:0]

        manifest = self.manifest()
        asked = self._candidates(manifest, keys.select(F.col(self.key).alias("key")).where("key is not null").distinct())
        hits = asked.groupBy("asked").cogroup(manifest.select("file", "bits").groupBy("file")).applyInPandas(test, "file string")
        return [r["file"] for r in hits.collect()]

    def upsert(self, winners: DataFrame, order: Sequence[str] = ()) -> list[str]:
        """Replaces all rows of each key in ``winners`` by its rows there, and returns the files that were rewritten.

        With ``order``, columns of the table, a row goes unused if the table holds one of its key that is greater by them; NULL is least.
        Applying the same rows again changes nothing but the files' names.
        """
        version, manifest = self._version(), self.manifest()
        winners = winners.checkpoint()
        keys = winners.select(self.key).where(F.col(self.key).isNotNull()).distinct().checkpoint()
        # Keys are sent to where the files are read, as long as they fit there: then the rows that stay don't move.
        sent = keys.count() <= MOST_KEYS_SENT
        keys = F.broadcast(keys) if sent else keys
        touched = self.files_with(winners)
        rows = self._rows(touched)
        if order:
            place = F.struct(*order)
            held = rows.join(keys, self.key, "left_semi").groupBy(self.key).agg(F.max(place).alias("held_place"))
            winners = winners.join(held, self.key, "left").where(F.col("held_place").isNull() | (place >= F.col("held_place"))).select(*winners.columns).checkpoint()
            updated = winners.select(self.key).distinct()
            keys = F.broadcast(updated) if sent else updated
        # Small files are put together with the new rows, so that many small upserts don't leave many files.
        sizes = {r["file"]: r["n_rows"] for r in manifest.select("file", "n_rows").collect()}
        large = [f for f in touched if sent and sizes[f] >= self.rows_per_file // 2]
        small = [f for f in touched if f not in large]
        new = self._rows(small).join(keys, self.key, "left_anti").select(*rows.columns).unionByName(winners.select(*rows.columns))
        new = self._in_ranges(new, sum(sizes[f] for f in small) + winners.count())
        rewritten = None
        if large:
            rewritten = self._rows(large).withColumn("old_file", F.xxhash64("_metadata.file_path")).join(keys, self.key, "left_anti")
        kept = manifest.where(~F.col("file").isin(touched)) if touched else manifest
        self._commit(kept.unionByName(self._described(new, rewritten)), version)
        return touched
