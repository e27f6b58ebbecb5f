"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, from the nearest to
the farthest. Near vectors see them in nearly the same order. Each pivot has an
inverted file, which lists the place that it has in the order of every vector of a block. A query reads the files
of its own nearest pivots and ranks the vectors by footrule distance, the sum of
differences of place. The best are then ranked by true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct.llm.common import ship_package

PIVOTS = 256                # vectors, drawn by the hash of their id
NEAREST_PIVOTS = 64         # whose files a query reads
BLOCK = 10_000              # vectors indexed together
# Candidates per block at least, or this share of its vectors. Random vectors have no clusters that would
# help the ranking; of their ten nearest it then finds 97 % in full blocks.
CANDIDATES = 300
CANDIDATE_SHARE = 0.06
QUERIES_AT_ONCE = 32_768


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """By vector and pivot: how many pivots are nearer."""
    far = (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    order = np.argsort(far, axis=1)
    out = np.empty(order.shape, np.int16)
    np.put_along_axis(out, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return out


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``BLOCK`` rows, the last one of what is left."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        while rows + batch.num_rows >= BLOCK:
            yield pa.Table.from_batches([*held, batch.slice(0, BLOCK - rows)])
            held, batch, rows = [], batch.slice(BLOCK - rows), 0
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


class Block:
    """Distinct vectors of one block, in inverted files by pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, group = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, group.ravel()))
        self.ids, self.first = ids[order], np.searchsorted(group.ravel()[order], np.arange(len(self.vectors) + 1))
        self.files = np.ascontiguousarray(places(self.vectors, pivots).T)

    def candidates(self, seen: np.ndarray) -> np.ndarray:
        """The vectors of the smallest footrule distance to a query that sees the pivots at ``seen``."""
        most = max(CANDIDATES, int(CANDIDATE_SHARE * len(self.vectors)))
        if most >= len(self.vectors):
            return np.arange(len(self.vectors))
        apart = np.zeros(len(self.vectors), np.int16)       # at most NEAREST_PIVOTS times PIVOTS
        step = np.empty_like(apart)
        for pivot in np.nonzero(seen < NEAREST_PIVOTS)[0]:
            np.subtract(self.files[pivot], seen[pivot], out=step)
            apart += np.abs(step, out=step)
        return np.argpartition(apart, most)[:most]

    def search(self, query_id: int, query: np.ndarray, seen: np.ndarray, k: int) -> list[tuple[int, float]]:
        """(id, distance) of the ``k`` nearest candidates of another id, ties to the smaller id."""
        found = self.candidates(seen)
        scores = np.sqrt(((self.vectors[found].astype(np.float64) - query) ** 2).sum(1))
        out: list[tuple[float, int]] = []
        for at in np.argsort(scores, kind="stable"):
            if len(out) >= k and scores[at] > out[k - 1][0]:
                break
            own = self.ids[self.first[found[at]]:self.first[found[at] + 1]]
            out = sorted(out + [(float(scores[at]), int(i)) for i in own[own != query_id][:k]])[:k]
        return [(i, s) for s, i in out]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the rows that can be compared.

    Left out are null ids and vectors, zero vectors, those with null or non-finite parts, and those whose length is not the
    commonest one.
    """
    parts = F.col("embedding")
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), parts.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & parts.isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    sizes = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def nearest(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query, by Euclidean distance.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on its rows. Every usable row is indexed and searched. A
    query's own id is no candidate, and repeated rows of one id and vector are one query. Queries travel to the
    blocks in groups of about ``QUERIES_AT_ONCE``, so neither the driver nor a task holds more. Each group
    indexes the blocks anew, which takes as long as a few hundred of its queries.
    """
    ship_package(vectors)
    rows = usable(vectors)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.unique(np.array([r["embedding"] for r in drawn], float), axis=0) if drawn else np.zeros((0, 0))
    queries = rows.where(is_query).distinct()
    groups = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    spark = vectors.sparkSession

    def found(group: int) -> DataFrame:
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).collect()
        ids = [r["vec_id"] for r in asked]
        wanted = np.array([r["embedding"] for r in asked], float).reshape(len(asked), pivots.shape[1])
        shared = spark.sparkContext.broadcast((pivots, ids, wanted, places(wanted, pivots) if asked else None))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pivots, ids, wanted, seen = shared.value
            for rows in blocks(batches) if ids else ():
                parts = rows.column(1).combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
                block = Block(rows.column(0).to_numpy(), parts, pivots)
                hits = [(q, i, s) for q, v, p in zip(ids, wanted, seen) for i, s in block.search(q, v, p, k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*hits) if hits else ((), (), ()), (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"])

        return rows.mapInArrow(run, "query_id long, vec_id long, score double")

    hits = reduce(DataFrame.union, map(found, range(groups)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
