"""Near copies by SimHash fingerprints, found through fuzzy keys of the binary Golay code.

The [23, 12] Golay code is perfect: each 23-bit word lies within three bits of exactly one
codeword. A word three bits away has five more codewords at distance four; every other
word has none. Two words that differ in at most one bit therefore always meet: the nearest
codeword of one is among the (one or six) codewords near the other.

A 64-bit fingerprint is cut into three segments. When two fingerprints differ in three bits
or fewer, at least two of the three segments differ in one bit or none. So each
fingerprint is posted under its nearest codewords for every pair of segments, and looked up
under all its near codewords for that pair. Where many fingerprints share a pair, the third segment
tells them apart in the same way, by codewords farther off. Matches are verified by their bit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.common import join_hot, map_texts, small, stored
from precinct.llm.components import components

WORD = re.compile(rb"[^ \t-\r]+")
SEED = 42
HASHES_AT_ONCE = 1 << 16

GENERATOR = 0xAE3                              # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))       # first bit and length; padded with zeros to 23 bits
MOST_BITS = 3
CROWD = 1000            # fingerprints posted under one key, beyond which the third segment divides them


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash over word shingles; zero when there are no words.

    A-Z are lower-cased; repeated shingles count each time; a text shorter than a shingle
    is one shingle. A bit is set when more than half of the hashes have it.
    """
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(1, len(words) - shingle + 1)
    ends = starts[min(shingle, len(words)):]
    bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, HASHES_AT_ONCE):
        part = slice(at, min(n, at + HASHES_AT_ONCE))
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """The polynomial remainder by the generator, which is zero for codewords alone."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GENERATOR << (bit - 11))
    return left


@cache
def _near() -> np.ndarray:
    """By remainder: what to xor to a word to reach its nearest codeword and five more, or -1."""
    info = np.arange(1 << 12, dtype=np.int64) << 11
    codewords = info ^ _remainder(info)
    sevens = codewords[np.bitwise_count(codewords) == 7]
    near = np.full((1 << 11, 6), -1, np.int64)
    for weight in range(4):
        errors = np.array([sum(1 << b for b in at) for at in combinations(range(23), weight)], np.int64)
        for error, row in zip(errors, _remainder(errors)):
            near[row, 0] = error
            if weight == 3:
                near[row, 1:] = error ^ sevens[(sevens & error) == error]
    return near


def fuzzy_keys(prints: np.ndarray, nearest_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) for each pair of segments and choice of near codewords."""
    index = []
    for first, length in SEGMENTS:
        words = ((prints >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64)
        moves = _near()[_remainder(words)][:, : 1 if nearest_only else 6]
        index.append(np.where(moves < 0, -1, (words[:, None] ^ moves) >> 11))
    rows, keys = [], []
    for pair, (a, b) in enumerate(combinations(index, 2)):
        both = (pair << 24) | (a[:, :, None] << 12) | b[:, None, :]
        valid = (a[:, :, None] >= 0) & (b[:, None, :] >= 0)
        rows.append(np.nonzero(valid)[0])
        keys.append(both[valid])
    return np.concatenate(rows), np.concatenate(keys)


@cache
def _around() -> np.ndarray:
    """By remainder: what to xor to a word to reach each codeword within six bits, or -1."""
    errors = np.nonzero(np.bitwise_count(np.arange(1 << 23, dtype=np.uint32)) <= 2 * MOST_BITS)[0]
    left = _remainder(errors)
    order = np.argsort(left, kind="stable")
    sizes = np.bincount(left, minlength=1 << 11)
    around = np.full((1 << 11, sizes.max()), -1, np.int64)
    around[left[order], np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = errors[order]
    return around


def third_keys(prints: np.ndarray, keys: np.ndarray, nearest_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, codeword) of the segment that each print's key leaves out.

    Two segments that differ in three bits always meet: the nearest codeword of one is within six bits of the other.
    """
    first, length = np.array(SEGMENTS)[2 - (keys >> 24)].T
    words = (prints >> first.astype(np.uint64)).astype(np.int64) & ((1 << length) - 1)
    moves = _near()[_remainder(words)][:, :1] if nearest_only else _around()[_remainder(words)]
    rows, at = np.nonzero(moves >= 0)
    return rows, (words[rows] ^ moves[rows, at]) >> 11


def _divided(keyed: DataFrame, name: str, nearest_only: bool) -> DataFrame:
    """(key, third, ``name``) from rows of key and print."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, signed = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows, third = third_keys(signed.view(np.uint64), keys, nearest_only)
            yield pa.RecordBatch.from_arrays([pa.array(keys[rows]), pa.array(third.astype(np.int32)), pa.array(signed[rows])], ["key", "third", name])

    return keyed.select("key", name).mapInArrow(run, f"key int, third int, {name} long")


def _keyed(prints: DataFrame, name: str, nearest_only: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column(0).to_numpy()
            rows, keys = fuzzy_keys(signed.view(np.uint64), nearest_only)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(signed[rows])], ["key", name])

    return prints.select("print").mapInArrow(run, f"key int, {name} long")


def links(prints: DataFrame, max_bits: int = MOST_BITS, crowd: int = CROWD) -> DataFrame:
    """Pairs (u, v) of distinct fingerprints in column ``print`` that differ in ``max_bits`` or fewer.

    Keys under which over ``crowd`` fingerprints are posted are divided by the third segment.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}: the keys promise no more")
    posted, asked = _keyed(prints, "u", nearest_only=True), _keyed(prints, "v", nearest_only=False)
    crowded = stored(posted.groupBy("key").count().where(F.col("count") > crowd).select("key"))
    if crowded.isEmpty():
        found = posted.join(asked, "key")
    else:
        keys = small(crowded)
        found = posted.join(keys, "key", "left_anti").join(asked.join(keys, "key", "left_anti"), "key").select("u", "v").union(
            _divided(posted.join(keys, "key", "left_semi"), "u", nearest_only=True).join(
                _divided(asked.join(keys, "key", "left_semi"), "v", nearest_only=False), ["key", "third"]).select("u", "v"))
    return found.where((F.col("u") < F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)).select(
        "u", "v").distinct()


def near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = MOST_BITS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with fingerprint, component_id and root for every row of ``docs`` (doc_id, text).

    Fingerprints within ``max_bits`` are linked, and component_id is the smallest doc_id that
    links reach; root is a fingerprint that names the component. Exact copies share a fingerprint
    and are one node of the graph, so a group of any size costs one. Null, empty and blank texts have
    fingerprint zero and link like any other. component_id is null only where no row of the
    component has an id. Repeated rows stay repeated.
    """
    def start():
        return lambda texts: [(int(np.uint64(fingerprint(t, shingle)).astype(np.int64)),) for t in texts]

    marked = stored(map_texts(docs, "text", list(dict.fromkeys(["doc_id", *keep])), {"print": "long"}, start))
    groups = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")))
    linked = components(links(groups, max_bits)).withColumnRenamed("node", "print")
    rooted = stored(groups.join(linked, "print", "left").select("print", "first_id", "n_docs", F.coalesce("root", "print").alias("root")))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_prints"))
    sizes = rooted.agg(F.count("*"), F.coalesce(F.sum("n_docs"), F.lit(0))).first()
    # Fingerprints and components with over a thousandth of all rows are broadcast, so there are fewer than a thousand.
    ids = stored(join_hot(rooted.drop("first_id"), ids, "root", F.col("n_prints") > sizes[0] / 1000))
    return join_hot(marked, ids, "print", F.col("n_docs") > sizes[1] / 1000).select(
        *keep, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "root")
