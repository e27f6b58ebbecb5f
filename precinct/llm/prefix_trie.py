"""Prefix trie of conversations, built from digests of whole blocks of turns.

Conversations that begin with the same turns share a path from the root, so what a model has computed for it can be
used again. Comparing them turn by turn would move every turn; here most turns are never compared:

1. Turns are hashed in blocks of fixed length. A running digest of its blocks tells what a conversation has said up to each block's
   end, and conversations are grouped by these digests.
2. Where all members of a group go on with the same block, their paths can't part inside it. Its turns become nodes as
   they are. Only inside blocks where members diverge or end are single turns compared, and then one conversation stands
   for all that share the block.

A node is named by its smallest member and its depth. The smallest member of a node is also that of one of its children, so
every conversation owns one stretch of nodes at its end. The rest of it repeats what others own, which gives all sums over subtrees
as sums over members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.llm.common import ship_package, stored

BLOCK = 4                       # turns
IDS_PER_CHUNK = 4096            # of members that are joined to one text before they are hashed
DIGEST = ("d1", "d2")           # two 64-bit halves
NOTHING = sha256(b"").hexdigest()


def with_running(rows: DataFrame, key: str, order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with running ``totals`` per ``key`` in ``order``, each a count, sum or bit_xor over all rows up to the present one.

    Rows are dealt by range of key and order, so one key may hold most of them. Where a key goes on in
    the next range, what it had gathered before is added; that is one row per range. ``totals`` names the columns to
    gather: those named with a leading ``x`` are combined by exclusive or, the others are added.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.withColumns(totals).repartitionByRange(n, key, *order).withColumn("range", F.spark_partition_id()))

    def gathered(name: str) -> Column:
        return F.bit_xor(name) if name.startswith("x") else F.sum(name)

    def joined(name: str) -> Column:
        before = F.coalesce(F.col(f"before_{name}"), F.lit(0).cast("long"))
        return (F.col(name).bitwiseXOR(before) if name.startswith("x") else F.col(name) + before).alias(name)

    ends = dealt.groupBy("range", key).agg(*[gathered(t).alias(t) for t in totals])
    ends = ends.groupBy("range").agg(F.max(F.struct(key, *totals)).alias("last")).select("range", "last.*")
    # One row per range: a bounded table, so the unpartitioned window is harmless.
    so_far = Window.partitionBy(key).orderBy("range")
    ends = ends.select(F.lead("range").over(Window.orderBy("range")).alias("range"), key, *[gathered(t).over(so_far).alias(f"before_{t}") for t in totals])
    inside = Window.partitionBy("range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = dealt.select(*[c for c in dealt.columns if c not in totals], *[gathered(t).over(inside).alias(t) for t in totals])
    return running.join(F.broadcast(ends), ["range", key], "left").select(*rows.columns, *[joined(t) for t in totals])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with place, from 1 per conversation in order of turn, null first.

    Turns of one number are ordered by role and text. Null roles and texts become empty, and rows without a
    conversation are left out.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return with_running(rows, "conv_id", ["turn", "role", "text"], {"place": F.lit(1).cast("long")})


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """(d1, d2, ends_sha256): one hash over the ascending ids (conv_id) that end at each digest.

    Such a hash can only be computed in order. So the ids are sorted and joined to long texts in ranges of even
    size, and only these texts, one per range or ``IDS_PER_CHUNK`` ids, are brought together by digest. They pass
    through the hash one after the other.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, out = None, [], []
        for batch in batches:
            for one, two, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (one, two) != at or len(ids) >= IDS_PER_CHUNK:
                    if ids:
                        out.append((*at, ids[0], ",".join(map(str, ids))))
                    at, ids = (one, two), []
                ids.append(conv)
            yield table(out, ["d1", "d2", "first", "text"])
            out = []
        yield table([(*at, ids[0], ",".join(map(str, ids)))] if ids else [], ["d1", "d2", "first", "text"])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state, out = None, None, []
        for batch in batches:
            for one, two, _, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (one, two) == at:
                    state.update(b"," + text.encode())
                    continue
                if at:
                    out.append((*at, state.hexdigest()))
                at, state = (one, two), sha256(text.encode())
            yield table(out, ["d1", "d2", "ends_sha256"])
            out = []
        yield table([(*at, state.hexdigest())] if at else [], ["d1", "d2", "ends_sha256"])

    def table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        kinds = [pa.string() if n in ("text", "ends_sha256") else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(names), kinds)], names)

    order = [*DIGEST, "conv_id"]
    texts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(chunks, "d1 long, d2 long, first long, text string")
    return texts.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "first").mapInArrow(hashes, "d1 long, d2 long, ends_sha256 string")


def _refined(turns: DataFrame, blocks: DataFrame, root: DataFrame) -> DataFrame:
    """The turns of every distinct block, spoken by one conversation for all members of the block's group.

    ``turns`` has conv_id, place, block, x1, x2 and chars; ``blocks`` has, per conversation and block, the running digest up to its end
    (d1, d2) and up to its start (b1, b2). Returned are g1, g2, the group's digest; members; settled, whether all who reached the
    block go on with it; conv_id, the smallest member; depth; d1, d2 and p1, p2, what is said up to and before the turn; before, the
    characters of the latter; and chars of the turn.
    """
    groups = stored(blocks.groupBy("d1", "d2").agg(F.count("*").alias("members"), F.min(F.struct("conv_id", "block", "b1", "b2", "before")).alias("one"))
                    .select(F.col("d1").alias("g1"), F.col("d2").alias("g2"), "members", "one.*"))
    parents = groups.select(F.col("g1").alias("b1"), F.col("g2").alias("b2"), F.col("members").alias("reached")).union(root)
    groups = groups.join(parents, ["b1", "b2"]).withColumn("settled", F.col("members") == F.col("reached")).drop("reached")
    spoken = turns.join(groups, ["conv_id", "block"])
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spoken = spoken.select(
        "g1", "g2", "members", "settled", "conv_id", F.col("place").alias("depth"), "x1", "x2", "chars",
        *[F.bit_xor(f"x{i}").over(so_far).bitwiseXOR(F.col(f"b{i}")).alias(f"d{i}") for i in (1, 2)],
        (F.col("before") + F.sum("chars").over(so_far) - F.col("chars")).alias("before"))
    return stored(spoken.select("*", *[F.col(f"d{i}").bitwiseXOR(F.col(f"x{i}")).alias(f"p{i}") for i in (1, 2)]))


def _per_node(spoken: DataFrame, values: dict[str, tuple[str, Callable[[str], Column]]]) -> DataFrame:
    """``values`` per node: a settled block's as they are, and combined where groups part, over all that share the node."""
    settled = spoken.where("settled").select(*DIGEST, *[F.col(c).alias(name) for name, (c, _) in values.items()])
    parted = spoken.where("not settled").groupBy(*DIGEST).agg(*[combine(c).alias(name) for name, (c, combine) in values.items()])
    return settled.union(parted)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    Columns: conv_id, the smallest conversation that begins so; depth in turns; parent_conv_id, the same of the
    beginning one turn shorter; n_convs, how many begin so; n_children; n_leaves, the childless nodes from here on;
    saved_tokens, the characters that need not be read again if each node from here on is read once; and ends_sha256,
    a hash of the ids of all conversations that end here, ascending and joined by commas. ``conversations`` (conv_id) adds some that
    may have no turns. See ``numbered_turns`` for nulls and order; a repeated row is a repeated turn. Without a conversation there is no row.
    """
    ship_package(turns)
    zero = F.lit(0).cast("long")
    rows = numbered_turns(turns)
    rows = stored(rows.select("conv_id", "place", F.floor((F.col("place") - 1) / BLOCK).alias("block"), F.length("text").cast("long").alias("chars"),
                              *[F.xxhash64(F.lit(i), "place", "role", "text").alias(f"x{i}") for i in (1, 2)]))
    blocks = rows.groupBy("conv_id", "block").agg(*[F.bit_xor(f"x{i}").alias(f"own{i}") for i in (1, 2)], F.sum("chars").alias("chars"))
    blocks = with_running(blocks, "conv_id", ["block"], {"x1": F.col("own1"), "x2": F.col("own2"), "total": F.col("chars")})
    blocks = stored(blocks.select(
        "conv_id", "block", "total", (F.col("total") - F.col("chars")).alias("before"),
        *[F.col(f"x{i}").alias(f"d{i}") for i in (1, 2)], *[F.col(f"x{i}").bitwiseXOR(F.col(f"own{i}")).alias(f"b{i}") for i in (1, 2)]))

    ends = blocks.groupBy("conv_id").agg(F.max(F.struct("block", "total", *DIGEST)).alias("end")).select("conv_id", "end.total", "end.d1", "end.d2")
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.unionByName(every.join(ends, "conv_id", "left_anti").select("conv_id", *[zero.alias(c) for c in ("total", "d1", "d2")]))
    ends = stored(ends)
    root = stored(ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0"))

    spoken = _refined(rows, blocks, root.select(zero, zero, "n_convs"))
    nodes = _per_node(spoken, {"conv_id": ("conv_id", F.min), "n_convs": ("members", F.sum), **{c: (c, F.min) for c in ("depth", "before", "p1", "p2")}})
    none = F.lit(None).cast("long")
    nodes = stored(nodes.union(root.select(zero, zero, "conv_id", "n_convs", zero, zero, none, none)))
    above = nodes.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("d1"), F.col("p2").alias("d2")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(above, ["p1", "p2"], "left").join(children, [*DIGEST], "left").withColumn("n_children", F.coalesce("n_children", zero)))

    # What a conversation repeats of others lies before its own nodes, and it has a leaf if nothing follows its last own node.
    own = stored(nodes.groupBy("conv_id").agg(F.min("before").alias("repeated"), F.count_if(F.col("n_children") == 0).alias("leaves")))
    members = stored(ends.join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("repeated", "total").alias("repeated"), F.coalesce("leaves", zero).alias("leaves")))
    sums = [F.sum("repeated").alias("repeated"), F.sum("leaves").alias("leaves")]
    groups = blocks.join(members, "conv_id").groupBy(F.col("d1").alias("g1"), F.col("d2").alias("g2")).agg(*sums)
    below = _per_node(spoken.join(groups, ["g1", "g2"]), {"repeated": ("repeated", F.sum), "n_leaves": ("leaves", F.sum)})
    below = below.union(members.agg(*sums).select(zero, zero, "repeated", "leaves"))
    # Each member but the smallest saves what it repeats from this node on.
    saved = F.col("repeated") - F.col("owned") - (F.col("n_convs") - 1) * F.col("before")
    return (nodes.join(below, [*DIGEST]).join(own.select("conv_id", F.col("repeated").alias("owned")), "conv_id")
            .join(_hashed_ends(ends), [*DIGEST], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
