"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.llm.common import small, stored
from precinct.operators.relational import sequence_rows

SEED = 20_011
# Words at which a document has half the odds of an endless one: short texts are repeated less.
HALF_ODDS_WORDS = 100
# Steps in which the order is first summed, before single documents are looked at.
STEPS = 1 << 10


def _with_draws(docs: DataFrame) -> DataFrame:
    """``docs`` with _size (words) and _place, where it stands (0 to 1) in its source's order."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(SEED)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = F.col("_size") / (F.col("_size") + F.lit(float(HALF_ODDS_WORDS)))
    ranked = (F.col("_draw") / (1 - F.col("_draw"))) / odds
    return (docs.withColumn("_size", size).withColumn("_draw", draw)
                .withColumn("_place", F.when(F.col("_size") > 0, ranked / (1 + ranked)).otherwise(1.0)).drop("_draw"))


def _whole() -> Column:
    """Copies that every document of a source gets."""
    return F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")


def _targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Words to take per source: shares by weight, held at ``most_copies`` times the source."""
    rows = sequence_rows(sizes, [F.col("source").isNull(), F.col("source")], "_row")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_row") - 1, len(weights)) + 1).cast("int"))
    rows = stored(rows.select("source", "source_size", weight.alias("_weight")))
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    limit = F.lit(float(most_copies)) * F.col("source_size")
    level = 0.0
    while total:
        # The level is the words per unit of weight; what full sources leave over raises it.
        full = limit <= F.col("_weight") * level
        held, free = rows.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))).first()
        higher = (total - held) / free if free else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return rows.select("source", "source_size", F.least(F.col("_weight") * level, limit).alias("target"))


def _cuts(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with _cut: the place up to which documents are taken once more than the rest.

    Sizes are summed by step of the order first, so one source's documents are never sorted
    together; only those of the step in which the total is reached are.
    """
    rest = targets.select("source", (F.col("target") - _whole() * F.col("source_size")).alias("_rest"))
    step = F.floor(F.col("_place") * STEPS).cast("int")
    steps = drawn.where("_size > 0").groupBy("source", step.alias("_step")).agg(F.sum("_size").alias("_words"))
    order = Window.partitionBy("source").orderBy("_step")
    steps = steps.withColumn("_before", F.sum("_words").over(order) - F.col("_words"))
    steps = steps.withColumnRenamed("source", "_source")
    last = stored(steps.join(rest, F.col("_source").eqNullSafe(F.col("source")))
                       .where("_before < _rest and _rest <= _before + _words")
                       .select("_source", "_step", "_before", "_rest"))
    inside = drawn.where("_size > 0").join(
        small(last),
        F.col("source").eqNullSafe(F.col("_source")) & (step == F.col("_step")))
    order = Window.partitionBy("source").orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_sum", F.col("_before") + F.sum("_size").over(order))
    # The document that crosses the total is taken when that comes closer to it.
    taken = inside.where(F.col("_sum") - F.col("_rest") <= F.col("_size") / 2)
    cuts = taken.groupBy("source").agg(F.max("_place").alias("_in")).withColumnRenamed("source", "_a")
    found = last.join(cuts, F.col("_source").eqNullSafe(F.col("_a")), "left").select(
        "_source", F.coalesce("_in", F.col("_step") / F.lit(float(STEPS)) - F.lit(1e-12)).alias("_cut"))
    return targets.join(found, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", F.coalesce("_cut", F.lit(-1.0)).alias("_cut"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each document.

    Sources in code point order, null last, take the ``weights`` in turn and share the words of
    the table by them, each held at ``most_copies`` times its own words. A source's documents
    are first taken whole as often as fits the target. The words still missing come from
    a Pareto sample: documents are ranked by random odds over inclusion odds, and taken from
    the front until the total is reached. The odds of a draw come from a hash
    of doc_id and text, so reruns agree, and identical rows are taken alike. Null and empty texts have size 0. Columns
    of ``docs`` named like a new one are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    # The row travels as one value, so that its columns may have any name.
    docs = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    drawn = stored(_with_draws(docs.select("doc_id", "text", "source")).select("source", "_size", "_place"))
    targets = _targets(drawn.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, most_copies)
    cuts = small(stored(_cuts(drawn, targets).withColumnRenamed("source", "_of")))
    return (_with_draws(docs).join(cuts, F.col("source").eqNullSafe(F.col("_of")))
            .select("row.*", F.col("_size").alias("size"), "source_size", "target",
                    (_whole() + (F.col("_place") <= F.col("_cut")).cast("int")).alias("copies")))
