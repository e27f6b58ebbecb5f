"""Source divergence audit: how far the vocabularies of a language's sources lie apart.

Every source gives each term of its language a smoothed share of its words, in billionths. Two shares p and q
of a term differ by (p - q)^2 / (p + q), and two sources by the sum of that over all terms.

The sums fill a cube: sources along two axes, terms along the third. The sources and the terms of a language are dealt
into blocks, and one task group owns each cell (source block, source block, term block). It receives the two slices of
shares that meet there, so each slice is copied once per source block, and returns a partial sum for every pair. The
partial sums are then added up along the term axis. A cell holds a bounded number of shares, however large the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.llm.common import ship_package, small, stored
from precinct.operators.relational import sequence_rows

FEWEST_DOCUMENTS = 10           # of a language that must have a term
TOP_TERMS = 10
BILLION = 1_000_000_000
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 32, 4096
MOST_HELD = 300_000             # counts that a task keeps before it hands them on

# Terms are runs of letters: A-Z in lower case, a-z, and every byte of a character beyond ASCII.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return (text or b"").translate(LETTERS).split()


def _counted(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents, added up within tasks."""
    def batch(held: dict) -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (words, docs) in held.items() for term, n in words.items()]
        kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 5, kinds)]
        columns[2] = columns[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for rows in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in rows.columns)):
                words, docs = held.setdefault((lang, source), (Counter(), Counter()))
                found, before = terms(text), len(words)
                words.update(found)
                docs.update(set(found))
                size += len(words) - before
                if size > MOST_HELD:
                    yield batch(held)
                    held, size = {}, 0
        yield batch(held)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def kept_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, lang_n, term_id, head) of the terms that at least ``FEWEST_DOCUMENTS`` of their language have.

    lang_n counts the whole language; head marks one row per language and term. Counts are dealt by language and term,
    so the commonest word arrives as a few sums per task.
    """
    dealt = _counted(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return stored(dealt.withColumn("row", F.monotonically_increasing_id())
                  .select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"),
                          F.min("row").over(term).alias("term_id"), "row")
                  .where(F.col("docs") >= FEWEST_DOCUMENTS)
                  .select("lang", "source", "term", "n", "lang_n", "term_id", (F.col("row") == F.col("term_id")).alias("head")))


def share(count: Column, words: Column, vocabulary: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down but never zero; exact at any size."""
    large = F.lit(BILLION).cast("decimal(10,0)") * (count + 2)
    return 1 + F.call_function("div", large, F.nullif(words + 2 * vocabulary, F.lit(0)).cast("decimal(20,0)"))


def _cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial sums for every pair of sources that meets in one cell, the smaller number first.

    A row without a term_id holds a source's share of any term that it lacks. The cell sums what the terms it sees add to that,
    and only the first term block counts the plain part, once for all terms of the language.
    """
    first, second, term_block = (int(rows[c].iloc[0]) for c in ("i", "j", "k"))
    bare = rows[rows["term_id"] < 0].sort_values("number")
    full = rows[rows["term_id"] >= 0]
    numbers, blocks, lacking = (bare[c].to_numpy(np.int64) for c in ("number", "block", "p"))
    seen, column = np.unique(full["term_id"].to_numpy(np.int64), return_inverse=True)
    shares = np.repeat(lacking[:, None], len(seen), axis=1)
    shares[np.searchsorted(numbers, full["number"].to_numpy(np.int64)), column] = full["p"].to_numpy(np.int64)
    plain = int(bare["vocabulary"].iloc[0]) if term_block == 0 else 0
    ones, others = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
    out = []
    for a in ones:
        against = others[others > a] if first == second else others
        base = (lacking[a] - lacking[against]) ** 2 // (lacking[a] + lacking[against])
        sums = ((shares[a] - shares[against]) ** 2 // (shares[a] + shares[against]) - base[:, None]).sum(1) + plain * base
        out.append(pd.DataFrame({"a": numbers[a], "b": numbers[against], "value": sums}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "value": []}, dtype="int64")


def pair_divergences(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(a, b, value) for every two sources of a language, by number, through the cube.

    ``groups`` has a row per source: number, lang_number, sources and vocabulary of its language, and lacking, its share of a
    term that it lacks. ``shares`` has number, term_id and p of the terms that it has.
    """
    ship_package(groups)
    source_blocks = F.ceil(F.col("sources") / SOURCES_PER_BLOCK)
    term_blocks = F.greatest(F.lit(1), F.ceil(F.col("vocabulary") / TERMS_PER_BLOCK))
    known = groups.select("number", "lang_number", "vocabulary", "lacking", source_blocks.alias("blocks"), term_blocks.alias("depth"))
    columns = ["lang_number", "number", "vocabulary", "blocks", F.pmod("number", "blocks").alias("block")]
    bare = known.select(*columns, F.lit(-1).cast("long").alias("term_id"), F.col("lacking").alias("p"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth") - 1)).alias("k"))
    full = shares.join(small(known), "number").select(
        *columns, "term_id", "p", F.pmod(F.xxhash64("term_id"), F.col("depth")).alias("k"))
    copies = bare.unionByName(full).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = copies.select("lang_number", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "k",
                          "number", "block", "vocabulary", "term_id", "p")
    parts = cells.groupBy("lang_number", "i", "j", "k").applyInPandas(_cell, "a long, b long, value long")
    return parts.groupBy("a", "b").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source of ``docs`` (text, lang, source).

    In part ``pair`` the items are the other sources of the language, with the divergence of both as value. In part ``term`` they are
    the ``TOP_TERMS`` terms that set a source apart from its whole language by a larger share. Greater values rank first, then
    smaller items in byte order. Nulls count as empty texts and names, and repeated rows as documents of their own. A
    source without terms still has its pairs; a language without any kept term gives them the value 0.
    """
    ship_package(docs)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = kept_terms(docs)
    langs = kept.groupBy("lang").agg(F.count_if("head").alias("vocabulary"), F.sum("n").alias("lang_words"))
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    named = docs.select("lang", "source").distinct()
    numbered = sequence_rows(named, ["lang", "source"], "number")
    sizes = numbered.groupBy("lang").agg(F.count("*").alias("sources"), F.min("number").alias("lang_number"))
    zero = F.lit(0).cast("long")
    groups = stored(
        numbered.join(words, ["lang", "source"], "left").join(sizes, "lang").join(langs, "lang", "left")
        .select("lang", "source", "number", "lang_number", "sources", F.coalesce("words", zero).alias("words"),
                F.coalesce("vocabulary", zero).alias("vocabulary"), F.coalesce("lang_words", zero).alias("lang_words"))
        .withColumn("lacking", F.coalesce(share(zero, F.col("words"), F.col("vocabulary")), F.lit(1).cast("long"))))
    shares = kept.join(small(groups), ["lang", "source"]).select(
        "lang", "source", "number", "term", "term_id", share(F.col("n"), F.col("words"), F.col("vocabulary")).alias("p"),
        share(F.col("lang_n"), F.col("lang_words"), F.col("vocabulary")).alias("q"))

    gap = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    own = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap.alias("value"))
    pairs = pair_divergences(groups, shares.select("number", "term_id", "p"))
    both = pairs.union(pairs.select("b", "a", "value"))
    names = groups.select(F.col("number").alias("a"), "lang", "source")
    others = groups.select(F.col("number").alias("b"), F.col("source").alias("item"))
    pairs = both.join(small(names), "a").join(small(others), "b").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(own.select("*", rank).where(F.col("rank") <= TOP_TERMS))
