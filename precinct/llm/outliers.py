"""Quality rules: text statistics, and robust multivariate outliers within language and source.

Each group's centre and covariance come from the minimum covariance determinant: the half of its
rows whose covariance has the smallest determinant. Concentration steps find it: measure every
row's Mahalanobis distance, keep the nearest half, estimate again. The steps run as
aggregations over all rows of all groups at once, so a group may be of any size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.llm.common import map_texts, small, stored

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS, MOST_REPEATED_PERCENT = 50, 50

# Least standard deviation of each transformed statistic. Clean groups hardly vary in symbols
# or repeated lines, and would otherwise reject a text for a single one.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.05, "dup_lines": 0.05, "repeats": 0.1}
VECTOR = tuple(LEAST_SPREAD)
STEPS = 4
SMALLEST_GROUP = 20         # rows; smaller groups are measured against all of their language, or against all rows
# The nearest half of normal rows has a covariance this much too small, for four statistics.
HALF_FACTOR = 2.11
# Squared distance up to which rows count in the final estimate: the 97.5 % quantile of chi-square.
CENTRAL_DISTANCE = 11.14
# Squared distance beyond which a row is rejected: the chi-square quantile for four statistics
# at 1 - 1e-6. Tails of word statistics are heavier than normal, and clean texts must stay.
MOST_DISTANCE = 33.4


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, inside = Counter(windows), bytearray(len(words))
        for at, window in enumerate(windows):
            if times[window] > 1:
                inside[at:at + 3] = b"\1\1\1"
        repeated = sum(inside)
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def with_statistics(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the five statistics and base_failed; null texts count as empty."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = map_texts(docs, "text", keep, dict.fromkeys(names, "long"), lambda: lambda texts: list(map(statistics, texts)))
    return counted.withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def transformed() -> dict[str, Column]:
    """The vector that is measured, each part on a scale on which clean texts spread evenly."""
    n = F.greatest("n_words", F.lit(1))
    return {"word_length": F.log(F.greatest("word_chars", F.lit(1)) / n),
            "symbols": F.sqrt(F.col("n_symbols") / n),
            "dup_lines": F.sqrt(F.col("n_dup_lines") / n),
            "repeats": F.sqrt(F.col("n_repeat_words") / n)}


def distance(start: int) -> Column:
    """Squared Mahalanobis distance from the group's centre in its estimate number ``start``."""
    off = [F.col(x) - F.col(f"centre{start}")[i] for i, x in enumerate(VECTOR)]
    k = len(VECTOR)
    return sum(F.col(f"inverse{start}")[i * k + j] * off[i] * off[j] for i in range(k) for j in range(k))


def _moments(weight: Column, start: int) -> list[Column]:
    """Sums from which a mean and a covariance follow, over the rows where ``weight`` holds."""
    x = [F.when(weight, F.col(v)) for v in VECTOR]
    return [F.count(x[0]).alias(f"n{start}"),
            F.array(*[F.coalesce(F.sum(a), F.lit(0.0)) for a in x]).alias(f"sums{start}"),
            F.array(*[F.coalesce(F.sum(a * F.col(v)), F.lit(0.0)) for a in x for v in VECTOR]).alias(f"products{start}")]


def _estimates(moments: DataFrame, starts: int, factor: float) -> DataFrame:
    """Per group and start: centre, inverse of the covariance, and log of its determinant."""
    least, k = np.diag([v * v for v in LEAST_SPREAD.values()]), len(VECTOR)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = {"group": frame["group"]}
            for s in range(starts):
                n = np.maximum(frame[f"n{s}"].to_numpy(float), 1.0)
                centre = np.array(frame[f"sums{s}"].tolist(), float).reshape(-1, k) / n[:, None]
                second = np.array(frame[f"products{s}"].tolist(), float).reshape(-1, k, k) / n[:, None, None]
                spread = factor * (second - centre[:, :, None] * centre[:, None, :]) + least
                out |= {f"centre{s}": list(centre), f"inverse{s}": list(np.linalg.inv(spread).reshape(-1, k * k)),
                        f"size{s}": np.linalg.slogdet(spread)[1]}
            yield pd.DataFrame(out)

    fields = [f"centre{s} array<double>, inverse{s} array<double>, size{s} double" for s in range(starts)]
    return moments.mapInPandas(run, ", ".join(["group string", *fields]))


def _concentrated(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the half of each group nearest to its present ones, for both starts."""
    near = rows.join(small(estimates), "group")
    middle = near.groupBy("group").agg(*[F.percentile_approx(distance(s), 0.5).alias(f"middle{s}") for s in (0, 1)])
    near = near.join(small(stored(middle)), "group")
    sums = near.groupBy("group").agg(*[m for s in (0, 1) for m in _moments(distance(s) <= F.col(f"middle{s}"), s)])
    return stored(_estimates(sums, 2, HALF_FACTOR))


def fit_groups(rows: DataFrame) -> DataFrame:
    """(group, centre0, inverse0) by minimum covariance determinant; ``rows`` hold group and the vector.

    Concentration begins from the median with two different scales, the quartiles' and the least
    spreads alone, and keeps per group what ends at the smaller determinant. Rows central to that then
    give the final estimate.
    """
    quarters = rows.groupBy("group").agg(*[F.percentile_approx(v, [0.25, 0.5, 0.75]).alias(v) for v in VECTOR])
    centre = F.array(*[F.col(v)[1] for v in VECTOR])
    k = len(VECTOR)

    def diagonal(parts: list[Column]) -> Column:
        return F.array(*[parts[i] if i == j else F.lit(0.0) for i in range(k) for j in range(k)])

    scaled = [1 / (((F.col(v)[2] - F.col(v)[0]) / 1.349) ** 2 + least ** 2) for v, least in LEAST_SPREAD.items()]
    fixed = [F.lit(1 / least ** 2) for least in LEAST_SPREAD.values()]
    now = stored(quarters.select("group", centre.alias("centre0"), diagonal(scaled).alias("inverse0"),
                                 centre.alias("centre1"), diagonal(fixed).alias("inverse1")))
    for _ in range(STEPS):
        now = _concentrated(rows, now)
    first = F.col("size0") <= F.col("size1")
    now = now.select("group", *[F.when(first, F.col(f"{c}0")).otherwise(F.col(f"{c}1")).alias(f"{c}0") for c in ("centre", "inverse")])
    central = rows.join(small(stored(now)), "group").groupBy("group").agg(*_moments(distance(0) <= CENTRAL_DISTANCE, 0))
    return stored(_estimates(central, 1, 1.0))


def judge(docs: DataFrame) -> DataFrame:
    """(doc_id, five statistics, base_failed, kept, distance) for every row of ``docs`` (doc_id, text, lang, source).

    Texts that are too short or repeat themselves fail outright and take no part in the estimates;
    their distance is null. The rest is kept up to the squared distance ``MOST_DISTANCE`` from
    the centre of its language and source. Null languages and sources form groups of their own. Groups of fewer than
    ``SMALLEST_GROUP`` rows are measured against all rows of their language, and if these are fewer too, against all rows.
    """
    counted = stored(with_statistics(docs, ["doc_id", "lang", "source"]))
    own, whole, everything = F.to_json(F.struct("lang", "source")), F.concat(F.lit("all "), F.to_json(F.struct("lang"))), F.lit("all")
    sizes = stored(counted.where("not base_failed").groupBy(own.alias("own"), whole.alias("whole")).count())
    large = F.col("count") >= SMALLEST_GROUP
    languages = stored(sizes.groupBy("whole").agg((F.sum("count") >= SMALLEST_GROUP).alias("common"), F.every(large).alias("all_large")))
    has_rare = not languages.where("not common").isEmpty()
    # A group is estimated from all rows that belong to it, those of its large parts as well.
    estimated_with = F.array_compact(F.array(F.when(large, F.col("own")), F.when(F.expr("common and not all_large"), F.col("whole")),
                                             F.when(F.lit(has_rare), everything)))
    groups = stored(sizes.join(languages, "whole").select(
        "own", F.when(large, F.col("own")).when(F.col("common"), F.col("whole")).otherwise(everything).alias("group"), estimated_with.alias("groups")))
    grouped = counted.withColumn("own", own).join(small(groups), "own", "left").select(*counted.columns, "group", "groups")
    vectors = grouped.select("*", *[c.alias(name) for name, c in transformed().items()])
    estimates = fit_groups(stored(vectors.where("not base_failed").select(F.explode("groups").alias("group"), *VECTOR)))
    far = F.when(~F.col("base_failed"), distance(0))
    return vectors.join(small(estimates), "group", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce(far, F.lit(0.0)) <= MOST_DISTANCE)).alias("kept"), far.alias("distance"))
