"""URL filter: curated rules, and association rules mined from the URLs they judge.

FP-growth finds combinations of URL tokens (parts of the host, path segments,
parameters) that go with one verdict. Those of enough support and confidence judge the
URLs that no curated rule fits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import product

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.llm.common import small, stored

# (verdict, host and path) of each curated rule.
CURATED = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))

LEAST_SUPPORT, LEAST_CONFIDENCE = 0.01, 0.9
VERDICTS = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null and for URLs without ``://``."""
    part = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    host = F.translate(part, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def curated(host: Column, path: Column, rules: Sequence[tuple[str, str]] = CURATED) -> Column:
    """(rule, verdict) of the longest curated rule that fits, else null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: its domain's ends, subdomain, path segments and parameters.

    The first two segments count by place; deeper ones tell the same wherever they stand.
    """
    labels, segments = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    query = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    return F.array_distinct(F.concat(
        F.array(F.concat(F.lit("end:"), F.element_at(labels, -1)), F.concat(F.lit("domain:"), F.substring_index(host, ".", -2)),
                F.concat(F.lit("site:"), F.substring_index(host, ".", -3)), F.concat(F.lit("sub:"), labels[0])),
        F.transform(segments, lambda s, i: F.concat(F.lit("path"), F.when(i < 2, i.cast("string")).otherwise(F.lit("")), F.lit(":"), s)),
        F.transform(F.coalesce(query, F.array().cast("array<string>")), lambda s: F.concat(F.lit("query:"), s))))


def mine(judged: DataFrame) -> list[tuple[list[str], str, float, float]]:
    """(tokens, verdict, confidence, support) from rows of tokens and verdict, without redundant rules.

    Support bounds how many there are, whatever the number of rows. A rule goes when one with
    fewer of its tokens says the same with as much confidence. Tokens that occur in the same URLs are mined as one, since
    their combinations double with each, and the rules are then given for each of them.
    """
    marks = [f"verdict:{v}" for v in VERDICTS]
    # Equal counts and equal sums of the hashes of their URLs' tokens tell such tokens.
    urls = judged.select("tokens", F.hash(F.array_sort("tokens")).cast("long").alias("print"))
    seen = urls.select("print", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), F.sum("print").alias("sum"))
    together = defaultdict(list)
    for r in seen.where(F.col("n") >= LEAST_SUPPORT * judged.count()).collect():
        together[r["n"], r["sum"]].append(r["token"])
    alike = {min(group): group for group in together.values()}
    mined = F.array(*map(F.lit, sorted(alike))).cast("array<string>")
    baskets = judged.select(F.concat(F.array_intersect("tokens", mined), F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    found = (model.associationRules.where(F.col("consequent")[0].isin(marks)
                                          & ~F.arrays_overlap("antecedent", F.array(*map(F.lit, marks))))
             .select(F.array_sort("antecedent"), F.substring_index(F.col("consequent")[0], ":", -1), "confidence", "support").collect())
    kept: list[tuple[list[str], str, float, float]] = []
    for items, verdict, confidence, support in sorted(map(tuple, found), key=lambda r: (len(r[0]), r[0])):
        if not any(v == verdict and c >= confidence and set(i) < set(items) for i, v, c, _ in kept):
            kept.append((items, verdict, confidence, support))
    return [(sorted(each), *rest) for items, *rest in kept for each in product(*(alike[i] for i in items))]


def judge(pages: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    Where no curated rule fits, the mined rule of the highest confidence decides, among equals the one with
    more tokens, then more support, then ``allow``; URLs that no rule fits are allowed, null and broken ones included.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.select("page_id", "host", "path", curated(F.col("host"), F.col("path")).alias("curated"),
                       tokens(F.coalesce("url", F.lit("")), F.col("host"), F.col("path")).alias("tokens"))
    rows = stored(rows)
    rules = mine(rows.where("curated is not null").select("tokens", F.col("curated.verdict").alias("verdict")))
    spark = pages.sparkSession
    table = spark.createDataFrame(
        [(i, items, items[0], verdict, confidence, support) for i, (items, verdict, confidence, support) in enumerate(rules)],
        "id int, items array<string>, token string, verdict string, confidence double, support double")
    # URLs with the same rule tokens share a verdict, so only the different sets look rules up.
    known = F.array(*map(F.lit, sorted({t for items, *_ in rules for t in items}))).cast("array<string>")
    rows = rows.withColumn("known", F.array_sort(F.array_intersect("tokens", known)))
    sets = rows.where("curated is null").select("known").distinct()
    # The inverted index lists each rule under its first token.
    matched = sets.select("known", F.explode("known").alias("token")).join(F.broadcast(table), "token").where(
        F.size(F.array_except("items", "known")) == 0)
    best = F.max(F.struct("confidence", F.size("items").alias("n"), "support", (F.col("verdict") == "allow").alias("allow"), "verdict"))
    mined = small(stored(matched.groupBy("known").agg(best["verdict"].alias("mined"))))
    return rows.join(mined, "known", "left").select(
        "page_id", "host", "path", F.col("curated.rule").alias("rule"), F.coalesce("curated.verdict", "mined", F.lit("allow")).alias("verdict"))
