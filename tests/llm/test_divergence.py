"""The divergence audit against exact sums over all terms, in one cell and in many."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from precinct.llm import divergence, jobs

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def gap(p, q):
    return (p - q) ** 2 // (p + q)


def expected(docs):
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        spread[lang or ""].update(set(found))
    rows = set()
    for lang, times in spread.items():
        kept = [t for t, n in times.items() if n >= 10]
        own = {source: c for (name, source), c in counts.items() if name == lang}

        def shares(count):
            words = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (words + 2 * len(kept)) for t in kept}

        shared = {source: shares(c) for source, c in own.items()}
        whole = shares(sum(own.values(), Counter()))
        for source, p in shared.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), other.encode()) for other, q in shared.items() if other != source]
            terms = [(-gap(p[t], whole[t]), t.encode()) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                rows |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_of_whole_tables(spark, data_root, folder):
    docs = pq.read_table(f"{data_root}/{folder}/documents.parquet", columns=["text", "lang", "source"]).to_pylist()
    found = jobs.source_divergence(spark, f"{data_root}/{folder}").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected([tuple(d.values()) for d in docs])


def test_many_cells_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 2)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 3)
    monkeypatch.setattr(divergence, "MOST_HELD", 5)
    # Made-up texts: seven sources that share ten words unevenly, one without a term, and a language without a kept one.
    words = "the of and house \u00c9t\u00e9 tree river stone bird cloud".split()
    docs = [(" ".join(words[(i * j) % 10] for j in range(1, 9)) + " x%d" % i, "en", f"s{i % 7}") for i in range(70)]
    docs += [("123 ...", "en", "bare"), (None, "en", None), ("seul", None, "a"), ("deux", None, "b"), ("The THE the", "en", "s1")]
    table = spark.createDataFrame(docs, "text string, lang string, source string").selectExpr("*", "1 as n", "2 as p", "3 as number")
    found = divergence.audit(table).collect()
    assert {tuple(r) for r in found} == expected(docs) and len(found) == len(expected(docs))
    assert divergence.audit(table.limit(0)).count() == 0
