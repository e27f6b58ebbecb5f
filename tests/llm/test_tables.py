"""Jobs over whole tables against brute force, targets and held-out labels."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from precinct.llm import jobs, neighbours, outliers, simhash, url_rules
from precinct.llm.components import components


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_golay_keys_meet_within_three_bits():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 2**64, 4000, dtype=np.uint64, endpoint=False)
    two = one.copy()
    for i in range(len(two)):
        for bit in rng.choice(64, i % 4, replace=False):
            two[i] ^= np.uint64(1) << np.uint64(bit)
    posted = set(zip(*map(np.ndarray.tolist, simhash.fuzzy_keys(one, True))))
    asked = set(zip(*map(np.ndarray.tolist, simhash.fuzzy_keys(two, False))))
    assert {i for i, _ in posted & asked} == set(range(len(one)))


def roots(edges):
    at = {x: x for e in edges for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(at[a], at[b])
            changed |= at[a] != least or at[b] != least
            at[a] = at[b] = least
    return at


def test_components(spark):
    rng = np.random.default_rng(4)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + rng.integers(200, 400, (120, 2)).tolist()
    edges = [(int(a), int(b)) for a, b in edges if a != b]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == roots(edges)


def test_hubs_of_a_graph_are_spread(spark, monkeypatch):
    monkeypatch.setattr("precinct.llm.components.MOST_HUBS", 20)
    edges = [(5000, i) for i in range(400)] + [(i, 7000 + i) for i in range(0, 400, 7)] + [(8000, 8001), (8001, 8002)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == roots(edges)


def test_links_of_fingerprints_that_share_two_segments(spark):
    rng = np.random.default_rng(3)
    first = rng.integers(0, 2**63, 3)
    prints = {int(base) ^ (int(x) << at) for base, (at, size) in zip(first, simhash.SEGMENTS) for x in rng.integers(0, 2**(size - 1), 400)}
    prints |= {p ^ 1 << int(a) ^ 1 << int(b) ^ 1 << int(c) for p in list(prints)[::5] for a, b, c in rng.integers(0, 63, (1, 3))}
    wanted = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    for crowd in (50, 10_000):
        assert {tuple(r) for r in simhash.links(table, crowd=crowd).collect()} == wanted
    assert len(wanted) > 200


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_copies_against_all_pairs(spark, data_root, folder):
    rows = pq.read_table(f"{data_root}/{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    prints = {t: plain_fingerprint(t) for t in {r["text"] for r in rows}}
    distinct = sorted(set(prints.values()))
    edges = [(a, b) for i, a in enumerate(distinct) for b in distinct[i:] if (a ^ b).bit_count() <= 3]
    group, least = roots(edges), {}
    for r in rows:
        if r["doc_id"] is not None:
            key = group[prints[r["text"]]]
            least[key] = min(r["doc_id"], least.get(key, r["doc_id"]))
    wanted = sorted((str(r["doc_id"]), f"{prints[r['text']]:016x}", str(least.get(group[prints[r["text"]]]))) for r in rows)
    assert sorted(tuple(map(str, r)) for r in jobs.near_copies(spark, f"{data_root}/{folder}").collect()) == wanted


def test_nearest_vectors_recall(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet")
    ids, vectors = np.array(table["vec_id"]), np.array(table["embedding"].to_pylist(), float)
    found = {}
    for r in jobs.nearest_vectors(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query in ids[ids % 100 == 0]:
        far = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(1))
        nearest = [i for i in ids[np.lexsort((ids, far))] if i != query][:10]
        assert all(abs(far[ids == i][0] - s) < 1e-12 for i, s in found[query])
        hits += len(set(nearest) & {i for i, _ in found[query]})
    assert hits >= 0.95 * 10 * len(found)


@pytest.mark.parametrize("blocks", [1, 3])
def test_nearest_vectors_recall_in_full_blocks(spark, blocks):
    n = 10_000 * blocks
    vectors = np.random.default_rng(6).normal(size=(n, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(vectors)})).coalesce(1)
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % (100 * blocks) == 0).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = sum(len(found[q] & set(np.argsort(((vectors - vectors[q]) ** 2).sum(1))[1:11].tolist())) for q in found)
    assert len(found) == 100 and hits >= 0.95 * 1000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mix_meets_its_targets(spark, data_root, folder):
    docs = pq.read_table(f"{data_root}/{folder}/documents.parquet").to_pylist()
    rows, again = (jobs.mixed_sources(spark, f"{data_root}/{folder}").toPandas() for _ in range(2))
    assert sorted(map(str, rows.values.tolist())) == sorted(map(str, again.values.tolist()))
    assert len(rows) == len(docs) and (rows.taken <= 3 * rows["size"]).all()
    sizes = {}
    for d in docs:
        words = sum(w != "" for w in (d["text"] or "").translate({c: " " for c in range(9, 14)}).split(" "))
        sizes[d["source"]] = sizes.get(d["source"], 0) + words
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: 3.0 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if s not in full and share[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    per = rows.groupby(["source_size", "target"], as_index=False).agg(taken=("taken", "sum"), most=("size", "max"))
    assert sorted(zip(per.source_size, per.target.round(3))) == sorted((sizes[s], round(share[s], 3)) for s in names)
    assert ((per.taken - per.target).abs() <= per.most / 2 + 1).all()


def test_language_of_held_out_documents(spark, data_root):
    langs = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{data_root}/sf0.1/documents.parquet", columns=["doc_id", "lang"]).to_pylist()}
    rows = [r for r in jobs.languages(spark, f"{data_root}/sf0.1").collect() if r["held_out"] and r["lang_pred"] != "und"]
    assert len(rows) > 2000 and np.mean([r["lang_pred"] == langs[r["doc_id"]] for r in rows]) > 0.98


def test_outliers_follow_quality_labels(spark, data_root):
    quality = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{data_root}/sf0.1/labels.parquet").to_pylist()}
    rows = [r for r in jobs.quality_outliers(spark, f"{data_root}/sf0.1").collect() if not r["base_failed"] and r["doc_id"] in quality]
    kept = {q: np.mean([r["kept"] for r in rows if quality[r["doc_id"]] == q]) for q in (0, 1)}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_url_rules(spark, small):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    rows = {r["page_id"]: r for r in jobs.url_verdicts(spark, small).collect()}
    for page in pq.read_table(f"{small}/pages.parquet", columns=["page_id", "url"]).to_pylist():
        host, _, path = page["url"].split("://", 1)[1].split("?")[0].split("#")[0].partition("/")
        fits = [(rule, verdict) for rule, verdict in rules.items()
                if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith(rule.partition("/")[2])]
        row = rows[page["page_id"]]
        assert (row["host"], row["path"]) == (host.lower(), "/" + path)
        assert row["verdict"] in ("allow", "block")
        assert (row["rule"], row["verdict"]) == max(fits, key=lambda f: len(f[0])) if fits else row["rule"] is None


def test_url_rules_see_deep_segments(spark):
    # URLs made up for the test.
    urls = [f"http://a{i}.net/es/05/casino/{i}" for i in range(50)] + [f"http://b{i}.com/2023/05/news/{i}" for i in range(50)]
    asked = ["http://c.org/2024/06/07/casino/", "http://c.org/2024/06/07/news/"]
    pages = spark.createDataFrame(list(enumerate(asked + urls)), "page_id long, url string")
    assert [r["verdict"] for r in url_rules.judge(pages).orderBy("page_id").limit(2).collect()] == ["block", "allow"]


def test_url_rules_of_many_tokens(spark):
    # "e" goes wherever "d" does, so both give the rule.
    sets = [[t for k, t in enumerate("abcd") if i >> k & 1] for i in range(16)]
    rows = [(s + ["e"] * ("d" in s), "block" if len(s) == 4 else "allow") for s in sets] * 5
    found = url_rules.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"))
    assert sorted(items for items, verdict, *_ in found if verdict == "block") == [list("abcd"), list("abce")]


def test_small_sources_are_measured_against_their_language(spark):
    rng = np.random.default_rng(1)      # texts made up for the test
    texts = [" ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(100)) for _ in range(42)]
    rows = [(i, t, "en", "large") for i, t in enumerate(texts[:40])] + [(40, texts[40], "en", "rare"), (41, texts[41].replace(" ", " ### "), "en", "odd")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").coalesce(1)
    assert [r["doc_id"] for r in outliers.judge(table).collect() if not r["kept"]] == [41]


def test_lone_repeaters_and_lone_languages(spark):
    rng = np.random.default_rng(5)      # texts made up for the test

    def words(n):
        return ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n)]

    again = words(24)
    rows = [(i, " ".join(words(100)), "en", "web") for i in range(60)]
    rows += [(60, " ".join([*again, *words(52), *again]), "en", "web"), (61, " ### ".join(words(100)), "xx", "web"), (62, " ".join(words(100)), "yy", None)]
    found = {r["doc_id"]: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert found[60]["n_repeat_words"] == 48 and not any(r["base_failed"] for r in found.values())
    assert [i for i, r in sorted(found.items()) if not r["kept"]] == [60, 61]


def test_blocks_do_not_depend_on_batches():
    table = pa.table({"vec_id": np.arange(25_000)})
    for size in (999, 10_000, 25_000):
        cut = list(neighbours.blocks(iter(table.to_batches(max_chunksize=size))))
        assert [t.num_rows for t in cut] == [10_000, 10_000, 5000] and pa.concat_tables(cut).equals(table)
