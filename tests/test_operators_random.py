"""Generic operators on seeded random tables, against brute-force Python."""

import random
from collections import Counter


from compare import bag
from precinct.operators.relational import latest_per_key, most_frequent
from precinct.operators.versions import apply_updates, version_diff


def _rows(seed, n, keys=6, values=("a", "b", "c", None)):
    rng = random.Random(seed)
    return [(rng.randrange(keys), rng.choice(values), rng.choice([None, 1, 2, 3])) for _ in range(n)]


def test_most_frequent_matches_brute_force(spark):
    rows = _rows(1, 400)
    df = spark.createDataFrame(rows, "k int, v string, t int")
    got = {r.k: (r.v, r.n) for r in most_frequent(df, ["k"], "v").collect()}
    for k in {r[0] for r in rows}:
        counts = Counter(r[1] for r in rows if r[0] == k)
        best = max(counts.values())
        tied = [v for v, c in counts.items() if c == best]
        non_null = sorted(v for v in tied if v is not None)
        assert got[k] == ((non_null[0] if non_null else None), best), k


def test_latest_per_key_matches_brute_force(spark):
    rows = _rows(2, 300)
    df = spark.createDataFrame(rows, "k int, v string, t int")
    got = {r.k: r for r in latest_per_key(df, "k", ["t"]).collect()}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        newest = max((r[2] for r in group if r[2] is not None), default=None)
        assert got[k].t == newest
        assert (got[k].k, got[k].v, got[k].t) in group


def test_apply_updates_and_diff_match_brute_force(spark):
    target_rows = _rows(3, 200, keys=40)
    update_rows = _rows(4, 60, keys=60)
    target = spark.createDataFrame(target_rows, "k int, v string, t int")
    updates = spark.createDataFrame(update_rows, "k int, v string, t int")
    merged = apply_updates(target, updates, "k", ["t"])
    updated_keys = {r[0] for r in update_rows}
    kept = [r for r in target_rows if r[0] not in updated_keys]
    got = merged.collect()
    assert bag([r for r in got if r.k not in updated_keys]) == bag(kept)
    winners = {r.k: r for r in got if r.k in updated_keys}
    assert len([r for r in got if r.k in updated_keys]) == len(updated_keys)
    for k, r in winners.items():
        newest = max((u[2] for u in update_rows if u[0] == k and u[2] is not None), default=None)
        assert r.t == newest and (r.k, r.v, r.t) in update_rows
    before_keys = {r[0] for r in target_rows}
    after = {r.k for r in got}
    changed = {k for k in before_keys & after
               if Counter(r for r in target_rows if r[0] == k) != Counter(tuple(x) for x in got if x.k == k)}
    diff = version_diff(target, merged, "k").first()
    assert tuple(diff) == (len(after - before_keys), len(changed), len(before_keys - after))
