"""Interval and as-of joins equal brute-force pairings on random inputs with hot keys and ties."""

import datetime as dt
import random

import pytest

from tidemark.operators.joins import asof_lookup, interval_join

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, tzinfo=UTC)


def _t(ms):
    return T0 + dt.timedelta(milliseconds=ms)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_interval_join_brute_force(spark, how):
    rnd = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    left = [(i, rnd.choice(keys), rnd.randrange(0, 60_000)) for i in range(150)]
    right = [(j, rnd.choice(keys), rnd.randrange(0, 60_000)) for j in range(150)]
    within = dt.timedelta(seconds=5)
    ldf = spark.createDataFrame([(i, k, _t(t)) for i, k, t in left], "lid int, lk string, lt timestamp")
    rdf = spark.createDataFrame([(j, k, _t(t)) for j, k, t in right], "rid int, rk string, rt timestamp")
    got = [(r.lid, r.rid) for r in interval_join(ldf, rdf, "lk", "rk", "lt", "rt", within, how).collect()]
    pairs = [(i, j) for i, lk, lt in left for j, rk, rt in right if lk is not None and lk == rk and abs(lt - rt) <= 5000]
    want = list(pairs)
    if how in ("left", "full"):
        matched = {i for i, _ in pairs}
        want += [(i, None) for i, _, _ in left if i not in matched]
    if how == "full":
        matched = {j for _, j in pairs}
        want += [(None, j) for j, _, _ in right if j not in matched]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_asof_lookup_brute_force(spark, how):
    rnd = random.Random(11)
    keys = ["hot", "hot", "hot", "x", "y"]
    changes = []
    for n in range(60):
        k = rnd.choice(keys)
        t = rnd.randrange(0, 10_000) // 100 * 100  # coarse times so that ties occur
        deleted = rnd.random() < 0.2
        changes.append((k, _t(t), 0, n, deleted, None if deleted else f"v{n}"))
    events = [(e, rnd.choice(keys + ["z"]), rnd.randrange(0, 10_000) // 100 * 100) for e in range(120)]
    cdf = spark.createDataFrame(changes, "key string, ts timestamp, part_no int, log_offset long, deleted boolean, val string")
    edf = spark.createDataFrame([(e, k, _t(t)) for e, k, t in events], "eid int, ek string, et timestamp")
    got = {r.eid: r.val for r in asof_lookup(edf, cdf, "ek", "et", ["val"], how=how).collect()}
    want = {}
    for e, k, t in events:
        current = [c for c in changes if c[0] == k and c[1] <= _t(t)]
        latest = max(current, key=lambda c: (c[1], c[2], c[3])) if current else None
        value = latest[5] if latest and not latest[4] else None
        if how == "left" or value is not None:
            want[e] = value
    assert got == want


@pytest.mark.parametrize("slice_s", [11, 600])
def test_sliding_counts_brute_force(spark, slice_s):
    from tidemark.operators.windows import sliding_counts

    rnd = random.Random(slice_s)
    rows = [(rnd.choice(["hot", "hot", "a", "b"]), rnd.randrange(0, 120_000)) for _ in range(300)]
    df = spark.createDataFrame([(k, _t(t)) for k, t in rows], "k string, ts timestamp")
    d = 5000
    out = sliding_counts(df, "k", "ts", dt.timedelta(milliseconds=d), dt.timedelta(seconds=slice_s)).collect()
    got = {(r.k, round((r.window_start.astimezone(UTC) - T0).total_seconds() * 1000)): r["count"] for r in out}
    want = {}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        for t in ts:
            want[(k, t - d)] = sum(1 for u in ts if t - d <= u <= t)
            n = sum(1 for u in ts if t + 1 <= u <= t + 1 + d)
            if n:
                want[(k, t + 1)] = n
    assert got == want
