"""The bucketed running aggregates equal a plain sequential computation on random inputs."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.scan import Spec, running


def _expected(rows, inclusive):
    out = {}
    by_group = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_group.setdefault(r[0], []).append(r)
    for g, rs in by_group.items():
        mx, sm, cnt, last = None, None, 0, None
        for _, o, v in rs:
            before = (mx, sm, cnt, last)
            if v is not None:
                mx = v if mx is None else max(mx, v)
                sm = v if sm is None else sm + v
                cnt += 1
                last = v
            out[(g, o)] = (mx, sm, cnt, last) if inclusive else before
    return out


@pytest.mark.parametrize("seed,inclusive,width", [(1, True, 7), (2, False, 3), (3, True, 1000)])
def test_running_matches_sequential(spark, seed, inclusive, width):
    rnd = random.Random(seed)
    rows = []
    for o in range(400):
        g = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(12)}"  # one key with a large share of rows
        v = None if rnd.random() < 0.15 else rnd.randrange(-50, 50)
        rows.append((g, o, v))
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = running(
        df,
        ["g"],
        ["o"],
        F.floor(F.col("o") / F.lit(width)).cast("long"),
        [Spec("max", "v", "mx"), Spec("sum", "v", "sm"), Spec("count", "v", "cnt"), Spec("last", "v", "last")],
        inclusive=inclusive,
    )
    res = {(r.g, r.o): (r.mx, r.sm, r.cnt, r.last) for r in got.collect()}
    assert res == _expected(rows, inclusive)


def test_session_tags_agree_with_summaries(spark):
    import datetime as dt

    from tidemark.operators.windows import session_summaries, sessions

    rnd = random.Random(5)
    t0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(rnd.choice(["hot", "hot", "x"]), i, t0 + dt.timedelta(seconds=rnd.randrange(0, 4 * 3600))) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, off long, t timestamp")
    gap = dt.timedelta(minutes=5)
    tagged = sessions(df, "k", "t", gap, ["off"], slice_width=dt.timedelta(minutes=20))
    from_tags = sorted(
        (r.k, r.session_start, r["count"]) for r in tagged.groupBy("k", "session_start").count().collect()
    )
    summ = session_summaries(df, "k", "t", gap, ["off"], slice_width=dt.timedelta(minutes=20))
    assert from_tags == sorted((r.k, r.session_start, r["count"]) for r in summ.collect())
    # Sessions are separated by more than the gap and joined within it.
    by_key = {}
    for k, _, t in rows:
        by_key.setdefault(k, []).append(t)
    expected = sum(1 + sum(1 for a, b in zip(sorted(ts), sorted(ts)[1:]) if b - a > gap) for ts in by_key.values())
    assert len(from_tags) == expected
