"""Ordered running aggregates that stay parallel under hot keys.

Stream time, partition-time fallback, running totals, session boundaries and
table lookups all need "the aggregate of everything before this row, in this
order, within this group".  A plain ``Window.partitionBy(group).orderBy(...)``
puts a whole group in one task: a topic partition, or a key that holds a third
of all records, becomes a single straggler.

:func:`running` splits each group into ordered buckets (offset blocks or time
slices, any expression monotone in the order):

1. one shuffle on ``(group, bucket)`` and one window pass give every row its
   running value within the bucket and the bucket's total;
2. an exclusive prefix over the buckets of a group, on the small table of
   bucket totals;
3. that prefix joined back on ``(group, bucket)`` and combined.

The rows are shuffled once for each of their two uses; adaptive execution
broadcasts the bucket table when its measured size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BK = "_bucket"


@dataclass(frozen=True)
class Spec:
    """One running aggregate: ``kind`` is max, min, sum, count or last (latest non-null)."""

    kind: str
    column: str | Column
    out: str

    def col(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column


def _ordered(order: list[str], value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], value.alias("v")))


def running(
    df: DataFrame,
    by: list[str],
    order: list[str],
    bucket: Column,
    specs: list[Spec],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over rows before (and, if ``inclusive``, at) each row.

    ``by`` columns and ``bucket`` must not be null (rows where they are would
    be dropped); ``order`` must be unique within a group; ``bucket`` must not
    decrease along it.
    ``max``/``min``/``sum``/``last`` are null when no earlier value exists;
    ``count`` is 0.

    The input is shuffled once, on ``(group, bucket)``: one window pass yields
    both the running value within the bucket and the bucket's total; the
    totals (one row per bucket, no further shuffle of the rows) get an
    exclusive prefix per group and are joined back on ``(group, bucket)``.
    """
    # A non-nullable bucket keeps inferred not-null filters identical in both uses of x.
    d = df.withColumn(_BK, F.coalesce(bucket, F.lit(0).cast("long")))
    wb = Window.partitionBy(*by, _BK)
    ww = wb.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    within, totals = [], []
    for i, s in enumerate(specs):
        c = s.col()
        if s.kind == "max":
            a = F.max(c)
        elif s.kind == "min":
            a = F.min(c)
        elif s.kind == "sum":
            a = F.sum(c)
        elif s.kind == "count":
            a = F.count(c)
        elif s.kind == "last":
            a = F.max(_ordered(order, c))
        else:
            raise ValueError(f"unknown running aggregate {s.kind!r}")
        within.append(a.over(ww).alias(f"_w{i}"))
        totals.append(a.over(wb).alias(f"_t{i}"))
    x = d.select(*d.columns, *within, *totals)
    # One row per (group, bucket); x is already partitioned on these columns.  The
    # hash reads every column so that both uses of x keep the same columns and
    # share one shuffle (otherwise pruning would give this branch its own).
    bt = x.groupBy(*by, _BK).agg(
        *[F.first(f"_t{i}").alias(f"_b{i}") for i in range(len(specs))],
        F.max(F.xxhash64(*[F.col(c) for c in d.columns])).alias("_shared"),
    )
    wp = Window.partitionBy(*by).orderBy(_BK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = []
    for i, s in enumerate(specs):
        b = F.col(f"_b{i}")
        if s.kind in ("max", "last"):
            p = F.max(b).over(wp)
        elif s.kind == "min":
            p = F.min(b).over(wp)
        else:
            p = F.sum(b).over(wp)
        prefix.append(p.alias(f"_p{i}"))
    bt = bt.select(*by, _BK, *prefix)
    j = x.join(bt, [*by, _BK], "inner")
    outs = []
    for i, s in enumerate(specs):
        w = F.col(f"_w{i}")
        p = F.col(f"_p{i}")
        if s.kind == "max":
            r = F.greatest(w, p)
        elif s.kind == "min":
            r = F.least(w, p)
        elif s.kind == "sum":
            r = F.when(w.isNull() & p.isNull(), F.lit(None)).otherwise(F.coalesce(w, F.lit(0)) + F.coalesce(p, F.lit(0)))
        elif s.kind == "count":
            r = w + F.coalesce(p, F.lit(0))
        else:
            r = F.coalesce(w, p)["v"]
        outs.append(r.alias(s.out))
    return j.select(*[F.col(c) for c in df.columns], *outs)


def offset_block(offset_col: str = "log_offset", block: int = 1 << 13) -> Column:
    """Bucket of consecutive offsets: monotone in offset order."""
    return F.floor(F.col(offset_col) / F.lit(block)).cast("long")


def time_slice(ts_col: str = "ts", width_ms: int = 3_600_000) -> Column:
    """Bucket of an epoch-aligned time slice: monotone in time order."""
    return F.floor(F.unix_millis(F.col(ts_col)) / F.lit(width_ms)).cast("long")
