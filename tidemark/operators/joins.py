"""Joins of streams and tables: interval, as-of (stream-table) and replicated lookups.

* :func:`interval_join` -- same-key pairs whose times are at most ``within``
  apart.  A time bucket of width ``within`` joins the key, and the right side
  is copied into the neighbouring buckets, so a hot key is split into many
  small equi-join groups instead of one quadratic group.
* :func:`asof_lookup` -- each event sees the table value current at its time.
  The table's changelog becomes validity intervals and the lookup is an
  equi-join on key with a range condition; adaptive execution splits skewed
  keys or broadcasts the table when its measured size is small.
* :func:`replicated_lookup` -- a lookup against a table copied to every worker,
  with the copy guarded by a row-count check and a shuffle join beyond it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import to_micros
from tidemark.operators.tables import validity_intervals

# Largest table copied to every worker by replicated_lookup.
MAX_REPLICATED_ROWS = 2_000_000


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    within: _dt.timedelta,
    how: str = "inner",
) -> DataFrame:
    """Pairs with equal keys and ``|left_time - right_time| <= within`` (both bounds inclusive).

    ``how`` is inner, left or full.  Column names of the two sides must differ.
    Null keys never match; unmatched rows of the kept side(s) appear once with
    the other side null.
    """
    w = max(to_micros(within), 1)
    lb = left.withColumn("_lbk", F.floor(F.unix_micros(F.col(left_time)) / F.lit(w)).cast("long"))
    rb0 = F.floor(F.unix_micros(F.col(right_time)) / F.lit(w)).cast("long")
    rb = right.withColumn("_rbk", F.explode(F.array(rb0 - 1, rb0, rb0 + 1)))
    dt = F.abs(F.unix_micros(F.col(left_time)) - F.unix_micros(F.col(right_time)))
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_lbk") == F.col("_rbk")) & (dt <= F.lit(to_micros(within)))
    if how == "inner":
        out = lb.join(rb, cond, "inner")
    elif how in ("left", "full"):
        out = lb.join(rb, cond, "left")
        if how == "full":
            rown = right.withColumn("_rbk", rb0)
            lx = left.withColumn(
                "_lbk",
                F.explode(
                    F.array(
                        F.floor(F.unix_micros(F.col(left_time)) / F.lit(w)).cast("long") - 1,
                        F.floor(F.unix_micros(F.col(left_time)) / F.lit(w)).cast("long"),
                        F.floor(F.unix_micros(F.col(left_time)) / F.lit(w)).cast("long") + 1,
                    )
                ),
            )
            unmatched = rown.join(lx, cond, "left_anti")
            out = out.unionByName(unmatched, allowMissingColumns=True)
    else:
        raise ValueError(f"unsupported interval join type {how!r}")
    return out.drop("_lbk", "_rbk")


def asof_lookup(
    events: DataFrame,
    changes: DataFrame,
    event_key: str,
    event_time: str,
    value_cols: list[str],
    how: str = "inner",
    table_key: str = "key",
    deleted: str = "deleted",
    order: list[str] | None = None,
) -> DataFrame:
    """Attach to each event the table value current at ``event_time``.

    ``changes`` is a changelog (``table_key``, ``ts``, order columns,
    ``deleted``, ``value_cols``).  The current value is the latest change with
    ``ts <= event_time`` (a change at the same instant counts as earlier).
    ``inner`` keeps events whose current value exists and is not a deletion;
    ``left`` keeps every event with null values otherwise.
    """
    iv = validity_intervals(changes, table_key, order).select(
        F.col(table_key).alias("_tk"),
        "valid_from",
        "valid_to",
        F.col(deleted).alias("_tdel"),
        *[F.col(c).alias(f"_tv_{c}") for c in value_cols],
    )
    t = F.col(event_time)
    cond = (
        (F.col(event_key) == F.col("_tk"))
        & (F.col("valid_from") <= t)
        & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )
    if how == "inner":
        j = events.join(iv, cond, "inner").filter(~F.col("_tdel"))
        vals = [F.col(f"_tv_{c}").alias(c) for c in value_cols]
    elif how == "left":
        j = events.join(iv, cond, "left")
        live = F.col("_tdel") == F.lit(False)
        vals = [F.when(live, F.col(f"_tv_{c}")).alias(c) for c in value_cols]
    else:
        raise ValueError(f"unsupported as-of join type {how!r}")
    return j.select(*[F.col(c) for c in events.columns], *vals)


def replicated_lookup(
    events: DataFrame,
    table: DataFrame,
    event_key: str,
    table_key: str,
    how: str = "inner",
    max_rows: int = MAX_REPLICATED_ROWS,
) -> DataFrame:
    """Equi-join against a table copied whole to every worker.

    The table is broadcast only after its row count is checked against
    ``max_rows``; a larger table is joined with an ordinary shuffle join.
    """
    n = table.count()
    side = F.broadcast(table) if n <= max_rows else table
    return events.join(side, F.col(event_key) == F.col(table_key), how)
