"""Event-time windows: assignment, late drops, closing, sliding and session windows.

Lateness follows stream time: the largest event time seen so far in a topic
partition, in arrival (offset) order.  A record is dropped from a window once
stream time has reached the window's end plus grace; a window is final once the
overall stream time has.  Fixed windows are ``[start, end)`` and epoch-aligned.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import add_duration, to_micros, window_start
from tidemark.operators.scan import Spec, offset_block, running, time_slice


def stream_time(
    df: DataFrame,
    time_col: str,
    out: str = "stream_time",
    partition_col: str = "part_no",
    offset_col: str = "log_offset",
    inclusive: bool = True,
    block: int = 1 << 13,
) -> DataFrame:
    """Largest ``time_col`` of the same topic partition up to each record's offset."""
    return running(
        df,
        [partition_col],
        [offset_col],
        offset_block(offset_col, block),
        [Spec("max", time_col, out)],
        inclusive=inclusive,
    )


def tumbling(df: DataFrame, time_col: str, size: _dt.timedelta) -> DataFrame:
    """Assign each row its epoch-aligned window ``[window_start, window_end)``."""
    start = window_start(F.col(time_col), size)
    return df.withColumn("window_start", start).withColumn("window_end", add_duration(F.col("window_start"), size))


def hopping(df: DataFrame, time_col: str, size: _dt.timedelta, step: _dt.timedelta) -> DataFrame:
    """One row per overlapping window holding the row: starts are multiples of ``step``."""
    s, a = to_micros(size), to_micros(step)
    t = F.unix_micros(F.col(time_col))
    last = t - F.pmod(t, F.lit(a))
    lo = t - F.lit(s)
    first = lo - F.pmod(lo, F.lit(a)) + F.lit(a)
    return (
        df.withColumn("_start_us", F.explode(F.sequence(first, last, F.lit(a))))
        .withColumn("window_start", F.timestamp_micros(F.col("_start_us")))
        .withColumn("window_end", F.timestamp_micros(F.col("_start_us") + F.lit(s)))
        .drop("_start_us")
    )


def drop_late(df: DataFrame, stream_time_col: str = "stream_time", grace: _dt.timedelta = _dt.timedelta(0)) -> DataFrame:
    """Keep rows whose window had not closed when they arrived."""
    return df.filter(add_duration(F.col("window_end"), grace) > F.col(stream_time_col))


def is_late(window_end: Column, stream_time_col: Column, grace: _dt.timedelta) -> Column:
    return add_duration(window_end, grace) <= stream_time_col


def closed(df: DataFrame, final_time: Column, grace: _dt.timedelta = _dt.timedelta(0)) -> DataFrame:
    """Windows that are final: ``window_end + grace`` at most the final stream time."""
    return df.filter(add_duration(F.col("window_end"), grace) <= final_time)


def max_time(df: DataFrame, time_col: str) -> Column:
    """Largest time of a DataFrame as a scalar subquery (evaluated once, no join)."""
    return df.select(F.max(time_col)).scalar()


def sliding_counts(
    df: DataFrame,
    key: str,
    time_col: str,
    width: _dt.timedelta,
    slice_width: _dt.timedelta = _dt.timedelta(minutes=10),
) -> DataFrame:
    """Counts in event-anchored sliding windows, both ends inclusive.

    Every row at ``t`` defines ``[t - width, t]`` and, when it holds any row,
    ``[t + 1 ms, t + 1 ms + width]``; equal windows appear once.  Range counts
    run per ``(key, time slice)``; rows within ``width`` of a slice edge are
    copied into the neighbouring slice so every frame sees all its rows while a
    hot key is still spread over many tasks.
    """
    d = to_micros(width) // 1000
    w = max(to_micros(slice_width) // 1000, 2 * (d + 1))
    t = F.unix_millis(F.col(time_col))
    base = df.select(F.col(key).alias("key"), t.alias("t"))
    bk = F.floor(F.col("t") / F.lit(w)).cast("long")
    rows = base.withColumn("bk", bk).select(
        "key",
        "t",
        F.explode(
            F.array(
                F.struct(F.col("bk").alias("bk"), F.lit(True).alias("own")),
                F.when(F.col("t") - F.col("bk") * w <= d + 1, F.struct((F.col("bk") - 1).alias("bk"), F.lit(False).alias("own"))),
                F.when((F.col("bk") + 1) * w - F.col("t") <= d, F.struct((F.col("bk") + 1).alias("bk"), F.lit(False).alias("own"))),
            )
        ).alias("c"),
    ).filter(F.col("c").isNotNull()).select("key", "t", F.col("c.bk").alias("bk"), F.col("c.own").alias("own"))
    win = Window.partitionBy("key", "bk").orderBy("t")
    counted = rows.select(
        "key",
        "t",
        "own",
        F.count(F.lit(1)).over(win.rangeBetween(-d, 0)).alias("back"),
        F.count(F.lit(1)).over(win.rangeBetween(1, d + 1)).alias("fwd"),
    ).filter("own")
    back = counted.select("key", (F.col("t") - d).alias("s"), F.col("back").alias("count"))
    fwd = counted.filter(F.col("fwd") > 0).select("key", (F.col("t") + 1).alias("s"), F.col("fwd").alias("count"))
    return (
        back.unionByName(fwd)
        .dropDuplicates(["key", "s"])
        .select(
            F.col("key").alias(key),
            F.timestamp_millis(F.col("s")).alias("window_start"),
            F.timestamp_millis(F.col("s") + d).alias("window_end"),
            F.col("count").cast("long").alias("count"),
        )
    )


def session_summaries(
    df: DataFrame,
    key: str,
    time_col: str,
    gap: _dt.timedelta,
    tiebreak: list[str],
    slice_width: _dt.timedelta = _dt.timedelta(hours=1),
) -> DataFrame:
    """One row per session: ``key, session_start, session_end, count, count_through``.

    A session is a maximal run of a key's rows whose consecutive times are at
    most ``gap`` apart.  One ordered running pass gives every row the time and
    number of rows before it; a row more than ``gap`` after its predecessor
    starts a session.  A session then ends where the next one starts: its end
    is the next start's predecessor time and its size the difference of
    running counts -- computed on the start rows alone, which are far fewer
    than the rows.  ``count_through`` counts the key's rows up to the
    session's end, earlier sessions included.
    """
    order = [time_col, *tiebreak]
    bucket = time_slice(time_col, to_micros(slice_width) // 1000)
    r = running(
        df.select(key, *order),
        [key],
        order,
        bucket,
        [Spec("max", time_col, "_prev_t"), Spec("count", F.lit(1), "_n_before")],
        inclusive=False,
    )
    gap_us = F.lit(to_micros(gap))
    is_start = F.col("_prev_t").isNull() | (F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("_prev_t")) > gap_us)
    starts = r.filter(is_start)
    totals = df.groupBy(key).agg(F.count(F.lit(1)).alias("_total"), F.max(time_col).alias("_last_t"))
    w = Window.partitionBy(key).orderBy(*order)
    s = starts.select(
        key,
        F.col(time_col).alias("session_start"),
        "_n_before",
        F.lead("_prev_t").over(w).alias("_next_prev_t"),
        F.lead("_n_before").over(w).alias("_next_n_before"),
    ).join(totals, key)
    through = F.coalesce(F.col("_next_n_before"), F.col("_total"))
    return s.select(
        key,
        "session_start",
        F.coalesce(F.col("_next_prev_t"), F.col("_last_t")).alias("session_end"),
        (through - F.col("_n_before")).alias("count"),
        through.alias("count_through"),
    )


def sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    gap: _dt.timedelta,
    tiebreak: list[str],
    slice_width: _dt.timedelta = _dt.timedelta(hours=1),
) -> DataFrame:
    """Tag rows with ``session_start``: runs of a key whose consecutive times are at most ``gap`` apart.

    Two ordered running passes (previous time, then latest session start) over
    time slices of each key, so a busy key is not processed by one task.
    """
    order = [time_col, *tiebreak]
    bucket = time_slice(time_col, to_micros(slice_width) // 1000)
    prev = running(df, [key], order, bucket, [Spec("max", time_col, "_prev_t")], inclusive=False)
    starts = prev.withColumn(
        "_start",
        F.when(
            F.col("_prev_t").isNull()
            | (F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("_prev_t")) > F.lit(to_micros(gap))),
            F.col(time_col),
        ),
    ).drop("_prev_t")
    tagged = running(starts, [key], order, bucket, [Spec("max", "_start", "session_start")], inclusive=True)
    return tagged.drop("_start")
