"""Letter-keyed word topics: aggregates, tables, windows and joins over ``word_log``.

``word_log`` holds three topics: ``words`` (a letter and a word),
``abbreviations`` and ``descriptions`` (letter to text).  Keys are compared
byte for byte, so ``A``, ``a`` and `` A`` are different keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import utf16_length
from tidemark.operators import windows as W
from tidemark.operators.joins import interval_join
from tidemark.operators.scan import Spec, running, time_slice
from tidemark.operators.tables import latest_per_key
from tidemark.sources.topics import read_records

WORD_ID = ["topic", "part_no", "log_offset"]
JOIN_WITHIN = _dt.timedelta(seconds=5)


def topic_records(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Distinct records of one topic of ``word_log``."""
    return read_records(spark, base_dir, "word_log").filter(F.col("topic") == topic)


def word_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``words`` records with a key and a value: the input of the word aggregates."""
    return topic_records(spark, base_dir, "words").filter(F.col("key").isNotNull() & F.col("value").isNotNull())


# ---------------------------------------------------------------- aggregates

def count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per key of the word topic (null keys and values are not aggregated)."""
    return word_stream(spark, base_dir).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def group_by_expr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regroup by a key derived from the record -- the word itself -- and count."""
    w = topic_records(spark, base_dir, "words").filter(F.col("value").isNotNull())
    return w.groupBy(F.col("value").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def distinct_values_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct words per key (code-point order) and a count that includes repeats."""
    return word_stream(spark, base_dir).groupBy("key").agg(
        F.sort_array(F.collect_set("value")).alias("words"), F.count(F.lit(1)).alias("running_count")
    )


def reduce_by_key(
    spark: SparkSession, base_dir: str, slice_width: _dt.timedelta = _dt.timedelta(hours=1)
) -> DataFrame:
    """Fold each key's words in arrival order: ``upper(r) + ':::' + upper(v)``, no seed.

    A single value is kept as it is; otherwise every value appears upper-cased,
    joined in order.  The fold is computed in two ordered levels: first per
    (key, time slice), then the slices of a key in order, so no task gathers a
    busy key's whole history before the final concatenation.
    """
    width_ms = int(slice_width.total_seconds() * 1000)
    w = word_stream(spark, base_dir).withColumn("_slice", F.floor(F.unix_millis("ts") / F.lit(width_ms)))
    order = F.struct("ts", "part_no", "log_offset")
    per_slice = w.groupBy("key", "_slice").agg(
        F.expr("listagg(upper(value), ':::') within group (order by ts, part_no, log_offset)").alias("_text"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by("value", order).alias("_first"),
    )
    return per_slice.groupBy("key").agg(
        F.expr("listagg(_text, ':::') within group (order by _slice)").alias("_all"),
        F.sum("_n").alias("_n"),
        F.min_by("_first", F.col("_slice")).alias("_first"),
    ).select("key", F.when(F.col("_n") == 1, F.col("_first")).otherwise(F.col("_all")).alias("reduced"))


# ---------------------------------------------------------------- tables

def topic_table(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """A topic read as a table: the latest record per key (its value null if deleted)."""
    return latest_per_key(topic_records(spark, base_dir, topic).select("key", "value", "ts", "part_no", "log_offset"))


def latest_long_words(spark: SparkSession, base_dir: str, min_len: int = 3) -> DataFrame:
    """Latest word per key, kept while it is at least ``min_len`` UTF-16 units long."""
    t = topic_table(spark, base_dir, "words")
    return t.filter(F.col("value").isNotNull() & (utf16_length(F.col("value")) >= min_len)).select(
        "key", F.col("value").alias("word")
    )


def latest_long_words_changelog(spark: SparkSession, base_dir: str, min_len: int = 3) -> DataFrame:
    """Every change of the long-word table, deletions included, as emitted to an output topic."""
    r = topic_records(spark, base_dir, "words").filter(F.col("key").isNotNull())
    keep = F.col("value").isNotNull() & (utf16_length(F.col("value")) >= min_len)
    return r.select("part_no", "log_offset", "key", F.when(keep, F.col("value")).alias("word"), (~keep).alias("deleted"), "ts")


def table_table_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current abbreviation and current description of every letter live in both tables."""
    a = topic_table(spark, base_dir, "abbreviations").filter(F.col("value").isNotNull())
    d = topic_table(spark, base_dir, "descriptions").filter(F.col("value").isNotNull())
    return a.select("key", F.col("value").alias("abbreviation")).join(
        d.select("key", F.col("value").alias("description")), "key"
    )


def table_table_join_changelog(
    spark: SparkSession, base_dir: str, slice_width: _dt.timedelta = _dt.timedelta(hours=1)
) -> DataFrame:
    """Changelog of the abbreviation-description join, one row per input change that affects it.

    Both topics are merged in ``(ts, part_no, log_offset)`` order
    (abbreviations first on full ties).  After each record the current value
    of each side is the latest record of that side (null if deleted); a row is
    emitted when the key is live on both sides, and a deletion when it just
    stopped being so.  Current values come from running "latest" aggregates
    over time slices of each key, so a busy key is spread over many tasks.
    """
    records = read_records(spark, base_dir, "word_log").filter(joined_records())
    return join_changes(records, slice_width).filter("changed").drop("changed")


def joined_records() -> Column:
    """Whether a word record belongs to one of the two joined tables."""
    return F.col("topic").isin("abbreviations", "descriptions") & F.col("key").isNotNull()


def join_changes(records: DataFrame, slice_width: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """What each record does to the joined table; ``changed`` is false where it does nothing."""
    r = records.withColumn("_rank", F.when(F.col("topic") == "abbreviations", 0).otherwise(1))
    order = ["ts", "part_no", "log_offset", "_rank"]
    bucket = time_slice("ts", int(slice_width.total_seconds() * 1000))
    is_a = F.col("topic") == "abbreviations"
    side_a = F.when(is_a, F.struct(F.col("value").alias("x")))
    side_d = F.when(~is_a, F.struct(F.col("value").alias("x")))
    cur = running(
        r,
        ["key"],
        order,
        bucket,
        [Spec("last", side_a, "_a"), Spec("last", side_d, "_d"), Spec("count", F.lit(1), "_seq")],
    )
    live = F.col("_a.x").isNotNull() & F.col("_d.x").isNotNull()
    cur = cur.withColumn("_live", live)
    # Liveness just before each record: the previous record of the key, found by its sequence number.
    prev = cur.select("key", (F.col("_seq") + 1).alias("_seq"), F.col("_live").alias("_was_live"))
    j = cur.join(prev, ["key", "_seq"], "left")
    was = F.coalesce(F.col("_was_live"), F.lit(False))
    return j.select(
        (F.col("_live") | was).alias("changed"),
        "topic",
        "part_no",
        "log_offset",
        "key",
        (~F.col("_live")).alias("deleted"),
        F.when(F.col("_live"), F.col("_a.x")).alias("abbreviation"),
        F.when(F.col("_live"), F.col("_d.x")).alias("description"),
    )


# ---------------------------------------------------------------- windows

def _word_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word records with their partition's stream time (record time ``ts``)."""
    return W.stream_time(word_stream(spark, base_dir), "ts")


def tumbling_count(spark: SparkSession, base_dir: str, size: _dt.timedelta = _dt.timedelta(seconds=5)) -> DataFrame:
    """Final word counts per key and epoch-aligned window, late records dropped, closed windows only."""
    w = _word_times(spark, base_dir)
    final = W.max_time(word_stream(spark, base_dir), "ts")
    c = W.drop_late(W.tumbling(w, "ts", size)).groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count")
    )
    return W.closed(c, final)


def hopping_count(
    spark: SparkSession,
    base_dir: str,
    size: _dt.timedelta = _dt.timedelta(seconds=5),
    step: _dt.timedelta = _dt.timedelta(seconds=3),
) -> DataFrame:
    """Final word counts per key in overlapping windows (size 5 s, advance 3 s), late drops per window."""
    w = _word_times(spark, base_dir)
    final = W.max_time(word_stream(spark, base_dir), "ts")
    c = W.drop_late(W.hopping(w, "ts", size, step)).groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count")
    )
    return W.closed(c, final)


def sliding_count(spark: SparkSession, base_dir: str, width: _dt.timedelta = _dt.timedelta(seconds=5)) -> DataFrame:
    """Counts in event-anchored sliding windows; records later than the window width are ignored."""
    w = _word_times(spark, base_dir)
    counted = w.filter(F.unix_micros("ts") + F.lit(int(width.total_seconds() * 1_000_000)) >= F.unix_micros("stream_time"))
    final = W.max_time(word_stream(spark, base_dir), "ts")
    out = W.sliding_counts(counted, "key", "ts", width)
    return out.filter(F.col("window_end") < final)


# ---------------------------------------------------------------- stream-stream joins

def _join_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    a = topic_records(spark, base_dir, "abbreviations").filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    d = topic_records(spark, base_dir, "descriptions").filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    left = a.select(
        F.col("part_no").alias("left_part_no"),
        F.col("log_offset").alias("left_log_offset"),
        F.col("key").alias("left_key"),
        F.col("value").alias("abbreviation"),
        F.col("ts").alias("left_ts"),
    )
    right = d.select(
        F.col("part_no").alias("right_part_no"),
        F.col("log_offset").alias("right_log_offset"),
        F.col("key").alias("right_key"),
        F.col("value").alias("description"),
        F.col("ts").alias("right_ts"),
    )
    return left, right


def _stream_stream(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    left, right = _join_sides(spark, base_dir)
    j = interval_join(left, right, "left_key", "right_key", "left_ts", "right_ts", JOIN_WITHIN, how)
    return j.select(
        "left_part_no",
        "left_log_offset",
        "right_part_no",
        "right_log_offset",
        F.coalesce("left_key", "right_key").alias("key"),
        "abbreviation",
        "description",
        F.greatest("left_ts", "right_ts").alias("joined_ts"),
    )


def stream_stream_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every same-key pair of an abbreviation and a description at most 5 s apart."""
    return _stream_stream(spark, base_dir, "inner")


def stream_stream_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interval join, plus abbreviations that find no description within 5 s."""
    return _stream_stream(spark, base_dir, "left")


def stream_stream_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interval join, plus unmatched records of both sides."""
    return _stream_stream(spark, base_dir, "full")

