"""Streaming ingest with quarantine for the message and purchase topics.

Each job reads a topic as a stream with its declared schema, classifies every
record, and writes accepted rows and rejects to two outputs from the same
micro-batch, idempotently per batch id and each record once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.decode import accepted, conform_electronic_orders, decode_messages, rejected
from tidemark.sources.topics import IDENTITY, read_topic_stream
from tidemark.streaming.sinks import fanout_writer


def run_split(
    raw: DataFrame,
    classify: Callable[[DataFrame], DataFrame],
    ok: Callable[[DataFrame], DataFrame],
    bad: Callable[[DataFrame], DataFrame],
    ok_dir: str,
    bad_dir: str,
    checkpoint: str,
    record_id: list[str],
) -> StreamingQuery:
    """Classify the records of a stream and write accepted and rejected ones to two outputs."""
    writer = raw.writeStream.foreachBatch(
        fanout_writer({"accepted": (lambda d: ok(accepted(d)), ok_dir), "rejected": (lambda d: bad(rejected(d)), bad_dir)}, record_id, classify)
    )
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_uppercase_messages(spark: SparkSession, source_dir: str, out_dir: str, quarantine_dir: str, checkpoint: str) -> StreamingQuery:
    """Both message topics as one stream: upper-cased messages as JSON to one output, rejects aside."""
    from tidemark.plans.messages import guarded_upper, message_payload

    raw = read_topic_stream(spark, source_dir, "message_log")

    def ok(d: DataFrame) -> DataFrame:
        upper = d.select(
            "source_topic", "part_no", "log_offset", "key",
            guarded_upper(F.col("message")).alias("message_upper"), "time_stamp",
        )
        # The payload is what an output topic takes; the typed columns beside it serve readers.
        return upper.withColumn("payload", message_payload())

    def bad(d: DataFrame) -> DataFrame:
        return d.select("source_topic", "part_no", "log_offset", "key", "payload", "reason")

    return run_split(raw, decode_messages, ok, bad, out_dir, quarantine_dir, checkpoint, IDENTITY["message_log"])


def run_electronic_ingest(spark: SparkSession, source_dir: str, out_dir: str, quarantine_dir: str, checkpoint: str) -> StreamingQuery:
    """Electronic orders conformed to their schema: typed table of accepted rows, rejects with the missing field."""
    raw = read_topic_stream(spark, source_dir, "electronic_orders")
    cols = ["part_no", "log_offset", "key", "order_id", "electronic_id", "user_id", "price", "time", "event_time", "ts"]
    return run_split(raw, conform_electronic_orders, lambda d: d.select(*cols), lambda d: d, out_dir, quarantine_dir, checkpoint, IDENTITY["electronic_orders"])
