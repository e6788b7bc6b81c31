"""Greeting messages: merge the English and Spanish topics, decode, upper-case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import full_upper
from tidemark.sources.decode import accepted, decode_messages, rejected
from tidemark.sources.topics import read_records

# A message with exactly this text makes the transform fail for that record.
FAILING_MESSAGE = "Transient Error"


def merge_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both message topics as one stream; the source topic is part of the identity."""
    return read_records(spark, base_dir, "message_log").select(
        "source_topic", "part_no", "log_offset", "key", "payload", "ts"
    )


def decoded_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_messages(merge_streams(spark, base_dir))


def guarded_upper(message) -> Column:
    """Upper-case text; a failing record keeps its place with a null value."""
    return F.when(message == F.lit(FAILING_MESSAGE), F.lit(None)).otherwise(full_upper(message))


def uppercase_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages upper-cased (full Unicode case mapping), with their local time."""
    ok = accepted(decoded_messages(spark, base_dir))
    return ok.select(
        "source_topic",
        "part_no",
        "log_offset",
        "key",
        guarded_upper(F.col("message")).alias("message_upper"),
        "time_stamp",
    )


def message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of undecodable or null message payloads."""
    return rejected(decoded_messages(spark, base_dir)).select(
        "source_topic", "part_no", "log_offset", "key", "payload", "reason"
    )


def messages_as_json(upper: DataFrame) -> DataFrame:
    """Upper-cased messages as JSON payloads for the output topic (nulls written)."""
    return upper.select("source_topic", "part_no", "log_offset", "key", message_payload().alias("payload"))


def message_payload() -> Column:
    """JSON payload of an upper-cased message."""
    body = F.struct(F.col("message_upper").alias("message"), F.col("time_stamp").alias("timeStamp"))
    return F.to_json(body, {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"})


def uppercase_messages_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upper-cased messages as JSON payloads for the output topic."""
    return messages_as_json(uppercase_messages(spark, base_dir))
