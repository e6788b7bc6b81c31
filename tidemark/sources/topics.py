"""Landed topics: declared schemas, batch and streaming readers, record identity.

Every topic is landed as Parquet with one row per consumed record.  A record is
identified by its topic partition and offset (plus the topic name where one
table holds several topics).  Re-landed files repeat rows exactly, so readers
drop repeats of an identity before any counting; producer retries live at new
offsets and are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ENVELOPE_HEAD = [
    T.StructField("part_no", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("key", T.StringType(), True),
]
_TS = T.StructField("ts", T.TimestampType(), False)

SCHEMAS: dict[str, T.StructType] = {
    "order_log": T.StructType(_ENVELOPE_HEAD + [T.StructField("payload", T.StringType()), _TS]),
    "store_log": T.StructType(_ENVELOPE_HEAD + [T.StructField("payload", T.StringType()), _TS]),
    "message_log": T.StructType(
        [T.StructField("source_topic", T.StringType(), False)]
        + _ENVELOPE_HEAD
        + [T.StructField("payload", T.StringType()), _TS]
    ),
    "word_log": T.StructType(
        [T.StructField("topic", T.StringType(), False)]
        + _ENVELOPE_HEAD
        + [T.StructField("value", T.StringType()), _TS]
    ),
    "order_number_log": T.StructType(_ENVELOPE_HEAD + [T.StructField("value", T.StringType()), _TS]),
    "electronic_orders": T.StructType(
        _ENVELOPE_HEAD
        + [
            T.StructField("order_id", T.StringType()),
            T.StructField("electronic_id", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("time", T.LongType()),
            _TS,
        ]
    ),
    "appliance_orders": T.StructType(
        _ENVELOPE_HEAD
        + [
            T.StructField("order_id", T.StringType()),
            T.StructField("appliance_id", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("time", T.LongType()),
            _TS,
        ]
    ),
    "product_orders": T.StructType(
        _ENVELOPE_HEAD
        + [
            T.StructField("order_id", T.StringType()),
            T.StructField("product", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("time", T.LongType()),
            _TS,
        ]
    ),
    "user_profiles": T.StructType(
        _ENVELOPE_HEAD
        + [
            T.StructField(
                "value",
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("address", T.StringType()),
                        T.StructField("user_id", T.StringType()),
                    ]
                ),
            ),
            _TS,
        ]
    ),
}

# Columns that identify one record of each topic table.
IDENTITY: dict[str, list[str]] = {
    name: (["source_topic"] if name == "message_log" else ["topic"] if name == "word_log" else [])
    + ["part_no", "log_offset"]
    for name in SCHEMAS
}


def topic_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one landed topic with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(topic_path(base_dir, name))


def read_topic_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Streaming read of the landed files of one topic in ``source_dir``.

    ``glob`` selects the topic's files, or folders of part files (default
    ``<name>*.parquet``); the declared schema is used, never inference.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob or f'{name}*.parquet'}")


def distinct_records(df: DataFrame, name_or_cols: str | list[str]) -> DataFrame:
    """Drop exact repeats of a record identity (re-landed copies)."""
    cols = IDENTITY[name_or_cols] if isinstance(name_or_cols, str) else list(name_or_cols)
    return df.dropDuplicates(cols)


def scan_partitions(df: DataFrame) -> int:
    """Number of input splits of a scan (planning only, no job)."""
    return df.rdd.getNumPartitions()


def decode_distinct(
    raw: DataFrame, decode: Callable[[DataFrame], DataFrame], id_cols: list[str], spread: int = 8
) -> DataFrame:
    """Decode records, then drop repeated identities.

    Decoding runs before the de-duplicating shuffle, so only the narrow typed
    columns cross the network; the de-duplicating aggregate also keeps later
    filters on decoded fields from being pushed into the scan and re-parsing
    the payload per condition.  When the input has fewer splits than the
    session has cores (a few large files), rows are first spread round-robin
    over at most ``spread`` times as many tasks, so that decoding runs in
    parallel without turning a tiny topic into thousands of empty tasks on a
    large cluster; with many input splits -- the normal case at scale -- no
    extra shuffle is added.
    """
    spark = raw.sparkSession
    cores = spark.sparkContext.defaultParallelism
    splits = scan_partitions(raw)
    if splits < cores:
        raw = raw.repartition(min(cores, splits * spread))
    return decode(raw).dropDuplicates(id_cols)


def read_records(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Distinct records of a landed topic."""
    return distinct_records(read_topic(spark, base_dir, name), name)
