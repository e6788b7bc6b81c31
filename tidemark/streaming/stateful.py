"""Price totals per topic partition and product, kept from batch to batch, with periodic snapshots.

The state is a table: what each batch adds to every key's total, and how far
each partition's stream time has come.  The next batch starts from it, so the
batch logic gives the same snapshots however the topic is cut into batches.
No task holds a partition; work is spread by key and offset block.  State and
outputs of a batch are recorded together, so a restart loses and repeats nothing.

The records of a partition must land in offset order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.purchases import SNAPSHOT_EVERY, price_snapshots
from tidemark.sources.decode import accepted, conform_electronic_orders
from tidemark.sources.topics import IDENTITY, read_topic_stream
from tidemark.streaming.jobs import AppPaths, start_stream, whole_batches
from tidemark.streaming.sinks import BATCH_COL, batch_writer, read_batches, read_totals, write_totals

STREAM = "price_snapshots"
STATE_KEYS = ["part_no", "key"]


def _total() -> list[Column]:
    return [F.sum("total").alias("total")]


def _reached() -> list[Column]:
    return [F.max("ts").alias("ts")]


def run_price_snapshots(
    spark: SparkSession,
    source_dir: str,
    paths: AppPaths,
    every: _dt.timedelta = SNAPSHOT_EVERY,
    glob: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Write the totals of all keys seen so far, per partition and every ``every`` of stream time."""
    write_orders = batch_writer(paths.out("orders"), record_id=IDENTITY["electronic_orders"])

    def write(batch: DataFrame, batch_id: int) -> None:
        write_orders(accepted(batch).select("part_no", "log_offset", "key", "price", "ts"), batch_id)
        orders = batch.sparkSession.read.parquet(f"{paths.out('orders')}/{BATCH_COL}={batch_id}")
        batch_writer(paths.out("snapshots"))(price_snapshots(orders.unionByName(_state(orders, paths, batch_id)), every), batch_id)
        added = orders.filter("key is not null").groupBy(*STATE_KEYS).agg(F.sum("price").alias("total"))
        write_totals(added, batch_id, paths.out("totals"), STATE_KEYS, _total)
        write_totals(orders.groupBy("part_no").agg(*_reached()), batch_id, paths.out("reached"), ["part_no"], _reached)

    orders = conform_electronic_orders(read_topic_stream(spark, source_dir, "electronic_orders", max_files, glob))
    return start_stream(orders, write, paths, STREAM)


def _state(orders: DataFrame, paths: AppPaths, batch_id: int) -> DataFrame:
    """What the batches before this one left, as rows ahead of its orders."""
    if batch_id == 0:
        return orders.limit(0)
    spark = orders.sparkSession
    reached = read_totals(spark, paths.out("reached"), ["part_no"], _reached, before=batch_id)
    totals = read_totals(spark, paths.out("totals"), STATE_KEYS, _total, before=batch_id).join(reached, "part_no")
    before = F.lit(-1).cast("long").alias("log_offset")
    times = reached.select("part_no", before, F.lit(None).cast("string").alias("key"), F.lit(0.0).alias("price"), "ts")
    return times.unionByName(totals.select("part_no", before, "key", F.col("total").alias("price"), "ts"))


def read_snapshots(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """Snapshots of all whole batches."""
    written = read_batches(spark, paths.out("snapshots")).filter(F.col(BATCH_COL) < whole_batches(spark, paths, STREAM))
    return written.select("part_no", "tick_time", "key", "total")


def read_partition_totals(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The price total that each partition now holds for every key."""
    return read_totals(spark, paths.out("totals"), STATE_KEYS, _total, before=whole_batches(spark, paths, STREAM))
