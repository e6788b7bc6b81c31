"""Structured Streaming forms of the order application.

Each job reads landed topic files as a stream with the declared schema,
applies the same decoding as the batch jobs, and writes through checkpointed
queries, so that a stop and restart changes no output:

* decode -- the order topic decoded once into a typed table of accepted
  orders and rejects (the quarantine), written by an exactly-once file sink;
* store table -- every valid store change; the snapshot is the latest per key;
* views -- count and revenue per (order_type, location_id), and the same per 60 s
  window with 15 s grace and per 15 s window; every batch adds the totals of its
  own orders, and a reader sums them up per key.

Lateness follows each topic partition's stream time, as in the batch jobs.  The
view job keeps that time beside the views and starts every batch from it, so
results do not depend on where one batch ends, as long as the records of a
partition land in offset order.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.joins import asof_lookup
from tidemark.operators.tables import snapshot
from tidemark.operators.windows import closed, max_time
from tidemark.plans.orders import COUNT_GRACE, COUNT_WINDOW, HOUR, ORDER_ID, REVENUE_WINDOW, counted_windows, with_event_time
from tidemark.sources.decode import STORE_FIELDS, accepted, decode_orders, decode_stores, rejected
from tidemark.sources.topics import read_topic_stream
from tidemark.streaming.progress import LostProgress, Records, is_lost, recorded
from tidemark.streaming.sinks import BATCH_COL, batch_writer, fanout_writer, read_batches, read_totals, write_partitions, write_totals

STORE_KEYS = ["order_type", "location_id"]
WINDOW_KEYS = [*STORE_KEYS, "window_start", "window_end"]
HOUR_KEYS = ["location_id", "window_start", "window_end"]
# Size and grace of the windows of each view.
WINDOW_VIEWS = {
    "window_count_view": (COUNT_WINDOW, COUNT_GRACE),
    "window_revenue_view": (REVENUE_WINDOW, _dt.timedelta(0)),
}


@dataclass(frozen=True)
class AppPaths:
    """Folders of one deployment of the order application under a base folder."""

    base: str

    def out(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/checkpoints/{name}"

    def progress(self, name: str) -> str:
        """Records of the whole batches that a stream has written."""
        return f"{self.base.rstrip('/')}/progress/{name}"


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def start_stream(stream: DataFrame, write: Callable[[DataFrame, int], None], paths: AppPaths, name: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream of the application, unless its outputs come from a checkpoint that is gone."""
    if is_lost(stream.sparkSession, paths.progress(name), paths.checkpoint(name)):
        raise LostProgress(f"{paths.checkpoint(name)} is not the checkpoint that wrote the outputs; build them anew in another folder")
    write = recorded(write, paths.progress(name), paths.checkpoint(name))
    return _run(stream.writeStream.foreachBatch(write), paths.checkpoint(name), available_now)


def lost_streams(spark: SparkSession, paths: AppPaths) -> list[str]:
    """Streams that have written outputs but whose checkpoint is gone."""
    return [name for name in ("decode", "stores", "views") if is_lost(spark, paths.progress(name), paths.checkpoint(name))]


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def decode_payloads(raw: DataFrame) -> DataFrame:
    """Decoded order records with their payload."""
    return decode_orders(raw, keep_payload=True)


def decoded_schema(spark: SparkSession):
    """Schema of decoded order records (the typed table written by :func:`run_decode`)."""
    from tidemark.sources.topics import SCHEMAS

    return decode_orders(spark.createDataFrame([], SCHEMAS["order_log"]), keep_payload=True).schema


def run_decode(spark: SparkSession, source_dir: str, paths: AppPaths, glob: str | None = None, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Decode the order topic once into a typed table (accepted rows and rejects with a reason).

    The raw payload is kept only for rejects.  Each record is written once,
    whenever its copies land; the other streams read this table instead of
    decoding again.
    """

    def decode(raw: DataFrame) -> DataFrame:
        return decode_payloads(raw).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))

    raw = read_topic_stream(spark, source_dir, "order_log", max_files, glob)
    return start_stream(raw, batch_writer(paths.out("decoded"), record_id=ORDER_ID, decode=decode), paths, "decode", available_now)


def decoded_table_stream(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The typed order table as a stream; start it once :func:`run_decode` has ended."""
    schema = decoded_schema(spark)
    return spark.readStream.schema(schema).parquet(paths.out("decoded")).select(schema.names)


def run_ingest(spark: SparkSession, source_dir: str, paths: AppPaths, glob: str | None = None, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Accepted orders and the quarantine, written per micro-batch."""
    raw = read_topic_stream(spark, source_dir, "order_log", max_files, glob)
    outputs = {
        "accepted": (lambda d: accepted(d).drop("payload", "key"), paths.out("orders")),
        "quarantine": (lambda d: rejected(d).select("part_no", "log_offset", "key", "payload", "reason"), paths.out("quarantine")),
    }
    return start_stream(raw, fanout_writer(outputs, ORDER_ID, decode_payloads), paths, "ingest", available_now)


def run_store_table(spark: SparkSession, source_dir: str, paths: AppPaths, glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Valid store changes (updates and deletions), written per micro-batch."""
    raw = read_topic_stream(spark, source_dir, "store_log", None, glob)
    outputs = {"valid": (lambda d: accepted(d).filter(F.col("key").isNotNull()), paths.out("store_changes"))}
    return start_stream(raw, fanout_writer(outputs, ORDER_ID, decode_stores), paths, "stores", available_now)


def run_views(
    spark: SparkSession,
    source_dir: str | None,
    paths: AppPaths,
    glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep all order views up to date, and one output of accepted orders per order type.

    Reads the typed table of :func:`run_decode`, and first decodes what the
    topic in ``source_dir`` has new, unless that is None.
    """
    if source_dir is not None:
        _finish(run_decode(spark, source_dir, paths, glob, max_files))
    return start_stream(decoded_table_stream(spark, paths), _view_writer(paths), paths, "views", available_now)


def _view_writer(paths: AppPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Views need few columns; only those are cached and shuffled.
        orders = accepted(batch).select(*ORDER_ID, *STORE_KEYS, "final_amount", "event_time", "ts").persist()
        timed = orders
        if batch_id > 0:
            # One row per partition, ahead of the batch, brings the time that the partition had reached.
            reached = read_totals(spark, paths.out("stream_time"), ["part_no"], _latest_time, before=batch_id)
            timed = orders.unionByName(reached.withColumn("log_offset", F.lit(-1).cast("long")), allowMissingColumns=True)
        timed = with_event_time(timed).filter("log_offset >= 0").persist()
        try:
            routed = f"{paths.out('orders_by_type')}/{BATCH_COL}={batch_id}"
            write_partitions(accepted(batch).drop("payload", "key"), routed, "order_type")
            write_totals(_totals(orders, STORE_KEYS), batch_id, paths.out("revenue_view"), STORE_KEYS, _merged)
            for name, (size, grace) in WINDOW_VIEWS.items():
                write_totals(_totals(counted_windows(timed, size, grace), WINDOW_KEYS), batch_id, paths.out(name), WINDOW_KEYS, _merged)
            times = orders.filter("event_time is not null").groupBy("part_no").agg(*_latest_time())
            write_totals(times, batch_id, paths.out("stream_time"), ["part_no"], _latest_time)
            write_totals(_totals(counted_windows(timed, HOUR, _dt.timedelta(0)), HOUR_KEYS), batch_id, paths.out("hour_totals"), HOUR_KEYS, _merged)
            _report_final_hours(spark, paths, batch_id)
        finally:
            timed.unpersist()
            orders.unpersist()

    return write


def _report_final_hours(spark: SparkSession, paths: AppPaths, batch_id: int) -> None:
    """Write the hourly totals that this batch made final, and the time up to which all hours are reported.

    An hour is final once every partition's stream time has passed its end,
    as orders of that hour then count as late wherever they land.
    """
    reached = read_totals(spark, paths.out("stream_time"), ["part_no"], _latest_time, before=batch_id + 1)
    now = reached.select(F.min("event_time").alias("until"))
    since = _reported_until(spark, paths, batch_id) if batch_id > 0 else None
    if since is not None:
        # A partition that appears later does not open reported hours again.
        now = now.select(F.greatest("until", F.lit(since)).alias("until"))
    totals = read_totals(spark, paths.out("hour_totals"), HOUR_KEYS, _merged, before=batch_id + 1)
    final = closed(totals, now.scalar())
    if since is not None:
        final = final.filter(F.col("window_end") > F.lit(since))
    batch_writer(paths.out("final_hours"))(final.drop("last_ts"), batch_id)
    batch_writer(paths.out("reported_until"))(now, batch_id)


def _reported_until(spark: SparkSession, paths: AppPaths, batches: int) -> _dt.datetime | None:
    return read_batches(spark, paths.out("reported_until")).filter(F.col(BATCH_COL) == batches - 1).agg(F.max("until")).first()[0]


def _totals(orders: DataFrame, keys: list[str]) -> DataFrame:
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("final_amount").alias("revenue"),
        F.max("ts").alias("last_ts"),
    )


def _merged() -> list[Column]:
    """Totals of several batches as one."""
    return [
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.max("last_ts").alias("last_ts"),
    ]


def _latest_time() -> list[Column]:
    return [F.max("event_time").alias("event_time")]


# ---------------------------------------------------------------- readers of the outputs

def whole_batches(spark: SparkSession, paths: AppPaths, name: str) -> int:
    """The number of batches that a stream has written whole; readers look at no others."""
    return Records(spark, paths.progress(name)).last() + 1


def _records(spark: SparkSession, paths: AppPaths, name: str, stream: str) -> DataFrame:
    return read_batches(spark, paths.out(name)).filter(F.col(BATCH_COL) < whole_batches(spark, paths, stream)).drop(BATCH_COL)


def _view(spark: SparkSession, paths: AppPaths, name: str, keys: list[str]) -> DataFrame:
    return read_totals(spark, paths.out(name), keys, _merged, before=whole_batches(spark, paths, "views"))


def read_orders(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """Accepted orders of the typed table."""
    return accepted(_records(spark, paths, "decoded", "decode")).drop("payload", "key")


def read_quarantine(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """Rejected order records with their raw payload and reason."""
    d = _records(spark, paths, "decoded", "decode")
    return d.filter(F.col("reason").isNotNull()).select("part_no", "log_offset", "key", "payload", "reason")


def read_revenue_view(spark: SparkSession, paths: AppPaths) -> DataFrame:
    return _view(spark, paths, "revenue_view", STORE_KEYS).drop("last_ts")


def read_count_view(spark: SparkSession, paths: AppPaths) -> DataFrame:
    return read_revenue_view(spark, paths).select("order_type", "location_id", "order_count")


def read_window_view(spark: SparkSession, paths: AppPaths, name: str) -> DataFrame:
    """Count and revenue per store and window, open windows included."""
    return _view(spark, paths, name, WINDOW_KEYS).drop("last_ts")


def read_closed_windows(spark: SparkSession, paths: AppPaths, name: str) -> DataFrame:
    """The rows of a window view that no later order can change."""
    final_time = max_time(_records(spark, paths, "stream_time", "views"), "event_time")
    return closed(read_window_view(spark, paths, name), final_time, WINDOW_VIEWS[name][1])


def read_final_hours(spark: SparkSession, paths: AppPaths, ended: bool = False) -> DataFrame:
    """Hourly totals per store as reported, each once, when the hour was final.

    ``ended`` says that no more orders will come: then the hours that ended
    before the latest order are final too, though some partition is behind them.
    """
    columns = [*HOUR_KEYS, "order_count", "revenue"]
    reported = _records(spark, paths, "final_hours", "views").select(columns)
    if not ended:
        return reported
    since = _reported_until(spark, paths, whole_batches(spark, paths, "views"))
    last = max_time(_records(spark, paths, "stream_time", "views"), "event_time")
    rest = closed(_view(spark, paths, "hour_totals", HOUR_KEYS), last)
    rest = rest if since is None else rest.filter(F.col("window_end") > F.lit(since))
    return reported.unionByName(rest.select(columns))


def read_store_changes(spark: SparkSession, paths: AppPaths) -> DataFrame:
    return _records(spark, paths, "store_changes", "stores")


def read_store_window_revenue(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """15 s window totals with the store details current at the window's last order."""
    totals = _view(spark, paths, "window_revenue_view", WINDOW_KEYS)
    details = ["address_line1", "city", "state", "zip", "contact_num"]
    return asof_lookup(totals, read_store_changes(spark, paths), "location_id", "last_ts", details).drop("last_ts")


def read_store_snapshot(spark: SparkSession, paths: AppPaths) -> DataFrame:
    return snapshot(read_store_changes(spark, paths)).select(F.col("key").alias("location_id"), *STORE_FIELDS)


def read_store_revenue(spark: SparkSession, paths: AppPaths) -> DataFrame:
    return read_revenue_view(spark, paths).join(read_store_snapshot(spark, paths), "location_id").select(
        "order_type", "location_id", "order_count", "revenue", *STORE_FIELDS
    )


# ---------------------------------------------------------------- the application

def run_order_application(spark: SparkSession, source_dir: str, paths: AppPaths, glob: dict[str, str] | None = None, max_files: int | None = None) -> None:
    """Run every stream of the order application until the available input is processed.

    The order topic is decoded once into the typed table (accepted orders and
    quarantine); the count, revenue and window views stream from that table.
    Restarting with the same ``paths`` continues from the checkpoints.
    """
    og = (glob or {}).get("order_log")
    sg = (glob or {}).get("store_log")
    first = [run_store_table(spark, source_dir, paths, sg), run_decode(spark, source_dir, paths, og, max_files)]
    for q in first:
        _finish(q)
    _finish(run_views(spark, None, paths))
