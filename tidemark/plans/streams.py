"""Jobs that run as Structured Streaming queries and return what they wrote.

Each job runs its streams until the available input is processed
(``availableNow``) under the session's shared checkpoint folder, then reads its
outputs back.  The order application keeps its views per input folder: a later
start, also in another session with the same shared folder, takes in only files
that have landed since.  Landed files must not be changed in place.  Queries
read the stored views while a start is under way; they start no stream.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir, shared_dir
from tidemark.sources.decode import accepted
from tidemark.sources.topics import SCHEMAS, read_topic_stream
from tidemark.streaming import jobs as J
from tidemark.streaming.progress import Records
from tidemark.streaming.sinks import batch_writer, fanout_writer, read_batches

ORDER_ID = ["part_no", "log_offset"]


def run_stream_sink(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, glob: str | None = None, max_files: int | None = None) -> None:
    """Copy the order topic's distinct records to ``out_dir``, exactly once per record."""
    src = read_topic_stream(spark, source_dir, "order_log", max_files, glob)
    q = src.writeStream.foreachBatch(batch_writer(out_dir, record_id=ORDER_ID)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    J._finish(q)


def run_from_latest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, max_files: int | None = None) -> None:
    """Copy the order records that land after the first start, each once, also across restarts.

    The first start notes the highest offset of every partition beside the
    checkpoint.  Only records beyond it count, in that run and in all later ones.
    """
    notes = Records(spark, f"{checkpoint.rstrip('/')}-start")
    if notes.last() < 0:
        landed = spark.read.schema(SCHEMAS["order_log"]).option("pathGlobFilter", "*.parquet").parquet(f"{source_dir.rstrip('/')}/order_log*.parquet")
        highest = landed.groupBy("part_no").agg(F.max("log_offset").alias("log_offset")).collect()  # one row for each partition
        notes.add(0, {str(row.part_no): row.log_offset for row in highest})
    start = notes.latest()
    write = batch_writer(out_dir, record_id=ORDER_ID)
    before = F.create_map(*[F.lit(x) for part, offset in start.items() for x in (int(part), offset)]) if start else None

    def write_later(batch: DataFrame, batch_id: int) -> None:
        later = F.lit(True) if before is None else F.col("log_offset") > F.coalesce(F.try_element_at(before, F.col("part_no")), F.lit(-1))
        write(batch.filter(later), batch_id)

    records = read_topic_stream(spark, source_dir, "order_log", max_files)
    J._finish(J._run(records.writeStream.foreachBatch(write_later), checkpoint))


def read_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records as :func:`run_stream_sink` wrote them."""
    return read_batches(spark, out_dir).select("part_no", "log_offset", "key", "payload", "ts")


def stream_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order topic read as a stream (declared schema, earliest offset), as landed records."""
    base = run_dir(spark, "stream-source")
    run_stream_sink(spark, base_dir, f"{base}/out", f"{base}/checkpoint")
    return read_sink(spark, f"{base}/out")


# One job of this process at a time writes the views.
_WRITING = threading.Lock()


def _application_folder(spark: SparkSession, base_dir: str) -> str:
    return f"{shared_dir(spark)}/order-views-{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}"


def deployment(spark: SparkSession, base_dir: str) -> J.AppPaths | None:
    """The folders that readers of the order views of ``base_dir`` look at, if there are views yet."""
    base = _application_folder(spark, base_dir)
    state = Records(spark, f"{base}/folders").latest()
    return J.AppPaths(f"{base}/{state['read']}") if state and state["read"] else None


def _keep_up(spark: SparkSession, base_dir: str, run: Callable[[J.AppPaths], None]) -> J.AppPaths:
    """Let ``run`` take in what has landed since the last start, and return the folders it wrote to.

    If a checkpoint of the stored views is gone, ``run`` gets a new folder and
    builds everything anew.  Readers stay with the old views until that is
    done.  A build that was interrupted goes on where it stopped.
    """
    base = _application_folder(spark, base_dir)
    with _WRITING:
        folders = Records(spark, f"{base}/folders")
        state = folders.latest() or {"read": None, "write": None}
        if not state["write"] or J.lost_streams(spark, J.AppPaths(f"{base}/{state['write']}")):
            state = {"read": state["read"], "write": uuid.uuid4().hex[:12]}
            folders.add(folders.last() + 1, state)
        paths = J.AppPaths(f"{base}/{state['write']}")
        run(paths)
        if state["read"] != state["write"]:
            folders.add(folders.last() + 1, {"read": state["write"], "write": state["write"]})
    return paths


def update_order_views(spark: SparkSession, base_dir: str) -> J.AppPaths:
    """Bring the stored order views up to date with what has landed in ``base_dir``."""
    return _keep_up(spark, base_dir, lambda paths: J._finish(J.run_views(spark, base_dir, paths)))


def order_views(spark: SparkSession, base_dir: str) -> J.AppPaths:
    """The stored order views as they are, for readers; only if there are none yet are they built."""
    return deployment(spark, base_dir) or update_order_views(spark, base_dir)


def materialize_order_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the count, revenue and window views up to date as streams; return the count view."""
    return J.read_count_view(spark, update_order_views(spark, base_dir))


def orders_application(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole order application as streams; return store revenue with store details."""
    paths = _keep_up(spark, base_dir, lambda paths: J.run_order_application(spark, base_dir, paths))
    return J.read_store_revenue(spark, paths)


def window_revenue_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count and revenue per order type, store and 15 s window, once the window has closed."""
    return J.read_closed_windows(spark, order_views(spark, base_dir), "window_revenue_view")


def rebuild_views(spark: SparkSession, source_dir: str, lost: J.AppPaths, glob: str | None = None, max_files: int | None = None) -> J.AppPaths:
    """Build all order views anew from the earliest offset after the saved progress in ``lost`` is gone.

    The new views stand in a folder of their own, so nothing is added to what
    remains of the old ones.  Start the streams on the returned folders to go on.
    """
    paths = J.AppPaths(f"{lost.base}/rebuilt-{uuid.uuid4().hex[:12]}")
    J._finish(J.run_views(spark, source_dir, paths, glob, max_files))
    return paths


def run_first_sends(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, glob: str | None = None, max_files: int | None = None) -> None:
    """Write every accepted order record once, with a digest of its payload."""

    def sends(decoded: DataFrame) -> DataFrame:
        return accepted(decoded).withColumn("digest", F.sha2("payload", 256)).drop("payload")

    write = fanout_writer({"accepted": (sends, out_dir)}, ORDER_ID, J.decode_payloads)
    raw = read_topic_stream(spark, source_dir, "order_log", max_files, glob)
    J._finish(J._run(raw.writeStream.foreachBatch(write), checkpoint))


def read_first_sends(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per order that a producer sent, from its first record; ``resends`` counts the others.

    Records are the same send if partition, key and payload agree, however
    late the repeat came.
    """
    records = read_batches(spark, out_dir)
    cols = ["log_offset", "order_id", "location_id", "final_amount", "order_type", "line_items", "event_time", "ts"]
    first = F.min_by(F.struct(*cols), "log_offset").alias("first")
    sends = records.groupBy("part_no", "key", "digest").agg(first, (F.count("*") - 1).alias("resends"))
    return sends.select("part_no", "first.*", "resends")


def deduplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders without those that their producer sent again."""
    base = run_dir(spark, "first-sends")
    run_first_sends(spark, base_dir, f"{base}/out", f"{base}/checkpoint")
    return read_first_sends(spark, f"{base}/out").drop("resends")
