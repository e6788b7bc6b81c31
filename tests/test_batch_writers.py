"""Batches are written without moving or sorting more than their identities and totals."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.plans.purchases import price_snapshots
from tidemark.streaming import jobs as J
from tidemark.streaming.sinks import batch_writer, fanout_writer, read_batches, write_new

RECORD_ID = ["part_no", "log_offset"]


def _records(spark, offsets, tasks=3):
    rows = [(0, n, f"text {n}") for n in offsets]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, tasks), "part_no int, log_offset long, payload string")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _written(spark, folder):
    return sorted(tuple(r) for r in read_batches(spark, folder).select("log_offset", "payload", "batch_id").collect())


def test_records_are_written_by_the_tasks_that_read_them(spark):
    out = tempfile.mkdtemp(prefix="tidemark-test-")
    batch_writer(out, record_id=RECORD_ID)(_records(spark, range(9)), 0)
    assert len([f for f in os.listdir(f"{out}/batch_id=0") if f.endswith(".parquet")]) == 3
    assert len(_written(spark, out)) == 9


def test_copies_are_written_once_within_and_across_batches(spark):
    want = [(n, f"text {n}", 0) for n in range(4)] + [(n, f"text {n}", 1) for n in range(4, 7)]
    for max_rows in (100, 0):
        out = tempfile.mkdtemp(prefix="tidemark-test-")
        for batch_id, offsets in enumerate([[0, 1, 1, 2, 3, 3, 3], [6, 2, 4, 4, 3, 3, 5]]):
            write_new(_records(spark, offsets), batch_id, RECORD_ID, [out], lambda d: d.write.parquet(f"{out}/batch_id={batch_id}"), max_rows=max_rows)
        assert _written(spark, out) == want


def test_outputs_of_a_batch_take_their_share_of_one_decoded_table(spark):
    base = tempfile.mkdtemp(prefix="tidemark-test-")
    parts = {"even": (lambda d: d.filter("n % 2 = 0"), f"{base}/even"), "odd": (lambda d: d.filter("n % 2 = 1"), f"{base}/odd")}
    write = fanout_writer(parts, RECORD_ID, lambda d: d.withColumn("n", F.col("log_offset")))
    write(_records(spark, [0, 1, 1, 2]), 0)
    write(_records(spark, [1, 2, 3, 4]), 1)
    assert [n for n, *_ in _written(spark, f"{base}/even")] == [0, 2, 4]
    assert [n for n, *_ in _written(spark, f"{base}/odd")] == [1, 3]


def test_view_totals_need_no_sort(spark):
    orders = spark.createDataFrame([], "part_no int, log_offset long, order_type string, location_id string, final_amount decimal(18,2), ts timestamp")
    assert "Sort" not in _plan(J._totals(orders, J.STORE_KEYS))


def test_snapshot_rows_are_not_sorted_once_they_are_spread_over_ticks(spark):
    start = dt.datetime(2026, 5, 5, tzinfo=dt.timezone.utc)
    rows = [(0, n, "ab"[n % 2], float(n), start + dt.timedelta(minutes=n)) for n in range(4)]
    snapshots = price_snapshots(spark.createDataFrame(rows, "part_no int, log_offset long, key string, price double, ts timestamp"))
    above = _plan(snapshots).split("Generate", 1)[0]
    assert "Sort" not in above and "Window" not in above
    got = sorted((r.tick_time.minute, r.key, r.total) for r in snapshots.collect())
    assert got == [(0, "a", 0.0), (1, "a", 0.0), (1, "b", 1.0), (2, "a", 2.0), (2, "b", 1.0), (3, "a", 2.0), (3, "b", 4.0)]
