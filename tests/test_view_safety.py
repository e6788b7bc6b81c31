"""Stored order views stay right while they are read, written, or after their saved progress is lost."""

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tidemark.plans import orders, queries, streams
from tidemark.sources.topics import read_topic
from tidemark.streaming import jobs as J
from tidemark.streaming.progress import LostProgress, Records


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def landing(spark, sf0001):
    """The first half of the order topic, landed in a folder of its own, and a function that lands the rest."""
    folder = tempfile.mkdtemp(prefix="tidemark-safety-")
    raw = read_topic(spark, sf0001, "order_log")
    half = F.col("log_offset") * 2 <= raw.select(F.max("log_offset")).scalar()
    raw.filter(half).write.parquet(f"{folder}/order_log.parquet")
    return folder, lambda: raw.filter(~half).write.mode("append").parquet(f"{folder}/order_log.parquet")


def test_readers_run_side_by_side_and_start_no_stream(spark, landing):
    folder, land_rest = landing
    read = [queries.counts_all_types, queries.revenue_all_types, queries.window_counts_all_types]
    want = [_rows(query(spark, folder)) for query in read]
    land_rest()
    with ThreadPoolExecutor(len(read)) as pool:
        assert list(pool.map(lambda query: _rows(query(spark, folder)), read)) == want
    streams.materialize_order_views(spark, folder)
    assert _rows(queries.counts_all_types(spark, folder)) == _rows(orders.counts_all_types(orders.count_view(spark, folder))) != want[0]


@pytest.mark.parametrize("lost", ["views", "decode"])
def test_lost_checkpoints_lead_to_a_rebuild(spark, landing, monkeypatch, lost):
    folder, land_rest = landing
    streams.materialize_order_views(spark, folder)
    old = streams.deployment(spark, folder)
    where = J.AppPaths.checkpoint
    monkeypatch.setattr(J.AppPaths, "checkpoint", lambda paths, name: where(paths, name) + ("-gone" if paths == old and name == lost else ""))
    land_rest()
    with pytest.raises(LostProgress):
        J._finish(J.run_views(spark, folder, old))
    for _ in range(2):
        assert _rows(streams.materialize_order_views(spark, folder)) == _rows(orders.count_view(spark, folder))
    assert streams.deployment(spark, folder) != old
    want = orders.window_count_view(spark, folder)
    assert _rows(J.read_window_view(spark, streams.deployment(spark, folder), "window_count_view").select(want.columns)) == _rows(want)


def test_half_written_batches_are_not_read(spark, landing):
    folder, _ = landing
    want = _rows(streams.materialize_order_views(spark, folder))
    paths = streams.deployment(spark, folder)
    # Made up: a batch that a stream wrote in part before it was stopped.
    spark.read.parquet(f"{paths.out('revenue_view')}/batch_id=0").write.parquet(f"{paths.out('revenue_view')}/batch_id=1")
    assert _rows(J.read_count_view(spark, paths)) == want


def test_records(spark):
    records = Records(spark, tempfile.mkdtemp(prefix="tidemark-records-"))
    assert records.last() == -1 and records.latest() is None
    for n in range(12):
        records.add(n, {"n": n})
        assert records.last() == n and records.latest() == {"n": n}
