"""Order jobs on small topics, made up for these tests, with answers worked out by hand."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.plans import orders, queries, streams
from tidemark.sources.topics import SCHEMAS
from tidemark.streaming.sinks import WHOLE_EVERY, read_batches, read_totals, write_totals

TS = dt.datetime(2026, 3, 1, 12)


def order(store, amount, second, kind="GENERAL", number=1):
    time = f"2026-03-01T06:00:{second:02d}"
    return json.dumps({"orderId": number, "locationId": store, "finalAmount": amount, "orderType": kind, "orderedDateTime": time})


@pytest.fixture(scope="module")
def topics(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-small-")
    sent = [
        (0, 0, "a", order("north", 10.5, 1), TS),
        (0, 1, "b", order("north", 2, 14), TS),
        (0, 2, "a", order("north", 10.5, 1), TS + dt.timedelta(days=9)),  # sent again, days later
        (0, 3, "a", order("south", 4, 16, "RESTAURANT"), TS),
        (0, 4, "b", order("north", 7, 3), TS),  # its window has closed
        (0, 5, None, order("north ", 1, 31), TS),
        (0, 6, None, order("north ", 1, 31), TS),
        (1, 0, "a", order("north", 10.5, 1), TS),  # the same text in another partition
        (1, 1, "c", "{", TS),
    ]
    stores = [
        (0, 0, "north", '{"address": {"city": "Oslo"}, "contactNum": "1"}', TS),
        (0, 1, "south", '{"address": null}', TS),
        (0, 2, "south", None, TS + dt.timedelta(seconds=1)),
        (0, 3, "south", '{"address": "text"}', TS + dt.timedelta(seconds=2)),
        (0, 4, None, "", TS),
        (0, 5, "x", "null", TS),
        (0, 5, "x", "null", TS),  # landed twice
        (1, 0, "north", '{"contactNum": "2"}', TS),
    ]
    for name, rows in (("order_log", sent), ("store_log", stores)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_orders_sent_again_count_once(spark, topics):
    got = streams.deduplicate_orders(spark, topics)
    assert rows(got, "part_no", "log_offset") == [(0, 0), (0, 1), (0, 3), (0, 4), (0, 5), (1, 0)]
    assert got.columns == orders.ingest_orders(spark, topics).columns


def test_orders_without_a_live_store(spark, topics):
    got = orders.revenue_without_store(spark, topics)
    assert rows(got, "order_type", "location_id", "reason", "order_count", "revenue") == [
        ("GENERAL", "north ", "unknown", 2, Decimal("2.00")),
        ("RESTAURANT", "south", "deleted", 1, Decimal("4.00")),
    ]


def test_skipped_store_payloads(spark, topics):
    assert rows(orders.store_snapshot_skipped(spark, topics), "part_no", "skipped") == [(0, 3), (1, 0)]


def test_final_window_revenue(spark, topics):
    """The order of second 3 comes after its window has closed; the window from second 30 on is still open."""
    got = streams.window_revenue_final(spark, topics)
    start = F.date_format("window_start", "ss").alias("start")
    assert rows(got, "order_type", "location_id", start, "order_count", "revenue") == [
        ("GENERAL", "north", "00", 4, Decimal("33.50")),
        ("RESTAURANT", "south", "15", 1, Decimal("4.00")),
    ]


def test_view_queries_push_their_filters_to_the_stored_view(spark, topics):
    found = queries.count_by_location(spark, topics)
    plan = found._jdf.queryExecution().toString()
    assert found.inputFiles() and all("/revenue_view/" in file for file in found.inputFiles())
    assert "EqualTo(location_id," in plan.split("PushedFilters: ")[-1]


def test_totals_of_many_batches(spark):
    """Every so often a batch takes in all earlier ones, and readers start there."""
    out = tempfile.mkdtemp(prefix="tidemark-totals-")
    merged = lambda: [F.sum("n").alias("n")]
    last = WHOLE_EVERY + 1
    for batch in [*range(last), last - 1, last]:  # one batch is replayed
        write_totals(spark.createDataFrame([("a", 1), (f"k{batch}", 1)], "k string, n long"), batch, out, ["k"], merged)
    assert dict(rows(read_totals(spark, out, ["k"], merged), "k", "n")) == {"a": last + 1, **{f"k{b}": 1 for b in range(last + 1)}}
    assert read_batches(spark, out).filter(F.col("batch_id") == WHOLE_EVERY).count() == WHOLE_EVERY + 2
