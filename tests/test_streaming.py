"""Streaming jobs give the batch results, also when stopped and restarted between landings."""

import tempfile

from pyspark.sql import functions as F

from tidemark.plans import orders, streams
from tidemark.sources.topics import read_topic
from tidemark.streaming import jobs as J


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_order_application_equals_batch(spark, sf001):
    got = streams.orders_application(spark, sf001)
    cols = ["order_type", "location_id", "order_count", "revenue", "city", "contact_num"]
    assert _rows(got, cols) == _rows(orders.store_revenue(spark, sf001), cols)
    paths = streams.deployment(spark, sf001)
    _side_outputs_equal_batch(spark, sf001, paths)
    # A second start finds nothing new and changes nothing.
    streams.orders_application(spark, sf001)
    _side_outputs_equal_batch(spark, sf001, paths)


def _side_outputs_equal_batch(spark, sf001, paths):
    pairs = [
        (J.read_closed_windows(spark, paths, "window_count_view"), orders.store_window_counts_grace(spark, sf001)),
        (J.read_store_window_revenue(spark, paths), orders.store_window_revenue(spark, sf001)),
        (J.read_window_view(spark, paths, "window_count_view"), orders.window_count_view(spark, sf001)),
        (J.read_window_view(spark, paths, "window_revenue_view"), orders.window_revenue_view(spark, sf001)),
        (J.read_count_view(spark, paths), orders.count_view(spark, sf001)),
        (spark.read.parquet(paths.out("orders_by_type")), orders.ingest_orders(spark, sf001)),
    ]
    for got, want in pairs:
        assert _rows(got, want.columns) == _rows(want, want.columns)


def test_views_survive_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="tidemark-restart-")
    landing = f"{base}/landing"
    paths = J.AppPaths(f"{base}/app")
    raw = read_topic(spark, sf001, "order_log")
    # Land in arrival order: the first half of every partition's offsets, then the rest.
    top = raw.select(F.max("log_offset")).scalar()
    half = F.col("log_offset") * 2 <= top
    raw.filter(half).write.parquet(landing)
    J._finish(J.run_views(spark, landing, paths, glob="*.parquet", max_files=1))
    first = J.read_revenue_view(spark, paths).count()
    raw.filter(~half).write.mode("append").parquet(landing)
    J._finish(J.run_views(spark, landing, paths, glob="*.parquet", max_files=1))
    # A third start with nothing new must not change the view.
    J._finish(J.run_views(spark, landing, paths, glob="*.parquet", max_files=1))
    cols = ["order_type", "location_id", "order_count", "revenue"]
    assert first > 0
    assert _rows(J.read_revenue_view(spark, paths), cols) == _rows(orders.revenue_view(spark, sf001), cols)
    for name, want in (("window_count_view", orders.window_count_view), ("window_revenue_view", orders.window_revenue_view)):
        want = want(spark, sf001)
        assert _rows(J.read_window_view(spark, paths, name), want.columns) == _rows(want, want.columns)


def _land_halves(spark, source, topic):
    """A folder with the first half of every partition's records, and a function that lands the rest."""
    base = tempfile.mkdtemp(prefix="tidemark-halves-")
    raw = read_topic(spark, source, topic)
    half = F.col("log_offset") * 2 <= raw.select(F.max("log_offset")).scalar()
    raw.filter(half).write.parquet(f"{base}/{topic}-1.parquet")
    return base, lambda: raw.filter(~half).write.parquet(f"{base}/{topic}-2.parquet")


def test_keyed_state_survives_restart(spark, sf0001):
    """Snapshots and totals equal the batch ones; snapshots written before the stop stay as they are."""
    from tidemark.plans import purchases
    from tidemark.streaming import stateful

    def rows(df):
        return {(*row[:-1], round(row[-1], 6)) for row in df.collect()}

    landing, land_rest = _land_halves(spark, sf0001, "electronic_orders")
    paths = J.AppPaths(f"{landing}-app")
    J._finish(stateful.run_price_snapshots(spark, landing, paths))
    first = rows(stateful.read_snapshots(spark, paths))
    land_rest()
    for _ in range(2):  # the second start finds nothing new
        J._finish(stateful.run_price_snapshots(spark, landing, paths))
    want = purchases.processor_price_snapshots(spark, sf0001)
    assert stateful.read_snapshots(spark, paths).count() == want.count() and first < rows(want) == rows(stateful.read_snapshots(spark, paths))
    assert rows(stateful.read_partition_totals(spark, paths)) == rows(purchases.keyed_state_total(spark, sf0001))


def test_hours_are_reported_once_when_final(spark, sf0001):
    landing, land_rest = _land_halves(spark, sf0001, "order_log")
    paths = J.AppPaths(f"{landing}-app")
    J._finish(J.run_views(spark, landing, paths))
    want = orders.suppress_until_close(spark, sf0001)
    everything = _rows(want, want.columns)
    first = _rows(J.read_final_hours(spark, paths), want.columns)
    assert first and set(first) < set(everything)
    land_rest()
    J._finish(J.run_views(spark, landing, paths))
    reported = _rows(J.read_final_hours(spark, paths), want.columns)
    assert len(set(reported)) == len(reported) > len(first) and set(first) < set(reported) <= set(everything)
    assert _rows(J.read_final_hours(spark, paths, ended=True), want.columns) == everything


def test_streamed_pairs_equal_batch_in_any_landing_order(spark, sf0001):
    """The later half of one topic lands first, days before its partners."""
    from tidemark.plans import purchases
    from tidemark.streaming import pairing

    base = tempfile.mkdtemp(prefix="tidemark-pairs-")
    read_topic(spark, sf0001, "user_profiles").write.parquet(f"{base}/user_profiles.parquet")
    paths = J.AppPaths(f"{base}/app")
    for later in (True, False):
        for topic in ("electronic_orders", "appliance_orders"):
            raw = read_topic(spark, sf0001, topic)
            half = F.col("log_offset") * 2 > raw.select(F.max("log_offset")).scalar()
            part = half if later == (topic == "electronic_orders") else ~half
            raw.filter(part).write.parquet(f"{base}/{topic}-{later}.parquet")
        J._finish(pairing.run_combined_orders(spark, base, paths))
    cols = ["appliance_part_no", "appliance_log_offset", "electronic_part_no", "electronic_log_offset",
            "user_id", "appliance_order_id", "appliance_id", "electronic_order_id", "user_name"]
    want = _rows(purchases.combined_orders(spark, sf0001), cols)
    assert want and _rows(pairing.read_combined(spark, paths), cols) == want


def test_streamed_ingest_equals_batch(spark, sf001):
    from tidemark.plans import messages, purchases
    from tidemark.session import run_dir
    from tidemark.streaming import ingest
    from tidemark.streaming.sinks import read_batches

    d = run_dir(spark, "ingest-test")
    ingest.run_uppercase_messages(spark, sf001, f"{d}/msg", f"{d}/msg_bad", f"{d}/ck1").awaitTermination()
    got = read_batches(spark, f"{d}/msg")
    want = messages.uppercase_messages_json(spark, sf001)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    bad = read_batches(spark, f"{d}/msg_bad").drop("batch_id")
    assert _rows(bad, ["source_topic", "part_no", "log_offset", "reason"]) == _rows(
        messages.message_rejects(spark, sf001), ["source_topic", "part_no", "log_offset", "reason"])
    ingest.run_electronic_ingest(spark, sf001, f"{d}/el", f"{d}/el_bad", f"{d}/ck2").awaitTermination()
    got = read_batches(spark, f"{d}/el").drop("batch_id")
    want = purchases.ingest_electronic_orders(spark, sf001)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    assert read_batches(spark, f"{d}/el_bad").filter("reason like 'missing:%'").count() == purchases.electronic_rejects(spark, sf001).count()


def test_no_record_is_lost_or_repeated_over_many_files(spark, sf001):
    """Eight partitions land in eight files, newest first, and a copy of old records lands days later."""
    base = tempfile.mkdtemp(prefix="tidemark-files-")
    raw = read_topic(spark, sf001, "order_log").withColumn("part_no", F.pmod(F.xxhash64("ts", "log_offset"), F.lit(8)).cast("int"))
    raw = raw.dropDuplicates(["part_no", "log_offset"])
    raw.write.parquet(f"{base}/all")
    raw = spark.read.parquet(f"{base}/all")
    for part in range(7, -1, -1):
        raw.filter(F.col("part_no") == part).coalesce(1).write.mode("append").parquet(f"{base}/in/order_log.parquet")
    cols = ["part_no", "log_offset", "key", "payload", "ts"]
    streams.run_stream_sink(spark, f"{base}/in", f"{base}/out", f"{base}/checkpoint", max_files=1)
    assert _rows(streams.read_sink(spark, f"{base}/out"), cols) == _rows(raw, cols)
    raw.orderBy("ts").limit(500).write.mode("append").parquet(f"{base}/in/order_log.parquet")
    streams.run_stream_sink(spark, f"{base}/in", f"{base}/out", f"{base}/checkpoint", max_files=1)
    assert _rows(streams.read_sink(spark, f"{base}/out"), cols) == _rows(raw, cols)


def test_impossible_dates_are_rejected(spark):
    from tidemark.sources.decode import decode_orders

    order = '{"orderId": 1, "locationId": "s", "finalAmount": 1.5, "orderType": "GENERAL", "orderedDateTime": "2026-02-%sT10:00:00"}'
    rows = [(0, i, "k", order % day) for i, day in enumerate(("28", "30"))]
    raw = spark.createDataFrame(rows, "part_no int, log_offset long, key string, payload string").withColumn("ts", F.timestamp_seconds(F.lit(0)))
    assert [r.reason for r in decode_orders(raw).orderBy("log_offset").collect()] == [None, "invalid_field"]


def test_table_join_follows_changes_in_any_landing_order(spark, sf0001):
    from tidemark.plans import words
    from tidemark.streaming import tables

    base = tempfile.mkdtemp(prefix="tidemark-join-")
    paths = J.AppPaths(f"{base}/app")
    raw = read_topic(spark, sf0001, "word_log")
    for part in (1, 2, 0):
        raw.filter(F.pmod(F.xxhash64("topic", "log_offset"), F.lit(3)) == part).write.parquet(f"{base}/word_log-{part}.parquet")
        J._finish(tables.run_table_join(spark, base, paths))
    want = words.table_table_join_changelog(spark, sf0001)
    assert _rows(tables.read_join_changes(spark, paths), want.columns) == _rows(want, want.columns) != []


def test_stream_from_the_latest_offset(spark, sf0001):
    landing, land_rest = _land_halves(spark, sf0001, "order_log")
    before = read_topic(spark, sf0001, "order_log").join(spark.read.parquet(f"{landing}/order_log-1.parquet"), streams.ORDER_ID, "left_anti").dropDuplicates(streams.ORDER_ID)
    out = f"{landing}-out", f"{landing}-checkpoint"
    streams.run_from_latest(spark, landing, *out)
    assert streams.read_sink(spark, out[0]).count() == 0
    land_rest()
    for _ in range(2):
        streams.run_from_latest(spark, landing, *out)
    cols = ["part_no", "log_offset", "key", "payload", "ts"]
    assert _rows(streams.read_sink(spark, out[0]), cols) == _rows(before, cols) != []
