"""The retail order application: decode orders, route by type, count and sum per
store, window by event time, enrich with store details, and serve views.

Inputs are two landed topics: ``order_log`` (JSON orders keyed by order id) and
``store_log`` (the store table's changelog; a null payload closes a store).
Every job here is a function ``(spark, base_dir, ...) -> DataFrame`` whose
plan Spark optimises as a whole; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import wall_clock_in_zone
from tidemark.operators import windows as W
from tidemark.operators.joins import asof_lookup, replicated_lookup
from tidemark.operators.scan import Spec, offset_block, running
from tidemark.operators.tables import latest_per_key, snapshot
from tidemark.sources.decode import STORE_FIELDS, accepted, decode_orders, decode_stores, rejected
from tidemark.sources.topics import decode_distinct, distinct_records, read_topic

ORDER_ID = ["part_no", "log_offset"]
ORDER_TYPE_BY_NAME = {"general_orders": "GENERAL", "restaurant_orders": "RESTAURANT"}

COUNT_WINDOW = _dt.timedelta(seconds=60)
COUNT_GRACE = _dt.timedelta(seconds=15)
REVENUE_WINDOW = _dt.timedelta(seconds=15)
HOUR = _dt.timedelta(hours=1)


def order_type_for(name: str) -> str:
    """Map a query's type name (general_orders, restaurant_orders) to the order type."""
    try:
        return ORDER_TYPE_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown order type {name!r}; expected one of {sorted(ORDER_TYPE_BY_NAME)}") from None


# ---------------------------------------------------------------- ingest

def decoded_orders(spark: SparkSession, base_dir: str, keep_payload: bool = False) -> DataFrame:
    """Every distinct order record, decoded, with ``reason`` null when accepted.

    Decoding happens before the de-duplicating shuffle so that only typed,
    pruned columns cross the network, never the raw payloads.
    """
    raw = read_topic(spark, base_dir, "order_log")
    return decode_distinct(raw, lambda df: decode_orders(df, keep_payload), ORDER_ID)


def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders: typed, both field spellings merged, event time in UTC."""
    return accepted(decoded_orders(spark, base_dir)).select(
        "part_no", "log_offset", "order_id", "location_id", "final_amount", "order_type", "line_items", "event_time", "ts"
    )


def order_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: distinct records that fail decoding, with the raw record and reason."""
    return rejected(decoded_orders(spark, base_dir, keep_payload=True)).select(
        "part_no", "log_offset", "key", "payload", "reason"
    )


def stream_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order topic as keyed records in the common envelope (payload not decoded)."""
    return distinct_records(read_topic(spark, base_dir, "order_log"), ORDER_ID)


# ---------------------------------------------------------------- stores

def store_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid store-table changes with a key: updates and deletions (invalid payloads skipped)."""
    d = decode_distinct(read_topic(spark, base_dir, "store_log"), decode_stores, ORDER_ID)
    return d.filter(F.col("key").isNotNull() & F.col("reason").isNull()).drop("reason")


def store_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store table now: the latest valid value per store, deletions applied."""
    snap = snapshot(store_changes(spark, base_dir))
    return snap.select(F.col("key").alias("location_id"), *STORE_FIELDS)


def store_snapshot_skipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many payloads of each partition the store table had to skip as undecodable."""
    stores = decode_distinct(read_topic(spark, base_dir, "store_log"), decode_stores, ORDER_ID)
    return stores.groupBy("part_no").agg(F.count("reason").alias("skipped"))


def store_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of the store table as an event, in table order."""
    return store_changes(spark, base_dir).select(
        "part_no", "log_offset", F.col("key").alias("location_id"), "deleted", "city", "state", "zip", "ts"
    )


def store_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a store was open with the same details; the last one of a live store has no end.

    Of several changes at one instant the last counts.  An update that changes
    nothing starts no period, a store that opens again does.
    """
    last = F.max_by(F.struct("deleted", *STORE_FIELDS), F.struct("part_no", "log_offset")).alias("now")
    changes = store_changes(spark, base_dir).groupBy("key", "ts").agg(last)
    order = Window.partitionBy("key").orderBy("ts")
    changes = changes.withColumn("before", F.lag("now").over(order))
    opened = ~F.col("now.deleted") & ~F.col("now").eqNullSafe(F.col("before"))
    closed = F.col("now.deleted") & ~F.coalesce(F.col("before.deleted"), F.lit(True))
    periods = changes.filter(opened | closed).withColumn("valid_to", F.lead("ts").over(order))
    return periods.filter(~F.col("now.deleted")).select(
        F.col("key").alias("location_id"), F.col("ts").alias("valid_from"), "valid_to", *[f"now.{c}" for c in STORE_FIELDS]
    )


def table_filter(spark: SparkSession, base_dir: str, state: str = "TX") -> DataFrame:
    """Store changelog filtered to one state: leaving the state deletes the store."""
    from tidemark.operators.tables import filter_changelog

    ch = filter_changelog(store_changes(spark, base_dir), F.col("state") == F.lit(state))
    return ch.select("part_no", "log_offset", F.col("key").alias("location_id"), "deleted", "state")


def table_map_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store changelog mapped to the upper-cased city; deletions pass through."""
    from tidemark.functions.text import full_upper
    from tidemark.operators.tables import map_changelog

    ch = map_changelog(store_changes(spark, base_dir), "city_upper", full_upper(F.col("city")))
    return ch.select("part_no", "log_offset", F.col("key").alias("location_id"), "deleted", "city_upper")


# ---------------------------------------------------------------- aggregates

def totals_by_type_and_store(orders: DataFrame) -> DataFrame:
    """Count and exact revenue per (order_type, location_id): one accumulator, one shuffle."""
    return orders.groupBy("order_type", "location_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("final_amount").alias("revenue")
    )


def revenue_of(records: DataFrame) -> DataFrame:
    """Count and exact revenue per (order_type, location_id) of raw order records."""
    return totals_by_type_and_store(accepted(decode_distinct(records, decode_orders, ORDER_ID)))


def _with_store(totals: DataFrame, stores: DataFrame) -> DataFrame:
    return totals.join(stores, "location_id", "inner")


def store_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count per type and live store, with the store's current details."""
    t = totals_by_type_and_store(ingest_orders(spark, base_dir)).drop("revenue")
    return _with_store(t, store_snapshot(spark, base_dir)).select(
        "order_type", "location_id", "order_count", *STORE_FIELDS
    )


def store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and exact revenue per type and live store, with store details."""
    t = totals_by_type_and_store(ingest_orders(spark, base_dir))
    return _with_store(t, store_snapshot(spark, base_dir)).select(
        "order_type", "location_id", "order_count", "revenue", *STORE_FIELDS
    )


def revenue_without_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue that :func:`store_revenue` leaves out, as their store was deleted or never known."""
    totals = totals_by_type_and_store(ingest_orders(spark, base_dir))
    last = latest_per_key(store_changes(spark, base_dir)).select(F.col("key").alias("location_id"), "deleted")
    reason = F.when(F.col("deleted"), F.lit("deleted")).otherwise(F.lit("unknown"))
    return totals.join(last, "location_id", "left").filter("deleted is null or deleted").select(
        "order_type", "location_id", reason.alias("reason"), "order_count", "revenue"
    )


def count_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The count view: order count per (order_type, location_id), unknown stores included."""
    return totals_by_type_and_store(ingest_orders(spark, base_dir)).select("order_type", "location_id", "order_count")


def revenue_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revenue view: count and revenue per (order_type, location_id), unknown stores included."""
    return totals_by_type_and_store(ingest_orders(spark, base_dir))


def revenue_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and exact revenue per store, both order types together."""
    return ingest_orders(spark, base_dir).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("final_amount").alias("revenue")
    )


# ---------------------------------------------------------------- queries over the views

def counts_by_type(view: DataFrame, type_name: str) -> DataFrame:
    t = order_type_for(type_name)
    return view.filter(F.col("order_type") == t).select("location_id", "order_count")


def count_by_location(view: DataFrame, type_name: str, location_id: str) -> DataFrame:
    t = order_type_for(type_name)
    return view.filter((F.col("order_type") == t) & (F.col("location_id") == location_id)).select(
        "location_id", "order_count"
    )


def counts_all_types(view: DataFrame) -> DataFrame:
    return view.select("location_id", "order_count", "order_type")


def revenue_by_type(view: DataFrame, type_name: str) -> DataFrame:
    t = order_type_for(type_name)
    return view.filter(F.col("order_type") == t).select("location_id", "order_type", "order_count", "revenue")


def revenue_by_location(view: DataFrame, type_name: str, location_id: str) -> DataFrame:
    t = order_type_for(type_name)
    return view.filter((F.col("order_type") == t) & (F.col("location_id") == location_id)).select(
        "location_id", "order_type", "order_count", "revenue"
    )


def revenue_all_types(view: DataFrame) -> DataFrame:
    return view.select("location_id", "order_type", "order_count", "revenue")


# ---------------------------------------------------------------- event time and lateness

def with_event_time(orders: DataFrame, block: int = 1 << 13) -> DataFrame:
    """Event time with partition-time fallback, and the partition's stream time.

    ``et`` is the order time when present, else the largest event time of
    earlier accepted orders of the same topic partition; orders with neither
    are left out.  ``source`` tells which one was used.  ``stream_time`` is
    the largest event time up to and including the order.
    """
    r = running(orders, ["part_no"], ["log_offset"], offset_block("log_offset", block), [Spec("max", "event_time", "_ptime")], inclusive=False)
    return (
        r.withColumn("et", F.coalesce(F.col("event_time"), F.col("_ptime")))
        .withColumn("source", F.when(F.col("event_time").isNotNull(), F.lit("payload")).otherwise(F.lit("partition")))
        .withColumn("stream_time", F.greatest(F.col("_ptime"), F.col("event_time")))
        .filter(F.col("et").isNotNull())
        .drop("_ptime")
    )


def event_time_local(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted order's event time: its local time at -06:00, else the partition time."""
    o = with_event_time(ingest_orders(spark, base_dir))
    return o.select("part_no", "log_offset", F.col("et").alias("event_time"), "source")


def late_records(
    spark: SparkSession, base_dir: str, size: _dt.timedelta = COUNT_WINDOW, grace: _dt.timedelta = COUNT_GRACE
) -> DataFrame:
    """Each order with its partition's stream time, delay and lateness for its window."""
    o = W.tumbling(with_event_time(ingest_orders(spark, base_dir)), "et", size)
    return o.select(
        "part_no",
        "log_offset",
        F.col("et").alias("event_time"),
        "stream_time",
        ((F.unix_micros("stream_time") - F.unix_micros("et")) / 1000).cast("long").alias("delay_ms"),
        W.is_late(F.col("window_end"), F.col("stream_time"), grace).alias("is_late"),
    )


def late_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type and store: orders, orders too late for their 60 s window, largest delay."""
    o = W.tumbling(with_event_time(ingest_orders(spark, base_dir)), "et", COUNT_WINDOW)
    late = W.is_late(F.col("window_end"), F.col("stream_time"), COUNT_GRACE)
    delay = ((F.unix_micros("stream_time") - F.unix_micros("et")) / 1000).cast("long")
    return o.groupBy("order_type", "location_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(late, 1)).alias("late_orders"),
        F.max(delay).alias("max_delay_ms"),
    )


def counted_windows(orders_et: DataFrame, size: _dt.timedelta, grace: _dt.timedelta) -> DataFrame:
    """Orders assigned to their tumbling window, late ones dropped."""
    return W.drop_late(W.tumbling(orders_et, "et", size), "stream_time", grace)


def window_totals(
    spark: SparkSession,
    base_dir: str,
    size: _dt.timedelta,
    grace: _dt.timedelta,
    by: tuple[str, ...] = ("order_type", "location_id"),
) -> tuple[DataFrame, Column]:
    """Count and revenue per key and window (open windows included), and the final stream time."""
    orders = ingest_orders(spark, base_dir)
    o = with_event_time(orders)
    # The largest event time overall; partition-time fallbacks never exceed it.
    final_time = W.max_time(orders, "event_time")
    t = counted_windows(o, size, grace).groupBy(*by, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("final_amount").alias("revenue")
    )
    return t, final_time


def store_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final order counts per type, store and 15 s window (no grace), closed windows only."""
    t, final_time = window_totals(spark, base_dir, REVENUE_WINDOW, _dt.timedelta(0))
    return W.closed(t, final_time).select(
        "order_type", "location_id", "window_start", "window_end", "order_count"
    )


def store_window_counts_grace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final order counts per type, store and 60 s window with 15 s grace."""
    t, final_time = window_totals(spark, base_dir, COUNT_WINDOW, COUNT_GRACE)
    return W.closed(t, final_time, COUNT_GRACE).select(
        "order_type", "location_id", "window_start", "window_end", "order_count"
    )


def window_revenue_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """15 s windows that lost late orders: the figures published when they closed, and those of all their orders."""
    orders = W.tumbling(with_event_time(ingest_orders(spark, base_dir)), "et", REVENUE_WINDOW)
    late = W.is_late(F.col("window_end"), F.col("stream_time"), _dt.timedelta(0))
    revenue = F.sum("final_amount").cast("decimal(28,2)")
    in_time = F.sum(F.when(~late, F.col("final_amount"))).cast("decimal(28,2)")
    windows = orders.groupBy("order_type", "location_id", "window_start", "window_end").agg(
        F.count(F.when(~late, 1)).alias("published_count"),
        F.coalesce(in_time, F.lit(0).cast("decimal(28,2)")).alias("published_revenue"),
        F.count("*").alias("complete_count"),
        revenue.alias("complete_revenue"),
    )
    return windows.filter("complete_count > published_count")


def window_count_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """60 s window counts with 15 s grace, open windows included (the window-count view)."""
    t, _ = window_totals(spark, base_dir, COUNT_WINDOW, COUNT_GRACE)
    return t.select("order_type", "location_id", "window_start", "window_end", "order_count")


def window_revenue_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """15 s window count and revenue without grace, open windows included (the window-revenue view)."""
    t, _ = window_totals(spark, base_dir, REVENUE_WINDOW, _dt.timedelta(0))
    return t


def window_counts_by_type(view: DataFrame, type_name: str) -> DataFrame:
    t = order_type_for(type_name)
    return view.filter(F.col("order_type") == t).select(
        "location_id", "order_count", "order_type", "window_start", "window_end"
    )


def window_counts_all_types(view: DataFrame) -> DataFrame:
    return view.select("location_id", "order_count", "order_type", "window_start", "window_end")


def window_counts_between(view: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Windows whose start lies in ``[start, end]`` (UTC, both inclusive)."""
    lo = F.lit(start.replace(tzinfo=_dt.timezone.utc))
    hi = F.lit(end.replace(tzinfo=_dt.timezone.utc))
    return window_counts_all_types(view).filter(F.col("window_start").between(lo, hi))


def window_revenue_by_type(view: DataFrame, type_name: str) -> DataFrame:
    t = order_type_for(type_name)
    return view.filter(F.col("order_type") == t).select(
        "location_id", "order_type", "order_count", "revenue", "window_start", "window_end"
    )


def window_bounds(view: DataFrame, zone: str = "America/Chicago") -> DataFrame:
    """Window bounds in UTC and as wall-clock time in ``zone``."""
    return view.select(
        "order_type",
        "location_id",
        "window_start",
        "window_end",
        wall_clock_in_zone(F.col("window_start"), zone).alias("start_central"),
        wall_clock_in_zone(F.col("window_end"), zone).alias("end_central"),
        "order_count",
    )


def unwindow_key(windowed: DataFrame) -> DataFrame:
    """Windowed results keyed by store alone: the window columns removed, rows kept."""
    return windowed.drop("window_start", "window_end")


def tumbling_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly count and revenue per store, both types, late orders dropped, open windows included."""
    t, _ = window_totals(spark, base_dir, HOUR, _dt.timedelta(0), by=("location_id",))
    return t.select("location_id", "window_start", "window_end", "order_count", "revenue")


def suppress_until_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly store totals, reported once per window and only after it has closed."""
    t, final_time = window_totals(spark, base_dir, HOUR, _dt.timedelta(0), by=("location_id",))
    return W.closed(t, final_time).select("location_id", "window_start", "window_end", "order_count", "revenue")


# ---------------------------------------------------------------- enrichment joins

def store_window_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """15 s window totals joined to the store value current at the window's last counted order."""
    o = with_event_time(ingest_orders(spark, base_dir))
    c = counted_windows(o, REVENUE_WINDOW, _dt.timedelta(0))
    last = F.struct("ts", "part_no", "log_offset")
    t = c.groupBy("order_type", "location_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("final_amount").alias("revenue"),
        F.max(last).alias("_last"),
    ).withColumn("last_ts", F.col("_last.ts")).drop("_last")
    cols = ["address_line1", "city", "state", "zip", "contact_num"]
    j = asof_lookup(t, store_changes(spark, base_dir), "location_id", "last_ts", cols, how="inner")
    return j.select("order_type", "location_id", "window_start", "window_end", "order_count", "revenue", *cols)


def _stream_table(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    o = with_event_time(ingest_orders(spark, base_dir)).select(
        "part_no", "log_offset", "location_id", "order_type", "final_amount", F.col("et").alias("event_time")
    )
    return asof_lookup(o, store_changes(spark, base_dir), "location_id", "event_time", ["city", "state", "contact_num"], how=how)


def stream_table_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders enriched with the store details current at their event time; no live store, no row."""
    return _stream_table(spark, base_dir, "inner")


def stream_table_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders enriched with the store details current at their event time, unmatched kept."""
    return _stream_table(spark, base_dir, "left")


def stream_global_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined to the final store table copied to every worker (no time alignment)."""
    stores = store_snapshot(spark, base_dir).select(F.col("location_id").alias("_store"), "city", "state", "zip")
    o = ingest_orders(spark, base_dir).select("part_no", "log_offset", "location_id", "order_type", "final_amount")
    return replicated_lookup(o, stores, "location_id", "_store").select(
        "part_no", "log_offset", "location_id", "order_type", "final_amount", "city", "state", "zip"
    )


# ---------------------------------------------------------------- record transforms

def map_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's value replaced by its store and amount; record key and time kept."""
    return accepted(decoded_orders(spark, base_dir)).select(
        "part_no", "log_offset", "key", "location_id", "final_amount", "ts"
    )


def map_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order keyed by its store, with a revenue record as value."""
    return ingest_orders(spark, base_dir).select(
        "part_no",
        "log_offset",
        F.col("location_id").alias("key"),
        F.struct("location_id", "final_amount").alias("revenue"),
        "ts",
    )


def select_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders re-keyed from order id to store id, the order kept as value."""
    return ingest_orders(spark, base_dir).select(
        "part_no", "log_offset", F.col("location_id").alias("key"), "order_id", "order_type", "final_amount", "ts"
    )


def stream_filter(spark: SparkSession, base_dir: str, threshold: str = "100.00") -> DataFrame:
    """Orders whose final amount exceeds ``threshold`` (exact decimal comparison)."""
    return ingest_orders(spark, base_dir).filter(F.col("final_amount") > F.lit(threshold).cast("decimal(18,2)")).select(
        "part_no", "log_offset", "location_id", "order_type", "final_amount"
    )


def route_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders projected to store and amount, labelled by the output they are routed to."""
    return ingest_orders(spark, base_dir).select("part_no", "log_offset", "order_type", "location_id", "final_amount")


def write_routed(df: DataFrame, out_dir: str) -> None:
    """One output folder per order type (``order_type=GENERAL`` / ``order_type=RESTAURANT``)."""
    df.write.mode("overwrite").partitionBy("order_type").parquet(out_dir)


def flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line item of every accepted order, with its 0-based position."""
    o = ingest_orders(spark, base_dir)
    return o.select(
        "part_no", "log_offset", "location_id", "order_type", F.posexplode("line_items").alias("position", "li")
    ).select(
        "part_no",
        "log_offset",
        F.col("position").cast("int").alias("position"),
        "location_id",
        "order_type",
        F.col("li.item").alias("item"),
        F.col("li.count").alias("count"),
        F.col("li.amount").alias("amount"),
    )


def order_line_item_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity, exact amount and number of distinct orders per (store, item).

    An item listed twice in one order counts that order once: only its first
    position in the order's list adds to ``orders``, decided inside the row,
    so the whole job is one map-side-combined aggregation.
    """
    o = ingest_orders(spark, base_dir)
    e = o.select("location_id", "line_items", F.posexplode("line_items").alias("position", "li"))
    first_pos = F.array_position(F.transform("line_items", lambda x: x["item"].eqNullSafe(F.col("li.item"))), True)
    return (
        e.withColumn("_first", (first_pos == F.col("position") + 1).cast("int"))
        .groupBy("location_id", F.col("li.item").alias("item"))
        .agg(
            F.sum(F.col("li.count").cast("long")).alias("quantity"),
            F.sum("li.amount").alias("amount"),
            F.sum("_first").cast("long").alias("orders"),
        )
    )


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of items that share an order, how often, and how much more often than by chance (``lift``).

    An item counts once per order; lines without a name are ignored.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.transform("line_items", lambda line: line["item"]), lambda item: item.isNotNull())))
    baskets = ingest_orders(spark, base_dir).select(names.alias("items")).filter(F.size("items") > 0)
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("orders"))
    firsts = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    pairs = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders_both"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    lift = F.col("orders_both").cast("double") * baskets.select(F.count("*")).scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("item_a", "item_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))


def split_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders sent to the first matching branch by order type; unmatched orders dropped.

    The branch test only needs a JSON object with a store id and a numeric
    amount, whatever the rest of the order looks like.
    """
    from tidemark.sources.decode import order_branch_fields

    f = decode_distinct(read_topic(spark, base_dir, "order_log"), order_branch_fields, ORDER_ID)
    branch = (
        F.when(F.col("order_type") == "GENERAL", F.lit("general_orders"))
        .when(F.col("order_type") == "RESTAURANT", F.lit("restaurant_orders"))
    )
    return f.filter(F.col("routable")).withColumn("branch", branch).filter(F.col("branch").isNotNull()).select(
        "part_no", "log_offset", "branch", "location_id", "final_amount"
    )


# ---------------------------------------------------------------- sessions

def session_count(spark: SparkSession, base_dir: str, gap: _dt.timedelta = _dt.timedelta(minutes=5)) -> DataFrame:
    """Orders per store in sessions of activity ended by ``gap`` without an order."""
    o = with_event_time(ingest_orders(spark, base_dir)).select("part_no", "log_offset", "location_id", "et")
    s = W.session_summaries(o, "location_id", "et", gap, ["part_no", "log_offset"])
    return s.select("location_id", "session_start", "session_end", F.col("count").alias("order_count"))


def suppress_time_limit(spark: SparkSession, base_dir: str, quiet: _dt.timedelta = _dt.timedelta(seconds=60)) -> DataFrame:
    """A store's running order count, emitted only after a quiet period ends a burst of orders."""
    o = with_event_time(ingest_orders(spark, base_dir)).select("part_no", "log_offset", "location_id", "et")
    s = W.session_summaries(o, "location_id", "et", quiet, ["part_no", "log_offset"])
    return s.select("location_id", F.col("session_end").alias("emitted_at"), F.col("count_through").alias("order_count"))


# ---------------------------------------------------------------- serialisation

def export_orders_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders as JSON payloads keyed by store: nulls written, local ISO times."""
    o = ingest_orders(spark, base_dir)
    local = F.date_format(wall_clock_in_zone(F.col("event_time"), "-06:00"), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    body = F.struct(
        F.col("order_id").alias("orderId"),
        F.col("location_id").alias("locationId"),
        F.col("final_amount").alias("finalAmount"),
        F.col("order_type").alias("orderType"),
        F.col("line_items").alias("orderLineItems"),
        local.alias("orderedDateTime"),
    )
    return o.select(
        "part_no", "log_offset", F.col("location_id").alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("payload")
    )

