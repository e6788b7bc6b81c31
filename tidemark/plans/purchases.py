"""Purchase records: electronic, appliance and product orders, and the user table.

The records arrive already decoded from their binary schema; this module
conforms them (declared defaults, required fields), aggregates prices per
product, windows them, pairs appliance with electronic orders per user, and
keeps periodic per-partition price snapshots.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import to_micros
from tidemark.operators import windows as W
from tidemark.operators.joins import MAX_REPLICATED_ROWS, asof_lookup, interval_join
from tidemark.operators.scan import Spec, running, time_slice
from tidemark.operators.tables import snapshot
from tidemark.sources.decode import accepted, conform_electronic_orders, conform_required, rejected
from tidemark.sources.topics import read_records

PAIR_WITHIN = _dt.timedelta(minutes=30)
HOUR = _dt.timedelta(hours=1)
SNAPSHOT_EVERY = _dt.timedelta(seconds=30)


# ---------------------------------------------------------------- electronic orders

def electronic_conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_electronic_orders(read_records(spark, base_dir, "electronic_orders"))


def ingest_electronic_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted electronic orders: price default applied, event time from the payload."""
    return accepted(electronic_conformed(spark, base_dir)).select(
        "part_no", "log_offset", "key", "order_id", "electronic_id", "user_id", "price", "time", "event_time", "ts"
    )


def electronic_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: records missing a required field, with the field named."""
    return rejected(electronic_conformed(spark, base_dir))


def sum_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total electronic-order price per product key."""
    e = ingest_electronic_orders(spark, base_dir).filter(F.col("key").isNotNull())
    return e.groupBy("key").agg(F.sum("price").alias("total"))


def keyed_state_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final per-partition, per-key price totals (what each partition's keyed state holds)."""
    e = ingest_electronic_orders(spark, base_dir).filter(F.col("key").isNotNull())
    return e.groupBy("part_no", "key").agg(F.sum("price").alias("total"))


def running_price_total(
    spark: SparkSession, base_dir: str, slice_width: _dt.timedelta = _dt.timedelta(hours=6)
) -> DataFrame:
    """Running price total per product key, one output per order, in (ts, part_no, log_offset) order."""
    e = ingest_electronic_orders(spark, base_dir).filter(F.col("key").isNotNull())
    r = running(
        e,
        ["key"],
        ["ts", "part_no", "log_offset"],
        time_slice("ts", int(slice_width.total_seconds() * 1000)),
        [Spec("sum", "price", "running_total")],
    )
    return r.select("part_no", "log_offset", "key", "running_total")


def event_time_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted electronic order's event time from its epoch-millisecond payload field."""
    return ingest_electronic_orders(spark, base_dir).select("part_no", "log_offset", "key", "event_time", "ts")


def timestamp_policy(
    spark: SparkSession, base_dir: str, policy: str = "event", on_invalid: str = "skip"
) -> DataFrame:
    """Pick the time that drives each record and skip or fail on invalid ones.

    ``policy``: event (payload epoch ms; invalid when null or negative),
    ingestion (record time) or processing (wall clock).  ``on_invalid``: skip
    drops invalid records; fail stops the job at the first one.
    """
    r = read_records(spark, base_dir, "electronic_orders")
    if policy == "event":
        chosen = F.when(F.col("time").isNotNull() & (F.col("time") >= 0), F.timestamp_millis("time"))
    elif policy == "ingestion":
        chosen = F.col("ts")
    elif policy == "processing":
        chosen = F.current_timestamp()
    else:
        raise ValueError(f"unknown timestamp policy {policy!r}")
    r = r.withColumn("chosen_time", chosen)
    if on_invalid == "fail":
        r = r.withColumn(
            "chosen_time",
            F.when(F.col("chosen_time").isNull(), F.raise_error(F.lit("invalid timestamp"))).otherwise(F.col("chosen_time")),
        )
    elif on_invalid != "skip":
        raise ValueError(f"unknown invalid-timestamp handling {on_invalid!r}")
    return r.filter(F.col("chosen_time").isNotNull()).select("part_no", "log_offset", "key", "chosen_time")


def hourly_price_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly totals per product on payload time, no grace, latest update of every window."""
    e = W.stream_time(ingest_electronic_orders(spark, base_dir), "event_time")
    c = W.drop_late(W.tumbling(e, "event_time", HOUR)).filter(F.col("key").isNotNull())
    return c.groupBy("key", "window_start", "window_end").agg(F.sum("price").alias("total"))


def hourly_price_final(spark: SparkSession, base_dir: str, grace: _dt.timedelta = _dt.timedelta(minutes=5)) -> DataFrame:
    """Final hourly totals per product on record time with grace; window dropped from the key."""
    acc = ingest_electronic_orders(spark, base_dir)
    final = W.max_time(acc, "ts")
    e = W.stream_time(acc, "ts")
    c = W.drop_late(W.tumbling(e, "ts", HOUR), "stream_time", grace).filter(F.col("key").isNotNull())
    t = c.groupBy("key", "window_start", "window_end").agg(F.sum("price").alias("total"))
    return W.closed(t, final, grace).select("key", "window_start", "total")


def processor_price_snapshots(
    spark: SparkSession, base_dir: str, every: _dt.timedelta = SNAPSHOT_EVERY, block: int = 1 << 13
) -> DataFrame:
    """Per partition, every ``every`` of stream time, the price totals of all keys seen so far.

    A tick fires after a partition's first record and after each record whose
    stream time enters an epoch-aligned interval not reached before.  Rows
    are generated per (tick, key) exactly -- one per key already seen -- by
    numbering keys in order of first appearance and expanding each tick to
    the count of keys it has seen; totals are carried forward from each key's
    last interval with records.
    """
    return price_snapshots(ingest_electronic_orders(spark, base_dir), every, block)


def price_snapshots(orders: DataFrame, every: _dt.timedelta = SNAPSHOT_EVERY, block: int = 1 << 13) -> DataFrame:
    """The snapshots of :func:`processor_price_snapshots` for given orders.

    Rows with offset -1 stand for what came before these orders: a key's total
    so far, and the stream time that its partition had reached.  They count in
    totals but cause no snapshot.
    """
    every_us = to_micros(every)
    e = orders.select("part_no", "log_offset", "key", "price", "ts")
    st = W.stream_time(e, "ts", block=block)
    st = st.withColumn("_iv", F.floor(F.unix_micros("stream_time") / F.lit(every_us)).cast("long"))
    # Ticks: the first record of every interval reached by stream time, numbered within the partition.
    first = F.struct("log_offset", "key", "price", "stream_time")
    ticks = st.groupBy("part_no", "_iv").agg(F.min(first).alias("_t"))
    numbered = Window.partitionBy("part_no").orderBy("_iv")
    ticks = ticks.select(
        "part_no",
        "_iv",
        F.row_number().over(numbered).alias("_tick"),
        F.count(F.lit(1)).over(Window.partitionBy("part_no")).cast("int").alias("_ticks"),
        F.col("_t.log_offset").alias("tick_offset"),
        F.col("_t.key").alias("tick_key"),
        F.col("_t.price").alias("tick_price"),
        F.col("_t.stream_time").alias("tick_time"),
    )
    # Per (partition, key, interval): price sum; then the cumulative total through each interval.
    seg = st.filter(F.col("key").isNotNull()).groupBy("part_no", "key", "_iv").agg(F.sum("price").alias("_sum"))
    wk = Window.partitionBy("part_no", "key").orderBy("_iv")
    seg = seg.join(ticks, ["part_no", "_iv"]).select(
        "part_no",
        "key",
        F.sum("_sum").over(wk.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        (F.row_number().over(wk) == 1).alias("_first"),
        "_tick",
        F.coalesce(F.lead("_tick").over(wk), F.col("_ticks")).alias("_until"),
        (F.col("tick_key").eqNullSafe(F.col("key")) & (F.col("tick_offset") >= 0)).alias("_ticking"),
    )
    # A total holds for all ticks after its interval up to the key's next one.  A key that is
    # first seen in a ticking record starts from nothing at that tick.
    held = F.when(F.col("_tick") < F.col("_until"), F.struct(F.col("_cum").alias("total"), (F.col("_tick") + 1).alias("since"), F.col("_until").alias("until")))
    fresh = F.when(F.col("_first") & F.col("_ticking"), F.struct(F.lit(0.0).alias("total"), F.col("_tick").alias("since"), F.col("_tick").alias("until")))
    spans = seg.select("part_no", "key", F.explode(F.array_compact(F.array(held, fresh))).alias("_s")).select("part_no", "key", "_s.*")
    # Few spans can make many rows, so they are dealt out evenly first.
    spans = spans.repartition(orders.sparkSession.sparkContext.defaultParallelism)
    rows = spans.select(F.col("part_no").alias("_part"), "key", "total", F.explode(F.sequence("since", "until")).alias("_at"))
    times = ticks.select("part_no", "_tick", "tick_time", "tick_key", "tick_price")
    times = F.broadcast(times) if ticks.count() <= MAX_REPLICATED_ROWS else times
    own = F.when(F.col("tick_key") == F.col("key"), F.col("tick_price")).otherwise(F.lit(0.0))
    return rows.join(times, (F.col("_part") == F.col("part_no")) & (F.col("_at") == F.col("_tick"))).select(
        "part_no", "tick_time", "key", (F.col("total") + own).alias("total")
    )


# ---------------------------------------------------------------- appliance orders, users, pairing

def user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table's changelog: records with a key; a null value deletes."""
    u = read_records(spark, base_dir, "user_profiles").filter(F.col("key").isNotNull())
    return u.select(
        "key", "ts", "part_no", "log_offset", F.col("value").isNull().alias("deleted"),
        F.col("value.name").alias("name"), F.col("value.address").alias("address"), F.col("value.user_id").alias("user_id"),
    )


def user_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest profile per user id, deletions applied."""
    return snapshot(user_changes(spark, base_dir)).select("key", "name", "address", "user_id")


def combined_orders(spark: SparkSession, base_dir: str, now: Column | None = None) -> DataFrame:
    """Appliance and electronic orders of one user within 30 minutes, with the user's name.

    The name is the user's profile current at the pair's time (the later of
    the two), empty when the user is unknown or deleted then.
    """
    a = read_records(spark, base_dir, "appliance_orders").filter(F.col("user_id").isNotNull()).select(
        F.col("part_no").alias("appliance_part_no"),
        F.col("log_offset").alias("appliance_log_offset"),
        F.col("user_id").alias("a_user"),
        F.col("order_id").alias("appliance_order_id"),
        "appliance_id",
        F.col("ts").alias("a_ts"),
    )
    e = ingest_electronic_orders(spark, base_dir).select(
        F.col("part_no").alias("electronic_part_no"),
        F.col("log_offset").alias("electronic_log_offset"),
        F.col("user_id").alias("e_user"),
        F.col("order_id").alias("electronic_order_id"),
        F.col("ts").alias("e_ts"),
    )
    pairs = interval_join(a, e, "a_user", "e_user", "a_ts", "e_ts", PAIR_WITHIN, "inner").withColumn(
        "pair_ts", F.greatest("a_ts", "e_ts")
    )
    users = user_changes(spark, base_dir).withColumn("_known", F.lit(True))
    named = asof_lookup(pairs, users, "a_user", "pair_ts", ["name", "_known"], how="left")
    now = now if now is not None else F.unix_millis(F.current_timestamp())
    return named.select(
        "appliance_part_no",
        "appliance_log_offset",
        "electronic_part_no",
        "electronic_log_offset",
        F.col("a_user").alias("user_id"),
        "appliance_order_id",
        "appliance_id",
        "electronic_order_id",
        F.when(F.col("_known"), F.col("name")).otherwise(F.lit("")).alias("user_name"),
        now.alias("time_processed"),
    )


# ---------------------------------------------------------------- product orders

def product_conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_required(read_records(spark, base_dir, "product_orders"), ["order_id", "product", "user_id", "time"])


def processed_orders(spark: SparkSession, base_dir: str, now: Column | None = None) -> DataFrame:
    """Product orders projected to product and processing time (epoch ms)."""
    now = now if now is not None else F.unix_millis(F.current_timestamp())
    return accepted(product_conformed(spark, base_dir)).select("part_no", "log_offset", "product", now.alias("time_processed"))


def product_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected(product_conformed(spark, base_dir))


# ---------------------------------------------------------------- accounts

def appliance_conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_required(read_records(spark, base_dir, "appliance_orders"), ["order_id", "appliance_id", "user_id", "time"])


def purchase_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of all three purchase topics: records without a required field, which ``reason`` names."""
    topics = {"electronic": electronic_conformed, "appliance": appliance_conformed, "product": product_conformed}
    found = [rejected(read(spark, base_dir)).select(F.lit(name).alias("topic"), "part_no", "log_offset", "key", "reason") for name, read in topics.items()]
    return reduce(DataFrame.unionByName, found)


def customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user with a purchase or a live profile: purchases of all three topics, and name and address."""
    price = {"electronic": F.col("price"), "appliance": F.lit(None).cast("double"), "product": F.lit(None).cast("double")}
    read = {"electronic": electronic_conformed, "appliance": appliance_conformed, "product": product_conformed}
    rows = [accepted(read[name](spark, base_dir)).select("user_id", F.lit(name).alias("topic"), price[name].alias("price"), "time") for name in read]
    totals = reduce(DataFrame.unionByName, rows).groupBy("user_id").agg(
        *[F.count(F.when(F.col("topic") == name, 1)).alias(f"{name}_count") for name in read],
        F.sum("price").alias("electronic_spend"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    users = user_table(spark, base_dir).select(F.col("key").alias("user_id"), "name", "address")
    none = F.lit(0).cast("long")
    return totals.join(users, "user_id", "full").select(
        "user_id",
        "name",
        "address",
        F.coalesce("electronic_count", none).alias("electronic_count"),
        F.coalesce("electronic_spend", F.lit(0.0)).alias("electronic_spend"),
        F.coalesce("appliance_count", none).alias("appliance_count"),
        F.coalesce("product_count", none).alias("product_count"),
        "first_time",
        "last_time",
    )


# ---------------------------------------------------------------- binary export

# Field order and types of the CombinedOrder and ProcessedOrder record schemas.
COMBINED_ORDER_FIELDS = [
    ("electronic_order_id", "string"),
    ("appliance_order_id", "string"),
    ("appliance_id", "string"),
    ("user_name", "string"),
    ("time", "long"),
]
PROCESSED_ORDER_FIELDS = [("time_processed", "long"), ("product", "string")]


def export_combined_orders_avro(spark: SparkSession, base_dir: str, schema_id: int = 1) -> DataFrame:
    """Combined orders as registry-framed Avro values keyed by user id, ready for the output topic.

    ``time`` carries the processing time; a missing user name takes the
    schema's default, the empty string.
    """
    from tidemark.functions.avro import record, registry_framed

    c = combined_orders(spark, base_dir)
    values = {
        "electronic_order_id": F.col("electronic_order_id"),
        "appliance_order_id": F.col("appliance_order_id"),
        "appliance_id": F.col("appliance_id"),
        "user_name": F.coalesce(F.col("user_name"), F.lit("")),
        "time": F.col("time_processed"),
    }
    body = record([(kind, values[name]) for name, kind in COMBINED_ORDER_FIELDS])
    return c.select(
        "appliance_part_no",
        "appliance_log_offset",
        "electronic_part_no",
        "electronic_log_offset",
        F.col("user_id").alias("key"),
        registry_framed(schema_id, body).alias("value"),
    )


def export_processed_orders_avro(spark: SparkSession, base_dir: str, schema_id: int = 2) -> DataFrame:
    """Processed orders as registry-framed ProcessedOrder values, keys unchanged."""
    from tidemark.functions.avro import record, registry_framed

    p = processed_orders(spark, base_dir)
    keys = read_records(spark, base_dir, "product_orders").select("part_no", "log_offset", "key")
    body = record([("long", F.col("time_processed")), ("string", F.col("product"))])
    return p.join(keys, ["part_no", "log_offset"]).select(
        "part_no", "log_offset", "key", registry_framed(schema_id, body).alias("value")
    )
