"""Appliance and electronic orders of one user, paired as both topics arrive.

Each batch stores its orders and pairs them with all stored ones that are near
in time, so a pair is found when its second order lands, however late that is
and in whatever order files land.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.joins import asof_lookup, interval_join
from tidemark.sources.decode import conform_electronic_orders
from tidemark.sources.topics import read_records, read_topic_stream
from tidemark.streaming.jobs import AppPaths, start_stream, whole_batches
from tidemark.streaming.sinks import BATCH_COL, batch_writer, read_batches

STREAM = "combined_orders"
ORDER_ID = ["side", "part_no", "log_offset"]
COLUMNS = [*ORDER_ID, "user_id", "order_id", "appliance_id", "ts"]


def _order_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    appliances = read_topic_stream(spark, source_dir, "appliance_orders", max_files)
    appliances = appliances.withColumns({"side": F.lit("appliance"), "reason": F.lit(None).cast("string")})
    electronic = conform_electronic_orders(read_topic_stream(spark, source_dir, "electronic_orders", max_files))
    electronic = electronic.withColumns({"side": F.lit("electronic"), "appliance_id": F.lit(None).cast("string")})
    return appliances.select(*COLUMNS, "reason").unionByName(electronic.select(*COLUMNS, "reason"))


def _new_pairs(spark: SparkSession, orders_dir: str, batch_id: int, within: _dt.timedelta) -> DataFrame:
    """Pairs of which at least one order came with the batch."""
    stored = read_batches(spark, orders_dir).filter(F.col(BATCH_COL) <= batch_id)
    new = F.col(BATCH_COL) == batch_id
    first, last = stored.filter(new).agg(F.min("ts"), F.max("ts")).first()
    if first is not None:
        stored = stored.filter(F.col("ts").between(first - within, last + within))

    def side(name: str, rows: DataFrame) -> DataFrame:
        rows = rows.filter(F.col("side") == name)
        names = {"user_id": f"{name}_user", "order_id": f"{name}_order_id", "ts": f"{name}_ts", "part_no": f"{name}_part_no", "log_offset": f"{name}_log_offset"}
        item = ["appliance_id"] if name == "appliance" else []
        return rows.select(*[F.col(old).alias(name) for old, name in names.items()], *item)

    def pairs(appliances: DataFrame, electronic: DataFrame) -> DataFrame:
        sides = side("appliance", appliances), side("electronic", electronic)
        return interval_join(*sides, "appliance_user", "electronic_user", "appliance_ts", "electronic_ts", within)

    found = pairs(stored.filter(new), stored).unionByName(pairs(stored.filter(~new), stored.filter(new)))
    return found.withColumn("pair_ts", F.greatest("appliance_ts", "electronic_ts"))


def run_combined_orders(
    spark: SparkSession, source_dir: str, paths: AppPaths, within: _dt.timedelta = _dt.timedelta(minutes=30), max_files: int | None = None
) -> StreamingQuery:
    """Pair the order streams and write combined records keyed by user id."""
    write_orders = batch_writer(paths.out("orders"), record_id=ORDER_ID)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_orders(batch.filter("user_id is not null and reason is null").select(COLUMNS), batch_id)
        users = read_records(spark, source_dir, "user_profiles").filter(F.col("key").isNotNull()).select(
            "key", "ts", "part_no", "log_offset", F.col("value").isNull().alias("deleted"),
            F.col("value.name").alias("name"), F.lit(True).alias("_known"),
        )
        pairs = _new_pairs(spark, paths.out("orders"), batch_id, within)
        named = asof_lookup(pairs, users, "appliance_user", "pair_ts", ["name", "_known"], how="left")
        out = named.select(
            F.col("appliance_user").alias("key"),
            "appliance_part_no",
            "appliance_log_offset",
            "electronic_part_no",
            "electronic_log_offset",
            F.col("appliance_user").alias("user_id"),
            "appliance_order_id",
            "appliance_id",
            "electronic_order_id",
            F.when(F.col("_known"), F.col("name")).otherwise(F.lit("")).alias("user_name"),
            F.unix_millis(F.current_timestamp()).alias("time_processed"),
        )
        batch_writer(paths.out("combined"))(out, batch_id)

    return start_stream(_order_stream(spark, source_dir, max_files), write, paths, STREAM)


def read_combined(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """Combined records of all whole batches."""
    return read_batches(spark, paths.out("combined")).filter(F.col(BATCH_COL) < whole_batches(spark, paths, STREAM)).drop(BATCH_COL)
