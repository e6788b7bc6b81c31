"""Jobs with an output of their own: each writes it under the shared folder and returns what reads back.

The results are those of the functions in the other modules of this package.
Ingesting jobs read their topics as streams and keep rejects beside the
accepted rows, in a folder called ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.tables import snapshot
from tidemark.plans import order_numbers, orders, purchases, quality, streams, words
from tidemark.session import run_dir
from tidemark.streaming import ingest, jobs, pairing
from tidemark.streaming.sinks import BATCH_COL, read_batches


def written(df: DataFrame, folder: str, by: list[str] | None = None) -> DataFrame:
    """Write rows to a new output folder, with a sub-folder for each value of ``by``, and read them back."""
    df.write.partitionBy(*by or []).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def _topic(spark: SparkSession, job: str) -> str:
    return f"{run_dir(spark, job)}/output"


# ---------------------------------------------------------------- streamed ingest

def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders as a stream wrote them to a typed table; rejects stand beside it with their reason."""
    paths = jobs.AppPaths(run_dir(spark, "ingest-orders"))
    jobs._finish(jobs.run_ingest(spark, base_dir, paths))
    return read_batches(spark, paths.out("orders")).drop(BATCH_COL)


def ingest_electronic_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted electronic orders as a stream wrote them; rejects name their missing field."""
    base = run_dir(spark, "ingest-electronic")
    jobs._finish(ingest.run_electronic_ingest(spark, base_dir, f"{base}/orders", f"{base}/quarantine", f"{base}/checkpoint"))
    return read_batches(spark, f"{base}/orders").drop(BATCH_COL)


def uppercase_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-cased messages of both topics, written as JSON payloads by one stream."""
    base = run_dir(spark, "uppercase-messages")
    jobs._finish(ingest.run_uppercase_messages(spark, base_dir, f"{base}/messages", f"{base}/quarantine", f"{base}/checkpoint"))
    return read_batches(spark, f"{base}/messages").drop(BATCH_COL, "payload")


def combined_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of appliance and electronic orders, written by user id as the two streams arrive."""
    paths = jobs.AppPaths(run_dir(spark, "combined-orders"))
    jobs._finish(pairing.run_combined_orders(spark, base_dir, paths))
    return pairing.read_combined(spark, paths).drop("key")


# ---------------------------------------------------------------- results written to output topics

def dead_letter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undecodable order records, in a folder for each partition that they came from."""
    return written(quality.dead_letter(spark, base_dir), _topic(spark, "dead-letter"), ["part_no"])


def route_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store and amount of every order, in a folder for each order type."""
    return written(orders.route_revenue(spark, base_dir), _topic(spark, "route-revenue"), ["order_type"])


def export_orders_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders as JSON payloads keyed by store."""
    return written(orders.export_orders_json(spark, base_dir), _topic(spark, "orders-json"))


def store_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count per type and live store, with the store's details."""
    return written(orders.store_order_counts(spark, base_dir), _topic(spark, "store-order-counts"))


def store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and revenue per type and live store, with the store's details."""
    return written(orders.store_revenue(spark, base_dir), _topic(spark, "store-revenue"))


def hourly_price_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final hourly price totals keyed by product."""
    return written(purchases.hourly_price_final(spark, base_dir), _topic(spark, "hourly-prices"))


def export_combined_orders_avro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combined orders as Avro records keyed by user id."""
    return written(purchases.export_combined_orders_avro(spark, base_dir), _topic(spark, "combined-avro"))


def latest_long_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long-word table, from its changes as written to an output topic."""
    changes = written(words.latest_long_words_changelog(spark, base_dir), _topic(spark, "long-words"))
    return snapshot(changes).select("key", "word")


def order_number_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order-number table, from its changes as written to an output topic."""
    changes = written(order_numbers.order_number_table_changelog(spark, base_dir), _topic(spark, "order-numbers"))
    return snapshot(changes).select("key", "value")


def order_number_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with an order number above the threshold; those whose number can't be read go to a quarantine."""
    base = run_dir(spark, "order-number-stream")
    written(order_numbers.order_number_rejects(spark, base_dir), f"{base}/quarantine")
    return written(order_numbers.order_number_stream(spark, base_dir), f"{base}/output")


def processed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product orders with their processing time; records without a required field go to a quarantine."""
    base = run_dir(spark, "processed-orders")
    written(purchases.product_rejects(spark, base_dir), f"{base}/quarantine")
    return written(purchases.processed_orders(spark, base_dir), f"{base}/output")


def customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account table of all users; purchases without a required field go to a quarantine."""
    base = run_dir(spark, "customer-accounts")
    written(purchases.purchase_rejects(spark, base_dir), f"{base}/quarantine", ["topic"])
    return written(purchases.customer_accounts(spark, base_dir), f"{base}/output")


def window_revenue_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrected figures of every window that lost late orders, to put over the published ones."""
    return written(orders.window_revenue_corrections(spark, base_dir), _topic(spark, "window-corrections"))


def revenue_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by the present state of live stores, from the streamed order totals and store table."""
    stores = streams.orders_application(spark, base_dir)
    totals = stores.groupBy("state").agg(
        F.count_distinct("location_id").alias("stores"), F.sum("order_count").alias("order_count"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    return written(totals, _topic(spark, "revenue-by-state"))
