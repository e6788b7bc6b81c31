"""Named jobs with their standard parameters, each a function ``(spark, base_dir) -> DataFrame``.

These bind the operators and plans to the landed topics under ``base_dir``
with the parameters the order, word, message and purchase applications use
(order type ``general_orders``, store ``store_1000``, amount threshold 100.00,
size limit 8192 bytes, ...).  Jobs whose results are views over the order
application bring its stored views up to date and read those.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import orders as O
from tidemark.plans.streams import order_views
from tidemark.streaming import jobs as J

DEFAULT_TYPE = "general_orders"
DEFAULT_STORE = "store_1000"
WINDOW_RANGE = (_dt.datetime(2026, 5, 5, 0, 0, 0), _dt.datetime(2026, 5, 5, 6, 0, 0))


def _windows(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return J.read_window_view(spark, order_views(spark, base_dir), name)


def counts_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count of every store for general orders, from the count view."""
    return O.counts_by_type(J.read_count_view(spark, order_views(spark, base_dir)), DEFAULT_TYPE)


def count_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count of store store_1000 for general orders."""
    return O.count_by_location(J.read_count_view(spark, order_views(spark, base_dir)), DEFAULT_TYPE, DEFAULT_STORE)


def counts_all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order counts of every store for both types, tagged with the type."""
    return O.counts_all_types(J.read_count_view(spark, order_views(spark, base_dir)))


def revenue_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and revenue of every store for restaurant orders, from the revenue view."""
    return O.revenue_by_type(J.read_revenue_view(spark, order_views(spark, base_dir)), "restaurant_orders")


def revenue_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and revenue of store store_1000 for general orders."""
    return O.revenue_by_location(J.read_revenue_view(spark, order_views(spark, base_dir)), DEFAULT_TYPE, DEFAULT_STORE)


def revenue_all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and revenue of every store for both types, tagged with the type."""
    return O.revenue_all_types(J.read_revenue_view(spark, order_views(spark, base_dir)))


def window_counts_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """60 s window counts of general orders per store, open windows included."""
    return O.window_counts_by_type(_windows(spark, base_dir, "window_count_view"), DEFAULT_TYPE)


def window_counts_all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """60 s window counts of both types per store, open windows included."""
    return O.window_counts_all_types(_windows(spark, base_dir, "window_count_view"))


def window_counts_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """60 s window counts whose start lies between two UTC instants, both inclusive."""
    return O.window_counts_between(_windows(spark, base_dir, "window_count_view"), *WINDOW_RANGE)


def window_revenue_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """15 s window count and revenue of general orders per store, open windows included."""
    return O.window_revenue_by_type(_windows(spark, base_dir, "window_revenue_view"), DEFAULT_TYPE)


def window_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """60 s window counts with their bounds also as US Central wall-clock time."""
    return O.window_bounds(_windows(spark, base_dir, "window_count_view"))


def unwindow_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final 15 s window counts keyed by type and store alone, window columns removed."""
    return O.unwindow_key(O.store_window_counts(spark, base_dir))
