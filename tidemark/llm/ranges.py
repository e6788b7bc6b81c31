"""Ranges of an integer column that hold about equally many rows, so that neighbours in id order meet in bounded tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 2000
MOST_RANGES = 20_000  # their starts pass through the driver
SMALLEST = -(1 << 63)


def order_key(column: str) -> Column:
    """The column with nulls before all numbers."""
    return F.coalesce(F.col(column).cast("long"), F.lit(SMALLEST))


def range_starts(df: DataFrame, column: str, rows: int = ROWS) -> list[int]:
    """The smallest value of each range; rows with one value share a range."""
    keys = df.select(order_key(column).alias("key"))
    count = min(MOST_RANGES, -(-keys.count() // rows))
    if count < 2:
        return [row[0] for row in keys.agg(F.min("key").alias("key")).dropna().collect()]
    shares = F.array(*[F.lit(i / count) for i in range(1, count)])
    cuts = keys.agg(F.percentile_approx("key", shares, 10 * count)).first()[0]
    starts = keys.groupBy(range_number(F.col("key"), sorted(set(cuts))).alias("range")).agg(F.min("key").alias("key"))
    return sorted(row["key"] for row in starts.collect())


def range_number(key: Column, starts: list[int]) -> Column:
    """How many of the starts are not above the key."""
    edges = np.array(starts, np.int64)

    @F.arrow_udf("int")
    def number(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return number(key)


def starts_range(key: Column, starts: list[int]) -> Column:
    """Whether the key is one of the starts."""
    edges = np.array(starts, np.int64)

    @F.arrow_udf("boolean")
    def found(keys: pa.Array) -> pa.Array:
        return pa.array(np.isin(keys.to_numpy(zero_copy_only=False), edges))

    return found(key)
