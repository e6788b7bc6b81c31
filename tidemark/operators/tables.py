"""Tables from changelogs: latest value per key, changelog forms, validity intervals.

A topic read as a table keeps, per key, the value of its latest record; a null
value deletes the key.  Records are ordered by ``(ts, part_no, log_offset)``
unless a caller says otherwise.  Two shapes are offered:

* **snapshot** -- one row per live key (:func:`latest_per_key`, then drop deleted);
* **changelog** -- one row per update, carrying a ``deleted`` flag.

The latest row is chosen with ``max_by`` in a grouped aggregate, which Spark
combines map-side, so a hot key costs one partial row per task rather than
one task for all its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLE_ORDER = ["ts", "part_no", "log_offset"]


def latest_per_key(df: DataFrame, key: str = "key", order: list[str] | None = None) -> DataFrame:
    """The latest row of every key (null keys are skipped), all columns kept."""
    order = order or TABLE_ORDER
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(row, rank).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def snapshot(changes: DataFrame, key: str = "key", order: list[str] | None = None, deleted: str = "deleted") -> DataFrame:
    """Live keys of a changelog: the latest change per key, unless it deletes."""
    return latest_per_key(changes, key, order).filter(~F.col(deleted)).drop(deleted)


def filter_changelog(changes: DataFrame, predicate: Column, deleted: str = "deleted") -> DataFrame:
    """Table filter in changelog form: an update failing the predicate becomes a deletion."""
    return changes.withColumn(deleted, F.col(deleted) | ~F.coalesce(predicate, F.lit(False)))


def map_changelog(changes: DataFrame, out: str, expr: Column, deleted: str = "deleted") -> DataFrame:
    """Table map-values in changelog form: deletions pass through with a null value."""
    return changes.withColumn(out, F.when(~F.col(deleted), expr))


def validity_intervals(
    changes: DataFrame,
    key: str = "key",
    order: list[str] | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Each change with the time range during which it is the current value.

    Adds ``valid_from`` (its own time) and ``valid_to`` (the next change's time
    for the same key, null when it is the last).  A value is current at time
    ``t`` when ``valid_from <= t < valid_to``.  Changes that are superseded at
    the same instant get an empty range, so the last of a tie wins.  The
    window runs over the changelog of one key -- a table's update history,
    not the event stream being enriched.
    """
    order = order or TABLE_ORDER
    w = Window.partitionBy(key).orderBy(*order)
    return changes.withColumn("valid_from", F.col(time_col)).withColumn(
        "valid_to", F.lead(F.col(time_col)).over(w)
    )
