"""Exactly-once outputs for micro-batch jobs, and readers for what they wrote.

Spark's checkpoint records which input each micro-batch covered; after a
failure the last batch is replayed with the same id.  Writing every batch to a
folder named by its id, replacing whatever a failed attempt left there, makes
the replay idempotent: output equals one uninterrupted run.

Views keep "the current row per key" the same way: each batch writes only the
keys it changed; a reader takes, per key, the row of the highest batch id.

Totals are kept without state between batches: each batch writes the totals of
its own rows, and a reader merges them per key.  Every ``WHOLE_EVERY``-th batch
also takes in all before it, so a reader never merges more than that many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import MAX_REPLICATED_ROWS
from tidemark.session import run_dir

BATCH_COL = "batch_id"
WHOLE_EVERY = 20
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def write_new(
    df: DataFrame, batch_id: int, record_id: list[str], written_to: list[str], write: Callable[[DataFrame], None], fmt: str = "parquet", max_rows: int = MAX_REPLICATED_ROWS
) -> None:
    """Call ``write`` with the batch's records that no earlier batch wrote to ``written_to``, each once.

    Only the identities are shuffled.  Those with several copies are few as a
    rule, so every worker gets them all and the records stay where they were
    read.  Beyond ``max_rows`` of them, the records are shuffled by identity.
    """
    ids = df.select(*record_id).persist()
    rows = ids.withColumn("_new", F.lit(1))
    repeated = None
    try:
        if batch_id > 0:
            low, high = ids.select(F.min("log_offset"), F.max("log_offset")).first()
            for folder in written_to:
                written = df.sparkSession.read.format(fmt).load(folder)
                written = written.filter((F.col(BATCH_COL) < batch_id) & F.col("log_offset").between(low, high))
                rows = rows.unionByName(written.select(*record_id, F.lit(0).alias("_new")))
        counts = rows.groupBy(*record_id).agg(F.sum("_new").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
        repeated = counts.filter("_copies > 0 and _rows > 1").select(*record_id, (F.col("_copies") < F.col("_rows")).alias("_written")).persist()
        n = repeated.count()
        if n == 0:
            new = df
        elif n <= max_rows:
            copies = df.join(F.broadcast(repeated.filter("not _written")), record_id, "left_semi").dropDuplicates(record_id)
            new = df.join(F.broadcast(repeated), record_id, "left_anti").unionByName(copies)
        else:
            new = df.dropDuplicates(record_id).join(repeated.filter("_written"), record_id, "left_anti")
        write(new.select(df.columns))
    finally:
        ids.unpersist()
        if repeated is not None:
            repeated.unpersist()


def batch_writer(
    out_dir: str, fmt: str = "parquet", record_id: list[str] | None = None, decode: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``out_dir/batch_id=<id>`` (replace on replay).

    With ``record_id``, each record is written once however late a copy of it
    lands: copies within the batch are dropped, and so are records that an
    earlier batch wrote.  Of those, only files that overlap the batch's
    offsets are read.  ``decode`` then turns the records that are left into
    the rows to write; a batch is read more than once, so costly steps belong there.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        def save(rows: DataFrame) -> None:
            rows = decode(rows) if decode else rows
            rows.write.mode("overwrite").format(fmt).save(f"{out_dir.rstrip('/')}/{BATCH_COL}={batch_id}")

        if record_id is None:
            save(df)
        else:
            write_new(df, batch_id, record_id, [out_dir], save, fmt)

    return write


def fanout_writer(
    targets: dict[str, tuple[Callable[[DataFrame], DataFrame], str]], record_id: list[str], decode: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function sending one batch to several outputs, each idempotent.

    ``targets`` maps a name to ``(transform, out_dir)``.  The records that no
    output has yet are decoded once, into a table that is deleted when all
    outputs are written; so no filter of an output parses a payload again.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(run_dir(spark, "decoded-batch"))

        def save(new: DataFrame) -> None:
            rows = decode(new)
            rows.write.parquet(str(path))
            rows = spark.read.schema(rows.schema).parquet(str(path))
            for transform, out_dir in targets.values():
                batch_writer(out_dir)(transform(rows), batch_id)

        try:
            write_new(df, batch_id, record_id, [out_dir for _, out_dir in targets.values()], save)
        finally:
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    return write


def write_partitions(df: DataFrame, path: str, by: str) -> None:
    """Write a folder for each of the few values of ``by``, without sorting the rows by it."""
    spark = df.sparkSession
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, "8")
    try:
        df.write.mode("overwrite").partitionBy(by).parquet(path)
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def read_batches(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """Everything the batch writer wrote, with the ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(out_dir)


def read_view(spark: SparkSession, out_dir: str, key_cols: list[str]) -> DataFrame:
    """The current row per key of an upserted view: the row from the latest batch."""
    df = read_batches(spark, out_dir)
    others = [c for c in df.columns if c not in key_cols and c != BATCH_COL]
    latest = F.max_by(F.struct(*others), F.col(BATCH_COL)).alias("_row")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in others])


def write_totals(totals: DataFrame, batch_id: int, out_dir: str, keys: list[str], merged: Callable[[], list[Column]]) -> None:
    """Write a batch's totals per key; ``merged`` gives the aggregates that make several batches' totals one."""
    if batch_id > 0 and batch_id % WHOLE_EVERY == 0:
        earlier = read_totals(totals.sparkSession, out_dir, keys, merged, before=batch_id)
        totals = totals.unionByName(earlier).groupBy(*keys).agg(*merged())
    batch_writer(out_dir)(totals, batch_id)


def read_totals(spark: SparkSession, out_dir: str, keys: list[str], merged: Callable[[], list[Column]], before: int | None = None) -> DataFrame:
    """Totals per key over all batches, or over those before one."""
    df = read_batches(spark, out_dir)
    if before is None:
        last = df.agg(F.max(BATCH_COL)).first()[0] or 0
    else:
        last = max(before - 1, 0)
        df = df.filter(F.col(BATCH_COL) < before)
    return df.filter(F.col(BATCH_COL) >= last - last % WHOLE_EVERY).groupBy(*keys).agg(*merged())
