"""The join of two tables, kept up to date as changes of either side arrive.

A record changes what it and the later records of its key do to the join, and
nothing else.  So a batch takes, for each of its keys, the stored records from
its earliest new one on and the two values that were current before, and writes
what has changed.  Readers take the latest version of each record's change, so
records can land in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.tables import TABLE_ORDER
from tidemark.plans.words import join_changes, joined_records
from tidemark.sources.topics import IDENTITY, read_topic_stream
from tidemark.streaming.jobs import AppPaths, start_stream, whole_batches
from tidemark.streaming.sinks import BATCH_COL, batch_writer, read_batches

STREAM = "table_join"
RECORD_ID = IDENTITY["word_log"]


def run_table_join(spark: SparkSession, source_dir: str, paths: AppPaths, max_files: int | None = None) -> StreamingQuery:
    """Write the changes of the abbreviation-description join that each batch causes."""
    write_records = batch_writer(paths.out("records"), record_id=RECORD_ID)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_records(batch.filter(joined_records()), batch_id)
        stored = read_batches(batch.sparkSession, paths.out("records")).filter(F.col(BATCH_COL) <= batch_id)
        batch_writer(paths.out("changes"))(_changes(stored, batch_id), batch_id)

    return start_stream(read_topic_stream(spark, source_dir, "word_log", max_files), write, paths, STREAM)


def _changes(stored: DataFrame, batch_id: int) -> DataFrame:
    """The effect of every record from the earliest new one of its key on."""
    place = F.struct(*TABLE_ORDER, F.when(F.col("topic") == "abbreviations", 0).otherwise(1).alias("side"))
    stored = stored.withColumn("place", place)
    since = stored.filter(F.col(BATCH_COL) == batch_id).groupBy("key").agg(F.min("place").alias("since"))
    touched = stored.join(since, "key")
    columns = [*RECORD_ID, "key", "value", "ts"]
    current = touched.filter("place < since").groupBy("key", "topic").agg(F.max_by(F.struct("part_no", "log_offset", "value", "ts"), "place").alias("row"))
    current = current.select("topic", "row.part_no", "row.log_offset", "key", "row.value", "row.ts")
    affected = touched.filter("place >= since").select(*columns)
    changes = join_changes(affected.unionByName(current))
    return changes.join(affected.select(*RECORD_ID), RECORD_ID, "left_semi")


def read_join_changes(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The changelog of the join: one row for each record that changed it."""
    written = read_batches(spark, paths.out("changes")).filter(F.col(BATCH_COL) < whole_batches(spark, paths, STREAM))
    others = [c for c in written.columns if c not in (*RECORD_ID, BATCH_COL)]
    latest = written.groupBy(*RECORD_ID).agg(F.max_by(F.struct(*others), BATCH_COL).alias("row"))
    return latest.select(*RECORD_ID, "row.*").filter("changed").drop("changed")
