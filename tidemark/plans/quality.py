"""Bad-record handling for the order topic: skip, budget, dead letter, size guard, tap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.quality import error_budget_report, enforce_error_budget, observed, reject_counts, size_guard
from tidemark.plans.orders import ORDER_ID, order_rejects, stream_source
from tidemark.sources.decode import MALFORMED_JSON, INVALID_FIELD
from tidemark.sources.topics import read_topic

DEFAULT_BUDGET = 25
DEFAULT_MAX_BYTES = 8192


def dead_letter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undecodable order records with partition, offset, raw payload and reason."""
    return order_rejects(spark, base_dir)


def write_dead_letters(rejects: DataFrame, out_dir: str) -> None:
    """Write rejects to their own folder, one sub-folder per source partition."""
    rejects.write.mode("append").partitionBy("part_no").parquet(out_dir)


def skip_corrupt(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many order records were skipped, per partition and reason."""
    return reject_counts(order_rejects(spark, base_dir), ["part_no", "reason"])


def error_budget(spark: SparkSession, base_dir: str, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Per partition: undecodable records and the offset of the first one beyond ``budget``.

    Null payloads are deletions, not errors, and a partition without errors
    has a row too.  Run :func:`run_error_budget` to
    also stop the job when a budget is exceeded.
    """
    errors = order_rejects(spark, base_dir).filter(F.col("reason").isin(MALFORMED_JSON, INVALID_FIELD))
    partitions = read_topic(spark, base_dir, "order_log").select("part_no").distinct()
    return partitions.join(error_budget_report(errors, budget), "part_no", "left").select(
        "part_no", F.coalesce("undecodable", F.lit(0)).alias("undecodable"), "first_failure_offset"
    )


def run_error_budget(spark: SparkSession, base_dir: str, report_dir: str, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Write the budget report, then fail if any partition went over budget."""
    report = error_budget(spark, base_dir, budget)
    report.write.mode("overwrite").parquet(report_dir)
    written = spark.read.parquet(report_dir)
    enforce_error_budget(written)
    return written


def sink_guard(spark: SparkSession, base_dir: str, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Records whose payload fits the sink's size limit; oversized ones are dropped."""
    records = stream_source(spark, base_dir).filter(F.col("payload").isNotNull())
    ok, _ = size_guard(records, F.col("payload"), max_bytes)
    return ok.select(*ORDER_ID, F.col("payload_bytes").cast("int").alias("payload_bytes"))


def run_sink_guard(spark: SparkSession, base_dir: str, out_dir: str, max_bytes: int = DEFAULT_MAX_BYTES) -> int:
    """Write the records that fit and return how many oversized records were dropped."""
    records = stream_source(spark, base_dir).filter(F.col("payload").isNotNull())
    sized = records.withColumn("payload_bytes", F.octet_length("payload"))
    big = F.col("payload_bytes") > max_bytes
    watched, obs = observed(sized, "sink_guard", F.count(F.when(big, 1)).alias("dropped"))
    watched.filter(~big).drop("payload_bytes").write.mode("overwrite").parquet(out_dir)
    return int(obs.get["dropped"])


def tap(spark: SparkSession, base_dir: str, label: str = "orders_in") -> DataFrame:
    """Pass the order records through unchanged and report what was observed under ``label``.

    The records flow to a no-op sink here; in a job the same observed
    DataFrame feeds the next step.
    """
    records = stream_source(spark, base_dir)
    watched, obs = observed(
        records,
        label,
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("payload").isNull(), 1)).alias("null_payloads"),
    )
    watched.write.format("noop").mode("overwrite").save()
    m = obs.get
    return spark.createDataFrame(
        [(label, int(m["records"]), int(m["null_keys"]), int(m["null_payloads"]))],
        "label string, records bigint, null_keys bigint, null_payloads bigint",
    )
