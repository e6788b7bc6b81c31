"""Data-quality operators: split accepted from rejected rows, budgets, size guards, taps.

Each operator keeps the row-level decision in Spark expressions and reports
through aggregates or Spark's observed metrics, so nothing is gathered on the
driver beyond a handful of counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.operators.scan import Spec, offset_block, running


class BudgetExceeded(RuntimeError):
    """Raised when a partition has more undecodable records than its budget."""


def reject_counts(rejects: DataFrame, by: list[str]) -> DataFrame:
    """Number of rejected records per group (e.g. topic partition and reason)."""
    return rejects.groupBy(*by).agg(F.count(F.lit(1)).alias("skipped"))


def error_budget_report(errors: DataFrame, budget: int, partition_col: str = "part_no", offset_col: str = "log_offset", block: int = 1 << 13) -> DataFrame:
    """Per partition: error count, and the offset of the first error beyond the budget.

    The rank of each error within its partition comes from an ordered running
    count over offset blocks, so a partition's errors are never gathered in
    one task.
    """
    ranked = running(
        errors.select(partition_col, offset_col),
        [partition_col],
        [offset_col],
        offset_block(offset_col, block),
        [Spec("count", F.lit(1), "_rank")],
    )
    return ranked.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("undecodable"),
        F.min(F.when(F.col("_rank") == budget + 1, F.col(offset_col))).alias("first_failure_offset"),
    )


def enforce_error_budget(report: DataFrame, partition_col: str = "part_no") -> None:
    """Fail the job when any partition exceeded its budget (one small aggregate)."""
    over = report.filter(F.col("first_failure_offset").isNotNull())
    first = over.orderBy(partition_col).select(partition_col, "first_failure_offset").limit(1).collect()
    if first:
        p, off = first[0]
        raise BudgetExceeded(f"partition {p}: undecodable record beyond the budget at offset {off}")


def size_guard(df: DataFrame, payload: Column, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose payload fits ``max_bytes`` (UTF-8) and oversized ones."""
    sized = df.withColumn("payload_bytes", F.octet_length(payload))
    return sized.filter(F.col("payload_bytes") <= max_bytes), sized.filter(F.col("payload_bytes") > max_bytes)


def observed(df: DataFrame, label: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics to a step; they are filled when an action runs the step."""
    obs = Observation(label)
    return df.observe(obs, *metrics), obs
