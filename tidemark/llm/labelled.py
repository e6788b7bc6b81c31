"""Bounded samples of labelled documents, for models that are fitted once and broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and 0/1 labels of at most ``rows`` documents, chosen by a hash of the id.

    Rows without an id or label are passed over; of repeated ids one row counts.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()
    ids, values = chosen.column("id").to_numpy(), chosen.column("label").to_numpy()
    order = np.argsort(ids)
    return ids[order], values[order]


def with_labels(chunks: Iterator[pa.RecordBatch], ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of (doc_id, text) batches that are in the sample, with their labels."""
    for chunk in chunks:
        own = chunk.column("doc_id").to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(ids, own), max(len(ids) - 1, 0))
        found = ids[at] == own if len(ids) else np.zeros(len(own), bool)
        if found.any():
            yield chunk.filter(pa.array(found)), labels[at[found]]
