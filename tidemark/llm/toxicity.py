"""Toxicity scores from two discounted models of single words, one of toxic and one of ordinary documents.

Both models discount their own word counts and back off to counts shared by the
two classes.  A word that is rare, or that both classes use alike, is left to
the shared counts altogether and so speaks for neither class.  A document's
score compares its log-likelihoods under the models, normalised by its length.
Counts are of documents that use a word, and words are hashed into a table of
fixed size, which bounds what is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import labelled_sample, with_labels
from tidemark.llm.words import LETTERS, text_chunks, word_hashes

SLOTS = 1 << 20
SAMPLE_ROWS = 50_000
DISCOUNT = 0.75
# A word counts for a class if that class uses it so many times as often as the other does, and the
# difference is so many standard deviations wide.
TIMES, DEVIATIONS = 20.0, 4.0


@dataclass(frozen=True)
class ToxicityModel:
    ratios: np.ndarray  # per slot: log-probability in toxic less that in ordinary documents
    weight: float
    bias: float


def _used_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every distinct word of every text."""
    hashes, bounds = word_hashes(texts, LETTERS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    cells = np.unique(text * SLOTS + (hashes % np.uint64(SLOTS)).astype(np.int64))
    return cells // SLOTS, cells % SLOTS


def _compared(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each text over the square root of its number of distinct words."""
    text, slots = _used_words(texts)
    return np.bincount(text, ratios[slots], len(texts)) / np.sqrt(np.maximum(np.bincount(text, minlength=len(texts)), 1))


def class_ratios(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-ratio of the two models' probabilities for every slot, from the classes' counts."""
    if not toxic.sum() or not ordinary.sum():
        return np.zeros(len(toxic), np.float32)
    both = toxic + ordinary
    shared = (both + 0.5) / (both + 0.5).sum()

    def probability(own: np.ndarray) -> np.ndarray:
        discount = np.minimum(own, DISCOUNT)
        return (own - discount + discount.sum() * shared) / own.sum()

    share = toxic.sum() / both.sum()
    deviation = np.abs(toxic - share * both) / np.sqrt((both + 1) * share * (1 - share))
    ratio = np.log(probability(toxic) / probability(ordinary))
    return np.where((deviation > DEVIATIONS) & (np.abs(ratio) > np.log(TIMES)), ratio, 0).astype(np.float32)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Weight and bias of a one-variable logistic regression, slightly held towards zero."""
    beta, design = np.zeros(2), np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the (doc_id, text) documents that ``labels`` marks 1 or 0, from ``sample_rows`` of them at most."""
    context = docs.sparkSession.sparkContext
    sample = context.broadcast(labelled_sample(labels, label, sample_rows))
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS), np.int32)
        for chunk, marked in with_labels(text_chunks(batches), *sample.value):
            text, slots = _used_words(chunk.column("text"))
            for value in (0, 1):
                counts[value] += np.bincount(slots[marked[text] == value], minlength=SLOTS).astype(np.int32)
        used = np.flatnonzero(counts.any(axis=0))
        for part in np.array_split(used, len(used) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *(pa.array(c[part]) for c in counts)], ["slot", "ordinary", "toxic"])

    summed = docs.mapInArrow(count, "slot int, ordinary int, toxic int").groupBy("slot").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, SLOTS))
    for value, name in enumerate(("ordinary", "toxic")):
        counts[value, summed.column("slot").to_numpy()] = summed.column(name).to_numpy()
    ratios = context.broadcast(class_ratios(counts[1], counts[0]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, marked in with_labels(text_chunks(batches), *sample.value):
            yield pa.RecordBatch.from_arrays([pa.array(_compared(chunk.column("text"), ratios.value)), pa.array(marked.astype(np.int32))], ["x", "y"])

    seen = docs.mapInArrow(compare, "x double, y int").toArrow()
    return ToxicityModel(ratios.value, *logistic(seen.column("x").to_numpy(), seen.column("y").to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document, score being the probability of toxicity.

    A null text scores like an empty one, which has no word that speaks for a class.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for chunk in text_chunks(batches):
            x = m.weight * _compared(chunk.column("text"), m.ratios) + m.bias
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
