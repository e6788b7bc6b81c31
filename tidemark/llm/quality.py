"""Quality scores by a vote of the most similar labelled documents.

Documents become latent-semantic vectors: weighted counts of hashed terms,
projected on the leading singular vectors of a labelled sample.  Terms are the
words, their shapes (runs of capitals, small letters, digits and of each
punctuation mark) and immediate repetitions, so texts that are written alike
lie close together.  The labelled vectors are broadcast; every document is
compared with all of them, in blocks, and its nearest neighbours vote with
their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import labelled_sample, with_labels
from tidemark.llm.words import BLANKS, text_chunks, utf8, word_spans

SAMPLE_ROWS = 6_000
WORD_TERMS, SHAPE_TERMS = 1024, 1023
TERMS = WORD_TERMS + SHAPE_TERMS + 1
TOPICS = 48
NEIGHBOURS = 15

_BYTES = np.arange(256, dtype=np.uint8)
_SHAPE = _BYTES.copy()
for _first, _last, _as in ((65, 90, 65), (97, 122, 97), (48, 57, 48), (128, 255, 97), (9, 13, 32)):
    _SHAPE[_first : _last + 1] = _as


@dataclass(frozen=True)
class QualityModel:
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.Array) -> np.ndarray:
    """Per text, how often each hashed term occurs."""
    raw, at = utf8(texts)
    words, bounds, *_ = word_spans(raw, at, BLANKS)
    shape = _SHAPE[raw]
    turns = np.ones(len(raw), bool)
    turns[1:] = (shape[1:] != shape[:-1]) | (shape[1:] == 32)
    turns[at[:-1][at[:-1] < len(raw)]] = True
    kept = np.r_[0, np.cumsum(turns)]
    shapes, *_ = word_spans(shape[turns], kept[at], np.where(BLANKS > 0, _BYTES.astype(np.uint16) + 1, 0))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
    cells = [
        text * TERMS + (words % np.uint64(WORD_TERMS)).astype(np.int64),
        text * TERMS + WORD_TERMS + (shapes % np.uint64(SHAPE_TERMS)).astype(np.int64),
        text[again] * TERMS + TERMS - 1,
    ]
    return np.bincount(np.concatenate(cells), minlength=len(texts) * TERMS).reshape(len(texts), TERMS).astype(np.float32)


def _weighted(counts: np.ndarray) -> np.ndarray:
    """Square roots of the shares that terms have in their text, words and shapes apart."""
    counts = counts.copy()
    total = np.maximum(counts[:, :WORD_TERMS].sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts / total)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def latent_space(weighted: np.ndarray, topics: int = TOPICS) -> np.ndarray:
    """Projection of terms on the leading singular vectors, found by subspace iteration."""
    start = np.random.default_rng(0).standard_normal((weighted.shape[1], min(topics, *weighted.shape)))
    basis = start.astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    return basis.astype(np.float32)


def vote(vectors: np.ndarray, model: QualityModel) -> np.ndarray:
    """Share of label 1 among the nearest labelled vectors, weighted by their cosine."""
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    cosines = vectors @ model.vectors.T
    k = min(NEIGHBOURS, len(model.labels))
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(np.float64)
    return (weight * model.labels[near]).sum(axis=1) / weight.sum(axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from the (doc_id, text) documents that ``labels`` marks 1 or 0, from ``sample_rows`` of them at most."""
    sample = docs.sparkSession.sparkContext.broadcast(labelled_sample(labels, label, sample_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, marked in with_labels(text_chunks(batches), *sample.value):
            counts = term_counts(chunk.column("text")).astype(np.int32)
            for start in range(0, len(counts), 256):
                part = slice(start, start + 256)
                rows = [pa.array([c.tobytes() for c in counts[part]], pa.binary()), pa.array(marked[part].astype(np.int32)), chunk.column("doc_id")[part]]
                yield pa.RecordBatch.from_arrays(rows, ["counts", "label", "doc_id"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "counts binary, label int, doc_id long").toArrow().sort_by("doc_id")
    counts = np.frombuffer(b"".join(found.column("counts").to_pylist()), np.int32).reshape(-1, TERMS)
    weighted = _weighted(counts.astype(np.float32))
    projection = latent_space(weighted) if len(weighted) else np.zeros((TERMS, 1), np.float32)
    return QualityModel(projection, _unit(weighted @ projection), found.column("label").to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with ``score``, the share of good neighbours; a null text is an empty one."""
    fields = [f for f in docs.schema if f.name != "score"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", score double"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for chunk in text_chunks(batches, limit=1 << 20):
            for start in range(0, chunk.num_rows, 512):
                part = chunk.slice(start, 512)
                vectors = _unit(_weighted(term_counts(part.column("text"))) @ m.projection)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vote(vectors, m))], [*part.schema.names, "score"])

    return docs.select(*[f"`{f.name}`" for f in fields]).mapInArrow(score, schema)
