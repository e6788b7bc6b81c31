"""Fingerprints of texts by consistent weighted sampling.

A text is a weighted set: its word pairs, each with its number of occurrences.
For every sample, each pair draws from two gamma distributions and a uniform
one, and the draws and the weight decide the pair that is kept (improved
consistent weighted sampling).  Two texts keep the same pair at the same weight
level with a probability equal to their generalised Jaccard similarity, the sum
of the smaller weights over the sum of the larger ones.  So the share of equal
samples estimates it, with a standard error of at most 0.5 / sqrt(SAMPLES).

The draws come from a table of 65,536 triples; a pair's hash picks another
triple for each sample.  A fingerprint is text, four hex digits per sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.ranges import order_key, range_number, range_starts, starts_range
from tidemark.llm.words import BLANKS, mix, shingles, text_chunks, word_hashes

SAMPLES = 128
WORDS = 2
CHUNK_BYTES = 1 << 18  # of text at a time, so that its terms stay in the processor's cache
NOTHING = 0xFFFF  # every sample of a text without words

_TERM_BITS = np.uint64(48)
_LOW_HALF = np.uint64(0xFFFFFFFF)
_CELLS = 1 << 16


def _uniform(stream: int) -> np.ndarray:
    """A fixed table of numbers in (0, 1)."""
    at = mix(np.arange(_CELLS, dtype=np.uint64) + np.uint64((stream + 1) << 32))
    return ((at >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


# Gamma(2, 1) is the sum of two exponential draws.
_RATE, _SCALE = (-np.log(_uniform(i) * _uniform(i + 1)) for i in (0, 2))
_LOG_SCALE = np.log(_SCALE)
_SHIFT = _uniform(4)
_PICK = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def _ordered(cost: np.ndarray) -> np.ndarray:
    """Single-precision numbers as the upper half of integers in the same order."""
    bits = cost.astype(np.float32).view(np.uint32)
    bits = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31))
    return bits.astype(np.uint64) << np.uint64(32)


_COST_OF_ONE = _ordered(_LOG_SCALE - _RATE * (1 - _SHIFT))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, hash and count of every distinct word pair; a text of one word has that word."""
    hashes, at = word_hashes(texts, BLANKS)
    size = np.diff(at)
    if len(hashes) >= WORDS:
        pairs = np.concatenate([shingles(hashes, WORDS), hashes[1 - WORDS :]])
        owner = np.repeat(np.arange(len(size), dtype=np.uint64), size)
        whole = np.ones(len(hashes), bool)
        for k in range(1, WORDS):  # passages that run into the next text
            whole[(at[1:] - k)[size >= WORDS]] = False
        pairs = np.where((size < WORDS)[owner.astype(np.int64)], hashes, pairs)
    else:
        pairs, owner, whole = hashes, np.repeat(np.arange(len(size), dtype=np.uint64), size), np.ones(len(hashes), bool)
    keys = np.sort((owner << _TERM_BITS | pairs >> np.uint64(16))[whole])
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[first], np.diff(np.append(first, len(keys)))
    return (keys >> _TERM_BITS).astype(np.int64), mix(keys & np.uint64((1 << 48) - 1)), counts


def sample_texts(texts: pa.Array) -> np.ndarray:
    """The kept sample of every text (rows) in every draw (columns), as 16-bit hashes."""
    owner, terms, counts = _terms(texts)
    kept = np.full((len(texts), SAMPLES), NOTHING, np.uint16)
    if not len(terms):
        return kept
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    name = terms & _LOW_HALF
    many = np.flatnonzero(counts > 1)
    weight, repeated = np.log(counts[many]), terms[many]
    cell, key = np.empty_like(terms), np.empty_like(terms)
    best = np.empty((SAMPLES, len(starts)), np.uint64)
    for k, pick in enumerate(_PICK):
        np.multiply(terms, pick, out=cell)
        np.right_shift(cell, np.uint64(48), out=cell)
        np.take(_COST_OF_ONE, cell.view(np.int64), out=key, mode="clip")
        np.bitwise_or(key, name, out=key)
        if len(many):
            own = cell[many].view(np.int64)
            level = np.floor(weight / _RATE[own] + _SHIFT[own])
            cost = _LOG_SCALE[own] - _RATE[own] * (level + 1 - _SHIFT[own])
            key[many] = _ordered(cost) | ((repeated + level.astype(np.uint64) * _PICK[0]) & _LOW_HALF)
        np.minimum.reduceat(key, starts, out=best[k])
    kept[owner[starts]] = (mix(best & _LOW_HALF) % np.uint64(NOTHING)).T
    return kept


def _hex(samples: np.ndarray) -> pa.Array:
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)
    nibbles = (samples[:, :, None] >> np.array([12, 8, 4, 0], np.uint16)) & np.uint16(15)
    size = 4 * samples.shape[1]
    offsets = np.arange(len(samples) + 1, dtype=np.int32) * size
    return pa.StringArray.from_buffers(len(samples), pa.py_buffer(offsets), pa.py_buffer(digits[nibbles].tobytes()))


def with_fingerprints(docs: DataFrame, column: str = "text", name: str = "fingerprint", keep: bool = True) -> DataFrame:
    """The rows with the fingerprint of a text column, which is left out unless ``keep``.

    Null texts count as empty; texts without words are alike.  A column called
    ``name`` is replaced.
    """
    docs = docs.drop(name)
    columns = [c for c in docs.columns if keep or c != column]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, column, CHUNK_BYTES):
            found = _hex(sample_texts(batch.column(column)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], found], [*columns, name])

    return docs.mapInArrow(add, StructType([*[docs.schema[c] for c in columns], StructField(name, StringType())]))


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of equal samples of two fingerprints, 0 to 1: an estimate of their texts' similarity."""
    sides = ["".join(side.to_pylist()).encode("ascii") for side in (left, right)]
    a, b = (np.frombuffer(side, "S4").reshape(len(left), SAMPLES) for side in sides)
    return pa.array((a == b).mean(axis=1) if len(left) else np.zeros(0))


def with_next(df: DataFrame, id_column: str, columns: list[str], starts: list[int] | None = None) -> DataFrame:
    """The rows with ``next_<column>`` of the row that follows by id; the first row follows the last.

    Rows are dealt to tasks by ranges of ids, and the first of every range is
    copied to the range before it.  Null ids come first; rows with the same id
    follow each other in the order of their values.  Give the range ``starts``
    of the ids where ``df`` is costly to compute, as finding them takes passes.
    """
    key = order_key(id_column)
    starts = range_starts(df, id_column) if starts is None else starts
    number = range_number(F.col("key"), starts) - 1
    before = F.when(F.col("range") == 0, len(starts) - 1).otherwise(F.col("range") - 1)
    rows = df.select(F.struct(*df.columns).alias("row"), key.alias("key")).withColumns({"range": number, "is_start": starts_range(F.col("key"), starts)})
    places = F.array(F.struct("range", F.lit(False).alias("copied")), F.when(F.col("is_start"), F.struct(before.alias("range"), F.lit(True).alias("copied"))))
    rows = rows.select("row", "key", F.explode(F.array_compact(places)).alias("place")).select("row", "key", "place.*")
    order = Window.partitionBy("range").orderBy("copied", "key", F.xxhash64(*[F.col(f"row.{c}") for c in columns]))
    following = F.lead(F.struct(*[F.col(f"row.{c}").alias(c) for c in columns])).over(order)
    rows = rows.withColumn("following", following).filter(~F.col("copied"))
    return rows.select("row.*", *[F.col(f"following.{c}").alias(f"next_{c}") for c in columns])
