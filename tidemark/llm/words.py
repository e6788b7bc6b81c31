"""Words of a text column as 64-bit hashes, found with array operations over whole Arrow batches.

Two kinds of words are cut from the UTF-8 bytes.  ``BLANKS`` splits at space,
tab, line feed, vertical tab, form feed and carriage return only; ``LETTERS``
keeps runs of letters, digits and every character outside ASCII.  A-Z count as
a-z in both.  Equal words have equal hashes everywhere, so tasks can count and
match words without sharing a vocabulary.  Two different words share a hash
with probability near n^2 / 2^65 over n distinct words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IS_BLANK = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_IS_LETTER = ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)

# Per byte value: 0 where it separates words, else a non-zero code.  NUL can be part of a word cut at blanks.
BLANKS = np.where(_IS_BLANK, 0, _LOWER.astype(np.uint16) + 1)
LETTERS = np.where(_IS_LETTER, _LOWER.astype(np.uint16) + 1, 0)

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_chunk_powers = lru_cache(1)(_powers)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for chunks of up to n bytes; only tables of the usual size are kept."""
    return _powers(n) if n > CHUNK_BYTES else _chunk_powers(CHUNK_BYTES)


def release_memory() -> None:
    """Give free memory back to the system, as worker processes live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its n texts; nulls are empty texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices with at most ``limit`` bytes of text and CHUNK_ROWS rows each; a longer text comes alone and whole."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
            stop = min(stop, start + CHUNK_ROWS)
            yield batch.slice(start, stop - start)
            start = stop
    batch = size = None
    release_memory()


def word_spans(raw: np.ndarray, at: np.ndarray, codes: np.ndarray, joints: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Hash of every word, the n + 1 word offsets of the n texts, and where each word starts and stops in ``raw``.

    Words are also cut before each place in ``joints``.
    """
    code = codes[raw]
    inside = code != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]  # words end where their text ends
    if joints is not None:
        cuts = np.r_[cuts, joints]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(code * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[stop] - sums[start]) * down[start]) if len(start) else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(start, at), start, stop


def word_hashes(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the n + 1 word offsets of the n texts."""
    return word_spans(*utf8(texts), codes)[:2]


def hash_word(word: str, codes: np.ndarray = BLANKS) -> int:
    """Hash of a single word."""
    return int(word_hashes(pa.array([word]), codes)[0][0])


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on, for one sequence of at least n words."""
    size = len(hashes) - n + 1
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + size]
    return mix(out)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated index ranges start, start + 1, ... of the given lengths."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
