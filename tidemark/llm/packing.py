"""Packing tokenized documents into training sequences of a fixed length.

Only documents longer than a sequence are cut.  Where the pieces go depends on
nothing but their lengths, so the packing is worked out on the number of pieces
of each length, a table no longer than a sequence: best-two-fit fills one
sequence greedily, tries to trade its smallest piece for two that fill it
better, and repeats the result for as many sequences as the pieces allow.
Each piece then looks its place up by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from tidemark.llm.words import BLANKS, gather, text_chunks, utf8, word_spans
from tidemark.session import stored

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
KNOWN_WORDS = 500_000


# Latin letters, and ASCII punctuation after them other than an apostrophe.
_PLAIN = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F]+)([!-&(-/:-@\[-`{-~]*)")
_IS_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_IS_MARK = np.array([bool(_PLAIN.fullmatch("a" + chr(b))) and b < 128 and not chr(b).isalpha() for b in range(256)])


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space: each distinct word is encoded once and remembered by its hash."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Some tokenizers hand their model letters in lower case, as the characters that stand for their bytes.
        letters = [c for c in map(chr, range(0x41, 0x180)) if _PLAIN.fullmatch(c)]
        self.letters = {ord(c): self._prepared(c) for c in letters}
        self.plain = self._prepared("Ab\u00c9z;.") == [*self._prepared("ab\u00e9z"), *self._prepared(";.")] and self._prepared("Ab") == ["ab"]
        self.letters = {c: "".join(prepared) for c, prepared in self.letters.items()}
        self.codes = BLANKS if self.plain else np.where(BLANKS > 0, np.arange(1, 257), 0)
        self.forget()

    def _prepared(self, text: str) -> list[str]:
        """The pieces of a text that reach the tokenizer's model."""
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if t.normalizer else text
        return [piece for piece, _ in t.pre_tokenizer.pre_tokenize_str(text)] if t.pre_tokenizer else [text]

    def forget(self) -> None:
        self.marks: dict[str, list[int]] = {"": []}
        self.words, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # ascending hashes, and each word's place in lengths
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode_word(self, word: str) -> list[int]:
        plain = _PLAIN.fullmatch(word) if self.plain else None
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        letters, marks = plain.groups()
        if marks not in self.marks:
            self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        return [token.id for token in self.tokenizer.model.tokenize(letters.translate(self.letters))] + self.marks[marks]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = [self._encode_word(w) for w in words]
        number = np.r_[self.number, np.arange(len(words)) + len(self.lengths)]
        hashes = np.r_[self.words, hashes]
        order = np.argsort(hashes, kind="stable")
        self.words, self.number = hashes[order], number[order]
        self.lengths = np.r_[self.lengths, [len(x) for x in encoded]].astype(np.int64)
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has."""
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        raw, at = utf8(texts)
        # Where letters are tokens of their own, the marks after them are words too.
        marks = np.flatnonzero(_IS_ASCII_LETTER[raw[:-1]] & _IS_MARK[raw[1:]]) + 1 if self.plain else None
        hashes, bounds, start, stop = word_spans(raw, at, self.codes, marks)
        hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.words, assume_unique=True)
        if new.any():
            data = raw.tobytes()
            self._learn(hashes[new], [data[a:b].decode() for a, b in zip(start[first[new]].tolist(), stop[first[new]].tolist())])
        number = self.number[np.searchsorted(self.words, hashes)][which]
        starts = np.cumsum(self.lengths) - self.lengths
        each = self.lengths[number]
        return self.ids[gather(starts[number], each)], np.diff(np.r_[0, np.cumsum(each)][bounds])


@lru_cache(1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every document's tokens and a closing ``end_id``, cut into pieces of ``capacity``; only a last piece is shorter.

    Columns: doc_id, piece (from 0), start (tokens before it), length and
    ids_crc32 (of the ids as little-endian 32-bit numbers), with ``keep_ids``
    also ids, as bytes that :func:`unpacked_ids` reads: two for each id where
    the vocabulary allows.  A null text is an empty one, a piece of one token.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        small = "<u2" if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        for chunk in text_chunks(batches):
            ids, counts = encoder.encode(chunk.column("text"))
            ends = np.cumsum(counts)
            rows = []
            for doc, end, count in zip(chunk.column("doc_id").to_pylist(), ends, counts):
                own = np.append(ids[end - count : end], np.uint32(end_id))
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity].astype("<u4")
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()), *([part.astype(small).tobytes()] if keep_ids else [])))
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names[: len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA + (", ids binary" if keep_ids else ""))


def unpacked_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with their token ids as lists instead of bytes, in batches of bounded size."""
    for chunk in text_chunks(batches, "ids"):
        length = chunk.column("length").to_numpy()
        data = b"".join(chunk.column("ids").to_pylist())
        ids = np.frombuffer(data, f"<u{len(data) // length.sum()}").astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)], pa.int32()), pa.array(ids))
        yield chunk.set_column(chunk.schema.get_field_index("ids"), "ids", lists)


def best_two_fit(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Places for ``counts[n]`` pieces of each length n.

    A row says where pieces of one length go: the ``repeat`` pieces from
    ``rank`` on stand at ``offset`` of the sequences from ``sequence`` on.
    """
    left, ranks = counts.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64)
    lengths, sequence, places = np.arange(capacity + 1), 0, []
    while left.any():
        fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))  # the largest piece left of at most so many tokens
        packed, gap, limit = [], capacity, capacity
        while best := int(fits[min(gap, limit)]):
            packed += [best] * int(min(gap // best, left[best]))
            gap, limit = capacity - sum(packed), best - 1
        smallest = packed.pop()
        gap += smallest
        free = left - np.bincount(packed, minlength=capacity + 1)
        fits = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        larger = np.flatnonzero(free[: gap + 1] > 0)
        other = fits[np.minimum(gap - larger, np.where(free[larger] > 1, larger, larger - 1))]
        both = np.where(other > 0, larger + other, 0)
        best = int(np.argmax(both)) if len(both) else 0
        packed += [int(larger[best]), int(other[best])] if len(both) and both[best] > smallest else [smallest]
        need = np.bincount(packed, minlength=capacity + 1)
        repeat = int((left[need > 0] // need[need > 0]).min())
        offset = 0
        for length in packed:
            places.append((length, ranks[length], repeat, sequence, offset))
            ranks[length] += repeat
            offset += length
        left -= need * repeat
        sequence += repeat
    return pd.DataFrame(places, columns=["length", "rank", "repeat", "sequence", "offset"], dtype=np.int64)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with sequence_id and offset; every sequence is filled from 0 on without a gap.

    ``pieces`` has doc_id, piece and length, and is read twice: store it first.
    The pieces of one length are ranked in several groups, so a frequent
    length is not a single task's work.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))

    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # a row for each length
        counts[length] = count
    places = best_two_fit(counts, capacity).sort_values(["length", "rank"])
    shared = spark.sparkContext.broadcast({c: places[c].to_numpy() for c in places})

    # Only lengths and ranks pass through Python, never the ids.
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        p = shared.value
        keys = p["length"] * (1 << 48) + p["rank"]
        at = np.searchsorted(keys, length.to_numpy() * (1 << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": p["sequence"][at] + rank.to_numpy() - p["rank"][at], "offset": p["offset"][at]})

    own = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("_own", F.row_number().over(own)).join(sizes, ["length", "_group"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_own") - 1))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenize (doc_id, text) documents once and pack them."""
    packed = pack(stored(token_pieces(docs, tokenizer_file, capacity, keep_ids=keep_ids), "token-pieces", "zstd"), capacity)
    if not keep_ids:
        return packed
    schema = StructType([StructField(f.name, ArrayType(IntegerType()) if f.name == "ids" else f.dataType) for f in packed.schema])
    return packed.mapInArrow(unpacked_ids, schema)
