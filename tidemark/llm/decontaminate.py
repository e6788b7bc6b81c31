"""Benchmark decontamination with a positional inverted index of the training texts.

The index is kept in segments, each covering some whole documents: the sorted
distinct terms of the segment and, for each term, the positions where it
stands.  A test phrase is looked up by intersecting the position lists of its
words, shifted by their place in the phrase, from the rarest word on; most
phrases end at a word that the segment lacks.  No posting ever leaves its
segment, so frequent words load no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import LETTERS, text_chunks, word_hashes

WINDOW = 13
# Words of test items that are matched in one pass over the index; more items take more passes.
BLOCK_WORDS = 1_000_000

INDEX_SCHEMA = "doc_ids binary, doc_starts binary, terms binary, term_starts binary, positions binary"
MATCH_SCHEMA = "doc_id long, n_words long, hits array<struct<item: string, start: int, stop: int>>"


def build_index(docs: DataFrame) -> DataFrame:
    """One row per segment of (doc_id, text) documents; every word of every text is in the index."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, starts = word_hashes(chunk.column("text"), LETTERS)
            order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            new = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
            ids = chunk.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            row = [ids, starts.astype(np.int32), ordered[new], np.r_[new, len(ordered)].astype(np.int32), order.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in row], INDEX_FIELDS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, INDEX_SCHEMA)


INDEX_FIELDS = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]


class Segment:
    """Position lists of one index row."""

    def __init__(self, row) -> None:
        self.doc_ids = np.frombuffer(row.doc_ids, np.int64)
        self.doc_starts = np.frombuffer(row.doc_starts, np.int32)
        self.terms = np.frombuffer(row.terms, np.uint64)
        self.term_starts = np.frombuffer(row.term_starts, np.int32)
        self.positions = np.frombuffer(row.positions, np.int32)

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Number of each term in this segment, -1 where it does not occur."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        return np.where(self.terms[at] == terms, at, -1) if len(self.terms) else np.full(len(terms), -1)

    def where(self, term: int) -> np.ndarray:
        return self.positions[self.term_starts[term] : self.term_starts[term + 1]]

    def count(self, terms: np.ndarray) -> np.ndarray:
        return self.term_starts[terms + 1] - self.term_starts[terms]

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, "right") - 1

    def phrase(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last position of every place where the terms stand one after another in one document."""
        found = None
        for k in np.argsort(self.count(terms), kind="stable"):
            here = self.where(terms[k])
            found = here - k if found is None else found[_in_sorted(here, found + k)]
            if not len(found):
                break
        last = found + len(terms) - 1
        whole = (found >= 0) & (self.doc_of(found) == self.doc_of(last))
        return found[whole], last[whole]

    def near(self, terms: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last position of stretches of at most ``reach`` words of one document with all the terms, in any order."""
        terms = np.unique(terms)
        anchors = self.where(terms[np.argmin(self.count(terms))])
        starts = np.unique(np.concatenate([self._within(self.where(t), anchors, reach) for t in terms]))
        last = starts.copy()
        for t in terms:
            here = self.where(t)
            at = np.searchsorted(here, starts)
            follows = at < len(here)
            starts, last, at = starts[follows], last[follows], at[follows]
            last = np.maximum(last, here[at])
            close = last - starts < reach
            starts, last = starts[close], last[close]
        whole = self.doc_of(starts) == self.doc_of(last)
        return starts[whole], last[whole]

    @staticmethod
    def _within(here: np.ndarray, anchors: np.ndarray, reach: int) -> np.ndarray:
        """The positions that have an anchor less than ``reach`` behind them, or at their place."""
        at = np.minimum(np.searchsorted(anchors, here), len(anchors) - 1)
        return here[(anchors[at] >= here) & (anchors[at] - here < reach)]


def _in_sorted(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return values[at] == wanted


def _item_blocks(items: DataFrame, window: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """(item, its windows as rows of word hashes), in blocks of bounded size, streamed through the driver."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words, _ = word_hashes(pa.array([row[1]], pa.string()), LETTERS)
        if len(words):
            block.append((row[0], np.unique(np.lib.stride_tricks.sliding_window_view(words, min(window, len(words))), axis=0)))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def match_items(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int | None = None) -> DataFrame:
    """(doc_id, n_words, hits) per indexed document and block of test items.

    A hit is a stretch [start, stop) of a document's words in which a window
    of ``window`` consecutive words of the item occurs: word for word, or,
    with ``slack``, all of its words in any order within window + slack words.
    An item of fewer words is one window; one without words never occurs.
    """
    spark, found = index.sparkSession, None
    for block in _item_blocks(items, window):
        terms = np.unique(np.concatenate([w.ravel() for _, w in block])) if block else np.zeros(0, np.uint64)
        shared = spark.sparkContext.broadcast((terms, [(item, np.searchsorted(terms, w)) for item, w in block]))

        def match(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            terms, block = shared.value
            for frame in frames:
                for row in frame.itertuples():
                    yield _segment_matches(Segment(row), terms, block, slack)

        part = index.mapInPandas(match, MATCH_SCHEMA)
        found = part if found is None else found.unionAll(part)
    return found


def _segment_matches(segment: Segment, terms: np.ndarray, block: list, slack: int | None) -> pd.DataFrame:
    known = segment.find(terms)
    hits: list[list] = [[] for _ in segment.doc_ids]
    for item, windows in block:
        local = known[windows]
        spans: dict[int, list[tuple[int, int]]] = {}
        for row in local[(local >= 0).all(axis=1)]:
            first, last = segment.phrase(row) if slack is None else segment.near(row, len(row) + slack)
            for doc, a, b in zip(segment.doc_of(first), first, last):
                spans.setdefault(doc, []).append((int(a), int(b) + 1))
        for doc, found in spans.items():
            offset = int(segment.doc_starts[doc])
            hits[doc] += [{"item": item, "start": a - offset, "stop": b - offset} for a, b in _merged(found)]
    return pd.DataFrame({"doc_id": segment.doc_ids, "n_words": np.diff(segment.doc_starts).astype(np.int64), "hits": hits})


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def contamination(matches: DataFrame, one_in: int = 20) -> DataFrame:
    """Per document: n_words, n_hit (words inside any hit), the items that hit it, and whether one word in ``one_in`` is hit.

    A document without words is never contaminated.
    """
    spans = F.sort_array(F.flatten(F.collect_list(F.transform("hits", lambda h: F.struct(h["start"], h["stop"], h["item"])))))
    docs = matches.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), spans.alias("hits"))
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("words")),
        lambda acc, h: F.struct(
            F.greatest(acc["stop"], h["stop"]).alias("stop"),
            (acc["words"] + F.greatest(F.lit(0), h["stop"] - F.greatest(acc["stop"], h["start"]))).alias("words"),
        ),
        lambda acc: acc["words"],
    )
    docs = docs.select("doc_id", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"]))).alias("items"))
    return docs.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
