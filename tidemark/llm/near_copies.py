"""Exact similarity join of documents on their word n-grams, and the groups it links.

Documents are rows and n-grams columns of a sparse matrix.  A set of n n-grams
can only reach the wanted Jaccard similarity with another if all but ``spare(n)``
of them occur elsewhere.  So the matrix is multiplied with itself in blocks of
columns, first a quarter of them and then all, each block adding up how many
n-grams of a row any other row shares; rows that stay below their bound are
dropped.  That leaves little more than true copies.  Two sets that are similar
also share one of their spare(n) + 1 rarest n-grams, which gives the pairs
whose overlap is counted in full.

Equal sets are one class and never form pairs.  Within a list of candidates all
first meet its most central class; only classes that this leaves in different
groups are then compared with one another, so a large group of near copies
costs a number of pairs near its size, not its square, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import BLANKS, mix, shingles, text_chunks, word_hashes
from tidemark.session import stored

BLOCK_NGRAMS = 8_000_000
TURNS = 8  # in which a task counts a block, to sort less at once
FILTER_BITS = 1 << 24


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order; of fewer words, all make up one n-gram."""
    hashes, at = word_hashes(texts, BLANKS)
    own = (hashes[a:b] for a, b in zip(at[:-1], at[1:]))
    return [np.unique(shingles(w, min(words, len(w)))) if len(w) else w for w in own]


def _key(ngrams: np.ndarray) -> int:
    """A number that equal sets share: the wrapping sum of their mixed hashes."""
    return int(mix(ngrams ^ np.uint64(0x5BF0363500C3A1E7)).sum().view(np.int64)) if len(ngrams) else 0


def _spare(n: Column, percent: int) -> Column:
    """How many of a set's n n-grams a similar set can lack."""
    return F.floor(n * (100 - percent) / 100)


def _can_link(x: Column, y: Column, percent: int) -> Column:
    """Whether two sets of n n-grams leave room for the similarity.

    They meet at an n-gram that is the ``rank``-th of each in an order of all
    n-grams.  At the first that they share, none before it adds to the overlap.
    """
    both = F.least(x["n"] - x["rank"], y["n"] - y["rank"]) + 1
    return both * 100 >= (x["n"] + y["n"] - both) * percent


def _shared_counts(blocks: DataFrame) -> DataFrame:
    """(key, shared): how many n-grams of each set some other set has, summed over (block, keys, sizes, ngrams) blocks."""

    def count(rows: pa.Table) -> pa.Table:
        types = {"keys": np.int64, "sizes": np.int32, "ngrams": np.uint64}
        parts = list(zip(*([np.frombuffer(x.as_buffer(), t) for x in rows[c]] for c, t in types.items())))
        found = []
        for turn in range(TURNS):
            picked = [(n >> np.uint64(8)) % np.uint64(TURNS) == turn for *_, n in parts]
            ngrams = np.concatenate([n[p] for (*_, n), p in zip(parts, picked)])
            keys = np.concatenate([np.repeat(k, s)[p] for (k, s, _), p in zip(parts, picked)])
            if not len(keys):
                continue
            order = np.lexsort((keys, ngrams))
            ngrams, keys = ngrams[order], keys[order]
            new = np.r_[True, (ngrams[1:] != ngrams[:-1]) | (keys[1:] != keys[:-1])]  # equal sets count once
            ngrams, keys = ngrams[new], keys[new]
            same = ngrams[1:] == ngrams[:-1]
            found.append(np.unique(keys[np.r_[same, False] | np.r_[False, same]], return_counts=True))
        keys, shared = (np.concatenate(x) for x in zip(*found))
        keys, at = np.unique(keys, return_inverse=True)
        return pa.table({"key": keys, "shared": np.bincount(at, shared, len(keys)).astype(np.int64)})

    return blocks.groupBy("block").applyInArrow(count, "key long, shared long").groupBy("key").agg(F.sum("shared").alias("shared"))


def _blocks(keys: list[int], sets: list[np.ndarray], blocks: int) -> Iterator[pa.RecordBatch]:
    """The sets cut into blocks of columns; of equal sets one is enough."""
    once = {k: s for k, s in zip(keys, sets) if len(s)}
    if not once:
        return
    ngrams, owner = np.concatenate(list(once.values())), np.repeat(np.fromiter(once, np.int64), [len(s) for s in once.values()])
    block = ((ngrams >> np.uint64(24)) % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    bounds = np.searchsorted(block[order], np.arange(blocks + 1))
    for b in np.flatnonzero(np.diff(bounds)):
        rows = order[bounds[b] : bounds[b + 1]]
        own = owner[rows]
        new = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        parts = own[new], np.diff(np.r_[new, len(own)]).astype(np.int32), ngrams[rows]
        yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in parts)], ["block", "keys", "sizes", "ngrams"])


BLOCK_SCHEMA = "block int, keys binary, sizes binary, ngrams binary"


def _copies(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, n_ngrams, key) of all documents, and (key, n, alone, ngrams) of the sets that may have a similar one."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sets = _sets(chunk.column("text"), words)
            columns = [[len(s) for s in sets], [int((s % 4 == 0).sum()) for s in sets], [_key(s) for s in sets]]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_ngrams", "sampled", "key"])

    described = stored(docs.mapInArrow(describe, "doc_id long, n_ngrams long, sampled long, key long"), "ngram-sets")
    blocks = (described.select(F.sum("n_ngrams")).first()[0] or 0) // (4 * BLOCK_NGRAMS) + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sets = _sets(chunk.column("text"), words)
            yield from _blocks([_key(s) for s in sets], [s[s % 4 == 0] for s in sets], blocks)

    shared = _shared_counts(docs.mapInArrow(sample, BLOCK_SCHEMA))
    classes = described.filter("n_ngrams > 0").groupBy("key").agg(F.first("n_ngrams").alias("n"), F.first("sampled").alias("sampled"))
    left = classes.join(shared, "key", "left").filter(F.coalesce("shared", F.lit(0)) >= F.col("sampled") - _spare(F.col("n"), percent))
    left = stored(left.select("key"), "similar-sets")

    # A table of bits of fixed size spares most other sets the way through a shuffle.
    bit = F.pmod("key", F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    for at, value in left.groupBy(F.floor(bit / 32)).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int")))).collect():
        bits[at] = value
    wanted = spark.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            once = {_key(s): s for s in _sets(chunk.column("text"), words) if len(s)}
            kept = [(k, s) for k, s in once.items() if wanted.value[k % FILTER_BITS // 32] >> np.uint32(k % 32) & 1]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in kept], pa.int64()), pa.array([s.tobytes() for _, s in kept], pa.binary())], ["key", "ngrams"])

    sets = docs.mapInArrow(keep, "key long, ngrams binary").join(left, "key", "left_semi").groupBy("key").agg(F.first("ngrams").alias("ngrams"))
    sets = stored(sets.withColumn("n", (F.octet_length("ngrams") / 8).cast("long")), "similar-ngrams")
    blocks = (sets.select(F.sum("n")).first()[0] or 0) // BLOCK_NGRAMS + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "ngrams"):
            yield from _blocks(part.column("key").to_pylist(), [np.frombuffer(s, np.uint64) for s in part.column("ngrams").to_pylist()], blocks)

    shared = _shared_counts(sets.select("key", "ngrams").mapInArrow(cut, BLOCK_SCHEMA))
    similar = sets.join(shared, "key").withColumn("alone", F.col("n") - F.col("shared")).filter(F.col("alone") <= _spare(F.col("n"), percent))
    return described.drop("sampled"), stored(similar.select("key", "n", "alone", "ngrams"), "similar-rows")


def _rare(sets: DataFrame, percent: int) -> DataFrame:
    """(ngram, key, n, alone, rank): the spare(n) + 1 rarest n-grams of each set, without those that no other set has."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "ngrams"):
            own = [np.frombuffer(s, np.int64) for s in part.column("ngrams").to_pylist()]
            rows = np.repeat(np.arange(len(own)), [len(s) for s in own])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), *(part.column(c).take(pa.array(rows)) for c in ("key", "n", "alone"))], ["ngram", "key", "n", "alone"])

    cells = stored(sets.select("key", "n", "alone", "ngrams").mapInArrow(each, "ngram long, key long, n long, alone long"), "similar-cells")
    often = cells.groupBy("ngram").agg(F.count("*").alias("sets")).filter("sets > 1")
    # Those of no other set come first in the order, and ``alone`` counts them.
    rank = F.row_number().over(Window.partitionBy("key").orderBy("sets", "ngram"))
    rare = cells.join(often, "ngram").withColumn("rank", rank + F.col("alone")).filter(F.col("rank") <= _spare(F.col("n"), percent) + 1)
    return stored(rare.select("ngram", "key", "n", "alone", "rank"), "rare-ngrams")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of keys whose sets reach the similarity, by their full overlap."""
    left, right = (sets.select(F.col("key").alias(c), F.col("ngrams").alias(f"{c}_ngrams")) for c in "ab")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("a_ngrams"), batch.column("b_ngrams")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.join(right, "b").join(left, "a").select("a", "b", "a_ngrams", "b_ngrams").mapInArrow(compare, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(key, component): for each end of an (a, b) link, the smallest key that links lead to."""
    both = stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key")).agg(F.min("component").alias("near"))
        step = labels.join(near, "key").select("key", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        # Following the label's own label halves the way that is left.
        onward = labels.select(F.col("key").alias("next"), F.col("component").alias("onward"))
        moved = stored(step.join(onward, "next", "left").select("key", "old", F.least("next", "onward").alias("component")), "components")
        labels = moved.drop("old")
        if moved.filter("old != component").isEmpty():
            return labels


def near_copy_groups(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_ngrams, component_id) for every document.

    Two documents are linked if the Jaccard similarity of their sets of
    distinct ``words``-grams is at least ``percent`` %; component_id is the
    smallest doc_id that links lead to.  A text of fewer words is one n-gram;
    one without words, or null, is linked with nothing.
    """
    described, sets = _copies(docs, words, percent)
    rare = _rare(sets, percent)

    pair = [F.least("key", "other.key").alias("a"), F.greatest("key", "other.key").alias("b")]
    possible = _can_link(F.struct("n", "rank"), F.col("other"), percent)
    centre = rare.groupBy("ngram").agg(F.min(F.struct("alone", "key", "n", "rank")).alias("other"))
    first = rare.join(centre, "ngram").filter((F.col("key") != F.col("other.key")) & possible)
    first = stored(first.select(*pair).distinct(), "pairs")
    links = stored(_similar(first, sets, percent), "links")
    groups = connected(links)

    grouped = rare.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    open_ = grouped.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("ngram")
    grouped = stored(grouped.join(open_, "ngram", "left_semi"), "open-lists")
    others = grouped.select("ngram", F.struct("key", "n", "rank", "component").alias("other"))
    apart = (F.col("key") < F.col("other.key")) & (F.col("component") != F.col("other.component"))
    rest = grouped.join(others, "ngram").filter(apart & possible).select(*pair).distinct().join(first, ["a", "b"], "left_anti")
    groups = connected(links.unionAll(_similar(rest, sets, percent)))

    keyed = described.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    keyed = keyed.withColumn("component", F.when(F.col("n_ngrams") > 0, F.col("component")))
    smallest = keyed.filter("n_ngrams > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return keyed.join(smallest, "component", "left").select("doc_id", "n_ngrams", F.coalesce("smallest", "doc_id").alias("component_id"))
