"""A hierarchical Pitman-Yor language model, sampled by Gibbs and scored with averaged predictions.

Every word is a context: a restaurant whose customers are the tokens that
follow it.  Words that end alike form a class with a restaurant of its own,
where each table of its words is a customer.  All classes share one parent in
the same way, and the parent's own base is uniform over the vocabulary and one
event for all unseen words.

Counts are kept by the word that follows: all that concerns it, in every
context, class and in the parent, lies in one bucket.  A sweep takes the
customers of each (context, word) pair out and seats them again, given all other
tables.  Between rounds the buckets exchange the number of tables of each
context, which are added up in a table split by context, and of each class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import BLANKS, mix, release_memory, text_chunks, utf8, word_spans
from tidemark.session import remove, run_dir, stored

CLASSES = 1024
ENDING = 3
BUCKET_BYTES = 4 << 20  # of text for each bucket of words
CHUNK_BYTES = 8 << 20
ROUNDS, BURN_IN, SAMPLES = 2, 1, 2
PASSES = 3  # over the texts to score, each for its share of the words, so that only that share's shuffles are on disk
EXACT = 128  # customers whose seating is drawn from its exact distribution
STRENGTH = 1.0

# A context is one number: its class above 54 bits of the word's hash.
_CLASS = np.uint64(54)
END = mix(np.array([1], np.uint64))[0]  # the token that closes a text


@dataclass(frozen=True)
class Seating:
    """What all buckets share: customers and tables of every class, tables in the parent, and the vocabulary's size."""

    customers: np.ndarray
    tables: np.ndarray
    parent_tables: float
    words: int
    discounts: tuple[float, float, float]  # of the contexts, of their classes and of the parent

    def parent(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability in the parent of words with so many customers and tables there."""
        base = (STRENGTH + self.discounts[2] * self.parent_tables) / (self.words + 1)
        return (customers - self.discounts[2] * tables + base) / (STRENGTH + self.tables.sum())

    def in_class(self, kind: np.ndarray, customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Probability in classes of words with so many customers and tables there."""
        rest = STRENGTH + self.discounts[1] * self.tables[kind]
        return (customers - self.discounts[1] * tables + rest * parent) / (STRENGTH + self.customers[kind])


@dataclass(frozen=True)
class LanguageModel:
    cells: DataFrame  # counts of each bucket's words in their contexts
    samples: DataFrame  # their tables
    contexts: DataFrame  # customers and tables of each bucket's contexts, and of all contexts where the bucket is null
    seatings: list[Seating]  # one for each sample kept
    tokens: int
    splits: dict[int, int]  # among how many tasks the scoring of large buckets is split
    buckets: int


def token_pairs(texts: pa.Array, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token, those that close a text included, its word, its context and its text.

    With ``wanted``, which tells for each word whether to keep it, only for those.
    """
    raw, at = utf8(texts)
    words, bounds, start, stop = word_spans(raw, at, BLANKS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)
    place = np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(bounds))
    tokens, before = np.full(len(text), END), np.full(len(text), -1)
    tokens[place], before[place + 1] = words, np.arange(len(words))
    if wanted:
        own = wanted(tokens)
        tokens, before, text = tokens[own], before[own], text[own]
    context, inner = np.zeros(len(text), np.uint64), np.flatnonzero(before >= 0)
    words, start, stop = (x[before[inner]] for x in (words, start, stop))
    ending = np.zeros(len(words), np.uint64)
    for back in range(1, ENDING + 1):
        letter = BLANKS[raw[np.maximum(stop - back, 0)]].astype(np.uint64) if len(words) else ending
        ending = ending * np.uint64(257) + np.where(stop - back >= start, letter, 0).astype(np.uint64)
    kind = np.uint64(1) + mix(ending) % np.uint64(CLASSES - 1)  # 0 opens a text
    context[inner] = kind << _CLASS | words >> (np.uint64(64) - _CLASS)
    return tokens, context, text


def _distinct(words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by word and context, and where each distinct pair starts in it."""
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    return order, np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])])


def _bucket(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(count)).astype(np.int32)


def _buckets(hashes: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each bucket, in their order."""
    bucket = _bucket(hashes, count)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(count + 1))
    for b in np.flatnonzero(np.diff(bounds)):
        yield int(b), order[bounds[b] : bounds[b + 1]]


def _binary(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array([c.tobytes()], pa.binary()) for c in columns]


def _read(column: pa.Buffer, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(column, kind)


def count_pairs(docs: DataFrame, buckets: int) -> DataFrame:
    """How often each word follows each context, one row per bucket.

    ``words`` and ``contexts`` are distinct and ascending.  A word has ``sizes``
    cells, each with the place ``at`` of its context and a count n.  For every
    context come its customers and tables in this bucket, and ``shared`` has
    what this bucket adds to the classes and the parent.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            words, contexts, _ = map(np.concatenate, zip(*(token_pairs(part.column("text")) for part in text_chunks(iter([chunk])))))
            order, first = _distinct(words, contexts)
            n = np.diff(np.r_[first, len(order)]).astype(np.uint32)
            words, contexts = words[order[first]], contexts[order[first]]
            for b, rows in _buckets(words, buckets):
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *_binary(words[rows], contexts[rows], n[rows])], ["bucket", "words", "contexts", "n"])

    def total(rows: pa.Table) -> pa.Table:
        release_memory()  # of the groups before
        words, contexts = (np.concatenate([_read(x.as_buffer()) for x in rows[c]]) for c in ("words", "contexts"))
        n = np.concatenate([_read(x.as_buffer(), np.uint32) for x in rows["n"]])
        order, first = _distinct(words, contexts)
        n = np.add.reduceat(n[order].astype(np.int64), first)
        words, sizes = np.unique(words[order[first]], return_counts=True)
        contexts, at = np.unique(contexts[order[first]], return_inverse=True)
        row = SimpleNamespace(sizes=sizes.astype(np.int32), at=at.astype(np.int32), n=n)
        levels = _levels(row, contexts)
        customers = np.diff(np.r_[levels.first, len(n)])
        shared = _shared(levels, customers[None], np.ones((1, len(customers))), np.ones((1, len(words))))
        columns = _binary(words, row.sizes, row.at, n, contexts, np.bincount(at, n), np.bincount(at).astype(float), shared)
        return pa.table([rows["bucket"].slice(0, 1), *columns], COUNTED)

    schema = "bucket int, words binary, contexts binary, n binary"
    return docs.select("text").mapInArrow(partial, schema).groupBy("bucket").applyInArrow(total, _schema(COUNTED))


COUNTED = ["bucket", "words", "sizes", "at", "n", "contexts", "customers", "tables", "shared"]
SEATED = ["bucket", "contexts", "customers", "tables", "shared", "cell_tables", "class_customers", "class_tables", "parent_tables"]


def _schema(columns: list[str]) -> str:
    return ", ".join(f"{c} {'int' if c in ('bucket', 'part') else 'binary'}" for c in columns)


def _levels(row, contexts: np.ndarray) -> SimpleNamespace:
    """How the cells of a bucket with these contexts, ordered by word and context, form pairs of word and class, and these form words."""
    sizes, at = _read(row.sizes, np.int32), _read(row.at, np.int32)
    word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    kind = (contexts >> _CLASS).astype(np.int16)[at]
    new = np.r_[True, (word[1:] != word[:-1]) | (kind[1:] != kind[:-1])]
    first = np.flatnonzero(new)
    pairs = word[first].astype(np.int64) * CLASSES + kind[first]
    start = np.searchsorted(pairs, np.arange(len(sizes)) * CLASSES)
    return SimpleNamespace(n=_read(row.n, np.int64), at=at, word=word, pairs=pairs, first=first, group=np.cumsum(new, dtype=np.int32) - 1, start=start)


def _shared(levels: SimpleNamespace, customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """For each sample, customers and tables by class, and tables in the parent."""
    kind = levels.pairs % CLASSES
    return np.concatenate([np.r_[np.bincount(kind, c, CLASSES), np.bincount(kind, t, CLASSES), p.sum(dtype=float)] for c, t, p in zip(customers, tables, parent)])


def context_totals(counts: DataFrame, parts: int) -> DataFrame:
    """Customers and tables of every bucket's contexts, summed over all buckets; rows without a bucket list each context once."""
    columns = ["part", "bucket", "contexts", "customers", "tables"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _ in _rows(batches):
            contexts, customers, tables = _read(row.contexts), _read(row.customers, float), _read(row.tables, float)
            for part, rows in _buckets(contexts, parts):
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([row.bucket], pa.int32()), *_binary(contexts[rows], customers[rows], tables[rows])], columns)

    def total(rows: pa.Table) -> pa.Table:
        own = [_read(x.as_buffer()) for x in rows["contexts"]]
        contexts, at = np.unique(np.concatenate(own), return_inverse=True)
        sums = [np.bincount(at, np.concatenate([_read(x.as_buffer(), float) for x in rows[c]])) for c in columns[3:]]
        places = [*np.split(at, np.cumsum([len(x) for x in own])[:-1]), np.arange(len(contexts))]
        found = [[x[i].tobytes() for i in places] for x in (contexts, *sums)]
        return pa.table([pa.array([*rows["bucket"].to_pylist(), None], pa.int32()), *(pa.array(x, pa.binary()) for x in found)], columns[1:])

    return counts.select(columns[1:]).mapInArrow(split, _schema(columns)).groupBy("part").applyInArrow(total, _schema(columns[1:]))


def _joined(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts in ascending order with their customers and tables."""
    contexts, customers, tables = (np.concatenate([np.zeros(0, t), *(_read(getattr(row, c), t) for row in rows)]) for c, t in (("contexts", np.uint64), ("customers", float), ("tables", float)))
    order = np.argsort(contexts)
    return contexts[order], customers[order], tables[order]


@lru_cache(8)
def log_seatings(discount: float) -> np.ndarray:
    """Log-weight of all ways to seat c customers at t tables, for c and t up to EXACT."""
    ways = np.zeros((EXACT + 1, EXACT + 1))
    ways[1, 1], scale = 1, np.zeros(EXACT + 1)
    tables = np.arange(1, EXACT + 1)
    for c in range(1, EXACT):
        ways[c + 1, 1:] = (ways[c, :-1] + np.maximum(c - discount * tables, 0) * ways[c, 1:]) / c
        scale[c + 1] = scale[c] + np.log(c)
    with np.errstate(divide="ignore"):
        return np.log(ways) + scale[:, None]


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of each dish's customers, given all other tables.

    t tables have the weight new_table ** t times that of all seatings at t
    tables.  Up to EXACT customers are drawn from just that.  For more, the
    draw is binomial, with its mean at the saddle point of the generating
    function (1 - (1 - x) ** discount) / discount of table sizes.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    few = np.flatnonzero((customers > 1) & (customers <= EXACT))
    few = few[np.argsort(customers[few].astype(np.uint8), kind="stable")]
    bounds = np.searchsorted(customers[few], np.arange(2, EXACT + 2))
    for c in np.flatnonzero(np.diff(bounds)) + 2:
        rows = few[bounds[c - 2] : bounds[c - 1]]
        odds = log_seatings(discount)[c, 1 : c + 1, None] + np.arange(c)[:, None] * np.log(new_table[rows])
        odds = np.cumsum(np.exp(odds - odds.max(axis=0)), axis=0)
        tables[rows] += (random.random(len(rows)) * odds[-1] > odds).sum(axis=0)
    many = np.flatnonzero(customers > EXACT)
    if len(many):
        n, weight = customers[many], new_table[many]
        low, high = np.full(len(many), -700.0), np.zeros(len(many))  # of log(1 - x)
        for _ in range(40):
            middle = (low + high) / 2
            above = np.log(-np.expm1(middle)) + (discount - 1) * middle > np.log(n / weight)
            low, high = np.where(above, middle, low), np.where(above, high, middle)
        mean = weight * -np.expm1(discount * high) / discount
        tables[many] += random.binomial(n - 1, np.minimum(mean / n, 1))
    return tables


def sample_bucket(levels: SimpleNamespace, context_tables: np.ndarray, seating: Seating, seed: int, samples: int, burn_in: int = BURN_IN) -> tuple[np.ndarray, ...]:
    """Mean number of tables of every cell; then, for each sample kept, customers and tables of every pair of word and class, and tables of every word in the parent."""
    random = np.random.default_rng(seed)
    kind, word = levels.pairs % CLASSES, levels.pairs // CLASSES
    open_weight = STRENGTH + seating.discounts[0] * context_tables[levels.at]
    class_weight = STRENGTH + seating.discounts[1] * seating.tables[kind]
    base = np.full(len(levels.start), (STRENGTH + seating.discounts[2] * seating.parent_tables) / (seating.words + 1))
    tables, class_tables, parent_tables = np.ones(len(levels.n), np.int64), np.ones(len(word), np.int64), np.ones(len(base), np.int64)
    mean, kept = np.zeros(len(tables)), []
    for sweep in range(burn_in + samples):
        # What the others have ordered, without a pair's own tables: first in the parent, then in the class.
        class_customers, customers = np.add.reduceat(tables, levels.first), np.add.reduceat(class_tables, levels.start)
        others = customers[word] - class_tables
        parent = seating.parent(others, parent_tables[word] * others / customers[word])
        others = class_customers[levels.group] - tables
        share = (class_tables / class_customers)[levels.group] * others
        probability = seating.in_class(kind[levels.group], others, share, parent[levels.group])
        tables = seat(levels.n, open_weight * probability, seating.discounts[0], random)
        class_customers = np.add.reduceat(tables, levels.first)
        class_tables = seat(class_customers, class_weight * parent, seating.discounts[1], random)
        parent_tables = seat(np.add.reduceat(class_tables, levels.start), base, seating.discounts[2], random)
        if sweep >= burn_in:
            mean += tables / samples
            kept.append((class_customers, class_tables, parent_tables))
    return mean, *map(np.stack, zip(*kept))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[SimpleNamespace, list[pa.Array]]]:
    """Each row with its binary values as buffers, which are not copied, and as columns of one value."""
    batch = columns = None
    for batch in batches:
        for i in range(batch.num_rows):
            columns = batch.slice(i, 1).columns
            yield SimpleNamespace(**{n: c[0].as_buffer() if c.type == pa.binary() else c[0].as_py() for n, c in zip(batch.schema.names, columns)}), columns
    del batch, columns
    release_memory()


def _summed(cells: DataFrame, function, size: int) -> np.ndarray:
    """Sum over all buckets of a vector of fixed size that ``function`` makes of each row."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for row, _ in _rows(batches):
            total += function(row)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["at", "value"])

    out = np.zeros(size)
    for at, value in cells.mapInArrow(vectors, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out


def _counted(row) -> np.ndarray:
    """Tokens and words; then how many cells, pairs of word and class, and words have one and two customers."""
    levels = _levels(row, _read(row.contexts))
    customers = (levels.n, np.diff(np.r_[levels.first, len(levels.n)]), np.diff(np.r_[levels.start, len(levels.pairs)]))
    return np.array([levels.n.sum(), len(levels.start), *((c == few).sum() for c in customers for few in (1, 2))], float)


def fit_language_model(docs: DataFrame, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from every text of ``docs``; a null text is an empty one, of one closing token."""
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    counts = cells = stored(count_pairs(docs, buckets), "word-counts", "zstd")
    known = counts.select("bucket", "words", "sizes", "at", "n")  # a bucket's contexts come with their totals
    tokens, words, *few = _summed(counts, _counted, 8)
    discounts = tuple(float(np.clip(a / max(a + 2 * b, 1), 0.1, 0.95)) for a, b in zip(few[::2], few[1::2]))

    def shared(cells: DataFrame, samples: int) -> list[Seating]:
        found = _summed(cells.select("shared"), lambda row: _read(row.shared, float), samples * (2 * CLASSES + 1))
        return [Seating(x[:CLASSES], x[CLASSES:-1], x[-1], int(words), discounts) for x in found.reshape(samples, -1)]

    def sampler(given: Seating, turn: int, samples: int):
        def sample(counted: pa.Table, totals: pa.Table) -> pa.Table:
            release_memory()  # of the groups before
            [(row, _)] = _rows(counted.to_batches())
            own, _, context_tables = _joined([r for r, _ in _rows(totals.to_batches())])
            levels = _levels(row, own)
            tables, *above = sample_bucket(levels, context_tables, given, turn * 1_000_003 + row.bucket, samples)
            contexts = _binary(own, np.bincount(levels.at, levels.n), np.bincount(levels.at, tables))
            return pa.table([counted["bucket"], *contexts, *_binary(_shared(levels, *above), *(x.astype(np.float32) for x in (tables, *above)))], SEATED)

        return sample

    seatings, before = shared(cells, 1), None
    for turn in range(rounds):
        last = turn == rounds - 1
        samples = SAMPLES if last else 1
        totals = context_totals(cells, buckets).filter("bucket is not null")
        cells = known.drop("words").groupBy("bucket").cogroup(totals.groupBy("bucket")).applyInArrow(sampler(seatings[0], turn, samples), _schema(SEATED))
        path = run_dir(docs.sparkSession, "language-model")
        cells = stored(cells if last else cells.select(SEATED[:5]), "language-model", "zstd", path)
        seatings = shared(cells, samples)
        if before:
            remove(docs.sparkSession, before)
        before = path

    most = max(2 * tokens / buckets, 1)

    def loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _ in _rows(batches):
            parts = int(np.ceil(_read(row.n, np.int64).sum() / most))
            if parts > 1:
                yield pa.RecordBatch.from_arrays([pa.array([row.bucket], pa.int32()), pa.array([parts], pa.int32())], ["bucket", "parts"])

    splits = {r.bucket: r.parts for r in counts.select("bucket", "n").mapInArrow(loads, "bucket int, parts int").collect()}
    return LanguageModel(known, cells.select("bucket", *SEATED[5:]), stored(context_totals(cells, buckets), "contexts", "zstd"), seatings, int(tokens), splits, buckets)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score for every text, a closing token included.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of an add-one model of single tokens, and n_known counts the tokens that
    the model has seen.  Perplexity is 10 ** (-score / n_tokens).
    """
    buckets, seatings, tokens, splits = model.buckets, model.seatings, model.tokens, model.splits
    seating = seatings[0]

    def asker(turn: int):
        """Tokens of the texts whose words lie in this turn's buckets."""

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, chunk in enumerate(text_chunks(batches, limit=CHUNK_BYTES)):
                found, before = [], 0
                for part in text_chunks(iter([chunk])):
                    words, contexts, text = token_pairs(part.column("text"), lambda words: _bucket(words, buckets) % PASSES == turn)
                    found.append((words, contexts, text + before))
                    before += part.num_rows
                words, contexts, text = (np.concatenate(x) for x in zip(*found))
                ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)
                for b, rows in _buckets(words, buckets):
                    order, first = _distinct(words[rows], contexts[rows])
                    rows = rows[order]
                    n = np.diff(np.r_[first, len(rows)]).astype(np.uint32)
                    columns = _binary(words[rows[first]], contexts[rows[first]], n, text[rows].astype(np.uint16), ids)
                    split = pa.array([(number + int(ids[0])) % splits.get(b, 1)], pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), split, *columns], ["bucket", "split", "words", "contexts", "n", "texts", "ids"])

        return ask

    columns = ["doc_id", "n_tokens", "n_known", "base_score", "score", "context"]

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        """Sums by text, and a row without tokens for each token whose context this bucket doesn't have."""
        rows = [row for row, _ in _rows(known.to_batches())]
        cells = _Cells([r for r in rows if r.customers is None], _joined([r for r in rows if r.customers is not None]), seatings)
        out = [[np.zeros(0, np.int64), *[np.zeros(0)] * 4, np.zeros(0, np.int64)]]
        for row, _ in _rows(asked.to_batches()):
            contexts, n = _read(row.contexts), _read(row.n, np.uint32)
            seen, probability, near = cells.look_up(_read(row.words), contexts)
            text, ids = _read(row.texts, np.uint16), _read(row.ids, np.int64)
            values = (np.ones(len(n)), seen > 0, np.log10((seen + 1) / (tokens + seating.words + 1)), np.log10(probability))
            sums = [np.bincount(text, np.repeat(v, n)) for v in values]
            used = np.flatnonzero(sums[0])
            out.append([ids[used], *(s[used] for s in sums), np.zeros(len(used), np.int64)])
            far = np.repeat(~near, n)
            out.append([ids[text[far]], *[np.zeros(far.sum())] * 4, np.repeat(contexts, n)[far].view(np.int64)])
        return pa.table(dict(zip(columns, map(np.concatenate, zip(*out)))))

    def rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _ in _rows(batches):
            contexts, customers, tables = _joined([row])
            rest = (STRENGTH + seating.discounts[0] * tables) / (STRENGTH + customers)
            yield pa.RecordBatch.from_arrays([pa.array(contexts.view(np.int64)), pa.array(np.log10(rest))], ["context", "rest"])

    asked_schema = "bucket int, split int, words binary, contexts binary, n binary, texts binary, ids binary"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = F.lit(1)
    if splits:
        parts = F.coalesce(F.create_map(*(F.lit(x) for pair in splits.items() for x in pair))[F.col("bucket")], parts)
    parts = F.explode(F.sequence(F.lit(0), parts - 1))
    known = model.cells.unionByName(model.samples, allowMissingColumns=True)
    known = known.unionByName(model.contexts.filter("bucket is not null"), allowMissingColumns=True).withColumn("split", parts)
    passes = []
    for turn in range(PASSES):
        own = known.filter(F.col("bucket") % PASSES == turn)
        asked = docs.mapInArrow(asker(turn), asked_schema).groupBy("bucket", "split").cogroup(own.groupBy("bucket", "split"))
        passes.append(stored(asked.applyInArrow(answer, "doc_id long, n_tokens double, n_known double, base_score double, score double, context long"), "scores", "zstd"))
    scored = reduce(DataFrame.unionAll, passes)

    # A word never seen in a context has the context's rest times its probability in the class; new contexts are all rest.
    rest = model.contexts.filter("bucket is null").mapInArrow(rests, "context long, rest double")
    far = scored.filter("n_tokens = 0").join(rest, "context").withColumn("score", F.col("rest"))
    scored = scored.filter("n_tokens > 0").select(columns[:-1]).unionAll(far.select(columns[:-1]))
    return scored.groupBy("doc_id").agg(
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.sum("n_known").cast("long").alias("n_known"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    )


class _Cells:
    """Counts and predictions of one bucket of words."""

    def __init__(self, rows: list, contexts: tuple[np.ndarray, np.ndarray, np.ndarray], seatings: list[Seating]) -> None:
        self.seatings = seatings
        self.contexts, self.customers, tables = contexts
        self.rest = STRENGTH + seatings[0].discounts[0] * tables
        self.words = self.cells = self.pairs = self.seen = np.zeros(0, np.uint64)
        self.own = np.zeros(0)
        self.in_class = self.in_parent = np.zeros((len(seatings), 2, 0))
        if rows:
            row, sample = sorted(rows, key=lambda r: r.words is None)
            levels = _levels(row, self.contexts)
            self.words, self.pairs = _read(row.words), levels.pairs
            self.cells = levels.word.astype(np.int64) * len(self.contexts) + levels.at
            self.seen = np.bincount(levels.word, levels.n).astype(np.int64)
            self.own = levels.n - seatings[0].discounts[0] * _read(sample.cell_tables, np.float32)
            customers, tables, parent = (_read(c, np.float32).reshape(len(seatings), -1) for c in (sample.class_customers, sample.class_tables, sample.parent_tables))
            self.in_class = np.stack([customers, tables], axis=1)
            self.in_parent = np.stack([np.add.reduceat(tables, levels.start, axis=1), parent], axis=1)

    def look_up(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each word was seen, its probability in the context, and whether the context is known here; if not, in its class.

        Probabilities are averaged over the samples.
        """
        (word, known), (at, near) = _find(self.words, words), _find(self.contexts, contexts)
        kind = (contexts >> _CLASS).astype(np.int64)
        seen, own, probability = np.zeros(len(words), np.int64), np.zeros(len(words)), np.zeros(len(words))
        seen[known] = self.seen[word[known]]
        pair, met = _find(self.pairs, word * CLASSES + kind)
        met &= known
        for seating, in_class, in_parent in zip(self.seatings, self.in_class, self.in_parent):
            above, below = np.zeros((2, len(words))), np.zeros((2, len(words)))
            above[:, known], below[:, met] = in_parent[:, word[known]], in_class[:, pair[met]]
            probability += seating.in_class(kind, *below, seating.parent(*above)) / len(self.seatings)
        cell, met = _find(self.cells, word * len(self.contexts) + at)
        met &= known & near
        own[met] = self.own[cell[met]]
        at = at[near]
        probability[near] = (own[near] + self.rest[at] * probability[near]) / (STRENGTH + self.customers[at])
        return seen, probability, near


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(values, wanted)
    inside = at < len(values)
    return at, inside & (values[np.where(inside, at, 0)] == wanted) if len(values) else inside
