"""Secret scanning with a trigram index.

A rule is a regular expression.  From its parse tree follows which trigrams
any match must contain, as a query of ANDs and ORs.  Per batch of documents an
inverted index lists the documents that hold each trigram the rules ask about;
a rule's query is answered by intersecting and uniting those lists, and only
the documents left are searched with the expression itself.  A rule without
mandatory trigrams searches every document.

Rules match ASCII only, and letter case is ignored throughout the index, so a
rule may ignore it too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.words import text_chunks, utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


ASSIGN = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 20)
HEX = Rule("hex", r"[0-9a-f]+", 24)
# Published formats of keys that carry their own mark.
MARKED = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = (ASSIGN, ACCESS, HEX, *MARKED)

SPANS = "array<struct<start: int, stop: int, kind: string>>"


class All(frozenset):
    """Every part must hold; without parts it always does."""


class Any(frozenset):
    """One part at least must hold."""


def trigram_query(pattern: str) -> All:
    """The trigrams, in lower case, that every match of the pattern contains."""
    return _all(_required(sre_parser.parse(pattern, re.ASCII)))


def _all(parts: list) -> All:
    return All(x for p in parts for x in (p if isinstance(p, All) else [p]))


def _required(parsed) -> list:
    """Queries of a sequence: the trigrams of its literal runs, and the queries of its groups."""
    found, run = [], ""
    for op, value in [*parsed, (None, None)]:
        if op is sre.LITERAL:
            run += chr(value).lower()
            continue
        found += [run[i : i + 3] for i in range(len(run) - 2)]
        run = ""
        if op is sre.SUBPATTERN:
            found += _required(value[-1])
        elif op is sre.BRANCH:
            ways = [_all(_required(way)) for way in value[1]]
            found += [Any(ways)] if all(ways) else []
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0:
            found += _required(value[2])
    return found


def _trigrams(query) -> set[str]:
    return {query} if isinstance(query, str) else {t for part in query for t in _trigrams(part)}


def _code(trigram: str) -> int:
    a, b, c = trigram.encode("ascii")
    return a << 16 | b << 8 | c


@lru_cache(1)
def _marked(codes: tuple[int, ...]) -> np.ndarray:
    """For each of the 2^24 trigrams whether it is one of the given."""
    marked = np.zeros(1 << 24, bool)
    marked[list(codes)] = True
    return marked


class TrigramIndex:
    """The texts, by number, that hold each of the wanted trigrams."""

    def __init__(self, raw: np.ndarray, at: np.ndarray, wanted: set[str]) -> None:
        self.texts = len(at) - 1
        low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.int32)
        codes = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
        numbers = {t: _code(t) for t in wanted}
        places = np.flatnonzero(_marked(tuple(numbers.values()))[codes])
        text = np.searchsorted(at, places, "right") - 1
        whole = places + 3 <= at[text + 1]
        found, text = codes[places[whole]], text[whole]
        self.postings = {t: np.unique(text[found == number]) for t, number in numbers.items()}

    def answer(self, query) -> np.ndarray:
        """Numbers of the texts that can hold a match."""
        if isinstance(query, str):
            return self.postings[query]
        if isinstance(query, Any):
            return np.unique(np.concatenate([self.answer(way) for way in query]))
        texts = np.arange(self.texts)
        for part in query:
            texts = np.intersect1d(texts, self.answer(part), assume_unique=True)
        return texts


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str | None = None) -> DataFrame:
    """The documents with ``spans``: start and stop (code points, stop exclusive) and kind of every secret, in order.

    Each rule finds its leftmost matches that do not overlap; different rules
    may overlap.  Spans that start together follow the order of the rules.  A
    null text has none.  All columns of ``docs`` are kept; with ``mark`` it
    stands in the texts in place of every secret.
    """
    fields = [f for f in docs.schema if f.name != "spans"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", spans {SPANS}"
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [(n, rule, rule.compiled(), trigram_query(rule.pattern)) for n, rule in enumerate(rules)]
        wanted = {t for *_, query in queries for t in _trigrams(query)}
        for chunk in text_chunks(batches):
            texts = chunk.column("text")
            index = TrigramIndex(*utf8(texts), wanted)
            read = [t or "" for t in texts.to_pylist()]
            found: list[list] = [[] for _ in read]
            for n, rule, pattern, query in queries:
                for i in index.answer(query):
                    for m in pattern.finditer(read[i]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), n, m.end(), rule.kind))
            spans = [[{"start": a, "stop": b, "kind": kind} for a, _, b, kind in sorted(own)] for own in found]
            columns = dict(zip(chunk.schema.names, chunk.columns))
            if mark is not None:
                clean = [_without(t, own, mark) if own else t for t, own in zip(texts.to_pylist(), spans)]
                columns["text"] = pa.array(clean, texts.type)
            columns["spans"] = pa.array(spans, spans_type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select(*[f"`{f.name}`" for f in fields]).mapInArrow(scan, schema)


def _without(text: str, spans: list[dict], mark: str) -> str:
    """The text with every stretch that spans cover, overlapping ones together, replaced by the mark."""
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], mark]
        done = max(done, span["stop"])
    return "".join([*parts, text[done:]])
