"""The functions over whole tables against plain Python, on small tables written for the test."""

import hashlib
import math
import os
import re
import zlib

import pytest

from tidemark.llm import queries
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents, benchmark items and vectors, odd rows included; the credentials are invented."""
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [*ODD_TEXTS, passage, "x " * 30 + passage, "token = abcdef12 and " + "ab" * 14, "é AKIA" + "B2" * 9]
    docs = [(i, text, None, None, None) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    items = [("b", passage), ("a", "one"), ("c", ""), ("d", None), ("e", "words same")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = [(i, [math.sin(i * 7.3), math.cos(i * i), i % 5 / 4]) for i in range(0, 300, 4)]
    vectors += [(700, None), (701, [1.0, None, 0.0]), (800, [float("nan"), 0.0, 1.0]), (900, [float("inf"), 0.0, 0.0]), (1000, vectors[1][1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def rows(spark, folder, name):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_benchmark_contamination(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(item, words(text)) for item, text in rows(spark, folder, "benchmark")]
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    for doc, text, *_ in rows(spark, folder, "documents"):
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            size = min(13, len(passage))
            windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if passage else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(item)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[doc]) == (doc, len(own), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(own))


def test_document_secrets(spark, folder):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", assign, lambda m: len(m[2]) >= 6), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    found = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    for doc, text, *_ in rows(spark, folder, "documents"):
        spans = [(m.start(), k, m.end()) for k, (_, rule, holds) in enumerate(kinds) for m in re.finditer(rule, text or "") if holds(m)]
        listed = [f"{kinds[k][0]}:{start}:{stop}" for start, k, stop in sorted(spans)]
        counts = [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        assert tuple(found[doc])[:5] == (doc, *counts, hashlib.sha256(",".join(listed).encode()).hexdigest())
        assert set(listed) <= set(found[doc].spans.split(","))


def test_nearest_vectors(spark, folder):
    whole = {i: [math.floor(x * 1024) for x in v] for i, v in rows(spark, folder, "embeddings") if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for query in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, folder).collect())) == sorted(expected)


def test_language_model_scores(spark, folder):
    docs = {doc: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"] for doc, text, *_ in rows(spark, folder, "documents")}
    held = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in docs}
    train = [word for doc, words in docs.items() if not held[doc] for word in words]
    for row in queries.language_model_scores(spark, folder).collect():
        own = docs[row.doc_id]
        base = sum(math.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in own)
        assert tuple(row)[:5] == (row.doc_id, held[row.doc_id], len(own), sum(w in train for w in own), len(train))
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_packed_documents(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {}
    for row in queries.packed_documents(spark, folder).collect():
        found.setdefault(row.doc_id, []).append(row)
    for doc, text, *_ in rows(spark, folder, "documents"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(found[doc], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in pieces] == [(k, at, min(2048, len(ids) - at)) for k, at in enumerate(range(0, len(ids), 2048))]
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[r.start : r.start + r.length]))
