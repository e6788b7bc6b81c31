"""Fingerprints against the similarity that they estimate, and rows joined to the next one."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from tidemark.llm import fingerprints, ranges


def similarity(a, b):
    pairs = [Counter(zip(t.split(), t.split()[1:])) for t in (a, b)]
    return sum((pairs[0] & pairs[1]).values()) / sum((pairs[0] | pairs[1]).values())


def test_equal_samples_estimate_the_similarity():
    """Made-up texts of few words, so that pairs repeat and weights matter."""
    random.seed(8)
    errors = []
    for trial in range(300):
        known = [f"{letter}{trial}" for letter in "abcdefgh"]
        words = random.choices(known, k=random.randrange(30, 90))
        a, b = " ".join(words), " ".join(words[: random.randrange(2, len(words))] + random.choices(known, k=20))
        samples = fingerprints.sample_texts(pa.array([a, b]))
        errors.append((samples[0] == samples[1]).mean() - similarity(a, b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.5 / np.sqrt(fingerprints.SAMPLES)


def test_odd_texts(spark, odd_docs, no_docs):
    found = fingerprints.with_fingerprints(odd_docs)
    assert found.columns == [*odd_docs.columns, "fingerprint"]
    prints = [r.fingerprint for r in found.orderBy("doc_id").collect()]
    assert prints[0] == prints[1] == prints[2] == "f" * 4 * fingerprints.SAMPLES and prints[7] == prints[8]
    assert len(set(prints)) == len(ODD_TEXTS) - 3
    alone = [fingerprints.sample_texts(pa.array([text], pa.string())) for text in ODD_TEXTS]
    assert (np.concatenate(alone) == fingerprints.sample_texts(pa.array(ODD_TEXTS))).all()
    likeness = found.crossJoin(F.broadcast(found.limit(1).select(F.col("fingerprint").alias("other")))).select(fingerprints.likeness("fingerprint", "other"))
    assert sorted(r[0] for r in likeness.collect()) == [0.0] * 6 + [1.0] * 3
    assert fingerprints.with_fingerprints(no_docs).count() == 0


def test_next_row(spark, monkeypatch):
    """Ids with gaps and repeats, over ranges of few rows."""
    monkeypatch.setattr(ranges, "ROWS", 3)
    monkeypatch.setattr(ranges.range_starts, "__defaults__", (3,))
    rows = [(i * i - 50, f"t{i}") for i in range(40)] + [(None, "null id"), (-50, "t0"), (1 << 62, "far"), (-(1 << 62), "near")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(ranges.range_starts(table, "doc_id")) > 8
    found = sorted((r.doc_id is not None, r.doc_id or 0, r.text, r.next_text) for r in fingerprints.with_next(table, "doc_id", ["text"]).collect())
    assert [r[3] for r in found] == [r[2] for r in found[1:] + found[:1]] and len(found) == len(rows)
    assert fingerprints.with_next(table.limit(0), "doc_id", ["text"]).count() == 0
    assert fingerprints.with_next(table.limit(1), "doc_id", ["text"]).first().next_text == "t0"
