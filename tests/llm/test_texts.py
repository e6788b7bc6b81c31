"""Operators on texts against plain Python, on small made-up documents."""

import collections
import math
import os
import pathlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import credentials, decontaminate, language_model, near_copies, packing
from tidemark.llm.words import BLANKS, LETTERS, word_hashes
from tidemark.session import shared_dir
from tests.llm.conftest import ODD_TEXTS

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def letter_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.mark.parametrize("codes, cut", [(BLANKS, blank_words), (LETTERS, letter_words)])
def test_word_hashes(codes, cut):
    hashes, at = word_hashes(pa.array(ODD_TEXTS), codes)
    words = [cut(t) for t in ODD_TEXTS]
    assert list(np.diff(at)) == [len(w) for w in words]
    known = {}
    assert all(known.setdefault(w, h) == h for w, h in zip((w for own in words for w in own), hashes))
    assert len(set(known.values())) == len(known)


def test_contamination(spark, odd_docs, no_docs):
    items = [("a", "one"), ("b", None), ("b2", ""), ("c", "same words here"), ("d", "c d e f g h a b c d e f g h a"), ("e", "words same here")]
    items = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontaminate.contamination(decontaminate.match_items(decontaminate.build_index(odd_docs), items)).collect()}
    assert [found[i].items for i in range(9)] == [[], [], [], ["a"], ["a"], [], ["d"], ["c"], ["c"]]
    assert [found[i].n_hit for i in (0, 3, 4, 7)] == [0, 1, 1, 3]
    assert found[6].n_words == 3200 and found[6].n_hit == 3198 and found[6].contaminated and not found[0].contaminated
    near = decontaminate.contamination(decontaminate.match_items(decontaminate.build_index(odd_docs), items, slack=0))
    assert {r.doc_id: r["items"] for r in near.collect()}[7] == ["c", "e"]
    assert decontaminate.contamination(decontaminate.match_items(decontaminate.build_index(no_docs), items)).count() == 0
    assert decontaminate.contamination(decontaminate.match_items(decontaminate.build_index(odd_docs), items.limit(0))).filter("n_hit > 0").count() == 0


def test_secrets(spark, odd_docs):
    # Invented credentials.
    texts = ["é password = 'hunter22' x", "AKIA" + "A1" * 8 + " aKIA", "f" * 23 + " " + "0a" * 12, "api_key:abc token=abcdef0", "ſecret=abcdefgh", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in credentials.find_secrets(docs).collect()}
    assert found == {0: [("assign", 2, 22)], 1: [("access", 0, 20)], 2: [("hex", 24, 48)], 3: [("assign", 12, 25)], 4: [], 5: []}
    clean = {r.doc_id: r.text for r in credentials.find_secrets(docs, mark="[REMOVED]").collect()}
    assert clean[0] == "é [REMOVED]' x" and clean[5] is None
    again = credentials.find_secrets(spark.createDataFrame(list(clean.items()), "doc_id long, text string"))
    assert again.filter("size(spans) > 0").count() == 0
    assert credentials.find_secrets(odd_docs).columns == [*odd_docs.columns, "spans"]


def test_trigram_queries():
    assert credentials.trigram_query("AKIA[A-Z]+") == {"aki", "kia"}
    assert not credentials.trigram_query("[0-9a-f]+") and not credentials.trigram_query("(abcd|x)y?")


def test_packing(spark, odd_docs, no_docs):
    packed = packing.pack_documents(odd_docs, TOKENIZER, capacity=64, keep_ids=True).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc, text in enumerate(ODD_TEXTS):
        own = packed[packed.doc_id == doc]
        assert [i for ids in own.ids for i in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (own.length[:-1] == 64).all()
    for _, row in packed.sort_values("offset").groupby("sequence_id"):
        assert list(row.offset) == [0, *np.cumsum(row.length)[:-1]] and row.length.sum() <= 64
    assert packed.sequence_id.nunique() == math.ceil(packed.length.sum() / 64)
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0


def test_words_are_encoded_once_whatever_their_case_and_marks():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    texts = ["River; river, RIVER", None, "", "river;\triver's e\u0301t\u00e9; \u00c9t\u00e9.", "don't x<y \u2014;"]
    ids, counts = encoder.encode(pa.array(texts[:1]))
    assert len(encoder.words) == 3  # the word and two marks
    ids, counts = encoder.encode(pa.array(texts))
    expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert list(counts) == [len(x) for x in expected] and list(ids) == [i for x in expected for i in x]


def test_fitting_leaves_one_table_of_samples(spark, odd_docs):
    shared = pathlib.Path(shared_dir(spark).removeprefix("file:"))
    before = set(shared.glob("language-model-*"))
    model = language_model.fit_language_model(odd_docs)
    assert len(set(shared.glob("language-model-*")) - before) == 1
    assert model.samples.count() == model.cells.count() > 0


def test_unpacked_ids_come_in_small_batches():
    ids = np.arange(2048, dtype="<u2")
    rows = 2000
    batch = pa.RecordBatch.from_pydict({"length": [2048] * rows, "ids": [ids.tobytes()] * rows})
    parts = list(packing.unpacked_ids(iter([batch])))
    assert sum(p.num_rows for p in parts) == rows and max(p.nbytes for p in parts) < 4 << 20
    assert all(p.column("ids")[-1].as_py() == ids.tolist() for p in parts)


def test_best_two_fit_places_everything():
    for lengths in (np.random.default_rng(3).integers(1, 101, 5000), np.array([60] * 30 + [70] * 5), np.array([3] * 1000)):
        counts = np.bincount(lengths, minlength=101)
        places = packing.best_two_fit(counts, 100)
        assert (np.bincount(places.length, places.repeat, 101) == counts).all()
        ends = collections.Counter()
        for row in places.itertuples():
            for k in range(row.repeat):
                assert ends[row.sequence + k] == row.offset
                ends[row.sequence + k] += row.length
        assert max(ends.values()) <= 100


def test_near_copies(spark, odd_docs, no_docs):
    random.seed(5)
    base = [random.choice("abcdefghijklmnop") + str(random.randrange(90)) for _ in range(120)]
    texts = list(ODD_TEXTS)
    for _ in range(60):  # near copies with more and more changes, so that some link only through others
        words = list(base)
        for _ in range(random.randrange(6)):
            words[random.randrange(len(words))] = "x" + str(random.randrange(9))
        texts.append(" ".join(words))
    sets = [frozenset(tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))) if (w := blank_words(t)) else frozenset() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_ngrams, r.component_id) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_copies.near_copy_groups(no_docs).count() == 0


def test_pipeline_keeps_one_of_looser_copies(spark):
    """One changed word in 50 leaves 80 % of the five-word passages, but less than 85 % of those of four words."""
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(words), " ".join([*words[:25], "other", *words[26:]]), "something else"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_copies(spark, docs, "").collect()} == {0, 2}


def test_language_model(spark, odd_docs, no_docs):
    model = language_model.fit_language_model(odd_docs)
    counts = collections.Counter(w for t in ODD_TEXTS for w in [*blank_words(t), "\n"])
    total, words = sum(counts.values()), len(counts)
    unseen = [*ODD_TEXTS, "never seen"]
    docs = spark.createDataFrame(list(enumerate(unseen)), "doc_id long, text string")
    for row in language_model.score_texts(docs, model).collect():
        own = [*blank_words(unseen[row.doc_id]), "\n"]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + words + 1)) for w in own))
        assert row.score < 0
    assert language_model.score_texts(docs, language_model.fit_language_model(no_docs)).count() == len(unseen)


def test_language_model_probabilities_sum_to_one(spark, odd_docs):
    model = language_model.fit_language_model(odd_docs)
    contexts = language_model._joined(list(model.contexts.filter("bucket is not null").toPandas().itertuples()))
    rows = model.cells.unionByName(model.samples, allowMissingColumns=True).toPandas().itertuples()
    cells = language_model._Cells(list(rows), contexts, model.seatings)
    for context in (*cells.contexts, 1 << 54):
        _, known, _ = cells.look_up(cells.words, np.full(len(cells.words), context, np.uint64))
        _, unseen, _ = cells.look_up(np.array([12345], np.uint64), np.array([context], np.uint64))
        assert known.sum() + unseen[0] == pytest.approx(1, abs=1e-5)


def test_words_of_one_ending_are_contexts_of_their_own(spark, monkeypatch):
    texts = ["nation red", "station blue"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame(list(enumerate(["nation red", "nation blue", "nation new", "new red"])), "doc_id long, text string")
    scores = []
    for size in (language_model.BUCKET_BYTES, 100):  # in one bucket and in many
        monkeypatch.setattr(language_model, "BUCKET_BYTES", size)
        found = language_model.score_texts(asked, language_model.fit_language_model(docs)).orderBy("doc_id").collect()
        scores.append([r.score for r in found])
        assert scores[-1][0] > scores[-1][1] + 1
    assert scores[0] == pytest.approx(scores[1], abs=0.3)


def test_each_pass_scores_a_share_of_the_words(spark, monkeypatch):
    texts = [f"word{i % 20} and word{i % 7}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 100)
    model = language_model.fit_language_model(docs)
    write, passes = language_model.stored, []

    def stored(*args):
        passes.append(write(*args))
        return passes[-1]

    monkeypatch.setattr(language_model, "stored", stored)
    language_model.score_texts(docs, model)
    tokens, _, _ = language_model.token_pairs(pa.array(texts))
    shares = np.bincount(language_model._bucket(tokens, model.buckets) % language_model.PASSES, minlength=language_model.PASSES)
    assert [p.agg({"n_tokens": "sum"}).first()[0] or 0 for p in passes] == shares.tolist()


@pytest.mark.parametrize("customers, new, discount", [(3, 0.7, 0.4), (6, 2.5, 0.8), (40, 0.3, 0.6), (128, 9.0, 0.7), (400, 9.0, 0.7), (400, 300.0, 0.4)])
def test_seating_follows_the_restaurant_process(customers, new, discount):
    """Drawn numbers of tables against their distribution, found by seating one customer after another."""
    weight = np.zeros(customers + 1)
    weight[1] = 1
    tables = np.arange(customers + 1)
    for seated in range(1, customers):
        weight = np.r_[0, weight[:-1] * new] + weight * np.maximum(seated - discount * tables, 0)
        weight /= weight.sum()
    drawn = language_model.seat(np.full(100_000, customers), np.full(100_000, new), discount, np.random.default_rng(1))
    if customers <= language_model.EXACT:
        assert np.abs(np.bincount(drawn, minlength=customers + 1) / len(drawn) - weight).max() < 0.01
    else:  # an approximation, close in mean and spread
        mean = weight @ tables
        assert drawn.mean() == pytest.approx(mean, rel=0.05)
        assert drawn.std() == pytest.approx(math.sqrt(weight @ (tables - mean) ** 2), rel=0.15)
