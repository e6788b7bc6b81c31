"""Archives, chats, vectors and classifiers on small made-up rows."""

import random
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat, quality, topk, toxicity, warc
from tidemark.session import run_dir, stored


def test_archives_round_trip_in_small_splits(spark):
    # Made-up pages, some equal, null or empty.
    pages = [(i, f"http://x/{i}\r\n", ("<p>é " + str(i % 7) + "</p>") * (i % 7) if i % 5 else None) for i in range(60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_dir(spark, "warc")
    files = stored(warc.write_archives(warc.with_revisits(table), folder), "files")
    html = {i: h or "" for i, _, h in pages}
    for split in (100, 1000, 1 << 20):
        rows = {r.page_id: r for r in warc.read_archives(files, folder, split).collect()}
        assert len(rows) == 60
        for i, text in html.items():
            last = max(j for j, other in html.items() if other == text)
            assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == last else ("revisit", last))
            assert rows[i].payload_digest == warc.digest(text.encode()) and rows[i].payload_bytes == len(text.encode())
            assert i != last or bytes(rows[i].payload).decode() == text


def test_splits_are_read_by_many_tasks(spark):
    table = spark.createDataFrame([(i, None, f"page {i}") for i in range(200)] + [(None, "u", "no id")], "page_id long, url string, html string")
    folder = run_dir(spark, "warc")
    files = stored(warc.write_archives(warc.with_revisits(table), folder), "files")
    read = warc.read_archives(files, folder, 1000).withColumn("task", F.spark_partition_id())
    assert read.select("task").distinct().count() > 5
    assert read.filter("page_id is null").select("url", "record_type").collect() == [("u", "response")]
    assert warc.read_archives(files.limit(0), folder).count() == warc.write_archives(warc.with_revisits(table.limit(0)), folder).count() == 0


def test_records_from_elsewhere(spark):
    """A made-up archive as a crawler writes it, with ids and records that this library does not write."""
    http = "Content-Type: application/http; msgtype="
    records = [
        ("warcinfo", "Content-Type: application/warc-fields", "software: made-up\r\n"),
        ("request", http + "request", "GET / HTTP/1.1\r\nHost: x\r\n\r\n"),
        ("response", http + "response", "HTTP/1.1 200 OK\r\n\r\n<p>hi</p>"),
        ("metadata", "content-type: text/plain", "fetchTimeMs: 12"),
    ]
    folder = tempfile.mkdtemp(prefix="tidemark-warc-")
    with open(f"{folder}/a.warc.gz", "wb") as out:
        for i, (kind, head, block) in enumerate(records):
            text = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\n{head}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
            out.write(zlib.compress(text.encode(), wbits=31))
        size = out.tell()
    files = spark.createDataFrame([(f"{folder}/a.warc.gz", size)], "path string, bytes long")
    rows = warc.read_archives(files, folder).orderBy("record_id").collect()
    assert [(r.record_type, r.record_id, r.page_id) for r in rows] == [(kind, f"urn:uuid:{i}", None) for i, (kind, _, _) in enumerate(records)]
    assert [bytes(r.payload).decode() for r in rows] == ["software: made-up\r\n", "", "<p>hi</p>", "fetchTimeMs: 12"]


def test_damaged_record_is_passed_over():
    records = [warc.record(i, None, "text " * i, None) for i in range(4)]
    data = records[0] + records[1][:-20] + bytes(20) + records[2] + zlib.compress(b"x", wbits=31) + records[3]
    found = list(warc.split_records(lambda at, n: data[at : at + n], len(data), 0, len(data)))
    assert [warc.parse_record(r)[0] for r in found] == [0, 2, 3]


def test_chats_round_trip(spark):
    # Made-up turns, with texts that imitate the template's marks.
    tricky = ["<|end|>\n", "\\<|next|>", "<", "|x", "\\", None, "a\\|b", "<|start|>user<|text|>hi"]
    turns = [(c, t, random.Random(c * 31 + t).choice(["user", "assistant", None]), tricky[(c + t) % 8]) for c in range(12) for t in range(c + 1)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat.format_chats(table)
    rows = made.select("conv_id", chat.read_turns(chat.joined_text("segments")).alias("turns"), chat.learned_text("segments").alias("learned")).collect()
    for row in rows:
        own = [(r or "", x or "") for c, _, r, x in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.learned == "".join(x for r, x in own if r == "assistant")
    assert len(rows) == 12 and chat.format_chats(table.limit(0)).count() == 0


def test_top_k(spark):
    random.seed(2)
    vectors = [(i, [random.randrange(-3, 4) for _ in range(4)]) for i in range(300)] + [(900 + i, [1, 1]) for i in range(3)] + [(999, None)]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = topk.top_k(table.filter("vec_id % 100 = 0 or vec_id > 800"), table, 5).collect()
    expected = []
    for q, v in vectors[:-1]:
        if q % 100 == 0 or q > 800:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors[:-1] if i != q and len(w) == len(v))
            expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_k(table.limit(0), table, 5).count() == 0


@pytest.fixture
def marked(spark):
    """Made-up documents: shouted ones are bad, those with invented abuse are toxic."""
    random.seed(4)
    rows = []
    for i in range(400):
        words = [random.choice("lorem ipsum dolor sit amet sed ut enim ad quis".split()) for _ in range(random.randrange(20, 60))]
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            words[3:3] = ["grumblefoot", "snotwit"]
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), int(not bad), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


@pytest.mark.parametrize("fit, score, label", [(quality.fit_quality, quality.score_quality, "quality"), (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic")])
def test_held_out_accuracy(marked, odd_docs, no_docs, fit, score, label):
    labels = marked.select("doc_id", label)
    model = fit(marked.select("doc_id", "text"), labels.filter("doc_id % 3 > 0"))
    found = {r.doc_id: r.score for r in score(marked.select("doc_id", "text"), model).collect()}
    held = [(found[r.doc_id] >= 0.5) == (r[1] == 1) for r in labels.filter("doc_id % 3 = 0").collect()]
    assert sum(held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in score(odd_docs, model).collect()) and score(odd_docs, model).count() == 9
    assert score(no_docs, model).count() == 0
    assert score(odd_docs, fit(odd_docs, labels.limit(0))).count() == 9
