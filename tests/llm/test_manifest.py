"""Hash trees and their proofs against a plain Python tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle


def joined(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, per leaf, its siblings from the bottom up."""
    siblings = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for run in runs:
            for k, (_, under) in enumerate(run):
                for leaf in under:
                    siblings[leaf] += [h for j, (h, _) in enumerate(run) if j != k]
        nodes = [(joined(*[h for h, _ in run]), [i for _, under in run for i in under]) for run in runs]
    return nodes[0][0], siblings


@pytest.mark.parametrize("depth", [2, 10])
def test_proofs(spark, monkeypatch, depth):
    """Ids with gaps, repeats and nulls, a null group, groups of one row, and blocks small enough for several levels."""
    monkeypatch.setattr(merkle, "DEPTH", depth)
    monkeypatch.setattr(merkle, "SPAN", 2**depth)
    sizes = {None: 3, "a": 21, "b": 1, "c": 16, "z": 5, "é": 2}
    rows = [(None if i == 1 else i // 2 * 3, lang, f"{lang}{i % 4}") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", merkle.digest(F.col("doc_id"), F.col("text")))
    table = table.withColumn("position", F.lit("own column")).withColumn("root", F.lit(0))
    found = merkle.with_proofs(table)
    assert found.columns == ["doc_id", "lang", "text", "leaf", "position", "subroot", "root", "path"]
    found = found.withColumns({"proof": merkle.proof_digest(F.col("path")), "folded": merkle.fold(F.col("leaf"), F.col("path"))}).collect()
    order = lambda r: (r.doc_id is not None, r.doc_id or 0, r.leaf)
    trees = {lang: plain_tree([r.leaf for r in sorted((r for r in found if r.lang == lang), key=order)]) for lang in sizes}
    root, above = plain_tree([tree[0] for tree in trees.values()])
    assert len(found) == len(rows) and {r.root for r in found} == {root} == {r.folded for r in found}
    for (lang, (subroot, siblings)), upper in zip(trees.items(), above):
        own = [r for r in found if r.lang == lang]
        assert {r.subroot for r in own} == {subroot}
        assert sorted(r.proof for r in own) == sorted(joined(*s, *upper) for s in siblings)


def test_altered_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(i, "en", f"text {i}") for i in range(9)], "doc_id long, lang string, text string")
    table = table.withColumn("leaf", merkle.digest(F.col("text")))
    found = merkle.with_proofs(table)
    altered = merkle.fold(merkle.digest(F.concat(F.col("text"), F.lit("!"))), F.col("path"))
    assert found.filter(altered == F.col("root")).count() == 0
    assert merkle.with_proofs(table.limit(0)).count() == 0
    one = merkle.with_proofs(table.limit(1)).first()
    assert one.leaf == one.subroot == one.root and one.path == []


def test_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(None, "é"), ("-", "é"), ("", "é"), ("é", "")], "a string, b string")
    found = [r[0] for r in rows.select(merkle.digest(F.col("a"), F.col("b"))).collect()]
    assert found == [joined(text) for text in ("-2:é", "1:-2:é", "0:2:é", "2:é0:")]
