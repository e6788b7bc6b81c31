"""Merkle manifest of a dataset: a tree of hashes for each group of rows, one over all groups, and a proof per row.

Rows are ranked by id inside their group.  The digits of a rank name the row's
place in every run of siblings up to the root of its block of ``SPAN`` rows.
Grouping the digits away, the last one first, nests the children of a run into
one struct and hashes them, so a block ends up as one row that holds its whole
tree.  All of this runs in one sorted pass, as every grouping is a prefix of the
one before.  Block roots are rolled up in the same way until a group is a single
node, and the groups' nodes likewise.  Proofs then go down the other way: a
block's tree is transformed into one path per leaf and exploded.

A run with a single node is hashed too.  A tree of one node is its own root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.ranges import order_key, range_number, range_starts
from tidemark.session import stored

RUN = 2
DEPTH = 10
SPAN = RUN**DEPTH
_PATH = "array<struct<place: int, siblings: array<string>>>"


def digest(*parts: Column) -> Column:
    """SHA-256 in hex of texts, numbers and nulls: each part is written with its length, so no two rows look alike."""
    texts = [part.cast("string") for part in parts]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def proof_digest(path: Column) -> Column:
    """One hash over all siblings of a path, from the leaf's own run up to the root's."""
    return _joined(F.flatten(F.transform(path, lambda step: step["siblings"])))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""

    def up(node: Column, step: Column) -> Column:
        left = F.slice(step["siblings"], F.lit(1), step["place"])
        right = F.slice(step["siblings"], step["place"] + 1, F.size(step["siblings"]))
        return _joined(F.concat(left, F.array(node), right))

    return F.aggregate(path, leaf, up)


def with_proofs(rows: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``path``, which :func:`fold` turns into the root again.

    Leaves ascend by ``order``, nulls first, equal ids by leaf; repeated rows
    have a leaf each.  Groups ascend bytewise, the null one first.  An empty
    table gives no rows.  Columns named like the three new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "path")
    trees = _tree(_ranked(rows, group, order, leaf))
    # Every group is down to one node; a second tree stands on those.
    place = F.row_number().over(Window.orderBy("group")).cast("long") - 1
    tops = trees[-1].select(F.lit(0).alias("group"), place.alias("position"), F.count("*").over(Window.partitionBy()).alias("size"), "hash", F.struct("group").alias("item"))
    upper = _tree(tops)
    root = upper[-1].select("group", F.col("block").alias("position"), F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"), F.array().cast(_PATH).alias("path"))
    groups = _leaves(upper, root).select("item.group", F.lit(0).cast("long").alias("position"), F.col("hash").alias("subroot"), "root", "path")
    return _leaves(trees, groups).select("item.*", "subroot", "root", "path")


def _ranked(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Leaf nodes: ``position`` in the group from 0, ``size`` of the group, ``hash``, and the row as ``item``."""
    key = order_key(order)
    starts = range_starts(rows, order)
    nodes = rows.select(F.col(group).alias("group"), key.alias("key"), F.col(leaf).alias("hash"), F.struct(*rows.columns).alias("item"))
    nodes = nodes.withColumn("range", range_number(F.col("key"), starts))
    counts = rows.select(F.col(group).alias("in_group"), range_number(key, starts).alias("in_range")).groupBy("in_group", "in_range").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("in_group")
    counts = counts.select("in_group", "in_range", (F.sum("n").over(whole.orderBy("in_range")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("size"))
    rank = F.row_number().over(Window.partitionBy("group", "range").orderBy("key", "hash"))
    nodes = nodes.withColumn("rank", rank).join(counts, F.col("group").eqNullSafe(F.col("in_group")) & (F.col("range") == F.col("in_range")))
    return nodes.select("group", (F.col("before") + F.col("rank") - 1).alias("position"), "size", "hash", "item")


def _tree(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of the roots of those, and so on until each group is one block."""
    levels = []
    while True:
        levels.append(stored(_blocks(nodes), "merkle-blocks"))
        if (levels[-1].agg(F.max("size")).first()[0] or 0) <= SPAN:
            return levels
        nodes = levels[-1].select("group", F.col("block").alias("position"), F.ceil(F.col("size") / SPAN).alias("size"), "hash", F.lit(None).cast("boolean").alias("item"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per ``SPAN`` consecutive nodes of a group: the hash over them and their nested tree."""
    digits = [f"digit_{k}" for k in range(DEPTH)]
    block = F.floor(F.col("position") / SPAN).alias("block")
    places = [F.pmod(F.floor(F.col("position") / RUN**k), F.lit(RUN)).cast("int").alias(digits[k]) for k in range(DEPTH)]
    df = nodes.select("group", "size", block, *places, "hash", F.struct("hash", "item").alias("node")).repartition("group", "block")
    for k, digit in enumerate(digits):
        child = [F.first(F.when(F.col(digit) == i, F.col("node")), ignorenulls=True).alias(f"child_{i}") for i in range(RUN)]
        df = df.groupBy("group", "size", "block", *reversed(digits[k + 1 :])).agg(*child)
        hashes = [F.col(f"child_{i}.hash") for i in range(RUN)]
        run = F.array_compact(F.array(*[f"child_{i}" for i in range(RUN)]))
        # A group that is down to one node keeps it as it is.
        found = F.when(F.col("size") > RUN**k, F.sha2(F.concat_ws("", *hashes), 256)).otherwise(hashes[0])
        df = df.withColumn("node", F.struct(found.alias("hash"), run.alias("children")))
    return df.select("group", "size", "block", F.col("node.hash").alias("hash"), F.col("node.children").alias("run"))


def _leaves(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes under the lowest blocks, each with its path to the root; ``above`` has the paths of the highest blocks."""
    for blocks in reversed(levels):
        # Both kinds of rows meet by grouping, which also matches the null group.
        known = above.withColumnRenamed("position", "block")
        met = blocks.drop("hash").unionByName(known, allowMissingColumns=True).groupBy("group", "block")
        met = met.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "run", "subroot", "root", "path")])
        leaves = _descend(F.col("run"), F.col("path"), F.col("block"), F.col("size"), DEPTH)
        below = met.select("group", "subroot", "root", F.explode(leaves).alias("leaf")).select("group", "subroot", "root", "leaf.*")
        above = below.select("group", "position", "subroot", "root", "path")
    return below


def _descend(run: Column, path: Column, first: Column, size: Column, depth: int) -> Column:
    """All leaves under a run of siblings as an array of structs, from the runs nested in it."""

    def each(node: Column, i: Column) -> Column:
        siblings = F.transform(F.filter(run, lambda _, j: j != i), lambda other: other["hash"])
        step = F.array(F.struct(i.alias("place"), siblings.alias("siblings")))
        own = F.concat(F.when(size > RUN ** (depth - 1), step).otherwise(F.array().cast(_PATH)), path)
        at = first * RUN + i
        if depth > 1:
            return _descend(node["children"], own, at, size, depth - 1)
        return F.array(F.struct(at.alias("position"), node["hash"].alias("hash"), node["item"].alias("item"), own.alias("path")))

    return F.flatten(F.transform(run, each))
