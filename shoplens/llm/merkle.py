"""Merkle manifest of a dataset: one digest for all of it, and proofs for single rows.

Every row is a leaf. The leaves of a group, in key order, form a tree in which up
to eight consecutive nodes become one, and the groups' roots form a tree of the
same kind. Trees are stored as blocks of five levels, each block a van Emde Boas
layout: the upper half of the levels first, then each lower subtree, all split the
same way. A node's place follows from its level and number alone, both when a
block is built and when siblings are looked up. The roots of one layer of blocks
are the leaves of the next, so no task ever holds more than one block, however
large a group is.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.graph import settled
from shoplens.llm.workers import map_batches, ship_package

ARITY = 8
LEVELS = 5
BLOCK = ARITY ** (LEVELS - 1)
DIGEST = 32

BLOCK_SCHEMA = "tree string, n long, block long, root binary, nodes binary"


def tree_size(levels: int) -> int:
    """Nodes of a full tree."""
    return (ARITY**levels - 1) // (ARITY - 1)


def address(level: int, number: np.ndarray, levels: int) -> np.ndarray:
    """The places of nodes of one level (0 is the root) in the layout of a tree with so many levels."""
    if levels == 1:
        return np.zeros_like(number)
    upper = levels // 2
    if level < upper:
        return address(level, number, upper)
    width = ARITY ** (level - upper)
    subtree = tree_size(upper) + number // width * tree_size(levels - upper)
    return subtree + address(level - upper, number % width, levels - upper)


def _counts(n: int, block: int) -> list[int]:
    """How many nodes each level of a block has, its leaves first; ``n`` is the number of leaves of the whole layer."""
    counts = [min(BLOCK, n - block * BLOCK)]
    while counts[-1] > 1 or (n > BLOCK and len(counts) < LEVELS):
        counts.append(-(-counts[-1] // ARITY))
    return counts


def _parent(children: bytes) -> bytes:
    return sha256(children.hex().encode()).digest()


def build_block(leaves: list[bytes], n: int, block: int) -> tuple[bytes, bytes]:
    """The root and the stored layout of a block; absent nodes at its end are not stored."""
    counts = _counts(n, block)
    levels = len(counts)
    nodes, digests = np.zeros((tree_size(levels), DIGEST), np.uint8), leaves
    for depth, count in enumerate(counts):
        if depth:
            below = b"".join(digests)
            digests = [_parent(below[at : at + ARITY * DIGEST]) for at in range(0, len(below), ARITY * DIGEST)]
        places = address(levels - 1 - depth, np.arange(count), levels)
        nodes[places] = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST)
        last = max(last, places.max()) if depth else places.max()
    return digests[0], nodes[: last + 1].tobytes()


def sibling_paths(nodes: bytes, n: int, block: int, numbers: np.ndarray) -> list[bytes]:
    """For each leaf its siblings on every level up to the block's root.

    A level is two bytes, the node's place in its run and the run's size, and then the siblings' digests.
    """
    counts, table = _counts(n, block), np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
    paths, levels = [b""] * len(numbers), len(counts)
    for depth, count in enumerate(counts[:-1]):
        row = table[address(levels - 1 - depth, np.arange(count), levels)].tobytes()
        for k, number in enumerate(numbers.tolist()):
            place, first = number % ARITY, number - number % ARITY
            run = row[first * DIGEST : (first + ARITY) * DIGEST]
            paths[k] += bytes((place, len(run) // DIGEST)) + run[: place * DIGEST] + run[(place + 1) * DIGEST :]
        numbers = numbers // ARITY
    return paths


def fold(leaf: bytes, path: bytes) -> tuple[bytes, bytes]:
    """The root that follows from a leaf and its siblings, and the digest of the siblings."""
    at, siblings = 0, []
    while at < len(path):
        place, size = path[at], path[at + 1]
        others = path[at + 2 : at + 2 + (size - 1) * DIGEST]
        leaf = _parent(others[: place * DIGEST] + leaf + others[place * DIGEST :])
        siblings.append(others)
        at += 2 + len(others)
    return leaf, _parent(b"".join(siblings))


def _digests(batches):
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in batch.schema.names if name.startswith("field_")]
        leaves = [sha256(b"".join(b"-" if v is None else b"%d:%b" % (len(v), v) for v in row)).digest() for row in zip(*columns)]
        yield {"tree": batch.column("tree"), "key": batch.column("key"), "leaf": leaves}


def _named(column: str) -> Column:
    """A column's value as text that is never null and sorts nulls first."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{column}`").cast("string")), F.lit(""))


def leaf_digests(docs: DataFrame, columns: list[str], key: str, group: str) -> DataFrame:
    """``tree``, ``key`` and ``leaf`` of every row.

    A leaf is the SHA-256 of the columns' values as text, each after its length in bytes and a colon; null is ``-``.
    """
    fields = [F.col(f"`{c}`").cast("string").cast("binary").alias(f"field_{k}") for k, c in enumerate(columns)]
    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(_named(group).alias("tree"), F.col(f"`{key}`").alias("key"), *fields), _digests, f"tree string, key {kind}, leaf binary")


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's number ``pos`` in its tree, by key, and the tree's size ``n``.

    Leaves are sorted over all tasks; a task's first number in a tree follows from the counts of the tasks before it.
    Equal rows may stand in any order, as their digests are the same, so they can be spread over tasks.
    """
    order = ["tree", "key", "leaf", "row"]
    spread = leaves.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = settled(spread.drop("row")).withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumn("task", F.shiftright("row", 33))
    counts = rows.groupBy("tree", "task").agg(F.count("*").alias("here"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("here").over(tree.orderBy("task")) - F.col("here")
    counts = counts.select("tree", "task", "first", before.alias("before"), F.sum("here").over(tree).alias("n"))
    return rows.join(counts, ["tree", "task"]).select("tree", "n", (F.col("before") + F.col("row") - F.col("first")).alias("pos"), "key", "leaf")


def _block_of(pos: str = "pos") -> Column:
    return F.shiftright(pos, 3 * (LEVELS - 1)).alias("block")


def _built(key, rows):
    tree, n, block = (k.as_py() for k in key)
    root, nodes = build_block(rows.sort_by("pos").column("leaf").to_pylist(), n, block)
    return pa.table({"tree": [tree], "n": [n], "block": [block], "root": [root], "nodes": [nodes]})


def _store_layers(leaves: DataFrame, path: str) -> int:
    """Stores the blocks of all trees, one folder for each layer, and returns the number of layers."""
    spark, layer = leaves.sparkSession, 0
    ship_package(spark)
    nodes, largest = leaves.select("tree", "n", "pos", "leaf"), leaves.agg(F.max("n")).first()[0] or 0
    while True:
        nodes.groupBy("tree", "n", _block_of()).applyInArrow(_built, BLOCK_SCHEMA).write.parquet(f"{path}/{layer}")
        if largest <= BLOCK:
            return layer + 1
        largest = -(-largest // BLOCK)
        nodes = _members(spark.read.parquet(f"{path}/{layer}")).withColumnRenamed("root", "leaf")
        layer += 1


def _members(blocks: DataFrame) -> DataFrame:
    """Blocks as leaves of the next layer, for trees that go on there."""
    return blocks.filter(F.col("n") > BLOCK).select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("pos"), "root")


def _climbed(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """``members`` with ``path``, their siblings in their block followed by those above it (``above``)."""
    schema = StructType.fromJson(members.schema.jsonValue()).add("path", "binary")

    def run(key, rows, block):
        tree, number = (k.as_py() for k in key)
        if not rows.num_rows or not block.num_rows:
            return rows.slice(0, 0).append_column("path", pa.array([], pa.binary()))
        stored = block.select(["nodes", "n", "above"]).to_pylist()[0]
        own = sibling_paths(stored["nodes"], stored["n"], number, rows.column("pos").to_numpy() - number * BLOCK)
        return rows.append_column("path", pa.array([p + stored["above"] for p in own], pa.binary()))

    left = members.groupBy("tree", _block_of())
    return left.cogroup(blocks.select("tree", "block", "n", "nodes", "above").groupBy("tree", "block")).applyInArrow(run, schema)


def _paths(leaves: DataFrame, layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with all their siblings up to the root over all trees; ``tops`` has those above each tree's root."""
    above = None
    for layer in reversed(range(len(layers))):
        blocks = layers[layer]
        found = blocks.filter(F.col("n") <= BLOCK).join(tops, "tree")
        if above is not None:
            found = found.unionByName(blocks.filter(F.col("n") > BLOCK).join(above, ["tree", "block"]))
        members = _members(layers[layer - 1]).drop("root") if layer else leaves
        climbed = _climbed(members, found)
        above = climbed.select("tree", F.col("pos").alias("block"), F.col("path").alias("above")) if layer else climbed
    return above


@dataclass
class Manifest:
    """A stored manifest: ``leaves`` (tree, n, pos, key, leaf), and how to hash rows the same way."""

    leaves: DataFrame
    groups: DataFrame
    layers: list[DataFrame]
    group_layers: list[DataFrame]
    columns: list[str]
    key: str
    group: str

    @property
    def root(self) -> bytes:
        """The digest of the whole dataset; that of nothing for an empty one."""
        top = _roots(self.group_layers).first()
        return top["root"] if top else _parent(b"")


def _roots(layers: list[DataFrame]) -> DataFrame:
    """The root of every tree."""
    tops = [blocks.filter(F.col("n") <= BLOCK).select("tree", "root") for blocks in layers]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def write_manifest(docs: DataFrame, path: str, columns: list[str], key: str = "doc_id", group: str = "lang") -> Manifest:
    """Stores the manifest of ``docs`` in the new folder ``path``.

    Rows stand in ascending order of ``key`` in their group, groups in that of their names' bytes, nulls first in both.
    Rows with equal keys stand in the order of their digests. Columns not in ``columns`` are not protected.
    """
    spark = docs.sparkSession
    _numbered(leaf_digests(docs, columns, key, group)).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    layers = [spark.read.parquet(f"{path}/blocks/{k}") for k in range(_store_layers(leaves, f"{path}/blocks"))]
    groups = _roots(layers).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"))
    _numbered(groups).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    tops = [spark.read.parquet(f"{path}/group_blocks/{k}") for k in range(_store_layers(groups, f"{path}/group_blocks"))]
    return Manifest(leaves, groups, layers, tops, columns, key, group)


def _folded(root: bytes):
    def run(batches):
        for batch in batches:
            claims, paths = batch.column("claim").to_pylist(), batch.column("path").to_pylist()
            leaves = batch.column("leaf").to_pylist()
            folded = [fold(leaf if claim is None else claim, path) for leaf, claim, path in zip(leaves, claims, paths)]
            yield {
                "key": batch.column("key"), "leaf": [leaf.hex() for leaf in leaves], "subroot": [s.hex() for s in batch.column("subroot").to_pylist()],
                "root": [root.hex()] * len(leaves), "proof_sha256": [proof.hex() for _, proof in folded],
                "folded_root": [None if claim is None else top.hex() for claim, (top, _) in zip(claims, folded)],
                "verified": [claim is not None and top == root for claim, (top, _) in zip(claims, folded)],
            }

    return run


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Checks the rows of ``docs`` against a manifest; one row for each row that the manifest covers.

    Columns: the key, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256`` (of its siblings), ``folded_root``
    (what the present row and the stored siblings give) and ``verified``, whether that is the root. A row that is
    missing from ``docs`` has no folded root and is not verified. Of several rows with the same key, one that is
    unchanged verifies its leaf. Rows that the manifest does not know are left out.
    """
    present = leaf_digests(docs, manifest.columns, manifest.key, manifest.group).select(_named("key").alias("name"), F.col("leaf").alias("claim"))
    present = settled(present.distinct())
    leaves = manifest.leaves.withColumn("name", _named("key"))
    same = present.select("name", F.col("claim").alias("leaf"), F.lit(True).alias("same"))
    other = present.groupBy("name").agg(F.min(F.hex("claim")).alias("other"))
    claim = F.when(F.col("same"), F.col("leaf")).otherwise(F.unhex("other")).alias("claim")
    claimed = leaves.join(other, "name", "left").join(same, ["name", "leaf"], "left").select("tree", "n", "pos", "key", "leaf", claim)

    start = manifest.groups.select("tree").distinct().withColumn("above", F.lit(b""))
    tops = _paths(manifest.groups, manifest.group_layers, start).select(F.col("key").alias("tree"), F.col("path").alias("above"), F.col("leaf").alias("subroot"))
    paths = _paths(claimed, manifest.layers, tops.select("tree", "above")).join(tops.select("tree", "subroot"), "tree")
    kind = docs.schema[manifest.key].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return map_batches(paths.select("key", "leaf", "subroot", "claim", "path"), _folded(manifest.root), schema).withColumnRenamed("key", manifest.key)
