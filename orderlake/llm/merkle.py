"""Merkle manifest of a dataset: one digest that stands for all rows, and a proof per row.

The rows of a tree (say, of a language) are its leaves, in a given order. Every
two consecutive nodes become their parent's digest until one is left; the trees'
own digests are joined in the same way to the root of the whole dataset.

Trees are stored as aligned blocks of ``1 << HEIGHT`` leaves. A block holds its
subtree in van Emde Boas layout: the tree is split at half its height, its upper
part is stored first and then each lower part, all of them laid out likewise. A
path from leaf to root so stays within few neighbouring runs of memory, whatever
their size. Where a node lies follows from its depth and number alone, so blocks
hold no pointers. The roots of a tree's blocks are the leaves of its next level
of blocks, and so on until one block is left.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path

#: Levels of a block above its leaves.
HEIGHT = 12

_BLOCK = "tree string, block long, size long, nodes binary"
_PATH = T.ArrayType(T.StructType([T.StructField("left", T.BooleanType()), T.StructField("digest", T.StringType())]))
_PATH_TYPE = pa.struct([("left", pa.bool_()), ("digest", pa.string())])


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values in order: ``-`` for NULL, else the number of UTF-8 bytes, ``:`` and the value as text."""
    told = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in told]).cast("binary"), 256)


def address(depth: int, number: np.ndarray, height: int) -> np.ndarray:
    """Places in the layout of the nodes ``number`` at ``depth`` of a tree with ``height`` levels below its root."""
    place, levels = np.zeros_like(number), height + 1
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        place = place + (1 << upper) - 1 + (number >> depth) * ((1 << levels) - 1)
        number = number & ((1 << depth) - 1)
    return place


def _levels(size: int, most: int) -> int:
    """Levels above the leaves of a block in a tree of ``size`` leaves; smaller trees have lower blocks."""
    return min(most, (size - 1).bit_length())


def lay_out(leaves: list[bytes], height: int) -> np.ndarray:
    """The digests of a block in van Emde Boas layout, from those of its first leaves; nodes without leaves stay empty."""
    nodes = np.zeros((2 << height) - 1, dtype="V32")
    level = leaves
    for depth in range(height, -1, -1):
        nodes[address(depth, np.arange(len(level)), height)] = np.array(level, dtype="V32")
        told = [digest.hex().encode() for digest in level]
        level = [hashlib.sha256(b"".join(told[i : i + 2])).digest() for i in range(0, len(told), 2)]
    return nodes


def _build(key: tuple, table: pa.Table, most: int) -> pa.Table:
    table = table.sort_by("position")
    size = table.column("size")[0].as_py()
    nodes = lay_out(table.column("digest").to_pylist(), _levels(size, most))
    return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size], "nodes": [nodes.tobytes()]})


def _climb(claims: pa.Table, blocks: pa.Table, most: int) -> pa.Table:
    """``claims`` with their paths: the siblings within their block, then the block's own path."""
    size, block = blocks.column("size")[0].as_py(), blocks.column("block")[0].as_py()
    height, digests = _levels(size, most), blocks.column("nodes")[0].as_py().hex()
    above = blocks.column("path")[0].as_py() or []
    known = pa.array([digests[i : i + 64] for i in range(0, len(digests), 64)] + [step["digest"] for step in above], pa.string())

    place = claims.column("position").to_numpy() - (block << most)
    leaves = min(size - (block << most), 1 << height)
    at = np.empty((len(place), height + len(above)), dtype=np.int64)
    left, missing = np.zeros(at.shape, dtype=bool), np.zeros(at.shape, dtype=bool)
    for up in range(height):
        other = (place >> up) ^ 1
        missing[:, up] = other >= -(-leaves >> up)
        left[:, up] = other & 1 == 0
        at[:, up] = address(height - up, other, height)
    at[:, height:] = len(digests) // 64 + np.arange(len(above))
    left[:, height:] = [bool(step["left"]) for step in above]
    steps = pa.StructArray.from_arrays([pa.array(left.ravel()), known.take(pa.array(at.ravel(), mask=missing.ravel()))], fields=list(_PATH_TYPE))
    ends = pa.array(np.arange(len(place) + 1, dtype=np.int32) * at.shape[1])
    return claims.drop_columns(["block"]).append_column("path", pa.ListArray.from_arrays(ends, steps))


def _number(work: Workspace, rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``position`` within ``tree`` by ``order`` and the tree's ``size``; no task sees a whole tree."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    ranged = work.keep(ranged.withColumn("__id", F.monotonically_increasing_id()), name).withColumn("__part", F.shiftright("__id", 33))
    runs = ranged.groupBy("tree", "__part").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("tree").orderBy("__part")) - F.col("__n")
    size = F.sum("__n").over(Window.partitionBy("tree"))
    placed = runs.select("tree", "__part", "__first", before.alias("__before"), size.alias("size"))
    position = F.col("__id") - F.col("__first") + F.col("__before")
    return ranged.join(placed, ["tree", "__part"]).withColumn("position", position).drop("__id", "__part", "__first", "__before")


def _blocks(work: Workspace, nodes: DataFrame, name: str, height: int) -> list[DataFrame]:
    """The stored levels of blocks over ``nodes`` (tree, position, size, digest), lowest first."""
    levels: list[DataFrame] = []
    size = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        dealt = nodes.select("tree", F.shiftright("position", height).alias("block"), "size", "position", "digest")
        levels.append(work.keep(dealt.groupBy("tree", "block").applyInArrow(lambda key, table: _build(key, table, height), _BLOCK), f"{name}-{len(levels)}"))
        if size <= 1 << height:
            return levels
        fewer = F.ceil(F.col("size") / (1 << height))
        nodes = levels[-1].where(F.col("size") > 1 << height).select("tree", F.col("block").alias("position"), fewer.alias("size"), F.substring("nodes", 1, 32).alias("digest"))
        size = -(-size >> height)


def _tops(levels: list[DataFrame], height: int) -> DataFrame:
    """tree and digest of each tree: the root of the block that spans it."""
    tops = [level.where(F.col("size") <= 1 << height).select("tree", F.substring("nodes", 1, 32).alias("digest")) for level in levels]
    out = tops[0]
    for more in tops[1:]:
        out = out.union(more)
    return out


def _paths(claims: DataFrame, levels: list[DataFrame], trees: DataFrame | None, height: int) -> DataFrame:
    """``claims`` (tree, position, ...) with ``path``, from the top block down. ``trees`` has the path of each whole tree."""
    above = None
    for level in reversed(range(len(levels))):
        blocks = levels[level]
        whole = blocks.where(F.col("size") <= 1 << height).select("tree", "block")
        own = whole.join(trees, "tree") if trees is not None else whole.withColumn("path", F.array().cast(_PATH))
        above = own if above is None else above.union(own.select("tree", "block", "path"))
        asked = claims if level == 0 else levels[level - 1].where(F.col("size") > 1 << height).select("tree", F.col("block").alias("position"))
        asked = asked.withColumn("block", F.shiftright("position", height))
        schema = T.StructType([*asked.drop("block").schema, T.StructField("path", _PATH)])
        held = blocks.join(above, ["tree", "block"])
        found = asked.groupBy("tree", "block").cogroup(held.groupBy("tree", "block")).applyInArrow(lambda a, b: _climb(a, b, height), schema)
        above = found if level == 0 else found.select("tree", F.col("position").alias("block"), "path")
    return above


@dataclass(frozen=True)
class Manifest:
    """``rows`` has each input row, as ``row``, with its tree and position; ``levels`` and ``joined`` the stored blocks of the trees and of the tree above them."""

    rows: DataFrame
    levels: list[DataFrame]
    trees: DataFrame
    joined: list[DataFrame]
    root: str | None
    height: int

    def proofs(self) -> DataFrame:
        """The input rows with ``path``, ``subroot`` (their tree's digest) and ``root``; input columns of these names are left out.

        A path has one step per level up to the root: the digest of the other
        node, NULL where a node has none beside it, and whether it is the left one.
        """
        trees = _paths(self.trees.select(F.lit("").alias("tree"), "position", F.col("key").alias("name")), self.joined, None, self.height)
        proven = _paths(self.rows, self.levels, trees.select(F.col("name").alias("tree"), "path"), self.height)
        subroots = self.trees.select(F.col("key").alias("tree"), F.lower(F.hex("digest")).alias("subroot"))
        columns = [F.col("row")[c].alias(c) for c in self.rows.schema["row"].dataType.names if c.lower() not in ("path", "subroot", "root")]
        return proven.join(subroots, "tree").select(*columns, "path", "subroot", F.lit(self.root).cast("string").alias("root"))


def build_manifest(rows: DataFrame, tree: str, order: str, leaf: str = "leaf", height: int = HEIGHT) -> Manifest:
    """Manifest of ``rows``, whose column ``leaf`` has a SHA-256 digest (hex) per row.

    The text column ``tree`` names each row's tree; NULL is a tree of its own
    and comes first, the others follow by their UTF-8 bytes. Leaves ascend by
    ``order``, NULL first, and rows equal in it by their digests. A table
    without rows has no root. All columns are carried along.
    """
    work = Workspace(rows.sparkSession, "merkle-manifest")
    name = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit(""))
    # The row number spreads many equal rows over several ranges.
    named = rows.select(name.alias("tree"), F.col(order).alias("order"), F.unhex(leaf).alias("digest"), F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    ordered = _number(work, work.keep(named, "leaves"), ["order", "digest", "number"], "ranges")
    placed = work.keep(ordered.drop("order", "number"), "placed")
    levels = _blocks(work, placed, "blocks", height)
    tops = work.keep(_tops(levels, height).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), "trees")
    trees = work.keep(_number(work, tops, ["key"], "tree-ranges"), "placed-trees")
    joined = _blocks(work, trees, "joined", height)
    root = _tops(joined, height).first()
    return Manifest(placed.drop("digest"), levels, trees, joined, root and root["digest"].hex(), height)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    beside = lambda step, left: F.when(step["left"] == left, F.coalesce(step["digest"], F.lit(""))).otherwise(F.lit(""))
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(beside(step, True), digest, beside(step, False)).cast("binary"), 256))


def manifest_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents under one root, each with its proof; a seventh is checked with a changed length and must fail."""
    docs = spark.read.parquet(table_path(root, "documents"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    digest = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.when(tampered & F.col("n_chars").isNotNull(), digest(F.col("n_chars") + 1))
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), changed.alias("changed"))
    proven = build_manifest(rows, "lang", "doc_id").proofs()
    siblings = F.array_join(F.transform("path", lambda step: step["digest"]), "")
    folded = proven.withColumns({"proof_sha256": F.sha2(siblings.cast("binary"), 256), "folded_root": fold(F.coalesce("changed", "leaf"), F.col("path"))})
    return folded.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
