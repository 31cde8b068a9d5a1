"""The Merkle manifest against a plain construction of the same trees."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.merkle import address, build_manifest, fold, manifest_query


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def paths_to_root(nodes: list[str]) -> tuple[str, list[list[tuple[bool, str]]]]:
    """The root over ``nodes`` and, per node, (is left, digest) of its siblings; '' where there is none."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, own, strict=True):
            path.append((i % 2 == 1, nodes[i ^ 1] if i ^ 1 < len(nodes) else ""))
        own = [i // 2 for i in own]
        nodes = [h("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected_paths(trees: dict[str | None, list[str]]) -> dict[str | None, tuple[str, str, list]]:
    """Per tree: its digest, the root, and the path of each of its leaves (given in order)."""
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    own = {name: paths_to_root(trees[name]) for name in names}
    root, above = paths_to_root([own[name][0] for name in names])
    return {name: (own[name][0], root, [path + up for path in own[name][1]]) for name, up in zip(names, above, strict=True)}


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_all_documents_match_a_plain_construction(spark, request, which):
    root = request.getfixturevalue(which)
    docs = sorted(spark.read.parquet(f"{root}/documents.parquet").collect(), key=lambda r: r.doc_id)
    told = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, n: h("".join(map(told, (r.doc_id, r.source, r.lang, n, r.text))))
    trees: dict = {}
    for r in docs:
        trees.setdefault(r.lang, []).append(r)
    paths, expected = expected_paths({lang: [leaf(r, r.n_chars) for r in rows] for lang, rows in trees.items()}), {}
    for lang, rows in trees.items():
        subroot, top, own = paths[lang]
        for r, path in zip(rows, own, strict=True):
            changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None
            digest = leaf(r, r.n_chars + changed if changed else r.n_chars)
            for left, other in path:
                digest = h(other + digest if left else digest + other)
            assert (digest == top) != changed
            expected[r.doc_id] = leaf(r, r.n_chars), subroot, top, h("".join(other for _, other in path)), digest, not changed
    got = manifest_query(spark, root).collect()
    assert len(got) == len(docs) and {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_layout_gives_every_node_its_own_place_and_keeps_lower_trees_together():
    for height in range(8):
        places = [address(depth, np.arange(1 << depth), height) for depth in range(height + 1)]
        assert sorted(np.concatenate(places).tolist()) == list(range((2 << height) - 1))
    # Of a tree with four levels the upper two come first, then each lower tree of three nodes.
    assert [address(depth, np.arange(1 << depth), 3).tolist() for depth in range(4)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


def test_several_levels_of_blocks_with_ties_nulls_and_clashing_columns(spark):
    # Made-up rows: a tree of 75 leaves, small ones, and rows that repeat or lack their order.
    rows = [("large", i // 2, h(f"leaf {i}")) for i in range(70)] + [("large", None, h("same"))] * 5
    rows += [(None, 1, h("alone")), ("", 3, h("b")), ("", 2, h("a")), ("é", 1, h("c")), ("z", 1, h("d"))]
    frame = spark.createDataFrame([(*r, "x", 7) for r in rows], "group string, at long, leaf string, block string, n int")
    trees: dict = {}
    for name, at, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(name, []).append(leaf)
    expected = sorted(
        (str(name), leaf, subroot, top, [other or None for _, other in path])
        for name, (subroot, top, paths) in expected_paths(trees).items()
        for leaf, path in zip(trees[name], paths, strict=True)
    )
    proven = build_manifest(frame, "group", "at", height=2).proofs().withColumn("folded", fold(F.col("leaf"), F.col("path")))
    got = proven.collect()
    assert sorted((str(r.group), r.leaf, r.subroot, r.root, [step.digest for step in r.path]) for r in got) == expected
    assert all(r.folded == r.root and (r.block, r.n) == ("x", 7) for r in got)
    assert build_manifest(frame.limit(0), "group", "at").proofs().collect() == []
