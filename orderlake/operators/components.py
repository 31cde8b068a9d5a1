"""Connected components of a graph by alternating star contraction.

Each round re-hangs edges in two steps. The large star links every node's
greater neighbours to the smallest node it touches; the small star does the
same for its smaller neighbours. A chain of n links therefore contracts in
about log(n) rounds instead of n. Every step is a grouped minimum and a join,
so no neighbour list is ever collected, and each round is checkpointed to the
shared folder, which cuts the lineage and leaves both sides of each join to be
split where one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per node with a link to another node: ``node`` and ``component_id``, the smallest node it reaches.

    Links are undirected. Rows with a NULL end are ignored, and so are links
    from a node to itself.
    """
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(edges)
    while state[0]:
        contracted = _small_star(_large_star(edges)).checkpoint()
        previous, state, edges = state, _fingerprint(contracted), contracted
        if state == previous:
            break
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component_id")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component_id")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("hi", "lo")).alias("x")).first()
    return int(row["n"]), int(row["x"] or 0)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    moved = edges.join(smallest, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame, member: str, group: str) -> DataFrame:
    """Per member: ``component_id`` (smallest member of its component) and ``component_size``.

    ``edges`` holds (member, group) pairs without NULLs; members are linked
    through the groups they share. Each member is linked to the smallest
    member of each of its groups, so member pairs are never enumerated. A
    member alone in all its groups forms its own component.
    """
    pairs = edges.select(member, group).distinct().checkpoint()
    smallest = pairs.groupBy(group).agg(F.min(member).alias("__first")).checkpoint()
    labels = component_labels(pairs.join(smallest, group).select(member, "__first"), member, "__first")
    members = pairs.select(member).distinct()
    labelled = (
        members.join(labels.withColumnRenamed("node", member), member, "left")
        .select(member, F.coalesce("component_id", member).alias("component_id"))
        .checkpoint()
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select(member, "component_id", "component_size")
