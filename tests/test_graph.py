"""Seller components against a brute-force reachability statement and hand-made graphs."""

from __future__ import annotations

import pytest

from helpers import assert_matches_sql, assert_same_rows, spark_rows
from orderlake import jobs
from orderlake.operators.components import connected_components
from orderlake.plans import graph


@pytest.mark.parametrize("which", ["tiny_root", "small_root", "odd_root"])
def test_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(jobs.seller_order_components_job(spark, root), root, graph.SELLER_ORDER_COMPONENTS_SQL, "components")


def test_chain_star_and_loner(spark):
    edges = spark.createDataFrame(
        [
            ("s5", "o1"), ("s4", "o1"), ("s4", "o2"), ("s3", "o2"), ("s3", "o3"), ("s2", "o3"),  # a chain
            ("h", "o9"), ("x1", "o9"), ("x2", "o9"), ("x3", "o9"),  # a star through one order
            ("solo", "o7"), ("solo", "o8"),  # never shares an order
        ],
        "seller_id string, order_id string",
    )
    got = connected_components(edges, "seller_id", "order_id")
    expected = [
        ("s2", "s2", 4), ("s3", "s2", 4), ("s4", "s2", 4), ("s5", "s2", 4),
        ("h", "h", 4), ("x1", "h", 4), ("x2", "h", 4), ("x3", "h", 4),
        ("solo", "solo", 1),
    ]
    assert_same_rows(spark_rows(got), expected)


def test_long_chain_finishes(spark):
    chain = spark.range(150).selectExpr("explode(array(struct(id AS s, id AS g), struct(id + 1 AS s, id AS g))) AS e")
    got = connected_components(chain.selectExpr("e.s", "e.g"), "s", "g")
    assert {(r.component_id, r.component_size) for r in got.collect()} == {(0, 151)}
    assert got.count() == 151
