"""Seller groups linked by shared orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.plans import sqltext


def seller_order_components(items: DataFrame) -> DataFrame:
    """Per seller: the component of sellers linked through orders they share, and its size."""
    edges = items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()).select("seller_id", "order_id")
    return connected_components(edges, "seller_id", "order_id")


# A brute-force statement for small tables: reachability over seller pairs that share an order.
SELLER_ORDER_COMPONENTS_SQL = sqltext.with_published("""
, edges AS (SELECT DISTINCT seller_id, order_id FROM items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.seller_id AS s1, b.seller_id AS s2 FROM edges a JOIN edges b USING (order_id)),
reach(s, r) AS (SELECT s1, s2 FROM pairs UNION SELECT reach.s, pairs.s2 FROM reach JOIN pairs ON reach.r = pairs.s1),
comp AS (SELECT s AS seller_id, min(r) AS component_id FROM reach GROUP BY s)
SELECT seller_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
""").replace("WITH orders AS", "WITH RECURSIVE orders AS", 1)
