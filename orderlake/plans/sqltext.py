"""Fragments of the plain-SQL statements that state what each job returns.

Each job module keeps, beside its Spark code, a SQL constant computing the same
result over views named like the raw tables (``purchase_orders``,
``order_items``, ``order_status_feed``). The statements are written for
DuckDB and serve as independent statements of the expected output in tests.
"""

from __future__ import annotations

TIMESTAMP_TEXT_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
MONEY_TEXT_RE = r"-?\d+(\.\d{1,2})?"


def ts(col: str) -> str:
    """Text 'YYYY-MM-DD HH:MM:SS' to a timestamp, other text NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '{TIMESTAMP_TEXT_RE}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"


def money(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{MONEY_TEXT_RE}') THEN TRY_CAST({col} AS DECIMAL(18,2)) END)"


def month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


def secs(start: str, end: str) -> str:
    return f"date_diff('second', {start}, {end})"


def ratio(n: str, d: str) -> str:
    """n / d rounded half away from zero to 2 places, as DECIMAL(38,2); NULL when d is 0 or NULL."""
    return (
        f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST(sign(CAST({n} AS HUGEINT)) * "
        f"((200 * abs(CAST({n} AS HUGEINT)) + CAST({d} AS HUGEINT)) // (2 * CAST({d} AS HUGEINT))) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)"
    )


ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PUBLISHED_ORDERS = f"""
SELECT order_id, customer_id, order_status, {', '.join(c for c in ORDER_TIMES)}, exported_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY exported_at DESC NULLS LAST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                 {', '.join(c + ' ASC NULLS LAST' for c in ORDER_TIMES)}) AS rn
    FROM (
        SELECT order_id, customer_id, order_status,
               {', '.join(ts(c) + ' AS ' + c for c in ORDER_TIMES)},
               CAST(exported_at AS TIMESTAMP) AS exported_at
        FROM purchase_orders
    ) typed
) ranked
WHERE rn = 1
"""

PUBLISHED_ITEMS = f"""
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY product_id ASC NULLS LAST, seller_id ASC NULLS LAST, shipping_limit_date ASC NULLS LAST,
                 price ASC NULLS LAST, freight_value ASC NULLS LAST) AS rn
    FROM (
        SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
               {ts('shipping_limit_date')} AS shipping_limit_date,
               {money('price')} AS price, {money('freight_value')} AS freight_value
        FROM order_items
    ) typed
) ranked
WHERE rn = 1
"""

STAGED_ORDERS = f"SELECT order_id, customer_id, order_status, {', '.join(ORDER_TIMES)} FROM ({PUBLISHED_ORDERS})"


def with_published(body: str) -> str:
    """Prefix ``body`` with CTEs ``orders`` (staged) and ``items`` (published)."""
    return f"WITH orders AS ({STAGED_ORDERS}),\nitems AS ({PUBLISHED_ITEMS}),\npublished_orders AS ({PUBLISHED_ORDERS})\n{body}"
