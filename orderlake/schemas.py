"""Column lists, keys and schemas of the raw exports and the published tables.

Raw exports arrive with every timestamp and money value as text. Publishing
types them; staging then fixes the exact column set the marts read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight order statuses the order export may carry, as the checks accept them.
ACCEPTED_ORDER_STATUSES = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)

# Statuses that close an order without a delivery.
CLOSED_WITHOUT_DELIVERY = ("canceled", "unavailable")

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDER_KEY = ("order_id",)
ITEM_KEY = ("order_id", "order_item_id")
FEED_KEY = ("event_id",)

# Text layout of every timestamp in the exports.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

RAW_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in ORDER_TIME_COLUMNS],
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

RAW_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("freight_value", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

MONEY = T.DecimalType(18, 2)

PUBLISHED_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        *[T.StructField(c, T.TimestampNTZType()) for c in ORDER_TIME_COLUMNS],
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

STAGED_ORDERS_SCHEMA = T.StructType(PUBLISHED_ORDERS_SCHEMA.fields[:-1])

PUBLISHED_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.TimestampNTZType()),
        T.StructField("price", MONEY),
        T.StructField("freight_value", MONEY),
    ]
)

STAGED_ORDER_COLUMNS = tuple(f.name for f in STAGED_ORDERS_SCHEMA.fields)
STAGED_ITEM_COLUMNS = tuple(f.name for f in PUBLISHED_ITEMS_SCHEMA.fields)
