"""Marketplace order analytics on Spark.

Loads raw order and order-line exports, types and deduplicates them, builds
order-status, seller-revenue and delivery-performance marts, runs the
data-quality checks, and offers further order, seller, customer, feed and
streaming jobs over the same tables.
"""

__version__ = "0.1.0"
