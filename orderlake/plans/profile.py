"""Profile of the raw exports: what every column holds before anything is typed or deduplicated."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import parse_money
from orderlake.functions.times import parse_timestamp_text
from orderlake.plans import sqltext
from orderlake.schemas import ORDER_TIME_COLUMNS

#: Columns that ingest parses from text, with their parser.
PARSED = {**dict.fromkeys((*ORDER_TIME_COLUMNS, "shipping_limit_date"), parse_timestamp_text), "price": parse_money, "freight_value": parse_money}


def _malformed() -> Column:
    """Whether a value of its column becomes NULL when it is typed."""
    out = F.lit(False)
    for name, parse in PARSED.items():
        out = F.when(F.col("column_name") == name, parse("value").isNull()).otherwise(out)
    return F.col("value").isNotNull() & out


def raw_export_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, missing, malformed and distinct values, and rows with the commonest value.

    One pass per table counts its (column, value) pairs; every figure follows from
    these counts, so a value is parsed once however many rows hold it. Values
    compare as stored. A table without rows has zeros.
    """
    counted, names = [], []
    for table, df in tables.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
        counted.append(df.select(pairs.alias("p")).groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(table)))
        names += [(table, c) for c in df.columns]
    values = reduce(DataFrame.unionByName, counted)
    present = F.col("value").isNotNull()
    profile = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~present, F.col("n"))).alias("null_count"),
        F.sum(F.when(_malformed(), F.col("n"))).alias("malformed_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(present, F.col("n"))).alias("top_value_count"),
    )
    columns = values.sparkSession.createDataFrame(names, "table_name string, column_name string")
    return columns.join(profile, ["table_name", "column_name"], "left").fillna(0)


def _column_sql(table: str, column: str) -> str:
    parser = {parse_timestamp_text: sqltext.ts, parse_money: sqltext.money}.get(PARSED.get(column))
    malformed = f"count(*) FILTER (WHERE {column} IS NOT NULL AND {parser(column)} IS NULL)" if parser else "0"
    top = f"(SELECT count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 1 DESC LIMIT 1)"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count, "
        f"{malformed} AS malformed_count, count(DISTINCT {column}) AS distinct_count, coalesce({top}, 0) AS top_value_count FROM {table}"
    )


# Plain-SQL statement of the profile, over views of the raw exports: one aggregation per column.
RAW_EXPORT_PROFILE_SQL = "\nUNION ALL\n".join(
    [_column_sql("purchase_orders", c) for c in ("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS, "exported_at")]
    + [_column_sql("order_items", c) for c in ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")]
)
