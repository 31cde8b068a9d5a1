"""Predictive jobs on Spark ML: late-delivery risk, delivery time, seller segments, order forecast.

Feature tables are persisted (memory, spilling to disk) while a model trains,
evaluates and scores, so the raw tables are not re-read for every pass; lost
blocks are recomputed from their lineage.

Features use only what is known when an order is placed: its purchase and
promised times and its lines (count, sellers, products, price, freight and
the sellers' shipping deadlines), plus each seller's line volume. Training
and scoring run as distributed Spark ML pipelines; a fifth of the training
orders, chosen by a hash of the order id, is held out and never trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import rounded_ratio
from orderlake.functions.times import SECONDS_PER_DAY, month_start, seconds_between
from orderlake.schemas import CLOSED_WITHOUT_DELIVERY

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

FEATURES = (
    "promised_days",
    "has_estimate",
    "purchase_hour",
    "purchase_weekday",
    "purchase_month_of_year",
    "line_count",
    "seller_count",
    "product_count",
    "total_price",
    "total_freight",
    "freight_share",
    "max_seller_lines",
    "min_seller_lines",
    "max_freight",
    "max_shipping_allowance_days",
    "min_shipping_allowance_days",
)


def order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per published order with a non-NULL id: purchase-time features and the delivery outcome columns.

    Seller volume counts the seller's lines of orders purchased on earlier days,
    which is what is known at purchase; it comes from line counts per seller and
    day. Line features come from one aggregation per order.
    """
    days = orders.where(F.col("order_id").isNotNull()).select("order_id", F.to_date(PURCHASED).alias("__day"))
    lines = items.where(F.col("order_id").isNotNull()).join(days, "order_id", "left")
    earlier = Window.partitionBy("seller_id").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    dated = lines.where(F.col("__day").isNotNull()).groupBy("seller_id", "__day").agg(F.count(F.lit(1)).alias("__n"))
    volume = dated.select(
        F.col("seller_id").alias("__seller"), F.col("__day").alias("__on"), F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__seller_lines")
    )
    lines = lines.join(volume, lines["seller_id"].eqNullSafe(volume["__seller"]) & (lines["__day"] == volume["__on"]), "left")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("price").cast("double").alias("total_price"),
        F.sum("freight_value").cast("double").alias("total_freight"),
        F.max("__seller_lines").cast("double").alias("max_seller_lines"),
        F.min("__seller_lines").cast("double").alias("min_seller_lines"),
        F.max("freight_value").cast("double").alias("max_freight"),
        F.max("shipping_limit_date").alias("__last_limit"),
        F.min("shipping_limit_date").alias("__first_limit"),
    )
    base = orders.where(F.col("order_id").isNotNull()).join(per_order, "order_id", "left")
    promised = seconds_between(PURCHASED, ESTIMATED).cast("double") / F.lit(SECONDS_PER_DAY)
    price = F.coalesce(F.col("total_price"), F.lit(0.0))
    freight = F.coalesce(F.col("total_freight"), F.lit(0.0))
    return base.select(
        "order_id",
        "order_status",
        PURCHASED,
        DELIVERED,
        ESTIMATED,
        F.coalesce(promised, F.lit(-1.0)).alias("promised_days"),
        F.col(ESTIMATED).isNotNull().cast("double").alias("has_estimate"),
        F.coalesce(F.hour(PURCHASED), F.lit(-1)).cast("double").alias("purchase_hour"),
        F.coalesce(F.weekday(PURCHASED), F.lit(-1)).cast("double").alias("purchase_weekday"),
        F.coalesce(F.month(PURCHASED), F.lit(-1)).cast("double").alias("purchase_month_of_year"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("double").alias("line_count"),
        F.coalesce(F.col("seller_count"), F.lit(0)).cast("double").alias("seller_count"),
        F.coalesce(F.col("product_count"), F.lit(0)).cast("double").alias("product_count"),
        price.alias("total_price"),
        freight.alias("total_freight"),
        F.when(price + freight > 0, freight / (price + freight)).otherwise(F.lit(0.0)).alias("freight_share"),
        F.coalesce(F.col("max_seller_lines"), F.lit(0.0)).alias("max_seller_lines"),
        F.coalesce(F.col("min_seller_lines"), F.lit(0.0)).alias("min_seller_lines"),
        F.coalesce(F.col("max_freight"), F.lit(0.0)).alias("max_freight"),
        F.coalesce(seconds_between(PURCHASED, "__last_limit").cast("double") / F.lit(SECONDS_PER_DAY), F.lit(-1.0)).alias(
            "max_shipping_allowance_days"
        ),
        F.coalesce(seconds_between(PURCHASED, "__first_limit").cast("double") / F.lit(SECONDS_PER_DAY), F.lit(-1.0)).alias(
            "min_shipping_allowance_days"
        ),
    )


def held_out(fraction_fifths: int = 1):
    """True for the fifth of orders held out from training, chosen by a hash of the order id."""
    return F.pmod(F.xxhash64("order_id"), F.lit(5)) < fraction_fifths


def open_orders(features: DataFrame) -> DataFrame:
    """Orders without a delivery time whose status is not exactly canceled or unavailable."""
    closed = F.coalesce(F.col("order_status").isin(*CLOSED_WITHOUT_DELIVERY), F.lit(False))
    return features.where(F.col(DELIVERED).isNull() & ~closed)


@dataclass
class FittedModel:
    """Scores for the open orders, the held-out quality figures and the fitted pipeline."""

    scores: DataFrame
    metrics: dict
    model: PipelineModel


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def late_delivery_model(orders: DataFrame, items: DataFrame, model_path: str | None = None, seed: int = 7) -> FittedModel:
    """Learn which delivered orders arrive late and score each open order's chance of arriving late.

    Training orders have purchase, delivery and estimate times; the label is
    delivery strictly after the estimate. Reports the held-out area under the
    ROC curve and stores the fitted pipeline at ``model_path`` when given.
    """
    features = order_features(orders, items).persist(StorageLevel.MEMORY_AND_DISK)
    labelled = features.where(F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull())
    labelled = labelled.withColumn("label", (F.col(DELIVERED) > F.col(ESTIMATED)).cast("double"))
    train, test = labelled.where(~held_out()), labelled.where(held_out())
    pipeline = Pipeline(stages=[_assembler(), GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.1, seed=seed)])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    metrics = {"held_out_auc": float(auc), "training_orders": train.count(), "held_out_orders": test.count()}
    if model_path:
        model.write().overwrite().save(model_path)
    scores = model.transform(open_orders(features)).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability")
    )
    return FittedModel(scores, metrics, model)


def delivery_days_regression(orders: DataFrame, items: DataFrame, model_path: str | None = None, seed: int = 7) -> FittedModel:
    """Predict days from purchase to delivery for each open order.

    Trained on orders with purchase and delivery times. Reports the held-out
    mean absolute error next to that of always predicting the training mean.
    """
    features = order_features(orders, items).persist(StorageLevel.MEMORY_AND_DISK)
    labelled = features.where(F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull()).withColumn(
        "label", seconds_between(PURCHASED, DELIVERED).cast("double") / F.lit(SECONDS_PER_DAY)
    )
    train, test = labelled.where(~held_out()), labelled.where(held_out())
    pipeline = Pipeline(stages=[_assembler(), GBTRegressor(maxIter=40, maxDepth=5, stepSize=0.1, seed=seed, lossType="absolute")])
    model = pipeline.fit(train)
    mean_target = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    errors = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(mean_target) - F.col("label"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    metrics = {"held_out_mae": float(errors["mae"]), "baseline_mae": float(errors["baseline_mae"]), "held_out_orders": errors["n"]}
    if model_path:
        model.write().overwrite().save(model_path)
    scores = model.transform(open_orders(features)).select(
        "order_id",
        F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(float(mean_target)))
        .otherwise(F.col("prediction"))
        .alias("predicted_days"),
    )
    return FittedModel(scores, metrics, model)


def seller_profiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: revenue, distinct orders, mean delivery days and late rate over its matched orders."""
    pairs = items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
    revenue = pairs.groupBy("seller_id").agg(
        F.sum("price").alias("total_revenue"), F.count_distinct("order_id").alias("order_count")
    )
    matched = pairs.select("seller_id", "order_id").distinct().join(orders.select("order_id", PURCHASED, DELIVERED, ESTIMATED), "order_id")
    delivered = F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull()
    timing = matched.groupBy("seller_id").agg(
        F.count_if(delivered).alias("__delivered"),
        F.sum(F.when(delivered, seconds_between(PURCHASED, DELIVERED))).alias("__seconds"),
        F.count_if(delivered & (F.col(DELIVERED) > F.col(ESTIMATED))).alias("__late"),
    )
    return revenue.join(timing, "seller_id", "left").select(
        "seller_id",
        "total_revenue",
        "order_count",
        rounded_ratio("__seconds", F.col("__delivered") * SECONDS_PER_DAY).alias("avg_delivery_days"),
        rounded_ratio(F.col("__late") * 100, "__delivered").alias("late_rate_pct"),
    )


def seller_segments(orders: DataFrame, items: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster sellers into ``k`` segments by revenue, order volume, delivery speed and lateness.

    Revenue and volume enter on a log scale; all four features are scaled to
    unit variance before k-means.
    """
    profiles = seller_profiles(orders, items).persist(StorageLevel.MEMORY_AND_DISK)
    prepared = profiles.select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("f_revenue"),
        F.log1p(F.col("order_count").cast("double")).alias("f_orders"),
        F.coalesce(F.col("avg_delivery_days").cast("double"), F.lit(0.0)).alias("f_days"),
        F.coalesce(F.col("late_rate_pct").cast("double"), F.lit(0.0)).alias("f_late"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_revenue", "f_orders", "f_days", "f_late"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "seller_id", F.col("segment").cast("int").alias("segment"), "total_revenue", "order_count", "avg_delivery_days", "late_rate_pct"
    )


def monthly_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and item revenue per purchase month (months with a purchase time only)."""
    per_month_orders = orders.where(F.col(PURCHASED).isNotNull()).groupBy(month_start(PURCHASED).alias("month")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    # Lines are summed per order first, so an order with very many lines is one row in the join.
    spent = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("price").alias("price"))
    revenue = (
        spent.join(orders.select("order_id", PURCHASED), "order_id")
        .where(F.col(PURCHASED).isNotNull())
        .groupBy(month_start(PURCHASED).alias("month"))
        .agg(F.sum("price").cast("double").alias("revenue"))
    )
    return per_month_orders.join(revenue, "month", "left").fillna({"revenue": 0.0})


def _seasonal_features(t):
    """Trend and annual cycle of a month index t = 12 * year + month."""
    angle = (t % 12).cast("double") * F.lit(2 * 3.141592653589793 / 12)
    return [t.cast("double").alias("trend"), F.sin(angle).alias("season_sin"), F.cos(angle).alias("season_cos")]


def monthly_order_forecast(orders: DataFrame, items: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast orders and revenue for the ``horizon`` months after the last month with purchases.

    Fits a linear trend with an annual sine/cosine cycle on all months, one
    Spark ML linear regression per measure; the history is first reduced to
    one row per month by a distributed aggregation.
    """
    spark = orders.sparkSession
    history = monthly_history(orders, items).persist(StorageLevel.MEMORY_AND_DISK)
    t = F.year("month") * 12 + F.month("month") - 1
    last = history.agg(F.max(t)).first()[0]
    if last is None:
        return spark.createDataFrame([], "forecast_month date, order_count_forecast double, revenue_forecast double")
    recent = history.select("orders", "revenue", *_seasonal_features(t))
    steps = spark.range(1, horizon + 1).select((F.lit(last) + F.col("id")).alias("t"))
    future = steps.select(
        F.make_date((F.col("t") / 12).cast("int"), (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        *_seasonal_features(F.col("t")),
    )
    assembler = VectorAssembler(inputCols=["trend", "season_sin", "season_cos"], outputCol="features")
    out = assembler.transform(future)
    for measure in ("orders", "revenue"):
        fitted = LinearRegression(featuresCol="features", labelCol=measure, predictionCol=f"{measure}_forecast").fit(
            assembler.transform(recent)
        )
        out = fitted.transform(out)
    return out.select(
        "forecast_month",
        F.greatest(F.col("orders_forecast"), F.lit(0.0)).alias("order_count_forecast"),
        F.greatest(F.col("revenue_forecast"), F.lit(0.0)).alias("revenue_forecast"),
    ).orderBy("forecast_month")


__all__ = [
    "FEATURES",
    "FittedModel",
    "delivery_days_regression",
    "late_delivery_model",
    "monthly_order_forecast",
    "order_features",
    "seller_profiles",
    "seller_segments",
]
