"""Predictive jobs: held-out quality, one score per open order, and sane segments and forecasts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import models


@pytest.fixture(scope="module", params=["small_root", "odd_root"])
def inputs(spark, request):
    root = request.getfixturevalue(request.param)
    return jobs.staged_orders(spark, root), jobs.staged_items(spark, root)


def _open_order_ids(orders):
    closed = F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
    return {r[0] for r in orders.where(F.col("order_id").isNotNull() & F.col("order_delivered_customer_date").isNull() & ~closed).select("order_id").collect()}


def test_late_model_held_out_auc_and_scores(spark, inputs):
    orders, items = inputs
    fitted = models.late_delivery_model(orders, items)
    assert fitted.metrics["held_out_auc"] >= 0.65
    rows = fitted.scores.collect()
    assert {r["order_id"] for r in rows} == _open_order_ids(orders)
    assert len(rows) == len({r["order_id"] for r in rows})
    assert all(0.0 <= r["late_probability"] <= 1.0 for r in rows)


def test_regression_beats_constant_and_is_finite(spark, inputs):
    orders, items = inputs
    fitted = models.delivery_days_regression(orders, items)
    assert fitted.metrics["held_out_mae"] < fitted.metrics["baseline_mae"]
    rows = fitted.scores.collect()
    assert {r["order_id"] for r in rows} == _open_order_ids(orders)
    assert all(math.isfinite(r["predicted_days"]) for r in rows)


def test_held_out_split_is_a_fifth_by_id(spark, inputs):
    orders, _ = inputs
    ids = orders.where(F.col("order_id").isNotNull())
    share = ids.where(models.held_out()).count() / ids.count()
    assert 0.15 < share < 0.25
    again = ids.where(models.held_out()).select("order_id").exceptAll(ids.where(models.held_out()).select("order_id"))
    assert again.count() == 0


def test_segments_cover_every_seller(spark, inputs):
    orders, items = inputs
    seg = models.seller_segments(orders, items).collect()
    sellers = {r[0] for r in items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()).select("seller_id").distinct().collect()}
    assert {r["seller_id"] for r in seg} == sellers
    assert {r["segment"] for r in seg} <= {0, 1, 2, 3}


def test_forecast_next_three_months(spark, inputs):
    orders, items = inputs
    rows = models.monthly_order_forecast(orders, items).collect()
    assert [r["forecast_month"].isoformat() for r in rows] == ["2024-07-01", "2024-08-01", "2024-09-01"]
    assert all(r["order_count_forecast"] >= 0 and math.isfinite(r["revenue_forecast"]) for r in rows)


def test_forecast_back_test_beats_repeating_the_last_month(spark, inputs):
    # Forecast the last three complete months from the history before them.
    orders, items = inputs
    history = {r["month"]: r["orders"] for r in models.monthly_history(orders, items).collect()}
    months = sorted(history)
    cut = months[-4]
    past = orders.where(F.col("order_purchase_timestamp") < F.lit(cut.isoformat() + " 00:00:00").cast("timestamp_ntz"))
    forecast = {r["forecast_month"]: r["order_count_forecast"] for r in models.monthly_order_forecast(past, items).collect()}
    held_out = months[-4:-1]
    model_error = sum(abs(forecast[m] - history[m]) for m in held_out)
    naive_error = sum(abs(history[months[-5]] - history[m]) for m in held_out)
    assert model_error < naive_error


def test_segments_explain_most_of_the_spread(spark, inputs):
    import numpy as np

    orders, items = inputs
    seg = models.seller_segments(orders, items).toPandas()
    features = np.column_stack(
        [
            np.log1p(np.maximum(seg["total_revenue"].astype(float).fillna(0.0), 0.0)),
            np.log1p(seg["order_count"].astype(float)),
            seg["avg_delivery_days"].astype(float).fillna(0.0),
            seg["late_rate_pct"].astype(float).fillna(0.0),
        ]
    )
    z = (features - features.mean(axis=0)) / np.where(features.std(axis=0) > 0, features.std(axis=0), 1.0)
    total = ((z - z.mean(axis=0)) ** 2).sum()
    within = sum(((z[seg["segment"] == s] - z[seg["segment"] == s].mean(axis=0)) ** 2).sum() for s in seg["segment"].unique())
    assert 1 - within / total >= 0.5


def test_seller_volume_counts_earlier_orders_only(spark):
    orders = spark.sql(
        """SELECT id AS order_id, 'delivered' AS order_status, to_timestamp_ntz(bought) AS order_purchase_timestamp,
        to_timestamp_ntz(bought) AS order_delivered_customer_date, to_timestamp_ntz(bought) AS order_estimated_delivery_date
        FROM VALUES ('a', '2024-01-01 09:00:00'), ('b', '2024-01-02 09:00:00'), ('c', '2024-01-02 10:00:00'), ('d', '2024-01-05 09:00:00'), ('e', NULL) AS t(id, bought)"""
    )
    items = spark.sql(
        """SELECT id AS order_id, seller AS seller_id, 'p' AS product_id, 1.00BD AS price, 1.00BD AS freight_value, to_timestamp_ntz('2024-01-09') AS shipping_limit_date
        FROM VALUES ('a', 's'), ('a', 's'), ('b', 's'), ('c', 's'), ('c', 't'), ('d', 's'), ('e', 's'), ('lost', 's') AS t(id, seller)"""
    )
    got = {r.order_id: (r.min_seller_lines, r.max_seller_lines) for r in models.order_features(orders, items).collect()}
    assert got == {"a": (0, 0), "b": (2, 2), "c": (0, 2), "d": (4, 4), "e": (0, 0)}
