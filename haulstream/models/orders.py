"""Order delivery time prediction and order volume forecasting."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds.orders import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivered,
    read_orders,
)
from haulstream.functions.numbers import clamp
from haulstream.functions.times import days_between, hours_between, time_literal
from haulstream.models.effects import EffectsModel
from haulstream.staging import materialize, new_path

DELIVERY_MODEL = EffectsModel(
    numbers=("log_promised_days",), categories=("orderdayofweek",)
)

_HOURS_PER_WEEK = 168

# Half-life of the weekly weights in the trend fit. The decay keeps a mistyped year from distorting the trend.
_TREND_HALF_LIFE_WEEKS = 52

# Longer delivery times are outliers caused by mistyped dates and must not distort the fit.
_MAX_DELIVERY_DAYS = 365.0


def _with_log_promised_days(orders: DataFrame) -> DataFrame:
    promised_days = days_between(F.col(PURCHASED_AT), F.col(ESTIMATED_DELIVERY_AT))
    return orders.withColumn(
        "log_promised_days",
        F.when(promised_days.between(0, _MAX_DELIVERY_DAYS), F.log1p(promised_days)),
    )


def train_delivery_model(orders: DataFrame, path: str) -> None:
    """Fit the delivery time model on delivered orders and save it. The long-tailed label is log-transformed."""
    log_delivery_days = F.log1p(clamp(F.col("delivery_days"), 0.0, _MAX_DELIVERY_DAYS))
    DELIVERY_MODEL.fit(
        _with_log_promised_days(delivered(orders)),
        log_delivery_days,
        F.col("order_id"),
        path,
    )


def predict_delivery_days(orders: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_days``, using only the purchase time and the shop's estimated delivery date."""
    predicted_days = F.expm1(F.greatest("prediction", F.lit(0.0)))
    return (
        DELIVERY_MODEL.predict(_with_log_promised_days(orders), path)
        .withColumn("predicted_days", predicted_days)
        .drop("prediction")
    )


def forecast_order_volume(
    orders: DataFrame, start: date, horizon: timedelta = timedelta(weeks=4)
) -> DataFrame:
    """Return actual and predicted order counts for each hour of the horizon, fitting on all orders before ``start``.

    The forecast fits a recency-weighted linear trend to weekly totals since the first order, then distributes each
    week's total by the historical share of each weekday and hour of day.
    """
    spark = orders.sparkSession
    origin = time_literal(datetime.combine(start, time()))
    hour = F.col("hour")
    week = F.col("week")
    volume = F.col("volume")
    time_parts = {
        "week": F.floor(hour / _HOURS_PER_WEEK),
        "day": F.pmod(F.floor(hour / 24), 7),
        "clock": F.pmod(hour, 24),
    }
    purchase_hour = F.floor(hours_between(origin, F.col(PURCHASED_AT))).alias("hour")
    hourly_counts = materialize(
        orders.groupBy(purchase_hour).agg(F.count("*").alias("actual_orders"))
    )

    history = hourly_counts.where(hour < 0).withColumns(time_parts)
    total_orders, first_week = history.agg(
        F.sum("actual_orders"), F.min("week")
    ).first()
    weekly_totals = history.groupBy("week").agg(F.sum("actual_orders").alias("volume"))
    weekly_series = (
        spark.range(first_week or -1, 0)
        .toDF("week")
        .join(weekly_totals, "week", "left")
        .fillna(0)
    )
    weight = F.pow(2, week / _TREND_HALF_LIFE_WEEKS)
    weighted_means = [
        F.sum(weight * value) / F.sum(weight)
        for value in (week, volume, week * week, week * volume)
    ]
    mean_week, mean_volume, mean_square, mean_product = weekly_series.agg(
        *weighted_means
    ).first()
    variance = mean_square - mean_week**2
    slope = (mean_product - mean_week * mean_volume) / variance if variance else 0.0
    intercept = mean_volume - slope * mean_week

    horizon_hours = spark.range(horizon // timedelta(hours=1)).toDF("hour")
    forecast = (
        horizon_hours.join(hourly_counts, "hour", "left")
        .fillna(0)
        .withColumns(time_parts)
    )
    for part in ("day", "clock"):
        shares = history.groupBy(part).agg(
            (F.sum("actual_orders") / total_orders).alias(f"{part}_share")
        )
        forecast = forecast.join(shares, part, "left")
    predicted_orders = (
        (week * slope + intercept) * F.col("day_share") * F.col("clock_share")
    )
    return forecast.select(
        (origin + F.make_dt_interval(hours=hour.cast("int"))).alias("hour_start"),
        "actual_orders",
        F.greatest(predicted_orders, F.lit(0.0)).alias("predicted_orders"),
    )


def run_order_delivery_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Train the delivery time model and score the holdout orders with the saved model."""
    path = new_path(spark, "delivery-model")
    orders = read_orders(spark, data_dir)
    orders = materialize(
        orders.select(
            "order_id",
            PURCHASED_AT,
            DELIVERED_AT,
            ESTIMATED_DELIVERY_AT,
            "orderdayofweek",
        )
    )
    is_holdout = F.col(PURCHASED_AT) >= time_literal(holdout_start)
    train_delivery_model(orders.where(~is_holdout), path)
    scored = predict_delivery_days(delivered(orders.where(is_holdout)), path)
    return scored.select(
        "order_id", F.col("delivery_days").alias("actual_days"), "predicted_days"
    )


def run_order_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 2)
) -> DataFrame:
    """Return a four-week forecast of hourly order volume alongside the actual counts."""
    return forecast_order_volume(read_orders(spark, data_dir), start)
