"""Trip delay and duration prediction from features available at departure."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds.trips import (
    DISTANCE,
    NO_STATUS,
    is_delayed,
    read_trips,
    with_trip_timestamps,
)
from haulstream.functions.cells import parse_timestamp
from haulstream.functions.numbers import clamp
from haulstream.functions.times import hours_between, time_literal
from haulstream.models.effects import EffectsModel
from haulstream.operators.cleaning import filter_without_pushdown
from haulstream.staging import new_path

HOLDOUT_START = datetime(2024, 10, 1)

DURATION_MODEL = EffectsModel(
    numbers=("log_planned_hours", "log_planned_speed"),
    categories=("markettype", "vehicletype", "start_hours", "start_weekday"),
    entities=("supplierid", "vehicle_no", "origin_location", "destination_location"),
)
DELAY_MODEL = replace(DURATION_MODEL, binary=True)

# Planned speeds outside this range (km/h) are caused by invalid distances.
_PLAUSIBLE_SPEED_RANGE = (1.0, 100.0)


def build_departure_features(trips: DataFrame) -> DataFrame:
    """Filter to trips with a start time and add the features available at departure."""
    start_time = F.col("start_time")
    planned_hours = F.col("planned_hours")
    started_trips = filter_without_pushdown(
        with_trip_timestamps(trips), start_time.isNotNull()
    )
    speed = F.try_divide(DISTANCE, planned_hours)
    return started_trips.withColumn(
        "planned_hours",
        hours_between(start_time, parse_timestamp(F.col("planned_eta"))),
    ).withColumns(
        {
            "log_planned_hours": F.log(planned_hours),
            "log_planned_speed": F.when(
                speed.between(*_PLAUSIBLE_SPEED_RANGE), F.log(speed)
            ),
            "start_hours": F.floor(F.hour(start_time) / 2).cast("string"),
            "start_weekday": F.weekday(start_time).cast("string"),
        }
    )


def with_actual_hours(trips: DataFrame) -> DataFrame:
    """Add ``actual_hours`` to :func:`build_departure_features` output, keeping trips with positive planned and actual hours."""
    with_duration = trips.withColumn(
        "actual_hours",
        hours_between(F.col("start_time"), parse_timestamp(F.col("actual_eta"))),
    )
    return filter_without_pushdown(
        with_duration, (F.col("planned_hours") > 0) & (F.col("actual_hours") > 0)
    )


def train_delay_model(trips: DataFrame, path: str) -> None:
    """Fit the delay model on the :func:`build_departure_features` rows that have a status, and save it."""
    DELAY_MODEL.fit(
        trips.where(F.col("status") != NO_STATUS), is_delayed(), _booking_key(), path
    )


def predict_delays(trips: DataFrame, path: str) -> DataFrame:
    """Add ``delay_probability`` to :func:`build_departure_features` output."""
    return DELAY_MODEL.predict(trips, path).withColumnRenamed(
        "prediction", "delay_probability"
    )


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Fit the log ratio of actual to planned hours on :func:`build_departure_features` output, and save the model."""
    log_factor = F.log(F.col("actual_hours") / F.col("planned_hours"))
    DURATION_MODEL.fit(
        with_actual_hours(trips), _clamp_log_factor(log_factor), _booking_key(), path
    )


def predict_durations(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_hours`` to :func:`build_departure_features` output; null unless ``planned_hours`` is positive."""
    predicted_hours = F.when(
        F.col("planned_hours") > 0,
        F.col("planned_hours") * F.exp(_clamp_log_factor(F.col("prediction"))),
    )
    return (
        DURATION_MODEL.predict(trips, path)
        .withColumn("predicted_hours", predicted_hours)
        .drop("prediction")
    )


def _clamp_log_factor(log_factor: Column) -> Column:
    """Clamp the log ratio of actual to planned hours. A ratio beyond about 20x either way indicates a mistyped date."""
    return clamp(log_factor, -3.0, 3.0)


def _booking_key() -> Column:
    return F.coalesce("bookingid", "trip_start_date")


def run_trip_delay_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train the delay model and score the holdout trips with the saved model."""
    path = new_path(spark, "delay-model")
    trips = build_departure_features(read_trips(spark, data_dir))
    is_holdout = F.col("start_time") >= time_literal(holdout_start)
    train_delay_model(trips.where(~is_holdout), path)
    scored = predict_delays(
        trips.where(is_holdout & (F.col("status") != NO_STATUS)), path
    )
    return scored.select(
        "row_id", is_delayed().alias("is_delayed"), "delay_probability"
    )


def run_trip_duration_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train the duration model and score the holdout trips with the saved model."""
    path = new_path(spark, "duration-model")
    trips = build_departure_features(read_trips(spark, data_dir))
    is_holdout = F.col("start_time") >= time_literal(holdout_start)
    train_duration_model(trips.where(~is_holdout), path)
    scored = predict_durations(with_actual_hours(trips.where(is_holdout)), path)
    return scored.select("row_id", "planned_hours", "actual_hours", "predicted_hours")
