"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulstream.feeds import orders, trips
from haulstream.models.effects import EffectsModel
from haulstream.models.orders import (
    forecast_order_volume,
    run_order_delivery_model,
    run_order_volume_forecast,
)
from haulstream.models.trips import run_trip_delay_model, run_trip_duration_model
from haulstream.models.zones import run_gps_zones
from haulstream.plans.orders.fulfilment import run_approx_delivery_quantiles
from haulstream.plans.trips.places import (
    run_location_name_matching,
    run_route_delays_by_site,
    site_mentions,
)
from haulstream.plans.trips.suppliers import (
    estimate_fleet_counts,
    build_fleet_sketches,
    run_approx_supplier_fleet,
)
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import read_rows, write_table

parametrize_datasets = pytest.mark.parametrize("tables", ["medium_data", "odd_data"])


@parametrize_datasets
def test_fleet_estimates_are_close_to_exact_counts(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    trips_df = trips.read_trips(spark, data_dir).select(
        "supplierid", trips.start_month(), "vehicle_no", "bookingid"
    )
    for row in trips_df.where("start_month IS NOT NULL").collect():
        groups[row.supplierid, row.start_month].append(row)
        groups[row.supplierid, None].append(row)
    actual = run_approx_supplier_fleet(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for row in actual:
        assert row.trip_count == len(groups[row[:2]])
        for estimate, column in [
            (row.vehicle_estimate, "vehicle_no"),
            (row.booking_estimate, "bookingid"),
        ]:
            exact = len({trip[column] for trip in groups[row[:2]]} - {None})
            assert abs(estimate - exact) <= 0.06 * exact


def test_fleet_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    trips_df = spark.range(30_000).selectExpr(
        "'S' AS supplierid",
        "'2024-01-01' AS trip_start_date",
        "string(id % 700) AS vehicle_no",
        "string(id) AS bookingid",
    )
    baseline_df, duplicated_df = (
        estimate_fleet_counts(build_fleet_sketches(df))
        for df in (trips_df.coalesce(1), trips_df.union(trips_df).repartition(5))
    )
    assert_same_rows(baseline_df.drop("trip_count"), duplicated_df.drop("trip_count"))
    assert baseline_df.first().booking_estimate == pytest.approx(30_000, rel=0.05)


@parametrize_datasets
def test_delivery_quantiles_are_within_rank_error_bound(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    days_by_month = defaultdict(list)
    delivered_df = orders.delivered(orders.read_orders(spark, data_dir))
    for month, days in delivered_df.select(
        orders.purchase_month(), "delivery_days"
    ).collect():
        days_by_month[month].append(days)
        days_by_month[None].append(days)
    actual = run_approx_delivery_quantiles(spark, data_dir).collect()
    assert {month: count for month, count, *_ in actual} == {
        month: len(days) for month, days in days_by_month.items()
    }
    for month, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.001) * count))
            max_rank = math.ceil((quantile + 0.001) * count)
            assert estimate in sorted(days_by_month[month])[min_rank - 1 : max_rank]


def test_delay_model_meets_auc_threshold_on_held_out_trips(spark, medium_data):
    scored = run_trip_delay_model(spark, medium_data).toPandas()
    delayed_count = scored.is_delayed.sum()
    on_time_count = (~scored.is_delayed).sum()
    auc = (
        scored.delay_probability.rank()[scored.is_delayed].mean()
        - (delayed_count + 1) / 2
    ) / on_time_count
    assert auc >= 0.72


def test_duration_model_outperforms_planned_duration_baseline(spark, medium_data):
    scored = run_trip_duration_model(spark, medium_data).toPandas()
    mae = (
        scored[["predicted_hours", "planned_hours"]]
        .sub(scored.actual_hours, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_hours <= 0.9 * mae.planned_hours


@pytest.mark.parametrize(
    ("job", "highest"), [(run_trip_delay_model, 1), (run_trip_duration_model, 1e6)]
)
def test_trip_models_handle_malformed_data_without_target_leakage(
    spark, odd_data, tmp_path, job, highest
):
    predictions = {row.row_id: row[-1] for row in job(spark, odd_data).collect()}
    assert predictions and all(0 < value < highest for value in predictions.values())

    outcome = {
        "ontime_flag": "G",
        "actual_eta": "2030-01-01",
        "trip_end_date": None,
        "data_ping_time": None,
    }
    outcome |= {"current_location": "Elsewhere", "curr_lat": "1", "curr_lon": "1"}
    rows = [
        row | outcome if row["row_id"] in predictions else row
        for row in read_rows(odd_data, "trips_raw")
    ]
    write_table(tmp_path, "trips_raw", rows)
    assert {
        row.row_id: row[-1] for row in job(spark, tmp_path).collect()
    } == pytest.approx(predictions)


def test_model_trained_on_single_class_predicts_that_class(spark, tmp_path):
    model = EffectsModel(numbers=["id"], categories=[], binary=True)
    model.fit(spark.range(5), F.lit(True), F.col("id"), tmp_path)
    assert model.predict(spark.range(1), tmp_path).collect() == [(0, 1.0)]


def test_delivery_model_outperforms_mean_baseline(spark, medium_data):
    train_df = orders.delivered(orders.read_orders(spark, medium_data)).where(
        f"{orders.PURCHASED_AT} < '2024-10-01'"
    )
    (mean,) = train_df.agg(F.avg("delivery_days")).first()
    scored = run_order_delivery_model(spark, medium_data).toPandas()
    assert (scored.predicted_days - scored.actual_days).abs().mean() <= 0.85 * (
        scored.actual_days - mean
    ).abs().mean()


def test_delivery_model_handles_edge_case_orders(spark, odd_data):
    scored = run_order_delivery_model(spark, odd_data).collect()
    assert scored and all(0 <= row.predicted_days < 365 for row in scored)


def test_forecast_captures_trend_and_weekly_seasonality_without_lookahead(
    spark, tmp_path
):
    start = datetime(2024, 12, 2)
    rng = np.random.default_rng(0)
    hours = pd.date_range(
        start - timedelta(weeks=10),
        start + timedelta(weeks=4),
        freq="h",
        inclusive="left",
    )
    rates = (
        np.linspace(4, 8, len(hours))
        * np.where(hours.hour < 7, 0.1, 1.5)
        * np.where(hours.dayofweek > 4, 0.5, 1.2)
    )
    purchase_times = hours.repeat(rng.poisson(rates))
    rows = [
        {
            "row_id": row_id,
            "order_id": f"{row_id:032x}",
            "customer_id": "c" * 32,
            orders.PURCHASED_AT: str(timestamp),
        }
        for row_id, timestamp in enumerate(purchase_times)
    ]
    write_table(tmp_path, "orders_raw", rows)
    forecast = (
        run_order_volume_forecast(spark, tmp_path).orderBy("hour_start").toPandas()
    )
    assert list(forecast.hour_start) == list(hours[-672:])
    assert forecast.actual_orders.sum() == (purchase_times >= start).sum()
    assert (
        np.abs(forecast.predicted_orders - rates[-672:]).mean()
        < 0.07 * rates[-672:].mean()
    )

    write_table(tmp_path, "orders_raw", rows[: (purchase_times < start).sum()])
    history_only_forecast = (
        run_order_volume_forecast(spark, tmp_path).orderBy("hour_start").toPandas()
    )
    assert np.allclose(
        history_only_forecast.predicted_orders, forecast.predicted_orders
    )


def test_forecast_uses_full_history_and_is_robust_to_outlier_year(spark):
    def predict_total(timestamps):
        orders_df = spark.createDataFrame(
            [(timestamp,) for timestamp in timestamps],
            f"{orders.PURCHASED_AT} timestamp_ntz",
        )
        return (
            forecast_order_volume(orders_df, start.date())
            .agg(F.sum("predicted_orders"))
            .first()[0]
        )

    start = datetime(2024, 12, 2)
    daily_purchases = [start - timedelta(days=days) for days in range(1, 365)]
    assert predict_total(daily_purchases) == pytest.approx(28)
    assert predict_total(daily_purchases + daily_purchases[200:]) < 27
    assert predict_total([*daily_purchases, datetime(1024, 6, 1)]) == pytest.approx(
        28, rel=0.25
    )


@parametrize_datasets
def test_zones_are_compact_and_assign_positions_to_nearest_centroid(
    spark, tables, request
):
    data_dir = request.getfixturevalue(tables)
    assignments = run_gps_zones(spark, data_dir).toPandas()
    assert (
        len(assignments)
        == trips.filter_valid_positions(trips.read_trips(spark, data_dir)).count()
    )
    centroids = (
        assignments[["zone_no", "centre_lat", "centre_lon"]]
        .drop_duplicates()
        .set_index("zone_no")
    )
    assert centroids.index.is_unique and set(centroids.index) <= set(range(20))
    points = assignments[list(trips.COORDINATE_COLUMNS)].to_numpy()
    squared_distances = (
        (points - centroids.loc[assignments.zone_no].to_numpy()) ** 2
    ).sum(axis=1)
    assert np.allclose(
        squared_distances,
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1),
    )
    assert squared_distances.sum() <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()


def test_name_matching_resolves_sites_without_location_codes(
    spark, medium_data, tmp_path
):
    null_codes = {"originlocation_code": None, "destinationlocation_code": None}
    write_table(
        tmp_path,
        "trips_raw",
        [row | null_codes for row in read_rows(medium_data, "trips_raw")],
    )
    site_by_name = {
        row.location_name: row.site_name
        for row in run_location_name_matching(spark, tmp_path).collect()
    }
    ground_truth = (
        site_mentions(trips.read_trips(spark, medium_data))
        .select("name", "code")
        .dropna()
        .distinct()
        .collect()
    )
    pairs = {(site_by_name[name], code) for name, code in ground_truth}
    assert (
        len(ground_truth)
        > len(pairs)
        == len({site for site, _ in pairs})
        == len({code for _, code in pairs})
    )


def test_name_matching_merges_routes_and_preserves_trip_counts(spark, odd_data):
    site_by_name = {
        row.location_name: row.site_name
        for row in run_location_name_matching(spark, odd_data).collect()
    }
    assert site_by_name["alder depot "] == "Alder Depot"
    routes = (
        trips.read_trips(spark, odd_data)
        .select("origin_location", "destination_location")
        .collect()
    )
    expected = Counter(tuple(map(site_by_name.get, route)) for route in routes)
    assert {
        row[:2]: row.total_trips
        for row in run_route_delays_by_site(spark, odd_data).collect()
    } == expected
