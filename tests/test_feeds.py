"""Tests for record-level validation and transformation rules, using small inline datasets."""

from datetime import datetime
from decimal import Decimal

from haulstream.feeds import orders, products, trips
from haulstream.plans.orders.quality import repair_order_times
from haulstream.plans.trips import reports
from tests.support.compare import assert_same_rows

ORDER = {
    "order_id": "a" * 32,
    "customer_id": "B" * 32,
    orders.PURCHASED_AT: "2024-01-01 03:00:00",
}


def export(spark, fields, rows):
    data = [
        (row_id, *[row.get(name) for name in fields]) for row_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        data, "row_id long, " + ", ".join(f"`{name}` string" for name in fields)
    )


def make_stored_trips(spark, *rows):
    raw_df = export(
        spark, trips.FIELDS, [{"trip_start_date": "2024-01-01", **row} for row in rows]
    )
    return trips.enrich_trips(trips.prepare_trips(raw_df, ["row_id"]).accepted)


def test_prepare_trips_fills_placeholders_only_in_required_fields(spark):
    fields = [
        name.replace("material_shipped", "Material Shipped")
        for name in (*trips.FIELDS, "note")
    ]
    row = {
        "trip_start_date": "soon",
        "Material Shipped": "Valves",
        "driver_name": "NA",
        "vehicle_no": "NULL",
    }
    (record,) = trips.prepare_trips(export(spark, fields, [row])).accepted.collect()
    assert list(record.asDict()) == [*trips.FIELDS, "msg_key"]
    assert (
        record.material_shipped,
        record.driver_name,
        record.msg_key,
        record.curr_lat,
    ) == (
        "Valves",
        None,
        "Unknown",
        0.0,
    )


def test_trips_missing_start_date_or_required_column_are_rejected_with_raw_values(
    spark,
):
    raw_df = export(
        spark,
        trips.FIELDS,
        [{"trip_start_date": "NA", "curr_lat": "junk"}, {"trip_start_date": "Unknown"}],
    )
    accepted_df, rejected_df = trips.prepare_trips(
        raw_df.drop("driver_name"), ["row_id"]
    )
    assert_same_rows(accepted_df.select("row_id", "driver_name"), [(1, None)])
    assert_same_rows(
        rejected_df.select("trip_start_date", "curr_lat", "reason"),
        [("NA", "junk", "missing:trip_start_date")],
    )
    assert_same_rows(
        trips.prepare_trips(raw_df.drop("bookingid")).rejected.select("reason"),
        [("absent:bookingid",)] * 2,
    )


def test_quarantined_rows_can_be_revalidated(spark):
    rejected_trips_df = trips.clean_trips(export(spark, trips.FIELDS, [{}])).rejected
    assert_same_rows(trips.clean_trips(rejected_trips_df).rejected, rejected_trips_df)
    rejected_orders_df = orders.get_invalid_rows(
        export(spark, orders.FIELDS, [{}])
    ).select("source.*", "reason")
    assert_same_rows(
        orders.get_invalid_rows(rejected_orders_df).select("source.*", "reason"),
        rejected_orders_df,
    )


def test_stricter_schema_rejects_more_trips(spark):
    raw_df = export(spark, trips.FIELDS, [{"trip_start_date": "2024-01-01"}])
    rejected_df = trips.prepare_trips(
        raw_df, required=[*trips.REQUIRED_FIELDS, "vehicletype"]
    ).rejected
    assert_same_rows(rejected_df.select("reason"), [("missing:vehicletype",)])


def test_numeric_codes_are_cast_to_string(spark):
    raw_df = export(
        spark,
        trips.FIELDS,
        [{"trip_start_date": "2024-01-01", "originlocation_code": "007"}],
    )
    accepted_df = trips.prepare_trips(
        raw_df.withColumn("driver_mobileno", raw_df.row_id + 42)
    ).accepted
    assert_same_rows(
        accepted_df.select("originlocation_code", "driver_mobileno"), [("007", "42")]
    )


def test_gps_is_invalid_only_when_both_coordinates_are_zero(spark):
    positions = [("0", "0.0"), (None, "junk"), (None, "77.5"), ("999", "1")]
    trips_df = make_stored_trips(
        spark,
        *[dict(zip(trips.COORDINATE_COLUMNS, position)) for position in positions],
    )
    expected = [
        (None, None, False),
        (None, None, False),
        (0.0, 77.5, True),
        (999.0, 1.0, True),
    ]
    assert_same_rows(trips_df.select(*trips.COORDINATE_COLUMNS, "gps_valid"), expected)


def test_on_time_takes_precedence_and_flags_and_placeholders_match_exactly(spark):
    trips_df = make_stored_trips(
        spark,
        {"ontime_flag": "G", "delay_flag": "R", "supplierid": "Unknown"},
        {"delay_flag": "R", "supplierid": "UNKNOWN"},
        {"ontime_flag": "g", "supplierid": " NA"},
    )
    assert_same_rows(
        trips_df.select("status", "supplierid"),
        [("On Time", None), ("Delayed", "UNKNOWN"), ("Unknown", " NA")],
    )


def test_empty_filters_are_ignored(spark):
    trips_df = make_stored_trips(
        spark,
        {"vehicle_no": "A", "delay_flag": "R"},
        {"vehicle_no": "A", "curr_lat": "1"},
        {},
    )
    assert reports.filter_trips(trips_df, "", None, False).count() == 3
    assert (
        reports.filter_trips(trips_df, vehicle_no="A", gps_only=True).first().row_id
        == 1
    )
    assert reports.filter_trips(trips_df, "Delayed", "A", True).isEmpty()


def test_supplier_without_distances_ranks_last_but_is_counted(spark):
    trips_df = make_stored_trips(
        spark,
        {"supplierid": "A"},
        {"supplierid": "B", trips.DISTANCE: "-5"},
        {trips.DISTANCE: "-5"},
    )
    assert reports.supplier_stats(trips_df).collect() == [
        (1, None, -5.0, 1, 0),
        (2, "B", -5.0, 1, 0),
        (3, "A", None, 1, 0),
    ]
    assert reports.supplier_stats(trips_df, limit=2).count() == 2


def test_nested_reports(spark):
    outbound_trip = {
        "origin_location": "A",
        "destination_location": "B",
        trips.DISTANCE: "10",
    }
    return_trip = {
        "origin_location": "B",
        "destination_location": "A",
        trips.DISTANCE: "20.25",
        "delay_flag": "R",
    }
    trips_df = make_stored_trips(spark, outbound_trip, return_trip)
    routes = [
        row.route.asDict()
        for row in reports.route_delay_intensity(trips_df, nested=True).collect()
    ]
    assert routes == [
        {"origin": "B", "destination": "A"},
        {"origin": "A", "destination": "B"},
    ]
    assert reports.fleet_efficiency(trips_df, nested=True).first().asDict(
        recursive=True
    ) == {
        "rank_no": 1,
        "market_type": "Unknown",
        "avg_distance_km": 15.12,
        "trip_count": 2,
        "distance_range": {"min": 10.0, "max": 20.25},
    }


def test_order_key_uses_placeholder_for_missing_id(spark):
    assert (
        orders.prepare_orders(export(spark, orders.FIELDS, [{"order_id": "abc"}]))
        .first()
        .msg_key
        == "abc-UNKNOWN"
    )


def test_orders_are_parsed_or_rejected_with_first_validation_error(spark):
    overrides = [
        {},
        {"order_id": None, orders.APPROVED_AT: "?"},
        {"customer_id": "x"},
        {orders.DELIVERED_AT: "2024-02-30"},
    ]
    valid_df, invalid_df = orders.enrich_orders(
        orders.prepare_orders(
            export(spark, orders.FIELDS, [ORDER | override for override in overrides])
        )
    )
    ids = (
        "aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa",
        "bbbbbbbb-bbbb-bbbb-bbbb-bbbbbbbbbbbb",
    )
    assert valid_df.select(*orders.COLUMNS).collect() == [
        (*ids, None, datetime(2024, 1, 1, 3), *[None] * 4, 3, "Monday")
    ]
    reasons = [row.reason for row in invalid_df.collect()]
    assert reasons == [
        "missing:order_id",
        "bad_uuid:customer_id",
        f"bad_time:{orders.DELIVERED_AT}",
    ]


def test_recovered_orders_can_be_loaded(spark):
    raw_df = export(
        spark,
        orders.FIELDS,
        [ORDER | {orders.APPROVED_AT: "01/02/2024 10:30", orders.DELIVERED_AT: "NA"}],
    )
    assert orders.get_latest_orders(raw_df).isEmpty()
    (order,) = orders.get_latest_orders(
        repair_order_times(raw_df).where("recovered")
    ).collect()
    assert (order[orders.APPROVED_AT], order[orders.DELIVERED_AT]) == (
        datetime(2024, 1, 2, 10, 30),
        None,
    )


def test_only_electronics_are_discounted_and_rounded(spark):
    category_prices = [
        ("electronics", price) for price in ("10.25", "11.25", "12.25", "12.75")
    ] + [
        ("Maßband", "85.85"),
        (None, "10"),
    ]
    rows = [
        (product_id, "", category, Decimal(price), datetime(2024, 1, 1))
        for product_id, (category, price) in enumerate(category_prices)
    ]
    schema = "product_id long, product_name string, category string, price decimal(10,2), last_updated timestamp_ntz"
    accepted_df, rejected_df = products.prepare_products(
        spark.createDataFrame(rows, schema)
    )
    repriced = (
        products.reprice_products(accepted_df).select("category", "price").collect()
    )
    assert repriced == [
        ("ELECTRONICS", price) for price in (9.22, 10.12, 11.03, 11.47)
    ] + [("MASSBAND", 85.8499984741211)]
    assert rejected_df.first().reason == "missing:category"
