"""Tests for reports against hand-calculated results on small datasets covering ties, nulls and boundaries."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from haulstream.catalog import discover_jobs
from haulstream.feeds import orders, products
from tests.support import plain_avro
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import SCHEMAS, write_empty_tables, write_table

TICK = timedelta(microseconds=1)


def at(hours):
    return datetime(2025, 1, 1) + timedelta(hours=hours)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name, **tables):
        write_empty_tables(tmp_path)
        for table_name, rows in tables.items():
            write_table(tmp_path, table_name, rows)
        return discover_jobs()[job_name](spark, str(tmp_path))

    return run_report


def export(*trips):
    columns = "vehicle_no", "bookingid", "trip_start_date", "trip_end_date"
    return [
        {"row_id": row_id, **{k: v and str(v) for k, v in zip(columns, trip)}}
        for row_id, trip in enumerate(trips)
    ]


def make_message(topic, partition, offset, hours, record=None):
    schema_id, fields = list(SCHEMAS[topic].items())[-1]
    value = record and plain_avro.frame(schema_id, fields, record)
    return {
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": at(hours),
        "msg_value": value,
    }


def test_double_bookings(report):
    trips = export(
        ("V", "long", at(0), at(10)),
        ("V", "inside", at(2), at(4)),
        ("V", "same times", at(2), at(4)),
        ("V", "touching", at(10), at(12)),
        ("V", "by a tick", at(-1), at(0) + TICK),
        ("V", "moved away", at(5), at(6)),
        ("V", "moved away", at(20), at(21)),
        ("V", "inside", at(30), at(30)),
        ("V", "no end", at(1), "soon"),
        ("V", "Unknown", at(1), at(9)),
        ("v", "other spelling", at(1), at(9)),
        *[("NA", booking_id, at(1), at(9)) for booking_id in "ab"],
    )
    expected = [
        ("V", "long", at(0), at(10), 3),
        ("V", "inside", at(2), at(4), 2),
        ("V", "same times", at(2), at(4), 2),
        ("V", "by a tick", at(-1), at(0) + TICK, 1),
    ]
    assert_same_rows(report("vehicle_double_bookings", trips_raw=trips), expected)


def test_utilization(report):
    # Nested, duplicate and adjacent trips merge into the interval 0 to 5, followed by 6 to 7 and 9.5 to 10.
    intervals = [
        (0, 4),
        (1, 2),
        (3, 3.5),
        (0, 4),
        (4, 5),
        (6, 7),
        (9.5, 10),
        (50, 50),
        (60, 55),
    ]
    trips = [("V", None, at(start), at(end)) for start, end in intervals]
    trips += [
        ("W", "b", at(0), at(1.25)),
        ("X", "b", at(0), None),
        ("Unknown", "b", at(0), at(1)),
    ]
    expected = [("V", 3, 6.5, 2.5, 65.0), ("W", 1, 1.25, None, 100.0)]
    assert_same_rows(report("vehicle_utilization", trips_raw=export(*trips)), expected)


def test_daily_prices(report):
    initial_prices = [(1, "Maß", 10), (2, "MASS", 30), (3, None, None), (4, "MASS ", 5)]
    product_rows = [
        {
            "product_id": product_id,
            "category": category,
            "price": price and Decimal(price),
        }
        for product_id, category, price in initial_prices
    ]
    # Covers a tie broken by update ID, a higher ID committed earlier, a null price at midnight, and an unknown product.
    changes = [
        (2, 1, 21, at(24) - TICK),
        (1, 1, 99, at(24) - TICK),
        (9, 1, 77, at(1)),
        (3, 2, None, at(24)),
    ]
    updates = [
        {
            "update_id": update_id,
            "product_id": product_id,
            "price": price and Decimal(price),
            "committed_at": committed_at,
        }
        for update_id, product_id, price, committed_at in [
            *changes,
            (4, 404, 1, at(96)),
        ]
    ]
    jan_1, jan_2, jan_5 = (date(2025, 1, day) for day in (1, 2, 5))
    expected = [
        (jan_1, "MASS", 2, 2, 1, 25.5),
        (jan_2, "MASS", 2, 1, 1, 21.0),
        (jan_5, "MASS", 2, 1, 0, 21.0),
    ]
    for day in (jan_1, jan_2, jan_5):
        expected += [(day, None, 1, 0, 0, None), (day, "MASS ", 1, 1, 0, 5.0)]
    assert_same_rows(
        report("category_daily_prices", products=product_rows, price_updates=updates),
        expected,
    )


def test_price_history(report):
    def make_product_message(offset, sent_hour, last_updated, price, category="Garden"):
        record = dict(
            zip(products.FIELDS, (1, "Lamp", category, price, str(last_updated)))
        )
        return make_message(products.TOPIC, 0, offset, sent_hour, record)

    messages = [
        make_product_message(0, 0, at(0), 10.0),
        *[make_product_message(1, 1, at(1), 10.0)] * 2,
        # Same timestamp in two formats; the message sent later takes precedence despite its lower offset.
        make_product_message(2, 9, at(2).isoformat(), 12.5),
        make_product_message(3, 2, at(2), 99.0),
        make_product_message(4, 3, at(4), 10.0, "garden"),
        make_product_message(5, 4, at(3), 10.0),
        make_product_message(6, 5, "yesterday", 1.0),
        make_message(products.TOPIC, 0, 7, 6),
    ]
    expected = [
        (1, at(0), at(2), "Garden", 10.0, 2),
        (1, at(2), at(3), "Garden", 12.5, 1),
        (1, at(3), at(4), "Garden", 10.0, 1),
        (1, at(4), None, "garden", 10.0, 1),
    ]
    assert_same_rows(
        report("product_price_history", product_messages=messages), expected
    )


def test_status_transitions(report):
    def make_order_message(
        partition, offset, sent_hour, id_char, status, purchased_at="2025-01-01"
    ):
        overrides = {
            "order_id": id_char * 32,
            "customer_id": "c" * 32,
            "order_status": status,
            orders.PURCHASED_AT: purchased_at,
        }
        return make_message(
            orders.TOPIC,
            partition,
            offset,
            sent_hour,
            dict.fromkeys(orders.FIELDS, "UNKNOWN") | overrides,
        )

    messages = [
        make_order_message(0, 0, 0, "a", "created"),
        make_order_message(0, 1, 1, "a", "UNKNOWN"),
        *[make_order_message(0, 2, 2, "A", "created")] * 2,
        make_order_message(0, 3, 2.5, "a", "invalid", purchased_at="never"),
        # When timestamps tie, the lower partition sorts first.
        make_order_message(1, 0, 3, "a", "Shipped"),
        make_order_message(0, 4, 3, "a", "shipped"),
        make_order_message(0, 5, 10.5, "b", "shipped"),
        make_order_message(0, 6, 10, "b", "created"),
    ]
    expected = [
        (None, "created", 2, None),
        ("created", "shipped", 2, 1.75),
        ("shipped", "Shipped", 1, 0.0),
    ]
    assert_same_rows(
        report("order_status_transitions", order_messages=messages), expected
    )


def test_consumer_lag(report):
    topic = orders.TOPIC
    # Tombstones covering an offset gap, a redelivery, and a higher offset with an earlier timestamp.
    messages = [
        make_message(topic, *metadata)
        for metadata in [
            (0, 0, 0),
            (0, 2, 5),
            (0, 7, 3),
            (0, 7, 3),
            (1, 4, 1),
            (2, 0, 2),
        ]
    ]
    columns = "commit_id", "group_name", "topic", "msg_partition", "next_offset"
    commits = [
        (2, "g", topic, 0, 2),
        (1, "g", topic, 0, 8),
        (3, "g", topic, 2, 9),
        (4, "g", topic, 3, 1),
    ]
    commits += [(5, "G", "x", 0, 1)]
    expected = [
        ("g", topic, 0, 2, 8, 2, at(3)),
        ("g", topic, 1, None, 5, 1, at(1)),
        ("g", topic, 2, 9, 1, 0, None),
        ("g", topic, 3, 1, None, 0, None),
        ("G", "x", 0, 1, None, 0, None),
    ]
    actual_df = report(
        "consumer_lag",
        order_messages=messages,
        group_offsets=[dict(zip(columns, row)) for row in commits],
    )
    assert_same_rows(actual_df, expected)
