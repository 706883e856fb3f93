"""Tests for late commits and late-arriving messages, checking incremental results at exact time boundaries."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from haulstream.feeds import orders, products, trips
from haulstream.plans.products import capture
from haulstream.sources.datasets import read_subject
from haulstream.sources.topics import ENVELOPE_SCHEMA
from haulstream.sources.workspace import Workspace
from haulstream.streaming import live_orders, live_products, live_trips
from haulstream.streaming.subscription import Subscription
from tests.support import plain_avro
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import SCHEMAS, write_empty_tables, write_table

START = datetime(2025, 1, 10)
TICK = timedelta(microseconds=1)


def at(hours):
    return START + timedelta(hours=hours)


@pytest.fixture
def live(spark, empty_data, tmp_path):
    """Yield a factory that starts a streaming job and returns a send function.

    The send function publishes ``(msg_time, record)`` pairs and returns the job's output table.
    """
    workspace = Workspace(spark, str(tmp_path))
    queries = []

    def start_job(job, topic):
        subject = read_subject(spark, empty_data, topic)
        offsets = iter(range(1000))
        fields = SCHEMAS[topic][subject.latest.id]
        subscription = Subscription(
            workspace.topic(topic),
            subject,
            workspace.path("checkpoint"),
            interval="0 seconds",
        )
        queries.append(job(subscription, workspace.path("table")))

        def send(*messages):
            rows = [
                (
                    topic,
                    0,
                    next(offsets),
                    msg_time,
                    None,
                    plain_avro.frame(subject.latest.id, fields, record),
                    None,
                )
                for msg_time, record in messages
            ]
            spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(workspace.path(topic))
            queries[-1].processAllAvailable()
            return workspace.read("table")

        return send

    yield start_job
    for query in queries:
        query.stop()


def make_order(id_char, status):
    overrides = {
        "order_id": id_char * 32,
        "customer_id": "c" * 32,
        "order_status": status,
        orders.PURCHASED_AT: "2025-01-10",
    }
    return dict.fromkeys(orders.FIELDS, orders.PLACEHOLDER) | overrides


def test_unshipped_alert_fires_on_timeout_and_is_retracted_by_late_message(live):
    send = live(live_orders.alert_unshipped_orders, orders.TOPIC)
    assert send(
        (at(0), make_order("a", "created")), (at(72), make_order("b", "created"))
    ).isEmpty()
    assert [
        row[1:] for row in send((at(72) + TICK, make_order("b", "approved"))).collect()
    ] == [(at(0), at(72), None)]
    assert [
        row.settled_at
        for row in send((at(72) + TICK, make_order("a", "canceled"))).collect()
    ] == [at(72) + TICK]
    assert send((at(72), make_order("a", "unavailable"))).isEmpty()


def test_status_counts_track_latest_status_and_ignore_stale_messages(live):
    send = live(live_orders.track_status_counts, orders.TOPIC)
    assert send((at(0), make_order("a", "created"))).collect() == [
        (START.date(), "created", 1)
    ]
    assert send((at(2), make_order("A", "shipped"))).collect() == [
        (START.date(), "shipped", 1)
    ]
    assert send((at(1), make_order("a", "approved"))).collect() == [
        (START.date(), "shipped", 1)
    ]


def test_late_event_merges_two_sessions(live):
    event = dict.fromkeys(trips.REQUIRED_FIELDS, trips.PLACEHOLDER) | {
        "vehicle_no": "V",
        "curr_lat": 0.0,
        "curr_lon": 1.0,
    }
    send = live(live_trips.track_sessions, trips.TOPIC)
    assert send((at(0), event), (at(1), event), (at(1.5) + TICK, event)).count() == 3
    sessions_df = send((at(0.5), event | {"curr_lon": 0.0}))
    assert_same_rows(
        sessions_df,
        [("V", at(0), at(1), 3, 1), ("V", at(1.5) + TICK, at(1.5) + TICK, 1, 0)],
    )


def test_late_intermediate_version_retracts_price_jump_alert(live):
    def make_product_message(hour, price):
        return START, dict(
            zip(products.FIELDS, (1, "Lamp", "Garden", price, at(hour).isoformat()))
        )

    send = live(live_products.alert_price_jumps, products.TOPIC)
    assert send(
        make_product_message(0, 100.0), make_product_message(2, 150.0)
    ).collect() == [(1, at(2), 100.0, 150.0, 50.0)]
    assert send(make_product_message(1, 125.0)).isEmpty()


def test_late_commits_are_missed_by_strict_polling_and_recovered_within_lookback(
    spark, tmp_path
):
    last_updated_by_id = {1: START + TICK, 2: START, 3: at(-24) + TICK, 4: at(-24)}
    base_product = {
        "product_name": "Lamp",
        "category": "Garden",
        "price": Decimal(10),
        "last_updated": START,
    }
    base_update = {"price": Decimal(20), "committed_at": at(1)}
    write_empty_tables(tmp_path)
    write_table(
        tmp_path,
        "products",
        [base_product | {"product_id": key} for key in last_updated_by_id],
    )
    updates = [
        base_update | {"update_id": key, "product_id": key, "last_updated": ts}
        for key, ts in last_updated_by_id.items()
    ]
    write_table(tmp_path, "price_updates", updates)

    strict_df = capture.run_products_poll_publish(spark, tmp_path).where("poll_no = 1")
    assert_same_rows(strict_df.select("product_id"), [(1,)])
    outcomes = (
        capture.run_price_update_outcomes(spark, tmp_path)
        .orderBy("update_id")
        .collect()
    )
    assert [row.outcome for row in outcomes] == [
        "sent",
        "behind_mark",
        "behind_mark",
        "behind_mark",
    ]
    lookback_df = capture.run_products_poll_lookback(spark, tmp_path).where(
        "poll_no = 1"
    )
    assert_same_rows(
        lookback_df.select("product_id", "recovered"),
        [(1, False), (2, True), (3, True)],
    )
