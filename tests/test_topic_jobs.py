"""Test dead-letter redrive, bridge and repartition jobs, including recovery from interruptions after each write."""

from dataclasses import replace

import pytest

from haulstream.catalog import get_sql_statements
from haulstream.feeds import products, trips
from haulstream.plans.topics.repartition import repartition_topic
from haulstream.sources.datasets import read_messages, read_table, table_path
from haulstream.sources.registry import load_subject
from haulstream.sources.topics import ENVELOPE_SCHEMA, FileTopic
from haulstream.sources.workspace import Workspace
from haulstream.streaming.bridge import SHORT_NAMES, SHORT_SCHEMA, forward_records
from haulstream.streaming.consumers import consume_trips
from haulstream.streaming.flows import product_flow
from haulstream.streaming.redrive import (
    DeadLetterQueue,
    RedriveTripStore,
    run_dead_letters_redrive,
)
from haulstream.streaming.subscription import Subscription, subscribe
from tests.support import plain_avro
from tests.support.compare import assert_same_rows, run_sql
from tests.support.odd_tables import LATE_SCHEMAS, SCHEMAS, read_rows
from tests.support.running import restart_until_done, stopping_after_every_write


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


def expected(query_name, data_dir):
    return run_sql(get_sql_statements()[query_name], data_dir)[1]


def expected_redrive_result(payload):
    """Return a message's expected pass number, failure reason and booking ID using the reference Avro decoder."""
    pass_by_schema_id = dict.fromkeys(SCHEMAS[trips.TOPIC], 0) | {
        late_id: n for n, late_id in enumerate(LATE_SCHEMAS, start=1)
    }
    schema_id = int.from_bytes(payload[1:5])
    if len(payload) < 5 or payload[0] or schema_id not in pass_by_schema_id:
        return (
            None,
            (
                "too_short"
                if len(payload) < 5
                else "bad_magic" if payload[0] else "unknown_schema"
            ),
            None,
        )
    record = plain_avro.read_record(
        (SCHEMAS[trips.TOPIC] | LATE_SCHEMAS)[schema_id], payload[5:]
    )
    if record is None:
        return None, "bad_body", None
    return (
        pass_by_schema_id[schema_id],
        None,
        None if record["bookingid"] == trips.PLACEHOLDER else record["bookingid"],
    )


def read_rollout_messages(data_dir):
    rows = read_rows(data_dir, "rollout_messages")
    return {
        (row["msg_partition"], row["msg_offset"]): row["msg_value"]
        for row in rows
        if row["msg_value"] is not None
    }


def test_message_is_stored_by_first_pass_that_can_decode_it(spark, odd_data):
    result_df = run_dead_letters_redrive(spark, odd_data)
    expected_rows = [
        (*msg_id, *expected_redrive_result(payload))
        for msg_id, payload in read_rollout_messages(odd_data).items()
    ]
    assert_same_rows(
        result_df.select(
            "msg_partition", "msg_offset", "pass_no", "reason", "bookingid"
        ),
        expected_rows,
    )
    assert {row[2] for row in expected_rows} == {None, 0, 1, 2}


def test_interrupted_redrive_resumes_after_new_schemas_are_registered(
    spark, odd_data, work
):
    known_df, late_df = (
        read_table(spark, odd_data, name)
        for name in ("schema_versions", "late_schemas")
    )
    subjects = [
        load_subject(known_df.union(late_df.where(f"version_no < {end}")), trips.TOPIC)
        for end in (11, 12, 13)
    ]
    store = work.table("trips")
    dlq = DeadLetterQueue(spark, work.path("letters"))
    topic = FileTopic(spark, table_path(odd_data, "rollout_messages"), trips.TOPIC)
    consume_trips(
        Subscription(topic, subjects[0], work.path("checkpoint")),
        RedriveTripStore(store, 0),
        dlq,
    )
    with stopping_after_every_write():
        for _ in range(2):
            with pytest.raises(InterruptedError):
                dlq.redrive(subjects[1], store, 1)
        for pass_no in (2, 2, 3):
            restart_until_done(lambda: dlq.redrive(subjects[2], store, pass_no))
    result_df = store.read().unionByName(dlq.open.read(), allowMissingColumns=True)
    expected_rows = [
        (*msg_id, *expected_redrive_result(payload)[:2])
        for msg_id, payload in read_rollout_messages(odd_data).items()
    ]
    assert_same_rows(
        result_df.select("msg_partition", "msg_offset", "pass_no", "reason"),
        expected_rows,
    )


def test_bridge_validates_field_mapping_and_quarantines_incompatible_records(
    spark, odd_data, work
):
    fields = SCHEMAS[products.TOPIC][31]
    records = [
        dict(zip(fields, (product_id, "Lamp", "Garden", 1.0, "2024-01-01")))
        for product_id in (2**31 - 1, 2**31)
    ]
    rows = [
        ("t", 0, n, None, None, plain_avro.frame(31, fields, record), None)
        for n, record in enumerate(records)
    ]
    work.topic("near").append(spark.createDataFrame(rows * 2, ENVELOPE_SCHEMA), "all")
    subscription = replace(
        subscribe(work, odd_data, products.TOPIC), topic=work.topic("near")
    )
    target = work.topic("far")
    quarantine = work.table("quarantine")
    with pytest.raises(ValueError, match="no field id, name"):
        forward_records(subscription, target, SHORT_SCHEMA, {}, quarantine)
    with stopping_after_every_write():
        assert restart_until_done(
            lambda: forward_records(
                subscription, target, SHORT_SCHEMA, SHORT_NAMES, quarantine
            )
        )
    assert target.read().select("msg_key", "msg_value").collect() == [
        (None, plain_avro.frame(200001, fields, records[0]))
    ]
    assert quarantine.read().select("msg_offset", "reason").collect() == [
        (1, "unfit:product_id")
    ]


def test_repartition_topic_is_idempotent(spark, odd_data, work):
    messages_df = read_messages(spark, odd_data, products.TOPIC)
    target = FileTopic(spark, work.path("new"), "t", 5)
    for _ in range(2):
        repartition_topic(messages_df, target)
    assert target.read().count() == messages_df.distinct().count()
