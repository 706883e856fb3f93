"""Tests that source-to-sink flows neither lose nor duplicate records when interrupted and restarted."""

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulstream.catalog import get_sql_statements
from haulstream.feeds import orders, trips
from haulstream.plans.orders.ingest import order_table
from haulstream.plans.topics.offsets import committed_offsets
from haulstream.sources.datasets import read_subject, read_table
from haulstream.sources.frames import decode_records
from haulstream.sources.tables import AppendTable
from haulstream.sources.topics import ENVELOPE_SCHEMA, FileTopic
from haulstream.streaming import flows
from haulstream.streaming.replay import replay_orders
from haulstream.streaming.takeover import resume_group
from tests.support import plain_csv
from tests.support.compare import assert_same_rows, run_sql
from tests.support.odd_tables import write_table
from tests.support.running import restart_until_done, stopping_after_every_write


def expected_trips(files, data_dir):
    write_table(
        data_dir,
        "trips_raw",
        plain_csv.to_export_rows(files, trips.FIELDS, trips.REQUIRED_FIELDS),
    )
    return [row[1:] for row in run_sql(get_sql_statements()["trips_load"], data_dir)[1]]


def expected_orders(files, data_dir):
    write_table(
        data_dir,
        "orders_raw",
        plain_csv.to_export_rows(files, orders.FIELDS, orders.FIELDS),
    )
    return run_sql(get_sql_statements()["orders_load"], data_dir)[1]


def deliver_in_two_parts(files, input_dir, flow):
    """Deliver files in two out-of-order batches, interrupting and restarting the flow after each write."""
    input_dir.mkdir()
    with stopping_after_every_write():
        for batch in (files[::2], files[1::2]):
            for file in batch:
                (input_dir / f"file_id={file['file_id']} [copy].csv").write_bytes(
                    file["csv_text"].encode()
                )
            assert restart_until_done(flow) == 5
        assert restart_until_done(flow) == 0


def test_files_without_id_are_ordered_by_arrival_time(spark, odd_data, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, status, mtime in [("a.csv", "shipped", 200), ("b.csv", "created", 100)]:
        path = tmp_path / "inbox" / name
        path.write_text(
            f"{','.join(orders.FIELDS)}\n{'a' * 32},{'b' * 32},{status},2024-01-01\n"
        )
        os.utime(path, (mtime, mtime))
    topic = FileTopic(spark, f"{tmp_path}/topic", orders.TOPIC)
    table = order_table(spark, f"{tmp_path}/table")
    flows.order_flow(
        f"{tmp_path}/inbox",
        topic,
        table,
        read_subject(spark, odd_data, orders.TOPIC),
        f"{tmp_path}/state",
    )
    assert [row.order_status for row in table.read().collect()] == ["shipped"]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    processed_paths = []
    for name, mtime in [("new.csv", time.time()), ("restored.csv", 1000)]:
        (tmp_path / "inbox" / name).write_text("x\n")
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))
        flows.process_new_files(
            spark,
            f"{tmp_path}/inbox",
            f"{tmp_path}/checkpoint",
            lambda paths, _: processed_paths.extend(paths),
        )
    assert [os.path.basename(path) for path in processed_paths] == [
        "new.csv",
        "restored.csv",
    ]


def test_rate_limited_replay_resumes_in_order_and_respects_batch_size(
    spark, odd_data, tmp_path
):
    raw_df = read_table(spark, odd_data, "orders_raw")
    subject = read_subject(spark, odd_data, orders.TOPIC)
    topic = FileTopic(spark, f"{tmp_path}/topic", orders.TOPIC)
    with stopping_after_every_write():
        assert (
            restart_until_done(
                lambda: replay_orders(
                    raw_df, topic, f"{tmp_path}/state", 100, subject=subject
                )
            )
            == 4
        )
    positions = sorted(
        row.source_position for row in decode_records(topic.read(), subject).collect()
    )
    assert [row_id for row_id, _ in positions] == sorted(
        row.row_id for row in raw_df.collect()
    )
    assert Counter(batch_id for _, batch_id in positions) == {0: 100, 1: 100, 2: 20}


def test_rate_limited_replay_waits_between_batches(spark, odd_data, tmp_path):
    topic = FileTopic(spark, f"{tmp_path}/topic", orders.TOPIC)
    raw_df = read_table(spark, odd_data, "orders_raw")
    replay_orders(
        raw_df, topic, f"{tmp_path}/state", 100, pause="2 seconds", subject="json"
    )
    min_time, max_time = topic.read().agg(F.min("msg_time"), F.max("msg_time")).first()
    assert (max_time - min_time).total_seconds() > 1.5


def test_resume_group_pins_starting_offsets_and_commits_after_writing(spark, tmp_path):
    def append_messages(topic, *partition_offsets):
        rows = [
            (topic, partition, offset, None, None, b"v", None)
            for partition, offset in partition_offsets
        ]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/{topic}")

    topics = {
        FileTopic(spark, f"{tmp_path}/a", "a"): "earliest",
        FileTopic(spark, f"{tmp_path}/b", "b"): "latest",
    }
    commits = AppendTable(spark, f"{tmp_path}/commits")
    output = AppendTable(spark, f"{tmp_path}/output")
    commits_with_rewind = [
        (1, "g", "a", 0, 9),
        (2, "g", "a", 0, 2),
        (3, "other", "a", 1, 9),
    ]
    schema = "commit_id long, group_name string, topic string, msg_partition int, next_offset long"
    commits.append(spark.createDataFrame(commits_with_rewind, schema), "inherited")

    with stopping_after_every_write():
        append_messages("a", (0, 1), (0, 2), (0, 5), (1, 0))
        append_messages("b", (0, 0), (0, 1))
        restart_until_done(
            lambda: resume_group("g", topics, commits, output, f"{tmp_path}/checkpoint")
        )
        append_messages("a", (0, 3), (0, 5))
        append_messages("b", (0, 1), (0, 2), (3, 0))
        restart_until_done(
            lambda: resume_group("g", topics, commits, output, f"{tmp_path}/checkpoint")
        )

    expected = [
        ("a", 0, 2),
        ("a", 0, 3),
        ("a", 0, 5),
        ("a", 1, 0),
        ("b", 0, 2),
        ("b", 3, 0),
    ]
    assert_same_rows(
        output.read().select("topic", "msg_partition", "msg_offset"), expected
    )
    offsets_df = (
        committed_offsets(commits.read()).where("group_name = 'g'").drop("group_name")
    )
    assert_same_rows(offsets_df, [("a", 0, 6), ("a", 1, 1), ("b", 0, 3), ("b", 3, 1)])
