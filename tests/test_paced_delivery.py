"""Test that paced delivery cost scales with the messages sent, regardless of existing topic size."""

import pytest

from haulstream.feeds import trips
from haulstream.sources.datasets import read_subject
from haulstream.sources.topics import (
    ENVELOPE_SCHEMA,
    get_initial_end_offsets,
    is_after_initial_offsets,
)
from haulstream.sources.workspace import Workspace
from haulstream.staging import materialize
from haulstream.streaming.replay import PacedTopic, deliver_trips
from tests.support.compare import assert_same_rows
from tests.support.work_done import stages_run


def make_envelopes(spark, partition_offsets):
    rows = [
        (trips.TOPIC, partition, offset, None, None, None, [1])
        for partition, offset in partition_offsets
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1)


def export(spark, rows):
    df = spark.createDataFrame(
        rows, "row_id long, vehicle_no string, trip_start_date string"
    ).coalesce(1)
    null_columns = [
        f"string(NULL) AS {name}" for name in trips.FIELDS if name not in df.columns
    ]
    return materialize(df.selectExpr("*", *null_columns))


def test_delivery_does_not_scan_existing_messages(spark, odd_data, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    subject = read_subject(spark, odd_data, trips.TOPIC)
    topic = PacedTopic(workspace.topic(trips.TOPIC), workspace.path("state"), 5)
    raw_df = export(spark, [(1, "A", "2024-01-01")])
    topic.append(
        make_envelopes(spark, [(i % 12, i // 12) for i in range(6000)]), "earlier"
    )
    with stages_run(spark) as stages:
        deliver_trips(
            raw_df,
            topic,
            subject,
            workspace.table("rejects"),
            workspace.table("report"),
        )
    assert 0 < sum(stage.rows_read for stage in stages) < 100
    assert_same_rows(
        workspace.read("report").select("source_id", "msg_offset"), [(1, 500)]
    )


def test_publish_skips_one_scan_when_given_row_count_bound(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    rows_read = {}
    columns = (
        "string(id) AS msg_key",
        "X'00' AS msg_value",
        "array(id) AS source_position",
    )
    messages_df = materialize(spark.range(100).selectExpr(*columns))
    for name, max_rows in [("counted", None), ("bounded", 1000)]:
        topic = PacedTopic(workspace.topic(name), workspace.path(f"{name}-state"), 60)
        with stages_run(spark) as stages:
            topic.publish(messages_df, "only", max_rows)
        rows_read[name] = sum(stage.rows_read for stage in stages)
        assert sorted(row.source_position for row in topic.read().collect()) == [
            [n, n // 60] for n in range(100)
        ]
    assert rows_read["bounded"] == rows_read["counted"] - 100


@pytest.mark.parametrize("at_most", [None, 10_000])
@pytest.mark.parametrize(
    "rows, reported",
    [
        ([], []),
        ([(1, "A", None)], [(1, "A", None)]),
        (
            [
                (None, "A", "x"),
                (1, None, "x"),
                (2, "B", "x"),
                (2, "B", "x"),
                (3, "", "NA"),
            ],
            [
                (None, "A", None),
                (1, "Unknown", 0),
                *[(2, "B", 1)] * 4,
                (3, "Unknown", None),
            ],
        ),
    ],
)
def test_edge_case_exports_produce_same_report_with_or_without_bound(
    spark, odd_data, tmp_path, rows, reported, at_most
):
    workspace = Workspace(spark, str(tmp_path))
    subject = read_subject(spark, odd_data, trips.TOPIC)
    topic = PacedTopic(workspace.topic(trips.TOPIC), workspace.path("state"), 2)
    kwargs = {"at_most": at_most} if at_most else {}
    deliver_trips(
        export(spark, rows),
        topic,
        subject,
        workspace.table("rejects"),
        workspace.table("report"),
        **kwargs,
    )
    assert_same_rows(
        workspace.read("report").select("source_id", "msg_key", "batch_no"), reported
    )


@pytest.mark.parametrize("partition", [3, 40])
def test_initial_offsets_include_partitions_and_files_missing_from_batch_metadata(
    spark, tmp_path, partition
):
    topic = Workspace(spark, str(tmp_path)).topic(trips.TOPIC)
    state_path = f"{tmp_path}/state"
    topic.append(make_envelopes(spark, [(0, 4), (partition, 7)]), "first")
    topic.append(make_envelopes(spark, [(0, 5), (0, 5)]), "second")
    make_envelopes(spark, [(0, 1), (1, 8)]).write.parquet(
        topic.folder.child("left-before")
    )
    end_offsets = get_initial_end_offsets(topic, state_path)
    assert end_offsets == {"0": 6, "1": 9, str(partition): 8}

    topic.append(make_envelopes(spark, [(0, 2), (partition, 8)]), "third")
    topic.append(make_envelopes(spark, [(2, 0)]), "fourth")
    make_envelopes(spark, [(1, 9)]).write.parquet(topic.folder.child("left-after"))
    new_messages_df = topic.read(needed_from=end_offsets).where(
        is_after_initial_offsets(topic, state_path)
    )
    assert_same_rows(
        new_messages_df.select("msg_partition", "msg_offset"),
        [(partition, 8), (2, 0), (1, 9)],
    )
