"""Test that deduplication scales linearly with batch size and adds minimal overhead when nothing is redelivered."""

from unittest import mock

import pytest
from haulstream.sources.topics import MESSAGE_ID
from haulstream.streaming import dedup
from haulstream.streaming.dedup import SeenOffsets
from haulstream.streaming.subscription import subscribe
from tests.support.compare import assert_same_rows
from tests.support.work_done import stages_run


def log(spark, offset_expr, num_rows, num_partitions):
    return (
        spark.range(num_rows, numPartitions=num_partitions)
        .selectExpr("'t'", "0", offset_expr)
        .toDF(*MESSAGE_ID)
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_shuffle_volume_scales_linearly_as_messages_and_partitions_grow(
    spark, tmp_path, copies
):
    shuffle_counts = []
    for num_partitions in (4, 16):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
        batch_df = log(
            session, f"id div {copies} * 1024", 128 * num_partitions, num_partitions
        )
        with stages_run(session) as stages:
            SeenOffsets(session, tmp_path / str(num_partitions)).admit(batch_df, "only")
        shuffle_counts.append(sum(stage.rows_shuffled for stage in stages))
    assert 0 < shuffle_counts[1] <= 4.1 * shuffle_counts[0]


def test_batch_without_redeliveries_needs_one_scan_and_no_shuffle(spark, tmp_path):
    seen_offsets = SeenOffsets(spark, tmp_path)
    for label, offset_expr in [("even", "2 * id"), ("odd", "2 * id + 1")]:
        deduped_df = seen_offsets.admit(log(spark, offset_expr, 100, 2), label)
        with stages_run(spark) as stages:
            assert len(deduped_df.collect()) == 100
        assert stages == [(2, 100, 0)]


@pytest.mark.parametrize("broadcast_blocks", [8192, 0])
def test_drops_null_and_duplicate_ids_in_new_and_replayed_batches(
    spark, tmp_path, broadcast_blocks
):
    null_ids = [(None, 0, 1), ("t", None, 1), ("t", 0, None)]
    a = ("t", 0, 0)
    b = ("t", 0, 9)
    c = ("t", 0, 32_767)
    large_offset = ("t", 0, 2**40)
    other_topic = ("u", 1, 9)
    batches = {
        "empty": ([], []),
        "clean": ([a, *null_ids], [a]),
        "copies": ([b, b, b, large_offset, *null_ids, *null_ids], [b, large_offset]),
        "late": ([a, b, b, c, c, other_topic], [c, other_topic]),
    }
    seen_offsets = SeenOffsets(spark, tmp_path)
    schema = "topic string, msg_partition int, msg_offset long"
    with mock.patch.object(dedup, "_BROADCAST_BLOCKS", broadcast_blocks):
        for label in [*batches, "copies"]:
            rows, expected = batches[label]
            assert_same_rows(
                seen_offsets.admit(
                    spark.createDataFrame(rows, schema).localCheckpoint(), label
                ),
                expected,
            )
