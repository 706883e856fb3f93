import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from haulstream.feeds import orders, products, trips
from haulstream.plans.orders.ingest import (
    load_orders,
    merge_messages,
    classify_merge_changes,
    order_table,
    publish_orders,
)
from haulstream.plans.products.capture import extract_changes
from haulstream.plans.products.catalogue import append_requested_products
from haulstream.plans.trips.ingest import load_trips
from haulstream.sources.datasets import open_topic, read_subject, read_table
from haulstream.sources.polling import Poller
from haulstream.sources.tables import (
    AppendTable,
    KeyedTable,
    json_lines_log,
    read_stored_table,
)
from haulstream.sources.workspace import Workspace
from haulstream.staging import materialize, shared_folder
from haulstream.streaming.consumers import consume_orders, consume_trips
from haulstream.streaming.flows import order_flow, product_flow
from haulstream.streaming.subscription import Subscription, subscribe
from tests.support.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key string, value int")


def test_append_is_idempotent_per_label(spark, rows, tmp_path):
    table = AppendTable(spark, tmp_path)
    for label, value in [("one", 1), ("two", 1), ("one", 2)]:
        table.append(rows(("a", value)), label)
    assert_same_rows(AppendTable(spark, tmp_path).read(), [("a", 1), ("a", 1)])
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


def test_failed_write_leaves_previous_version_readable(spark, rows, tmp_path):
    append_table = AppendTable(spark, tmp_path / "appended")
    keyed_table = KeyedTable(spark, tmp_path / "keyed", ["key"])
    failing_df = rows(("a", 2), ("b", 3)).withColumn(
        "value", F.when(F.col("key") == "a", 2).otherwise(F.raise_error("lost"))
    )
    for table, write in [
        (append_table, append_table.append),
        (keyed_table, keyed_table.upsert),
    ]:
        write(rows(("a", 1)), "good")
        with pytest.raises(Exception, match="lost"):
            write(failing_df, "next")
        assert_same_rows(table.read(), [("a", 1)])
        write(rows(("b", 3)), "next")
        assert_same_rows(table.read(), [("a", 1), ("b", 3)])


@pytest.mark.parametrize("max_changes", [0, 1, 16])
def test_keyed_table_upserts_deletes_and_compaction(
    spark, rows, tmp_path, monkeypatch, max_changes
):
    monkeypatch.setattr("haulstream.sources.tables.MAX_CHANGES", max_changes)
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(rows(("a", 1), ("b", 2), (None, 3)), "first")
    table.upsert(
        rows(("a", None)), "second", deletes=rows(("b", 0), ("never there", 0))
    )
    table.upsert(rows((None, 4)), "third")
    table.upsert(rows(("b", 5)), "fourth")
    table.upsert(rows(("a", 99)), "second")

    reopened = KeyedTable(spark, tmp_path, ["key"])
    assert_same_rows(reopened.read(), [("a", None), ("b", 5), (None, 4)])
    assert_same_rows(reopened.read(before="third"), [("a", None), (None, 3)])
    assert_same_rows(reopened.read(matching=rows((None, 0)).select("key")), [(None, 4)])
    active_files = (
        reopened.read().inputFiles() + reopened.read(before="fourth").inputFiles()
    )
    unreferenced_dirs = [
        str(path)
        for path in sorted(tmp_path.glob("version-*"))
        if not any(path.name in file for file in active_files)
    ]
    assert reopened.superseded() == unreferenced_dirs
    assert len(unreferenced_dirs) == (0 if max_changes == 16 else 2)


def test_small_batches_do_not_rewrite_a_large_table(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr("haulstream.sources.tables.MAX_CHANGES", 2)
    table = KeyedTable(spark, tmp_path, ["key"])
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS key", "0 AS value"), "large"
    )
    for step in range(1, 6):
        table.upsert(rows(("0", step)), deletes=rows((str(step), None)))
    version_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(version_dirs) <= 3 and min(version_dirs) == "version-0000000000"
    assert table.read().agg(F.count("*"), F.sum("value")).first() == (49_995, 5)


def test_sequence_column_takes_precedence_over_arrival_order(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], sequence="step")
    for batch in ([("a", "newest", 3), ("a", "older", 2)], [("a", "late", 1)]):
        table.upsert(spark.createDataFrame(batch, "key string, value string, step int"))
    assert table.read().collect() == [("a", "newest")]


def test_keyed_table_persists_and_validates_key_columns(spark, rows, tmp_path):
    for value in (1, 2):
        KeyedTable(spark, tmp_path, ["key"]).upsert(rows(("a", value)))
    assert read_stored_table(spark, tmp_path).collect() == [("a", 2)]
    with pytest.raises(ValueError, match="is defined as"):
        KeyedTable(spark, tmp_path, ["value"]).upsert(rows(("a", 3)))


def test_json_lines_include_null_fields(spark, rows, tmp_path):
    json_lines_log(spark, tmp_path, "key string, value int").append(
        rows(("a\nb", None)), "only"
    )
    lines = [
        line
        for file in Path(tmp_path).rglob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line) for line in lines] == [{"key": "a\nb", "value": None}]


def test_load_trips_is_idempotent(spark, odd_data, tmp_path):
    raw_df = read_table(spark, odd_data, "trips_raw")
    store = AppendTable(spark, tmp_path / "store")
    quarantine = AppendTable(spark, tmp_path / "quarantine")
    for _ in range(2):
        load_trips(raw_df, store, quarantine, "export")
    assert 0 < quarantine.read().count() == raw_df.count() - store.read().count()


def test_backfilled_and_consumed_trips_share_one_store(spark, odd_data, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    load_trips(
        read_table(spark, odd_data, "trips_raw"),
        workspace.table("store"),
        workspace.table("rejects"),
        "export",
    )
    consume_trips(
        subscribe(workspace, odd_data, trips.TOPIC),
        workspace.table("store"),
        workspace.table("dead-letters"),
    )
    stored_df = workspace.table("store").read()
    assert (
        len(
            set(
                stored_df.agg(
                    F.count("*"), F.count_distinct("row_id"), F.count_distinct("doc_id")
                ).first()
            )
        )
        == 1
    )
    backfilled_df = stored_df.where("msg_offset IS NULL")
    consumed_df = stored_df.where("msg_offset IS NOT NULL")
    assert (
        backfilled_df.agg(F.max("row_id")).first()
        < consumed_df.agg(F.min("row_id")).first()
    )


def test_order_load_and_merge_are_idempotent(spark, odd_data, tmp_path):
    table = order_table(spark, tmp_path / "orders")
    raw_df = read_table(spark, odd_data, "orders_raw")
    messages_df = open_topic(spark, odd_data, orders.TOPIC).read()
    subject = read_subject(spark, odd_data, orders.TOPIC)
    for attempt in ("first", "second"):
        load_orders(
            raw_df, table, AppendTable(spark, tmp_path / "rejects"), f"{attempt}-load"
        )
        merge_messages(
            messages_df,
            subject,
            table,
            AppendTable(spark, tmp_path / "dead"),
            f"{attempt}-merge",
        )
    for label in ("second-load", "second-merge"):
        assert {
            row.change_kind for row in classify_merge_changes(table, label).collect()
        } == {"unchanged"}


def test_later_export_overwrites_regardless_of_row_id_and_mixed_ordering_is_rejected(
    spark, odd_data, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    subject = read_subject(spark, odd_data, orders.TOPIC)
    topic = workspace.topic(orders.TOPIC)
    table = order_table(spark, workspace.path("orders"))
    for row_id, status in [(900, "created"), (5, "delivered")]:
        record = dict.fromkeys(orders.FIELDS, "2024-01-01") | dict.fromkeys(
            orders.ID_COLUMNS, "a" * 32
        )
        record |= {"order_status": status, "source_position": [row_id]}
        publish_orders(spark.createDataFrame([record]), topic, subject, status)
        consume_orders(
            Subscription(topic, subject, workspace.path("checkpoint")),
            table,
            workspace.table("dead-letters"),
        )
    assert [row.order_status for row in table.read().collect()] == ["delivered"]
    with pytest.raises(ValueError, match="ranked by log order"):
        order_flow(
            workspace.path("inbox"), topic, table, subject, workspace.path("state")
        )


def test_product_flow_writes_nothing_when_source_is_unchanged(
    spark, odd_data, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    subject = read_subject(spark, odd_data, products.TOPIC)
    source_df = read_table(spark, odd_data, "products")
    file_listings = []
    for _ in range(2):
        product_flow(
            source_df,
            workspace.topic(products.TOPIC),
            workspace.table("log"),
            subject,
            workspace.path("state"),
        )
        file_listings.append(set(tmp_path.rglob("*")))
    assert file_listings[0] == file_listings[1]


def test_each_request_is_assigned_exactly_one_product_id(spark, odd_data, tmp_path):
    catalogue = AppendTable(spark, tmp_path)
    requests_df = read_table(spark, odd_data, "new_products")
    catalogue.append(
        read_table(spark, odd_data, "products")
        .limit(0)
        .withColumn("request_id", F.col("product_id")),
        "none",
    )
    for batch_df in (requests_df.where("price > 12"), requests_df, requests_df):
        append_requested_products(catalogue, batch_df)
    assert sorted(row.product_id for row in catalogue.read().collect()) == list(
        range(1, requests_df.count() + 1)
    )
    assert_same_rows(
        catalogue.read().select("request_id"), requests_df.select("request_id")
    )


def test_watermark_advances_only_after_successful_non_empty_poll(spark, tmp_path):
    def make_source_df(*days):
        changes = [(day, datetime(2024, 1, day)) for day in days]
        return spark.createDataFrame(
            [*changes, (0, None)], "product_id long, last_updated timestamp_ntz"
        )

    def fail_delivery(_poll):
        raise ConnectionError

    poller = Poller(
        spark, f"{tmp_path}/poller", "last_updated", first_mark=datetime(2024, 1, 2)
    )
    with pytest.raises(ConnectionError):
        poller.poll(make_source_df(1, 2, 3), fail_delivery)
    assert poller.position() == (0, datetime(2024, 1, 2))

    sink = AppendTable(spark, f"{tmp_path}/sent")
    for _ in range(3):
        extract_changes(make_source_df(1, 2, 3, 4), poller, sink)
    assert_same_rows(sink.read().select("product_id"), [(3,), (4,)])
    assert poller.position() == (2, datetime(2024, 1, 4))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
