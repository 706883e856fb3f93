"""Tests for the JDBC connector (using Derby embedded in the Spark JVM) and Kafka record mapping."""

import uuid
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from haulstream import cli
from haulstream.sources.connectors import (
    ConnectorTable,
    from_kafka_records,
    read_jdbc_table,
    to_kafka_records,
)
from haulstream.sources.datasets import table_path
from haulstream.sources.polling import incremental_extract
from haulstream.streaming.consumers import product_log
from tests.support.compare import assert_same_rows

PRODUCT_SCHEMA = "ID int, NAME string, CATEGORY string, PRICE decimal(10,2), LAST_UPDATED timestamp_ntz"


def product(product_id):
    return (
        product_id,
        f"Lamp {product_id}",
        "Electronics",
        Decimal("10.25"),
        datetime(2024, 1, product_id),
    )


@pytest.fixture
def url():
    return f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true"


def insert_products(spark, url, rows):
    ConnectorTable(spark, "jdbc", {"url": url, "dbtable": "product"}).append(
        spark.createDataFrame(rows, PRODUCT_SCHEMA)
    )


def test_jdbc_read_is_partitioned_and_pushes_down_watermark_filter(spark, url, capsys):
    insert_products(spark, url, [])
    assert read_jdbc_table(spark, url, "product", "id").isEmpty()
    insert_products(spark, url, [product(product_id) for product_id in range(1, 21)])
    products_df = read_jdbc_table(spark, url, "product", "id", connections=4)
    assert products_df.select(F.spark_partition_id()).distinct().count() == 4

    changes_df = incremental_extract(products_df, "last_updated", datetime(2024, 1, 18))
    assert_same_rows(changes_df, [product(19), product(20)])
    changes_df.explain("formatted")
    assert "*GreaterThan(LAST_UPDATED" in capsys.readouterr().out


def test_product_flow_ingests_jdbc_table_incrementally(spark, url, odd_data, tmp_path):
    path_args = [
        arg
        for name in ("topic", "sink", "state")
        for arg in (f"--{name}", f"{tmp_path}/{name}")
    ]
    for product_id in (1, 2):
        insert_products(spark, url, [product(product_id)])
        cli.main(
            [
                "flow",
                "products",
                "--source",
                url,
                "--schemas",
                table_path(odd_data, "schema_versions"),
                *path_args,
            ]
        )
    expected = [
        (
            product_id,
            f"Lamp {product_id}",
            "ELECTRONICS",
            9.22,
            f"2024-01-0{product_id}T00:00:00",
        )
        for product_id in (1, 2)
    ]
    assert_same_rows(product_log(spark, f"{tmp_path}/sink").read(), expected)


def test_upsert_writes_only_latest_row_per_key(spark):
    table = ConnectorTable(
        spark, "key-value-store", {}, ["id"], sequence="step", overwrites_by_key=True
    )
    with mock.patch.object(table, "append") as mock_append:
        table.upsert(
            spark.createDataFrame(
                [(1, None, 2), (1, 10, 1), (2, 20, 1)], "id int, amount int, step int"
            )
        )
    assert_same_rows(mock_append.call_args.args[0], [(1, None), (2, 20)])


@pytest.mark.parametrize(
    ("connector", "vouched"),
    [("jdbc", False), ("jdbc", True), ("orc", True), ("other", False)],
)
def test_append_only_connector_rejects_keys_and_upserts(spark, connector, vouched):
    with pytest.raises(ValueError, match="by key"):
        ConnectorTable(spark, connector, {}, ["id"], overwrites_by_key=vouched)
    with pytest.raises(ValueError, match="by key"):
        ConnectorTable(spark, connector, {}).upsert(spark.range(1))


def test_kafka_records_round_trip_and_preserve_per_key_order(spark):
    rows = [(f"k{i % 3}", bytes([i]), [7, i]) for i in reversed(range(30))]
    messages_df = spark.createDataFrame(
        rows, "msg_key string, msg_value binary, source_position array<bigint>"
    )
    kafka_df = to_kafka_records(messages_df, 12).withColumns(
        {
            "topic": F.lit("t"),
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.timestamp_micros(F.lit(1_700_000_000_000_001)),
        }
    )
    envelopes = from_kafka_records(kafka_df).orderBy("msg_key", "msg_offset").collect()
    assert [
        (row.msg_key, row.msg_value, row.source_position) for row in envelopes
    ] == sorted(rows)
    assert envelopes[0].msg_time == datetime(2023, 11, 14, 22, 13, 20, 1)
