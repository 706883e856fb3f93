"""Tests for Avro payloads, message framing and topics. The malformed messages are synthetic."""

from dataclasses import astuple
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulstream.feeds import trips
from haulstream.plans.topics.archive import migrate_messages
from haulstream.sources import avro_reader
from haulstream.sources.datasets import open_topic, read_subject
from haulstream.sources.frames import decode_to_latest_schema, encode_records
from haulstream.sources.registry import RecordSchema, Subject
from haulstream.sources.tables import AppendTable
from haulstream.sources.topics import ENVELOPE_SCHEMA, FileTopic
from haulstream.streaming.dedup import SeenOffsets
from haulstream.streaming.subscription import Subscription, start_stream
from tests.support import plain_avro
from tests.support.compare import assert_same_rows

AVRO_TYPE_STRATEGIES = {
    "string": (pa.string(), st.text()),
    "long": (pa.int64(), st.integers(-(2**63), 2**63 - 1)),
    "int": (pa.int32(), st.integers(-(2**31), 2**31 - 1)),
    "boolean": (pa.bool_(), st.booleans()),
    "float": (pa.float32(), st.floats(width=32, allow_nan=False)),
    "double": (pa.float64(), st.floats(allow_nan=False)),
    "bytes": (pa.binary(), st.binary(max_size=200)),
}


def schema(schema_id, fields):
    return RecordSchema.parse(schema_id, plain_avro.build_schema_json(fields))


@st.composite
def tables(draw):
    fields, arrow_types, field_strategies = {}, {}, {}
    for index, avro_type in enumerate(
        draw(
            st.lists(
                st.sampled_from(list(AVRO_TYPE_STRATEGIES)), min_size=1, max_size=6
            )
        )
    ):
        name = f"field{index}"
        fields[name] = draw(
            st.sampled_from(
                [avro_type, [avro_type], ["null", avro_type], [avro_type, "null"]]
            )
        )
        arrow_types[name], strategy = AVRO_TYPE_STRATEGIES[avro_type]
        field_strategies[name] = (
            st.none() | strategy if "null" in fields[name] else strategy
        )
    return (
        fields,
        pa.struct(arrow_types),
        draw(st.lists(st.fixed_dictionaries(field_strategies), max_size=8)),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(tables())
def test_decodes_spec_compliant_payloads(table):
    fields, record_type, records = table
    field_specs = [astuple(field) for field in schema(1, fields).fields]
    payloads = pa.array(
        [plain_avro.write_record(fields, record) for record in records], pa.binary()
    )
    schema_ids = pa.array([1] * len(records), pa.int64())
    assert (
        avro_reader.decode(
            schema_ids, payloads, {1: field_specs}, record_type
        ).to_pylist()
        == records
    )


@settings(deadline=None, max_examples=500, database=None)
@given(tables(), st.data())
def test_corrupt_payloads_are_decoded_independently(table, data):
    fields, record_type, records = table
    payloads = []
    for payload in (plain_avro.write_record(fields, record) for record in records):
        start, end = sorted(data.draw(st.integers(0, len(payload))) for _ in range(2))
        patch = data.draw(
            st.binary(max_size=3)
            | st.sampled_from([b"\xff" * 9, b"\xff" * 12, b"\xed\xa0\x80"])
        )
        payloads += [payload, payload[:start] + patch + payload[end:]]
    field_specs = [astuple(field) for field in schema(1, fields).fields]
    decoded = avro_reader.decode(
        pa.array([1] * len(payloads), pa.int64()),
        pa.array(payloads, pa.binary()),
        {1: field_specs},
        record_type,
    )
    assert repr(decoded.to_pylist()) == repr(
        [plain_avro.read_record(fields, payload) for payload in payloads]
    )


@settings(deadline=None, max_examples=40, database=None)
@given(tables())
def test_encoded_frames_match_spec(spark, table):
    fields, record_type, records = table
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(record_type)))
    frames = [row.msg_value for row in encode_records(df, schema(1, fields)).collect()]
    assert frames == [plain_avro.frame(1, fields, record) for record in records]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("long", [0, -1, 63, 64, -64, -65, 8191, 8192, 2**62, 2**63 - 1, -(2**63)]),
        ("int", [2**31 - 1, -(2**31)]),
        ("string", ["", "é" * 31, "é" * 32, "x" * 8191, "x" * 8192, "灯" * 400_000]),
        ("double", [0.0, -0.0, 5e-324, -1.5, float("inf"), float("nan")]),
        ("float", [0.0, -0.0, 2.0**-149, -1.5, float("-inf"), float("nan")]),
    ],
)
def test_boundary_values_round_trip(spark, kind, values):
    fields, values = {"value": ["null", kind]}, [*values, None]
    encoded_df = encode_records(
        spark.createDataFrame([(value,) for value in values], f"value {kind}"),
        schema(1, fields),
    )
    decoded = decode_to_latest_schema(
        encoded_df, Subject((schema(1, fields),))
    ).collect()
    assert [row.msg_value for row in decoded] == [
        plain_avro.frame(1, fields, {"value": value}) for value in values
    ]
    assert repr([row.value for row in decoded]) == repr(values)


def test_encoding_matches_known_frame(spark):
    df = spark.createDataFrame([(27, "foo"), (27, None)], "a long, b string")
    encoded_df = encode_records(
        df, schema(100001, {"a": "long", "b": "string", "absent": ["null", "double"]})
    )
    assert encoded_df.collect() == [
        (bytes.fromhex("00 000186a1 36 06666f6f 00"),),
        (None,),
    ]
    with pytest.raises(ValueError, match="requires columns"):
        encode_records(df, schema(1, {"c": "string"}))


def test_schema_versions_resolve_by_field_name_and_malformed_messages_report_first_error(
    spark,
):
    old_fields = {"gone": "boolean", "size": "float", "id": "int"}
    new_fields = {
        "id": "long",
        "size": "double",
        "note": ["null", "string"],
    }
    frame = plain_avro.frame(1, old_fields, {"gone": True, "size": 0.1, "id": -3})
    values = [
        frame + b"tail",
        None,
        b"",
        frame[:4],
        b"\1" + frame[1:],
        plain_avro.frame(9, {}, {}),
        frame[:-1],
    ]
    messages_df = spark.createDataFrame(
        [(value,) for value in values], "msg_value binary"
    )
    decoded = (
        decode_to_latest_schema(
            messages_df, Subject((schema(1, old_fields), schema(2, new_fields)))
        )
        .drop("msg_value")
        .collect()
    )
    assert decoded[0] == (1, None, -3, 0.10000000149011612, None)
    assert [row[:2] for row in decoded[1:]] == [
        (None, None),
        (None, "too_short"),
        (None, "too_short"),
        (None, "bad_magic"),
        (9, "unknown_schema"),
        (1, "bad_body"),
    ]


def test_unsupported_and_unregistered_schemas_fail_fast(spark, odd_data):
    with pytest.raises(ValueError, match="tags"):
        schema(1, {"tags": {"type": "array", "items": "string"}})
    with pytest.raises(LookupError, match="nothing-value"):
        read_subject(spark, odd_data, "nothing")


def test_migration_is_idempotent(spark, odd_data, tmp_path):
    subject = read_subject(spark, odd_data, trips.TOPIC)
    quarantine = AppendTable(spark, f"{tmp_path}/quarantine")
    first_target = AppendTable(spark, f"{tmp_path}/once")
    second_target = AppendTable(spark, f"{tmp_path}/twice")
    original_df = open_topic(spark, odd_data, trips.TOPIC).read()
    migrate_messages(original_df, subject, first_target, quarantine, "first")
    migrate_messages(
        FileTopic(spark, f"{tmp_path}/once", trips.TOPIC).read(),
        subject,
        second_target,
        quarantine,
        "second",
    )
    assert_same_rows(
        second_target.read().drop("old_schema_id"),
        first_target.read().drop("old_schema_id"),
    )
    assert (
        first_target.read().count() + quarantine.read().count()
        == original_df.distinct().count()
    )


def test_record_incompatible_with_latest_schema_is_quarantined_with_original_bytes(
    spark, tmp_path
):
    frame = plain_avro.frame(1, {"id": "int"}, {"id": 1})
    messages_df = spark.createDataFrame(
        [("t", 0, 0, datetime(2024, 1, 1), None, frame, None)], ENVELOPE_SCHEMA
    )
    subject = Subject(
        (schema(1, {"id": "int"}), schema(2, {"id": "int", "name": "string"}))
    )
    target = AppendTable(spark, f"{tmp_path}/target")
    quarantine = AppendTable(spark, f"{tmp_path}/quarantine")
    migrate_messages(messages_df, subject, target, quarantine, "all")
    assert target.read().isEmpty()
    assert quarantine.read().select("reason", "msg_value").collect() == [
        ("incompatible", frame)
    ]


def publish_messages(topic, batch_label, *positions):
    rows = [("key", str(position).encode(), [position]) for position in positions]
    topic.publish(
        topic.spark.createDataFrame(
            rows, "msg_key string, msg_value binary, source_position array<bigint>"
        ),
        batch_label,
    )


def test_offsets_are_contiguous_across_batches_and_publish_is_idempotent_per_label(
    spark, tmp_path
):
    topic = FileTopic(spark, f"{tmp_path}/topic", "t")
    for batch_label, positions in [
        ("b", (2, 1)),
        ("empty", ()),
        ("b", (8, 9)),
        ("a", (3,)),
    ]:
        publish_messages(topic, batch_label, *positions)
    assert_same_rows(
        topic.read().select("msg_offset", "msg_value"),
        [(0, b"1"), (1, b"2"), (2, b"3")],
    )


@pytest.mark.parametrize(
    ("start", "offsets"), [("earliest", [0, 1, 2]), ("latest", [1, 2])]
)
def test_starting_offsets_are_pinned_on_first_run(spark, tmp_path, start, offsets):
    topic = FileTopic(spark, f"{tmp_path}/topic", "t")
    output = AppendTable(spark, f"{tmp_path}/output")
    for position in range(3):
        publish_messages(topic, f"batch{position}", position)
        start_stream(
            topic.subscribe(f"{tmp_path}/checkpoint", start),
            output.append,
            f"{tmp_path}/checkpoint",
        )
    assert sorted(row.msg_offset for row in output.read().collect()) == offsets


def test_dedup_stores_state_per_offset_block_and_keeps_late_messages(spark, tmp_path):
    topic = FileTopic(spark, f"{tmp_path}/topic", "t")
    output = AppendTable(spark, f"{tmp_path}/output")
    subscription = Subscription(topic, Subject(()), f"{tmp_path}/checkpoint")
    for offset_expr in ("60000 + id", "2 * id", "id div 2", "-1 - id % 2"):
        select_exprs = f"'t' AS topic; 0 AS msg_partition; {offset_expr} AS msg_offset; X'00' AS msg_value"
        spark.range(60_000).selectExpr(*select_exprs.split(";")).write.mode(
            "append"
        ).parquet(f"{tmp_path}/topic")
        subscription.run(subscription.messages(), subscription.once_each(output.append))
    expected = {*range(60_000, 120_000), *range(0, 120_000, 2), *range(-2, 30_000)}
    assert sorted(output.read().toArrow()["msg_offset"].to_pylist()) == sorted(expected)
    assert SeenOffsets(spark, f"{tmp_path}/checkpoint/seen").table.read().count() == 5


def test_field_mapping_renames_or_omits_wire_fields(spark):
    fields = {"id": "int", "name": "string", "product_id": ["null", "string"]}
    field_mapping = {"product_id": "id", "product_name": "name", "category": None}
    subject = Subject((schema(1, fields),))
    encoded_df = encode_records(
        spark.createDataFrame([(7, "Lamp", "x")], list(field_mapping)),
        subject.with_names(field_mapping).latest,
    )
    (decoded,) = decode_to_latest_schema(
        encoded_df, subject.with_names(field_mapping), list(field_mapping)
    ).collect()
    assert decoded == (
        plain_avro.frame(1, fields, {"id": 7, "name": "Lamp"}),
        1,
        None,
        7,
        "Lamp",
        None,
    )
    with pytest.raises(ValueError, match="no field product_name, category"):
        decode_to_latest_schema(encoded_df, subject, list(field_mapping))
    with pytest.raises(ValueError, match="no field title"):
        subject.with_names({"product_name": "title"})
