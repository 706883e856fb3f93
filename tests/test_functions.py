import json
import math
import random
import struct
import zlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from haulstream.functions import cells, geo, numbers, records, times
from haulstream.plans.orders.quality import REPAIR_FORMATS


@pytest.fixture(scope="module")
def evaluate(spark):
    """Apply a column function to values in a session time zone with DST, which must not affect the results."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")

    def apply(column_fn, values, data_type="string"):
        df = session.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return apply


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid = {"12.5": 12.5, ".5": 0.5, "5.": 5.0, " -1E3 ": -1000.0, "+007": 7.0}
    invalid = [
        None,
        "",
        ".",
        "far",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "1,204",
        "12 km",
        "1e999",
        "5\n",
        "\t5",
        "٣",
        "0x1p3",
    ]
    assert evaluate(cells.parse_number, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_parse_timestamp_accepts_only_valid_iso_timestamps(evaluate):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 03:00:00.25": datetime(2024, 1, 1, 3, 0, 0, 250_000),
    }
    invalid = [
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-1-1",
        "2024-01-01 03:00",
        "2024-01-01\n",
    ]
    invalid += [
        "2024-01-01T03:00:00Z",
        "2024-01-01 03:00:00.1234567",
        "2024-01-01 03:00:00.",
        "0000-00-00",
        "2024",
        None,
    ]
    assert evaluate(cells.parse_timestamp, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_parse_formatted_timestamp_requires_valid_zero_padded_input(evaluate):
    valid = ["03/10/2024 02:30", " 2024/03/10 02:30:00", "20240310T023000 "]
    invalid = [
        "3/10/2024 02:30",
        "02/30/2024 10:00",
        "20240310T240000",
        "2024/03/10 02:29:60",
        "2024-03-10",
        None,
    ]
    parsed = evaluate(
        lambda col: cells.parse_formatted_timestamp(col, REPAIR_FORMATS),
        valid + invalid,
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30)] * len(valid) + [None] * len(invalid)


def test_canonical_uuid_normalizes_supported_formats(evaluate):
    digits = "0123456789ABCDEF0123456789abcdef"
    canonical = "01234567-89ab-cdef-0123-456789abcdef"
    valid = [
        digits,
        canonical,
        f"urn:uuid:{canonical}",
        f"{{{digits}}}",
        f"urn:uuid:{{-{'-'.join(digits)}}}",
    ]
    invalid = [
        None,
        digits[1:],
        digits + "0",
        digits + " ",
        digits + "\n",
        "g" + digits[1:],
        f"{{urn:uuid:{digits}}}",
    ]
    assert evaluate(cells.canonical_uuid, valid + invalid) == [canonical] * len(
        valid
    ) + [None] * len(invalid)


def test_parse_point_accepts_only_valid_coordinates(evaluate):
    values = [
        "12.5, -77",
        "-90,180",
        "90.1,0",
        "0,181",
        "1 2",
        "1,2,3",
        "5",
        "5,",
        None,
    ]
    assert (
        evaluate(cells.parse_point, values)
        == [(12.5, -77.0), (-90.0, 180.0)] + [None] * 7
    )


def test_round_cents_matches_python_round_for_discounted_prices(spark):
    discounted = numbers.wire_price(F.col("id") / 100) * 0.9
    for cents, rounded in (
        spark.range(1, 60_000).select("id", numbers.round_cents(discounted)).collect()
    ):
        assert rounded == round(
            struct.unpack("f", struct.pack("f", cents / 100))[0] * 0.9, 2
        )


def test_round_cents_handles_near_ties_and_extremes(evaluate):
    rng = random.Random(0)
    ties = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 100
        for digits in range(1, 18)
        for _ in range(100)
    ]
    values = [
        value
        for tie in ties
        for value in (tie, math.nextafter(tie, 0), math.nextafter(tie, math.inf))
    ]
    values += [0.125, 0.375, 2.675, 1e-300, 1e300, math.inf]
    assert evaluate(numbers.round_cents, values, "double") == [
        round(value, 2) for value in values
    ]


def test_wire_price_has_float32_precision(evaluate):
    assert evaluate(numbers.wire_price, [85.85, None], "double") == [
        85.8499984741211,
        None,
    ]


def test_percentage_returns_zero_for_zero_denominator(evaluate):
    assert evaluate(
        lambda total: numbers.percentage(F.lit(1), total), [0, 3, None], "long"
    ) == [0.0, 1 / 3 * 100, None]


def test_timestamp_parts_and_conversions(evaluate):
    timestamps = [
        datetime(2024, 1, 1, 3),
        datetime(2024, 3, 10, 2, 30, 0, 250_000),
        datetime(9999, 12, 31, 0, 0, 0, 1),
    ]
    assert evaluate(times.order_hour, timestamps, "timestamp_ntz") == [3, 2, 0]
    assert evaluate(times.order_weekday, timestamps, "timestamp_ntz") == [
        "Monday",
        "Sunday",
        "Friday",
    ]
    assert evaluate(times.iso_timestamp, timestamps, "timestamp_ntz") == [
        ts.isoformat() for ts in timestamps
    ]
    micros = [(ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps]
    assert evaluate(times.epoch_micros, timestamps, "timestamp_ntz") == micros


def test_great_circle_distance_across_date_line_and_to_antipode(evaluate):
    start = cells.parse_point(F.lit("0,179.5"))
    distances_km = evaluate(
        lambda end: geo.great_circle_km(start, cells.parse_point(end)),
        ["0,-179.5", "0,-0.5", "0,179.5", "?"],
    )
    assert distances_km == [
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        0.0,
        None,
    ]


def test_key_partition_is_crc32_modulo_partition_count(evaluate):
    keys = ["", "Unknown", "Østrum 灯"]
    assert evaluate(lambda key: records.key_partition(key, 12), keys) == [
        zlib.crc32(key.encode()) % 12 for key in keys
    ]


def test_document_ids_are_unique_and_have_24_hex_digits(evaluate):
    ids = evaluate(
        lambda offset: records.document_id(F.lit("t"), F.lit(11), offset),
        [0, 1, 2**63 - 1, -1],
        "long",
    )
    assert len(set(ids)) == 4
    assert all(doc_id == f"{int(doc_id, 16):024x}" for doc_id in ids)


def test_record_json_preserves_nulls(evaluate):
    assert [
        json.loads(text) for text in evaluate(records.record_json, ['a"\n', None])
    ] == [
        {"value": 'a"\n'},
        {"value": None},
    ]
