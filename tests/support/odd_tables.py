"""Small edge-case input tables with nulls, ties, duplicates, malformed data and boundary values.

All names, phone numbers and corrupt messages are synthetic test data.
"""

import csv
import io
import json
import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from haulstream.feeds import orders, products, trips
from tests.support import plain_avro

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
TIME = pa.timestamp("us")
PRICE = pa.decimal128(10, 2)
_FILE_COLUMNS = {"file_id": LONG, "file_name": TEXT, "csv_text": TEXT}
_MESSAGE_COLUMNS = {
    "msg_offset": LONG,
    "msg_partition": INT,
    "topic": TEXT,
    "msg_time": TIME,
    "msg_key": TEXT,
    "msg_value": pa.binary(),
}
_REGISTRY_COLUMNS = {"subject": TEXT, "version_no": INT, "entry_json": TEXT}
TABLE_COLUMNS = {
    "trips_raw": {
        "row_id": LONG,
        **dict.fromkeys([*trips.FIELDS, "dispatch_note"], TEXT),
    },
    "orders_raw": {"row_id": LONG, **dict.fromkeys(orders.FIELDS, TEXT)},
    "trip_files": _FILE_COLUMNS,
    "order_files": _FILE_COLUMNS,
    "trip_messages": _MESSAGE_COLUMNS,
    "order_messages": _MESSAGE_COLUMNS,
    "product_messages": _MESSAGE_COLUMNS,
    "products": {
        "product_id": LONG,
        "product_name": TEXT,
        "category": TEXT,
        "price": PRICE,
        "last_updated": TIME,
    },
    "price_updates": {
        "update_id": LONG,
        "product_id": LONG,
        "price": PRICE,
        "last_updated": TIME,
        "committed_at": TIME,
    },
    "new_products": {
        "request_id": LONG,
        "product_name": TEXT,
        "category": TEXT,
        "price": PRICE,
        "requested_at": TIME,
    },
    "rollout_messages": {**_MESSAGE_COLUMNS, "arrived_at": TIME},
    "schema_versions": _REGISTRY_COLUMNS,
    "late_schemas": _REGISTRY_COLUMNS,
    "group_offsets": {
        "commit_id": LONG,
        "group_name": TEXT,
        "topic": TEXT,
        "msg_partition": INT,
        "next_offset": LONG,
    },
}


def _get_trip_field_type(name):
    avro_type = "double" if name in trips.NUMERIC_COLUMNS else "string"
    return ["null", avro_type] if name in trips.OPTIONAL_FIELDS else avro_type


_TRIP_SCHEMA = {name: _get_trip_field_type(name) for name in trips.FIELDS}
_OLD_TRIP_SCHEMA = {"extra": "int", **_TRIP_SCHEMA, trips.DISTANCE: ["float", "null"]}
del _OLD_TRIP_SCHEMA["vehicletype"]
_PRODUCT_SCHEMA = dict(
    zip(products.FIELDS, ["long", "string", "string", "float", "string"])
)

# Maps topic -> schema ID -> fields, oldest version first.
SCHEMAS = {
    trips.TOPIC: {7: _OLD_TRIP_SCHEMA, 4_000_000_000: _TRIP_SCHEMA},
    orders.TOPIC: {
        21: dict.fromkeys(reversed(orders.FIELDS), "string"),
        20: dict.fromkeys(orders.FIELDS, "string"),
    },
    products.TOPIC: {
        30: {**_PRODUCT_SCHEMA, "product_id": "int", "extra": "boolean"},
        31: _PRODUCT_SCHEMA,
    },
}
# Trip schemas that are registered only after their first messages arrive.
LATE_SCHEMAS = {
    40: {**_TRIP_SCHEMA, "note": ["null", "string"]},
    41: dict(reversed(_TRIP_SCHEMA.items())),
}

# DST started in New York at 02:00 on this day; timezone-naive timestamps must be unaffected by the gap.
_BASE_DATE = datetime(2024, 3, 10)
_NULL_MARKERS = [None, "", "NULL", "NA", "#N/A N/A", "nan"]
_INVALID_TIMESTAMPS = [
    "2024-02-30",
    "2024-03-10 24:00:00",
    "2024-3-1",
    "2024-03-10 02:30",
    "2024-03-10\n",
    "0000-00-00 00:00:00",
]
_ALT_FORMAT_TIMESTAMPS = [
    "03/10/2024 02:30",
    " 2024/03/10 02:30:59",
    "20240310T023000 ",
    "02/30/2024 10:00",
    "3/10/2024 02:30",
]
_INVALID_NUMBERS = ["1d", "1,204", "12 km", "1e999", "Infinity", "٣", "0x10", "\t5"]
_SITES = {
    "Alder Depot": "12.97,77.59",
    "alder depot ": "12.97, 77.59",
    'Shed "B", Birch': "12.99,77.60",
    "Cedar Entrepôt": "-16.5,179.999",
    "Dateline Dock": "-16.5,-179.98",
    "Pole Yard": "89.999,10",
    "𝐄lm Gate": "28.6,77.2",
    "Ｆir Gate": "91,77.2",
}


def write_table(data_dir, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(TABLE_COLUMNS[name])),
        Path(data_dir) / f"{name}.parquet",
    )


def read_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_empty_tables(data_dir) -> str:
    """Write all input tables, populating only the schema registry tables."""
    registry_tables = {
        "schema_versions": [
            row
            for topic, versions in SCHEMAS.items()
            for row in make_registry_rows(topic, versions, 9)
        ],
        "late_schemas": make_registry_rows(trips.TOPIC, LATE_SCHEMAS, 11),
    }
    for name in TABLE_COLUMNS:
        write_table(data_dir, name, registry_tables.get(name, [])[::-1])
    return str(data_dir)


def make_registry_rows(topic: str, versions: dict, first_version: int) -> list[dict]:
    return [
        {
            "subject": f"{topic}-value",
            "version_no": version,
            "entry_json": json.dumps(
                {"id": schema_id, "schema": plain_avro.build_schema_json(fields)}
            ),
        }
        for version, (schema_id, fields) in enumerate(
            versions.items(), start=first_version
        )
    ]


def write_edge_case_tables(data_dir, seed: int = 1) -> str:
    """Write all input tables, each with up to a few hundred edge-case rows in arbitrary order."""
    rng = random.Random(seed)
    tables = {
        "trips_raw": _assign_random_ids(
            rng, "row_id", [_make_trip_cells(rng) for _ in range(400)]
        ),
        "orders_raw": _assign_random_ids(
            rng, "row_id", [_make_order_cells(rng, _NULL_MARKERS) for _ in range(200)]
        ),
        "trip_files": _assign_random_ids(
            rng,
            "file_id",
            _make_csv_files(rng, trips.FIELDS, lambda: _make_trip_cells(rng)),
        ),
        "order_files": _assign_random_ids(
            rng,
            "file_id",
            _make_csv_files(
                rng, orders.FIELDS, lambda: _make_order_cells(rng, _NULL_MARKERS)
            ),
        ),
        "trip_messages": _make_messages(
            rng, trips.TOPIC, lambda: _make_trip_record(rng)
        ),
        "order_messages": _make_messages(
            rng, orders.TOPIC, lambda: _make_order_cells(rng, ["UNKNOWN"] * 9 + [""])
        ),
        "product_messages": _make_messages(
            rng, products.TOPIC, lambda: _make_product_record(rng)
        ),
        "products": [
            _make_catalogue_row(rng, product_id) for product_id in range(1, 60, 2)
        ],
        "price_updates": _assign_random_ids(
            rng, "update_id", [_make_product_row(rng) for _ in range(120)]
        ),
        "new_products": _assign_random_ids(
            rng, "request_id", [_make_product_row(rng) for _ in range(30)]
        ),
        "group_offsets": _assign_random_ids(
            rng, "commit_id", [_commit(rng) for _ in range(30)]
        ),
    }
    write_empty_tables(data_dir)
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))
    write_table(data_dir, "rollout_messages", _make_rollout_messages(rng))
    return str(data_dir)


def _make_rollout_messages(rng):
    versions = SCHEMAS[trips.TOPIC] | LATE_SCHEMAS
    rows = _make_messages(
        rng, trips.TOPIC, lambda: _make_trip_record(rng) | {"note": None}, versions
    )
    for row in rows:
        row["arrived_at"] = row["msg_time"].replace(microsecond=0) + timedelta(
            minutes=rng.choice([0, 0, 30, 90, 3000])
        )
    return rows


def _assign_random_ids(rng, id_column, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return [
        {**row, id_column: row_id}
        for row, row_id in zip(rows, rng.sample(range(-(10**11), 10**12), len(rows)))
    ]


def _maybe_inject_edge_case(rng, value, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_timestamp(rng):
    return _BASE_DATE + timedelta(
        days=rng.choice([0, 0, 1, 3, 31, 62, 300]), minutes=30 * rng.randrange(12)
    )


def _format_timestamp(rng, timestamp):
    return _maybe_inject_edge_case(
        rng,
        str(timestamp),
        [
            timestamp.isoformat(),
            f" {timestamp}.25 ",
            f"{timestamp}.000001",
            str(timestamp.date()),
        ],
        0.2,
    )


def _make_trip_cells(rng):
    origin, destination = rng.choices(list(_SITES), [9, 1, 6, 2, 2, 1, 1, 1], k=2)
    start = _random_timestamp(rng)
    cells = {
        name: rng.choice(
            ["007", "x", 'a "b", c', "two\r\nlines\n", "back\\slash", " ", "UNKNOWN"]
        )
        for name in trips.FIELDS
    }
    cells |= {
        name: _format_timestamp(
            rng, start + timedelta(minutes=30 * rng.randrange(-1, 9))
        )
        for name in trips.TIMES
    }
    cells |= {
        "trip_start_date": _format_timestamp(rng, start),
        "bookingid": f"B{rng.randrange(150)}",
        "markettype": rng.choice(["Market", "Owned", "market", "Owned "]),
        "vehicle_no": _maybe_inject_edge_case(
            rng, f"V{rng.randrange(30)}", ["HIRED0000", "HIRED0000", "hired7"], 0.5
        ),
        "driver_mobileno": _maybe_inject_edge_case(
            rng, None, [f"000{rng.randrange(20)}"], 0.2
        ),
        "supplierid": rng.choice(["S1", "S1", "S2", "S3", "S4", "s1"]),
        "origin_location": origin,
        "destination_location": destination,
        "org_lat_lon": _maybe_inject_edge_case(
            rng, _SITES[origin], ["1 2", "1,2,3", "12.9,", "5"]
        ),
        "des_lat_lon": _SITES[destination],
        "ontime_flag": rng.choice(["G", "g", None, None]),
        "delay_flag": rng.choice(["R", "R", "R ", None]),
        trips.DISTANCE: rng.choice(
            [
                "250",
                " 249.5 ",
                ".5",
                "5.",
                "1e3",
                "+750",
                "250",
                "83.25",
                "0",
                "-0",
                "-12",
            ]
        ),
    }
    if rng.random() < 0.1:
        cells["origin_location"], cells["destination_location"] = rng.choice(
            [("Isle", "Isle"), ("Quay", "Pier")]
        )
    positions = [
        "12.98,77.6",
        "12.97,77.59",
        "-16.5,-179.999",
        "89.99,-170",
        "0,0",
        "-0.0,0.0",
        "0,77.5",
        "999,1",
        "40,40",
    ]
    cells["curr_lat"], cells["curr_lon"] = rng.choice(positions).split(",")
    cells["actual_eta"] = _maybe_inject_edge_case(
        rng, cells["actual_eta"], _NULL_MARKERS, 0.3
    )
    malformed_values = dict.fromkeys(
        trips.TIMES, _INVALID_TIMESTAMPS + _ALT_FORMAT_TIMESTAMPS
    ) | dict.fromkeys(trips.NUMERIC_COLUMNS, _INVALID_NUMBERS)
    return {
        name: _maybe_inject_edge_case(
            rng, cell, [*_NULL_MARKERS, "Unknown", *malformed_values.get(name, [])]
        )
        for name, cell in cells.items()
    }


def _make_trip_record(rng):
    cells = _make_trip_cells(rng)
    record = {
        name: "Unknown" if cell is None and name in trips.REQUIRED_FIELDS else cell
        for name, cell in cells.items()
    }
    coordinates = {
        name: rng.choice([0.0, 0.0, 12.5, 999.0]) for name in trips.COORDINATE_COLUMNS
    }
    return record | coordinates | {trips.DISTANCE: rng.choice([None, 0.1, 250.0, -3.0])}


def _make_uuid_string(rng, index):
    value = uuid.UUID(int=index * 0xABCDEF0123456789ABCDEF)
    formatted = rng.choice(
        [
            value.hex,
            str(value),
            value.urn,
            f"{{{str(value).upper()}}}",
            f"-{value.hex}--",
        ]
    )
    return _maybe_inject_edge_case(
        rng,
        formatted,
        [
            f"{value.hex} ",
            f"{value.hex}\n",
            value.hex[1:],
            f"{{{value.urn}}}",
            "UNKNOWN",
        ],
        0.05,
    )


def _make_order_cells(rng, null_markers):
    purchased_at = _random_timestamp(rng)
    timestamps = {
        name: purchased_at + timedelta(hours=rng.randrange(-6, 60))
        for name in orders.TIMESTAMP_COLUMNS
    }
    formatted = {
        name: _maybe_inject_edge_case(
            rng, _format_timestamp(rng, timestamp), null_markers, 0.4
        )
        for name, timestamp in timestamps.items()
    }
    formatted[orders.PURCHASED_AT] = _format_timestamp(rng, purchased_at)
    cells = {
        name: _maybe_inject_edge_case(
            rng, text, _INVALID_TIMESTAMPS + _ALT_FORMAT_TIMESTAMPS, 0.05
        )
        for name, text in formatted.items()
    }
    cells |= {
        "order_id": _make_uuid_string(rng, rng.randrange(70)),
        "customer_id": _make_uuid_string(rng, rng.choice([1, 1, 1, 2, 3, 4, 5])),
        "order_status": rng.choice(
            [
                "created",
                "created",
                "shipped",
                "delivered",
                "Delivered",
                "canceled",
                "UNKNOWN",
            ]
        ),
    }
    return {
        name: _maybe_inject_edge_case(rng, cell, null_markers, 0.02)
        for name, cell in cells.items()
    }


def _make_product_row(rng):
    committed_at = datetime(2024, 10, 1) + timedelta(
        days=rng.choice([0, 1, 5]), hours=rng.choice([0, 12, 23])
    )
    updated_at = committed_at - rng.choice(
        [timedelta(0), timedelta(hours=24), timedelta(hours=12, microseconds=-250_000)]
    )
    row = {
        "product_name": rng.choice(["Lamp", "", 'Pad "soft"\n', "Østrum \\ 灯", None]),
        "category": rng.choice(
            ["Electronics", "electronics", "Electronics ", "Maßband", "", None]
        ),
        "price": _maybe_inject_edge_case(
            rng,
            Decimal(
                rng.choice(["10.25", "11.25", "12.25", "12.75", "85.85", "500.00"])
            ),
            [None],
        ),
        "last_updated": updated_at,
    }
    return row | {
        "product_id": rng.choice([1, rng.randrange(70)]),
        "committed_at": committed_at,
        "requested_at": committed_at,
    }


def _make_catalogue_row(rng, product_id):
    updated_at = datetime(2024, 10, 1) + timedelta(
        seconds=rng.choice([-1, 0, 0.25, 3600])
    )
    return _make_product_row(rng) | {
        "product_id": product_id,
        "last_updated": _maybe_inject_edge_case(
            rng, updated_at, [None, _random_timestamp(rng)], 0.3
        ),
    }


def _make_product_record(rng):
    return {
        "product_id": rng.choice([1, 1, 3, 4, -(2**31), rng.randrange(20)]),
        "product_name": rng.choice(["Lamp", "", 'Pad "soft"\n']),
        "category": rng.choice(["Electronics", "Electronics", "Maßband"]),
        "price": rng.choice([10.25, 10.25, 12.25, 20.5, 30.75, 85.85, 0.0, -1.0]),
        "last_updated": _maybe_inject_edge_case(
            rng, _format_timestamp(rng, _random_timestamp(rng)), _INVALID_TIMESTAMPS
        ),
    }


def _make_messages(rng, topic, make_record, versions=None):
    rows, next_offsets = [], {0: 0, 1: 5, 11: 2**40}
    for _ in range(240):
        partition = rng.choice(list(next_offsets))
        schema_id, fields = rng.choice(list((versions or SCHEMAS[topic]).items()))
        value = plain_avro.frame(schema_id, fields, make_record() | {"extra": 1})
        wrong_subject_header = plain_avro.frame(
            30 if topic == trips.TOPIC else 7, {}, {}
        )
        corrupt_values = [
            None,
            b"",
            value[:4],
            b"\1" + value[1:],
            wrong_subject_header + value[5:],
            value[:-1],
            value[:5],
            value + b"tail",
        ]
        message = {
            "topic": topic,
            "msg_partition": partition,
            "msg_offset": next_offsets[partition],
        }
        rows.append(
            message
            | {
                "msg_time": _random_timestamp(rng)
                + _maybe_inject_edge_case(
                    rng, timedelta(0), [timedelta(microseconds=1)]
                ),
                "msg_key": rng.choice([None, "", "hot", f"k{rng.randrange(100)}"]),
                "msg_value": _maybe_inject_edge_case(
                    rng, value, [*corrupt_values, value[:-1] + b"\xff"], 0.15
                ),
            }
        )
        next_offsets[partition] += _maybe_inject_edge_case(rng, 1, [2, 7])
    return rows + rng.choices(rows, k=30)


def _commit(rng):
    return {
        "group_name": rng.choice(["loader", "loader", "Loader", "archiver"]),
        "topic": rng.choice([*SCHEMAS, "retired"]),
        "msg_partition": rng.choice([0, 1, 5]),
        "next_offset": rng.choice([0, 20, 50, 9999]),
    }


def _make_csv_files(rng, fields, make_cells):
    fields = list(fields)
    headers = [
        fields,
        fields,
        fields[::-1],
        ["note", *fields, "note", fields[0]],
        fields[1:],
        fields[:12] + fields[13:],
    ]
    csv_texts = ["", "\r\n\n", ",".join(fields)]
    for header in headers:
        buffer = io.StringIO()
        buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\n"]))
        rows = [
            [name.replace("material_shipped", "Material Shipped") for name in header]
        ]
        for _ in range(15):
            row = [make_cells().get(name, "n") for name in header]
            rows.append(
                _maybe_inject_edge_case(
                    rng, row, [row[:-1], row[:2], [*row, ""], [], [""]], 0.3
                )
            )
        for row in rows:
            line_ending = rng.choice(["\n", "\r\n"])
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
                row
            )
        csv_texts.append(
            _maybe_inject_edge_case(
                rng, buffer.getvalue(), [buffer.getvalue().rstrip("\r\n")], 0.5
            )
        )
    return [{"file_name": "export.csv", "csv_text": text} for text in csv_texts]
