import os
import random

import pytest

from haulstream.feeds import trips
from haulstream.plans.trips.ingest import run_trip_csv_scan, run_trip_file_validation
from haulstream.sources.csv_files import WHOLE_FILE_BYTES, scan_csv
from tests.support import plain_csv
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import read_rows
from tests.support.work_done import stages_run


def expected_scan_rows(files, fields):
    for file in files:
        header, records = plain_csv.parse(file["csv_text"])
        for record_no, record in enumerate(records, start=1):
            yield file["file_id"], record_no, len(record) > len(
                header
            ), *plain_csv.map_cells_to_fields(header, record, fields).values()


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_scan_matches_python_csv_reader(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        run_trip_csv_scan(spark, data_dir),
        expected_scan_rows(read_rows(data_dir, "trip_files"), trips.FIELDS),
    )


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_validation_matches_python_csv_reader(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for file in read_rows(data_dir, "trip_files"):
        header, records = plain_csv.parse(file["csv_text"])
        header_diffs = [
            set(trips.REQUIRED_FIELDS) - set(header),
            set(trips.OPTIONAL_FIELDS) - set(header),
            set(header) - set(trips.FIELDS),
        ]
        accepted = [
            row
            for row in plain_csv.to_export_rows(
                [file], trips.FIELDS, trips.REQUIRED_FIELDS
            )
            if row["trip_start_date"]
        ]
        length_diffs = [len(record) - len(header) for record in records]
        counts = (
            len(records),
            sum(n < 0 for n in length_diffs),
            sum(n > 0 for n in length_diffs),
            len(accepted),
        )
        expected.append(
            (
                file["file_id"],
                *[",".join(sorted(columns)) for columns in header_diffs],
                *counts,
            )
        )
    assert_same_rows(run_trip_file_validation(spark, data_dir), expected)


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 3000, 0])
def test_split_and_whole_file_reads_return_same_records(
    spark, odd_data, tmp_path, whole_file_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    session.conf.set("spark.haulstream.plainWindowRows", "20")
    # Synthetic file with quoting edge cases and a field that spans many input splits.
    edge_case_csv = 'bookingid,"vehicle_no"\r\n"x ""y"", z",""""\n",",",,"\n"a\n\n""b""\r\n",c\\\n \n,\n'
    edge_case_csv += '"' + "long, " * 9000 + '"'
    files = [
        *read_rows(odd_data, "trip_files"),
        {"file_id": 0, "csv_text": edge_case_csv},
    ]
    for file in files:
        (tmp_path / f"file_id={file['file_id']}.csv").write_bytes(
            file["csv_text"].encode()
        )
    df = scan_csv(
        session, str(tmp_path), trips.FIELDS, trips.HEADER_ALIASES, whole_file_bytes
    )
    assert_same_rows(
        df.drop("file_path", "absent_fields", "source_position"),
        expected_scan_rows(files, trips.FIELDS),
    )


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
def test_malformed_quotes_parse_identically_in_split_and_whole_file_reads(
    sliced_spark, tmp_path, whole_file_bytes
):
    # The malformed quoting is synthetic test data.
    rng = random.Random(0)
    lines = "".join(f"{i},x\n" for i in range(300))
    csv_bodies = [f'1,12" pipe\n{lines}', f'1,12" pipe\n{lines}2,3" nail\n{lines}']
    csv_bodies += [
        "".join(rng.choices(['"', '"', ",", "x", "\n", "\r\n"], k=60)) + 'x"'
        for _ in range(25)
    ]
    files = [
        {"file_id": file_id, "csv_text": f"a,b\n{body}"}
        for file_id, body in enumerate(csv_bodies)
    ]
    unclosed_quote_file = {"file_id": 99, "csv_text": 'a,b\n"1\n","never\n2,""\n3,x'}
    for file in [*files, unclosed_quote_file]:
        (tmp_path / f"file_id={file['file_id']}.csv").write_bytes(
            file["csv_text"].encode()
        )
    df = scan_csv(
        sliced_spark, str(tmp_path), ["a", "b"], whole_file_bytes=whole_file_bytes
    )
    literal_quote_rows = [
        (99, 1, False, "1\n", '"never'),
        (99, 2, False, "2", None),
        (99, 3, False, "3", "x"),
    ]
    expected = [*expected_scan_rows(files, ["a", "b"]), *literal_quote_rows]
    assert_same_rows(df.drop("file_path", "absent_fields", "source_position"), expected)


def test_file_size_check_runs_no_stages_for_small_files(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.csv").write_text("a\n1\n")
    with stages_run(spark) as stages:
        df = scan_csv(spark, str(tmp_path), ["a"], whole_file_bytes=4)
    assert stages == [] and df.count() == 3


def test_files_with_same_mtime_are_ordered_by_path(spark, tmp_path):
    names = [
        "part",
        "part-0",
        "part-1",
        "part-10",
        "part-2",
        "part-2-continued",
        "part-3",
    ]
    for name in names:
        (tmp_path / name).write_text(f"name\n{name}\n{name}\n")
        os.utime(tmp_path / name, (100, 100))
    rows = scan_csv(spark, str(tmp_path), ["name"]).orderBy("source_position").collect()
    assert [(row.name, row.record_no) for row in rows] == [
        (name, record_no) for name in names for record_no in (1, 2)
    ]
