import json

import pytest

from haulstream import catalog, cli
from haulstream.feeds import trips
from haulstream.sources.datasets import table_path
from tests.support.odd_tables import SCHEMAS, read_rows, make_registry_rows, write_table


def written(output_dir):
    return [
        json.loads(line)
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_prints_job_result(spark, small_data, capsys):
    cli.main(["run", "fleet_efficiency", "--data", small_data])
    assert "Owned" in capsys.readouterr().out


def test_end_to_end_from_csv_to_report_lookup_and_live_table(
    spark, small_data, tmp_path
):
    (tmp_path / "source").mkdir()
    for file in read_rows(small_data, "trip_files"):
        renamed_csv = file["csv_text"].replace("bookingid_date", "Booked On", 1)
        (tmp_path / "source" / file["file_name"]).write_bytes(renamed_csv.encode())
    (tmp_path / "config").write_text(
        json.dumps({"headers": {"Booked On": "bookingid_date"}})
    )

    def build_path_args(**names):
        return [
            arg
            for option, name in names.items()
            for arg in (f"--{option}", f"{tmp_path}/{name}")
        ]

    topic_args = [
        "--schemas",
        table_path(small_data, "schema_versions"),
        *build_path_args(topic="topic"),
    ]
    cli.main(
        [
            "flow",
            "trips",
            *topic_args,
            *build_path_args(
                source="source", sink="store", state="flow", config="config"
            ),
        ]
    )
    cli.main(
        [
            "follow",
            "route_delays",
            *topic_args,
            *build_path_args(sink="live", state="follow"),
        ]
    )
    cli.main(
        [
            "report",
            "route_delay_intensity",
            "--format",
            "json",
            *build_path_args(store="store", out="routes"),
        ]
    )
    cli.main(
        [
            "lookup",
            "--status",
            "Delayed",
            "--format",
            "json",
            *build_path_args(store="store", out="delayed"),
        ]
    )
    cli.main(
        ["show", f"{tmp_path}/live", "--format", "json", *build_path_args(out="shown")]
    )

    routes, delayed_trips, live_routes = (
        written(tmp_path / name) for name in ("routes", "delayed", "shown")
    )
    assert set(routes[0]["route"]) == {"origin", "destination"}
    for report in (routes, live_routes):
        assert (
            sum(route["delayed_trips"] for route in report)
            == len({trip["doc_id"] for trip in delayed_trips})
            > 0
        )


def test_rate_limited_flow_with_field_mapping_supports_lookup_and_report(
    spark, tmp_path
):
    field_mapping = {
        "bookingid": "BookingID",
        "delay_flag": "delay",
        "driver_name": None,
    }
    *_, latest_schema = SCHEMAS[trips.TOPIC].values()
    fields = {
        field_mapping.get(name, name): avro_type
        for name, avro_type in latest_schema.items()
        if name != "driver_name"
    }
    write_table(
        tmp_path, "schema_versions", make_registry_rows(trips.TOPIC, {1: fields}, 1)
    )
    rows = [
        dict.fromkeys(trips.FIELDS, "1") | {"bookingid": booking_id, "delay_flag": "R"}
        for booking_id in "abc"
    ]
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "a.csv").write_text(
        "\n".join(map(",".join, [trips.FIELDS, *map(dict.values, rows)]))
    )
    (tmp_path / "config").write_text(
        json.dumps({"fields": field_mapping, "sink": {"path": f"{tmp_path}/store"}})
    )

    store_args = ["--connector", "orc", "--config", f"{tmp_path}/config"]
    path_args = [
        arg
        for name in ("source", "topic", "state")
        for arg in (f"--{name}", f"{tmp_path}/{name}")
    ]
    schema_args = ["--schemas", table_path(tmp_path, "schema_versions")]
    cli.main(
        ["flow", "trips", *schema_args, *path_args, *store_args, "--batch-limit", "2"]
    )
    cli.main(
        [
            "lookup",
            "--status",
            "Delayed",
            *store_args,
            "--format",
            "json",
            "--out",
            f"{tmp_path}/delayed",
        ]
    )
    cli.main(
        [
            "report",
            "supplier_stats",
            *store_args,
            "--format",
            "json",
            "--out",
            f"{tmp_path}/suppliers",
        ]
    )

    assert len(list((tmp_path / "topic").glob("batch-*"))) == 2
    assert {
        trip["bookingid"]: trip["driver_name"] for trip in written(tmp_path / "delayed")
    } == dict.fromkeys("abc")
    assert [
        supplier["delayed_count"] for supplier in written(tmp_path / "suppliers")
    ] == [3]
    with pytest.raises(ValueError, match="no field delay_flag"):
        cli.main(
            [
                "follow",
                "route_delays",
                *schema_args,
                *path_args[2:],
                "--sink",
                f"{tmp_path}/live",
            ]
        )


def test_bootstrapped_live_table_requires_history_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "follow",
                "supplier_totals",
                "--topic",
                "t",
                "--schemas",
                "s",
                "--state",
                "c",
                "--sink",
                "o",
            ]
        )
    assert "--history goes with" in capsys.readouterr().err
