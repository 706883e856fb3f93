"""Reference CSV parser built on Python's ``csv`` module."""

import csv
import io

from haulstream.functions.cells import MISSING_TOKENS


def parse(text: str) -> tuple[list[str], list[list[str]]]:
    """Return the header and records, renaming the ``Material Shipped`` column to ``material_shipped``."""
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *records = [row for row in csv.reader(lines) if row] or [[]]
    return [
        "material_shipped" if name == "Material Shipped" else name for name in header
    ], records


def map_cells_to_fields(header: list[str], record: list[str], fields) -> dict:
    """Map each field to its value, or None if missing. For duplicate column names, use the first occurrence."""
    cells = dict(reversed(list(zip(header, record))))
    return {
        name: None if cells.get(name, "") in MISSING_TOKENS else cells[name]
        for name in fields
    }


def to_export_rows(files: list[dict], fields, required_fields) -> list[dict]:
    """Return the structurally valid records, assigning ``row_id`` in file and record order."""
    parsed_files = [
        parse(file["csv_text"])
        for file in sorted(files, key=lambda file: file["file_id"])
    ]
    rows = [
        map_cells_to_fields(header, record, fields)
        for header, records in parsed_files
        for record in records
        if set(required_fields) <= set(header) and len(record) <= len(header)
    ]
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
