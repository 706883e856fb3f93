"""Read CSV files with schema drift, where headers differ between files.

Spark's CSV source applies one header to all files and exposes neither a record's position in its file nor its cell
count. This module therefore parses records and cells itself, using regular expressions in the JVM. Lines end in LF
or CRLF; a byte order mark and empty lines are skipped.

A cell that starts with a quote may contain commas, line breaks and escaped (doubled) quotes. Any other quote is
treated as a literal, as is an opening quote that is never closed. The same rules apply regardless of file size.

Files are ordered by ``file_id``, taken from a ``file_id=<n>`` path segment if present and from the modification
time otherwise. Ties are broken by path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from haulstream.operators.cleaning import replace_tokens_with_null
from haulstream.operators.lookup import lookup_join
from haulstream.operators.ordered import max_before, with_window_measures, running_sum
from haulstream.session import temporary_defaults
from haulstream.staging import materialize

# Files up to this size are parsed by a single task without a shuffle. Larger files are read in parallel splits.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Cost of opening a file, in bytes that could be parsed in the same time. Spark's 4 MB assumes much faster scans.
_OPEN_COST_BYTES = 256 * 1024

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# A cell is an optional quoted part followed by unquoted text. A record ends at the first line break outside quotes.
_CELL_PATTERN = rf'(?:"({_QUOTED_TEXT_PATTERN})")?+([^,]*+),'
_RECORD_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = (
    rf"(?!\r?(?:\n|\z)){_RECORD_CELL_PATTERN}(?:,{_RECORD_CELL_PATTERN})*+"
)
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
# Only an unescaped quote can close a quoted cell.
_UNESCAPED_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FILE_KEYS = ["file_path", "file_id"]


def unpack_files(archive_df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame of ``file_id`` and ``csv_text`` to a new directory, one file per row."""
    num_partitions = int(
        archive_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    archive_df.select("file_id", "csv_text").repartition(
        num_partitions, "file_id"
    ).write.partitionBy("file_id").text(output_dir)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core instead of Spark's default of one per file."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return temporary_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack more small files into each partition by lowering the open cost. The maximum partition size is unchanged."""
    return temporary_defaults(
        spark, {"spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES)}
    )


def scan_csv(
    spark: SparkSession,
    paths: str | list[str],
    fields: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read CSV files into one DataFrame of ``fields``, matched by exact header name or through ``aliases``.

    Missing fields and cells are null. Each row also has ``file_path``, ``file_id``, ``record_no``,
    ``overlong`` (more cells than the header), ``absent_fields`` (fields missing from its header) and
    ``source_position`` (its sort key across all files).
    """
    with limit_listing_parallelism(spark):
        files_df = _reader(spark).format("binaryFile").load(paths)
    # Metadata filters are evaluated against the file listing, so no tasks are launched for pruned files.
    is_large = F.col("_metadata.file_size") > whole_file_bytes
    small_files_df = files_df.where(~is_large).select(
        *_file_columns(), F.col("content").cast("string").alias("csv_text")
    )
    small_files_df = small_files_df.withColumn("file_position", _file_sort_key())
    records_df = split_records(small_files_df, fields, aliases).where(
        F.isnotnull("record_no")
    )
    if files_df.where(is_large).select("path").take(1):
        lines_df = _reader(spark).text(paths, lineSep="\n").where(is_large)
        records_df = records_df.unionByName(
            _assemble_records(lines_df, fields, aliases)
        )
    parsed_df = records_df.select(
        *_FILE_KEYS,
        "record_no",
        (F.size("cells") > F.size("header")).alias("overlong"),
        "absent_fields",
        F.concat("file_position", F.array("record_no")).alias("source_position"),
        *[get_field_value(index).alias(name) for index, name in enumerate(fields)],
    )
    return replace_tokens_with_null(parsed_df, fields)


def split_records(
    files_df: DataFrame, fields: Sequence[str], aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode each file's ``csv_text`` into rows with ``record_no`` (1-based), ``cells`` and the file's ``header``.

    A file with no records produces one row with null ``record_no`` and ``cells``.
    """
    lines = F.regexp_extract_all(
        _strip_bom(F.col("csv_text")), F.lit(_RECORD_PATTERN), 0
    )
    files_df = _with_header(
        files_df.withColumn("lines", lines).drop("csv_text"),
        F.get("lines", 0),
        fields,
        aliases,
    )
    file_cols = [name for name in files_df.columns if name != "lines"]
    records_df = files_df.select(
        *file_cols,
        F.posexplode_outer(F.slice("lines", 2, F.size("lines"))).alias("place", "line"),
    )
    return records_df.select(
        *file_cols,
        (F.col("place") + 1).cast("long").alias("record_no"),
        _split_cells(F.col("line")),
    )


def get_field_value(field_index: int) -> Column:
    """Return the text of the requested field at ``field_index``, or null if the header or record lacks it."""
    return F.get("cells", F.get("places", field_index))


def layout_error_reason(required_fields: Sequence[str]) -> Column:
    """Return the layout error for a :func:`scan_csv` row: ``absent:<field>``, ``overlong``, or null if valid."""
    missing_field = F.get(
        F.array_intersect(F.lit(list(required_fields)), "absent_fields"), 0
    )
    return F.coalesce(
        F.concat(F.lit("absent:"), missing_field), F.when(F.col("overlong"), "overlong")
    )


def _with_header(
    files_df: DataFrame,
    header_line: Column,
    fields: Sequence[str],
    aliases: Mapping[str, str] | None,
) -> DataFrame:
    """Parse the header once per file, adding its column names, each field's first index and the missing fields."""

    def resolve_alias(name: Column) -> Column:
        return F.coalesce(
            *[F.when(name == alias, field) for alias, field in (aliases or {}).items()],
            name,
        )

    expected_fields = F.lit(list(fields))
    field_indices = F.transform(
        expected_fields,
        lambda field: (F.array_position("header", field) - 1).cast("int"),
    )
    headers_df = files_df.withColumn(
        "header",
        F.coalesce(F.transform(_split_cells(header_line), resolve_alias), F.array()),
    )
    return headers_df.withColumns(
        {
            "places": field_indices,
            "absent_fields": F.array_except(expected_fields, "header"),
        }
    )


def _assemble_records(
    lines_df: DataFrame, fields: Sequence[str], aliases: Mapping[str, str] | None
) -> DataFrame:
    """Parse the lines of large files like :func:`split_records`, aggregating lines per record and never per file."""
    block_start = F.col("_metadata.file_block_start")
    row_id = F.monotonically_increasing_id()
    lines_df = materialize(
        lines_df.select(
            *_file_columns(), F.array(block_start, row_id).alias("place"), "value"
        )
    )
    flagged_df = materialize(
        _with_quote_state(lines_df).where(
            F.col("continues") | ~F.col("value").isin("", "\r")
        )
    )
    starts_record = (~F.col("continues")).cast("int")
    numbered_df = materialize(
        with_window_measures(
            flagged_df, _FILE_KEYS, ["place"], number=running_sum(starts_record)
        )
    )

    is_single_line = ~F.col("continues") & ~F.col("opens")
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))
    multiline_df = (
        numbered_df.where(~is_single_line)
        .groupBy(*_FILE_KEYS, "number")
        .agg(F.array_join(sorted_lines["value"], "\n"))
    )
    records_df = (
        numbered_df.where(is_single_line)
        .select(*_FILE_KEYS, "number", "value")
        .union(multiline_df)
    )

    line = F.regexp_replace("value", r"\r\z", "")
    headers_df = _with_header(
        records_df.where("number = 1"), line, fields, aliases
    ).drop("number", "value")
    headers_df = materialize(headers_df.withColumn("file_position", _file_sort_key()))
    return lookup_join(records_df.where("number > 1"), headers_df, _FILE_KEYS).select(
        *headers_df.columns,
        (F.col("number") - 1).alias("record_no"),
        _split_cells(line),
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add ``continues`` (the line starts inside quotes) and ``opens`` (it ends inside quotes if it starts outside).

    Each line preserves, toggles or unconditionally sets the quote state. The current state is therefore the last
    value set, combined with the parity of the toggles since. Lines that preserve the state are excluded from the count.
    """
    position = F.col("place")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    last_quote = F.max(
        F.when(F.col("value").rlike(_UNESCAPED_QUOTE_PATTERN), position)
    ).alias("last_quote")
    bounds_df = materialize(
        lines_df.groupBy(*_FILE_KEYS).agg(
            F.min(position).alias("first_line"), last_quote
        )
    )
    text = F.when(
        position == F.col("first_line"), _strip_bom(F.col("value"))
    ).otherwise(F.col("value"))
    has_later_quote = F.coalesce(position < F.col("last_quote"), F.lit(False))
    is_last_quote = position.eqNullSafe(F.col("last_quote"))
    lines_df = lookup_join(lines_df, bounds_df, _FILE_KEYS).select(
        *_FILE_KEYS,
        "place",
        text.alias("value"),
        (has_later_quote & text.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("opens"),
        (
            ~is_last_quote & F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN)
        ).alias("stays_open"),
    )

    transitions_df = materialize(lines_df.where(opens | ~stays_open).drop("value"))
    transitions_df = materialize(
        with_window_measures(
            transitions_df,
            _FILE_KEYS,
            ["place"],
            flips=running_sum((opens > stays_open).cast("int")),
        )
    )
    state_reset = F.when(
        opens == stays_open,
        F.struct("place", (opens.cast("int") - F.col("flips")).alias("shift")),
    )
    parity_offset = F.coalesce(state_reset["shift"], F.col("setting.shift"), F.lit(0))
    state = F.struct(
        "place", ((F.col("flips") + parity_offset) % 2 == 1).alias("is_open")
    ).alias("state")
    states_df = with_window_measures(
        transitions_df, _FILE_KEYS, ["place"], setting=max_before(state_reset)
    ).select(*_FILE_KEYS, "place", state)

    # Each state row sorts immediately after the line that produced it.
    combined_df = lines_df.drop("stays_open").unionByName(
        materialize(states_df), allowMissingColumns=True
    )
    filled_df = with_window_measures(
        combined_df, _FILE_KEYS, ["place", "state"], before=max_before(F.col("state"))
    )
    continues = F.coalesce("before.is_open", F.lit(False)).alias("continues")
    return filled_df.where(F.isnull("state")).select(
        *_FILE_KEYS, "place", "value", "opens", continues
    )


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _file_columns() -> list[Column]:
    path = F.col("_metadata.file_path")
    id_from_path = F.nullif(
        F.regexp_extract(path, r".*/file_id=(-?\d+)", 1), F.lit("")
    ).try_cast("long")
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    return [
        path.alias("file_path"),
        F.coalesce(id_from_path, modified_micros).alias("file_id"),
    ]


def _file_sort_key() -> Column:
    """Build an array that sorts by file id, then path. The path is packed seven bytes per long and terminated by -1."""
    hex_chunks = F.regexp_extract_all(F.hex("file_path"), F.lit(".{1,14}"), 0)
    encoded_path = F.transform(
        hex_chunks, lambda chunk: F.conv(F.rpad(chunk, 14, "0"), 16, 10).cast("long")
    )
    return F.concat(F.array("file_id"), encoded_path, F.array(F.lit(-1)))


def _strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def _split_cells(line: Column) -> Column:
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), group)
        for group in (1, 2)
    )
    cells = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )
    return (
        F.when(line.contains('"'), cells).otherwise(F.split(line, ",")).alias("cells")
    )
