"""Shared helpers for document DataFrames, which have an integer ``doc_id``, a ``text`` and any other columns.

Input columns are packed into a single ``row`` struct so their names cannot collide with intermediate columns. Only
an operator's result columns overwrite input columns of the same name.

Ids may be null or duplicated, so results are joined back on :data:`KEY_COLUMNS`: the id plus a hash of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

KEY_COLUMNS = ["id", "variant"]

# Sentinel for null ids, so that they sort last.
_MAX_ID = 2**63 - 1
_CHUNK_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def pack_rows(rows: DataFrame) -> DataFrame:
    """Pack all columns into a single ``row`` struct."""
    return rows.select(F.struct("*").alias("row"))


def keyed(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into ``row`` and add the non-null :data:`KEY_COLUMNS`, which order rows by id."""
    doc_id = F.col("row.doc_id").cast("long")
    variant = F.xxhash64(doc_id.isNull(), F.col("row.text").isNull(), row_text())
    return pack_rows(docs).select(
        "row", F.coalesce(doc_id, F.lit(_MAX_ID)).alias("id"), variant.alias("variant")
    )


def row_text() -> Column:
    """Return the text of a packed row, treating null as an empty string."""
    return F.coalesce(F.col("row.text").cast("string"), F.lit(""))


def unpack_rows(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the input columns. Each result replaces the column of the same name, or is appended if there is none."""
    input_names = rows.schema["row"].dataType.names
    # Compute the results in a separate projection, where no input column names are in scope.
    results_df = rows.select(
        "row", *[column.alias(name) for name, column in results.items()]
    )
    input_columns = [
        name.lower() if name.lower() in results else F.col("row")[name].alias(name)
        for name in input_names
    ]
    return results_df.select(
        *input_columns,
        *[name for name in results if name not in map(str.lower, input_names)],
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already configured, since a task holds several copies of each batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_chunk_slices(sizes: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of consecutive rows totaling about 1 MiB each."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def apply_text_udf(
    function: Callable[..., Any], result_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply ``function(utf8_bytes, *extra_columns)`` to each row in an Arrow UDF, deserializing batches in chunks."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(pc.binary_length(batch.field(0))):
                arguments = [column.to_pylist() for column in batch[chunk].flatten()]
                yield pa.array(list(map(function, *arguments)), arrow_type)

    argument_columns = [
        column.alias(f"argument_{i}")
        for i, column in enumerate([text.cast("binary"), *extra_columns])
    ]
    # Mark the UDF non-deterministic so that a filter on its result does not make Spark evaluate it twice.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(
        F.struct(*argument_columns)
    )
