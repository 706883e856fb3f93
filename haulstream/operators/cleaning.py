"""Column-level cleaning transformations. They require no shuffle and support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.functions.cells import MISSING_TOKENS, parse_number


class ValidationResult(NamedTuple):
    """Accepted and rejected rows from a validation. Rejected rows include a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring any that are not present."""
    return df.withColumnsRenamed(dict(column_mapping))


def project_schema(
    df: DataFrame, fields: Sequence[str], passthrough: Sequence[str | Column] = ()
) -> DataFrame:
    """Select only ``passthrough`` followed by ``fields``, in order. Missing fields become null string columns."""
    existing_columns = set(df.columns)
    return df.select(
        *passthrough,
        *[
            name if name in existing_columns else F.lit(None).cast("string").alias(name)
            for name in fields
        ],
    )


def stringify_codes(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast non-string columns, such as numeric codes, to string. Existing strings keep their leading zeros."""
    dtypes = dict(df.dtypes)
    casts = {
        name: F.col(name).cast("string") for name in columns if dtypes[name] != "string"
    }
    return df.withColumns(casts) if casts else df


def replace_tokens_with_null(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace values that exactly match one of ``tokens`` with null."""
    tokens_sql = ", ".join(
        "'" + token.replace("\\", "\\\\").replace("'", "\\'") + "'" for token in tokens
    )
    # A SQL string needs one JVM call per column rather than one per column and token, which matters for wide tables.
    return df.withColumns(
        {
            name: F.expr(f"if(`{name}` IN ({tokens_sql}), NULL, `{name}`)")
            for name in columns
        }
    )


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as doubles. Invalid values become null."""
    return df.withColumns({name: parse_number(F.col(name)) for name in columns})


def fill_required(df: DataFrame, columns: Iterable[str], placeholder: str) -> DataFrame:
    """Fill nulls with a placeholder in string columns that the wire schema requires."""
    return df.fillna(placeholder, list(columns))


def restore_nulls(df: DataFrame, columns: Iterable[str], placeholder: str) -> DataFrame:
    """Undo :func:`fill_required` by nulling exact placeholder matches. Missing and non-string columns are skipped."""
    dtypes = dict(df.dtypes)
    return replace_tokens_with_null(
        df, [name for name in columns if dtypes.get(name) == "string"], [placeholder]
    )


def first_null_column(columns: Iterable[str]) -> Column:
    """Return the name of the first null column, or null if all are populated."""
    return F.coalesce(
        *[F.when(F.isnull(name), name) for name in columns], F.lit(None).cast("string")
    )


def missing_field_reason(columns: Iterable[str]) -> Column:
    """Return ``missing:<field>`` for the first required column that is null."""
    return F.concat(F.lit("missing:"), first_null_column(columns))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)`` but block predicate pushdown, for columns that are expensive to compute.

    Spark would push a regular filter down to the scan and re-parse the text for every reference to such a column.
    Exploding a conditional single-element array returns the same rows and is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def split_rejects(df: DataFrame, reason: Column) -> ValidationResult:
    """Split rows into accepted (null ``reason``) and rejected. Every row appears in exactly one output."""
    return ValidationResult(
        df.where(reason.isNull()),
        df.where(reason.isNotNull()).withColumn("reason", reason),
    )
