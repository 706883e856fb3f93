"""Find, format and mask text spans using only built-in Spark expressions.

Span offsets are zero-based code point indices with an exclusive end. Runtime is nearly linear in the text length,
regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 64
_BLOCK_CHARS = 1024


class SpanRule(NamedTuple):
    """A detection rule for one span kind: leftmost non-overlapping matches of ``pattern`` that satisfy ``accepts``."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column]

    def spans(self, text: Column) -> Column:
        """Return the ``kind``, ``start`` and ``end`` of each accepted match, in text order."""
        return label_spans(find_matches(text, self.pattern, self.accepts), self.kind)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in a logarithmic number of passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v) + 1).cast("int")), v, scan_step
        ),
    )


def find_matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return matches that satisfy ``predicate``, with ``value``, ``start``, ``end`` and ``before``/``after`` context.

    Spark does not report match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        end_offsets = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            lambda a, b: a + b,
        )
        matches = F.transform(
            end_offsets,
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )
        return F.filter(matches, lambda match: predicate(match["value"]))

    def locate_if_any_accepted(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.exists(values, predicate), matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_any_accepted)


def label_spans(matches: Column, kind: str) -> Column:
    """Convert an array of structs with ``start`` and ``end`` to spans of the given kind."""
    return F.transform(
        matches,
        lambda match: F.struct(
            F.lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        ),
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, preserving the order of ties."""
    return F.array_sort(spans, lambda a, b: a["start"] - b["start"])


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans are merged and use the first span's mask."""

    def apply_masks(sorted_spans: Column, max_ends: Column, blocks: Column) -> Column:
        # Indexing by code point scans from the start of the string, so extract substrings from short blocks.
        def slice_text(start: Column, end: Column) -> Column:
            first_block = F.floor(start / _BLOCK_CHARS)
            last_block = F.floor(end / _BLOCK_CHARS)
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return F.substr(block_text, start % _BLOCK_CHARS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        blocks_expr = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0
        )
        max_ends_expr = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            max_ends_expr,
            lambda max_ends: let(
                blocks_expr, lambda blocks: apply_masks(sorted_spans, max_ends, blocks)
            ),
        )

    return F.when(
        F.size(spans) > 0, let(sort_spans(spans), mask_sorted_spans)
    ).otherwise(text)
