"""Exact substring deduplication across a corpus using sharded suffix arrays.

A corpus-wide suffix array does not fit on one machine, so identical substrings are first co-located in one shard. Each
minimum-length window has an *anchor* (minimizer), its lowest-hash substring. Identical windows have identical anchors,
so a window with a unique anchor is unique. The remaining windows are extracted as candidate segments (``piece``) and
assigned their anchor's routing key (``route``). Segments are deduplicated and partitioned into shards by route, and
each shard's suffixes are sorted by external induced sorting. Adjacent suffixes with a long common prefix are repeats.

A skewed route that exceeds the shard size, such as a licence found in a third of all documents, is split by recursing
on its segments with longer anchors. The final anchor is the whole window, so shard size does not grow with the corpus.

A sort buffers all rows of its task. Before and after the shard step, only keys and offsets are therefore grouped,
while the text bytes are streamed through hash joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstream.llm.induced_sort import POSITION, PREFIX, sort_suffixes, with_previous
from haulstream.llm.joins import shuffle_hash_if_small, salted_join
from haulstream.llm.rows import (
    KEY_COLUMNS,
    keyed,
    apply_text_udf,
    row_text,
    unpack_rows,
    limit_arrow_batch_size,
)
from haulstream.llm.spans import let
from haulstream.llm.spill import PagePool, SpillQueue, Spool
from haulstream.llm.storage import qualify_path, stage, total
from haulstream.session import temporary_defaults
from haulstream.staging import shared_folder

# Texts are split into chunks with a fixed number of windows, which bounds the segment size.
_CHUNK_BITS = 13
_CHUNK_SIZE = 1 << _CHUNK_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ANCHORS_SCHEMA = (
    "anchor array<long>, first array<int>, last array<int>, places array<int>"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Parquet read batches are sized by row count, not bytes; Spark's default of 4,096 is too large for full texts.
_READ_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


@dataclass(frozen=True)
class SuffixDedupConfig:
    """Deduplication settings. ``min_bytes`` is the shortest repeat to remove; the rest only affect performance."""

    min_bytes: int = 400
    shard_bytes: int = 4 << 20
    # Per-task memory budget for a shard's arrays and queues; the excess spills to the shared folder.
    memory_bytes: int = 96 << 20


def remove_repeated_bytes(
    docs: DataFrame, config: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Add ``removed_spans`` (maximal runs of repeated UTF-8 bytes) and ``kept_bytes`` (the remainder) to ``docs``.

    A byte is repeated if it lies in a substring of length ``min_bytes`` that also occurs elsewhere in the same or
    another document. All occurrences are removed, and span boundaries may split a character. Each row is treated as a
    separate document regardless of id, so duplicate rows count as repeats of each other. Null text is treated as empty.
    """
    limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = keyed(docs)
    texts = keyed_docs.select(
        *KEY_COLUMNS, row_text().cast("binary").alias("data"), F.lit(1).alias("copies")
    )
    window_width = config.min_bytes
    anchor_widths = sorted(
        {max(window_width // 3, 1), window_width - window_width // 25, window_width}
    )
    with temporary_defaults(docs.sparkSession, _READ_SETTINGS):
        repeats = _find_repeated_spans(
            texts.where(F.length("data") >= window_width),
            anchor_widths,
            config,
            follow_documents=True,
        )
        spans = stage(
            repeats.groupBy(*KEY_COLUMNS).agg(
                F.flatten(F.collect_set("spans")).alias("spans")
            )
        )
    removal_col = apply_text_udf(
        _remove_spans,
        f"removed_spans {_SPANS_TYPE}, kept_bytes binary",
        row_text(),
        F.sort_array("spans"),
    )
    deduplicated = keyed_docs.join(
        shuffle_hash_if_small(spans, total(spans, F.size("spans"))), KEY_COLUMNS, "left"
    ).select("row", removal_col.alias("cut"))
    return unpack_rows(
        deduplicated,
        removed_spans=F.col("cut.removed_spans"),
        kept_bytes=F.col("cut.kept_bytes"),
    )


def _find_repeated_spans(
    texts: DataFrame,
    anchor_widths: Sequence[int],
    config: SuffixDedupConfig,
    follow_documents: bool = False,
) -> DataFrame:
    """Find repeated ``spans`` in ``texts`` (key, ``data``, ``copies``). May return multiple rows per key."""
    segments = stage(
        _extract_candidate_segments(
            texts, anchor_widths[0], config.min_bytes, follow_documents
        )
    )
    distinct_segments = stage(
        segments.groupBy("piece").agg(
            F.count("*").alias("load"),
            F.sum("copies").alias("copies"),
            *[F.min(name).alias(name) for name in ("route", "length", "number")],
        )
    )
    # A segment with multiple copies is repeated in full, so only routes with a single-copy segment need searching.
    routes = distinct_segments.groupBy("route").agg(
        F.count("*").alias("load"),
        F.sum("length").alias("size"),
        F.min("copies").alias("fewest"),
    )
    routes = stage(routes.where("fewest = 1"))
    candidate_keys = salted_join(
        distinct_segments.select("piece.*", "route", "number", "copies"),
        routes,
        ["route"],
        KEY_COLUMNS,
    )
    candidates = stage(
        segments.select("number", "data").join(
            shuffle_hash_if_small(candidate_keys, total(routes, "load")), "number"
        )
    )
    fits_in_shard = (F.col("size") <= config.shard_bytes) | F.lit(
        len(anchor_widths) == 1
    )

    full_span = F.array(F.struct(F.lit(0).alias("start"), F.col("length").alias("end")))
    repeats = distinct_segments.where("copies > 1").select(
        "piece.*", full_span.alias("spans")
    )
    repeats = repeats.union(
        _find_repeats_by_shard(
            candidates.where(fits_in_shard),
            total(routes.where(fits_in_shard), "size"),
            config,
        )
    )
    if not routes.where(~fits_in_shard).isEmpty():
        oversized = candidates.where(~fits_in_shard).select(
            *KEY_COLUMNS, "data", "copies"
        )
        repeats = repeats.union(
            _find_repeated_spans(oversized, anchor_widths[1:], config)
        )

    segment_spans = repeats.groupBy(F.struct(*KEY_COLUMNS).alias("piece")).agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )
    segment_spans = stage(
        segment_spans.join(distinct_segments.select("piece", "load"), "piece")
    )
    offset = F.col("offset")
    shifted_spans = F.transform(
        "spans",
        lambda span: F.struct(
            *[(span[field] + offset).alias(field) for field in ("start", "end")]
        ),
    )
    joined = salted_join(
        segments.select(*KEY_COLUMNS, "offset", "piece"),
        segment_spans,
        ["piece"],
        KEY_COLUMNS,
    )
    return joined.select(*KEY_COLUMNS, shifted_spans.alias("spans"))


def _extract_candidate_segments(
    texts: DataFrame, anchor_width: int, window_width: int, follow_documents: bool
) -> DataFrame:
    """Extract segments whose windows have non-unique anchors, as ``offset``, ``route``, ``data`` and ``piece`` (hash).

    Each segment also has a ``length`` and an id, ``number``, that is unique even across duplicate rows.

    With ``follow_documents``, an anchor's route is derived from one of the texts containing it. Most windows of
    near-duplicate texts then share a route and form a single segment instead of many overlapping ones.
    """

    def compute_text_anchors(data: bytes) -> dict:
        return _compute_anchors(data, anchor_width, window_width)

    anchors_col = apply_text_udf(compute_text_anchors, _ANCHORS_SCHEMA, F.col("data"))
    anchor_arrays = stage(
        texts.select(*KEY_COLUMNS, "copies", anchors_col.alias("found")).select(
            *KEY_COLUMNS, "copies", "found.*"
        )
    )
    anchors = anchor_arrays.select(
        *KEY_COLUMNS,
        "copies",
        F.inline(F.arrays_zip("anchor", "first", "last", "places")),
    )
    chunk_index = F.shiftright("first", _CHUNK_BITS)
    shared_anchors = anchors.groupBy("anchor").agg(
        F.count("*").alias("load"),
        F.sum(F.col("copies") * F.col("places")).alias("occurrences"),
        F.min(
            F.xxhash64(*KEY_COLUMNS, chunk_index) if follow_documents else "anchor"
        ).alias("route"),
    )
    shared_anchors = stage(shared_anchors.where("occurrences > 1").drop("occurrences"))
    routed_runs = salted_join(
        anchors.drop("copies", "places"),
        shared_anchors,
        ["anchor"],
        [*KEY_COLUMNS, "first"],
    )
    routed_runs = routed_runs.drop("anchor").distinct()

    # Merge consecutive runs with the same route into one segment if their byte ranges overlap or touch.
    chunk_window = Window.partitionBy(*KEY_COLUMNS, "slab").orderBy("first")
    continues_segment = (F.lag("route").over(chunk_window) == F.col("route")) & (
        F.col("first") - F.lag("last").over(chunk_window) <= window_width
    )
    segment_ranges = (
        routed_runs.withColumn("slab", chunk_index)
        .withColumn("stretch", F.count_if(~continues_segment).over(chunk_window))
        .groupBy(*KEY_COLUMNS, "slab", "stretch", "route")
        .agg(
            F.min("first").alias("offset"),
            (F.max("last") - F.min("first") + window_width).alias("length"),
        )
    )
    ranges_by_text = stage(
        segment_ranges.groupBy(*KEY_COLUMNS).agg(
            F.collect_list(F.struct("offset", "length", "route")).alias("cuts")
        )
    )

    def slice_segments(data):
        return F.transform(
            "cuts",
            lambda seg: seg.withField(
                "data", F.substr(data, seg["offset"] + 1, seg["length"])
            ),
        )

    texts_with_ranges = texts.join(
        shuffle_hash_if_small(ranges_by_text, total(ranges_by_text, F.size("cuts"))),
        KEY_COLUMNS,
    )
    segments = texts_with_ranges.select(
        *KEY_COLUMNS, "copies", F.inline(let(F.col("data"), slice_segments))
    )
    content_hash = F.struct(
        *[F.xxhash64(F.lit(name), "data").alias(name) for name in KEY_COLUMNS]
    )
    return segments.withColumns(
        {"piece": content_hash, "number": F.monotonically_increasing_id()}
    )


def _find_repeats_by_shard(
    segments: DataFrame, total_bytes: int, config: SuffixDedupConfig
) -> DataFrame:
    spark = segments.sparkSession
    spill_dir = qualify_path(spark, shared_folder(spark))

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with PagePool(spill_dir, config.memory_bytes) as pool:
            yield from find_shard_repeats(batches, config.min_bytes, pool)

    # Parallelize across all cores even for small inputs.
    num_shards = max(
        math.ceil(total_bytes / config.shard_bytes),
        min(spark.sparkContext.defaultParallelism, total_bytes // 100_000),
        1,
    )
    sharded = segments.select(
        *KEY_COLUMNS, "data", F.pmod(F.hash("route"), F.lit(num_shards)).alias("shard")
    )
    # Shards are few and expensive, so assign them round-robin; hash partitioning would skew the tasks.
    num_partitions = min(
        num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    repartitioned = sharded.repartitionById(num_partitions, "shard")
    return repartitioned.groupBy("shard").applyInArrow(
        process_shard, f"id long, variant long, spans {_SPANS_TYPE}"
    )


def find_shard_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int, pool: PagePool
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per run of repeated windows in a shard's ``data``, keyed by segment."""
    segment_metadata: list[np.ndarray] = []

    def iter_symbols() -> Iterator[np.ndarray]:
        # Terminate each segment with a unique separator so common prefixes cannot cross segment boundaries.
        separator = 256
        for batch in batches:
            segment_metadata.append(
                np.column_stack(
                    [batch["id"], batch["variant"], pc.binary_length(batch["data"])]
                )
            )
            for data in batch["data"]:
                separator += 1
                yield np.append(
                    np.frombuffer(data.as_py(), np.uint8) + np.int32(1),
                    np.int32(separator),
                )
        yield np.zeros(1, np.int32)

    repeat_positions = SpillQueue(pool)
    for suffixes, prev_suffixes in with_previous(
        sort_suffixes(Spool(pool, iter_symbols(), for_lookups=True), pool)
    ):
        is_match = suffixes[:, PREFIX] >= min_bytes
        is_first_match = is_match & (prev_suffixes[:, PREFIX] < min_bytes)
        positions = np.sort(
            np.append(
                suffixes[is_match, POSITION], prev_suffixes[is_first_match, POSITION]
            )
        )
        repeat_positions.push_sorted([positions[:, None]], len(positions))

    ids, variants, lengths = np.concatenate(segment_metadata).T
    segment_starts = np.cumsum(lengths + 1) - lengths - 1
    for block in repeat_positions.drain():
        window_starts = block[:, 0]
        run_breaks = np.flatnonzero(np.diff(window_starts) > 1)
        first, last = (
            window_starts[np.append(0, run_breaks + 1)],
            window_starts[np.append(run_breaks, -1)],
        )
        segment_indices = segment_starts.searchsorted(first, side="right") - 1
        bounds = [
            (position - segment_starts[segment_indices]).astype(np.int32)
            for position in (first, last + min_bytes)
        ]
        spans = pa.ListArray.from_arrays(
            np.arange(len(segment_indices) + 1),
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
        )
        yield pa.record_batch(
            {
                "id": ids[segment_indices],
                "variant": variants[segment_indices],
                "spans": spans,
            }
        )


def _compute_anchors(data: bytes, anchor_width: int, window_width: int) -> dict:
    """For each run of windows sharing an anchor, return its hash, first and last window, and occurrence count."""
    chunk_runs = []
    for offset in range(0, len(data) - window_width + 1, _CHUNK_SIZE):
        symbols = np.frombuffer(
            data[offset : offset + _CHUNK_SIZE + window_width - 1], np.uint8
        )
        hashes = _sliding_reduce(
            (symbols + np.uint64(1)) * _HASH_MULTIPLIER, anchor_width, _combine_hashes
        )
        # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
        position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        ranks = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_reduce(ranks, window_width - anchor_width + 1, np.minimum)
        minimizer_changes = np.flatnonzero(
            np.append(True, minimizers[1:] != minimizers[:-1])
        )
        anchors = hashes[minimizers[minimizer_changes] & position_mask].view(np.int64)
        anchor_changes = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        bounds = np.append(minimizer_changes, len(minimizers))[anchor_changes] + offset
        chunk_runs.append(
            [
                anchors[anchor_changes[:-1]],
                bounds[:-1],
                bounds[1:] - 1,
                anchor_changes[1:] - anchor_changes[:-1],
            ]
        )
    anchors, *run_fields = np.concatenate(chunk_runs, axis=1)
    return {"anchor": anchors} | dict(
        zip(("first", "last", "places"), np.array(run_fields, np.int32))
    )


def _sliding_reduce(values: np.ndarray, window_width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``window_width`` values by doubling; the last step may overlap."""
    covered = 1
    while covered < window_width:
        step = min(covered, window_width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> np.uint64(31)
    mixed ^= left
    mixed *= _HASH_MULTIPLIER
    mixed += right
    return mixed


def _remove_spans(data: bytes, spans: list[dict] | None) -> dict:
    merged_spans, kept_parts, prev_end = [], [], 0
    for span in spans or ():
        if not merged_spans or span["start"] > prev_end:
            kept_parts.append(data[prev_end : span["start"]])
            merged_spans.append(span)
        prev_end = merged_spans[-1]["end"] = max(prev_end, span["end"])
    return {
        "removed_spans": merged_spans,
        "kept_bytes": b"".join([*kept_parts, data[prev_end:]]),
    }
