"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping built on it.

1. Identical shingle sets are deduplicated, so later steps process each distinct set once.
2. Similar sets share one of their rarest shingles (prefix filtering). Sets that share a prefix shingle are assigned to
   a block keyed by their minimum node id. Small blocks are packed and large ones are sliced into bounded-size cells.
3. Within each cell, an R-tree over count vectors prunes nearly all pairs. Texts are then fetched only for sets that
   appear in a candidate pair, and those pairs are verified.
4. Slices of a large block are compared with each other last. Pairs already in the same connected component are
   skipped, so the cost of a large near-duplicate group is roughly linear in its size rather than quadratic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from haulstream.llm.count_tree import (
    count_vector,
    meets_jaccard_threshold,
    find_candidate_pairs,
)
from haulstream.llm.joins import broadcast_if_small, salted_join
from haulstream.llm.rows import (
    KEY_COLUMNS,
    keyed,
    apply_text_udf,
    row_text,
    limit_arrow_batch_size,
)
from haulstream.llm.storage import stage, total
from haulstream.operators.graph import connected_components

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The low bits of a shingle's hash store its length in bytes, capped at the largest value that fits.
_LENGTH_BITS = 6
_LENGTH_MASK = np.uint64(2**_LENGTH_BITS - 1)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the similarity join. The fields after ``threshold`` affect performance only."""

    shingle_words: int = 5
    threshold: float = 0.8
    # The shingle frequency sketch has 2**sketch_bits counters.
    sketch_bits: int = 20
    # Upper bounds on the average cell size; a cell that compares two slices holds twice as much.
    cell_sets: int = 256
    cell_shingles: int = 500_000

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingles(self, data: bytes) -> np.ndarray:
        """Return the sorted hashes of a text's distinct shingles."""
        words = data.lower().split()
        word_hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)
        word_lengths = np.fromiter(map(len, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        hashes, lengths = np.zeros((2, len(words) - max(width - 1, 0)), np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ hashes >> np.uint64(29)
            ) * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            lengths += word_lengths[offset : offset + len(hashes)]
        hashes = np.sort(hashes & ~_LENGTH_MASK | np.minimum(lengths, _LENGTH_MASK))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class SimilarSets(NamedTuple):
    """``members`` maps each document to its ``set_id``; ``links`` has ``source``, ``target`` and ``similarity``."""

    members: DataFrame
    links: DataFrame


def find_similar_sets(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> SimilarSets:
    """Return each similar pair of distinct shingle sets once. Documents with identical sets share a ``set_id``.

    The number of pairs is quadratic in group size; :func:`find_near_duplicate_groups` avoids enumerating them.
    """
    search = _SimilaritySearch(docs, config)
    blocks = search.blocks.withColumn("label", F.col("node"))
    cells = search.packed(blocks).union(search.tiles(blocks.where("slices > 1")))
    members = search.per_document(
        search.sets.select("digest", "load", F.col("node").alias("set_id"))
    )
    return SimilarSets(members, search.links(cells, spanning=False).distinct())


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace and only ASCII letters are lowercased. A text shorter than the shingle size yields
    one shingle. A null or blank text yields none and matches nothing. Every row is a separate document regardless of
    its id; ``component_id`` is null only if all ids in the group are null. Shingles are compared by a 64-bit hash.
    """
    search = _SimilaritySearch(docs, config)
    sets, groups = search.grouped_sets()
    first_ids = groups.select("label", "load", F.col("first.doc_id").alias("first_id"))
    members = sets.select("digest", F.col("load").alias("copies"), "label")
    labelled = salted_join(members, first_ids, ["label"], ["digest"])
    labelled_docs = search.per_document(
        stage(labelled.select("digest", F.col("copies").alias("load"), "first_id"))
    )
    return labelled_docs.select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_groups` group, plus all rows without words.

    Ties are broken by a hash of the text and then by the other columns, so exactly one of any duplicate rows is kept.
    """
    search = _SimilaritySearch(docs, config)
    canonical_keys = search.grouped_sets()[1].select("first.id", "first.variant")
    has_words = row_text().rlike(r"[^\x20\x09-\x0D]")
    canonical_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias(
        "row"
    )
    deduplicated = (
        search.rows.where(has_words)
        .groupBy(*KEY_COLUMNS)
        .agg(canonical_row)
        .join(canonical_keys.hint("merge"), KEY_COLUMNS, "left_semi")
    )
    return deduplicated.select("row.*").union(
        search.rows.where(~has_words).select("row.*")
    )


class _SimilaritySearch:
    """Staged tables for one similarity join: document ``profiles``, distinct ``sets`` and their ``blocks``."""

    def __init__(self, docs: DataFrame, config: JaccardJoinConfig):
        limit_arrow_batch_size(docs.sparkSession)
        self.join, self.rows = config, keyed(docs)
        self.profiles = stage(self._profiles())
        by_digest = self.profiles.where("n_shingles > 0").groupBy("digest")
        self.sets = stage(
            by_digest.agg(
                F.count("*").alias("load"),
                F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first"),
                *[
                    F.first(name).alias(name)
                    for name in ("n_shingles", "point", "prefix")
                ],
            ).withColumn("node", F.monotonically_increasing_id())
        )
        self.blocks = stage(self._blocks())

    def per_document(self, set_attributes: DataFrame) -> DataFrame:
        """Join per-set attributes back to the documents on ``digest``."""
        documents = self.profiles.select("doc_id", "n_shingles", "digest")
        joined = salted_join(
            documents.where("n_shingles > 0"), set_attributes, ["digest"], ["doc_id"]
        )
        return joined.unionByName(
            documents.where("n_shingles = 0"), allowMissingColumns=True
        ).drop("digest")

    def grouped_sets(self) -> tuple[DataFrame, DataFrame]:
        """Return the sets with their component ``label``, and each component's ``first`` document and set count."""
        blocks = self.blocks.withColumn("label", F.col("node"))
        large_blocks = blocks.where("slices > 1")
        # Two independent hash partitionings overlap enough to connect most of a large component.
        slice_ids = [
            _cell_id(
                "block", F.lit(-n), F.pmod(F.hash("node", "block", F.lit(n)), "slices")
            )
            for n in (1, 2)
        ]
        sliced = large_blocks.select(
            F.explode(F.array(*slice_ids)).alias("cell"), "node", "label"
        )
        components = connected_components(
            self.links(self.packed(blocks).union(sliced), spanning=True)
        )
        sets = _relabel_components(
            self.sets.withColumn("label", F.col("node")), components
        )
        if not large_blocks.isEmpty():
            extra_edges = self.links(
                self.tiles(stage(_relabel_components(large_blocks, components))),
                spanning=True,
            )
            if not extra_edges.isEmpty():
                merged = connected_components(
                    extra_edges.drop("similarity").union(components)
                )
                sets = _relabel_components(
                    self.sets.withColumn("label", F.col("node")), merged
                )
        sets = stage(sets.select("digest", "load", "first", "label"))
        return sets, stage(
            sets.groupBy("label").agg(
                F.count("*").alias("load"), F.min("first").alias("first")
            )
        )

    def packed(self, blocks: DataFrame) -> DataFrame:
        """Pack single-slice blocks into cells, returning ``cell``, ``node`` and ``label``."""
        small_blocks = blocks.where("slices = 1")
        cell = F.pmod(
            F.hash("block"), F.lit(math.ceil(total(small_blocks, "weight")) + 1)
        )
        return small_blocks.select(
            _cell_id(F.lit(-1), F.lit(0), cell).alias("cell"), "node", "label"
        )

    def tiles(self, blocks: DataFrame) -> DataFrame:
        """Build cells covering every pair in a block, except pairs where both have the block's dominant label."""
        label_stats = blocks.groupBy("block", "label").agg(
            F.count("*").alias("load"), F.sum("weight").alias("weight")
        )
        layout = label_stats.groupBy("block").agg(
            F.sum("load").alias("load"),
            F.max_by("label", "weight").alias("common"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("outer"),
            F.ceil(F.max("weight")).alias("inner"),
        )
        is_dominant = F.col("label") == F.col("common")
        node_hash = F.hash("node", "block")
        slice_id = F.when(
            is_dominant, F.col("outer") + F.pmod(node_hash, "inner")
        ).otherwise(F.pmod(node_hash, "outer"))
        paired_slices = F.sequence(
            F.lit(0),
            F.col("outer") + F.when(is_dominant, 0).otherwise(F.col("inner")) - 1,
        )
        assignments = salted_join(
            blocks, stage(layout.where(F.col("outer") > 0)), ["block"], ["node"]
        ).select(
            "block",
            "node",
            "label",
            slice_id.alias("own"),
            F.explode(paired_slices).alias("partner"),
        )
        cell = _cell_id(
            "block", F.least("own", "partner"), F.greatest("own", "partner")
        )
        return assignments.select(cell.alias("cell"), "node", "label")

    def links(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Return similarity edges between different labels per cell; if ``spanning``, only enough to connect them."""
        config = self.join

        def filter_candidates(cell: pa.Table) -> pa.Table:
            is_candidate = np.zeros(len(cell), bool)
            for a, b in find_candidate_pairs(
                _deserialize_count_vectors(cell), cell["label"].to_numpy(), config.ratio
            ):
                is_candidate[a] = is_candidate[b] = True
            return cell.filter(is_candidate)

        def verify_cell(cell: pa.Table) -> pa.Table:
            return _verify_candidate_pairs(cell, config, spanning)

        vectors = self.sets.select("node", "point", "first.id", "first.variant").hint(
            "merge"
        )
        members = cells.distinct().join(vectors, "node")
        candidates = stage(
            members.groupBy("cell").applyInArrow(filter_candidates, members.schema)
        )
        schema = "source long, target long, similarity double"
        if not (n_candidates := candidates.count()):
            return cells.sparkSession.createDataFrame([], schema)
        candidate_docs = self.rows.join(
            broadcast_if_small(candidates.select(*KEY_COLUMNS), n_candidates),
            KEY_COLUMNS,
            "left_semi",
        )
        texts = candidate_docs.select(
            *KEY_COLUMNS, row_text().cast("binary").alias("data")
        ).dropDuplicates(KEY_COLUMNS)
        return stage(
            candidates.hint("merge")
            .join(texts, KEY_COLUMNS)
            .groupBy("cell")
            .applyInArrow(verify_cell, schema)
        )

    def _profiles(self) -> DataFrame:
        config = self.join
        levels = self.rows.sparkSession.sparkContext.broadcast(self._frequency_levels())
        threshold = config.ratio

        def build_profile(data: bytes) -> dict:
            hashes = config.shingles(data)
            # Any fixed global shingle order is correct. Sorting rarest first, then longest, keeps blocks small.
            rank = levels.value[_sketch_indices(hashes, config)] << _LENGTH_BITS | (
                ~hashes & _LENGTH_MASK
            ).astype(np.uint16)
            prefix = np.argsort(rank, kind="stable")[
                : len(hashes) - math.ceil(threshold * len(hashes)) + 1
            ]
            return {
                "n_shingles": len(hashes),
                "digest": xxh3_128_digest(hashes.tobytes()),
                "point": _serialize_counts(
                    count_vector(hashes >> np.uint64(_LENGTH_BITS))
                ),
                "prefix": hashes[prefix].view(np.int64),
            }

        profile = apply_text_udf(
            build_profile,
            "n_shingles long, digest binary, point binary, prefix array<long>",
            row_text(),
        )
        return self.rows.select(
            *KEY_COLUMNS, "row.doc_id", profile.alias("profile")
        ).select(*KEY_COLUMNS, "doc_id", "profile.*")

    def _frequency_levels(self) -> np.ndarray:
        """Sketch shingle frequencies and return a level per counter: 0 if within noise, else log2 of its excess."""
        config = self.join
        n_counters = 2**self.join.sketch_bits

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_counters, np.int64)
            for batch in batches:
                for data in batch["data"]:
                    counts[_sketch_indices(config.shingles(data.as_py()), config)] += 1
            # Rare shingles add a similar baseline to every counter, so only shuffle counters above that noise floor.
            baseline = np.median(counts)
            heavy_indices = np.flatnonzero(
                counts > baseline + 3 * math.sqrt(baseline) + 1
            )
            yield pa.record_batch(
                {
                    "counter": heavy_indices,
                    "excess": counts[heavy_indices] - int(baseline),
                }
            )

        texts = self.rows.select(row_text().cast("binary").alias("data"))
        totals = (
            texts.mapInArrow(count_shingles, "counter long, excess long")
            .groupBy("counter")
            .agg(F.sum("excess").alias("n"))
        )
        heavy_hitters = totals.select(
            F.col("counter").cast("int"), F.log2("n").cast("byte").alias("level")
        ).toArrow()
        levels = np.zeros(n_counters, np.uint16)
        levels[heavy_hitters["counter"].to_numpy()] = heavy_hitters["level"].to_numpy()
        return levels

    def _blocks(self) -> DataFrame:
        """Return ``block``, ``node``, ``weight`` (fraction of cell capacity) and the block's number of ``slices``."""
        postings = self.sets.select("node", F.explode("prefix").alias("shingle"))
        shingle_blocks = postings.groupBy("shingle").agg(
            F.count("*").alias("load"), F.min("node").alias("block")
        )
        members = salted_join(
            postings, stage(shingle_blocks.where("load > 1")), ["shingle"], ["node"]
        )
        members = members.select("block", "node").distinct()
        weight = F.greatest(
            F.col("n_shingles") / self.join.cell_shingles,
            F.lit(1 / self.join.cell_sets),
        )
        members = stage(
            members.join(
                self.sets.select("node", F.least(weight, F.lit(0.5)).alias("weight")),
                "node",
            )
        )
        blocks = members.groupBy("block").agg(
            F.count("*").alias("load"), F.ceil(F.sum("weight")).alias("slices")
        )
        return salted_join(members, stage(blocks), ["block"], ["node"])


def _sketch_indices(hashes: np.ndarray, config: JaccardJoinConfig) -> np.ndarray:
    return (hashes >> np.uint64(64 - config.sketch_bits)).view(np.int64)


def _cell_id(*coordinates: Column | str) -> Column:
    """Hash coordinates into a cell id. Collisions are harmless: colliding cells are searched together."""
    return F.xxhash64(*coordinates)


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "node", "left")
        .withColumn("label", F.coalesce("component", "label"))
        .drop("component")
    )


def _serialize_counts(counts: np.ndarray) -> bytes:
    """Serialize counts using the smallest dtype that fits, prefixed with its one-character type code."""
    dtype = np.min_scalar_type(counts.max())
    return dtype.char.encode() + counts.astype(dtype).tobytes()


def _deserialize_count_vectors(cell: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(data, chr(data[0]), offset=1).astype(np.int32)
        for data in cell["point"].to_pylist()
    ]


def _verify_candidate_pairs(
    cell: pa.Table, config: JaccardJoinConfig, spanning: bool
) -> pa.Table:
    sets = [config.shingles(data.as_py()) for data in cell["data"]]
    nodes = cell["node"].to_pylist()
    labels = cell["label"].to_numpy().copy()
    threshold = config.ratio
    edges = []
    for a, b in find_candidate_pairs(
        _deserialize_count_vectors(cell), labels, threshold
    ):
        overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        size_sum = len(sets[a]) + len(sets[b])
        if meets_jaccard_threshold(overlap, size_sum, threshold):
            source, target = sorted((nodes[a], nodes[b]))
            edges.append(
                {
                    "source": source,
                    "target": target,
                    "similarity": overlap / (size_sum - overlap),
                }
            )
            if spanning:
                labels[labels == labels[b]] = labels[a]
    schema = pa.schema(
        {"source": pa.int64(), "target": pa.int64(), "similarity": pa.float64()}
    )
    return pa.Table.from_pylist(edges, schema)
