"""Fuzzy name matching that uses blocking to avoid an all-pairs comparison.

The name and attribute tables grow with the input, and similar names compress so well that file size is a poor
estimate of in-memory size. They therefore use shuffle joins rather than broadcast joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.operators.graph import connected_components
from haulstream.operators.lookup import salted_join
from haulstream.staging import materialize, materialize_and_measure

# Accented Latin letters and their ASCII equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"

# Maximum edit distance, as a fraction of name length, when an attribute matches.
_CONFIRMED_MAX_EDIT_RATIO = 0.25

# Without a matching attribute, only accept a small typo of a long, much more frequent spelling.
_TYPO_MAX_EDITS = 2
_TYPO_MIN_LENGTH = 8
_TYPO_FREQUENCY_RATIO = 3

# N-gram length and maximum deleted substring length for blocking spellings that share an attribute value.
_SEGMENT_LENGTH = 4
_GAP_LENGTH = 4

# Each character generates several blocking keys, so file size is a poor estimate of the work per task.
_CHARS_PER_TASK = 100_000


def normalize_name(name: Column) -> Column:
    """Case-fold ``name`` and strip accents, spaces and punctuation. Return it unchanged if the result is empty."""
    unaccented = F.translate(F.lower(F.upper(name)), _ACCENTED, _UNACCENTED)
    normalized = F.regexp_replace(
        unaccented, r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}", ""
    )
    return F.when(normalized == "", name).otherwise(normalized)


def match_spellings(mentions: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each distinct ``name`` with its ``mention_count`` and its entity's most frequent ``standard_name``.

    ``attributes`` are string columns that identify the entity independently of its name, such as a code. A matching
    attribute confirms a fuzzy match. If attributes conflict and none match, even near-identical names stay separate.
    """
    counts = mentions.groupBy("name", *attributes).agg(F.count("*").alias("mentions"))
    counts = materialize(counts.withColumn("folded", normalize_name(F.col("name"))))
    clusters = connected_components(
        materialize(
            _link_variants(_most_frequent_attributes(counts, attributes), attributes)
        )
    )
    names = materialize(
        counts.groupBy("folded", "name")
        .agg(F.sum("mentions").alias("mention_count"))
        .join(
            clusters.withColumnRenamed("node", "folded").hint("merge"), "folded", "left"
        )
        .withColumn("component", F.coalesce("component", "folded"))
    )
    standard_name = F.min_by("name", F.struct(-F.col("mention_count"), "name")).alias(
        "standard_name"
    )
    standard_names = materialize(names.groupBy("component").agg(standard_name))
    return salted_join(names, standard_names, ["component"]).select(
        "name", "standard_name", "mention_count"
    )


def _most_frequent_attributes(
    counts: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the total ``mentions`` and the most frequent value of each attribute per normalized name."""
    spellings = counts.groupBy("folded").agg(F.sum("mentions").alias("mentions"))
    for attr in attributes:
        value_counts = (
            counts.where(F.isnotnull(attr))
            .groupBy("folded", attr)
            .agg(F.sum("mentions").alias("votes"))
        )
        most_frequent = value_counts.groupBy("folded").agg(
            F.max_by(attr, F.struct("votes", attr)).alias(attr)
        )
        spellings = spellings.join(most_frequent.hint("merge"), "folded", "left")
    return materialize(spellings)


def _blocks(name: Column, attributes: Sequence[str]) -> Column:
    """Build the hashed blocking keys for a name.

    Keys cover the name with at most one character deleted, and each attribute value. High-frequency values are also
    combined with each n-gram and deletion variant of the name.
    """
    positions = F.sequence(F.lit(1), F.length(name) + 1)

    def hash_deletion_variants(length: int) -> Column:
        return F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(name, F.lit(""), pos, length))
        )

    def build_attribute_keys(attr: str) -> Column:
        # The last n-gram is empty, which gives a key for the attribute value alone.
        ngrams = F.transform(
            positions,
            lambda pos: F.xxhash64(F.substr(name, pos, F.lit(_SEGMENT_LENGTH))),
        )
        subkeys = F.concat(
            ngrams,
            *[hash_deletion_variants(length) for length in range(1, _GAP_LENGTH + 1)],
        )
        subkeys = F.when(F.col(f"_crowded_{attr}"), subkeys).otherwise(
            F.array(F.xxhash64(F.lit("")))
        )
        block_keys = F.transform(
            subkeys, lambda subkey: F.xxhash64(F.lit(attr), attr, subkey)
        )
        return F.when(F.isnotnull(attr), block_keys).otherwise(F.array())

    return F.array_distinct(
        F.concat(hash_deletion_variants(1), *map(build_attribute_keys, attributes))
    )


def _block_members(spellings: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per spelling (``own``) and blocking key (``block``).

    An attribute value is high-frequency if more than two spellings share it. For other values, sub-blocks would
    only duplicate a single candidate pair.
    """
    flagged = spellings
    for attr in attributes:
        flag_col = f"_crowded_{attr}"
        frequent_values = (
            spellings.groupBy(attr)
            .agg((F.count(attr) > 2).alias(flag_col))
            .where(F.col(flag_col))
        )
        flagged = salted_join(
            flagged, materialize(frequent_values), [attr], "left", unjoined=spellings
        )
    flagged, total_chars = materialize_and_measure(flagged, F.sum(F.length("folded")))
    repartitioned = flagged.repartition(
        (total_chars or 0) // _CHARS_PER_TASK + 1, "folded"
    )
    member = F.struct("mentions", "folded", *attributes).alias("own")
    return repartitioned.select(
        member, F.explode(_blocks(F.col("folded"), attributes)).alias("block")
    )


def _link_variants(spellings: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Link each variant to its closest match among the more frequent spellings.

    A spelling is compared only with the leader (most frequent spelling) of each of its :func:`_blocks`, so cost is
    linear in block size. A spelling that does not match a large block's leader can still match in the sub-blocks.
    """
    members = _block_members(spellings, attributes)
    leaders = (
        members.groupBy("block")
        .agg(F.max("own").alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
    )

    member, leader = F.col("own"), F.col("leader")
    edit_distance = F.col("edits")
    leader_length = F.length(leader["folded"])
    attr_match = F.coalesce(
        reduce(or_, [member[attr] == leader[attr] for attr in attributes]), F.lit(False)
    )
    attr_conflict = F.coalesce(
        reduce(or_, [member[attr] != leader[attr] for attr in attributes]), F.lit(False)
    )
    is_confirmed = attr_match & (
        edit_distance <= F.greatest(F.lit(1), leader_length * _CONFIRMED_MAX_EDIT_RATIO)
    )
    is_typo = (
        ~attr_conflict
        & (edit_distance <= _TYPO_MAX_EDITS)
        & (leader_length >= _TYPO_MIN_LENGTH)
        & (member["mentions"] * _TYPO_FREQUENCY_RATIO <= leader["mentions"])
        & (
            F.regexp_replace(member["folded"], r"\D", "")
            == F.regexp_replace(leader["folded"], r"\D", "")
        )
    )
    # A name that leads many blocks is stored once on disk, so even small leader files can be too large to broadcast.
    return (
        salted_join(members, materialize(leaders), ["block"])
        .where(member["folded"] != leader["folded"])
        .withColumn("edits", F.levenshtein(member["folded"], leader["folded"]))
        .where(is_confirmed | is_typo)
        .groupBy(member["folded"].alias("source"))
        .agg(
            F.min_by(
                leader["folded"],
                F.struct(
                    ~attr_match, edit_distance, -leader["mentions"], leader["folded"]
                ),
            ).alias("target")
        )
    )
