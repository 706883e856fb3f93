"""Finding benchmark items inside documents. Built-in expressions only.

Jaccard similarity says little about a short item in a long document, so the measure is containment: the share of the
item's word shingles that the document has. Both sides are sketched by bottom-k MinHash and partitioned by size in
powers of two. A fixed k would hardly sample a short item in a long document; so, as in LSH Ensemble (Zhu and others,
2016), the search is tuned for each pair of partitions, from the document's upper and the item's lower bound. Pairs
whose sketches meet are verified on the shingles themselves.

An item too short for a shingle is one shingle of its own width, and is searched for exactly, without a sketch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.llm.joins import broadcast_if_small
from haulstream.llm.rows import KEY_COLUMNS, keyed, row_text
from haulstream.llm.spans import let
from haulstream.llm.storage import stage
from haulstream.operators.lookup import lookup_join

# In these scripts no space shows where a word ends, so a copy may start and end at any character.
_UNSPACED_SCRIPT_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


@dataclass(frozen=True)
class ContainmentConfig:
    """What counts as a leak, and how surely it is found."""

    shingle_words: int = 5
    threshold: float = 0.8
    # At most this chance that the sketches miss a pair at the threshold. Fuller copies are missed far more rarely.
    miss_rate: float = 1e-6

    def needed(self, item_size: Column) -> Column:
        """How many shingles of an item a document must have."""
        return F.greatest(F.ceil(self.threshold * item_size - 1e-9), F.lit(1))

    def sketch_size(self, document_partition: Column, item_partition: Column) -> Column:
        """A k so that the k lowest hashes of a document include one of those it shares with a contained item."""
        sampled_share = 1 - F.pow(
            self.miss_rate, 1 / self.needed(F.pow(2, item_partition))
        )
        return F.ceil(sampled_share * F.pow(2, document_partition + 1))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared``, ``n_item_shingles`` and ``containment`` of each item in a document.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, in lower case. An item shorter
    than a shingle counts as one, which a document has if it has all those words in a row. A text that is null or has
    no words matches nothing, on either side, and so does an empty table. Rows that repeat both id and text count
    once; null ids are reported as they are.
    """
    leaks = _find_keyed_leaks(keyed(docs), benchmark, search)
    containment = (F.col("n_shared") / F.col("n_item_shingles")).alias("containment")
    return leaks.select("doc_id", "item_id", "n_shared", "n_item_shingles", containment)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """The rows of ``docs`` in whose own text :func:`find_leaks` finds no item."""
    rows = keyed(docs)
    contaminated = stage(
        _find_keyed_leaks(rows, benchmark, search).select(*KEY_COLUMNS).distinct()
    )
    return rows.join(
        broadcast_if_small(contaminated, contaminated.count()), KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _find_keyed_leaks(
    rows: DataFrame, benchmark: DataFrame, search: ContainmentConfig
) -> DataFrame:
    texts = benchmark.select(
        "item_id", F.col("text").cast("string").alias("text")
    ).distinct()
    is_short = F.size(_words(F.col("text"))).between(1, search.shingle_words - 1)
    items = stage(
        texts.select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            _shingles(F.col("text"), search.shingle_words).alias("shingles"),
            _sorted_shingle_hashes(F.col("text"), search.shingle_words).alias("hashes"),
            F.when(is_short, _tokenize(F.col("text"))).alias("units"),
        )
    )
    shingled = items.where(F.size("shingles") > 0).drop("units")
    short = items.where(F.col("units").isNotNull())
    leaks = _verify_candidates(
        rows, shingled, _find_candidates(rows, shingled, search), search
    )
    return (
        leaks
        if short.isEmpty()
        else leaks.unionByName(_find_exact_matches(rows, short, search))
    )


def _find_exact_matches(
    rows: DataFrame, items: DataFrame, search: ContainmentConfig
) -> DataFrame:
    """The leaks of short items. One window of each is looked up among all of a document's, and hits are verified."""
    sized = items.withColumn(
        "width", F.least(F.size("units"), F.lit(search.shingle_words))
    )
    widths = [width for (width,) in sized.select("width").distinct().collect()]
    own_windows = F.coalesce(
        *[
            F.when(F.col("width") == n, _distinct_ngrams(F.col("units"), n, F.xxhash64))
            for n in widths
        ]
    )
    entry = F.struct("item", "item_id", _join_tokens(F.col("units")).alias("phrase"))
    index = stage(
        sized.select(F.array_min(own_windows).alias("hash"), entry.alias("entry"))
    )

    windows = let(
        _tokenize(row_text()),
        lambda units: F.concat(
            *[_distinct_ngrams(units, n, F.xxhash64) for n in widths]
        ),
    )
    hits = lookup_join(
        rows.select(*KEY_COLUMNS, F.explode(windows).alias("hash")), index, ["hash"]
    )
    candidates = stage(
        hits.groupBy(*KEY_COLUMNS).agg(F.collect_set("entry").alias("sought"))
    )

    found = let(
        _join_tokens(_tokenize(F.col("text"))),
        lambda text: F.filter("sought", lambda s: text.contains(s["phrase"])),
    )
    copies = (
        _get_candidate_texts(rows, candidates)
        .join(candidates, KEY_COLUMNS)
        .select(*KEY_COLUMNS, "doc_id", F.inline(found))
    )
    one = F.lit(1).cast("long")
    return copies.select(
        *KEY_COLUMNS,
        "doc_id",
        "item_id",
        one.alias("n_shared"),
        one.alias("n_item_shingles"),
    )


def _find_candidates(
    rows: DataFrame, items: DataFrame, search: ContainmentConfig
) -> DataFrame:
    """The key of each document with the ``items`` whose sketch meets its own."""
    size = F.size("hashes")
    partition = F.floor(F.log2(size))
    # The lowest shared hash comes after all the hashes that a leak may lack, at the latest.
    item_sketch = F.slice("hashes", 1, size - search.needed(size) + 1)
    index = stage(
        items.select(
            "item",
            partition.alias("item_partition"),
            F.explode(item_sketch).alias("hash"),
        )
    )
    smallest = F.lit(index.agg(F.min("item_partition")).first()[0] or 0)

    hashed = rows.select(
        *KEY_COLUMNS,
        F.explode(
            F.array(_sorted_shingle_hashes(row_text(), search.shingle_words))
        ).alias("hashes"),
    )
    sketch = F.slice(
        "hashes", 1, F.least(size, search.sketch_size(partition, smallest))
    )
    sized = hashed.withColumn("partition", partition)
    probes = sized.select(
        *KEY_COLUMNS, "partition", F.posexplode(sketch).alias("k", "hash")
    )
    hits = lookup_join(probes, index, ["hash"])
    within_sketch = F.col("k") < search.sketch_size(
        F.col("partition"), F.col("item_partition")
    )
    return stage(
        hits.where(within_sketch)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set("item").alias("items"))
    )


def _get_candidate_texts(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """The key, ``doc_id`` and ``text`` of each candidate document, once."""
    suspects = broadcast_if_small(candidates.select(*KEY_COLUMNS), candidates.count())
    texts = rows.join(suspects, KEY_COLUMNS).select(
        *KEY_COLUMNS, F.col("row.doc_id").alias("doc_id"), row_text().alias("text")
    )
    return texts.dropDuplicates(KEY_COLUMNS)


def _verify_candidates(
    rows: DataFrame, items: DataFrame, candidates: DataFrame, search: ContainmentConfig
) -> DataFrame:
    """Count the shingles, as strings, that each candidate pair shares. Only suspected documents are shuffled."""
    texts = _get_candidate_texts(rows, candidates)
    pairs = lookup_join(
        candidates.select(*KEY_COLUMNS, F.explode("items").alias("item")),
        items.drop("hashes"),
        ["item"],
    )
    sought = pairs.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("item_id", "shingles")).alias("sought")
    )

    def counted(absent: Column) -> Column:
        return F.transform(
            "sought",
            lambda item: F.struct(
                item["item_id"].alias("item_id"),
                F.size(F.array_except(item["shingles"], absent))
                .cast("long")
                .alias("n_shared"),
                F.size(item["shingles"]).cast("long").alias("n_item_shingles"),
            ),
        )

    lacking = F.array_except(
        F.flatten("sought.shingles"), _shingles(F.col("text"), search.shingle_words)
    )
    checked = texts.join(sought, KEY_COLUMNS).select(
        *KEY_COLUMNS, "doc_id", F.inline(let(lacking, counted))
    )
    return checked.where(F.col("n_shared") >= search.needed(F.col("n_item_shingles")))


def _distinct_ngrams(values: Column, width: int, combine) -> Column:
    """The distinct results of ``combine`` over every run of ``width`` values."""

    def slide(bound: Column) -> Column:
        starts = F.slice(bound, 1, F.greatest(F.size(bound) - width + 1, F.lit(0)))
        return F.array_distinct(
            F.transform(
                starts,
                lambda v, i: combine(v, *[bound[i + n] for n in range(1, width)]),
            )
        )

    return let(values, slide)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def _tokenize(text: Column) -> Column:
    """The words, with each character of an unspaced script on its own."""
    return _words(F.regexp_replace(text, _UNSPACED_SCRIPT_PATTERN, " $0 "))


def _join_tokens(units: Column) -> Column:
    """With a space around every unit, so that one phrase contains another only at their bounds."""
    return F.concat(F.lit(" "), F.array_join(units, " "), F.lit(" "))


def _shingles(text: Column, width: int) -> Column:
    return _distinct_ngrams(
        _words(text), width, lambda *words: F.concat_ws(" ", *words)
    )


def _sorted_shingle_hashes(text: Column, width: int) -> Column:
    return F.sort_array(_distinct_ngrams(_words(text), width, F.xxhash64))
