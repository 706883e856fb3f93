"""Bayesian language identification for web pages, combining the text, declared language and URL.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | URL)

The first factor is a naive Bayes model of byte trigrams. The other two, declaration accuracy and each host's language
distribution, are estimated from pages in the crawl that are classified confidently by text alone. Priors are smoothed
hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards the whole crawl.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.llm.joins import salted_join
from haulstream.llm.rows import apply_text_udf, limit_arrow_batch_size
from haulstream.llm.spans import let
from haulstream.llm.storage import stage

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_CHUNK_BYTES = 1 << 16

# Country-code TLDs whose initial prior favours each language.
_COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "zh": "cn tw",
}
_HOST_PATTERN = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:\s]*)"
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)$"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
)
# Matches scripts, styles, navigation, footers, comments, tags and HTML entities.
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,8};"


@dataclass(frozen=True)
class TextModel:
    """The log-probability of each hashed trigram (rows) in each language (columns)."""

    languages: Sequence[str]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class FusionConfig:
    """Settings for combining the text model with declared-language and URL evidence."""

    # Minimum text-only probability of the top language for a page to count towards the priors.
    sure: float = 0.99
    # Weight of the parent level's prior, as a pseudo-count of pages.
    smoothing: float = 5.0
    # Prior accuracy of a language declaration or country-code TLD, before updating with crawl counts.
    assumed_accuracy: float = 0.9


def fit_text_model(docs: DataFrame, max_languages: int = 200) -> TextModel:
    """Fit a trigram model on the rows with non-null ``text`` and ``lang``.

    The model has 65,536 parameters per language regardless of corpus size, and every worker holds a copy. Raises
    ``ValueError`` for more than ``max_languages`` languages, since dropping some would misclassify their pages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        F.col("lang").cast("string"), F.lower("text").cast("binary").alias("data")
    ).dropna()
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"The documents have more than {max_languages} languages; raise max_languages to fit them all"
        )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_BUCKETS), np.int64)
        for batch in batches:
            for language, data in zip(batch["lang"].to_pylist(), batch["data"]):
                for buckets in _hash_trigrams(data.as_py()):
                    np.add.at(counts[languages.index(language)], buckets, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    partial_counts = labelled.where(F.col("lang").isin(languages)).mapInArrow(
        count_trigrams, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Interpolate with the uniform distribution so an unseen trigram has the same penalty in every language.
    probabilities = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / _NUM_BUCKETS
    )
    return TextModel(
        languages, np.ascontiguousarray(np.log(probabilities).T, np.float32)
    )


def identify_languages(
    pages: DataFrame, model: TextModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict the language of each page from its ``url`` and ``html``.

    Returns ``page_id``, ``host``, ``language`` and ``probability``, plus the evidence columns ``text_language`` (null
    unless the text-only prediction is confident) and ``declared_language``. Null, empty or unrecognised inputs
    contribute no evidence, so a page without any gets the crawl's most frequent language. Ties are broken by language
    name. Duplicate rows count as separate pages. A model with no languages yields null predictions.
    """
    languages = list(model.languages)
    language_names = F.lit(languages).cast("array<string>")
    evidence = stage(_extract_page_evidence(pages, model, config))
    votes = _to_vector(F.count_if(F.col("vote") == i) for i in range(len(languages)))

    hosts = stage(
        evidence.groupBy("host").agg(votes.alias("votes"), F.count("*").alias("load"))
    )
    with_priors = salted_join(
        evidence, _compute_host_priors(hosts, languages, config), ["host"], ["page_id"]
    )
    page_vote = F.transform(
        language_names, lambda _, i: F.col("vote").eqNullSafe(i).cast("double")
    )
    prior = _smooth_counts(
        _subtract_vectors(F.col("votes"), page_vote), F.col("prior"), config
    )

    # The likelihood table has one row per model language, so it is safe to broadcast.
    joined = with_priors.join(
        F.broadcast(_compute_declaration_likelihoods(evidence, languages, config)),
        "declared",
        "left",
    )
    declaration_likelihood = F.coalesce(
        "declaration", F.array_repeat(F.lit(1.0), len(languages))
    )
    context_scores = F.zip_with(
        prior, declaration_likelihood, lambda a, b: F.log(a * b)
    )
    scored = joined.withColumn(
        "posterior",
        _softmax(F.zip_with("text_scores", context_scores, lambda a, b: a + b)),
    )
    return scored.select(
        "page_id",
        F.nullif("host", F.lit("")).alias("host"),
        F.get(language_names, _argmax(F.col("posterior"))).alias("language"),
        F.array_max("posterior").alias("probability"),
        F.get(language_names, "vote").alias("text_language"),
        F.col("declared").alias("declared_language"),
    )


def _extract_page_evidence(
    pages: DataFrame, model: TextModel, config: FusionConfig
) -> DataFrame:
    limit_arrow_batch_size(pages.sparkSession)
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def compute_log_likelihoods(data: bytes) -> np.ndarray:
        scores = np.zeros(broadcast_log_probs.value.shape[1])
        for buckets in _hash_trigrams(data):
            scores += np.ones(
                len(buckets), np.float32
            ) @ broadcast_log_probs.value.take(buckets, axis=0)
        # Each byte appears in three overlapping trigrams; divide so it is counted once.
        return scores / 3

    html, url = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("html", "url")
    )
    clean_text = F.lower(
        F.trim(
            F.regexp_replace(
                F.regexp_replace(html, _BOILERPLATE_PATTERN, " "), r"[\s0-9]{2,}+", " "
            )
        )
    )
    declarations = [
        F.regexp_extract(html, pattern, 1) for pattern in _LANGUAGE_DECLARATION_PATTERNS
    ]
    scored = pages.select(
        "page_id",
        F.rtrim(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(".")).alias(
            "host"
        ),
        F.lower(F.get(F.array_remove(F.array(*declarations), ""), 0)).alias("declared"),
        apply_text_udf(compute_log_likelihoods, "array<double>", clean_text).alias(
            "text_scores"
        ),
    )
    vote = let(
        _softmax(F.col("text_scores")),
        lambda p: F.when(F.array_max(p) >= config.sure, _argmax(p)),
    )
    return scored.withColumn("vote", vote)


def _compute_host_priors(
    hosts: DataFrame, languages: Sequence[str], config: FusionConfig
) -> DataFrame:
    """Add each host's leave-one-out ``prior`` from the rest of its domain. No vote is double-counted across levels."""
    vote_sums = _to_vector(F.sum(F.col("votes")[i]) for i in range(len(languages)))
    hosts = hosts.withColumn(
        "domain",
        F.regexp_extract("host", rf"(?<![^.])(?:[^.]++\.)?{_DOMAIN_SUFFIX_PATTERN}", 0),
    )
    domains = stage(
        hosts.groupBy("domain").agg(
            vote_sums.alias("votes"), F.count("*").alias("load")
        )
    )
    domains = domains.withColumn("suffix", F.substring_index("domain", ".", -1))
    suffixes = stage(
        domains.groupBy("suffix").agg(
            vote_sums.alias("votes"), F.count("*").alias("load")
        )
    )

    global_votes = _to_vector(
        F.lit(count or 0.0)
        for count in suffixes.agg(vote_sums, F.count("*")).first()[0]
    )
    uniform = _to_vector(F.lit(1 / len(languages)) for _ in languages)
    global_prior = _smooth_counts(
        _subtract_vectors(global_votes, F.col("votes")), uniform, config
    )
    tld_prior = _to_vector(
        F.col("suffix").isin(_COUNTRY_SUFFIXES.get(name, "").split())
        for name in languages
    )
    tld_weight = config.assumed_accuracy * F.array_max(tld_prior)
    parents = suffixes.withColumn(
        "prior",
        F.zip_with(
            tld_prior, global_prior, lambda a, b: tld_weight * a + (1 - tld_weight) * b
        ),
    )

    for children, parent_key, child_key in (
        (domains, "suffix", "domain"),
        (hosts, "domain", "host"),
    ):
        parent_stats = parents.select(
            parent_key,
            "load",
            F.col("votes").alias("all_votes"),
            F.col("prior").alias("coarser"),
        )
        joined = salted_join(
            children.withColumnRenamed("load", "own_load"),
            parent_stats,
            [parent_key],
            [child_key],
        )
        prior = _smooth_counts(
            _subtract_vectors(F.col("all_votes"), F.col("votes")),
            F.col("coarser"),
            config,
        )
        parents = stage(
            joined.select(
                child_key,
                F.col("own_load").alias("load"),
                "votes",
                prior.alias("prior"),
            )
        )
    return parents


def _compute_declaration_likelihoods(
    evidence: DataFrame, languages: Sequence[str], config: FusionConfig
) -> DataFrame:
    """Estimate P(declared language | true language), as one ``declaration`` vector per ``declared`` language."""
    n_languages = len(languages)
    labelled = evidence.where(
        F.col("declared").isin(languages) & F.col("vote").isNotNull()
    )
    prior = np.eye(n_languages) * config.assumed_accuracy + (
        1 - config.assumed_accuracy
    ) / max(n_languages, 1)
    counts = config.smoothing * prior
    for declared, vote, n_pages in (
        labelled.groupBy("declared", "vote").count().collect()
    ):
        counts[languages.index(declared), vote] += n_pages
    table = pa.table(
        [
            pa.array(languages, pa.string()),
            pa.array((counts / counts.sum(axis=0)).tolist(), pa.list_(pa.float64())),
        ],
        names=["declared", "declaration"],
    )
    return evidence.sparkSession.createDataFrame(table)


def _hash_trigrams(data: bytes) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every byte trigram, in chunks."""
    for start in range(0, len(data) - 2, _CHUNK_BYTES):
        chunk = np.frombuffer(data[start : start + _CHUNK_BYTES + 2], np.uint8).astype(
            np.uint32
        )
        yield (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]) * np.uint32(
            0x9E3779B1
        ) >> (32 - _BUCKET_BITS)


def _to_vector(values: Iterator[Column]) -> Column:
    return F.array(*values).cast("array<double>")


def _subtract_vectors(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x - y)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(w: Column) -> Column:
        return let(
            F.aggregate(w, F.lit(0.0), lambda acc, x: acc + x),
            lambda total: F.transform(w, lambda x: x / total),
        )

    return let(weights, divide_by_sum)


def _smooth_counts(counts: Column, prior: Column, config: FusionConfig) -> Column:
    return _normalise(
        F.zip_with(
            counts,
            prior,
            lambda count, probability: count + config.smoothing * probability,
        )
    )


def _softmax(scores: Column) -> Column:
    return let(
        scores,
        lambda s: let(
            F.array_max(s),
            lambda max_score: _normalise(
                F.transform(s, lambda x: F.exp(x - max_score))
            ),
        ),
    )


def _argmax(values: Column) -> Column:
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
