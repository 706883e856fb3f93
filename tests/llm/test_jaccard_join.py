import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from haulstream.llm.count_tree import count_vector, find_candidate_pairs
from haulstream.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_sets,
)
from tests.llm.corpora import (
    replace_random_words,
    preserves_input_columns,
    make_edge_case_rows,
    prose,
    table,
)

JOIN = JaccardJoinConfig(shingle_words=3, threshold=0.9, sketch_bits=12)
NUMBERED_WORDS = [f"w{n}" for n in range(22)]


def corpus():
    texts = [prose(n) for n in range(12)]
    texts += [
        replace_random_words(texts[n], edits, n)
        for n in range(8)
        for edits in (1, 2, 3)
    ]
    texts += [texts[0], texts[0].upper(), texts[1].replace(" ", "\t\n")]
    # A large cluster with pairs above and below the threshold, and a transitive chain with dissimilar endpoints.
    texts += [replace_random_words(prose("flood", 150), n % 4, n) for n in range(70)]
    chain_words = prose("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    # 18 of 20 shingles is exactly at the threshold; 17 of 20 is below it.
    texts += [
        " ".join(NUMBERED_WORDS),
        " ".join(NUMBERED_WORDS[:20]),
        " ".join(NUMBERED_WORDS[3:]),
    ]
    texts += [
        "one",
        "ONE",
        "one two",
        "one  two",
        "two one",
        "É",
        "é",
        prose("long", 30_000),
    ]
    texts.append(replace_random_words(texts[-1], 200))
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        frozenset(zip(words, words[1:], words[2:]))
        if len(words) >= 3 or not words
        else frozenset([tuple(words)])
    )


def meets_jaccard_threshold(left, right):
    return bool(left) and 100 * len(left & right) >= 90 * len(left | right)


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return [
        (row[0], len(shingle_set), min(ids_by_label[label], default=None))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    ]


@pytest.mark.parametrize("cell_sets", [256, 3])
def test_groups_match_brute_force_regardless_of_cell_size(spark, cell_sets):
    actual = find_near_duplicate_groups(
        table(spark, corpus()), replace(JOIN, cell_sets=cell_sets)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(corpus()))


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rows = corpus()[: -len(make_edge_case_rows())]
    members_df, edges_df = find_similar_sets(
        table(spark, rows), replace(JOIN, cell_sets=8)
    )
    shingle_sets = {
        member.set_id: shingles(rows[member.doc_id][1])
        for member in members_df.collect()
    }
    assert len(shingle_sets) == len({shingles(text) for _, text in rows})
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    assert sorted(map(tuple, edges_df.collect())) == expected
    assert 0.9 in [similarity for _, _, similarity in expected]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = corpus()
    actual = drop_near_duplicates(table(spark, rows), JOIN).collect()
    expected = {
        row
        for row, (doc_id, _, canonical_id) in zip(rows, brute_force(rows))
        if doc_id == canonical_id
    }
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert preserves_input_columns(actual)


def test_count_tree_returns_exactly_the_pairs_within_similarity_bound():
    rng = np.random.default_rng(0)
    vectors = rng.poisson(rng.integers(1, 9, (40, 1)), (40, 64)).repeat(
        8, axis=0
    ) + rng.poisson(0.2, (320, 64))
    labels = np.arange(320) // 2
    actual = [
        sorted(pair) for pair in find_candidate_pairs(vectors, labels, Fraction(9, 10))
    ]
    expected = [
        [a, b]
        for a, b in combinations(range(320), 2)
        if labels[a] != labels[b]
        and 10 * np.minimum(vectors[a], vectors[b]).sum()
        >= 9 * np.maximum(vectors[a], vectors[b]).sum()
    ]
    assert sorted(actual) == expected and expected


def test_only_similar_large_sets_are_candidates_when_vector_lengths_differ():
    tokens = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    vectors = [
        count_vector(tokens[start:end])
        for start, end in [(0, 32_000), (0, 33_000), (50_000, 82_000)]
    ]
    assert len(vectors[0]) < len(vectors[1])
    assert list(find_candidate_pairs(vectors, np.arange(3), Fraction(4, 5))) == [(0, 1)]
