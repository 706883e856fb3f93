import re
from collections import Counter

import duckdb
import pytest

from haulstream.llm.decontamination import drop_contaminated, find_leaks
from haulstream.llm.joins import BROADCAST_ROWS_SETTING
from haulstream.llm.queries import BENCHMARK_LEAKS_SQL
from haulstream.operators.lookup import BROADCAST_SETTING
from tests.llm.corpora import (
    replace_random_words,
    preserves_input_columns,
    make_edge_case_rows,
    prose,
    table,
)

BENCHMARK_ITEMS = [
    (n, prose(("item", n), num_words))
    for n, num_words in enumerate([5, 6, 14, 14, 30, 60, 200, 900])
]
BENCHMARK_ITEMS += [
    (20, None),
    (21, ""),
    (22, "too few words"),
    (None, prose("item without id", 20)),
    BENCHMARK_ITEMS[4],
]


def corpus():
    items = [text for _, text in BENCHMARK_ITEMS if text]
    texts = [
        f"{prose(n, num_words)} {item} {prose(-n, 9)}"
        for n, item in enumerate(items)
        for num_words in (0, 300, 6000)
    ]
    texts += [
        replace_random_words(item, edits, edits)
        for item in items[4:8]
        for edits in (1, 2, 4, 9, 25)
    ]
    # 12 of 14 words cover 8 of 10 shingles, exactly the containment threshold.
    texts += [" ".join(items[2].split()[:num_words]) for num_words in (11, 12)]
    texts += [
        items[5].upper().replace(" ", "!!\n"),
        " ".join(items),
        *map(prose, range(20)),
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, items[3]),
        (9003, items[3]),
        (0, texts[0]),
    ]


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, width):
    words = tokenize(text)
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force():
    for document in set(corpus()):
        for item_id, item in set(BENCHMARK_ITEMS):
            width = min(len(tokenize(item)), 5)
            item_shingles = shingles(item, width)
            doc_shingles = shingles(document[1], width)
            if width and 10 * len(item_shingles & doc_shingles) >= 8 * len(
                item_shingles
            ):
                yield document, item_id, len(item_shingles & doc_shingles), len(
                    item_shingles
                )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_leaks_match_brute_force_with_and_without_broadcasts(spark, broadcast_limit):
    session = spark.newSession()
    for conf_key in (BROADCAST_ROWS_SETTING, BROADCAST_SETTING):
        session.conf.set(conf_key, broadcast_limit)
    actual = find_leaks(table(session, corpus()), benchmark(session)).collect()
    assert Counter(tuple(row)[:4] for row in actual) == Counter(
        (doc[0], *rest) for doc, *rest in brute_force()
    )
    assert min(row.containment for row in actual) == 0.8


def test_drops_only_rows_with_contaminated_text(spark):
    contaminated = {document for document, *_ in brute_force()}
    clean_rows = drop_contaminated(table(spark, corpus()), benchmark(spark)).collect()
    assert Counter((row.doc_id, row.text) for row in clean_rows) == Counter(
        row for row in corpus() if row not in contaminated
    )
    assert preserves_input_columns(clean_rows)


def test_items_under_five_words_require_exact_match(spark):
    # The questions and documents are synthetic.
    question = "哪一条河流经过这座城市，它有多长"
    benchmark_df = benchmark(
        spark,
        list(
            enumerate(
                [
                    "Quorble",
                    "red kite",
                    "Who wrote Blue Harbour?",
                    f"{question}？",
                    "?!",
                ]
            )
        ),
    )
    cases = [
        ("quorble", [0]),
        ("A RED,\nkite and a red kite ask: who wrote blue harbour", [1, 2]),
        (f"问题：{question}？", [3]),
        (f"请问{question}呢", [3]),
        ("Quorbles, a bored kite, a kite red. Who wrote Blue Moon Harbour?!", []),
        (question[:-1], []),
        (question[1:], []),
    ]
    docs_df = table(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    expected = [
        (n, item_id, 1, 1, 1.0)
        for n, (_, leaked_ids) in enumerate(cases)
        for item_id in leaked_ids
    ]
    assert sorted(map(tuple, find_leaks(docs_df, benchmark_df).collect())) == expected
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == [4, 5, 6]
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow()).register(
            "benchmark", benchmark_df.toArrow()
        )
        assert sorted(connection.execute(BENCHMARK_LEAKS_SQL).fetchall()) == expected


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        table(spark, make_edge_case_rows()), benchmark(spark, [])
    ).isEmpty()
