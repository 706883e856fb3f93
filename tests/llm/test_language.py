import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstream.llm.language import fit_text_model, identify_languages
from haulstream.sources.datasets import read_table
from tests.llm.corpora import prose, table

PAGES_SCHEMA = "page_id long, url string, html string"


def html(text="", lang=None):
    lang_attr = f' lang="{lang}"' if lang else ""
    return f"<html{lang_attr}><script>var the = '</p> of the and';</script><nav>{prose(0)}</nav><p>{text}</p></html>"


CRAWL = [(f"https://big.example.com/{n}", html(prose(n), "en")) for n in range(80)]
CRAWL += [
    (f"http://Forum.Kiosk.example:80/{n}", html(prose(n, lang="de"), "de"))
    for n in range(20)
]
CRAWL += [
    (f"http://fr.kiosk.example/{n}", html(prose(n, lang="fr"), "fr")) for n in range(10)
]
CASES = {
    "text beats all else": (
        "https://big.example.com/x",
        html(prose("x", lang="fr"), "en"),
        "fr",
    ),
    "declaration": ("https://new.test/", html("", "FR-ca"), "fr"),
    "meta declaration": (
        None,
        '<meta content="de" http-equiv="Content-Language">',
        "de",
    ),
    "host": ("http://user@fr.kiosk.example/x", html(), "fr"),
    "domain": ("http://unseen.kiosk.example/", html(), "de"),
    "learnt suffix": ("http://another.example/", None, "de"),
    "country suffix": ("http://example.fr/", html("", "xx"), "fr"),
    "nothing": (None, None, "en"),
    "long and unclosed": (
        "no address",
        prose("long", 30_000, "de") + "<" * 50_000 + "<script>" * 20_000,
        "de",
    ),
}


@pytest.fixture(scope="module")
def identified(spark):
    train_rows = [
        (n, prose(("train", n), lang=lang), lang)
        for n in range(20)
        for lang in ("en", "de", "fr")
    ]
    model = fit_text_model(
        table(spark, [*train_rows, (None, None, "en"), (1, "text", None)])
    )
    rows = [(n, *page[:2]) for n, page in enumerate([*CASES.values(), *CRAWL])] + [
        (None, *CRAWL[0])
    ] * 2
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("host", "vote", "load")}
    )
    predictions = identify_languages(pages_df, model).collect()
    assert len(predictions) == len(rows) and all(
        1 / 3 <= row.probability <= 1 for row in predictions
    )
    return {row.page_id: row for row in predictions}


@pytest.mark.parametrize("case", CASES)
def test_strongest_available_signal_determines_language(identified, case):
    assert identified[list(CASES).index(case)].language == CASES[case][2]


def test_text_model_is_accurate_on_held_out_documents(spark, medium_data):
    docs_df = read_table(spark, medium_data, "documents")
    held_out_df = docs_df.where("doc_id % 2 = 1").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    predictions_df = identify_languages(
        held_out_df, fit_text_model(docs_df.where("doc_id % 2 = 0"))
    ).join(held_out_df, "page_id")
    assert (
        np.mean(
            [
                row.language == row.lang
                for row in predictions_df.select("language", "lang").collect()
            ]
        )
        > 0.97
    )


def test_exceeding_max_languages_raises_instead_of_truncating(spark):
    languages = [f"l{n:03d}" for n in range(201)]
    docs_df = table(
        spark, [(n, prose(n, 10), lang) for n, lang in enumerate([*languages, None])]
    )
    with pytest.raises(ValueError, match="more than 200 languages"):
        fit_text_model(docs_df)
    assert fit_text_model(docs_df, max_languages=201).languages == languages


def test_empty_model_predicts_null_language(spark):
    pages_df = spark.createDataFrame([(1, *CRAWL[0])], PAGES_SCHEMA)
    (row,) = identify_languages(pages_df, fit_text_model(table(spark, []))).collect()
    assert (row.language, row.probability) == (None, None)
