"""Integration tests for the jobs and pipeline, using edge-case rows, empty tables and the sample documents."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from haulstream.llm import queries
from haulstream.llm.joins import salted_join
from haulstream.llm.storage import stage
from tests.llm.corpora import (
    replace_random_words,
    preserves_input_columns,
    make_edge_case_rows,
    prose,
    table,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.running import run_concurrently

JOBS = {name: job for name, job in vars(queries).items() if name.startswith("run_")} | {
    "pipeline": corpus_pipeline.run
}
BENCHMARK_ITEM = prose("item", 30)
# The addresses and the key are synthetic.
SENSITIVE_TEXT = f"é 10.0.0.1 a@b.example token={'0f' * 16} {prose('private', 300)}"
ROWS = [(n, prose(n, 200)) for n in range(10, 30)] + make_edge_case_rows()
ROWS += [
    (1, SENSITIVE_TEXT),
    (2, prose(2).upper()),
    (3, f"{prose(3)} {BENCHMARK_ITEM}"),
    (4, replace_random_words(ROWS[0][1], 2)),
    (40, ROWS[1][1]),
]


def write_input_tables(spark, folder, rows, items):
    docs_df = table(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    pq.write_table(docs_df.toArrow(), folder / "documents.parquet")
    texts = pa.array(items, pa.string())
    ids = pa.array(range(len(items)), pa.int64())
    pq.write_table(
        pa.table({"item_id": ids, "text": texts}), folder / "benchmark.parquet"
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": texts, "html": texts}),
        folder / "pages.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), ROWS, [BENCHMARK_ITEM]
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    empty_data_dir = write_input_tables(
        spark, tmp_path_factory.mktemp("no-corpus"), [], []
    )
    return run_concurrently(
        lambda name: JOBS[name](spark.newSession(), empty_data_dir).collect(), JOBS
    )


@pytest.fixture(scope="module")
def each_stage_alone(spark, folder):
    def run_stage(name):
        session = spark.newSession()
        if name == "all":
            return corpus_pipeline.run(session, folder).collect()
        docs_df = session.read.parquet(f"{folder}/documents.parquet")
        return dict(corpus_pipeline.STAGES)[name](session, docs_df, folder).collect()

    return run_concurrently(run_stage, ["all", *dict(corpus_pipeline.STAGES)])


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_empty_result(name, on_empty_tables):
    assert on_empty_tables[name].result() == []


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [2, 9000, 9001, 9002, None, 9005]),
        ("near_duplicates", [10, 40, 9004]),
        ("decontamination", [3]),
        ("pii", []),
        ("bpe", []),
        ("all", [2, 9000, 9001, 9002, None, 9005, 10, 40, 9004, 3]),
    ],
)
def test_each_stage_drops_only_expected_rows(each_stage_alone, name, dropped):
    rows = each_stage_alone[name].result()
    assert Counter(row.doc_id for row in rows) + Counter(dropped) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    if name in ("bpe", "all"):
        assert all(
            row.round_trips and row.n_tokens == len(row.token_ids) for row in rows
        )
    else:
        assert preserves_input_columns(rows)
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


def test_pipeline_tokenizes_redacted_text(each_stage_alone):
    pii_row, bpe_row, pipeline_row = (
        next(row for row in each_stage_alone[name].result() if row.doc_id == 1)
        for name in ("pii", "bpe", "all")
    )
    assert pii_row.text == SENSITIVE_TEXT.replace(
        "10.0.0.1 a@b.example", "[IP] [EMAIL]"
    )
    assert (
        bpe_row.token_ids != pipeline_row.token_ids
        and bpe_row.token_ids[-200:] == pipeline_row.token_ids[-200:]
    )


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_audit_columns_match_manually_computed_values(spark, folder, each_stage_alone):
    job_names = [
        "run_pii_spans",
        "run_secret_spans",
        "run_bpe_round_trip",
        "run_suffix_dedup",
    ]
    futures = run_concurrently(
        lambda name: JOBS[name](spark.newSession(), folder)
        .where("doc_id = 1")
        .collect(),
        job_names,
    )
    pii_spans = "email:11:22,ip:2:10"
    secret_spans = "assign:23:61,hex:29:61"
    token_ids = next(
        row.token_ids for row in each_stage_alone["bpe"].result() if row.doc_id == 1
    )
    assert [futures[name].result() for name in job_names] == [
        [(1, 1, 1, 0, 0, sha256(pii_spans), pii_spans)],
        [(1, 1, 0, 1, sha256(secret_spans), secret_spans)],
        [
            (
                1,
                len(token_ids),
                sha256(np.array(token_ids, "<u4")),
                sha256(SENSITIVE_TEXT),
            )
        ],
        [(1, len(SENSITIVE_TEXT) + 1, 0, 0, sha256(SENSITIVE_TEXT))],
    ]


def test_near_duplicate_groups_match_sql_on_sample_data(spark, small_data):
    columns, expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, small_data)
    actual_df = queries.run_near_duplicate_groups(spark, small_data)
    assert actual_df.columns == columns and any(
        doc_id != canonical_id for doc_id, _, canonical_id in expected
    )
    assert_same_rows(actual_df, expected)


def test_benchmark_leaks_match_sql_on_sample_data(spark, medium_data):
    columns, expected = run_sql(queries.BENCHMARK_LEAKS_SQL, medium_data)
    actual_df = queries.run_benchmark_leaks(spark, medium_data)
    assert actual_df.columns == columns and expected
    assert_same_rows(actual_df, expected)


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(20_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = stage(
        skewed_df.groupBy("key")
        .count()
        .selectExpr("key", "count AS load", "-key AS value")
        .coalesce(1)
    )
    select_exprs = "id", "key + value", "spark_partition_id()"
    joined = (
        salted_join(skewed_df, lookup_df, ["key"], ["id"])
        .selectExpr(*select_exprs)
        .collect()
    )
    assert sorted(row[:2] for row in joined) == [(n, 0) for n in range(20_000)]
    assert max(Counter(row[2] for row in joined).values()) < 0.15 * len(joined)
