import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulstream.llm.induced_sort import POSITION, PREFIX, sort_suffixes
from haulstream.llm.joins import BROADCAST_ROWS_SETTING, shuffle_hash_if_small
from haulstream.llm.spill import PagePool, SpillQueue, Spool
from haulstream.llm.storage import stage
from haulstream.llm.suffix_dedup import SuffixDedupConfig, remove_repeated_bytes
from tests.llm.corpora import (
    replace_random_words,
    preserves_input_columns,
    make_edge_case_rows,
    prose,
    table,
)


def brute_force(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + min_bytes]
        for data in texts
        for start in range(len(data) - min_bytes + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if window_counts[data[start : start + min_bytes]] > 1:
                duplicate_mask[start : start + min_bytes] = True
        num_spans = sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask))
        yield doc_id, num_spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def corpus(min_bytes):
    passage = prose("passage", min_bytes)
    min_repeat = prose("exact", min_bytes)[:min_bytes]
    texts = [prose(n, min_bytes // 2) for n in range(6)]
    texts += [
        texts[0],
        texts[0],
        replace_random_words(texts[1], 1),
        replace_random_words(texts[2], 3),
        texts[3] + "|" + texts[3],
    ]
    texts += [
        f"{prose(100 + n, 20)} {passage[n : len(passage) - n]} {prose(200 + n, 20)}"
        for n in range(40)
    ]
    # Boundary cases: a repeat of exactly min_bytes, one a byte shorter, and one split across two documents.
    texts += [
        f"<{min_repeat}>",
        f"[{min_repeat}]",
        f"({min_repeat[1:]})",
        min_repeat[: min_bytes // 2],
        min_repeat[min_bytes // 2 :],
    ]
    texts += [
        "a" * min_bytes,
        "b" * (min_bytes + 1),
        "xy" * min_bytes,
        "z" * 20_000,
        "é" * min_bytes + "è",
        prose("long", 4000),
    ]
    return [
        *enumerate([*texts, replace_random_words(texts[-1], 5)]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixDedupConfig(),
        SuffixDedupConfig(min_bytes=50, shard_bytes=1500, memory_bytes=100_000),
    ],
)
def test_removal_matches_brute_force_with_and_without_shard_overflow(spark, dedup):
    rows = corpus(dedup.min_bytes)
    deduped_rows = remove_repeated_bytes(table(spark, rows), dedup).collect()
    actual = Counter(
        (row.doc_id, len(row.removed_spans), bytes(row.kept_bytes))
        for row in deduped_rows
    )
    assert actual == Counter(brute_force(rows, dedup.min_bytes))
    assert preserves_input_columns(deduped_rows)


def test_payload_is_sorted_only_for_sharding_and_duplicate_rows_share_spans(
    spark, monkeypatch, capsys
):
    staged_dfs = []

    def explain_and_stage(df):
        df.explain("formatted")
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr("haulstream.llm.suffix_dedup.stage", explain_and_stage)
    rows = [(n, f"{prose(n)} {prose('passage')}") for n in range(2)] + [
        (None, prose("copied"))
    ] * 200
    deduped_df = remove_repeated_bytes(table(spark, rows))
    deduped_df.explain("formatted")
    sort_inputs = re.findall(r"\) Sort\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    payload_sorts = [
        columns for columns in sort_inputs if re.search(r"\b(data|text|row)#", columns)
    ]
    assert len(payload_sorts) == 1 and "shard#" in payload_sorts[0]
    assert [len(row.spans) for row in staged_dfs[-1].collect()] == [1, 1, 1]
    actual = Counter(
        (row.doc_id, len(row.removed_spans), bytes(row.kept_bytes))
        for row in deduped_df.collect()
    )
    assert actual == Counter(brute_force(rows, 400))


@pytest.mark.parametrize(("own", "used"), [(None, "128"), ("7", "7")])
def test_uses_small_reader_batch_size_unless_session_overrides_it(
    spark, monkeypatch, own, used
):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = set()
    if own:
        session.conf.set(conf_key, own)

    def stub_stage(df):
        batch_sizes.add(session.conf.get(conf_key))
        return session.createDataFrame([], df.schema).limit(0)

    monkeypatch.setattr("haulstream.llm.suffix_dedup.stage", stub_stage)
    remove_repeated_bytes(table(session, []))
    assert batch_sizes == {used} and session.conf.get(conf_key, None) == own


@pytest.mark.parametrize(
    ("n_rows", "join"), [(40, "ShuffledHashJoin"), (41, "SortMergeJoin")]
)
def test_uses_shuffle_hash_join_only_for_small_partitions(spark, capsys, n_rows, join):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set(BROADCAST_ROWS_SETTING, 10)
    session.range(100).join(
        shuffle_hash_if_small(session.range(n_rows), n_rows), "id", "left"
    ).explain()
    assert join in capsys.readouterr().out


@settings(deadline=None, max_examples=150, database=None)
@given(
    runs=st.lists(
        st.tuples(st.integers(1, 4), st.sampled_from([1, 1, 1, 2, 3, 70])), max_size=30
    ),
    copies=st.integers(1, 4),
    memory=st.sampled_from([4000, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path_factory, runs, copies, memory):
    text = [symbol for symbol, length in runs for _ in range(length)] * copies + [0]
    with PagePool(str(tmp_path_factory.getbasetemp()), memory) as pool:
        actual = np.concatenate(
            list(sort_suffixes(Spool(pool, [np.array(text)]), pool))
        )
    suffixes = sorted((bytes(text[start:]) for start in range(len(text))), reverse=True)
    assert actual[:, POSITION].tolist() == [
        len(text) - len(suffix) for suffix in suffixes
    ]
    assert actual[1:, PREFIX].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_sort_spills_to_disk_when_shard_exceeds_memory(tmp_path):
    size, memory_bytes = 100_000, 400_000
    text = np.append(np.random.default_rng(0).integers(1, 3, size), 0)
    data = text.astype(np.uint8).tobytes()
    previous_prefix = b"\xff"
    count = 0
    tracemalloc.start()
    with PagePool(str(tmp_path), memory_bytes) as pool:
        for batch in sort_suffixes(Spool(pool, np.array_split(text, 100)), pool):
            prefixes = [
                previous_prefix,
                *(data[start : start + 64] for start in batch[:, POSITION].tolist()),
            ]
            assert prefixes == sorted(prefixes, reverse=True)
            previous_prefix, count = prefixes[-1], count + len(batch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == size + 1 and pool.bytes_written > 10 * memory_bytes
    assert peak_bytes < 4 * memory_bytes
    assert not list(tmp_path.iterdir())


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


def test_closing_pool_releases_memory_to_os(tmp_path):
    memory_bytes, live_allocations = 64 << 20, []
    with PagePool(str(tmp_path), memory_bytes) as pool:
        for page_index in range(1024):
            pool.add(np.ones(memory_bytes // 1024, np.uint8))
            # Interleave long-lived allocations with the pages so the allocator cannot trim the heap automatically.
            if page_index % 32 == 31:
                live_allocations.append(np.ones(memory_bytes // 1024, np.uint8))
        rss_before_close = get_rss_bytes()
    assert rss_before_close - get_rss_bytes() > 0.75 * memory_bytes


def test_spill_queue_preserves_insertion_order_for_equal_keys(tmp_path):
    rng, pushed = random.Random(0), []
    with PagePool(str(tmp_path), 2000) as pool:
        queue = SpillQueue(pool)
        for _ in range(60):
            rows = sorted(
                [rng.randrange(9), len(pushed) + n] for n in range(rng.randint(1, 40))
            )
            pushed += rows
            queue.push_sorted([np.array(rows)], len(rows))
        assert np.concatenate(list(queue.drain())).tolist() == sorted(pushed)
        assert pool.bytes_written
