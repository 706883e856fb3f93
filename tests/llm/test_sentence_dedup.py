import random
from collections import Counter

from haulstream.llm.sentence_dedup import SentenceDedupConfig, remove_repeated_sentences
from tests.llm.corpora import preserves_input_columns, make_edge_case_rows, prose, table


def brute_force(documents):
    """Yield the expected deduplication results. Assumes ten-word sentences, so every span is three sentences long."""
    first_occurrences = {}
    for doc_id, sentences in sorted(documents):
        removed = set()
        for start in range(len(sentences) - 2):
            first_doc_id, first_start = first_occurrences.setdefault(
                tuple(sentences[start : start + 3]), (doc_id, start)
            )
            removed |= set(range(start, start + 3)) - set(
                range(first_start, first_start + 3) if first_doc_id == doc_id else ()
            )
        yield doc_id, "".join(
            sentence for n, sentence in enumerate(sentences) if n not in removed
        ), len(removed)


def test_sentence_removal_matches_brute_force(spark):
    rng = random.Random(0)
    sentence_pool = [prose(n, 10) + " " for n in range(9)]
    documents = [
        (doc_id, rng.choices(sentence_pool, k=rng.randint(0, 12)))
        for doc_id in rng.sample(range(999), 150)
    ]
    documents += [(doc_id, sentence_pool[:4]) for doc_id in range(1000, 1100)]
    actual = remove_repeated_sentences(
        table(spark, [(n, "".join(sentences)) for n, sentences in documents])
    ).collect()
    assert sorted(
        (row.doc_id, row.text, row.n_removed_sentences) for row in actual
    ) == list(brute_force(documents))


def test_known_examples_and_edge_cases(spark):
    passage = prose("passage", 30)
    long_text = prose("long", 30_000)
    long_sentence = "Very " + "long and " * 15 + "done."
    cases = [
        (1, f"Hello. {passage} Yes. No. Maybe.", None),
        (
            2,
            f"Other start!\n{passage.upper().replace(' ', '  ')}\nOther end.",
            "Other start!\nOther end.",
        ),
        (3, "Yes. No. Maybe. Short spans go too.", "Short spans go too."),
        (8, "No. Maybe. Two short sentences are no span.", None),
        (4, f"{long_sentence} Between. {long_sentence}", f"{long_sentence} Between. "),
        (None, passage, ""),
        (5, long_text, None),
        (6, long_text, ""),
        (
            7,
            "这是一个很长的句子用来测试重复内容的删除功能。" * 6,
            "这是一个很长的句子用来测试重复内容的删除功能。" * 3,
        ),
        *[(*row, None) for row in make_edge_case_rows()],
    ]
    actual = remove_repeated_sentences(
        table(spark, [case[:2] for case in cases])
    ).collect()
    expected = [
        (n, text, 0) if deduped is None else (n, deduped, len(text) - len(deduped))
        for n, text, deduped in cases
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_removed_chars) for row in actual
    ) == Counter(expected)
    assert preserves_input_columns(actual)


def test_removes_only_complete_sentences_from_unaligned_duplicate_passage(spark):
    opening, closing = (
        " ".join(f"{stem}{n}" for n in range(17)) for stem in ("opening", "closing")
    )
    complete_sentences = "".join(f"{prose(n, 7)} " for n in range(3))
    passage = f"{opening}. {complete_sentences}{closing}"
    assert (len(passage.split()), len(complete_sentences.split())) == (55, 21)
    first_text = f"First comes {passage} and ends."
    second_text = f"Later comes {passage} once more."
    actual = remove_repeated_sentences(
        table(spark, [(1, first_text), (2, second_text)])
    ).collect()
    expected = [(1, first_text, 0), (2, second_text.replace(complete_sentences, ""), 3)]
    assert (
        sorted((row.doc_id, row.text, row.n_removed_sentences) for row in actual)
        == expected
    )


def test_sentence_splitting_is_lossless():
    text = '\n  "One 1.5 a.b." Two?!  Three\n\nfour...'
    assert SentenceDedupConfig().of(text)[0] == [
        '\n  "One 1.5 a.b." ',
        "Two?!  ",
        "Three\n\n",
        "four...",
    ]
