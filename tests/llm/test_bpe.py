import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulstream.llm.bpe import (
    DEFAULT_TOKENIZER,
    BytePairModel,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from tests.llm.corpora import preserves_input_columns, make_edge_case_rows, prose, table

TEXTS = [
    "It's  they'll 12,345.6   \n\n x\t \x1c\x85 ",
    "a<|endoftext|> b <|endoftext|><|endoftext|> <|endoftext",
    "日本語のテキスト" * 200,
    "a" * 100_001,
    prose("unbroken", 3000).replace(" ", "").replace(".", ""),
    "x\U000323b0y࢏1",
    prose("long", 50_000, "fr"),
]


@pytest.fixture(scope="module")
def model():
    return BytePairModel()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def in_two_steps(docs, model):
    return decode_tokens(encode_texts(docs, model), model)


@pytest.mark.parametrize("round_trip", [in_two_steps, encode_and_decode])
def test_token_ids_match_reference_tokenizer_and_round_trip(
    spark, model, library, round_trip
):
    rows = [*enumerate(TEXTS), *make_edge_case_rows()]
    actual = round_trip(table(spark, rows), model).collect()
    assert len(actual) == len(rows) and preserves_input_columns(actual)
    for row in actual:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_round_trip_evaluates_udf_once_when_filtered(spark, model, capsys):
    result = encode_and_decode(table(spark, make_edge_case_rows()), model)
    result.where("size(token_ids) > 0 AND decoded = text").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert encode_and_decode(table(spark, []), model).collect() == []


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.text() | st.text("aeinrst", min_size=100, max_size=300) | st.text(" \n'sd1.")
    )
)
def test_encode_matches_reference_tokenizer_for_arbitrary_text(model, library, texts):
    assert model.encode(texts).to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_decode_handles_nulls_invalid_ids_and_partial_characters(spark, model, library):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [(None,), ([],), ([64, None, -1, 99_999, 65],), (partial_char_ids,)]
    decoded = decode_tokens(spark.createDataFrame(rows, "token_ids array<long>"), model)
    assert [row.decoded for row in decoded.collect()] == [
        "",
        "",
        "ab",
        library.decode(partial_char_ids),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
