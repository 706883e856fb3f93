"""Byte-level BPE encoding and decoding with the merges of a ``tokenizer.json`` file.

Each short word is stored as a row in two contiguous arrays: its token ids and the merge rank of each adjacent pair.
Each iteration finds the lowest-ranked pair in every row, merges it and recomputes the two neighbouring ranks. This is
vectorized over all distinct words in a batch that have the same number of tokens. The scan is quadratic in word length,
so the rare long words use a heap to apply the same merges. No shuffle is needed; the vocabulary is broadcast once.
"""

from __future__ import annotations

import heapq
import json
import os
import pickle
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from haulstream.llm.rows import (
    iter_chunk_slices,
    pack_rows,
    row_text,
    unpack_rows,
    limit_arrow_batch_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pattern that byte-level tokenizers use to split text into words before merging.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SHORT_WORD_BYTES = 128
# Sentinels: the token id that pads both ends of every row, and the rank of a pair that cannot be merged.
_EDGE, _NO_MERGE = -1, 2**32 - 1

_BatchFunction = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


class BytePairModel:
    """The vocabulary and merges of a byte-level BPE tokenizer."""

    def __init__(self, path: str | None = None):
        """Load a tokenizer file, defaulting to :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        _validate_tokenizer_spec(spec)
        self._vocabulary = vocabulary = spec["model"]["vocab"]
        self._byte_ids = np.array(
            [vocabulary[character] for character in _bytes_to_unicode()], np.int32
        )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        pair_to_id = {
            vocabulary[left] << 32 | vocabulary[right]: vocabulary[left + right]
            for left, right in merges
        }
        # Both are indexed by merge rank.
        self._pairs = pd.Index(list(pair_to_id), np.int64)
        self._merged_ids = np.fromiter(pair_to_id.values(), np.int32)
        self.added = {
            token["content"]: token["id"] for token in spec.get("added_tokens") or ()
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._too_new = _letters_unknown_to_tokenizers()

    def pieces(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        to_byte = {
            ord(character): byte for byte, character in enumerate(_bytes_to_unicode())
        }
        by_id = {
            token_id: token.translate(to_byte).encode("latin-1")
            for token, token_id in self._vocabulary.items()
        }
        by_id |= {token_id: token.encode() for token, token_id in self.added.items()}
        return pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
            pa.binary(),
        )

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text. If a pair repeats within a word, the leftmost is merged first."""
        words, offsets = [], [0]
        for text in texts:
            words += self._words(text)
            offsets.append(len(words))
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(tokens.offsets.take(offsets), tokens.values)

    def _words(self, text: str) -> list[str]:
        words: list[str] = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                words.append(part)
            elif part.isascii() or self._too_new.isdisjoint(part):
                words += _PRETOKENIZE_PATTERN.findall(part, concurrent=False)
            else:
                masked = "".join(
                    "?" if character in self._too_new else character
                    for character in part
                )
                words += (
                    part[a:b]
                    for a, b in pairwise(
                        accumulate(
                            map(len, _PRETOKENIZE_PATTERN.findall(masked)), initial=0
                        )
                    )
                )
        return words

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        is_added = pc.is_in(words, pa.array(list(self.added), pa.string())).to_numpy(
            zero_copy_only=False
        )
        unbatched = np.flatnonzero(is_added | (lengths > _SHORT_WORD_BYTES))
        ids = [
            [self.added[w]] if w in self.added else self._merge_by_heap(w)
            for w in words.take(unbatched).to_pylist()
        ]
        results = [
            (unbatched, pa.array(ids, pa.list_(pa.int32()))),
            *self._merge_by_scan(words, unbatched),
        ]
        indices, tokens = zip(*results)
        return pa.concat_arrays(tokens).take(np.argsort(np.concatenate(indices)))

    def _merge_by_scan(
        self, words: pa.StringArray, skipped: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Yield the indices and token ids of the words finished at each width. A word starts at its byte length."""
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        symbols = self._byte_ids[
            np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        ]
        lengths = np.diff(offsets)
        lengths[skipped] = 0
        indices = np.empty(0, np.int64)
        tokens = np.empty(0, np.int32)
        ranks = np.empty(0, np.uint32)
        for width in range(lengths.max(initial=0), 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            unmerged = np.full((len(new_indices), width + 2), _EDGE, np.int32)
            unmerged[:, 1:-1] = symbols[offsets[new_indices, None] + np.arange(width)]
            indices = np.append(indices, new_indices)
            tokens = np.append(tokens, unmerged).reshape(-1, width + 2)
            ranks = np.append(
                ranks, self._ranks(unmerged[:, :-1], unmerged[:, 1:])
            ).reshape(-1, width + 1)

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            final_ids = tokens[~can_merge, 1:-1].ravel()
            yield indices[~can_merge], pa.ListArray.from_arrays(
                np.arange(0, len(final_ids) + 1, width), final_ids
            )

            indices = indices[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(can_merge.sum())
            tokens = np.delete(
                tokens[can_merge], rows * (width + 2) + merge_pos + 1
            ).reshape(-1, width + 1)
            ranks = np.delete(ranks[can_merge], rows * (width + 1) + merge_pos).reshape(
                -1, width
            )
            tokens[rows, merge_pos] = self._merged_ids[min_ranks[can_merge]]
            for pos in (merge_pos - 1, merge_pos):
                ranks[rows, pos] = self._ranks(tokens[rows, pos], tokens[rows, pos + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).astype(np.uint32)

    def _merge_by_heap(self, word: str) -> list[int]:
        tokens = array("i", [*self._byte_ids[list(word.encode())], _EDGE])
        next_pos = array("i", range(1, len(tokens) + 1))
        prev_pos = array("i", range(-1, len(tokens) - 1))
        heap: list[int] = []

        def get_rank(pos: int) -> int:
            pair = tokens[pos] << 32 | tokens[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE

        def push_pair(pos: int) -> None:
            if pos >= 0 and (rank := get_rank(pos)) != _NO_MERGE:
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(len(tokens) - 1):
            push_pair(pos)
        while heap:
            queued_rank, pos = divmod(heapq.heappop(heap), 2**32)
            if queued_rank == get_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = (
                    self._merged_ids[queued_rank],
                    _EDGE,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [token for token in tokens if token != _EDGE]


def encode_texts(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Return ``docs`` with a ``token_ids`` column encoding the full ``text``, matching the tokenizers library.

    No special tokens are inserted, but any that appear in the text, such as an end-of-text marker, get their own id.
    Null or empty text gives an empty array. Rows are independent: duplicates are kept and document ids are ignored.
    """
    return unpack_rows(
        pack_rows(docs),
        token_ids=_apply_text_udf(
            _make_encoder(docs.sparkSession, model), "array<int>"
        ),
    )


def decode_tokens(df: DataFrame, model: BytePairModel) -> DataFrame:
    """Return ``df`` with a ``decoded`` column holding the text decoded from ``token_ids``.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = F.arrow_udf(_make_decoder(df.sparkSession, model), "string")
    return unpack_rows(
        pack_rows(df), decoded=decode_udf(F.col("row.token_ids").cast("array<int>"))
    )


def encode_and_decode(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Equivalent to :func:`encode_texts` then :func:`decode_tokens`, with one Python worker per task instead of two."""
    encode = _make_encoder(docs.sparkSession, model)
    decode = _make_decoder(docs.sparkSession, model)

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode(batches):
            decoded = pa.concat_arrays(list(decode(iter([ids]))))
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    result = pack_rows(docs).withColumn(
        "coded", _apply_text_udf(round_trip, "token_ids array<int>, decoded string")
    )
    return unpack_rows(
        result, token_ids=F.col("coded.token_ids"), decoded=F.col("coded.decoded")
    )


def _apply_text_udf(function: _BatchFunction, result_type: str) -> Column:
    """Apply an Arrow UDF to the text, marked non-deterministic so that a filter on the result does not run it twice."""
    return F.arrow_udf(function, result_type).asNondeterministic()(
        row_text().cast("binary")
    )


def _make_encoder(spark: SparkSession, model: BytePairModel) -> _BatchFunction:
    limit_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = pickle.loads(broadcast_model.value)
        for batch in batches:
            for chunk in iter_chunk_slices(pc.binary_length(batch)):
                yield local_model.encode(
                    data.decode(errors="replace") for data in batch[chunk].to_pylist()
                )

    return encode


def _make_decoder(spark: SparkSession, model: BytePairModel) -> _BatchFunction:
    limit_arrow_batch_size(spark)
    broadcast_pieces = spark.sparkContext.broadcast(model.pieces())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.concat_arrays([broadcast_pieces.value, pa.array([b""])])
        unknown_id = len(pieces) - 1
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0)
            for chunk in iter_chunk_slices(lengths):
                ids = batch[chunk].flatten().fill_null(unknown_id).to_numpy()
                token_bytes = pieces.take(
                    np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
                )
                offsets = pa.array(
                    accumulate(lengths[chunk].to_pylist(), initial=0), pa.int32()
                )
                joined = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, token_bytes), b""
                )
                yield pa.array(
                    [data.decode(errors="replace") for data in joined.to_pylist()],
                    pa.string(),
                )

    return decode


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in spec.get("added_tokens") or ():
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _bytes_to_unicode() -> list[str]:
    """Map bytes to their tokenizer file characters: visible Latin-1 bytes to themselves, the rest to U+0100 onward."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _letters_unknown_to_tokenizers() -> frozenset[str]:
    """Return letters and digits newer than the tokenizers library's Unicode version, which it splits as symbols."""
    all_chars = (
        np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    pattern = r"[\p{L}\p{N}]+"
    return frozenset(
        normalizers.Replace(Regex(pattern), "").normalize_str(
            "".join(regex.findall(pattern, all_chars))
        )
    )
