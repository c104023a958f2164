"""Tokenize documents and pack them into as few training sequences as possible.

Run `tokenize_and_split`, `pack_pieces` and `assemble_sequences` in that order. Only the histogram of piece lengths
is collected to the driver. The size of the resulting packing plan is bounded by the capacity, and each piece is
mapped to a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from snapferry.llm.cutting_stock import Plan, plan_sequences
from snapferry.llm.tasks import (
    map_blocks,
    sizes_to_offsets,
    concat_ranges,
    sanitize_text,
    ship_package,
)
from snapferry.llm.words import (
    WordCache,
    Words,
    strings_to_bytes,
    concat_lists,
    bytes_to_strings,
)
from snapferry.operators.numbering import add_row_numbers

CAPACITY = 4096
EOS_ID = 1

# Lowercase letters of the Latin, Greek and Cyrillic scripts.
_LOWERCASE_LETTERS = [
    char for char in map(chr, range(0x530)) if unicodedata.category(char) == "Ll"
]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = EOS_ID,
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns doc_id, piece, start, length and ids. Pieces are numbered from 0, all but a document's last are full, and
    start is the piece's token offset in the document. ids holds the token ids as little-endian unsigned 32-bit
    integers. `tokenizer_path` is a `tokenizers` library file and defaults to `word_bpe_49k.json` in TOKENIZER_DIR.
    A null text is treated as empty and yields only the EOS token. Each row is a separate document, even if its
    doc_id is duplicated or null. Other columns are ignored.
    """
    path = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_block(block: pa.RecordBatch) -> pa.RecordBatch:
        encoded = _get_encoder(tokenizer_json.value).encode(block["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
        ).astype("<u4")
        token_counts = encoded.value_lengths().to_numpy() + 1
        piece_counts = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(block)), piece_counts)
        pieces = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[rows] - pieces * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer((4 * sizes_to_offsets(lengths)).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        return pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "piece": pieces.astype(np.int32),
                "start": pieces * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
            }
        )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return map_blocks(
        texts,
        tokenize_block,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based sequence_id and an offset, so that the pieces of a sequence are contiguous.

    `pieces` must have doc_id, piece and a length from 1 to `capacity`; any other length raises ValueError. Other
    columns are passed through, and the two new columns replace any of the same name. Pieces of equal length are
    assigned slots in order of doc_id and piece. Empty input yields empty output.
    """
    rows_df = pieces.select(struct("*").alias("row"))
    ranked_df = add_row_numbers(
        rows_df,
        [col("row.length"), col("row.doc_id"), col("row.piece")],
        "rank",
        first=0,
    )
    demand = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("row.length").between(1, capacity), col("row.length"))
    for length, count in ranked_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        demand[length] = count
    ship_package(pieces.sparkSession)
    slot_layout = pieces.sparkSession.sparkContext.broadcast(
        _SlotLayout(plan_sequences(demand))
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            slot_layout.value.places(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    row = (
        col("row")
        .withField("sequence_id", col("seat.sequence_id"))
        .withField("offset", col("seat.offset"))
    )
    return (
        ranked_df.withColumn("seat", assign_slots("rank"))
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences.

    Returns sequence_id, ids, and the doc_ids and offsets of the pieces for building attention masks.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
        "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids,
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.offset AS offsets"),
    )


class _SlotLayout:
    """The slots of a packing plan, sorted by length and stored as one run per length and pattern."""

    def __init__(self, plan: Plan):
        runs, first_sequence = [], 0
        for pattern, num_sequences in sorted(plan.items(), reverse=True):
            offset = 0
            for length, count in Counter(pattern).items():
                runs.append((length, first_sequence, offset, count, num_sequences))
                offset += length * count
            first_sequence += num_sequences
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._first_ranks = sizes_to_offsets(self._runs[:, 3] * self._runs[:, 4])

    def places(self, ranks: np.ndarray) -> list[np.ndarray]:
        """Return the sequence id and offset of each piece, given its rank by length."""
        run_indices = np.searchsorted(self._first_ranks, ranks, "right") - 1
        length, first_sequence, offset, count, _ = self._runs[run_indices].T
        sequence, slot = np.divmod(ranks - self._first_ranks[run_indices], count)
        return [first_sequence + sequence, offset + slot * length]


class _Encoder:
    """Tokenizer wrapper that caches ids per word if the tokenizer drops whitespace and so encodes words independently.

    Each fast path is enabled only if a probe shows that it leaves this tokenizer's ids unchanged.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whitespace_probe = " one\ttwo,\n\v3\f\r  é "
        encodes_per_word = self._ids(whitespace_probe) == [
            id_ for word in whitespace_probe.split() for id_ in self._ids(word)
        ]
        self._cache = (
            WordCache(self._word_ids, max(self._tokenizer.get_vocab().values()))
            if encodes_per_word
            else None
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        can_split_stems = self._ids("It's Zqx. The, end") == self._ids(
            "it's zqx . the , end"
        )
        self._sees_stems = can_split_stems and not any(
            token[0].isalpha() or token[-1] in ".," for token in added_tokens
        )
        normalized_letters = {
            letter: self._spelling(letter)
            for letter in _LOWERCASE_LETTERS
            if self._sees_stems
        }
        self._plain_letters = {
            letter for letter, normalized in normalized_letters.items() if normalized
        }
        self._spellings, self._split_word = (
            str.maketrans(normalized_letters),
            self._tokenizer.model.tokenize,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        words = Words(texts)
        if not self._sees_stems:
            return self._cache.encode(words.values, words.offsets)
        return concat_lists(
            self._cache.encode(*_split_stems_and_punctuation(words.distinct)),
            words.codes,
            words.offsets,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        """Encode one word. Words of plain letters go directly to the tokenizer's model, which is three times as fast."""
        if self._plain_letters.issuperset(word):
            return [
                token.id for token in self._split_word(word.translate(self._spellings))
            ]
        return self._ids(word)

    def _spelling(self, letter: str) -> str | None:
        """Return a mid-word letter after normalization and pre-tokenization, or None if it splits the word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        parts = (
            pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(f"q{letter}q"))
            if normalizer and pre_tokenizer
            else []
        )
        return (
            parts[0][0][1:-1]
            if len(parts) == 1 and parts[0][0][0] == parts[0][0][-1] == "q"
            else None
        )


def _split_stems_and_punctuation(
    words: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray]:
    """Split words into stems and punctuation, returning the parts and the index of each word's first part.

    There are far fewer distinct parts than distinct words. A leading capital is lowercased unless a combining accent
    may follow, and a trailing period or comma after a letter is split off.
    """
    data, bounds = strings_to_bytes(words)
    data = np.append(data, np.uint8(0))
    first = bounds[:-1]
    last = bounds[1:] - 1
    data[
        first[
            (data[first] >= ord("A"))
            & (data[first] <= ord("Z"))
            & (data[first + 1] < 0x80)
        ]
    ] += ord("a") - ord("A")
    after_letter = (
        (last > first) & (data[last - 1] >= ord("a")) & (data[last - 1] <= ord("z"))
    )
    part_bounds = np.sort(
        np.append(bounds, last[after_letter & np.isin(data[last], list(b".,"))])
    )
    return bytes_to_strings(data, part_bounds), np.searchsorted(part_bounds, bounds)


@lru_cache(maxsize=2)
def _get_encoder(tokenizer_json: str) -> _Encoder:
    return _Encoder(tokenizer_json)
