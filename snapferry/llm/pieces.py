"""SentencePiece encoding and decoding, using an Aho-Corasick automaton over the vocabulary and one Viterbi pass.

At each character, the automaton's output links list the pieces that end there, and each piece relaxes the best
score at that position. For a unigram model this gives the most probable segmentation. BPE scores are merge ranks,
so their sum is meaningless. However, a sequence is the BPE output if and only if every adjacent pair of pieces is
reproduced when its characters are merged in isolation. Allowing only those transitions leaves a single Viterbi path.
In both cases the token ids match those the model was trained with.
"""

from __future__ import annotations

import math
import os
from collections import deque
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from snapferry.llm.tasks import list_array, map_texts, sizes_to_offsets, ship_package
from snapferry.llm.words import WordCache, strings_to_bytes, bytes_to_strings

# SentencePiece's whitespace symbol, and how far below the lowest piece score it scores an unknown character.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_UNREACHABLE_SCORE = -math.inf
_DECODE_BATCH_SIZE = 1024

# Linked list of the pieces that end at a state: (piece, negated length, score, next shorter match).
_Output = tuple[str, int, float, "_Output | None"]


class PieceTokenizer:
    """Column functions for the SentencePiece model in a file, by default `piece_bpe_32k.model` in TOKENIZER_DIR."""

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        path = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        )
        self._spark = spark
        self._model = spark.sparkContext.broadcast(path.read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        model = self._model
        return map_texts(
            self._spark,
            lambda texts: _get_encoder(model.value).encode(texts),
            text,
            "array<int>",
        )

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return a struct of the `ids` from `encode` and `round_trip`, which is true if they decode to the input."""
        model = self._model

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = _get_encoder(model.value).encode(texts)
            round_trip = pc.equal(_decode(model.value, ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        return map_texts(
            self._spark,
            encode_and_verify_batch,
            text,
            "ids array<int>, round_trip boolean",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array is treated as empty, and a null or out-of-range id as unknown.

        This inverts `encode` except where the model is lossy: it may normalize text, and it treats U+2581 as a space.
        """
        model = self._model

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            batches = (
                id_lists[start : start + _DECODE_BATCH_SIZE]
                for start in range(0, len(id_lists), _DECODE_BATCH_SIZE)
            )
            return pa.concat_arrays([_decode(model.value, batch) for batch in batches])

        ship_package(self._spark)
        return make_valid_utf8(decode(ids).cast("string"))


class _AhoCorasickAutomaton:
    """A trie of the pieces with failure and output links. State 0 is the root."""

    def __init__(self, scores: dict[str, float]):
        self.moves: list[dict[str, int]] = [{}]
        piece_by_state: dict[int, str] = {}
        for piece in scores:
            state = 0
            for char in piece:
                if char not in self.moves[state]:
                    self.moves[state][char] = len(self.moves)
                    self.moves.append({})
                state = self.moves[state][char]
            piece_by_state[state] = piece

        self.failures = [0] * len(self.moves)
        self.outputs: list[_Output | None] = [None] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            suffix_output = self.outputs[self.failures[state]]
            piece = piece_by_state.get(state)
            self.outputs[state] = (
                (piece, -len(piece), scores[piece], suffix_output)
                if piece
                else suffix_output
            )
            for char, next_state in self.moves[state].items():
                self.failures[next_state] = self.step(self.failures[state], char)
                queue.append(next_state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.moves[state]:
            state = self.failures[state]
        return self.moves[state].get(char, 0)


class _Encoder:
    """Segments each distinct word once. The sentencepiece library is used only to load the model and normalize text."""

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = range(processor.get_piece_size())
        self._ids = {
            processor.id_to_piece(id_): id_
            for id_ in ids
            if not any(check(id_) for check in special_checks)
        }
        self._byte_ids = {
            int(processor.id_to_piece(id_)[3:5], 16): id_
            for id_ in ids
            if processor.is_byte(id_)
        }
        self._scores = {
            piece: processor.get_score(id_) for piece, id_ in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._pieces_span_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids
        )
        # BPE merge ranks are integers, unlike unigram log probabilities.
        self._ranked = is_bpe = all(
            score.is_integer() for score in self._scores.values()
        )
        self._automaton = _AhoCorasickAutomaton(
            dict.fromkeys(self._scores, 0.0) if is_bpe else self._scores
        )
        self._may_follow = (
            lru_cache(1 << 18)(self._merges_into) if is_bpe else lambda *_: True
        )
        self._cache = WordCache(self._word_ids, ids[-1])
        # A byte pair that occurs in no piece is a word boundary, provided the second byte starts a UTF-8 character.
        self._parting = np.tile(np.arange(256) & 0xC0 != 0x80, 256) & bool(
            self._byte_ids
        )
        self._parting[
            [
                left << 8 | right
                for piece in self._ids
                for left, right in pairwise(piece.encode())
            ]
        ] = False
        probe = "  " + "".join(map(chr, range(1, 0x3100))) + "ﬁＡ  "
        self._only_marks_spaces = processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARKER
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = strings_to_bytes(
            pa.array(map(self._normalized, texts.to_pylist()), pa.string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parting[data[:-1].astype(np.uint16) << 8 | data[1:]]
        if not self._pieces_span_words:
            first, second, third = SPACE_MARKER.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_offsets[np.diff(space_offsets, prepend=-1) != 3]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._cache.encode(
            bytes_to_strings(data, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _normalized(self, text: str) -> str:
        return (
            f" {text}".replace(" ", SPACE_MARKER)
            if text and self._only_marks_spaces
            else self._model.normalize(text)
        )

    def _word_ids(self, word: str) -> list[int]:
        """Encode one word. Out-of-vocabulary characters use byte fallback if available, else one unknown id per run."""
        last_pieces = self._last_pieces(word)
        ids, end = [], len(word)
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids[::-1]

    def _last_pieces(self, word: str) -> list[str]:
        """Run the Viterbi forward pass and return the last piece of the best segmentation of each prefix."""
        transitions = self._automaton.moves
        outputs = self._automaton.outputs
        step = self._automaton.step
        may_follow = self._may_follow
        is_bpe = self._ranked
        prefix_scores, last_pieces, state = [0.0], [""], 0
        for char in word:
            state = transitions[state].get(char) or step(state, char)
            best_score = (
                _UNREACHABLE_SCORE
                if char in self._ids
                else prefix_scores[-1] + self._unknown_score
            )
            best_piece = char
            output = outputs[state]
            while output:
                piece, offset, score, output = output
                if prefix_scores[offset] + score > best_score and may_follow(
                    last_pieces[offset], piece
                ):
                    best_score = prefix_scores[offset] + score
                    best_piece = piece
                    if is_bpe:
                        break
            prefix_scores.append(best_score)
            last_pieces.append(best_piece)
        return last_pieces

    def _merges_into(self, left: str, right: str) -> bool:
        """Return whether BPE merging of `left + right` (highest score first, leftmost on ties) ends with `right`."""
        symbols = list(left + right)
        while scores := [
            self._scores.get(first + second, -math.inf)
            for first, second in pairwise(symbols)
        ]:
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols[-1] == right


@lru_cache(maxsize=2)
def _get_encoder(model_proto: bytes) -> _Encoder:
    return _Encoder(model_proto)


@lru_cache(maxsize=2)
def _load_decode_table(model_proto: bytes) -> tuple[pa.BinaryArray, int, bool]:
    """Return the bytes for each token id, the unknown token id, and whether encoding prepends a space."""
    processor = SentencePieceProcessor(model_proto=model_proto)

    def id_to_bytes(id_: int) -> bytes:
        if processor.is_byte(id_):
            return bytes.fromhex(processor.id_to_piece(id_)[3:5])
        if processor.is_control(id_) or processor.is_unknown(id_):
            return processor.decode([id_]).encode()
        return processor.id_to_piece(id_).replace(SPACE_MARKER, " ").encode()

    token_bytes = pa.array(
        map(id_to_bytes, range(processor.get_piece_size())), pa.binary()
    )
    return (
        token_bytes,
        processor.unk_id(),
        processor.normalize("a").startswith(SPACE_MARKER),
    )


def _decode(model_proto: bytes, id_lists: pa.ListArray) -> pa.BinaryArray:
    token_bytes, unk_id, adds_prefix_space = _load_decode_table(model_proto)
    ids = pc.fill_null(id_lists.flatten(), unk_id).to_numpy()
    pieces = token_bytes.take(
        np.where((ids >= 0) & (ids < len(token_bytes)), ids, unk_id)
    )
    texts = pc.binary_join(
        list_array(
            pieces,
            sizes_to_offsets(pc.fill_null(id_lists.value_lengths(), 0).to_numpy()),
        ),
        b"",
    )
    if adds_prefix_space:
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
    return texts
