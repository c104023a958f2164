"""Tokenize a corpus once and store it as a table with one row per block of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, monotonically_increasing_id, posexplode

from snapferry.llm.tasks import list_array, map_blocks, concat_ranges
from snapferry.llm.words import Words, hash_strings
from snapferry.runtime import ScratchDir

NO_WORD = 0

_KEY_MULTIPLIER = np.int64(0x51342543DE82EF95)
# Keep files small: Parquet readers load many rows per batch, regardless of row size.
_BLOCKS_PER_FILE = 8
# Spark copies arrays element by element, so the two large ones, which every pass reads, are stored as binary.
_BLOCK_SCHEMA = (
    "words binary, codes binary, sizes array<int>, learned array<boolean>, doc_ids array<long>, "
    "sample array<struct<key: long, parent: long, depth: long>>"
)


@dataclass(frozen=True)
class TokenBlock:
    """The concatenated tokens of a batch of texts: each text's ASCII-lowercased words, followed by an end token.

    Token i is the 64-bit hash `words[codes[i]]`. `sizes` and `learned` have one value per text.
    """

    words: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    learned: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_training: np.ndarray) -> TokenBlock:
        words = Words(pc.ascii_lower(texts))
        # Words never contain a newline, so its hash can serve as the end token.
        hashes = hash_strings(
            pa.concat_arrays([words.distinct, pa.array(["\n"])])
        ).view(np.int64)
        codes = np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
        return cls(hashes, codes, (words.counts + 1).astype(np.int32), is_training)

    @cached_property
    def texts(self) -> np.ndarray:
        """For each token, the index of its text within the block."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    @cached_property
    def _reach(self) -> np.ndarray:
        return concat_ranges(1, self.sizes)

    def before(self, positions: np.ndarray, distance: np.ndarray | int) -> np.ndarray:
        """Return the tokens `distance` before `positions`. Texts are preceded by an end token, and that by `NO_WORD`."""
        tokens = self.words.take(self.codes.take(positions - distance, mode="wrap"))
        tokens[self._reach.take(positions) < distance] = NO_WORD
        return tokens


def extend_context_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the contexts extended by one preceding word each. The empty context has key 0."""
    return keys * _KEY_MULTIPLIER + words


def write_token_blocks(
    texts: DataFrame, scratch: ScratchDir, sample_rate: float, max_depth: int
) -> DataFrame:
    """Write rows of doc_id, text and learned as token blocks with unique IDs.

    Each block also has a `sample`: all contexts of up to `max_depth` words for a fraction `sample_rate` of its tokens.
    """
    blocks = map_blocks(
        texts, partial(_build_block_row, sample_rate, max_depth), _BLOCK_SCHEMA
    )
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    path = f"{scratch.path}/blocks"
    blocks.write.option("maxRecordsPerFile", _BLOCKS_PER_FILE).parquet(
        path, compression="zstd"
    )
    return scratch.spark.read.schema(blocks.schema).parquet(path)


def map_token_blocks(
    blocks: DataFrame, func: Callable[[int, TokenBlock], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to the ID and tokens of each stored block."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, words, codes, *list_values in zip(
                *batch.columns, strict=True
            ):
                token_arrays = np.frombuffer(words.as_py(), np.int64), np.frombuffer(
                    codes.as_py(), np.int32
                )
                per_text_arrays = (
                    value.values.to_numpy(zero_copy_only=False) for value in list_values
                )
                yield func(
                    block_id.as_py(), TokenBlock(*token_arrays, *per_text_arrays)
                )
        pa.default_memory_pool().release_unused()

    return blocks.select("block", "words", "codes", "sizes", "learned").mapInArrow(
        map_partition, schema
    )


def list_block_documents(blocks: DataFrame) -> DataFrame:
    """Return one row per text: block, place, doc_id, n_tokens."""
    texts = blocks.select(
        "block", posexplode(arrays_zip("doc_ids", "sizes")).alias("place", "text")
    )
    return texts.selectExpr(
        "block", "place", "text.doc_ids AS doc_id", "text.sizes AS n_tokens"
    )


def _build_block_row(
    sample_rate: float, max_depth: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    block = TokenBlock.of(
        texts["text"], texts["learned"].to_numpy(zero_copy_only=False)
    )
    rng = np.random.default_rng(abs(int(block.words.sum())))
    positions = np.flatnonzero(rng.random(len(block.codes)) < sample_rate)
    keys, sample = np.zeros(len(positions), np.int64), []
    for depth in range(1, max_depth + 1):
        words = block.before(positions, depth)
        positions, parents, words = (
            column[words != NO_WORD] for column in (positions, keys, words)
        )
        keys = extend_context_keys(parents, words)
        sample.append(
            pa.StructArray.from_arrays(
                [keys, parents, np.full(len(positions), depth)],
                ["key", "parent", "depth"],
            )
        )
    list_values = block.sizes, block.learned, texts["doc_id"], pa.concat_arrays(sample)
    columns = [
        [block.words.tobytes()],
        [block.codes.tobytes()],
        *(list_array(values, [0, len(values)]) for values in list_values),
    ]
    return pa.record_batch(
        columns, ["words", "codes", "sizes", "learned", "doc_ids", "sample"]
    )
