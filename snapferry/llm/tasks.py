"""Helpers for running this package's Python code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from snapferry.runtime import ScratchDir

# Target bytes of text that a task processes at a time. Its working arrays use about 30 times as much memory.
BLOCK_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors so it need not be installed there. No-op if it was loaded from an archive."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    scratch = ScratchDir(spark, "code")
    scratch.create_file(f"{scratch.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch.uri()}/{scratch.name}.zip")
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as the operators expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def distinct_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the `size` distinct rows with the lowest hashes, in hash order, regardless of partitioning.

    To limit the shuffle, rows are first filtered to a hash range expected to hold several times `size` rows. The
    sample can therefore be smaller than `size` if most rows are duplicates.
    """
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 1)
    fraction = 4 * size / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**63 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def split_into_blocks(texts: pa.Array) -> list[slice]:
    """Return slices of whole texts of about `BLOCK_BYTES` each. A slice exceeds that by at most its last text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    block_ids = sizes_to_offsets(sizes)[:-1] // BLOCK_BYTES
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(mark_run_starts(block_ids)).tolist(), len(texts)]
        )
    ]


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    text_column: str = "text",
) -> DataFrame:
    """Apply `func` to blocks of rows that each hold about `BLOCK_BYTES` of data in `text_column`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[block]) for block in split_into_blocks(batch[text_column])
            )
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text_column: Column | str,
    return_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF to blocks of sanitized, non-null texts and return a column of `return_type`."""

    def run(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[block]) for block in split_into_blocks(texts)]
        )
        pa.default_memory_pool().release_unused()
        return results

    ship_package(spark)
    return arrow_udf(run, return_type)(sanitize_text(text_column))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row where any key differs from the previous row."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists into a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)
