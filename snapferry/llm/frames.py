"""Seekable text storage: independent Zstandard frames, each indexed by its end offset in code points.

The index maps an offset to its frame, so splitting a text decompresses only that frame and concatenating texts needs
no decompression. Concatenated, a text's frames form a standard Zstandard stream of its UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import threading
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, try_element_at
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from snapferry.llm.tasks import sanitize_text, ship_package

FRAMED_TEXT_TYPE = "struct<frames: array<binary>, ends: array<bigint>>"
FRAME_CHARS = 4096


class _Codec(threading.local):
    """Thread-local Zstandard contexts, which are expensive to create and not thread-safe."""

    def __init__(self) -> None:
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.decompress = zstandard.ZstdDecompressor().decompress


_codec = _Codec()


class FramedText(NamedTuple):
    """Compressed frames and their end offsets. Frames are never empty, so an empty text has no frames."""

    frames: list[bytes]
    ends: list[int]

    @classmethod
    def of(cls, text: str, frame_chars: int = FRAME_CHARS) -> FramedText:
        return cls._laid_out(
            [
                _compress_frame(text[start : start + frame_chars])
                for start in range(0, len(text), frame_chars)
            ]
        )

    @classmethod
    def joined(cls, parts: Iterable[FramedText]) -> FramedText:
        return cls._laid_out(
            [sized_frame for part in parts for sized_frame in part._sized()]
        )

    @classmethod
    def _laid_out(cls, sized_frames: Sequence[tuple[bytes, int]]) -> FramedText:
        return cls(
            [frame for frame, _ in sized_frames],
            list(accumulate(size for _, size in sized_frames)),
        )

    def _sized(self) -> Iterator[tuple[bytes, int]]:
        return zip(
            self.frames,
            (end - start for start, end in pairwise([0, *self.ends])),
            strict=True,
        )

    def cut(self, offsets: Sequence[int]) -> list[FramedText]:
        """Split the text at ascending offsets. Only frames with an offset strictly inside them are decompressed."""
        parts: list[list[tuple[bytes, int]]] = [[] for _ in range(len(offsets) + 1)]
        for frame, (start, end) in zip(
            self.frames, pairwise([0, *self.ends]), strict=True
        ):
            first_part = bisect_right(offsets, start)
            if local_offsets := [
                offset - start for offset in offsets[first_part:] if offset < end
            ]:
                content = _codec.decompress(frame).decode()
                for part_index, (low, high) in enumerate(
                    pairwise([0, *local_offsets, len(content)]), first_part
                ):
                    if low < high:
                        parts[part_index].append(_compress_frame(content[low:high]))
            else:
                parts[first_part].append((frame, end - start))
        return [self._laid_out(part) for part in parts]

    def stream(self) -> Iterator[bytes]:
        """Iterate over the decompressed UTF-8 bytes, one frame at a time."""
        return map(_codec.decompress, self.frames)

    def first_places(self, substrings: Sequence[str]) -> dict[str, int]:
        """Return the first offset of each substring that occurs, including matches that span frames."""
        offsets: dict[str, int] = {}
        window, overlap = "", max(map(len, substrings))
        for content, end in zip(self.stream(), self.ends, strict=True):
            window = window[-overlap:] + content.decode()
            for substring in substrings:
                if substring not in offsets and (index := window.find(substring)) >= 0:
                    offsets[substring] = end - len(window) + index
            if len(offsets) == len(substrings):
                break
        return offsets

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for content in self.stream():
            digest.update(content)
        return digest.hexdigest()

    def text(self) -> str:
        return b"".join(self.stream()).decode()


def encode_frames(
    spark: SparkSession, text: Column | str = "text", frame_chars: int = FRAME_CHARS
) -> Column:
    """Encode a string column as `FRAMED_TEXT_TYPE`, treating null as empty."""
    return _map_rows(
        spark,
        lambda value: FramedText.of(value, frame_chars),
        FRAMED_TEXT_TYPE,
        sanitize_text(text),
    )


def decode_frames(spark: SparkSession, text: Column | str) -> Column:
    return map_framed(spark, FramedText.text, "string", text)


def framed_sha256(spark: SparkSession, text: Column | str) -> Column:
    """Return the hex SHA-256 of a framed text's UTF-8 bytes, decompressing only one frame at a time."""
    return map_framed(spark, FramedText.sha256, "string", text)


def framed_length(text: Column) -> Column:
    """Return the length in code points without decompressing any frames."""
    return coalesce(try_element_at(text["ends"], lit(-1)), lit(0))


def map_framed(
    spark: SparkSession,
    func: Callable[..., Any],
    return_type: str,
    text: Column | str,
    *extra_columns: Column | str,
) -> Column:
    """Apply `func` to a non-null framed text column and any extra columns, returning a column of `return_type`."""
    return _map_rows(
        spark,
        lambda struct, *values: func(FramedText(**struct), *values),
        return_type,
        text,
        *extra_columns,
    )


def _map_rows(
    spark: SparkSession,
    func: Callable[..., Any],
    return_type: str,
    *columns: Column | str,
) -> Column:
    """Apply `func` row by row in an Arrow UDF. Rows are transferred in batches but decoded one at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(*batch: pa.Array) -> pa.Array:
        results = pa.array(
            [
                func(*(value.as_py() for value in row))
                for row in zip(*batch, strict=True)
            ],
            arrow_type,
        )
        pa.default_memory_pool().release_unused()
        return results

    ship_package(spark)
    return arrow_udf(map_batch, return_type)(*columns)


def _compress_frame(content: str) -> tuple[bytes, int]:
    return _codec.compress(content.encode()), len(content)
