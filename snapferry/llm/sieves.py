"""Fixed-size Bloom filters over 64-bit hashes, used to drop records that cannot match before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, col

# Number of bits in each bitmap produced by Spark's bitmap_construct_agg.
_CHUNK_BITS = 1 << 15


@dataclass(frozen=True)
class BloomFilter:
    """A single-hash Bloom filter. It has no false negatives, and its false positive rate rises as it fills."""

    cells: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        positions = hashes.view(np.int64) & (8 * len(self.cells) - 1)
        return (self.cells[positions >> 3] >> (positions & 7) & 1).astype(bool)


def broadcast_bloom_filter(
    df: DataFrame, hash_column: str, address_bits: int
) -> Broadcast[BloomFilter]:
    """Build and broadcast a Bloom filter of 2 ** `address_bits` bits from the values in `hash_column`."""
    positions = df.select(
        col(hash_column).bitwiseAND(2**address_bits - 1).cast("int").alias("place")
    )
    positions = positions.selectExpr(
        f"place div {_CHUNK_BITS} AS chunk", f"place % {_CHUNK_BITS} AS bit"
    )
    chunks = np.zeros(
        (max(2**address_bits // _CHUNK_BITS, 1), _CHUNK_BITS // 8), np.uint8
    )
    for chunk, bitmap in (
        positions.repartition("chunk")
        .groupBy("chunk")
        .agg(bitmap_construct_agg("bit"))
        .collect()
    ):
        chunks[chunk] = np.frombuffer(bitmap, np.uint8)
    return df.sparkSession.sparkContext.broadcast(
        BloomFilter(chunks.ravel()[: 2**address_bits // 8])
    )
