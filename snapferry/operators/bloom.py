"""A Bloom filter stored as a small table, for ruling out rows against a large key set without shuffling them.

Spark's built-in runtime filter only drops non-matching rows before an inner or semi join. This one flags them
instead, so that they can also bypass an outer or anti join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from snapferry.runtime import ScratchDir

# Blocked Bloom filter (Putze et al., 2007): a key sets one bit in each 64-bit word of one block. At this load, the
# false positive rate is about 1 in 300.
_WORDS, _KEYS_PER_BLOCK = 8, 40
# Caps the broadcast bitset at 64 MB. Beyond 40 million keys false positives increase, but there are no false negatives.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    size: int
    key_type: str

    @classmethod
    def of(cls, keys: DataFrame, count: int, scratch: ScratchDir) -> BloomFilter:
        """Build a filter from a single-column DataFrame of about `count` keys."""
        num_blocks = min(count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        key_type = keys.dtypes[0][1]
        word_aggs = (
            expr(f"bit_or({_bit_mask_sql('key', word)}) AS _word_{word}")
            for word in range(_WORDS)
        )
        blocks = (
            keys.toDF("key")
            .groupBy(expr(f"pmod(hash(key), {num_blocks}) AS _block"))
            .agg(*word_aggs)
        )
        return cls(scratch.save(blocks), num_blocks, key_type)

    def flag_suspects(
        self, rows: DataFrame, column: str, flag_column: str
    ) -> DataFrame:
        """Add `flag_column`, true if `column` holds one of the keys (with rare false positives). Does not shuffle `rows`."""
        key = f"try_cast(`{column}` AS {self.key_type})"
        joined = rows.join(
            broadcast(self.blocks),
            expr(f"pmod(hash({key}), {self.size}) = _block"),
            "left",
        )
        all_bits_set = " AND ".join(
            f"_word_{word} & {_bit_mask_sql(key, word)} != 0" for word in range(_WORDS)
        )
        return joined.withColumn(
            flag_column, expr(f"coalesce({all_bits_set}, false)")
        ).drop(*self.blocks.columns)


def _bit_mask_sql(key: str, word: int) -> str:
    return f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * word}) & 63))"
