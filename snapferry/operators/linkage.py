"""Record linkage on exact field agreement, with cost linear in the number of records.

Records are compared by their agreement *pattern*: a bitmask of the fields on which they agree, plus one higher bit
for sharing an item. Records that agree on everything in a pattern form a *block*. Pair counts are derived from
block sizes; the pairs themselves are never materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, desc, expr, lit

from snapferry.operators.relational import lookup_join
from snapferry.operators.survivors import top_n_per_key
from snapferry.runtime import ScratchDir


class Blocks:
    """All blocks of two or more records, for every agreement pattern.

    `records` has id, entity (the known entity label, or null if unlabelled) and the comparison fields, where null
    never matches. `record_items` has id and item.
    """

    def __init__(
        self, records: DataFrame, fields: Sequence[str], record_items: DataFrame
    ):
        scratch = ScratchDir(records.sparkSession, "linkage")
        self._field_bits = len(fields)
        columns = [*fields, "item"]
        item_bit = 1 << len(fields)
        records = scratch.save(records)
        field_members = _assign_blocks(records, columns, range(1, item_bit))
        field_blocks = scratch.save(_aggregate_blocks(field_members))

        # Item rows far outnumber records, so null out field values that no other record shares before joining.
        shared = lookup_join(
            field_members, field_blocks.select("block"), "block", "left_semi"
        )
        shared = shared.groupBy("id").agg(bit_or("pattern").alias("shared"))
        masked_fields = (
            f"IF(getbit(shared, {bit}) = 1, `{name}`, NULL) AS `{name}`"
            for bit, name in enumerate(fields)
        )
        masked_records = records.join(shared, "id", "left").selectExpr(
            "id", "entity", *masked_fields
        )
        enriched_items = scratch.save(
            lookup_join(record_items.distinct(), masked_records, "id", "inner")
        )
        item_members = _assign_blocks(
            enriched_items, columns, range(item_bit, 2 * item_bit)
        )
        self._blocks = field_blocks.union(scratch.save(_aggregate_blocks(item_members)))
        self._members = field_members.union(item_members).select("block", "id")

    def pair_counts(self) -> dict[int, tuple[int, int]]:
        """Return exact (matches, pairs) counts by pattern, over the records with a known entity.

        A pair is counted under exactly the fields it agrees on: once without the item bit, and once with it for
        each shared item.
        """
        totals = (
            self._blocks.groupBy("pattern")
            .agg(F.sum("matches"), F.sum("pairs"))
            .collect()
        )
        counts = {
            pattern: (int(matches), int(pairs)) for pattern, matches, pairs in totals
        }
        # A block also contains pairs that agree on more fields; subtract them one field at a time (inclusion-exclusion).
        for bit in (1 << position for position in range(self._field_bits)):
            for pattern, (matches, pairs) in counts.items():
                if not pattern & bit:
                    superset_matches, superset_pairs = counts.get(pattern | bit, (0, 0))
                    counts[pattern] = matches - superset_matches, pairs - superset_pairs
        return {
            pattern: pattern_counts
            for pattern, pattern_counts in counts.items()
            if pattern_counts[1]
        }

    def groups(
        self, probabilities: Sequence[float], min_probability: float
    ) -> DataFrame:
        """Return the multi-entity blocks whose pattern has a match probability of at least `min_probability`.

        The result has block, pattern, size, first_id and probability. Blocks with identical members are deduplicated,
        keeping the most probable pattern.
        """
        scored = self._blocks.withColumn(
            "probability", lit(list(probabilities))[col("pattern")]
        )
        order = [desc("probability"), bit_count("pattern").desc(), "block"]
        groups = top_n_per_key(
            scored.filter(f"entities > 1 AND probability >= {min_probability}"),
            ["members", "size"],
            order,
        )
        return groups.select("block", "pattern", "size", "first_id", "probability")

    def members_of(self, groups: DataFrame) -> DataFrame:
        """Return one row per record in each group, with the group's columns and the record's id."""
        return lookup_join(self._members, groups, "block", "inner")


def _assign_blocks(df: DataFrame, columns: Sequence[str], patterns: range) -> DataFrame:
    """Return id, entity, pattern and block for each row and each pattern whose columns are all non-null in that row."""
    blocking_keys = []
    for pattern in patterns:
        key_columns = [
            f"`{name}`" for bit, name in enumerate(columns) if pattern >> bit & 1
        ]
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
        blocking_keys.append(
            f"IF({all_not_null}, xxhash64({pattern}, {', '.join(key_columns)}), NULL)"
        )
    members = df.selectExpr(
        "id",
        "entity",
        f"posexplode(array({', '.join(blocking_keys)})) AS (index, block)",
    )
    return members.filter("block IS NOT NULL").selectExpr(
        "id", "entity", f"index + {patterns[0]} AS pattern", "block"
    )


def _aggregate_blocks(memberships: DataFrame) -> DataFrame:
    """Aggregate counts for each block of two or more records. `members` is a hash of the block's record ids."""
    by_entity = memberships.groupBy("block", "pattern", "entity").agg(
        expr("count(*) AS size"),
        expr("CAST(count(entity) AS DECIMAL(14)) AS known"),
        expr("min(id) AS first_id"),
        expr("bit_xor(xxhash64(id)) AS members"),
    )
    blocks = by_entity.groupBy("block", "pattern").agg(
        expr("sum(size) AS size"),
        expr("sum(IF(entity IS NULL, size, 1)) AS entities"),
        expr("sum(known * (known - 1)) / 2 AS matches"),
        expr("sum(known) * (sum(known) - 1) / 2 AS pairs"),
        expr("min(first_id) AS first_id"),
        expr("bit_xor(members) AS members"),
    )
    return blocks.filter("size > 1")


def estimate_match_probabilities(
    counts: Mapping[int, tuple[int, int]], bits: int
) -> list[float]:
    """Estimate the match probability of each pattern from its (matches, pairs) counts.

    The highest probability among the patterns with one fewer agreement serves as both prior and lower bound. Unseen
    patterns therefore get an estimate, and a block's probability is a lower bound for every pair in it.
    """
    probabilities = [0.0]
    for pattern in range(1, 1 << bits):
        prior = max(
            probabilities[pattern & ~(1 << bit)]
            for bit in range(bits)
            if pattern >> bit & 1
        )
        matches, pairs = counts.get(pattern, (0, 0))
        probabilities.append(max(prior, (matches + prior) / (pairs + 1)))
    return probabilities
