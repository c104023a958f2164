"""Find, drop and nullify foreign keys that reference a missing parent.

Each `parents` DataFrame has a single column of unique parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, when

from snapferry.operators.bloom import BloomFilter
from snapferry.operators.relational import union_with_label, lookup_join
from snapferry.runtime import ScratchDir

# Maximum number of missing keys to broadcast (about 50 MB). Above this, a Bloom filter is broadcast instead.
BROADCAST_KEYS = 2_000_000


def filter_valid_refs(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Keep rows in which every given foreign key matches a parent key. Nulls never match."""
    for column, keys in parents.items():
        rows = lookup_join(rows, keys.toDF(column), column, "left_semi")
    return rows


def flag_valid_refs(
    rows: DataFrame, column: str, parents: DataFrame, flag_column: str
) -> DataFrame:
    """Add a non-null `flag_column` indicating whether `column` matches a parent key."""
    flagged_df = lookup_join(
        rows, parents.toDF(column).withColumn(flag_column, lit(True)), column
    )
    return flagged_df.withColumn(flag_column, col(flag_column).isNotNull())


def flag_matching_keys(
    rows: DataFrame, key: str, listed: DataFrame, flag_column: str
) -> DataFrame:
    """Like `flag_valid_refs`, but for the primary key, which is never skewed and so needs only a plain join."""
    flagged_df = rows.join(
        listed.toDF(key).withColumn(flag_column, lit(True)), key, "left"
    )
    return flagged_df.withColumn(flag_column, col(flag_column).isNotNull())


def flag_orphans(
    rows: DataFrame,
    column: str,
    parents: DataFrame,
    flag_column: str,
    *,
    required: bool,
) -> DataFrame:
    """Add `flag_column` indicating whether the parent is missing. Nulls count as orphans only if `required`."""
    is_orphan = (
        ~col(flag_column) if required else ~col(flag_column) & col(column).isNotNull()
    )
    return flag_valid_refs(rows, column, parents, flag_column).withColumn(
        flag_column, is_orphan
    )


def orphans(
    rows: DataFrame, column: str, parents: DataFrame, *, required: bool
) -> DataFrame:
    """Return rows whose parent is missing. Nulls count as orphans only if `required`."""
    if not required:
        rows = rows.filter(col(column).isNotNull())
    return lookup_join(rows, parents.toDF(column), column, "left_anti")


def nullify_dangling_refs(
    rows: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Set `column` to null where it matches no parent key, keeping all rows."""
    flagged_df = flag_valid_refs(rows, column, parents, "_known")
    return flagged_df.withColumn(column, when(col("_known"), col(column))).drop(
        "_known"
    )


def count_orphans(
    rows: DataFrame, column: str, parents: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return one row with child_rows, null_rows, orphan_rows and missing_ids (the distinct missing key count).

    Rows are aggregated by foreign key before the join. `weight` names a column holding the number of rows
    that each input row represents.
    """
    counts_df = rows.groupBy(col(column).alias("parent")).agg(
        F.sum(weight or lit(1)).alias("count")
    )
    joined_df = counts_df.join(
        parents.toDF("parent").withColumn("known", lit(True)), "parent", "left"
    )
    return joined_df.selectExpr(
        "coalesce(sum(count), 0) AS child_rows",
        "coalesce(sum(count) FILTER (WHERE parent IS NULL), 0) AS null_rows",
        "coalesce(sum(count) FILTER (WHERE parent IS NOT NULL AND known IS NULL), 0) AS orphan_rows",
        "count(parent) FILTER (WHERE known IS NULL) AS missing_ids",
    )


@dataclass(frozen=True)
class MissingKeys:
    """Referenced keys with no parent row. Small sets are broadcast; large ones get a Bloom filter in `screen`."""

    keys: DataFrame
    screen: BloomFilter | None = None

    @classmethod
    def of(cls, keys: DataFrame, count: int, scratch: ScratchDir) -> MissingKeys:
        return (
            cls(broadcast(keys))
            if count <= BROADCAST_KEYS
            else cls(keys, BloomFilter.of(keys, count, scratch))
        )


def find_dangling(rows: DataFrame, missing: Mapping[str, MissingKeys]) -> DataFrame:
    """Return rows in which any given foreign key is null or matches one of its missing keys.

    Only Bloom filter candidates are shuffled: the dangling rows plus a few false positives.
    """
    candidates_df = _mark_dangling(rows, missing, exactly=False).filter("_dangles")
    return (
        _mark_dangling(candidates_df, missing).filter("_dangles")
        if _has_bloom_filter(missing)
        else candidates_df
    ).drop("_dangles")


def drop_dangling(rows: DataFrame, missing: Mapping[str, MissingKeys]) -> DataFrame:
    """Drop the rows `find_dangling` returns. With a Bloom filter, scans the input twice to shuffle only candidates."""
    flagged_df = _mark_dangling(rows, missing, exactly=False)
    if _has_bloom_filter(missing):
        flagged_df = flagged_df.unionByName(
            _mark_dangling(flagged_df.filter("_dangles"), missing)
        )
    return flagged_df.filter("NOT _dangles").drop("_dangles")


def flag_dangling(
    rows: DataFrame, key: str, missing: Mapping[str, MissingKeys], flag_column: str
) -> DataFrame:
    """Flag the rows `find_dangling` returns. Input already partitioned by its unique `key` is not reshuffled."""
    if _has_bloom_filter(missing):
        return flag_matching_keys(
            rows, key, find_dangling(rows, missing).select(key), flag_column
        )
    return _mark_dangling(rows, missing).withColumnRenamed("_dangles", flag_column)


def _has_bloom_filter(missing: Mapping[str, MissingKeys]) -> bool:
    return any(keys.screen for keys in missing.values())


def _mark_dangling(
    rows: DataFrame, missing: Mapping[str, MissingKeys], *, exactly: bool = True
) -> DataFrame:
    """Set the `_dangles` flag. With `exactly=False`, Bloom filter false positives are flagged too."""
    rows = rows.withColumn("_dangles", lit(False))
    for column, missing_keys in missing.items():
        if missing_keys.screen and not exactly:
            rows = missing_keys.screen.flag_suspects(rows, column, "_hit")
        else:
            rows = flag_valid_refs(rows, column, missing_keys.keys, "_hit")
        rows = rows.withColumn(
            "_dangles", expr(f"_dangles OR _hit OR `{column}` IS NULL")
        ).drop("_hit")
    return rows


@dataclass(frozen=True)
class ReferenceCounts:
    """All keys in a parent table or its children, with parent counts and per-child row and orphan counts."""

    keys: DataFrame
    missing: MissingKeys
    parent_count: int
    flagged_parents: int
    rows: dict[str, int]
    orphans: dict[str, int]

    @property
    def parents(self) -> DataFrame:
        return self.keys.filter("flag IS NOT NULL").select("key")

    def missed_by(self, child: str) -> DataFrame:
        """Return the missing keys referenced by `child`."""
        return self.keys.filter(f"flag IS NULL AND `{child}` > 0").select("key")


def count_references(
    flagged_parents_df: DataFrame,
    children: Mapping[str, DataFrame],
    scratch: ScratchDir,
) -> ReferenceCounts:
    """Check several foreign key columns against their parent keys and count flagged parents, in one shuffle.

    Only keys are shuffled, pre-aggregated per task. Few keys are usually missing, so a large table can then be joined
    to them without a shuffle, even if the parents are too large to broadcast. Null references count as orphans.
    """
    inputs = {
        "": flagged_parents_df.toDF("key", "flag"),
        **{name: keys.toDF("key") for name, keys in children.items()},
    }
    ref_count_exprs = [
        expr(f"count_if(side = '{name}') AS `{name}`") for name in children
    ]
    metric_exprs = {
        f"{metric} of {name}": expr(f"coalesce(sum(IF({condition}, `{name}`, 0)), 0)")
        for metric, condition in (("rows", "true"), ("orphans", "flag IS NULL"))
        for name in children
    }
    keys, metrics = scratch.save_measured(
        union_with_label("side", inputs)
        .groupBy("key")
        .agg(F.max("flag").alias("flag"), *ref_count_exprs),
        parents=F.count("flag"),
        flagged=count_if("flag"),
        missing=count_if(col("flag").isNull()),
        **metric_exprs,
    )
    return ReferenceCounts(
        keys,
        MissingKeys.of(
            keys.filter("flag IS NULL").select("key"), metrics["missing"], scratch
        ),
        metrics["parents"],
        metrics["flagged"],
        rows={name: metrics[f"rows of {name}"] for name in children},
        orphans={name: metrics[f"orphans of {name}"] for name in children},
    )
