"""Find pairs of strings at edit distance 1 without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein

from snapferry.operators.relational import lookup_join
from snapferry.runtime import ScratchDir

_NO_DELETION = 0


def find_one_edit_pairs(df: DataFrame, key: str, text_column: str) -> DataFrame:
    """Return all pairs of rows whose strings differ by one inserted, deleted or substituted code point.

    `key` and `text_column` must each be unique. Every column appears twice in the result, suffixed _a for the row
    with the smaller key and _b for the other.

    Each string is hashed in full and once per single-code-point deletion. Strings that match after deleting the same
    position differ by a substitution; a string that matches another's deletion variant differs by an insertion. Apart
    from hash collisions, only true matches become candidate pairs, even if many strings share a long substring.
    """
    scratch = ScratchDir(df.sparkSession, "typos")
    df = scratch.save(df)
    deletion_expr = f"concat(left(`{text_column}`, position - 1), substr(`{text_column}`, position + 1))"
    variants_df = (
        df.repartition(key)
        .selectExpr(
            f"`{key}` AS id",
            f"`{text_column}`",
            f"explode(sequence({_NO_DELETION}, char_length(`{text_column}`))) AS position",
        )
        .selectExpr("id", "position", f"xxhash64({deletion_expr}) AS variant")
    )
    # Strings sharing a variant are at most one insertion away from it, so alphabet size bounds each window partition.
    variant_window = Window.partitionBy("variant")
    shared_df = variants_df.withColumn(
        "shared", F.min("id").over(variant_window) != F.max("id").over(variant_window)
    ).filter("shared")
    shared_df = scratch.save(shared_df.drop("shared"))

    deletions_df = shared_df.filter(col("position") != _NO_DELETION)
    other_df = shared_df.withColumnRenamed("id", "other")
    substitutions_df = deletions_df.join(other_df, ["variant", "position"]).filter(
        "id < other"
    )
    insertions_df = deletions_df.join(
        other_df.filter(col("position") == _NO_DELETION), "variant"
    )
    pairs_df = (
        substitutions_df.select("id", "other")
        .union(insertions_df.select("id", "other"))
        .selectExpr(
            f"least(id, other) AS `{key}_a`", f"greatest(id, other) AS `{key}_b`"
        )
        .distinct()
    )
    for suffix in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            df.toDF(*(f"{column}_{suffix}" for column in df.columns)),
            f"{key}_{suffix}",
            "inner",
        )
    return pairs_df.filter(levenshtein(f"{text_column}_a", f"{text_column}_b", 1) == 1)
