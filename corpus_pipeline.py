"""Clean, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES is a directory containing `documents.parquet` and `labels.parquet`. Each stage consumes the full output of
the previous one, and all but the last preserve the input schema. OUTPUT gets one row per sequence, with its
token ids; `run` returns only the position and checksum of each piece.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from snapferry.llm.minhash import MinHash, drop_near_duplicates
from snapferry.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from snapferry.llm.passages import deduplicate_passages
from snapferry.llm.quality import drop_low_quality, fit_language_profiles
from snapferry.llm.queries import packing_index, read_corpus_table, toxicity_model
from snapferry.llm.toxicity import drop_toxic
from snapferry.runtime import ScratchDir
from snapferry.session import build_session

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a neural network trained on the labels in `data_dir`.

    Null and empty texts are not toxic. Duplicate rows are kept or dropped together. Empty input yields empty output.
    """
    return drop_toxic(
        docs,
        toxicity_model(
            spark, read_corpus_table(spark, data_dir, "documents"), data_dir
        ),
    )


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short (including null and empty), repetitive, or match no corpus language profile.

    Duplicate rows are kept or dropped together. Empty input yields empty output.
    """
    return drop_low_quality(docs, fit_language_profiles(docs))


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster, and one copy of any exact duplicate rows.

    Rows with a null or empty text, or a null doc_id, are always kept. Empty input yields empty output.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate lines and passages, update n_chars, and drop documents that lose all their text.

    Null and empty texts are unchanged. A null doc_id ranks last, and duplicate rows get identical edits. Empty input
    yields empty output.
    """
    deduped_df = deduplicate_passages(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    n_chars = when(col("removed_chars") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.filter("removed_chars = 0 OR text != ''")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences of at most 4096 tokens; a null or empty text yields only its end token.

    Duplicate rows are packed separately. Empty input yields empty output.
    """
    return packing_index(docs)


STAGES: list[Stage] = [
    ("toxicity", filter_toxicity),
    ("quality", filter_quality),
    ("near_duplicates", filter_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, writing each result as Parquet to the shared directory."""
    return _apply(spark, STAGES, data_dir)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the token sequences that `run` indexes, with columns sequence_id, ids, doc_ids and offsets."""
    return assemble_sequences(
        pack_pieces(tokenize_and_split(_apply(spark, STAGES[:-1], data_dir)))
    )


def _apply(spark: SparkSession, stages: Sequence[Stage], data_dir: str) -> DataFrame:
    scratch = ScratchDir(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = scratch.save(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    training_sequences(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
