"""Queries that run each operator with its standard parameters on a full table in a `<table>.parquet` directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from snapferry.llm.frames import framed_sha256
from snapferry.llm.infilling import fill_in_middle, restore_text, encode_texts
from snapferry.llm.minhash import MinHash, near_duplicates
from snapferry.llm.packing import tokenize_and_split, pack_pieces
from snapferry.llm.passages import deduplicate_passages
from snapferry.llm.personal_data import find_personal_data, train_detector
from snapferry.llm.pieces import PieceTokenizer
from snapferry.llm.planting import generate_synthetic_examples
from snapferry.llm.quality import fit_language_profiles, evaluate_quality
from snapferry.llm.suffix_tree import score_by_suffix_tree
from snapferry.llm.templates import infer_templates, extract_main_text
from snapferry.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from snapferry.llm.vectors import find_similar_vectors
from snapferry.llm.whitening import fit_whitening, compute_moments, whiten


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `num_folds`, equals `fold`. False for a null doc_id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(7, 2)
    scored = score_by_suffix_tree(docs, learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = PieceTokenizer(spark).encode_and_verify("text").alias("encoded")
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", encoded)
    return docs.select(
        "doc_id",
        "encoded.ids",
        size("encoded.ids").alias("n_pieces"),
        "encoded.round_trip",
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model for `docs` on two thirds of the labels, holding out the rest for evaluation."""
    return train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(3, 1))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and return each document with its removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return deduplicate_passages(docs)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and duplicate group at a cosine similarity threshold of 0.9."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language profiles fitted on the same corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(docs, fit_language_profiles(docs))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using templates inferred from all pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, infer_templates(pages)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        MinHash(shingle_words=2, threshold=0.8),
    )


def packing_index(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with its token ids replaced by their checksum."""
    pieces = tokenize_and_split(docs)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens and return one row per piece."""
    return packing_index(read_corpus_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the strict matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter("strict", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    detections = find_personal_data(
        docs, train_detector(generate_synthetic_examples(docs))
    )
    return detections.withColumn(
        "strict", F.filter("spans", lambda span: span.strict)
    ).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(col("strict")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert embeddings to fixed point and return the top eight whitened components of each valid one, one per row.

    `deviation` is the exact squared distance from the mean, multiplied by n squared, or null on 64-bit overflow.
    `identity_error` is computed from the whitened vectors.
    """
    fixed_point = "transform(embedding, c -> IF(abs(c) < 1e15, floor(1024 * double(c)) + 100000, NULL)) AS embedding"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", fixed_point
    )
    whitening = fit_whitening(vectors, components=8)
    whitened = whiten(vectors, whitening)

    n = lit(whitening.moments.count).cast("bigint")
    sums = lit(whitening.moments.sums.astype("int64"))
    differences = zip_with(
        "embedding", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        differences, n * 0, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    exploded = whitened.withColumn("deviation", deviation).select(
        "*", posexplode("whitened").alias("place", "value")
    )
    return exploded.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("value").alias("whitened"),
        lit(whitening.explained)[col("place")].alias("explained"),
        lit(compute_moments(whitened, "whitened").identity_error).alias(
            "identity_error"
        ),
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with digests of output and restored text."""
    infilled = fill_in_middle(
        encode_texts(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return infilled.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        framed_sha256(spark, "text").alias("output_sha256"),
        framed_sha256(spark, restore_text(infilled)).alias("restored_sha256"),
    )
