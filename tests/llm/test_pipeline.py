"""Corpus pipeline tests. All data is synthetic, including the toxic word, low-quality texts and duplicates."""

import random
import zlib

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from snapferry.runtime import ScratchDir
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
)
from tests.support import to_multiset, collect_by_key, table


def write_corpus(spark, data_dir, rows, toxic_ids):
    docs = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit(7) for name in ("score", "kept", "removed", "row")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.select(
        "doc_id", col("doc_id").isin(list(toxic_ids)).cast("int").alias("toxic")
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(17)
    clean = {doc_id: generate_prose(rng, 200) for doc_id in [*range(120), None]}
    toxic = {
        doc_id: generate_prose(rng, 200).replace(" the ", " grumzk ") + " grumzk"
        for doc_id in range(200, 230)
    }
    low_quality = dict(enumerate([*EDGE_CASE_TEXTS, clean[0].upper()], 300))
    duplicates = {400: clean[1], 401: f"{clean[2]} More."}
    unique_text = generate_prose(rng, 200)
    rows = make_documents(
        [
            *(clean | toxic | low_quality | duplicates).items(),
            (4, clean[4]),
            (500, f"{unique_text} {clean[3]}"),
        ]
    )
    docs = write_corpus(spark, tmp_path, rows, toxic)

    columns = docs.columns
    remaining_ids = {row[0] for row in rows}
    scratch = ScratchDir(spark, "test")
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES[:-1], (toxic, low_quality, duplicates, {}), strict=True
    ):
        docs = scratch.save(stage(spark, docs, str(tmp_path)))
        remaining_ids -= removed.keys()
        assert docs.columns == columns
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    assert {
        key: (row.text, row.n_chars) for key, row in collect_by_key(docs).items()
    } == {key: (text, len(text)) for key, text in (clean | {500: unique_text}).items()}
    assert (
        collect_by_key(corpus_pipeline.pack(spark, docs, str(tmp_path))).keys()
        == remaining_ids
    )


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_passages", "packing"])
def test_downstream_stages_handle_edge_cases_without_quality_filter(
    spark, tmp_path, name
):
    rows = make_documents([*enumerate(EDGE_CASE_TEXTS), (None, None)])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, write_corpus(spark, tmp_path, rows, []), str(tmp_path)
    )
    if name == "packing":
        lengths = dict(result.groupBy("doc_id").sum("length").collect())
        assert (
            len(lengths) == len(rows)
            and lengths[None] == lengths[0] == lengths[1] == 1
            and lengths[5] > 60_000
        )
    else:
        trimmed_texts = (
            {5: " ".join(["word"] * 50)} if name == "repeated_passages" else {}
        )
        assert to_multiset(result.select("doc_id", "text")) == to_multiset(
            (row[0], trimmed_texts.get(row[0], row[1])) for row in rows
        )


def test_sequences_contain_tokens_of_all_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    docs = write_corpus(
        spark,
        tmp_path,
        make_documents((doc_id, generate_prose(rng, 400)) for doc_id in range(30)),
        [],
    )
    sequences = collect_by_key(
        corpus_pipeline.training_sequences(spark, str(tmp_path)), "sequence_id"
    )
    chunks = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert sum(len(sequence.ids) for sequence in sequences.values()) == 4 * sum(
        chunk.length for chunk in chunks
    )
    for chunk in chunks:
        assert (
            zlib.crc32(
                sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length]
            )
            == chunk.ids_crc32
        )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
