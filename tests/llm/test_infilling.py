"""All texts in these tests are synthetic."""

import io
import random

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from snapferry.llm import frames
from snapferry.llm.frames import FramedText, decode_frames
from snapferry.llm.infilling import (
    InfillingSettings,
    fill_in_middle,
    restore_text,
    encode_texts,
)
from snapferry.llm.queries import infilled_documents
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
)
from tests.support import assert_matches_sql, to_multiset, table

MARKER_LIKE_TEXTS = st.text("<>PSMé😀\n", max_size=30)


def make_edge_case_documents():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <P> b",
        "x" * 4095 + "<M>",
        "<S",
        *(generate_prose(rng, 30) for _ in range(30)),
    ] * 3
    return make_documents(
        [
            *enumerate(texts, -5),
            (7, "twice"),
            (7, "twice"),
            (None, "no id"),
            (2**62, "large id"),
        ]
    )


@given(MARKER_LIKE_TEXTS, st.integers(1, 7), st.lists(st.integers(0, 30), max_size=4))
def test_cut_matches_string_slicing(text, frame_chars, offsets):
    offsets = sorted(min(offset, len(text)) for offset in offsets)
    parts = FramedText.of(text, frame_chars).cut(offsets)
    slices = [
        text[start:end]
        for start, end in zip([0, *offsets], [*offsets, len(text)], strict=True)
    ]
    assert [part.text() for part in parts] == slices
    assert [part.ends[-1:] for part in parts] == [
        [len(substring)] if substring else [] for substring in slices
    ]


@given(
    MARKER_LIKE_TEXTS,
    st.integers(1, 7),
    st.integers(0, 30),
    st.integers(0, 30),
    st.sampled_from(["psm", "spm"]),
)
def test_output_round_trips_regardless_of_frame_boundaries(
    text, frame_chars, offset_a, offset_b, form
):
    infilling = InfillingSettings()
    text = text.replace("<P>", "<P.").replace("<S>", "<S.").replace("<M>", "<M.")
    start, end = sorted(min(offset, len(text)) for offset in (offset_a, offset_b))
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    output = infilling.rearranged(
        FramedText.of(text, frame_chars), form, start, end - start
    )
    assert (
        output.text()
        == (prefix + suffix if form == "psm" else suffix + prefix) + middle
    )
    for framed in (output, FramedText.of(output.text(), frame_chars)):
        assert infilling.restored(framed, form).text() == text


def test_decompresses_only_the_two_split_frames(monkeypatch):
    text = generate_prose(random.Random(2), 20_000)
    framed = FramedText.of(text)
    decompressed_frames = []
    decompress = frames._codec.decompress
    monkeypatch.setattr(
        frames._codec,
        "decompress",
        lambda frame: decompressed_frames.append(frame) or decompress(frame),
    )
    output = InfillingSettings().rearranged(framed, "psm", 5000, 50_000)
    assert decompressed_frames == [framed.frames[1], framed.frames[13]]
    assert set(framed.frames) - set(output.frames) == set(decompressed_frames)

    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(b"".join(output.frames)), read_across_frames=True
    )
    assert (
        reader.read().decode()
        == f"<P>{text[:5000]}<S>{text[55_000:]}<M>{text[5000:55_000]}"
    )


@pytest.mark.parametrize(
    "markers",
    [("<a>", "<a>", "<b>"), ("ab", "bc", "x"), ("||", "<m>", "<s>"), ("", "m", "s")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillingSettings(markers=markers)


def test_encoded_table_is_reusable_across_seeds_and_preserves_other_columns(
    spark, tmp_path
):
    docs_df = table(spark, DOCUMENTS_SCHEMA, make_edge_case_documents()).withColumns(
        {"form": lit(0), "has_marker": lit("mine")}
    )
    encode_texts(docs_df, frame_chars=50).write.parquet(str(tmp_path / "stored"))
    encoded_df = spark.read.parquet(str(tmp_path / "stored"))
    outputs = []
    for seed in (1, 2):
        infilled_df = fill_in_middle(encoded_df, InfillingSettings(seed=seed))
        restored_df = infilled_df.select(
            "doc_id", decode_frames(spark, restore_text(infilled_df)), "source"
        )
        assert to_multiset(restored_df) == to_multiset(
            docs_df.fillna("", "text").select("doc_id", "text", "source")
        )
        outputs.append(to_multiset(infilled_df.select(decode_frames(spark, "text"))))
    assert outputs[0] != outputs[1]
    assert fill_in_middle(encode_texts(docs_df.limit(0))).isEmpty()


def test_digests_match_reference_sql(spark, dataset, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, make_edge_case_documents()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (str(tmp_path), dataset("sf0.01")):
        assert_matches_sql(infilled_documents, spark, data_dir)
