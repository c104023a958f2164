import os
import random
from pathlib import Path

from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from snapferry.llm.pieces import PieceTokenizer
from snapferry.llm.queries import piece_ids
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import collect_by_key, table


def encode_and_decode(spark, tokenizer, texts):
    docs = table(spark, "doc_id int, text string", enumerate(texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    return collect_by_key(docs.withColumn("decoded", tokenizer.decode("ids"))).values()


def test_token_ids_match_sentencepiece_and_round_trip(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("aeinst  \n.=-é梦𓀀01", k=rng.randrange(60)))
        for _ in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 75 + "x",
        "<s> <0x41> </s>",
        "=" * 99,
        generate_prose(rng, 900, "de"),
        *random_texts,
        *random_texts[:2],
    ]
    reference = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    for row in encode_and_decode(spark, PieceTokenizer(spark), texts):
        assert row.ids == reference.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_unigram_model_uses_most_probable_segmentation(spark, tmp_path):
    # The pieces and their scores are synthetic.
    rng = random.Random(3)
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    multi_char_pieces = {
        "".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(90)
    }
    for piece in [*"abc▁", *sorted(multi_char_pieces)]:
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(path))

    texts = ["".join(rng.choices("abc ?", [5, 5, 5, 2, 1], k=40)) for _ in range(200)]
    for row in encode_and_decode(spark, PieceTokenizer(spark, str(path)), texts):
        assert sorted(row.ids) == sorted(reference.encode(row.text))
        assert row.decoded == reference.decode(reference.encode(row.text))


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    ids_df = table(
        spark,
        "ids array<int>",
        [(None,), ([],), ([1, 2],), ([28706, None, -4, 10**6],)],
    )
    decoded = ids_df.select(PieceTokenizer(spark).decode("ids"))
    assert sorted(text for (text,) in decoded.collect()) == [
        "",
        "",
        "",
        "e" + " ⁇ " * 3,
    ]
    assert ids_df.limit(0).select(PieceTokenizer(spark).decode("ids")).isEmpty()
    assert (
        not table(spark, "text string", [])
        .select(PieceTokenizer(spark).encode("text"))
        .collect()
    )


def test_all_documents_round_trip(spark, dataset):
    assert {
        row.round_trip for row in piece_ids(spark, dataset("sf0.001")).collect()
    } == {True}
