"""Toxicity classifier tests. The toxic words are made up."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from snapferry.llm.queries import read_corpus_table, toxicity_scores
from snapferry.llm.recurrent import ForwardPass, init_weights
from snapferry.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import to_multiset, collect_by_key, table


def generate_toxic_text(rng, n_words, suffixes="aeiou"):
    words = generate_prose(rng, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(n_words), f"grumzk{rng.choice(suffixes)}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            generate_toxic_text(rng, 90) if n % 5 == 0 else generate_prose(rng, 90),
            int(n % 5 == 0),
        )
        for n in range(300)
    ]
    rows += [(None, "no id", 1), (300, None, 0), (301, "no label", None), rows[0]]
    examples = table(spark, "doc_id bigint, text string, toxic int", rows)
    return train_toxicity(examples, examples)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(weights, inputs, training=True).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs).logits @ logit_grads
            values[index] += 1e-7
            assert (
                ForwardPass(weights, inputs).logits @ logit_grads - baseline
            ) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_scores_match_reference_forward_pass_over_all_windows(model):
    weights = model.weights
    word_vocab = model.words.tolist()
    ngram_vocab = model.grams.tolist()

    def embed_word(word):
        normalized = word.strip(".").lower().encode()
        padded_word = b" " + normalized + b" "
        word_hash = xxh3_64_intdigest(normalized)
        ngrams = [
            int.from_bytes(padded_word[i : i + n], "little")
            for n in (3, 5, 7)
            for i in range(len(padded_word) - n + 1)
        ]
        ngram_embedding = weights["grams"][
            [ngram_vocab.index(ngram) for ngram in ngrams if ngram in ngram_vocab]
        ].sum(axis=0)
        return np.append(
            weights["words"][
                word_vocab.index(word_hash) + 1 if word_hash in word_vocab else 0
            ],
            np.tanh(ngram_embedding),
        )

    def run_gru(inputs, direction):
        state = np.zeros(model.settings.hidden)
        for x in inputs:
            input_proj = np.split(
                weights["input"][direction] @ x + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def compute_odds(window):
        inputs = list(map(embed_word, window))
        hidden_states = np.hstack(
            [list(run_gru(inputs, 0)), list(run_gru(inputs[::-1], 1))[::-1]]
        )
        attention = np.exp(
            np.tanh(hidden_states @ weights["attention"].T) @ weights["query"]
        )
        return np.exp(
            attention @ hidden_states @ weights["output"] / attention.sum()
            + weights["output_bias"][0]
        )

    rng = random.Random(7)
    window_size = model.settings.window
    stride = model.settings.stride
    texts = [
        "",
        generate_prose(rng, 5),
        generate_prose(rng, 32),
        generate_prose(rng, 57),
        generate_toxic_text(rng, 20),
        generate_toxic_text(rng, 150),
    ]
    for text, score in zip(texts, model.scores(pa.array(texts)), strict=True):
        padded = text.split() + [""] * (window_size - len(text.split()))
        starts = {
            *range(0, len(padded) - window_size, stride),
            len(padded) - window_size,
        }
        pooled_odds = sum(
            compute_odds(padded[start : start + window_size]) for start in starts
        ) / (1 + len(starts) / 4)
        assert score == pytest.approx(pooled_odds / (1 + pooled_odds), rel=1e-3)


def test_detects_unseen_word_variants_at_any_position(spark, model):
    rng = random.Random(5)
    non_toxic = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 20 * size) for size in range(1, 30)),
    ]
    toxic = [
        generate_toxic_text(rng, 10),
        generate_toxic_text(rng, 200, "xyz"),
        f"{generate_prose(rng, 9000)} {generate_toxic_text(rng, 9)}",
    ]
    docs = table(spark, "doc_id bigint, text string", enumerate(non_toxic + toxic))
    scored = collect_by_key(score_toxicity(docs, model))
    assert [scored[n].predicted for n in sorted(scored)] == [0] * len(non_toxic) + [
        1
    ] * len(toxic)
    assert all(0 <= row.score <= 1 for row in scored.values())
    assert scored[0].score == pytest.approx(scored[1].score)


def test_drop_toxic_preserves_remaining_rows_and_columns(spark, model):
    rows = [(None, None, "mine", 1), (1, "fine", "mine", 2), (1, "fine", "mine", 2)]
    schema = "doc_id bigint, text string, score string, row int"
    docs = table(
        spark, schema, [*rows, (2, generate_toxic_text(random.Random(6), 30), "", 0)]
    )
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(rows)
    assert drop_toxic(docs.limit(0), model).isEmpty()


def test_predicts_non_toxic_when_training_sample_is_empty(spark):
    docs = table(
        spark, "doc_id bigint, text string, toxic int", [(1, "grumzka " * 9, 1)]
    )
    untrained_model = train_toxicity(
        docs, docs, ToxicitySettings(sample_bytes=20, steps=30)
    )
    assert score_toxicity(docs, untrained_model).first().score < 0.1


def test_held_out_recall_and_false_positive_rate(spark, dataset):
    labels = read_corpus_table(spark, dataset("sf0.01"), "labels")
    rows = toxicity_scores(spark, dataset("sf0.01")).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    rows = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.75
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.04
