import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from snapferry.llm.queries import language_model_scores
from snapferry.llm.suffix_tree import TreeSettings, grouped_tokens, score_by_suffix_tree
from snapferry.llm.token_blocks import write_token_blocks
from snapferry.llm.trunk import find_trunk, fit_trunk, compute_sample_rate
from snapferry.runtime import ScratchDir
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support import table

END_TOKEN = "\n"
TRAINING_ID = -99


class ReferenceTree:
    """Dictionary-based reference implementation that follows the model's definition directly."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:]][token] += 1
        min_count = settings.min_count
        frequent_contexts = [
            context
            for context, next_counts in self.counts.items()
            if context and next_counts.total() >= min_count
        ]
        self.retained = {
            (),
            *(
                context
                for context in frequent_contexts
                if self.gain(context) >= settings.min_gain
            ),
        }

    def events(self, text):
        tokens = [END_TOKEN, *split_words(text, lower=True), END_TOKEN]
        return [
            (tuple(tokens[max(i - self.settings.max_depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token, left_out=0):
        next_counts = self.counts[context]
        discount = self.settings.discount
        count = next_counts[token] - left_out
        if not context:
            return (count + 1) / (next_counts.total() + len(next_counts) + 1)
        backoff_mass = (
            discount
            * (len(next_counts) - (left_out and not count))
            * self.probability(context[1:], token, left_out)
        )
        return (max(count - discount, 0) + backoff_mass) / (
            next_counts.total() - left_out
        )

    def gain(self, context):
        return sum(
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )

    def scores(self, text):
        events = Counter(self.events(text))
        n_known = 0
        base_score = 0
        score = 0
        for (context, token), count in events.items():
            longest_suffix = next(
                context[start:]
                for start in range(len(context) + 1)
                if context[start:] in self.retained
            )
            n_known += count * (token in self.counts[()])
            base_score += count * math.log10(self.probability((), token))
            score += count * math.log10(self.probability(longest_suffix, token))
        return events.total(), n_known, self.counts[()].total(), base_score, score


def train_and_score(spark, training_texts, rows, settings):
    """Train a suffix tree on `training_texts` and return the scores of the (doc_id, text) `rows`."""
    all_rows = [(TRAINING_ID, text) for text in training_texts] + list(rows)
    docs = table(spark, "doc_id bigint, text string", all_rows).repartition(3)
    docs = docs.withColumns({"score": lit(1), "block": lit(""), "learned": lit(True)})
    scored = score_by_suffix_tree(
        docs, col("doc_id") == TRAINING_ID, settings
    ).collect()
    assert len(scored) == len(all_rows)
    return [row for row in scored if row.doc_id != TRAINING_ID]


@pytest.mark.parametrize("group_tokens", [500_000, 5_000])
def test_scores_match_reference_implementation(uncoalesced, group_tokens):
    rng = random.Random(1)
    phrases = ["a b c", "x B d", "a a a a", "É", *(f"w{i}" for i in range(40))]
    texts = [
        " ".join(rng.choices(phrases, [9] * 4 + [1] * 40, k=rng.randrange(30)))
        for _ in range(150)
    ]
    texts += EDGE_CASE_TEXTS
    settings = TreeSettings(max_depth=3, group_tokens=group_tokens, passes=2)
    reference = ReferenceTree(texts, settings)
    assert {("a", "b"), ("x", "b")} <= reference.retained

    rows = list(enumerate([*texts[140:], "a b d never seen", "x b d"]))
    rows += [(-1, "a b c"), (-1, "a b c"), (-1, "x"), (None, "b")]
    actual = sorted(
        train_and_score(uncoalesced, texts, rows, settings),
        key=lambda row: (str(row.doc_id), row.n_tokens),
    )
    expected = sorted(
        ((doc_id, *reference.scores(text)) for doc_id, text in rows),
        key=lambda row: (str(row[0]), row[1]),
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(
    ("group_tokens", "max_trunk"), [(200, 1000), (600, 3), (500_000, 0)]
)
def test_rare_contexts_are_used_regardless_of_broadcast_limit(
    uncoalesced, group_tokens, max_trunk
):
    rng = random.Random(2)
    phrases = ["a b c", "x b d", "a", *(f"p{i} a b c q{i}" for i in range(30))]
    texts = [
        " ".join(rng.choices(phrases, [20] * 3 + [1] * 30, k=rng.randrange(12)))
        for _ in range(200)
    ]
    settings = TreeSettings(group_tokens=group_tokens, max_trunk=max_trunk, passes=3)
    reference = ReferenceTree(texts[:170], settings)
    rare_contexts = [
        context
        for context in reference.retained
        if reference.counts[context].total() < 0.01 * reference.counts[()].total()
    ]
    assert {1, 4} <= set(map(len, rare_contexts))

    texts += [
        "p1 a b c unseen p2 a b c q3 p4 x",
        None,
        "common but never learned " * 60,
    ]
    actual = sorted(
        train_and_score(uncoalesced, texts[:170], enumerate(texts), settings)
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(reference.scores(text), rel=1e-9) for text in texts
    ]


def test_frequent_word_and_duplicate_text_do_not_skew_groups(spark):
    rng = random.Random(3)
    settings = TreeSettings(group_tokens=2_000)
    texts = [
        " ".join(f"the w{rng.randrange(5_000)}" for _ in range(50)) for _ in range(400)
    ]
    texts += ["one text with many copies"] * 4_000
    docs = table(spark, "doc_id bigint, text string", enumerate(texts)).withColumn(
        "learned", lit(True)
    )
    with ScratchDir(spark, "blocks") as scratch:
        blocks = write_token_blocks(
            docs, scratch, compute_sample_rate(settings), settings.max_depth
        )
        model, _ = fit_trunk(blocks, find_trunk(blocks, settings), settings, scratch)
        tokens = grouped_tokens(
            blocks, spark.sparkContext.broadcast(model), range(model.trunk.n_groups)
        )
        sizes = [size for _, size in tokens.agg(F.sum(length("tokens") / 8)).collect()]
    assert sum(sizes) == 400 * 101 + 4_000 * 6
    assert max(sizes) < 1.5 * settings.group_tokens


def test_scores_are_zero_without_training_rows(spark):
    docs = table(spark, "doc_id bigint, text string", [(1, "two words")])
    assert tuple(score_by_suffix_tree(docs, learn_from=False).first()) == (
        1,
        3,
        0,
        0,
        0,
        0,
    )


def test_empty_input_produces_empty_output(spark):
    assert score_by_suffix_tree(
        table(spark, "doc_id bigint, text string", [])
    ).isEmpty()


@pytest.mark.parametrize(
    "wrong", [{"max_depth": 0}, {"min_count": 0}, {"passes": 0}, {"discount": 0}]
)
def test_rejects_non_positive_settings(wrong):
    with pytest.raises(ValueError, match="must be positive"):
        TreeSettings(**wrong)


def test_contexts_improve_held_out_log_likelihood(spark, dataset):
    rows = language_model_scores(spark, dataset("sf0.001")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    base_score, score = (
        sum(row[column] for row in rows if row.held_out)
        for column in ("base_score", "score")
    )
    assert base_score * 0.99 < score < 0
