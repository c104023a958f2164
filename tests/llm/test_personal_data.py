"""All addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from snapferry.llm.boosting import (
    BoostingSettings,
    find_best_threshold,
    fit_platt_scaling,
    fit_trees,
    sigmoid,
)
from snapferry.llm.identifiers import PII_KINDS, find_candidate_spans, find_strict_spans
from snapferry.llm.personal_data import find_personal_data, redact, train_detector
from snapferry.llm.planting import LABELLED_SCHEMA, generate_synthetic_examples
from snapferry.llm.queries import personal_data_spans, read_corpus_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
)
from tests.support import to_multiset, collect_by_key, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = "a|_|@|b.c|.|1|25|0256|1.2|+4| |-|(|\n|😀|4111 1111 |11111111".split("|")

# Handwritten, independently of the synthetic example generator.
REDACTIONS = {
    "Write to zoë.b@example.org today": "Write to [EMAIL] today",
    "I am jo.doe [at] example [dot] com, thanks": "I am [EMAIL], thanks",
    "The peer 2001:db8:85a3::8a2e:370:7334 left": "The peer [IP] left",
    "😀 from 192.0.2.7.": "😀 from [IP].",
    "Ring us on (202) 555-0143 after six": "Ring us on [PHONE] after six",
    "Her phone is 2025550143, she said": "Her phone is [PHONE], she said",
    "Paid by amex 3782 822463 10005 in May": "Paid by amex [CARD] in May",
    "Both 4111111111111111 5555555555554444 expired": "Both [CARD] [CARD] expired",
    "Then +1 (202) 555-0143 192.0.2.7 follow": "Then [PHONE] [IP] follow",
    "Send it to DE89 3704 0044 0532 0130 00 please": "Send it to [IBAN] please",
    "Filed under 219-09-9999 last year": "Filed under [NATIONAL_ID] last year",
    'api_key = "9f86d081884c7d659a2feaa0c55ad015"': 'api_key = "[SECRET]"',
}
NON_PII_TEXTS = [
    "Your order 2025550143 has shipped",
    "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015 on Monday",
    "It ran from 1998-2004 and again on 2021-03-15 at 12:30:45.",
    "Licensed under the Apache License, Version 2.0.",
    "The book has ISBN 978-3-161-48410-0 and pi is 3.14159265",
    "More is available at example.com for 12 500 000 people",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(
            sum(map(int, str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def make_corpus(spark, lang):
    rng = random.Random(lang)
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        make_documents((doc_id, generate_prose(rng, 60, lang)) for doc_id in range(50)),
    )


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(make_corpus(spark, "en")))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_reference_regexes(text):
    assert sorted(find_strict_spans(text)) == sorted(reference_spans(text))


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(1).random((3000, 4))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)
    trees = fit_trees(
        samples[:2000], labels[:2000], BoostingSettings(trees=20, depth=3)
    )
    assert ((trees.margins(samples[2000:]) > 0) == labels[2000:]).mean() > 0.95

    def traverse_tree(sample, features, thresholds, leaves, node=0):
        while node < len(thresholds):
            node = 2 * node + (2 if sample[features[node]] > thresholds[node] else 1)
        return leaves[node - len(thresholds)]

    ensemble = list(zip(trees.features, trees.cuts, trees.leaves, strict=True))
    expected = [
        sum(traverse_tree(sample, *tree) for tree in ensemble)
        for sample in samples[:50]
    ]
    np.testing.assert_allclose(trees.margins(samples[:50]), expected)


def test_calibration_corrects_overconfidence_and_false_negative_cost_lowers_threshold():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 40_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    np.testing.assert_allclose(
        fit_platt_scaling(4 * logits + 2, labels), [0.25, -0.5], atol=0.04
    )
    thresholds = [find_best_threshold(sigmoid(logits), labels, cost) for cost in (1, 4)]
    np.testing.assert_allclose(thresholds, [0.5, 0.2], atol=0.05)


def test_detects_pii_in_held_out_examples_in_another_language(spark, detector):
    examples = generate_synthetic_examples(
        make_corpus(spark, "de"), texts=3300
    ).collect()[2500:]
    detections = detector.find(
        pa.array([example.text for example in examples])
    ).to_pylist()
    true_spans = {
        (row, *span) for row, example in enumerate(examples) for span in example.spans
    }
    candidate_spans = {
        (row, *span)
        for row, example in enumerate(examples)
        for span in find_candidate_spans(example.text)
    }
    predicted_spans = {
        (row, *list(span.values())[:3]): span
        for row, spans in enumerate(detections)
        for span in spans
    }
    assert len(true_spans & candidate_spans) > 0.99 * len(true_spans) and len(
        candidate_spans
    ) > 3 * len(true_spans)
    for kind in PII_KINDS:
        expected_spans = {span for span in true_spans if span[1] == kind}
        model_spans = {
            span
            for span, finding in predicted_spans.items()
            if span[1] == kind and not finding["strict"]
        }
        assert len(expected_spans & predicted_spans.keys()) > 0.92 * len(
            expected_spans
        ), kind
        assert len(model_spans & expected_spans) > 0.92 * len(model_spans), kind
    scores_and_labels = [
        (finding["probability"], span in true_spans)
        for span, finding in predicted_spans.items()
        if not finding["strict"]
    ]
    mean_probability, precision = np.mean(scores_and_labels, axis=0)
    assert abs(mean_probability - precision) < 0.03


def test_redaction_depends_on_context(spark, detector):
    texts = [*REDACTIONS, *NON_PII_TEXTS]
    redacted = collect_by_key(
        redact(
            find_personal_data(
                table(spark, DOCUMENTS_SCHEMA, make_documents(enumerate(texts))),
                detector,
            )
        )
    )
    assert [redacted[doc_id].text for doc_id in range(len(texts))] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_scans_edge_case_rows_in_full(spark, detector):
    adversarial_texts = [
        "9" * 200_000,
        "a@" * 100_000,
        "0" * 5000 + ".1.1",
        "1 " * 3000,
        "+(" * 100_000,
    ]
    texts_with_phone = [
        f"{text}, call (202) 555-0143"
        for text in [*EDGE_CASE_TEXTS[1:], *adversarial_texts]
    ]
    rows = make_documents(
        [*enumerate(EDGE_CASE_TEXTS), *((None, text) for text in texts_with_phone * 2)]
    )
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows).withColumn("spans", lit("old"))
    result_df = find_personal_data(docs_df, detector)
    assert result_df.columns == docs_df.columns
    for row in result_df.collect():
        expected = (
            [("phone", len(row.text) - 14, len(row.text))] if row.doc_id is None else []
        )
        assert [span[:3] for span in row.spans] == expected
    assert to_multiset(
        redact(result_df).filter("doc_id IS NOT NULL").select("text")
    ) == to_multiset((text,) for text in EDGE_CASE_TEXTS)
    assert redact(find_personal_data(docs_df.limit(0), detector)).isEmpty()


def test_finds_only_strict_matches_without_training_examples(spark):
    detector = train_detector(
        table(spark, LABELLED_SCHEMA, [(None, None), ("nothing here", [None])])
    )
    (spans,) = detector.find(pa.array(["a@example.com or (202) 555-0143"])).to_pylist()
    assert [span["kind"] for span in spans] == ["email"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert personal_data_spans(spark, str(tmp_path)).isEmpty()


def test_reports_strict_spans_and_secrets_for_all_documents(spark, dataset):
    results = collect_by_key(personal_data_spans(spark, dataset("sf0.01")))
    docs = read_corpus_table(spark, dataset("sf0.01"), "documents").collect()
    assert len(results) == len(docs)
    for doc in docs:
        strict_spans, row = reference_spans(doc.text), results[doc.doc_id]
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in strict_spans]
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w{40})"', doc.text)
        ]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in strict_spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert {*formatted_spans, *secret_spans} <= set(row.spans.split(","))
        assert re.search("[0-9]{3}|@", doc.text) or strict_spans or not row.spans
