"""Quality filter tests. The low-quality samples are deliberately corrupted prose."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from snapferry.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon,
    evaluate_quality,
)
from snapferry.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    split_words,
)
from tests.support import to_multiset, table


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force_without_language_profiles(spark):
    rng = random.Random(9)
    parts = ["a", "b", "B", "é#", "<|>", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b a b",
        *("".join(rng.choices(parts, k=5 * size)) for size in range(120)),
    ]
    docs = table(
        spark, DOCUMENTS_SCHEMA, make_documents(enumerate(texts), lang=None)
    ).withColumn("kept", lit("mine"))
    assert fit_language_profiles(docs) == fit_language_profiles(docs.limit(0)) == []
    actual = evaluate_quality(docs, []).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        ~col("kept"),
    )
    assert to_multiset(actual) == to_multiset(
        (n, *reference_counts(text), reference_counts(text)[-1])
        for n, text in enumerate(texts)
    )


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        ([0.5, 0.5, 0.0], [0.1, 0.6, 0.3]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.2, 0.8], [0.2, 0.8]),
    ]
    df = table(spark, "p array<double>, q array<double>", pairs)
    for p, q, actual in df.select("*", jensen_shannon(col("p"), col("q"))).collect():
        terms = (
            a * math.log2(2 * a / (a + b)) / 2
            for a, b in zip(p + q, q + p, strict=True)
            if a
        )
        assert actual == pytest.approx(math.sqrt(sum(terms)), abs=1e-7)


def test_drops_divergent_texts_and_keeps_prose(spark):
    rng = random.Random(10)
    clean_rows = [
        row
        for lang in ("en", "de")
        for row in make_documents(
            [(n, generate_prose(rng, 200, lang)) for n in range(20)], lang
        )
    ]
    mislabelled = generate_prose(rng, 300, "de")
    unknown_lang_text = " ".join(word * 2 for word in generate_prose(rng, 300).split())
    clean_rows += [
        *make_documents([(None, mislabelled)] * 2),
        *make_documents([(50, unknown_lang_text)], "xx"),
    ]
    text = generate_prose(rng, 600)
    low_quality_texts = [
        None,
        text.upper(),
        text.replace(" ", "### "),
        " ".join(word for word in text.split() if len(word) > 5),
    ]
    conflicting_columns = {name: lit(1) for name in ("words", "row", "verdict", "kept")}
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        clean_rows + make_documents(enumerate(low_quality_texts, 100)),
    ).withColumns(conflicting_columns)
    profiles = fit_language_profiles(docs)
    lenient_rules = QualityRules(spare_unknown_languages=True)
    assert to_multiset(drop_low_quality(docs, profiles, lenient_rules)) == to_multiset(
        (*row, 1, 1, 1, 1) for row in clean_rows
    )
    assert to_multiset(drop_low_quality(docs, profiles)) == to_multiset(
        (*row, 1, 1, 1, 1) for row in clean_rows if row[2] != "xx"
    )


def test_distances_and_verdicts_match_reference_for_any_language_label(spark):
    def js_distance(p, q):
        terms = (
            a * math.log2(2 * a / (a + b)) / 2
            for a, b in zip(p + q, q + p, strict=True)
            if a > 0
        )
        return math.sqrt(sum(terms))

    def class_distance(text, profile):
        predicates = (
            str.isspace,
            str.islower,
            str.isupper,
            str.isdigit,
            ".".__eq__,
            "#".__eq__,
        )
        return js_distance(
            [sum(map(predicate, text)) / len(text) for predicate in predicates],
            profile.class_shares,
        )

    def word_distance(text, profile):
        frequencies = [
            text.split().count(word) / len(text.split()) for word in profile.words
        ]
        return js_distance(
            [*frequencies, 1 - sum(frequencies)],
            [*profile.word_shares, 1 - sum(profile.word_shares)],
        )

    def expected_distance(distance_fn, threshold, text, lang):
        distances = {profile.lang: distance_fn(text, profile) for profile in profiles}
        return (
            distances[lang]
            if distances.get(lang, 1) <= threshold
            else min(distances.values())
        )

    rng = random.Random(11)
    clean_rows = [
        row
        for lang in ("en", "de")
        for row in make_documents(
            [(n, generate_prose(rng, 200, lang)) for n in range(12)], lang
        )
    ]
    profiles = fit_language_profiles(table(spark, DOCUMENTS_SCHEMA, clean_rows))
    text = generate_prose(rng, 600)
    long_words = [word for word in text.split() if len(word) > 5]
    texts = [
        text,
        text.upper(),
        text.replace(" ", "#7 "),
        " ".join(long_words),
        " ".join(long_words[:100]),
    ]
    rows = [
        row
        for lang in ("en", "de", "zz", None)
        for row in make_documents(enumerate(texts), lang)
    ]
    for row in evaluate_quality(
        table(spark, DOCUMENTS_SCHEMA, rows), profiles
    ).collect():
        assert row.class_distance == pytest.approx(
            expected_distance(class_distance, 0.2, row.text, row.lang), abs=1e-6
        )
        assert row.word_distance == pytest.approx(
            expected_distance(word_distance, 0.3, row.text, row.lang), abs=1e-6
        )
        assert row.kept == (row.doc_id in (0, 4))


def test_rare_language_is_filtered_by_word_distribution(spark):
    rng = random.Random(19)
    clean_rows = make_documents(
        ((n, generate_prose(rng, 200, "de")) for n in range(12)), "de"
    )
    low_quality_text = " ".join(
        word for word in generate_prose(rng, 600, "de").split() if len(word) > 5
    )
    english_rows = make_documents((n, "the end") for n in range(100, 15_000))
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        clean_rows + make_documents([(50, low_quality_text)], "de") + english_rows,
    )
    profiles = fit_language_profiles(docs)
    assert [profile.lang for profile in profiles] == ["de", "en"]
    assert to_multiset(drop_low_quality(docs, profiles)) == to_multiset(clean_rows)


def test_profile_includes_long_common_words(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        make_documents(((n, f"ja kuitenkin esimerkiksi {n}") for n in range(10)), "fi"),
    )
    (profile,) = fit_language_profiles(docs)
    assert (profile.words, profile.word_shares) == (
        ["esimerkiksi", "ja", "kuitenkin"],
        [0.25] * 3,
    )


def test_profile_is_robust_to_one_third_duplicate_spam(spark):
    rng = random.Random(18)
    clean_rows = make_documents((n, generate_prose(rng, 200)) for n in range(40))
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        clean_rows + make_documents((n, "buy NOW!! " * 2000) for n in range(40, 60)),
    )
    assert to_multiset(
        drop_low_quality(docs, fit_language_profiles(docs))
    ) == to_multiset(clean_rows)


def test_verdicts_match_labels_without_python_udf_or_shuffle(spark, dataset):
    verdicts = quality_verdicts(spark, dataset("sf0.01"))
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    rows = verdicts.join(
        read_corpus_table(spark, dataset("sf0.01"), "labels"), "doc_id"
    ).collect()
    base_passed_rows = [row for row in rows if not row.base_failed]
    assert sum(row.kept != row.quality for row in base_passed_rows) < 0.02 * len(
        base_passed_rows
    )
