import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from snapferry.llm import minhash
from snapferry.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from snapferry.llm.queries import document_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, components, generate_prose, split_words
from tests.support import assert_matches_sql, to_multiset, table

SCHEMA = "doc_id bigint, text string"


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_is_unbiased(bits):
    rng = random.Random(13)
    hasher = MinHash(shingle_words=2, bits=bits)
    errors = []
    for num_edits in range(100):
        texts = [
            text := generate_prose(rng, 150),
            apply_random_edits(rng, text, num_edits),
        ]
        left, right = (shingles(text, 2) for text in texts)
        _, signatures = hasher.sketch(hasher.shingle_sets(pa.array(texts)))
        errors.append(
            hasher.estimate(*signatures) - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.09


def test_components_spanning_many_tiles_match_brute_force(uncoalesced):
    rng = random.Random(14)
    texts = [generate_prose(rng, 80) for _ in range(3)]
    for _ in range(300):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(7)))
    texts += [*EDGE_CASE_TEXTS, "X", "", *(generate_prose(rng, 80) for _ in range(30))]
    rng.shuffle(texts)
    shingle_sets = [shingles(text, 2) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    component_ids = components(range(len(shingle_sets)), edges)

    rows = [*enumerate(texts), (7, texts[7]), (None, texts[7])]
    expected = [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n, _ in rows[:-1]
    ] + [(None, len(shingle_sets[7]), None, True)]
    hasher = MinHash(shingle_words=2, tile_shingles=6000)
    assert to_multiset(
        near_duplicates(table(uncoalesced, SCHEMA, rows), hasher)
    ) == to_multiset(expected)


def test_shared_boilerplate_triggers_extra_comparisons_only_for_near_duplicates(
    spark, monkeypatch
):
    def make_unique_words(key):
        return " ".join(f"w{key}x{i}" for i in range(35))

    boilerplate = (
        make_unique_words("a")
        + make_unique_words("b")
        + make_unique_words("c")
        + make_unique_words("d")
    )
    original_meet = minhash._meet
    compared_docs = []
    rows = [
        (doc_id, f"{boilerplate} {make_unique_words(doc_id)}") for doc_id in range(600)
    ]
    rows += [
        (1000 + doc_id, apply_random_edits(random.Random(doc_id), text, 6))
        for doc_id, text in rows[:20]
    ]

    def spy_meet(candidates_df, hasher, *, within_sides):
        compared_docs.extend(
            [] if within_sides else candidates_df.select("doc_id").collect()
        )
        return original_meet(candidates_df, hasher, within_sides=within_sides)

    monkeypatch.setattr(minhash, "_meet", spy_meet)
    result_df = near_duplicates(
        table(spark, SCHEMA, rows), MinHash(shingle_words=2, tile_shingles=15_000)
    )
    assert to_multiset(result_df.select("doc_id", "component_id")) == to_multiset(
        (doc_id, doc_id % 1000) for doc_id, _ in rows
    )
    assert 0 < len(compared_docs) < 100


def test_similarity_threshold_is_inclusive(spark):
    doc_specs = {1: ("a", 100), 2: ("a", 80), 3: ("b", 100), 4: ("b", 79)}
    rows = [
        (n, " ".join(f"{prefix}{i}" for i in range(size + 1)))
        for n, (prefix, size) in doc_specs.items()
    ]
    result_df = near_duplicates(table(spark, SCHEMA, rows), MinHash(shingle_words=2))
    assert to_multiset(result_df.select("doc_id", "component_id")) == to_multiset(
        [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(15)
    text = generate_prose(rng, 300)
    unique_rows = [
        (2, text),
        (5, generate_prose(rng, 300)),
        (6, None),
        (7, None),
        (None, "alone"),
    ]
    rows = [
        *unique_rows,
        (2, text),
        (3, text.replace(" ", "\n")),
        (4, apply_random_edits(rng, text, 2)),
    ]
    docs_df = table(spark, SCHEMA, rows).withColumns(
        {name: lit(1) for name in ("kept", "checksum", "row")}
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, 1, 1, 1) for row in unique_rows
    )
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, dataset):
    assert_matches_sql(document_duplicates, spark, dataset("sf0.001"))
