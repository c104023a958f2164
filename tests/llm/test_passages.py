import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import lit

from snapferry.llm.passages import PASSAGE_WORDS, deduplicate_passages
from snapferry.llm.queries import deduplicated_passages, read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, split_words
from tests.support import to_multiset, collect_by_key, table

SCHEMA = "doc_id bigint, text string"


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_keeps_first_occurrence_of_line_and_reports_original_offsets(uncoalesced):
    line = "Über five words stand here"
    rows = [
        (3, f"😀 first\n  üBER five\twords stand here \nlast\n{line}"),
        (1, f"Short.\n{line}\nown words\n{line}\nthe end"),
        (2, f"{line}\nShort.\nnew here\nShort.\nand more"),
        (4, line),
    ]
    results = collect_by_key(
        deduplicate_passages(table(uncoalesced, SCHEMA, rows).repartition(3))
    )
    assert {doc_id: row.text for doc_id, row in results.items()} == {
        1: f"Short.\n{line}\nown words\nthe end",
        2: "new here\nShort.\nand more",
        3: "😀 first\n  last",
        4: "",
    }
    for doc_id, text in rows:
        assert remove_spans(text, results[doc_id].removed) == results[doc_id].text
        assert results[doc_id].removed_chars == len(text) - len(results[doc_id].text)


def test_removes_duplicate_passages_embedded_in_lines(uncoalesced):
    rng = random.Random(7)
    sentences = generate_prose(rng, 60)
    unpunctuated = [
        generate_prose(rng, PASSAGE_WORDS).lower().replace(".", "") for _ in range(40)
    ]
    passages = [sentences] * 40 + unpunctuated + unpunctuated
    rows = [
        (
            n,
            f"{generate_prose(rng, 45)[:-1]} {passage} {generate_prose(rng, 45).lower()}",
        )
        for n, passage in enumerate(passages)
    ]
    results = collect_by_key(
        deduplicate_passages(table(uncoalesced, SCHEMA, rows).repartition(4))
    )

    assert all(results[n].text == rows[n][1] for n in [0, *range(40, 80)])
    assert all(
        results[n].text.count(" ") in range(87, 90)
        and sentences[:40] not in results[n].text
        for n in range(1, 40)
    )
    removed_word_counts = [
        len(split_words(rows[n][1])) - len(split_words(results[n].text))
        for n in range(80, 120)
    ]
    assert all(
        PASSAGE_WORDS <= count <= PASSAGE_WORDS + 2 for count in removed_word_counts
    )


@pytest.mark.parametrize("full_sieve", [False, True])
def test_removes_entire_duplicate_that_starts_and_ends_mid_sentence(
    uncoalesced, monkeypatch, full_sieve
):
    if full_sieve:
        monkeypatch.setattr("snapferry.llm.passages._SIEVE_ADDRESS_BITS", 6)
    rng = random.Random(8)
    source_words = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(source_words))]
    for n in range(1, 40):
        start = rng.randrange(300)
        length = PASSAGE_WORDS + n - 1
        rows.append(
            (
                n,
                " ".join(
                    [f"before{n}", *source_words[start : start + length], f"after{n}"]
                ),
            )
        )
    result_df = deduplicate_passages(table(uncoalesced, SCHEMA, rows).repartition(4))
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [rows[0], *((n, f"before{n} after{n}") for n in range(1, 40))]
    )


@pytest.mark.parametrize("min_words", [1, 5])
def test_removed_spans_match_reference_implementation(uncoalesced, min_words):
    rng = random.Random(9)
    source_words = generate_prose(rng, 3000).split()
    lines = [generate_prose(rng, size) for size in (1, 2, 4, 5, 9, 70)]

    def generate_segment():
        start = rng.randrange(2900)
        excerpt = " ".join(
            source_words[start : start + rng.choice((20, 35, 49, 50, 51, 90))]
        )
        return rng.choice(
            (f" {excerpt} ", f" {excerpt} ", f"\n{rng.choice(lines)}\n")
        ) + generate_prose(rng, 12)

    texts = ["".join(generate_segment() for _ in range(5)) for _ in range(60)]
    seen = set()
    expected = []
    for text in texts:
        words, duplicate_indices = split_words(text.lower()), set()
        line_ends = accumulate(
            (len(split_words(line)) for line in text.split("\n")), initial=0
        )
        passages = (
            (i, i + PASSAGE_WORDS) for i in range(len(words) - PASSAGE_WORDS + 1)
        )
        for start, end in sorted({*pairwise(line_ends), *passages}):
            duplicate_indices.update(
                range(start, end) if (ngram := tuple(words[start:end])) in seen else ()
            )
            seen.add(ngram)
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(words)), duplicate_indices.__contains__
            )
            if is_duplicate
        )
        expected.append(
            [[run[0], run[-1] + 1] for run in runs if len(run) >= min_words]
        )

    results = sorted(
        deduplicate_passages(
            table(uncoalesced, SCHEMA, enumerate(texts)), min_words=min_words
        ).collect()
    )
    spans = [
        [[len(split_words(texts[n][:offset])) for offset in span] for span in removed]
        for n, _, removed, _ in results
    ]
    assert spans == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    duplicate_text = "these two rows are the very same"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, duplicate_text),
        (9, duplicate_text),
        (None, duplicate_text),
    ]
    docs_df = table(spark, SCHEMA, rows).withColumns(
        {name: lit("mine") for name in ("rank", "spans", "row", "removed")}
    )
    result_df = deduplicate_passages(docs_df)
    periodic_text = " ".join(["word"] * PASSAGE_WORDS)
    expected = [
        (doc_id, {5: periodic_text, None: ""}.get(doc_id, text), *["mine"] * 3)
        for doc_id, text in rows
    ]
    assert result_df.columns == [*docs_df.columns, "removed_chars"]
    assert to_multiset(result_df.drop("removed", "removed_chars")) == to_multiset(
        expected
    )
    assert deduplicate_passages(docs_df.limit(0)).isEmpty()


def test_removes_only_previously_seen_text_and_leaves_no_duplicate_passages(
    spark, dataset
):
    results = collect_by_key(deduplicated_passages(spark, dataset("sf0.001")))
    seen_words, seen_passages = set(), set()
    for doc in sorted(
        read_corpus_table(spark, dataset("sf0.001"), "documents").collect()
    ):
        result, words = results[doc.doc_id], split_words(doc.text.lower())
        assert remove_spans(doc.text, result.removed) == result.text
        remaining_words = split_words(result.text.lower())
        seen_words.update(remaining_words)
        assert seen_words.issuperset(words)
        original_passages, remaining_passages = (
            {
                tuple(tokens[i : i + PASSAGE_WORDS])
                for i in range(len(tokens) - PASSAGE_WORDS + 1)
            }
            for tokens in (words, remaining_words)
        )
        assert not remaining_passages & seen_passages
        seen_passages |= original_passages


def test_removes_every_word_of_passages_seen_in_earlier_documents(spark, dataset):
    results = collect_by_key(deduplicated_passages(spark, dataset("sf0.01")))
    seen_hashes = set()
    for doc in sorted(
        read_corpus_table(spark, dataset("sf0.01"), "documents").collect()
    ):
        words = split_words(doc.text.lower())
        passage_hashes = [
            hash(tuple(words[i : i + PASSAGE_WORDS]))
            for i in range(len(words) - PASSAGE_WORDS + 1)
        ]
        duplicate_indices = {
            i + j
            for i, passage_hash in enumerate(passage_hashes)
            if passage_hash in seen_hashes
            for j in range(PASSAGE_WORDS)
        }
        removed_ranges = (
            range(*(len(split_words(doc.text[:offset])) for offset in span))
            for span in results[doc.doc_id].removed
        )
        assert not duplicate_indices.difference(*removed_ranges)
        seen_hashes.update(passage_hashes)
