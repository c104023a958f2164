"""Deduplicate lines and passages across a corpus by hashing units of text.

Every line is a unit. Passages can also be pasted into the middle of a paragraph, where no line is duplicated, so every
run of `PASSAGE_WORDS` words is a unit too. A duplicate of at least that length is therefore removed in full, wherever
it starts and ends, while a shorter one is removed only if it is a whole line.

Few of these passages need to be shuffled. A passage can only be a duplicate if its anchor is: the window of
`WINDOW_WORDS` words in it with the smallest digest (winnowing; Schleimer et al., 2003). A first pass finds duplicate
lines and anchors. Adjacent passages that share an anchor form its context. If the context is identical at every
occurrence of the anchor, it is shuffled as a single unit instead of as individual passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from snapferry.llm.sieves import BloomFilter, broadcast_bloom_filter
from snapferry.llm.tasks import (
    map_blocks,
    concat_ranges,
    mark_run_starts,
    sanitize_text,
)
from snapferry.llm.words import Words, hash_strings, hash_spans
from snapferry.operators.relational import lookup_join
from snapferry.runtime import ScratchDir, short_lived_shuffles

WINDOW_WORDS = 32
PASSAGE_WORDS = 50

_WHITE_SPACE = " \t\n\v\f\r"
_MAX_RANK = 2**63 - 1
# Bloom filter bits per duplicate digest, with the size clamped to 16-256 MB. An overfull filter only shuffles more data.
_BITS_PER_MARK = 16
_FEWEST_ADDRESS_BITS = 27
_SIEVE_ADDRESS_BITS = 31
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def deduplicate_passages(
    docs: DataFrame, rank: Column | str = "doc_id", min_words: int = 5
) -> DataFrame:
    """Keep the earliest occurrence of each unit and remove the others from `text`.

    Units are compared by a 64-bit digest of their words, ignoring case and whitespace. The earliest occurrence is
    the first one in the document with the lowest integer `rank` (nulls last, ties broken by text checksum).
    Adjacent duplicate units are removed as one span, but spans of fewer than `min_words` words are kept, because
    such short lines repeat by chance.

    Every row is returned with all its columns plus two more, which replace any of the same name: `removed` lists
    the removed spans as start and end code point offsets in the original text, and `removed_chars` is their total
    length. Null and empty texts are unchanged, and a fully duplicated text becomes empty. Rows with the same rank
    and text count as one occurrence and get the same result. Empty input yields empty output.
    """
    ranked_df = docs.select(
        struct("*").alias("row"),
        coalesce(rank, lit(_MAX_RANK)).cast("bigint").alias("rank"),
        F.hash(sanitize_text()).alias("checksum"),
    )
    texts = ranked_df.select(
        "rank", "checksum", sanitize_text("row.text").alias("text")
    )
    duplicate_spans = (
        _find_duplicate_units(texts)
        .groupBy("rank", "checksum")
        .agg(collect_set("span").alias("spans"))
    )

    @arrow_udf("text string, removed array<struct<start: int, end: int>>")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(texts, spans, min_words)

    text_to_edit = when(col("spans").isNotNull(), sanitize_text("row.text"))
    # Mark the UDF nondeterministic, or a downstream filter would get a copy of it and run that in a separate worker.
    remove_spans_once = remove_spans.asNondeterministic()
    edited_df = lookup_join(ranked_df, duplicate_spans, ["rank", "checksum"]).select(
        "row", remove_spans_once(text_to_edit, "spans").alias("cut")
    )
    removed_chars = aggregate(
        "cut.removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    row = col("row").withField("text", coalesce("cut.text", "row.text"))
    row = row.withField("removed", col("cut.removed")).withField(
        "removed_chars", removed_chars
    )
    return edited_df.select(row.alias("row")).select("row.*")


def _find_duplicate_units(texts: DataFrame) -> DataFrame:
    """Return all but the earliest unit for each digest: rank, checksum, span (start and end packed into one integer).

    Duplicates within a block are resolved locally (`settled`) and salted to avoid skew, so even the most common line
    sends only one row per block to the task that ranks its digest.
    """
    schema = "digest bigint, rank bigint, checksum int, span bigint, settled boolean"
    units = map_blocks(
        texts, partial(_extract_block_units, _broadcast_duplicate_filter(texts)), schema
    )
    salt = when(col("settled"), xxhash64("rank", "checksum", "span"))
    digest_window = Window.partitionBy("digest", salt).orderBy(
        "rank", "checksum", "span"
    )
    return units.withColumn("place", F.rank().over(digest_window)).filter(
        "settled OR place > 1"
    )


def _broadcast_duplicate_filter(texts: DataFrame) -> Broadcast[BloomFilter]:
    """Broadcast a Bloom filter of duplicate digests, plus the bitwise complements of those whose context varies."""
    with short_lived_shuffles(texts.sparkSession), ScratchDir(
        texts.sparkSession, "marks"
    ) as scratch:
        digests = map_blocks(
            texts.select("text"),
            _count_block_digests,
            "digest bigint, uses bigint, around bigint",
        )
        context_varies = expr("min(around) != max(around) OR min(around) = 0").alias(
            "varies"
        )
        # Nearly all digests are unique, so map-side aggregation would save nothing.
        digest_counts = (
            digests.repartition("digest")
            .groupBy("digest")
            .agg(F.sum("uses").alias("uses"), context_varies)
        )
        filter_keys_expr = (
            "explode(if(varies, array(digest, ~digest), array(digest))) AS mark"
        )
        filter_keys, metrics = scratch.save_measured(
            digest_counts.filter("uses > 1").selectExpr(filter_keys_expr),
            marks=count("*"),
        )
        address_bits = max(
            (_BITS_PER_MARK * metrics["marks"]).bit_length(), _FEWEST_ADDRESS_BITS
        )
        return broadcast_bloom_filter(
            filter_keys, "mark", min(address_bits, _SIEVE_ADDRESS_BITS)
        )


def _count_block_digests(block: pa.RecordBatch) -> pa.RecordBatch:
    """Count the occurrences of each line and anchor. For anchors, `around` is the context digest, or 0 if it varies."""
    words = Words(block["text"])
    hashes = _hash_lowercase_words(words)
    anchors, (first, stop) = _find_anchors(words, hashes)
    # A longer context contains its anchor twice, so its passages may duplicate each other.
    anchor_repeats = stop - first > 2 * PASSAGE_WORDS - WINDOW_WORDS
    occurrences = np.concatenate(
        [
            hash_spans(hashes, *_find_line_bounds(words)),
            anchors,
            anchors[anchor_repeats],
        ]
    )
    digests, counts = np.unique(occurrences, return_counts=True)
    anchor_contexts = hash_spans(hashes, first, stop).view(np.int64) * ~anchor_repeats
    anchor_indices = np.searchsorted(digests, anchors)
    context_digests = np.zeros(len(digests), np.int64)
    not_anchor = np.ones(len(digests), bool)
    context_digests[anchor_indices], not_anchor[anchor_indices] = anchor_contexts, False
    context_digests[
        anchor_indices[context_digests[anchor_indices] != anchor_contexts]
    ] = 0
    return pa.record_batch(
        {
            "digest": digests.view(np.int64),
            "uses": counts,
            "around": pa.array(context_digests, mask=not_anchor),
        }
    )


def _extract_block_units(
    duplicate_filter: Broadcast[BloomFilter], block: pa.RecordBatch
) -> pa.RecordBatch:
    block = block.sort_by([("rank", "ascending"), ("checksum", "ascending")])
    block = block.filter(
        mark_run_starts(block["rank"].to_numpy(), block["checksum"].to_numpy())
    )
    words = Words(block["text"])
    hashes = _hash_lowercase_words(words)
    anchors, context_bounds = _find_anchors(words, hashes)
    anchor_repeats = duplicate_filter.value.passes(anchors)
    context_varies = duplicate_filter.value.passes(~anchors)
    first, stop = context_bounds[:, anchor_repeats & context_varies]
    passage_starts = concat_ranges(first, stop - first - PASSAGE_WORDS + 1)
    first, stop = np.hstack(
        [
            _find_line_bounds(words),
            context_bounds[:, anchor_repeats & ~context_varies],
            [passage_starts, passage_starts + PASSAGE_WORDS],
        ]
    )
    digest = hash_spans(hashes, first, stop).view(np.int64)
    is_candidate = duplicate_filter.value.passes(digest) | (
        stop - first >= PASSAGE_WORDS
    )
    digest, first, stop = digest[is_candidate], first[is_candidate], stop[is_candidate]
    order = np.lexsort((first, digest))
    digest, first, stop = digest[order], first[order], stop[order]
    doc = np.repeat(np.arange(len(block)), words.counts)[first]

    # In periodic text, a duplicate passage can overlap its own first occurrence, which must stay intact.
    is_first_in_doc = mark_run_starts(digest, doc)
    non_overlapping = is_first_in_doc | (
        first
        >= np.minimum(stop, first + PASSAGE_WORDS)[is_first_in_doc][
            np.cumsum(is_first_in_doc) - 1
        ]
    )
    is_block_duplicate = ~mark_run_starts(digest)
    selected = np.flatnonzero(non_overlapping)[np.argsort(first[non_overlapping])]
    doc, first, stop = doc[selected], first[selected], stop[selected]

    # Extend each unit to the start of the next word, so that adjacent units are contiguous.
    code_points = np.cumsum(words.data & 0xC0 != 0x80, dtype=np.int32)
    end_byte = np.minimum(
        np.append(words.starts, len(words.data))[stop], words.bounds[doc + 1] - 1
    )
    start, end = (
        code_points[byte] - code_points[words.bounds[doc]]
        for byte in (words.starts[first], end_byte)
    )
    return pa.record_batch(
        {
            "digest": digest[selected],
            "rank": block["rank"].take(doc),
            "checksum": block["checksum"].take(doc),
            "span": start.astype(np.int64) << 32 | end,
            "settled": is_block_duplicate[selected],
        }
    )


def _hash_lowercase_words(words: Words) -> np.ndarray:
    return hash_strings(pc.utf8_lower(words.distinct))[words.codes]


def _find_line_bounds(words: Words) -> np.ndarray:
    """Return the start and exclusive end word indices of each non-blank line as a (2, n) array."""
    breaks = np.unique(
        np.append(
            0, np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        )
    )
    return np.stack([breaks[:-1], breaks[1:]])


def _find_anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor digests, and the start and exclusive end word indices of their contexts as a (2, n) array."""
    passage_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - PASSAGE_WORDS + 1, 0)
    )
    window_starts = np.arange(max(len(words) - WINDOW_WORDS + 1, 0))
    digests = hash_spans(hashes, window_starts, window_starts + WINDOW_WORDS)
    rolling_min = digests.copy()
    for shift in range(1, PASSAGE_WORDS - WINDOW_WORDS + 1):
        np.minimum(rolling_min[:-shift], digests[shift:], out=rolling_min[:-shift])
    anchors = rolling_min[passage_starts]
    is_run_start = mark_run_starts(
        anchors, passage_starts - np.arange(len(passage_starts))
    )
    return anchors[is_run_start], np.stack(
        [
            passage_starts[is_run_start],
            passage_starts[np.roll(is_run_start, -1)] + PASSAGE_WORDS,
        ]
    )


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, min_words: int
) -> pa.StructArray:
    cleaned_texts = [None] * len(texts)
    removed = [[]] * len(texts)
    for row in pc.indices_nonzero(texts.is_valid()).to_pylist():
        text = texts[row].as_py()
        removed[row] = list(
            _merge_removal_spans(text, np.sort(spans[row].values.to_numpy()), min_words)
        )
        bounds = [0, *(bound for span in removed[row] for bound in span), len(text)]
        cleaned_texts[row] = "".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), pa.array(removed, _SPANS_TYPE)],
        ["text", "removed"],
    )


def _merge_removal_spans(
    text: str, spans: np.ndarray, min_words: int
) -> Iterator[tuple[int, int]]:
    """Merge sorted spans. Each includes its trailing whitespace, or its leading whitespace if it ends a line."""
    starts = spans >> 32
    ends = np.maximum.accumulate(spans & 0xFFFFFFFF)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    for start, end in zip(
        starts[np.append(0, gaps + 1)].tolist(),
        ends[np.append(gaps, -1)].tolist(),
        strict=True,
    ):
        passage = text[start:end].rstrip(_WHITE_SPACE)
        if len(passage.encode().split(maxsplit=min_words)) < min_words:
            continue
        extended_start = start
        trimmed_end = start + len(passage)
        while extended_start and text[extended_start - 1] in _WHITE_SPACE:
            extended_start -= 1
        if not extended_start or end == len(text):
            yield extended_start, end
        elif text.count("\n", trimmed_end, end) > text.count(
            "\n", extended_start, start
        ):
            yield extended_start, trimmed_end
        else:
            yield start, end
