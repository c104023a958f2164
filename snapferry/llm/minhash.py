"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

1. Compute a signature (the packed low bits of the MinHash values) for each document, and one LSH key per band of
   full values. Documents with identical shingle sets are linked immediately, and only one of them is processed further.
2. Documents that share a band key are candidates. Candidate pairs are never materialized. Instead, each document is
   assigned to the bucket (`home`) of its lowest candidate, and buckets are split into tiles of bounded size. Each task
   takes two tiles, prefilters their candidates by counting matching signature bits, verifies the rest against their
   full shingle sets, and returns a spanning forest.
3. Compare every tile with the first tile of its bucket, which connects a near-duplicate cluster of any size in linear
   work. Then compare the tiles that still share a band key between unconnected documents, so that no candidate
   is missed.
4. A band key that spans many tiles and whose documents are mostly still unlinked comes from boilerplate, and would
   require comparing all of those tiles. Its documents use prefix filtering instead: any two that reach the threshold
   must share one of their rarest shingles (Xiao et al., 2008). Near duplicates share those shingles too, so prefix
   filtering would not help for their bands.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_digest

from snapferry.llm.tasks import (
    split_into_blocks,
    list_array,
    map_blocks,
    lists_to_matrix,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
    sanitize_text,
)
from snapferry.llm.words import Words, mix64, hash_spans
from snapferry.operators.bloom import BloomFilter
from snapferry.operators.graph import connected_components
from snapferry.operators.relational import lookup_join
from snapferry.operators.survivors import top_n_per_key
from snapferry.runtime import ScratchDir

# Pairs whose estimated similarity is more than this many standard errors below the threshold are dropped unverified.
_PREFILTER_STD_ERRORS = 5.5
# Fixed weight added to each document's shingle count, which bounds the number of documents per tile.
_DOCUMENT_WEIGHT = 500
# A band key must span more tiles than this to be treated as boilerplate. The value does not affect results.
_FEW_TILES_THRESHOLD = 3
# Shingles in more documents than this all rank last, ordered by hash, so their frequencies need no lookup.
_RARE_SHINGLE_THRESHOLD = 20


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is three in a million for a pair exactly at the threshold, and seven
    in a billion at a similarity of 0.85. `bits` must divide 64. A tile holds about `tile_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    bits: int = 4
    tile_shingles: int = 600_000

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def signature_longs(self) -> int:
        return math.ceil(self.minima * self.bits / 64)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = hash_spans(
            words.hashes(), starts, starts + np.repeat(widths, counts)
        )
        sorted_shingles = (
            np.sort(shingles[start:stop])
            for start, stop in pairwise(sizes_to_offsets(counts).tolist())
        )
        return [shingles[mark_run_starts(shingles)] for shingles in sorted_shingles]

    def sketch(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and packed signature of each set. Both are meaningless for an empty set."""
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = sizes > 0
        starts = sizes_to_offsets(sizes)[:-1]
        shingles = np.concatenate(sets)
        min_hashes = np.zeros(
            (self.signature_longs * 64 // self.bits, len(sets)), np.uint64
        )
        permuted = np.empty_like(shingles)
        for row, multiplier in enumerate(
            mix64(np.arange(self.minima, dtype=np.uint64)) | np.uint64(1)
        ):
            min_hashes[row, non_empty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts[non_empty]
            )
        min_hashes = mix64(min_hashes.T)
        keys = (
            min_hashes[:, : self.minima]
            .reshape(len(sets), self.bands, self.band_rows)
            .sum(axis=2)
        )
        low_bits = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            len(sets), self.signature_longs, -1
        )
        return keys, (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one signature to others, correcting for low bits that match by chance."""
        diff_bits = others ^ signature
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(1 << step)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
        return 1 - mismatches / self.minima / (1 - 2.0**-self.bits)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair is verified exactly."""
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        return (
            self.threshold
            - _PREFILTER_STD_ERRORS
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.minima)
            / no_collision_prob
        )


def near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Group documents with similar shingle sets, returning doc_id, n_shingles, component_id and kept per input row.

    Words are compared after ASCII lowercasing. A text shorter than one shingle counts as a single shingle; null and
    blank texts have no shingles and are never linked. Two documents are linked if the Jaccard similarity of their
    full sets reaches the threshold. component_id is the lowest doc_id in the connected component, and kept is true
    if it equals the row's doc_id. Rows with the same doc_id share their links. A row with a null doc_id is never
    linked, has a null component_id and is kept. Other columns are ignored, and empty input yields empty output.
    """
    return _find_duplicate_groups(docs, method).drop("checksum")


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all their columns, deduplicated on doc_id and text."""
    key_cols = ["doc_id", "checksum"]
    keyed_df = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64(sanitize_text()).alias("checksum")
    )
    distinct_df = top_n_per_key(
        keyed_df, key_cols, [to_json(col("row").dropFields("text"))]
    )
    return distinct_df.join(
        _find_duplicate_groups(docs, method).filter("NOT kept"), key_cols, "left_anti"
    ).select("row.*")


def _find_duplicate_groups(docs: DataFrame, method: MinHash) -> DataFrame:
    """Return the result of `near_duplicates` plus the checksum of each text."""
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    texts = texts.withColumn("checksum", xxhash64("text"))
    schema = "doc_id long, checksum long, n_shingles long, digest binary, bands array<long>, signature array<long>"
    sketches = ScratchDir(docs.sparkSession, "minhash").save(
        map_blocks(texts, partial(_sketch_block, method), schema)
    )

    with ScratchDir(docs.sparkSession, "candidates") as scratch:
        eligible_df = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_df = scratch.save(
            top_n_per_key(eligible_df, ["digest"], [col("doc_id"), col("checksum")])
        )
        representatives = distinct_df.selectExpr("digest", "doc_id AS label")
        exact_edges = lookup_join(
            eligible_df.select("doc_id", "digest"), representatives, "digest"
        ).select("doc_id", "label")
        components = connected_components(
            exact_edges.union(
                _find_similarity_edges(distinct_df, texts, method, scratch)
            )
        )

    return lookup_join(sketches, components, {"doc_id": "node"}).selectExpr(
        "doc_id",
        "checksum",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def _sketch_block(method: MinHash, block: pa.RecordBatch) -> pa.RecordBatch:
    sets = method.shingle_sets(block["text"])
    bands, signature = (
        list_array(
            values.ravel().view(np.int64), np.arange(len(sets) + 1) * values.shape[1]
        )
        for values in method.sketch(sets)
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "checksum": block["checksum"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxh3_128_digest(shingles) for shingles in sets],
            "bands": bands,
            "signature": signature,
        }
    )


def _find_similarity_edges(
    sketches: DataFrame, texts: DataFrame, method: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Return edges (doc_id, label) with the same connected components as the verified candidate pairs."""
    tiled_df = _assign_tiles(sketches, method, scratch).join(
        sketches.drop("digest"), "doc_id"
    )
    tiled_df, metrics = scratch.save_measured(tiled_df, docs=count("*"))
    # Most documents have no candidate, so filter out their texts before the shuffle.
    bloom_filter = BloomFilter.of(tiled_df.select("doc_id"), metrics["docs"], scratch)
    texts = (
        bloom_filter.flag_suspects(texts, "doc_id", "suspect")
        .filter("suspect")
        .drop("suspect")
    )
    candidates = scratch.save(
        texts.dropDuplicates(["checksum", "doc_id"]).join(
            tiled_df, ["checksum", "doc_id"]
        )
    )

    # Replicate each bucket's first tile to all tiles in the bucket. It sorts first, so they adopt its labels.
    target_slices = expr(
        "IF(tile.slice = 0, sequence(0L, slices - 1), array(tile.slice))"
    )
    replicated_df = candidates.withColumn("host", explode(target_slices)).withColumns(
        {
            "meeting": struct("tile.home", "host"),
            "side": col("tile.slice") > 0,
            "label": col("doc_id"),
        }
    )
    bucket_edges = scratch.save(_meet(replicated_df, method, within_sides=True))
    min_labels = bucket_edges.groupBy("doc_id").agg(F.min("label").alias("label"))
    labelled_df = scratch.save(
        candidates.select("doc_id", "tile", "bands").join(min_labels, "doc_id")
    )

    keys = labelled_df.selectExpr(
        "doc_id", "tile", "label", "explode(bands) AS key", "true AS `leading`"
    )
    keys, metrics = scratch.save_measured(
        _find_unresolved_keys(keys),
        keys=count("*"),
        boilerplate=count_if("boilerplate"),
    )
    if not metrics["keys"]:
        return bucket_edges
    if metrics["boilerplate"]:
        boilerplate_docs = candidates.join(
            keys.filter("boilerplate").select("doc_id", "label").distinct(), "doc_id"
        )
        prefix_keys = scratch.save(
            _build_prefix_filter_keys(boilerplate_docs, method, scratch)
        )
        keys = keys.filter("NOT boilerplate").unionByName(
            scratch.save(_find_unresolved_keys(prefix_keys))
        )

    pending_tiles = scratch.save(_find_pending_tiles(keys))
    if pending_tiles.isEmpty():
        return bucket_edges
    replicated_df = candidates.join(pending_tiles, ["doc_id", "tile"]).withColumn(
        "other", explode("others")
    )
    replicated_df = replicated_df.withColumns(
        {
            "meeting": array(least("tile", "other"), greatest("tile", "other")),
            "side": expr("tile > other"),
        }
    )
    return bucket_edges.union(
        scratch.save(_meet(replicated_df, method, within_sides=False))
    )


def _assign_tiles(
    sketches: DataFrame, method: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Assign a tile to each document that has a candidate.

    Returns doc_id, tile (a struct of the bucket `home` and `slice`) and slices (the bucket's tile count).
    """
    doc_bands = sketches.select("doc_id", "n_shingles", explode("bands").alias("band"))
    shared_bands = (
        doc_bands.groupBy("band")
        .agg(F.min("doc_id").alias("home"), count("*").alias("size"))
        .filter("size > 1")
    )
    doc_buckets = lookup_join(doc_bands, shared_bands, "band", "inner").groupBy(
        "doc_id"
    )
    doc_buckets = doc_buckets.agg(
        F.min("home").alias("home"),
        (F.max("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
    )
    doc_buckets = scratch.save(doc_buckets)
    tile_counts = doc_buckets.groupBy("home").agg(
        ceil(F.sum("weight") / method.tile_shingles).alias("slices")
    )
    tile = struct("home", pmod(xxhash64("doc_id"), "slices").alias("slice"))
    return lookup_join(doc_buckets, tile_counts, "home", "inner").select(
        "doc_id", tile.alias("tile"), "slices"
    )


def _find_unresolved_keys(keys: DataFrame) -> DataFrame:
    """Return the rows whose key spans multiple tiles and multiple labels, flagging likely `boilerplate` keys."""
    key_stats = (
        _summarize_key_tiles(keys)
        .groupBy("key")
        .agg(
            expr("count(*) > 1 AND min(low) < max(high) AS mixed"),
            expr(
                f"count(*) > {_FEW_TILES_THRESHOLD} AND sum(unlinked) > sum(linked) AS boilerplate"
            ),
        )
    )
    return lookup_join(keys, key_stats.filter("mixed").drop("mixed"), "key", "inner")


def _summarize_key_tiles(keys: DataFrame) -> DataFrame:
    """Aggregate per key and tile: min and max label, whether any row is `leading`, and linked and unlinked counts.

    A document counts as linked if its label is another document's id.
    """
    return keys.groupBy("key", "tile").agg(
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        F.max("leading").alias("leads"),
        expr("count_if(label != doc_id) AS linked"),
        expr("count_if(label = doc_id) AS unlinked"),
    )


def _build_prefix_filter_keys(
    docs: DataFrame, method: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Build prefix filter keys such that any two similar documents share a key that is `leading` for at least one.

    With shingles sorted rarest first, the first shingle common to two similar sets falls within the prefix of each
    that the threshold allows to differ. That prefix is shorter for the smaller set. Shingles that occur only once count
    toward the prefix length but are not emitted as keys, so a text with enough unique words has no keys and its other
    shingles need no ranking.
    """

    def shingle_block(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = method.shingle_sets(block["text"])
        shingles = list_array(
            np.concatenate(sets).view(np.int64),
            sizes_to_offsets([len(shingle_set) for shingle_set in sets]),
        )
        return block.drop_columns("text").append_column("shingles", shingles)

    def compute_shingle_sets(texts: DataFrame) -> DataFrame:
        schema = "doc_id long, checksum long, shingles array<long>"
        return map_blocks(texts.select(*id_cols, "text"), shingle_block, schema)

    id_cols = ["doc_id", "checksum"]
    shingle_key = explode("shingles").alias("key")
    min_ids = (F.min(column).alias(column) for column in id_cols)
    doc_freqs = scratch.save(
        compute_shingle_sets(docs)
        .select(*id_cols, shingle_key)
        .groupBy("key")
        .agg(count("*").alias("uses"), *min_ids)
    )
    singleton_counts = (
        doc_freqs.filter("uses = 1").groupBy(*id_cols).agg(count("*").alias("own"))
    )
    can_reach_threshold = (
        f"n_shingles - coalesce(own, 0) >= {method.threshold} * n_shingles - 1e-6"
    )
    sets_df = scratch.save(
        compute_shingle_sets(
            docs.join(singleton_counts, id_cols, "left").filter(can_reach_threshold)
        )
    )

    rare_df = lookup_join(
        sets_df.select(*id_cols, shingle_key),
        doc_freqs.filter(f"uses <= {_RARE_SHINGLE_THRESHOLD}").drop(*id_cols),
        "key",
        "inner",
    )
    rare_df = rare_df.groupBy(*id_cols).agg(
        expr("sort_array(collect_list((uses, key))) AS rare")
    )
    rarest_first_expr = "filter(rare, one -> one.uses > 1).key || sort_array(array_except(shingles, rare.key)) AS shared"
    ranked_df = sets_df.join(rare_df, id_cols, "left").withColumn(
        "rare", coalesce("rare", array())
    )
    ranked_df = ranked_df.selectExpr(*id_cols, rarest_first_expr)

    def prefix_length(min_overlap: float) -> Column:
        return greatest(
            size("shared") - ceil(min_overlap * col("n_shingles") - 1e-6) + 1, lit(0)
        )

    exploded_prefix = posexplode(
        F.slice("shared", 1, prefix_length(method.threshold).cast("int"))
    ).alias("place", "key")
    is_leading = col("place") < prefix_length(
        2 * method.threshold / (1 + method.threshold)
    )
    keys = docs.join(ranked_df, id_cols).select("*", exploded_prefix)
    return keys.select("doc_id", "tile", "label", "key", is_leading.alias("leading"))


def _find_pending_tiles(keys: DataFrame) -> DataFrame:
    """Return the tiles each document must still be compared with: doc_id, tile, label, others.

    These are the tiles that contain one of its keys under a different label, excluding those already compared within
    its bucket. They are computed per tile first, so that each document only has to filter a short list.
    """
    key_tile_stats = _summarize_key_tiles(keys)
    tiles_by_key = key_tile_stats.groupBy("key").agg(
        collect_list(struct("tile", "low", "high", "leads")).alias("places")
    )
    tile_pending_expr = """filter(places, there -> least(low, there.low) < greatest(high, there.high) AND (leads OR there.leads)
        AND NOT (there.tile.home = tile.home AND (there.tile.slice IN (0, tile.slice) OR tile.slice = 0))) AS unmet"""
    by_tile = (
        lookup_join(key_tile_stats, tiles_by_key, "key", "inner")
        .selectExpr("key", "tile", tile_pending_expr)
        .filter("size(unmet) > 0")
    )
    doc_pending_expr = "filter(unmet, there -> (there.low != label OR there.high != label) AND (`leading` OR there.leads)).tile"
    by_document = lookup_join(keys, by_tile, ["key", "tile"], "inner").groupBy(
        "doc_id", "tile", "label"
    )
    return by_document.agg(
        expr(f"array_distinct(flatten(collect_set({doc_pending_expr}))) AS others")
    ).filter("size(others) > 0")


def _meet(candidates: DataFrame, method: MinHash, *, within_sides: bool) -> DataFrame:
    """Link similar documents within each tile pair (`meeting`), returning doc_id and label.

    Documents with the same label are connected.
    """

    def link_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("doc_id", "ascending")])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "label": _merge_linked_labels(table, method, within_sides),
            }
        )

    candidates = candidates.select(
        "meeting", "side", "doc_id", "label", "bands", "signature", "text"
    )
    return candidates.groupBy("meeting").applyInArrow(
        link_tile_pair, "doc_id bigint, label bigint"
    )


def _merge_linked_labels(
    table: pa.Table, method: MinHash, within_sides: bool
) -> np.ndarray:
    """Give each group of linked rows the label of its first row, skipping pairs that are already connected."""
    bands = np.ascontiguousarray(lists_to_matrix(table["bands"], method.bands).T)
    signatures = lists_to_matrix(table["signature"], method.signature_longs).view(
        np.uint64
    )
    labels = table["label"].to_numpy()
    _, first_rows, groups = np.unique(labels, return_index=True, return_inverse=True)
    roots = first_rows[groups]
    second_side_start = len(table) - np.count_nonzero(table["side"].to_numpy())
    sets = None
    for row in range(len(table) - 1 if within_sides else second_side_start):
        start = row + 1 if within_sides else second_side_start
        shares_band = (bands[:, start:] == bands[:, [row]]).any(axis=0)
        candidates = start + np.flatnonzero(shares_band & (roots[start:] != roots[row]))
        candidates = candidates[
            method.estimate(signatures[row], signatures[candidates])
            >= method.least_estimate
        ]
        if len(candidates):
            sets = sets or _ShingleSets(table["text"].combine_chunks(), method)
            linked_roots = roots[np.append(sets.similar(row, candidates), row)]
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return labels[roots]


class _ShingleSets:
    """Shingle sets for the texts of a tile pair, dictionary-encoded so that intersections are array lookups."""

    def __init__(self, texts: pa.Array, method: MinHash):
        sets = [
            shingles
            for block in split_into_blocks(texts)
            for shingles in method.shingle_sets(texts[block])
        ]
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._sets = np.split(
            encoded.indices.to_numpy(), sizes_to_offsets(self._sizes)[1:-1]
        )
        self._marks = np.zeros(len(encoded.dictionary), np.int32)
        self._threshold = Fraction(method.threshold).limit_denominator(10_000)

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to `row` reaches the threshold, using integer arithmetic."""
        self._marks[self._sets[row]] = 1
        hits = self._marks.take(
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        )
        self._marks[self._sets[row]] = 0
        intersection = np.add.reduceat(
            hits, sizes_to_offsets(self._sizes[candidates])[:-1]
        )
        union = self._sizes[row] + self._sizes[candidates] - intersection
        return candidates[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]
