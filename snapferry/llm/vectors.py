"""Near-duplicate embedding detection using tiled cosine similarity in the principal component basis.

Rotation preserves cosine similarity, and rotating onto the principal axes concentrates as much of each dot product
as possible in the leading dimensions. The remaining dimensions can add at most the product of the two suffix
norms, so nearly all pairs are pruned early. Identical vectors are deduplicated and weighted by their count. The
distinct vectors are split into tiles and all tile pairs are compared, unless the caller requests an index of `cells`;
then tiles are only compared within each cell. A comparison returns link counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    md5,
    pmod,
    size,
    unhex,
    when,
)

from snapferry.llm.cells import CellIndex, share_a_cell
from snapferry.llm.tasks import list_array, lists_to_matrix, ship_package
from snapferry.operators.graph import connected_components
from snapferry.operators.relational import lookup_join, union_all
from snapferry.runtime import ScratchDir, short_lived_shuffles

# Rows per operand of a matrix multiplication, chosen so that the result fits in the CPU cache.
_PANEL_ROWS = 512
_NUM_STAGES = 4
# Below this fraction of a panel's pairs, checking candidates individually is cheaper than another matrix multiplication.
_SPARSE_THRESHOLD = 0.004
# Comparisons per tile in one shuffle, which is also the number of copies of a cell on disk at once.
_ROUNDS_PER_PASS = 6


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    tile_rows: int = 8192,
    recall: float = 0.99,
    cells: int = 1,
) -> DataFrame:
    """Link rows whose `embedding`s have a cosine similarity of at least `threshold`.

    Returns vec_id, n_links, component_id and kept for each input row. By default the search is exact at any input
    size, and links are verified in double precision. All tile pairs are compared, so the cost is quadratic in the
    number of distinct vectors; `tile_rows` only controls how the work is partitioned.

    With `cells` > 1 and `recall` < 1 the search is faster but approximate: a pair exactly at the threshold is found
    with a probability of about `recall`, and more similar pairs with a higher one. Whether a pair is missed does not
    depend on the other rows. Use about a dozen cells per `tile_rows` vectors to keep each cell within one tile.

    n_links is the number of other rows linked directly, component_id is the minimum vec_id in the connected component,
    and kept is true if that is the row's own vec_id. Vectors that are null, empty or zero, contain a null or non-finite
    element, or have no vec_id are never linked, nor are vectors of different lengths. Rows that share a vec_id count
    as separate vectors in the same component. Other columns are ignored, and empty input produces empty output.
    """
    ship_package(vectors.sparkSession)
    scratch = ScratchDir(vectors.sparkSession, "vectors")
    is_valid = expr("""vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))""")
    digest = when(is_valid, unhex(md5(col("embedding").cast("string"))))
    rows = vectors.select(
        col("vec_id").cast("bigint"), "embedding", digest.alias("digest")
    )
    distinct = (
        rows.filter(is_valid)
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            any_value("embedding").alias("embedding"),
            count("*").alias("copies"),
        )
    )
    distinct = scratch.save(distinct.withColumn("width", size("embedding")))

    link_dfs = [
        distinct.selectExpr(
            "digest", "vec_id", "copies - 1 AS n_links", "vec_id AS root"
        )
    ]
    for dim, _ in distinct.groupBy("width").count().filter("count > 1").collect():
        index = CellIndex.with_recall(
            dim, cells if recall < 1 else 1, threshold, recall
        )
        link_dfs.append(
            _compare_tiles(
                distinct.filter(col("width") == dim),
                index,
                threshold,
                tile_rows,
                scratch,
            )
        )
    all_links = union_all(link_dfs)
    totals = all_links.groupBy("digest").agg(
        F.sum("n_links").alias("n_links"), F.min("vec_id").alias("root")
    )
    members = scratch.save(
        lookup_join(rows.drop("embedding"), totals, "digest").drop("digest")
    )
    components = connected_components(
        union_all(df.select("vec_id", "root") for df in (members, all_links))
    )
    return lookup_join(
        members.fillna(0, "n_links"), components, {"vec_id": "node"}
    ).selectExpr(
        "vec_id",
        "n_links",
        "coalesce(component, vec_id) AS component_id",
        "component IS NULL AS kept",
    )


def compute_principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the eigenvectors of the normalized `embedding`s' second-moment matrix, as columns by descending eigenvalue."""

    def compute_partial_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalize_vectors(lists_to_matrix(batch["embedding"], dim))
            total += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": flat_indices, "moment": total.ravel()[flat_indices]}
        )

    partial_moments = vectors.select("embedding").mapInArrow(
        compute_partial_moments, "cell bigint, moment double"
    )
    summed = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    matrix = np.bincount(
        summed["cell"].to_numpy(), summed["moment"].to_numpy(), dim * dim
    )
    return np.ascontiguousarray(
        np.linalg.eigh(matrix.reshape(dim, dim)).eigenvectors[:, ::-1]
    )


def _compare_tiles(
    vectors: DataFrame,
    index: CellIndex,
    threshold: float,
    tile_rows: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Compare distinct vectors tile by tile, returning digest, vec_id, n_links and root (a connected vec_id)."""
    dim = index.books.shape[-1]
    broadcast = vectors.sparkSession.sparkContext.broadcast
    broadcast_axes = broadcast(compute_principal_axes(vectors, dim))
    broadcast_index = broadcast(index)

    @arrow_udf("array<bigint>")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        cells = broadcast_index.value.cells(
            _normalize_vectors(lists_to_matrix(embeddings, dim))
        )
        return list_array(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1])

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        return _TileComparison(table, broadcast_axes.value, threshold).links()

    members = scratch.save(
        vectors.withColumn("cells", assign_cells("embedding"))
    ).withColumn("cell", explode("cells"))
    tile_counts = members.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    large_cells = scratch.save(tile_counts.filter("tiles > 1"))
    tiled = (
        lookup_join(members, large_cells, "cell")
        .fillna(1, "tiles")
        .selectExpr("*", "pmod(xxhash64(digest), tiles) AS tile")
    )
    schema = "digest binary, vec_id bigint, n_links bigint, root bigint"
    link_dfs = []
    with short_lived_shuffles(vectors.sparkSession):
        for first_round in range(
            0, large_cells.agg(F.max("tiles")).first()[0] or 1, _ROUNDS_PER_PASS
        ):
            tile_pairs = _assign_tile_pairs(tiled, first_round).groupBy(
                "cell", "low", "high"
            )
            link_dfs.append(
                scratch.save(tile_pairs.applyInArrow(compare_tile_pair, schema))
            )
    return union_all(link_dfs)


def _assign_tile_pairs(tiled: DataFrame, first_round: int) -> DataFrame:
    """Replicate each row for every comparison of its tile in the pass that starts at `first_round`.

    Tiles a and b are compared in round (a + b) % tiles.
    """
    rounds_sql = (
        f"sequence({first_round}L, least({first_round + _ROUNDS_PER_PASS}L, tiles) - 1)"
    )
    replicated = tiled.filter(col("tiles") > first_round).selectExpr(
        "*", f"explode({rounds_sql}) AS turn"
    )
    other_tile = pmod(col("turn") - col("tile"), "tiles")
    pair_columns = {
        "low": least("tile", other_tile),
        "high": greatest("tile", other_tile),
    }
    return replicated.withColumns(pair_columns).drop("width", "tiles", "turn")


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and prevents overflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class _Panel:
    """A block of rotated vectors. Each stage holds a longer prefix of their dimensions, plus the norm of the suffix.

    The dot product of two rows of a stage is therefore an upper bound on their cosine, and equals it in the last stage.
    """

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, axes: np.ndarray):
        self.rows = rows
        rotated = (_normalize_vectors(vectors[rows]) @ axes).astype(np.float32)
        ends = np.cumsum(
            [stage.shape[1] for stage in np.array_split(rotated, _NUM_STAGES, axis=1)]
        )
        self.stages = [
            np.column_stack(
                [rotated[:, :end], np.linalg.norm(rotated[:, end:], axis=1)]
            )
            for end in ends
        ]

    def within_reach(
        self, other: _Panel, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each panel's rows that are in a pair whose upper bound is at least `min_similarity` at every stage."""
        stages = zip(self.stages, other.stages, strict=True)
        for left_stage, right_stage in stages:
            is_candidate = left_stage @ right_stage.T >= min_similarity
            if np.count_nonzero(is_candidate) < _SPARSE_THRESHOLD * is_candidate.size:
                break
        left, right = np.divmod(np.flatnonzero(is_candidate), len(other.rows))
        for left_stage, right_stage in stages:
            is_candidate = (
                np.einsum("ij,ij->i", left_stage[left], right_stage[right])
                >= min_similarity
            )
            left = left[is_candidate]
            right = right[is_candidate]
        return self.rows[np.unique(left)], other.rows[np.unique(right)]


class _TileComparison:
    """Compares two tiles of a cell, or one tile with itself. A pair is counted only in its lowest shared cell."""

    def __init__(self, table: pa.Table, axes: np.ndarray, threshold: float):
        self._table = table
        self._axes = axes
        self._threshold = threshold
        self._vectors = lists_to_matrix(table["embedding"], len(axes))
        self._copies = table["copies"].to_numpy()
        self._cells = lists_to_matrix(table["cells"], len(table["cells"][0]))
        self._lower_cells = np.where(
            self._cells < table["cell"][0].as_py(), self._cells, -1
        )
        self._degrees = np.zeros(len(table), np.int64)
        self._roots = np.arange(len(table))

    def links(self) -> pa.Table:
        """Return the linked rows with their link counts and component roots."""
        low, high = (self._table[column][0].as_py() for column in ("low", "high"))
        # Bounds are computed in single precision, so relax the threshold to allow for rounding error.
        min_similarity = self._threshold - 4 * (len(self._axes) + 4) * float(
            np.finfo(np.float32).eps
        )
        for left_panel, right_panel in product(self._panels(low), self._panels(high)):
            if low != high or left_panel.rows[0] <= right_panel.rows[0]:
                left, right = left_panel.within_reach(right_panel, min_similarity)
                if len(left):
                    self._confirm(left, right, ordered=low == high)
        ids = self._table["vec_id"].to_numpy()
        columns = {
            "digest": self._table["digest"],
            "vec_id": ids,
            "n_links": self._degrees,
            "root": ids[self._roots],
        }
        return pa.table(columns).filter(self._degrees > 0)

    def _panels(self, tile: int) -> list[_Panel]:
        rows = np.flatnonzero(self._table["tile"].to_numpy() == tile)
        starts = range(0, len(rows), _PANEL_ROWS)
        return [
            _Panel(rows[start : start + _PANEL_ROWS], self._vectors, self._axes)
            for start in starts
        ]

    def _confirm(self, left: np.ndarray, right: np.ndarray, *, ordered: bool) -> None:
        a = _rescale_vectors(self._vectors[left])
        b = _rescale_vectors(self._vectors[right])
        linked = (
            a @ b.T / np.sqrt(np.outer((a**2).sum(axis=1), (b**2).sum(axis=1)))
            >= self._threshold
        )
        if ordered:
            linked &= left[:, None] < right
        rows, columns = np.nonzero(linked)
        linked[rows, columns] = ~share_a_cell(
            self._lower_cells[left[rows]], self._cells[right[columns]]
        )
        self._degrees[left] += linked @ self._copies[right]
        self._degrees[right] += self._copies[left] @ linked
        for row in np.flatnonzero(linked.any(axis=1)):
            roots_to_merge = self._roots[np.append(right[linked[row]], left[row])]
            if roots_to_merge.min() < roots_to_merge.max():
                self._roots[np.isin(self._roots, roots_to_merge)] = roots_to_merge.min()
