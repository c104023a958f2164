"""PCA whitening: centre embeddings and scale their principal components to unit variance.

One pass computes the mean and a second the covariance, centring the vectors before multiplying. Tasks emit only
partial sums per matrix entry, so the driver collects a single square matrix regardless of the row count. The driver
decomposes it with `spectral` and broadcasts the components for a final pass that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    forall,
    lit,
    posexplode,
    size,
    when,
)

from snapferry.llm.spectral import eigen_decomposition
from snapferry.llm.tasks import lists_to_matrix, sizes_to_offsets, ship_package

# Limits the data that is collected and broadcast: a covariance matrix of this size takes 128 MB.
MAX_DIMENSIONS = 4096
# A variance below this fraction of the total is treated as rounding noise.
_VARIANCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """Per-dimension sums (exact for integer input) and population covariance of `count` vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def identity_error(self) -> float:
        """Whitening error: the maximum absolute difference between the covariance and the identity matrix."""
        return float(abs(self.covariance - np.eye(len(self.sums))).max(initial=0))


@dataclass(frozen=True)
class Whitening:
    """Principal components as unit column vectors, by descending variance, and the moments they were fitted on."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, including duplicates.

    A vector is valid if it is non-empty, all its entries are finite, and it has the most common length among such
    vectors (ties go to the longest). If there are no valid vectors, the moments have zero dimensions.
    """
    vectors = df.select(col(column).alias("vector")).filter(_is_finite("vector"))
    entries = vectors.select(
        size("vector").alias("length"), posexplode("vector").alias("place", "entry")
    )
    position_stats = entries.groupBy("length", "place").agg(
        F.count("*").alias("rows"), F.sum("entry").alias("total")
    )
    top_rows = position_stats.orderBy(desc("rows"), desc("length"), "place").take(
        MAX_DIMENSIONS
    )
    if not top_rows:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    count, dim = top_rows[0].rows, top_rows[0].length
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of {dim} dimensions are longer than {MAX_DIMENSIONS}"
        )
    sums = np.array([row.total for row in top_rows[:dim]])
    return Moments(
        count,
        sums,
        _compute_scatter_matrix(vectors.filter(size("vector") == dim), sums / count)
        / count,
    )


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> Whitening:
    """Fit the top `components` principal components (all by default) on the vectors that `compute_moments` accepts.

    Zero-variance directions cannot be scaled and are dropped, so fewer than two distinct vectors yield no components.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    moments = compute_moments(df, column)
    variances, axes = eigen_decomposition(moments.covariance, components)
    # Rounding error in the mean gives even identical vectors a tiny nonzero variance.
    significant = variances > _VARIANCE_TOLERANCE * (
        np.trace(moments.covariance) + _VARIANCE_TOLERANCE * moments.mean @ moments.mean
    )
    return Whitening(moments, variances[significant], axes[:, significant])


def whiten(df: DataFrame, whitening: Whitening, column: str = "embedding") -> DataFrame:
    """Add a `whitened` column with one double per component, replacing any existing column of that name.

    The value is null if the vector is null, empty, of the wrong length, or contains a null or non-finite entry.
    Duplicate rows get the same value, and empty input produces empty output.
    """
    dim, num_components = whitening.components.shape
    projection = whitening.components / np.sqrt(whitening.variances)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (whitening.moments.mean, projection)
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        (mean, axes), is_valid = broadcast_params.value, vectors.is_valid().to_numpy(
            zero_copy_only=False
        )
        values = (
            ((lists_to_matrix(vectors, dim) - mean) @ axes).ravel()
            if is_valid.any()
            else np.zeros(0)
        )
        offsets = pa.array(sizes_to_offsets(is_valid * num_components), pa.int32())
        return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

    ship_package(df.sparkSession)
    is_valid = _is_finite(column) & (size(column) == dim) & lit(dim > 0)
    return df.withColumn("whitened", project(when(is_valid, col(column))))


def _is_finite(column: str) -> Column:
    """Return true if every entry is finite, otherwise null or false. Spark orders NaN above infinity."""
    return forall(column, lambda entry: F.abs(entry.cast("double")) < float("inf"))


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors. Each task emits the upper triangle of its partial sum once."""

    def compute_partial_scatter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = lists_to_matrix(batch["vector"], len(mean)) - mean
            total += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(total))
        yield pa.record_batch(
            {
                "cell": flat_indices.astype(np.int32),
                "product": total.ravel()[flat_indices],
            }
        )

    ship_package(vectors.sparkSession)
    entry_sums = (
        vectors.mapInArrow(compute_partial_scatter, "cell int, product double")
        .groupBy("cell")
        .sum("product")
    )
    flat_indices, products = (
        column.to_numpy() for column in entry_sums.toArrow().columns
    )
    upper = np.zeros((len(mean), len(mean)))
    upper.put(flat_indices, products)
    return upper + np.triu(upper, 1).T
