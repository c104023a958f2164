import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from snapferry.llm.queries import read_corpus_table, whitened_embeddings
from snapferry.llm.spectral import eigen_decomposition, polar_factor
from snapferry.llm.whitening import fit_whitening, compute_moments, whiten
from tests.support import table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
    [1.0] * 5000,
]

SPECTRA = {
    "spread": np.linspace(-3, 5, 40),
    "graded": 10.0 ** -np.arange(30),
    "repeated": np.repeat([0.0, 1.0, 2.0], 7),
    "clustered": 1 + 1e-12 * np.arange(20),
    "one apart": np.array([9.0, *[1.0] * 30]),
    "equal": np.full(6, 3.0),
    "zero": np.zeros(4),
    "single": np.array([2.0]),
    "huge": 1e200 * np.arange(5),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigen_decomposition_is_accurate_to_double_precision(name):
    expected = np.sort(SPECTRA[name])[::-1]
    size = len(SPECTRA[name])
    rotation, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))
    matrix = rotation * expected @ rotation.T
    tolerance = 1e-13 * abs(expected).max()
    for top_k in (None, 3):
        values, vectors = eigen_decomposition(matrix, top_k)
        np.testing.assert_allclose(values, expected[:top_k], rtol=0, atol=tolerance)
        np.testing.assert_allclose(
            matrix @ vectors, vectors * values, rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_skips_shifts_equal_to_an_eigenvalue():
    rng = np.random.default_rng(2)
    for _ in range(300):
        matrix = rng.integers(-1, 2, (size := rng.integers(2, 7), size)).astype(float)
        values, _ = eigen_decomposition(matrix + matrix.T)
        np.testing.assert_allclose(
            values, np.linalg.eigvalsh(matrix + matrix.T)[::-1], atol=1e-12
        )


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(3).standard_normal((30, 30))
    u, _, vt = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), u @ vt, atol=1e-12)


def test_whitens_vectors_with_large_mean_and_nulls_invalid_vectors(uncoalesced):
    valid_vectors = (
        np.random.default_rng(4).standard_normal((200, 3))
        @ [[3, 1, 0], [0, 1, 1], [0, 0, 0.1]]
        + 1e8
    ).tolist()
    records = [
        *enumerate(valid_vectors),
        *[(0, valid_vectors[0])] * 100,
        *((None, vector) for vector in INVALID_VECTORS),
    ]
    df = table(uncoalesced, EMBEDDINGS_SCHEMA, records).withColumns(
        {"whitened": lit("old"), "vector": lit(1)}
    )
    whitening = fit_whitening(df.repartition(5))
    expected = np.cov(valid_vectors + [valid_vectors[0]] * 100, rowvar=False, bias=True)
    np.testing.assert_allclose(whitening.moments.covariance, expected, atol=1e-9)

    whitened = whiten(df, whitening)
    assert whitened.columns == df.columns
    assert [row.whitened is None for row in whitened.collect()] == [
        vec_id is None for vec_id, _ in records
    ]
    assert compute_moments(whitened, "whitened").identity_error < 1e-9


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        (INVALID_VECTORS[:5], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [4.0, 8.0, 5.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors))
    whitening = fit_whitening(df)
    assert len(whitening.variances) == components
    assert len(whiten(df, whitening).collect()) == len(vectors)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert len(whitened_embeddings(spark, str(tmp_path)).collect()) == components * len(
        vectors
    )


def test_whitened_embeddings_match_numpy_reference(spark, dataset, tmp_path):
    embeddings = read_corpus_table(spark, dataset("sf0.01"), "embeddings").select(
        "vec_id", "embedding"
    )
    invalid_rows = [
        (-1, None),
        (-2, [math.nan] * 64),
        (-3, [None] * 64),
        (-4, [math.inf] * 64),
    ]
    embeddings.union(table(spark, EMBEDDINGS_SCHEMA, invalid_rows)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    ids, vectors = zip(*sorted(embeddings.collect()), strict=True)
    quantized = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    variances, axes = np.linalg.eigh(np.cov(quantized, rowvar=False, bias=True))
    expected = ((quantized - quantized.mean(axis=0)) @ axes / np.sqrt(variances))[
        :, :-9:-1
    ]

    result = whitened_embeddings(spark, str(tmp_path))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    arrow_table = result.orderBy("vec_id", "component").toArrow()
    actual = {
        name: arrow_table[name].to_numpy().reshape(-1, 8)
        for name in arrow_table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(ids)).all()
    assert (
        actual["deviation"].T
        == ((len(ids) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"],
        expected * np.sign(actual["whitened"][0] / expected[0]),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][0], variances[:-9:-1] / variances.sum(), rtol=1e-10
    )
    assert 0 < actual["identity_error"].max() < 1e-10
