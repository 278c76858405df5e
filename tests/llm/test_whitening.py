"""Whitening against exact arithmetic and plain covariances; refined eigenvectors."""

from fractions import Fraction

import numpy as np
import pytest

from civicstat.llm import whitening
from civicstat.llm.eigenvectors import refined_eigenvectors


def symmetric(values: list[float], seed: int = 1) -> np.ndarray:
    """A matrix with these eigenvalues."""
    wide = np.random.default_rng(seed).normal(size=(len(values),) * 2).astype(np.longdouble)
    for i in range(len(values)):  # Gram-Schmidt, twice for full precision
        for _ in range(2):
            wide[:, i] -= wide[:, :i] @ (wide[:, :i].T @ wide[:, i])
        wide[:, i] /= np.sqrt((wide[:, i] ** 2).sum())
    return (wide * np.array(values, dtype=np.longdouble)) @ wide.T, wide


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 2.0, 1.0, 0.5], [3.0, 3.0 - 1e-9, 3.0 - 3e-9, 1.0, 1.0 - 1e-7, 0.2],
    [2.0, 2.0 - 1e-12, 1e-6, 0.0]])
def test_eigenvectors_have_double_precision_even_in_clusters(values):
    a, true = symmetric(values)
    found, vectors = refined_eigenvectors(a)
    assert np.allclose(found, values, rtol=0, atol=1e-15)
    gap = min(-np.diff(values))
    for i in range(len(values)):
        sign = np.sign(vectors[:, i] @ true[:, i].astype(float))
        # The matrix itself is only known to about 1e-19.
        assert np.abs(sign * vectors[:, i] - true[:, i]).max() < 1e-15 + 1e-18 / gap


def test_equal_eigenvalues_and_zero_matrix():
    a, _ = symmetric([4.0, 4.0, 4.0, 1.0])
    values, v = refined_eigenvectors(a)
    assert np.allclose(v.T @ v, np.eye(4), atol=1e-15) and np.allclose(a @ v, v * values, atol=1e-14)
    assert refined_eigenvectors(np.zeros((3, 3)))[0].tolist() == [0, 0, 0]


def made_up_vectors(spark, n=400, size=6):
    x = np.random.default_rng(3).normal(size=(n, size)) * [3, 2, 1, 1, 0.5, 0.2] + [9, 0, 0, -4, 0, 0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(n, None), (n + 1, []), (n + 2, [1.0, None] + [0.0] * 4), (n + 3, [float("nan")] * 6),
           (n + 4, [float("inf")] * 6), (n + 5, [1.0, 2.0]), (None, x[0].tolist()), (0, x[0].tolist())]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), x[[*range(n), 0, 0]]


def test_whitened_components_are_uncorrelated(spark, tmp_path):
    vectors, x = made_up_vectors(spark)
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whitened_embeddings_query(spark, str(tmp_path)).toPandas()
    assert len(rows) == len(x) * 6 and (rows["n"] == len(x)).all()
    steps = np.floor(x * 64)
    values, _ = np.linalg.eigh(np.cov(steps.T, bias=True))
    explained = rows.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values[::-1] / values.sum(), rtol=1e-12)
    assert rows["identity_error"].max() < 1e-12
    wide = rows[rows["vec_id"] > 0].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    # Distances between whitened vectors are those under the inverse covariance.
    d = steps[5] - steps[9]
    assert np.isclose(((wide[4] - wide[8]) ** 2).sum(), d @ np.linalg.solve(np.cov(steps.T, bias=True), d))
    want = sum((len(x) * Fraction(int(v)) - int(s)) ** 2 for v, s in zip(steps[7], steps.sum(axis=0)))
    assert rows[rows["vec_id"] == 7]["deviation"].iloc[0] == want


def test_vectors_without_variance_and_empty_tables(spark, tmp_path):
    same = spark.createDataFrame([(1, [1.0, 2.0], 5), (2, [1.0, 2.0], 6)],
                                 "vec_id long, embedding array<float>, whitened int")
    out, fitted = whitening.whiten(same)
    assert out.columns == ["vec_id", "embedding", "whitened"] and fitted.n == 2
    assert all(np.isnan(r.whitened).all() for r in out.collect())
    for name, rows in (("same", same), ("none", same.limit(0)), ("null", same.selectExpr(
            "vec_id", "cast(null as array<float>) as embedding"))):
        rows.drop("whitened").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        got = whitening.whitened_embeddings_query(spark, f"{tmp_path}/{name}").collect()
        assert [r.whitened for r in got] == [None] * (4 if name == "same" else 0)
