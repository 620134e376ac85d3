"""Whitened vectors against plain linear algebra. All vectors are made up."""

import numpy as np
import pytest

from folio.llm import whitening

SCHEMA = "name string, vector array<long>, whitened int"


def table(spark, rows):
    return spark.createDataFrame([(name, vector, 1) for name, vector in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("rows", [7, 4096])
def test_components_match_linear_algebra(spark, rows):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(90, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    vectors[:, 5] = vectors[:, 0] + 3  # no variance of its own
    vectors[1] = vectors[2]
    odd = [("null", None), ("gap", [1, None, 3, 4, 5, 6]), ("short", [1, 2]), ("empty", [])]
    given = table(spark, [(f"v{i}", v.tolist()) for i, v in enumerate(vectors)] + odd)
    found = whitening.whiten(given, "name", "vector", 32, rows).collect()
    n = len(vectors)
    centred = vectors - vectors.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = np.zeros((n, 5))
    for r in found:
        i = int(r["name"][1:])
        white[i, r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-6
        assert r["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(vectors[i], vectors.sum(0), strict=True))
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
    assert len(found) == n * 5
    plain = centred @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(white * np.sign((white * plain).sum(0)), plain, atol=1e-8)


def test_tables_without_variance(spark):
    for rows in ([], [("a", None)], [("a", [1, 2])], [("a", [1, 2]), ("b", [1, 2])]):
        assert whitening.whiten(table(spark, rows), "name", "vector").count() == 0
