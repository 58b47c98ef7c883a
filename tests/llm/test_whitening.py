"""Whitening: totals against exact arithmetic, components against numpy's covariance."""

import numpy as np
import pytest

from catchrecon.llm.whitening import GRID, OFFSET, fit_whitening, grid_vectors, whitened_embeddings

COLUMNS = "vec_id long, embedding array<float>, x string"


def table(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if c is None else float(c) for c in v], "") for k, v in enumerate(vectors)], COLUMNS)


def test_components_equal_those_of_the_covariance(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20)) + 5).astype(np.float32)
    rows = [*vectors, *vectors[:50], vectors[0], None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0], []]
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(vectors.astype(float) * GRID).astype(int) + OFFSET
    n, total = len(x), x.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 451 * 16 and set(found["n"]) == {n}
    first = found[found["vec_id"] == 7]
    assert set(first["deviation"]) == {int(((n * x[7] - total) ** 2).sum())}
    expected = ((x[7] - total / n) @ axes / np.sqrt(variances))[::-1][:16]
    assert np.allclose(np.abs(first["whitened"]), np.abs(expected), atol=1e-6)
    assert np.allclose(first["explained"], (variances / variances.sum())[::-1][:16], rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1, 2], [1, 2]]])
def test_nothing_to_whiten(spark, vectors):
    assert fit_whitening(grid_vectors(table(spark, vectors))) is None


def test_constant_dimensions_and_huge_values(spark):
    vectors = [[1e9 * k, 3.0, -k] for k in range(5)]
    model = fit_whitening(grid_vectors(table(spark, vectors)))
    assert model.count == 5 and len(model.shares) == 1 and model.shares[0] == pytest.approx(1)
    exact = [int(np.floor(np.float32(v[0]).astype(float) * GRID)) + OFFSET for v in vectors]
    assert model.sums == [sum(exact), 5 * (3 * GRID + OFFSET), -10 * GRID + 5 * OFFSET]
