"""Whitening against plain numpy, and its rank-one updates against a full decomposition."""

import numpy as np
import pytest

from aeriform.llm import whitening

RANDOM = np.random.default_rng(5)


def plain(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whitened scores and shares of variance, components by falling variance."""
    whole = np.floor(1024 * x) + 100_000
    apart = whole - whole.mean(axis=0)
    values, components = np.linalg.eigh(apart.T @ apart / len(x))
    return (apart @ components / np.sqrt(np.maximum(values, 1e-300)))[:, ::-1], values[::-1] / values.sum()


@pytest.mark.parametrize("kind", ["random", "flat", "equal", "steep", "single"])
def test_rank_one_updates_give_the_spectrum(kind):
    rows = RANDOM.normal(size=(80, 24))
    rows = {
        "random": rows,
        "flat": rows * (np.arange(24) > 9),
        "equal": np.repeat(rows[:2], 40, axis=0),
        "steep": rows * 10.0 ** np.linspace(-6, 6, 24),
        "single": rows[:, :1],
    }[kind]
    dims = rows.shape[1]
    values, vectors = whitening.updated((np.zeros(dims), np.eye(dims)), rows)
    scatter = rows.T @ rows
    assert np.abs(vectors.T @ vectors - np.eye(dims)).max() < 1e-13
    assert np.abs(scatter @ vectors - vectors * values).max() < 1e-13 * values[-1]


def test_matches_numpy(spark):
    x = RANDOM.normal(size=(3000, 12)) * np.linspace(1, 4, 12) + 3
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(40)
    found = whitening.whitened(frame).toPandas()
    scores, shares = plain(x)
    mine = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    mine *= np.sign((mine * scores[:, :8]).sum(axis=0))
    assert np.abs(mine - scores[:, :8]).max() < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), shares[:8], rtol=1e-10)
    assert found["identity_error"].max() < 1e-10 and set(found["n"]) == {3000}
    whole = (np.floor(1024 * x) + 100_000).astype(np.int64)
    exact = ((3000 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found["component"] == 1].sort_values("vec_id")["deviation"].tolist() == exact.tolist()


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0, 0.5]),
        (2, None),
        (3, [1.0, None, 0.5]),
        (4, [float("nan"), 2.0, 0.5]),
        (5, [float("inf"), 2.0, 0.5]),
        (6, []),
        (7, [3.0, 2.0, 0.5]),
        (7, [3.0, 2.0, 0.5]),
        (None, [2.0, 2.0, 0.5]),
        (8, [4.0]),
        (9, [1e300, -1e300]),
        (10, [0.0, 0.0]),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS n", "'y' AS component")
    found = whitening.whitened(frame).toPandas()
    assert sorted(found["vec_id"].dropna().unique()) == [1, 7, 8, 9, 10] and found["vec_id"].isna().sum() == 3
    three = found[(found["n"] == 4)]
    assert sorted(three["component"].unique()) == [1, 2, 3] and len(three) == 12
    # Only the first dimension varies, so only one component has a scale.
    assert three[three["component"] > 1]["whitened"].isna().all() and three["explained"].max() == pytest.approx(1)
    assert found[found["vec_id"] == 8]["whitened"].isna().all()
    assert whitening.whitened(frame.limit(0)).count() == 0
