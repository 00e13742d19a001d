"""Embedding operators against direct computations on small made-up vectors."""

import numpy as np
import pytest

from halyard.llm import hard_negatives, whitening


@pytest.fixture(scope="module")
def made_up_vectors():
    """Correlated vectors far from the origin, with repeated ones."""
    draw = np.random.default_rng(8)
    rows = np.floor(draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 40).astype(int) + 1_000_000
    return np.vstack([rows, rows[:1].repeat(150, axis=0), rows[5:9]])


def test_whitened_vectors(spark, made_up_vectors):
    rows = [(k, x.tolist(), "clash") for k, x in enumerate(made_up_vectors)]
    odd = [(900, None, ""), (901, [], ""), (902, [1, 2], ""), (903, [None] * 6, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, component string").repartition(7)
    got = whitening.whiten(table, most=4).toPandas().sort_values(["vec_id", "component"])
    distinct = np.unique(made_up_vectors, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((distinct - 1_000_000).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1][:, :4]
    want = (made_up_vectors - sums / n) @ vectors / np.sqrt(values[:4])
    have = got.whitened.to_numpy().reshape(-1, 4)
    assert have.shape == want.shape
    assert np.allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-8)
    assert got.deviation.tolist() == ((n * made_up_vectors - sums) ** 2).sum(axis=1).repeat(4).tolist()
    assert np.allclose(got.explained[:4], values[:4] / values.sum(), rtol=1e-9)
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9


def test_factor_of_a_singular_matrix():
    draw = np.random.default_rng(2)
    half = draw.normal(size=(9, 5)) * 10.0 ** -np.arange(5)
    factor = whitening.pivoted_cholesky(half @ half.T)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, half @ half.T)
    turned = whitening.orthogonal_columns(factor)
    inner = turned.T @ turned
    assert np.allclose(np.sort(np.diag(inner)), np.linalg.svd(half)[1][::-1] ** 2, rtol=1e-9)
    assert np.abs(inner - np.diag(np.diag(inner))).max() < 1e-12


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.filter("vec_id > 5")).count() == 0


@pytest.mark.parametrize("tile", [4096, 30])
def test_hard_negatives(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TILE", tile)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TILE", tile)
    draw = np.random.default_rng(5)
    # Coarse components give many equal scores; vector 7 is copied often.
    vectors = draw.integers(-2, 4, size=(220, 3)) / 2.0
    vectors[100:160] = vectors[7]
    labels = draw.integers(0, 3, 220)
    rows = [(k, int(labels[k]), vectors[k].tolist()) for k in range(220)]
    odd = [(None, 1, [1.0] * 3), (900, None, [1.0] * 3), (901, 1, None), (902, 1, [1.0, None, 1.0]), (903, 1, [float("nan")] * 3),
           (904, 1, [9.0]), (905, 2, [9.0])]
    table = spark.createDataFrame(rows + odd + rows[:20], "vec_id long, label int, embedding array<double>").repartition(4)
    anchors = table.filter("vec_id % 4 = 0").select("vec_id")
    got = sorted(tuple(r) for r in hard_negatives.mine_negatives(table, anchors, positives=3, negatives=4, scale=2).collect())
    whole = (vectors * 2).astype(int)
    want = []
    for a in range(0, 220, 4):
        scores = whole @ whole[a]
        ranked = sorted(range(220), key=lambda k: (-scores[k], k))
        for p in [k for k in ranked if k != a and labels[k] == labels[a]][:3]:
            near = [k for k in ranked if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            want += [(a, p, rank, k, scores[p], scores[k]) for rank, k in enumerate(near[:4], 1)]
    assert got == sorted(want) and len(want) > 300


def test_no_negatives_without_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_negatives(empty, empty).count() == 0
