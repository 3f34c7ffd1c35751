"""Whitened vectors against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm import whitening


def test_updates_keep_the_spectrum_of_a_scatter_matrix() -> None:
    draw = np.random.default_rng(1)
    rows = draw.integers(-50, 50, (300, 9)) @ draw.integers(-3, 3, (9, 12)) + 1_000_000  # rank 9 of 12
    one, other = whitening.Spectrum.empty(12), whitening.Spectrum.empty(12)
    for i, row in enumerate(rows):
        (one if i % 3 else other).add(row)
    one.merge(whitening.Spectrum.load(other.dump(), 12))
    centred = rows - rows.mean(0)
    scatter = centred.T @ centred
    assert np.allclose((one.vectors * one.values) @ one.vectors.T, scatter, atol=1e-9 * scatter.max())
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(12), atol=1e-10)
    assert one.n == 300 and (one.sums == rows.sum(0)).all()


@pytest.mark.parametrize("most", [3, 16])
def test_whitened_vectors_equal_a_dense_decomposition(spark, most: int) -> None:
    draw = np.random.default_rng(2)
    values = draw.normal(size=(150, 6)) * [9, 7, 5, 3, 2, 1] @ np.linalg.qr(draw.normal(size=(6, 6)))[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(500 + i, values[0].tolist()) for i in range(90)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, []), (1005, [1.0] * 5), (1006, [1e300] * 6)]
    table = spark.createDataFrame([*rows, *odd, (None, values[1].tolist())], "vec_id bigint, embedding array<double>")
    table = table.select("vec_id", whitening.fixed_point("embedding", 64, 1000).alias("x"))
    model = whitening.fit(table, "x", most)
    found = whitening.whiten(table, "x", model).collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) + 1000 for i, v in rows}
    distinct = np.unique(list(whole.values()), axis=0)
    centred = distinct - distinct.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    order = np.argsort(-variances)[:most]
    assert len(found) == 241 and model.n == 150 and model.identity_error < 1e-10
    assert np.allclose(model.explained, variances[order] / variances.sum())
    got = {r.vec_id: r for r in found if r.vec_id is not None}
    want = {i: (x - distinct.mean(0)) @ directions[:, order] / np.sqrt(variances[order]) for i, x in whole.items()}
    signs = np.sign(np.array(got[0].whitened) * want[0])
    for i, x in whole.items():
        assert np.allclose(got[i].whitened, want[i] * signs, atol=1e-8)
        assert got[i].deviation == ((150 * x - distinct.sum(0)) ** 2).sum()


def test_one_or_no_vector_has_no_components(spark) -> None:
    table = spark.createDataFrame([(1, [5, 6])] * 3, "id int, x array<bigint>")
    assert [tuple(r) for r in whitening.whiten(table, "x", whitening.fit(table, "x", 4), keep=["id"]).collect()] == [(1, 0, [])] * 3
    none = table.limit(0)
    assert whitening.fit(none, "x", 4) is None and whitening.whiten(none, "x", None).count() == 0


def test_sums_of_squares_beyond_64_bits_are_null() -> None:
    assert whitening.squares(np.array([[3_037_000_499, 0], [1 << 31, 1 << 31], [1 << 32, 0]])) == [3_037_000_499**2, None, None]
