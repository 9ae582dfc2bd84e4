"""Whitening against numpy's own decomposition and exact integer arithmetic."""

import numpy as np
import pytest

from corpusflow.llm.whitening import leading_eigenvalues, leading_eigenvectors, tridiagonal, whiten

COLUMNS = "id long, vector array<float>, component string"


@pytest.mark.parametrize("spectrum", [[9, 4, 1, .5, .1], [5, 5, 5, 1, 0], [1, 0, 0, 0, 0], [0, 0, 0, 0, 0],
                                      [2, 2 - 1e-9, 1, 1, 1], np.geomspace(1, 1e-9, 40)])
def test_eigenpairs_of_known_spectra(spectrum):
    spectrum = np.array(spectrum, float)
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    a = (q * spectrum) @ q.T
    diagonal, beside, back = tridiagonal(a)
    values = leading_eigenvalues(diagonal, beside, 4)
    vectors = leading_eigenvectors(diagonal, beside, values) @ back.T
    assert np.allclose(values, spectrum[:4], atol=1e-14 * max(1, spectrum[0]))
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    assert np.allclose(vectors @ a, values[:, None] * vectors, atol=1e-13 * max(1, spectrum[0]))


def test_rows_equal_a_plain_computation(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(300, 6)) * [3, 2, 1, .5, .2, .1]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, vectors[0].tolist(), "x") for i in range(900, 1100)]
    odd = [(None, vectors[1].tolist(), None), (7, vectors[2].tolist(), None), (2000, None, None), (2001, [1.0] * 5 + [None], None),
           (2002, [1.0] * 5 + [float("nan")], None), (2003, [float("-inf")] * 6, None), (2004, [1.0], None), (2005, [], None)]
    found = whiten(spark.createDataFrame(rows + odd, COLUMNS).repartition(5)).collect()
    assert len(found) == 4 * (300 + 200 + 2)

    x = np.floor(vectors.astype(float) * 256)
    values, q = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ q[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    first = {(r.id, r.component): r for r in found if r.id is not None and r.id != 7}
    for c in range(4):
        got = np.array([first[i, c + 1].whitened if i != 7 else expected[7, c] for i in range(300)])
        got[7] *= np.sign(got[0] * expected[0, c])
        assert np.allclose(got, expected[:, c], atol=1e-9) or np.allclose(got, -expected[:, c], atol=1e-9)
        assert np.isclose(first[0, c + 1].explained, values[::-1][c] / values.sum())
    sums = [int(s) for s in x.sum(0)]
    for i in (0, 5, 299):
        assert int(first[i, 1].deviation) == sum((300 * int(a) - s)**2 for a, s in zip(x[i], sums))
    assert {r.n for r in found} == {300} and found[0].identity_error < 1e-9
    assert {r.id for r in found if r.whitened == first[0, 1].whitened} >= {0, *range(900, 1100)}


def test_exact_deviation_of_large_entries(spark):
    rows = [(0, [2.0**22, 0.0], ""), (1, [-(2.0**22), 1.0], ""), (2, [0.0, 3.0], "")]
    found = {r.id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, COLUMNS)).collect()}
    x = [[int(v * 256) for v in r[1]] for r in rows]
    sums = [sum(c) for c in zip(*x)]
    assert found == {i: sum((3 * a - s)**2 for a, s in zip(v, sums)) for i, v in enumerate(x)}


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_nothing_to_whiten(spark, rows):
    found = whiten(spark.createDataFrame(rows, COLUMNS))
    assert found.columns == ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 0
