"""Whitened vectors and eigenpairs against numpy's own solver."""

import math

import numpy as np
import pytest

from lakeport.llm import queries, whitening
from lakeport.llm.spectrum import count_above, leading_eigenpairs


def test_counts_and_eigenpairs_equal_the_full_solution():
    generator = np.random.default_rng(1)
    for case in range(200):
        size = int(generator.integers(1, 12))
        matrix = generator.integers(-2, 3, (size, size)).astype(float)
        matrix += matrix.T
        values = np.linalg.eigvalsh(matrix)[::-1]
        assert count_above(matrix, case / 20 - 5.01) == (values > case / 20 - 5.01).sum()
        found, vectors = leading_eigenpairs(matrix, 8)
        assert np.allclose(found, values[:8])
        assert np.allclose(vectors @ matrix, found[:, None] * vectors)
        assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)))


def test_equal_and_close_eigenvalues():
    for values in ([0] * 5, [3] * 6, [1, 1 + 1e-13, 1 - 1e-13, .5, .5, 1e-9, 0, 0], [1e-200, 0]):
        found, vectors = leading_eigenpairs(np.diag(np.array(values, float)), 8)
        assert np.allclose(found, sorted(values, reverse=True), rtol=1e-12, atol=0 if max(values) < 1 else 1e-14)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)))


def vectors():
    generator = np.random.default_rng(2)
    rows = (generator.standard_normal((500, 12)) @ generator.standard_normal((12, 12)) + 3).tolist()
    return dict(enumerate(rows + rows[:50]))


def test_query_equals_the_full_solution(spark, tmp_path):
    good = vectors()
    bad = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [math.inf] + [1.0] * 11, [2.0, 1.0]]
    rows = [*good.items(), *[(1000 + k, v) for k, v in enumerate(bad)]]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    fixed = np.array([[math.floor(1024 * c) for c in v] for v in good.values()], object)
    n, total = len(fixed), fixed.sum(axis=0)
    centred = (fixed - total / n).astype(float)
    covariance = centred.T @ centred / n
    values, directions = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    assert len(got) == 8 * n and set(got["vec_id"]) == set(good) and set(got["n"]) == {n}
    deviation = dict(zip(good, ((n * fixed - total) ** 2).sum(axis=1), strict=True))
    assert got["deviation"].tolist() == [deviation[i] for i in got["vec_id"]]
    assert got["identity_error"].max() < 1e-9
    for component, own in got.sort_values("vec_id").groupby("component"):
        want = centred @ directions[:, component - 1] / math.sqrt(values[component - 1])
        sign = np.sign(want @ own["whitened"])
        assert np.allclose(own["whitened"], sign * want, atol=1e-9)
        assert np.allclose(own["explained"], values[component - 1] / np.trace(covariance), rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [0.5, 0.25], 0)], [(k, [0.5, 0.25], 0) for k in range(3)]])
def test_tables_without_variance_have_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_all_rows_stay_and_clashing_columns_are_replaced(spark):
    rows = [(1, [1.0, 2.0], 1), (2, [3.0, 1.0], 1), (2, [3.0, 1.0], 1), (3, None, 1), (None, [0.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened int")
    got = whitening.with_whitened(df, whitening.fit(df)).collect()
    assert [r.vec_id for r in got] == [1, 2, 2, 3, None]
    assert [r.whitened is None for r in got] == [False, False, False, True, False]
    assert got[1].whitened == got[2].whitened
