import numpy as np
import pytest
from pyspark.sql import functions as F

from respira.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def exact(vectors):
    """Components of the different whole-number vectors, by an eigendecomposition of their covariance."""
    x = np.floor(64 * np.asarray(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    mean = fit.mean(0)
    values, axes = np.linalg.eigh(np.cov((fit - mean).T, bias=True))
    return x, fit, (x - mean) @ axes[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300)), values[::-1]


def table(found):
    out = {}
    for r in found.collect():
        out.setdefault(r.vec_id, {})[r.component] = r
    return out


def test_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    # Spreads from large to tiny; some rows repeat.
    data = rng.normal(size=(400, 12)) * np.logspace(1.5, -1, 12)
    data[350:] = data[0]
    rows = spark.createDataFrame([(i, v.tolist(), "clash", "clash") for i, v in enumerate(data)], SCHEMA)
    x, fit, white, values = exact(data)
    got = table(whiten(rows.repartition(5), components=10))
    assert set(got) == set(range(400)) and set(got[0]) == set(range(1, 11))
    for component in range(1, 11):
        mine = np.array([got[i][component].whitened for i in range(400)])
        theirs = white[:, component - 1]
        np.testing.assert_allclose(mine * np.sign(mine @ theirs), theirs, atol=1e-8)
        assert got[0][component].explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
    n = len(fit)
    apart = (x.astype(object) * n - fit.sum(0)) ** 2
    assert [got[i][1].deviation for i in range(400)] == [sum(r) for r in apart]
    assert got[0][1].n == n and got[0][1].identity_error < 1e-9


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = spark.createDataFrame(
        [(1, [1.0, 5.0, 2.0]), (2, [2.0, 5.0, 4.0]), (None, [4.0, 5.0, 8.0]), (2, [2.0, 5.0, 4.0]), (3, None),
         (4, [1.0, None, 2.0]), (5, [inf, 5.0, 2.0]), (6, [nan, 5.0, 2.0]), (7, [])], "vec_id long, embedding array<float>")
    got = whiten(rows).collect()
    # One column never changes and one is twice another, so there is a single component.
    assert sorted((r.vec_id or 0, r.component, r.n) for r in got) == [(0, 1, 3), (1, 1, 3), (2, 1, 3), (2, 1, 3)]
    assert all(r.explained == pytest.approx(1) and r.identity_error < 1e-9 for r in got)
    assert whiten(rows.filter("vec_id = 1")).isEmpty()
    assert whiten(rows.limit(0)).isEmpty()
    assert whiten(rows.withColumn("embedding", F.lit(None).cast("array<float>"))).isEmpty()
