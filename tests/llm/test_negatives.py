import numpy as np
import pytest

from respira.llm import negatives
from respira.llm.negatives import Anchors, encode, mine_negatives


def by_hand(rows, every):
    """Every score computed and sorted, for rows of (id, vector, label)."""
    whole = {i: (np.floor(256 * np.asarray(v, np.float32).astype(float)).astype(np.int64), label) for i, v, label in rows}
    out = []
    for a in (i for i in whole if i % every == 0):
        scores = sorted((-int(whole[a][0] @ v), i) for i, (v, _) in whole.items() if i != a)
        same = [(-s, i) for s, i in scores if whole[i][1] == whole[a][1]][:5]
        for p, positive in same:
            fit = [(-s, i) for s, i in scores if whole[i][1] != whole[a][1] and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(out)


def rows(n, width, seed):
    rng = np.random.default_rng(seed)
    data = rng.normal(size=(n, width)) / np.sqrt(width)
    data[n // 2:] = data[rng.integers(0, 20, n - n // 2)] + rng.normal(size=(n - n // 2, width)) * 0.05
    data[5] = data[6] = data[0]
    return [(int(i), v.tolist(), int(i * 7 % 4)) for i, v in enumerate(data.astype(np.float32))]


@pytest.mark.parametrize("width", [8, 64, 70])
def test_equals_brute_force(spark, monkeypatch, width):
    data = rows(600, width, width)
    table = spark.createDataFrame([(*r, "clash") for r in data],
                                  "vec_id long, embedding array<float>, label int, code string")
    found = mine_negatives(table.repartition(4), "vec_id % 10 = 0")
    assert sorted(tuple(r) for r in found.collect()) == by_hand(data, 10)
    # The same in several passes over the rows.
    if width == 8:
        monkeypatch.setattr(negatives, "PASS_ANCHORS", 25)
        assert sorted(tuple(r) for r in mine_negatives(table, "vec_id % 10 = 0").collect()) == by_hand(data, 10)


def test_bounds_hold_and_pass_rows_over():
    whole = np.floor(256 * np.array([v for _, v, _ in rows(500, 64, 1)]))
    codes = encode(whole)
    low, high = Anchors(codes[:50]).bounds(slice(0, 50), codes)
    exact = whole[:50] @ whole.T
    assert (low <= exact).all() and (exact <= high).all()
    assert np.mean(high - low) < 0.5 * 256**2


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    table = spark.createDataFrame(
        [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.0], 2), (3, [0.75, 1.0], 2),
         (4, [0.99, 0.0], 2), (None, [0.75, 0.0], 2), (5, None, 2), (6, [0.75, 0.0], None), (7, [inf, 0.0], 2),
         (8, [nan, 0.0], 2), (9, [None, 0.0], 2), (10, [1.0, 1.0], 9)], "vec_id long, embedding array<float>, label int")
    got = [tuple(r) for r in mine_negatives(table, "vec_id % 10 = 0").orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152)]
    assert mine_negatives(table.limit(0), "vec_id % 10 = 0").isEmpty()
    assert mine_negatives(table, "vec_id = 10").isEmpty()
