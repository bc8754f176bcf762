"""Dealing values into groups: nothing is lost in any number of steps, and rows never get tiny."""

import numpy as np
import pyarrow as pa
import pytest

from respira.llm import exchange
from respira.llm.exchange import PARCEL, Exchange
from tests.llm import test_katz, test_repeats


@pytest.mark.parametrize("bins, steps", [(1, 1), (5, 1), (40, 3), (125, 3)])
def test_every_value_reaches_its_bin(spark, monkeypatch, bins, steps):
    monkeypatch.setattr(exchange, "FAN_OUT", 5)
    dealt = Exchange(bins, [np.uint64], [np.int64, np.uint8])
    assert len(dealt.widths()) == (steps if bins > 25 else 1)

    def send(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            rows = np.repeat(np.arange(len(ids)), ids % 4)
            values = (ids[rows] * 7 + 3).astype(np.uint64)
            yield dealt.pack((values % bins).astype(np.int64), [values], rows, [ids, (ids % 3).astype(np.uint8)])

    def check(key, table):
        values, ids, thirds = dealt.read(table)
        assert (values % bins == key[0].as_py()).all() and (ids % 3 == thirds).all()
        return pa.table({"value": values.astype(np.int64), "id": ids})

    sent = spark.range(0, 500, 1, 7).mapInArrow(send, PARCEL)
    got = dealt.deal_on(sent).groupBy("bin").applyInArrow(check, "value long, id long").collect()
    assert sorted(map(tuple, got)) == sorted((i * 7 + 3, i) for i in range(500) for _ in range(i % 4))


def test_a_large_corpus_sends_little_more_for_each_text():
    """79 bins belong to half a gigabyte of text, 47,402 to three hundred."""
    draw = np.random.default_rng(1)
    rows = np.sort(draw.integers(0, 1500, 600_000))
    values, ids = draw.integers(0, 1 << 62, len(rows)).astype(np.uint64), np.arange(1500) * 977
    few, many, most = (Exchange(n, [np.uint64], [np.int64]).pack(
        (values % np.uint64(n)).astype(np.int64), [values], rows, [ids]).nbytes for n in (79, 47_402, 16_000_000))
    assert max(many, most) < 2 * few


def test_operators_give_the_same_in_several_steps(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    test_repeats.test_removes_what_brute_force_removes(spark, 200, monkeypatch)
    test_katz.test_scores_equal_the_definition(spark, 300)


def test_nothing_to_deal():
    dealt = Exchange(4, [np.uint64], [np.int64])
    none = dealt.pack(np.zeros(0, np.int64), [np.zeros(0, np.uint64)], np.zeros(0, np.int64), [np.zeros(0, np.int64)])
    assert len(none) == 0 and [len(x) for x in dealt.read(pa.Table.from_batches([none]))] == [0, 0]
