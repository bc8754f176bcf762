import random
import re

import pytest

from respira.llm import repeats


def brute(rows, width):
    first, out = {}, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", x or "") for i, x in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k:k + width]), i)
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < i:
                gone |= set(range(k, k + width))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("group", [repeats.GROUP_SUFFIXES, 200])
def test_removes_what_brute_force_removes(spark, group, monkeypatch):
    """Texts over few words, so that prefixes of any length are common."""
    monkeypatch.setattr(repeats.find_repeats, "__defaults__", (13, group))
    draw = random.Random(3)
    passages = [" ".join(draw.choices("a b Ab é 😀".split(), k=n)) for n in (13, 14, 20, 40)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a " * 12), (4, "b " * 60), (5, "b " * 13)]
    for i in range(6, 80):
        parts = [draw.choice(passages) if draw.random() < 0.5 else " ".join(draw.choices("abcdefghij", k=9))
                 for _ in range(draw.randint(1, 6))]
        rows.append((i * 7 % 1000, draw.choice([" ", "\n", "\t "]).join(parts)))
    docs = spark.createDataFrame([(i, x, 1) for i, x in rows], "doc_id long, text string, starts int").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs).collect()}
    assert got == brute(rows, 13)


def test_empty_and_keyless(spark):
    docs = spark.createDataFrame([(None, "w " * 20), (None, "w " * 20), (1, "w " * 20)], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats.remove_repeats(docs).collect()) == [0, 0, 0]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
