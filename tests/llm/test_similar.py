import random
import re

import pytest

from respira.llm import similar


def brute(rows, width, percent):
    sets = {}
    for i, x in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("common, group", [(similar.COMMON, similar.GROUP_SHINGLES), (8, 600)])
@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, common, group, width, percent):
    """Chains of ever more changed copies; small limits make shingles common and cut groups into blocks."""
    draw = random.Random(width)
    rows = [(1, None), (2, ""), (3, "one"), (4, "ONE"), (5, "one two"), (6, "two one"), (7, "é É"), (8, "É É")]
    for base in range(12):
        words = [draw.choice("abcdefghijklmnop") + draw.choice("xyz") for _ in range(draw.choice([4, 30, 60, 500]))]
        for _ in range(draw.choice([1, 3, 12])):
            rows.append((len(rows) * 37 % 1009 + 10, " ".join(words)))
            if draw.random() < 0.7:
                words[draw.randrange(len(words))] = f"new{len(rows)}"
    docs = spark.createDataFrame([(i, x, 0) for i, x in rows], "doc_id long, text string, size int").repartition(3)
    found = {r.doc_id: r.component_id
             for r in similar.find_groups(spark, docs, width, percent, common, group).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == brute(rows, width, percent)


def test_empty_and_keyless(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, None)], "doc_id long, text string")
    assert similar.find_groups(spark, docs).count() == 0
    assert similar.find_groups(spark, docs.limit(0)).count() == 0
    assert similar.keep_one(spark, docs).count() == 3


def test_repeated_rows_count_once(spark):
    """Two documents share a third of their words; each comes three times."""
    one, two = (" ".join(f"{name}{i}" if i > 20 else f"both{i}" for i in range(60)) for name in "ab")
    rows = [(1, one), (2, two)] * 3 + [(3, one), (3, one), (4, "alone"), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    groups = similar.find_groups(spark, docs).collect()
    assert [(r.doc_id, r.component_id) for r in groups] == [(3, 1)]
    kept = [(r.doc_id, r.text) for r in similar.keep_one(spark, docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (4, "alone"), (None, one), (None, one)], key=str)
