import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from respira.llm import katz


def brute(rows):
    """The model by its definition, over dictionaries; also checks that every history's shares add up to 1."""
    texts = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or "")), None]
             for i, x, _ in rows}
    single, pairs = Counter(), defaultdict(Counter)
    for i, _, held in rows:
        if not held:
            single.update(texts[i])
            for before, word in zip([None, *texts[i]], texts[i]):
                pairs[before][word] += 1
    every = single.total() + len(single) + 1
    seen = Counter(n for x in pairs.values() for n in x.values())
    kept = katz.discounts(np.array([seen[r] for r in range(1, 7)]))

    def share(n):
        return n * kept[n - 1] if n <= 5 else n

    def p(word, before):
        after = pairs.get(before, {})
        if word in after:
            return share(after[word]) / (single[before] + 1)
        left = 1 - sum(map(share, after.values())) / (single[before] + 1)
        return left / (1 - sum(single[w] + 1 for w in after) / every) * (single[word] + 1) / every

    for before in [*list(pairs)[:20], "never seen"]:
        assert math.isclose(sum(p(w, before) for w in [*single, "never seen"]), 1)
    return {i: (len(t), sum(single[w] > 0 for w in t), single.total(),
                sum(math.log10((single[w] + 1) / every) for w in t),
                sum(math.log10(p(w, b)) for b, w in zip([None, *t], t))) for i, t in texts.items()}


@pytest.mark.parametrize("group", [katz.GROUP_TOKENS, 300])
def test_scores_equal_the_definition(spark, group):
    draw = random.Random(5)
    words = [f"w{n}" for n in range(60) for _ in range(60 // (n + 1))]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(0, 40))), i % 4 == 0) for i in range(120)]
    rows += [(500, None, False), (501, "W1 unheard-of w2", True)]
    docs = spark.createDataFrame([(*x, 0.0) for x in rows], "doc_id long, text string, held boolean, score double")
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
           for r in katz.score(spark, docs.repartition(3), "held", group).collect()}
    expected = brute(rows)
    assert got.keys() == expected.keys()
    for i, values in expected.items():
        assert got[i] == pytest.approx(values, abs=1e-9)


def test_held_out_text_gains_from_pairs(spark):
    """Texts that repeat word order are better predicted by pairs than by single words."""
    draw = random.Random(1)
    chain = {w: draw.sample(range(50), 3) for w in range(50)}
    rows = []
    for i in range(300):
        word, text = draw.randrange(50), []
        for _ in range(30):
            text.append(f"t{word}")
            word = draw.choice(chain[word])
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = katz.score(spark, docs, katz.HELD_OUT).where(katz.HELD_OUT).selectExpr("sum(score) s", "sum(base_score) b").first()
    assert held.s > 0.6 * held.b


def test_empty_table_and_keyless_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert [(r.doc_id, r.n_tokens) for r in katz.score(spark, docs, "false").collect()] == [(None, 4)]
    assert katz.score(spark, docs.limit(0), "false").count() == 0
