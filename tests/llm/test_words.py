import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from respira.llm.words import SLICE_BYTES, slices

TEXT = st.one_of(st.none(), st.text(alphabet="abAB \t\n\x0b\x0c\r é😀", max_size=30))


@settings(deadline=None)
@given(st.lists(TEXT, max_size=8), st.integers(1, 40))
def test_words_and_fingerprints(texts, limit):
    column = pa.array([None, *texts], pa.string())[1:]
    found, prints = [], {}
    for at, to, part in slices(pa.record_batch([column], ["text"]), limit=limit):
        assert len(part) == to - at
        words = part.words(np.arange(len(part.starts)))
        found += [words[a:b] for a, b in zip(part.first[:-1], part.first[1:])]
        for word, value in zip(words, part.fingerprints(lower=True).tolist()):
            prints.setdefault(word.replace("A", "a").replace("B", "b"), set()).add(value)
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in texts]
    assert all(len(v) == 1 for v in prints.values())
    assert len(set().union(*prints.values())) == len(prints)


def test_words_across_pieces_of_a_very_long_text():
    long = "ab " * (SLICE_BYTES // 2) + "ab"
    (_, _, part), = slices(pa.record_batch([pa.array([long])], ["text"]))
    assert len(set(part.fingerprints().tolist())) == 1
