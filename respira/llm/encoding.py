"""Token ids of whole texts, for tokenizers that drop white space.

Such a tokenizer never joins characters across white space, so white space is a safe place to cut a
text of any length: the ids of a text are the ids of its words, one after another. Each distinct word
is encoded once per task, which does the work of a long text in small pieces.
"""

from __future__ import annotations

import os
from array import array
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from respira.llm.words import Texts, ranges

# Distinct words, and ids of them, that a task remembers at most before it starts afresh: 24 bytes a word
# and 4 an id.
REMEMBERED_WORDS, REMEMBERED_IDS = 3_000_000, 16_000_000
# The library's result for a word takes a thousand times as much memory as its ids.
ENCODED_AT_ONCE = 10_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read once by the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts without begin, end or added special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        apart = [i for x in ("low", "er", ".") for i in self._encode([x])[0].ids]
        if self._encode([" low  er\n. "])[0].ids != apart:
            raise ValueError("this tokenizer keeps white space; texts can't be cut there")
        self._forget()

    def _encode(self, words: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(words, add_special_tokens=False)

    def _forget(self) -> None:
        # Known words by fingerprint, in order, with their places among the ids.
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = array("I"), array("q", [0])

    def _places(self, texts: Texts) -> np.ndarray:
        """For each word, its place among the remembered ones."""
        keys, at, back = np.unique(texts.fingerprints(), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED_WORDS or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        spot = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = spot < len(self.keys)
        known[inside] = self.keys[spot[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            places = len(self.keys) + np.arange(len(new))
            self.keys = np.insert(self.keys, spot[new], keys[new])
            self.place = np.insert(self.place, spot[new], places)
            for first in range(0, len(new), ENCODED_AT_ONCE):
                found = [x.ids for x in self._encode(texts.words(at[new[first:first + ENCODED_AT_ONCE]]))]
                self.ends.extend((len(self.ids) + np.cumsum([len(x) for x in found])).tolist())
                self.ids.extend(chain.from_iterable(found))
            # Each new word before a key moves it on by one.
            spot = spot + np.cumsum(~known) - ~known
        return self.place[spot][back]

    def lengths(self, texts: Texts) -> np.ndarray:
        """The number of tokens of each text."""
        places = self._places(texts)
        sums = np.concatenate([[0], np.cumsum(np.diff(np.array(self.ends))[places])])
        return np.diff(sums[texts.first])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of tokens of each text."""
        places = self._places(texts)
        ends = np.array(self.ends)
        sizes = np.diff(ends)[places]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        return np.array(self.ids, np.uint32)[ranges(ends[places], sizes)], np.diff(sums[texts.first])


@cache
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker, kept for its later tasks."""
    return WordEncoder(definition)
