import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from respira.llm import planes
from respira.llm.encoding import tokenizer_file
from respira.llm.token_counts import count_tokens
from respira.llm.token_files import read_checksums, read_token_ids, write_token_ids
from respira.session import new_output_dir

NAME = "word_bpe_49k.json"
TEXTS = [
    None, "", "   ", "One two\tthree\nfour.", "it's  we'll 'S O'Neill", "É é ́x ΣΑΣ ος",
    "a<|endoftext|>b <|startoftext|>", "no break line 　", "x" * 5000 + " y",
    "word " * 20000, "数字 123 ４５６ 😀👍🏽", "One two\tthree\nfour.",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, x, "clash") for i, x in enumerate(TEXTS)],
                                 "doc_id long, text string, n_tokens string")


def whole(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_those_of_whole_texts(docs):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_file(NAME)).collect()}
    assert got == {i: (len((x or "").encode()), len(whole(x))) for i, x in enumerate(TEXTS)}


def test_files_return_every_id_in_order(spark, docs):
    target = new_output_dir(spark, "ids")
    write_token_ids(docs.repartition(5), tokenizer_file(NAME), target)
    start = 0
    sums = {r.doc_id: r for r in read_checksums(spark, target).collect()}
    rows = sorted(read_token_ids(spark, target).collect())
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for row, text in zip(rows, TEXTS):
        ids = whole(text) + [1]
        assert row.ids == ids and (row.start, row.n_tokens) == (start, len(ids))
        assert sums[row.doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table_and_null_key(spark, docs):
    none = docs.limit(0)
    assert count_tokens(none, tokenizer_file(NAME)).count() == 0
    target = new_output_dir(spark, "ids")
    write_token_ids(none, tokenizer_file(NAME), target)
    assert read_token_ids(spark, target).count() == 0
    keyless = spark.createDataFrame([(None, "a b"), (3, None), (3, None)], "doc_id long, text string")
    target = new_output_dir(spark, "ids")
    write_token_ids(keyless, tokenizer_file(NAME), target)
    assert [(r.doc_id, r.start) for r in read_token_ids(spark, target).orderBy("start").collect()] == [
        (None, 0), (3, 3), (3, 4)]


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("count", [1, 7, 8, 1000])
def test_planes_round_trip(bits, count):
    values = np.random.default_rng(count).integers(0, 2**32, count, np.uint32)
    assert (planes.join(planes.split(values, bits), count, np.uint32, bits) == values).all()
