import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from respira.llm.pieces import PieceDecoder, PieceEncoder, decode_texts, encode_texts, model_bytes, piece_digests_job

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "   ", "One  two\tthree\n\nfour. ", "▁a ▁▁ b", "é é ́x ΣΑΣ ﬁ １", "a<s>b </s> <0x41> <unk>", "\x00",
         "x" * 3000 + " y", "word and " * 30000, "数字学中 123 ４５６ 😀👍🏽", "One  two\tthree\n\nfour. "]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=FILE)


def test_whole_texts_equal_the_library(spark, library):
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate([*TEXTS, "null key"])],
                                 "doc_id long, text string, ids string")
    docs = docs.selectExpr(f"nullif(doc_id, {len(TEXTS)}) doc_id", "text", "ids").repartition(3)
    model = model_bytes(FILE)
    got = {r.doc_id: r for r in decode_texts(encode_texts(docs, model), model).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert got[i].ids == ids and got[i].text == library.decode(ids), text
    assert got[None].text == "null key"
    assert encode_texts(docs.limit(0), model).isEmpty()


def test_random_texts(library):
    encoder, decoder = PieceEncoder(model_bytes(FILE)), PieceDecoder(model_bytes(FILE))
    dice = random.Random(3)
    letters = ["ab ", "   x", "aeiou nrst", "the ing tion ", "0123456789", "数字学 中", "\t\n ▁<s>", "éñü ", "абвг "]
    for _ in range(5000):
        text = "".join(dice.choices("".join(dice.sample(letters, dice.randint(1, 3))), k=dice.randint(0, 50)))
        ids, _ = encoder.encode([text])
        assert ids.tolist() == library.encode(text), text
        some = [dice.choice((dice.randrange(300), dice.randrange(32000))) for _ in range(8)]
        assert decoder.decode(np.array(some)) == library.decode(some)


def test_digests_of_the_documents(spark, sf001, library):
    rows = piece_digests_job(spark, sf001, FILE).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(sf001 + "/documents.parquet").collect()}
    assert len(rows) == len(docs)
    for r in rows:
        ids = library.encode(docs[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
