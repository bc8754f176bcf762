"""Secrets, mixing, decontamination, quality rules and WARC records, on small made-up rows."""

import base64
import gzip
import io
import math
import random
import tarfile
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from respira.llm import decontamination, mixing, quality, secrets, warc


def test_secrets_in_nested_layers():
    plain = "my password: hunter22x end"  # made up for the test, like all credentials here
    assert secrets.find(plain) == [("assign", 3, 22, 0)]
    assert secrets.find("token=ab secret = 'abcdef'") == [("assign", 9, 25, 0)]
    once = base64.b64encode(plain.encode()).decode()
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    for wrapped in (once, base64.b64encode(once.encode()).decode(), packed):
        assert [(k, s, e) for k, s, e, _ in secrets.find(f"x {wrapped} y")] == [("assign", 2, 2 + len(wrapped.rstrip("=")))]
    url = quote("é password=hunter22x")
    assert ("assign", 9, len(url), 1) in secrets.find(url)
    assert secrets.find("") == [] and secrets.find("%41%zz \\u00 %ff") == []


def test_secrets_beside_bytes_that_are_no_text():
    secret = b"password=hunter22x"  # made up for the test
    archive = io.BytesIO()
    with tarfile.open(fileobj=archive, mode="w:gz") as tar:
        entry = tarfile.TarInfo("settings")
        entry.size = len(secret)
        tar.addfile(entry, io.BytesIO(secret))
    for data in (archive.getvalue(), b"\x1b[31mred\x1b[0m " + secret, b"\xff\xfe " + secret, b"x " + secret):
        wrapped = base64.b64encode(data).decode().rstrip("=")
        assert secrets.find(wrapped) == [("assign", 0, len(wrapped), 1)]


def test_secrets_after_unicode_escapes():
    for text in (r"token\u003d8f3a9c1b77", r"\u0070assword=8f3a9c1b77", r"\u0074oken\u{3d}8f3a9c1b77",
                 r"token\u{00003D}8f3a9c1b77"):  # made up for the test
        assert secrets.find(text) == [("assign", 0, len(text), 1)]


@pytest.mark.parametrize("width, gap", [(76, "\n"), (64, "\r\n    ")])
def test_secrets_in_wrapped_base64(width, gap):
    filler = "".join(f"{i * i} " for i in range(300))
    plain = f"{filler}password=hunter22x-{'long' * 30} {filler}".encode()  # made up for the test
    for data in (plain, gzip.compress(plain)):
        run = base64.b64encode(data).decode().rstrip("=")
        block = gap.join(run[i:i + width] for i in range(0, len(run), width))
        for before in ("", "some-longer-words\n", "key: "):
            text = f"{before}{block}\nThe end"
            assert ("assign", len(before), len(before) + len(block), 1) in secrets.find(text)
        late = run[:40] + gap + gap.join(run[i:i + width] for i in range(40, len(run), width))
        assert ("assign", 5, 5 + len(late), 1) in secrets.find(f"key: {late}")


def test_base64_runs_below_each_other_are_all_read():
    secret = base64.b64encode(gzip.compress(b"password=hunter22x", mtime=0)).decode().rstrip("=")  # made up for the test
    other = base64.b64encode(b"a" * (len(secret) * 3 // 4)).decode().rstrip("=")
    assert secrets.find(f"{other}\n{secret}") and secrets.find(f"{secret}\n{other}")
    assert secrets.find(f"some-longer-words\n{secret}") == [("assign", 18, 18 + len(secret), 1)]
    assert secrets.find(f"{secret}\nname: x") == secrets.find(f"{secret}\nNAME=x") == [("assign", 0, len(secret), 1)]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 37), f"s{i % 4}" if i % 4 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_sources(spark, docs)
    got = plan.collect()
    assert len(got) == 400 and all(r.taken <= 3 * r.size for r in got)
    for r in plan.groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("t")).collect():
        assert abs(r.n - r.t) <= 1
    assert sorted(got, key=str) == sorted(mixing.mix_sources(spark, docs.repartition(3)).collect(), key=str)
    # Copies are whole, so each source can miss its target by less than its one document taken in part.
    mixed = {r.source: r.n for r in mixing.word_counts(mixing.take_copies(docs, plan)).groupBy("source").agg(
        F.sum("size").alias("n")).collect()}
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(mixed[source] - sum(r.taken for r in own)) <= max((r.size for r in own if r.part_words), default=0)


def test_leaks_with_changed_words(spark):
    item = [f"q{i}" for i in range(20)]
    changed = item.copy()
    changed[4] = changed[9] = "other"
    third = ["no" if i % 4 == 0 else x for i, x in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(["a", *changed])), (2, " ".join(third)), (3, None), (4, " ".join(item[:12]))],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "a b")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(1, 7)]
    assert decontamination.drop_leaks(docs, benchmark).count() == 3


def test_quality_counts_and_binomial(spark):
    text = "a b c\n\n a b c\na b c d #x\n \nlast"
    docs = spark.createDataFrame([(1, text, "en"), (2, None, None)], "doc_id long, text string, lang string")
    one, two = quality.measure(docs).orderBy("doc_id").collect()
    assert tuple(one)[2:] == (12, 16, 1, 0, 9) and tuple(two)[2:] == (0, 0, 0, 0, 0)
    for k, n, p in ((0, 50, 0.05), (3, 400, 0.02), (10, 2000, 0.01)):
        exact = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        got = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(exact, rel=1e-9)


def test_cutoffs_keep_their_promise(spark):
    """In 30 languages, some good documents have many symbols: none in ten, too many in ten, few in ten."""
    draw, rows, labels = random.Random(4), [], []
    for lang in range(30):
        for good in (1, 0):
            for _ in range(600 if good else 100):
                share = (0.0, 0.03, 0.004)[lang % 3] if good else 0.7
                symbols = 60 if draw.random() < share else 0
                rows.append((len(rows), f"l{lang}", 100, 500, symbols, 0, 0))
                labels.append((len(labels), good))
    rows += [(len(rows) + i, "few labels", 100, 500, 0, 0, 0) for i in range(50)]
    labels += [(len(labels) + i, 1) for i in range(50)] + [(5, None), (None, 1), (10**6, 1)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
                                           "n_dup_lines long, n_repeat_words long")
    chosen = {r.lang: r.cutoffs for r in quality.choose_cutoffs(
        measured, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert not {f"l{lang}" for lang in range(1, 30, 3)} & set(chosen) and "few labels" not in chosen
    assert {f"l{lang}" for lang in range(0, 30, 3)} <= set(chosen)
    # The mildest step that catches all that can be caught.
    assert {x["symbols_per_word"] for x in chosen.values()} == {0.5}


def test_warc_records_are_linked(spark):
    page = b"<html><head><title>T</title></head><body><p>One &amp; two<script>no</script><p>three</body>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Own: 1\r\n\r\n" + page
    head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Payload-Digest: {warc.digest(page)}\r\n"
            f"Content-Length: {len(http)}\r\n\r\n").encode()
    rows = spark.createDataFrame([(bytearray(head + http + b"\r\n\r\n"),), (None,), (bytearray(b"junk"),)], "record binary")
    got = {r.record_type: r for r in warc.derive_records(rows).collect()}
    assert got[None].error and got["metadata"].digest_matches
    metadata, text = (gzip.decompress(got[k].record) for k in ("metadata", "conversion"))
    assert b"WARC-Refers-To: <urn:x:1>" in metadata and b"http-header-x-own: 1" in metadata
    assert text.endswith(b"\r\n\r\nOne & two\nthree\r\n\r\n")
