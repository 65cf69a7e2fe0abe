import random

import pytest

from courtline.llm import repeats
from courtline.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, kept int, source string"


def brute(rows, length=100):
    seen, out = {}, {}
    for doc, text in sorted({(d, t) for d, t in rows if d is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        cover = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if seen.setdefault(data[p : p + length], (doc, p)) != (doc, p):
                cover[p : p + length] = b"\1" * length
        spans = sum(1 for i, c in enumerate(cover) if c and (i == 0 or not cover[i - 1]))
        out[doc] = (bytes(b for b, c in zip(data, cover) if not c), spans)
    return out


def corpus(seed):
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeéü") for _ in range(r.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (20, 24, 30, 60, 200)]
    texts = [prose(r.randint(0, 60)) + r.choice(shared)[r.randint(0, 30) :] + prose(r.randint(0, 60)) + r.choice(shared) for _ in range(120)]
    texts += texts[:10] + [texts[3][:150] + "x" + texts[3][151:]] * 3
    texts += [None, "", "é", "a" * 99, "a" * 100, "a" * 101, "a" * 5000, "ab" * 700, "xyz\0" * 90, shared[4] * 3, "\0" * 300]
    r.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(("batch", "together"), [(7, 1 << 16), (7, 5), (10000, 1 << 16), (10000, 5)])
def test_equals_brute_force(spark, monkeypatch, batch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = corpus(batch)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        docs = spark.createDataFrame([(d, t, 1, "s") for d, t in rows], SCHEMA).repartition(5)
        out = remove_repeats(docs).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in out} == brute(rows)


def test_copy_and_variant_in_a_later_batch(spark):
    r = random.Random(3)
    rows = [(i, "".join(r.choices("abcdefgh ", k=130))) for i in range(40)]
    for i, text in rows[:]:
        rows += [(100 + i, text), (200 + i, text[:110] + "".join(r.choices("stuvwxyz", k=20)))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {x.doc_id: (bytes(x.kept), len(x.removed)) for x in out} == brute(rows)


def test_odd_rows(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=300))
    rows = [(None, text, 1, "s"), (2, text, 1, None), (2, text, 1, None), (3, text, 1, "s")]
    out = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in out) == [(0, 300), (2, 300), (2, 300), (3, 0)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_that_share_an_id_are_not_lost(spark):
    one, two = ("".join(random.Random(i).choices("abcdefgh ", k=300)) for i in (1, 2))
    rows = [(2, one, 1, "s"), (2, two, 1, "s"), (3, one, 1, "s"), (4, two, 1, "s"), (5, one, 1, "s"), (6, two, 1, "s")]
    out = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    left = b"|".join(bytes(r.kept) for r in out)
    assert one.encode() in left and two.encode() in left
    assert [len(r.kept) for r in out if r.doc_id == 2] == [300, 300]
    assert sum(len(r.kept) for r in out) == 900  # the text that does not stand for the id has another first place
