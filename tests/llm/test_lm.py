import math
import random
from collections import Counter

import pytest

from courtline.llm.lm import score


def check(docs, texts, **settings):
    split = [(t or "").lower().split() for t in texts]
    words = Counter(w for t in split for w in t) + Counter({"<start>": len(texts)})
    pairs = [Counter(zip(["<start>", *t], t, strict=False)) for t in split]
    total = sum(pairs, Counter())
    n = sum(len(t) for t in split)
    rows = score(docs, **settings).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = sum(
            k * (math.log((total[p] - k) / words[p[0]]) if total[p] > k else math.log(0.4 * words[p[1]] / n))
            for p, k in pairs[row.doc_id].items()
        )
        assert row.n_words == len(split[row.doc_id]) and abs(row.log_score - want) < 1e-6


@pytest.mark.parametrize("common", [0, 5, 1000])
def test_equals_brute_force(spark, common):
    r = random.Random(8)
    texts = [" ".join(r.choice(["a", "B", "b", "c", "dé", "e", "f%d" % r.randint(0, 30)]) for _ in range(r.randint(0, 30))) for _ in range(60)]
    texts += [None, "", " \n", texts[5]]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    check(docs, texts, common=common, sample=40)


@pytest.mark.parametrize("settings", [{}, {"frequent": 300}])
def test_each_of_many_words_has_its_own_count(spark, settings):
    r = random.Random(2)
    texts = [" ".join("w%d" % (30_000 * r.random() ** 3) for _ in range(300)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(docs, texts, **settings)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert {r.doc_id: r.n_words for r in score(spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a")], schema)).collect()} == {None: 2, 1: 2}
    assert score(spark.createDataFrame([], schema)).count() == 0
