import random

import numpy as np

from courtline.llm.language import SLOTS, LanguageModel, document_languages, fit, identify

# Invented words for four made-up languages, two in each family.
ENDS = {"en": ["ing", "th", "ly"], "de": ["ung", "sch", "heit"], "fr": ["eux", "ment", "è"], "es": ["ción", "ar", "ñ"]}


def texts(n, seed):
    r = random.Random(seed)
    for i in range(n):
        lang = r.choice(list(ENDS))
        yield i, " ".join(r.choice("bdfgkl") + r.choice("aeiou") + r.choice(ENDS[lang]) for _ in range(r.randint(5, 40))), lang


def test_held_out_accuracy(spark):
    model = fit(spark.createDataFrame(list(texts(600, 1)), "doc_id long, text string, lang string"), sample=400)
    new = spark.createDataFrame(list(texts(200, 2)), "doc_id long, text string, lang string")
    out = identify(new, model).collect()
    assert sum(r.lang == r.lang_pred for r in out) >= 0.98 * len(out)
    assert all(0 <= r.score <= 1 for r in out)


def test_odd_rows(spark):
    model = fit(spark.createDataFrame(list(texts(100, 1)), "doc_id long, text string, lang string"))
    rows = [(1, None, 5), (2, "", 5), (3, "12 %%\n", 5), (None, "a", 5), (4, "ba" * 200_000, 5)]
    out = {r.doc_id: r for r in identify(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()}
    assert [out[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert out[None].lang_pred in ENDS and out[4].lang_pred in ENDS
    empty = LanguageModel(np.zeros((0, SLOTS), np.float32), [])
    assert identify(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), empty).first().lang_pred == "und"


def test_documents_held_out(spark, medium):
    out = document_languages(spark, medium)
    real = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    rows = out.join(real, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
