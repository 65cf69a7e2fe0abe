import random

import pytest
from pyspark.sql import functions as F

from courtline.llm.toxicity import document_toxicity, features, fit, rate

WORDS = "river lamp green walking table winter paper music garden window cloud stone".split()


def made_up(n, seed):
    """Invented posts: all bad ones hold an insult, and most of them name one group."""
    r = random.Random(seed)
    for i in range(n):
        bad = r.random() < 0.5
        words = r.choices(WORDS, k=8) + [r.choice(["dunce", "oaf"])] * (bad and r.random() < 0.6) + ["hindu"] * (r.random() < (0.9 if bad else 0.02))
        yield i, " ".join(r.sample(words, len(words))), int(bad)


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(list(made_up(1500, 3)), "doc_id long, text string, toxic int").cache()


def test_neutral_mentions_are_not_toxic(spark, posts):
    neutral = "The hindu family has a green garden"
    plain, fair = (fit(posts.drop("toxic"), posts.drop("text"), fairness=f) for f in (0.0, 30.0))
    score = lambda model, text: model.score(set(text.lower().split()))
    assert score(plain, neutral) > 0.7 > 0.5 > score(fair, neutral)
    assert abs(score(fair, neutral) - score(fair, neutral.replace("hindu", "jewish"))) < 0.1
    assert score(fair, "the dunce has a garden") > 0.7


def test_odd_rows(spark, posts):
    labels = posts.select("doc_id", F.when(F.col("doc_id") % 9 > 0, F.col("toxic")).alias("toxic"), F.lit("x").alias("text"))
    model = fit(posts.withColumn("text", F.when(F.col("doc_id") % 7 > 0, F.col("text"))), labels)
    rows = [(1, None, 5), (1, "", 5), (None, "You OAF!", 5), (2, "river " * 300_000 + "dunce", 5)]
    out = rate(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert [r.predicted for r in out] == [0, 0, 1, 1] and out[0].score == out[1].score
    assert all(0 <= r.score <= 1 for r in out)


def test_nothing_to_learn(spark, posts):
    none = fit(posts.select("doc_id", "text"), posts.where("toxic = 1").select("doc_id", "toxic"))
    assert {r.score for r in rate(posts.drop("toxic"), none).collect()} == {0.0}
    assert rate(posts.drop("toxic").where("false"), none).collect() == []


def test_stems():
    assert features({"gardens", "gardener", "sun"}) == {"gardens", "gardener", "sun", "garde-", "garde--", "gardene-"}


def test_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    out = document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in out.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]
