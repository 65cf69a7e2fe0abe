import random
import re

from courtline.llm.quality import RULES, in_order, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(inside), failed


def test_measures_equal_brute_force(spark):
    r = random.Random(6)
    texts = ["".join(r.choice(["a", "bé", " x", "#", " ", " ", "\n", "\t", "\x1c"]) for _ in range(r.randint(0, 200))) for _ in range(200)]
    texts += [None, "", "one two three four five " * 3, "x " * 20_000]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for x in judge(df, in_order(df)).collect():
        if len(x.text or "") < 10_000:
            assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.base_failed) == brute(x.text)
        assert not (x.base_failed and x.kept)


def test_order_does_not_change_the_verdict(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    order = in_order(docs)
    assert sorted(r.name for r in order) == sorted(r.name for r in RULES)
    verdicts = [{r.doc_id: r.kept for r in judge(docs, rules).collect()} for rules in (order, order[::-1])]
    assert verdicts[0] == verdicts[1]


def test_clean_documents_stay(spark, medium):
    good = spark.read.parquet(f"{medium}/labels.parquet").where("quality = 1").select("doc_id")
    out = judge(spark.read.parquet(f"{medium}/documents.parquet").join(good, "doc_id"), RULES).where("not base_failed").collect()
    assert sum(r.kept for r in out) >= 0.99 * len(out)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert judge(df, in_order(df)).count() == 0
