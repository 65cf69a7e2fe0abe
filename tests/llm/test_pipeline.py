import random

from courtline.llm.common import saved


def test_stages_in_order(spark):
    from corpus_pipeline import STAGES

    r = random.Random(2)
    prose = lambda n: " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n))
    shared = prose(60)
    rows = [(i, prose(80) + (" " + shared if i % 10 == 0 else ""), r.choice(["en", "de"]), r.choice(["s1", "s2", None])) for i in range(200)]
    rows += [(1000 + i, rows[i][1], "en", "s1") for i in range(20)] + [(2000, None, "en", "s1"), (2001, "123", None, "s2"), (2002, "", "en", None), rows[7]]
    docs = spark.createDataFrame([(*x, len(x[1] or "")) for x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    outs = []
    for name, stage in STAGES:
        columns, docs = docs.columns, saved(stage(spark, docs, "unused"), f"test-{name}")
        outs.append(docs)
        assert name == "packing" or docs.columns == columns
    ids = [{x.doc_id for x in out.collect()} for out in outs]
    assert ids[0] == {x[0] for x in rows} - {2000, 2001, 2002}
    assert ids[1] == ids[2] == ids[3] == ids[4] == set(range(200))
    assert sum(shared[:300] in x.text for x in outs[2].collect()) == 1
    assert outs[3].count() == 200
