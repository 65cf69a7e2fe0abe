import numpy as np

from courtline.llm.neighbours import VantageTree, embedding_neighbours, nearest


def brute(ids, x, asked, k):
    out = {}
    for q in asked:
        away = np.sqrt(np.square(x - x[ids == q][0]).sum(1))
        out[q] = [(int(i), float(d)) for d, i in sorted((d, i) for d, i in zip(away, ids, strict=True) if i != q)[:k]]
    return out


def test_factor_one_is_exact(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(3000, 6)).astype(np.float32).astype(float)
    x[500:1500] = x[7]  # a vector that a third of the rows share
    ids = r.permutation(3000)
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x, strict=True)], "vec_id long, embedding array<float>")
    out = nearest(df, df.where("vec_id % 50 = 0"), k=5, shard=1000, block=20).collect()
    got = {}
    for row in sorted(out, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    want = brute(ids, x, range(0, 3000, 50), 5)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-12 for q in want for a, b in zip(got[q], want[q], strict=True))


def test_larger_factor_searches_less():
    r = np.random.default_rng(2)
    x, ids = r.normal(size=(5000, 4)), np.arange(5000)
    tree = VantageTree(ids, x)
    exact, loose = (tree.search(ids[:200], x[:200], 10, f)[1] for f in (1.0, 3.0))
    same = np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, loose, strict=True)])
    assert 0.5 < same < 1


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0]), (7, [1.0, 2.0]), (8, [1.0]), (9, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = nearest(df, df.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in out] == [(1, 9, 0.0), (2, 7, 2.0)]
    assert nearest(df.limit(0), df).count() == 0


def test_recall_on_embeddings(spark, medium):
    rows = spark.read.parquet(f"{medium}/embeddings.parquet").where("embedding is not null").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = {}
    for r in embedding_neighbours(spark, medium).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = brute(ids, x, got, 10)
    assert np.mean([len(got[q] & {i for i, _ in want[q]}) / 10 for q in got]) >= 0.95
