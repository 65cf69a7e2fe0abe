import hashlib
import random

from pyspark.sql import functions as F

from courtline.llm.manifest import audit, leaf

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(digests):
    """The root of a list of digests and the siblings of each, level by level."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    paths[m].append(("".join(digests[j] for j in run if j < i), "".join(digests[j] for j in run if j > i)))
        members = [[m for i in run for m in members[i]] for run in runs]
        digests = [sha(*[digests[i] for i in run]) for run in runs]
    return digests[0], paths


def brute(rows, found):
    """Rows of the audit, by a plain walk over the whole tree."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, digest(r))) for s in sources]
    trees = [tree([digest(r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            node = digest(found(row))
            for before, after in path + top:
                node = sha(before, node, after)
            out.append((row[0], digest(row), subroot, root, sha(*[a + b for a, b in path + top]), node, node == root))
    return sorted(out, key=str)


def audited(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS + ", place string")
    text = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    out = audit(df, F.when(F.col("doc_id") % 7 < 5, leaf("doc_id", "source", "lang", "n_chars", text)))
    return sorted(map(tuple, out.collect()), key=str)


def lowered(row):
    change = row[0] is not None and row[0] % 3 == 0 and row[0] % 7 < 5 and row[4] is not None
    return (*row[:4], row[4].lower()) if change else row


def test_equals_a_plain_walk_over_the_tree(spark):
    r = random.Random(4)
    sizes = {"hot": 700, None: 17, "": 1, "é": 16, "z": 33, **{f"s{i}": 2 for i in range(20)}}
    rows = [(i, s, r.choice(["en", None]), r.choice([5, None]), r.choice(["Aa", "aa", "É:1", "", None])) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[3], rows[3], (None, "hot", None, None, "A" * 300_000), (5, "z", "en", 1, "another text of this id")]
    assert audited(spark, rows) == brute(rows, lowered)


def test_few_rows(spark):
    assert audited(spark, []) == []
    one = [(1, None, None, None, None)]
    assert audited(spark, one) == brute(one, lowered)
    two = [(3, "a", "en", 1, "B"), (3, "b", "en", 1, "b")]
    assert audited(spark, two) == brute(two, lowered)
    assert [r[-1] for r in audited(spark, two)] == [False, True]
