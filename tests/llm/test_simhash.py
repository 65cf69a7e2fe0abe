import random

import xxhash

from courtline.llm.components import connected_components
from courtline.llm.simhash import document_groups, fingerprint, near_duplicates, near_pairs


def union(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(500, 500), (None, 3)]
    links += [(r.randint(200, 400), r.randint(200, 400)) for _ in range(120)]
    found = {x.node: x.root for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if x[0] is not None]
    assert found == union({n for x in real for n in x}, real)


def test_pairs_equal_brute_force(spark):
    r = random.Random(5)
    fps = [r.getrandbits(64) for _ in range(60)]
    for f in list(fps):
        for n in (1, 2, 3, 3, 4, 5):
            for b in r.sample(range(64), n):
                f ^= 1 << b
            fps.append(f)
    signed = sorted({f - (1 << 64) if f >> 63 else f for f in fps} | {0, 1, -1})
    df = spark.createDataFrame([(f,) for f in signed], "fp long")
    for distance in (0, 1, 3, 5):
        want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        assert {tuple(x) for x in near_pairs(df, distance).collect()} == want


def test_fingerprint_by_hand():
    text = "The  cat\tsat ON the mat É"
    words = ["the", "cat", "sat", "on", "the", "mat", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert fingerprint(text.encode(), 3) % 2**64 == want
    assert fingerprint(b"Two Words", 3) % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(b" \n", 3) == 0


def test_odd_rows(spark, tmp_path):
    rows = [(5, None, 1), (4, "", 1), (None, "one two three", 1), (9, "one two three", 1), (9, "one two three", 1), (7, "ONE two  three", 2), (None, "else", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    out = sorted(((x.doc_id, x.component_id) for x in near_duplicates(docs).collect()), key=str)
    assert out == sorted([(5, 4), (4, 4), (None, 7), (9, 7), (9, 7), (7, 7), (None, None)], key=str)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {x.fingerprint for x in document_groups(spark, str(tmp_path)).collect() if x.doc_id in (4, 5)} == {"0" * 16}
    assert near_duplicates(docs.limit(0)).count() == 0
