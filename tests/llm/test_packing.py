import random
from collections import defaultdict

from courtline.llm.packing import best_fit, document_sequences, pack
from courtline.llm.simhash import near_duplicates


def slow_best_fit(lengths, sources, clusters, capacity):
    """Looks at every open sequence for each item."""
    room, inside, out = [], [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [b for b in range(len(room)) if room[b] >= lengths[i] and all(sources[i] != s and clusters[i] != c for s, c in inside[b])]
        out[i] = min((room[b] for b in fits), default=capacity)
        if fits:
            b = min(fits, key=lambda b: room[b])
        else:
            b = len(room)
            room.append(capacity)
            inside.append([])
        room[b] -= lengths[i]
        inside[b].append((sources[i], clusters[i]))
    return len(room)


def test_tightest_compatible_sequence():
    r = random.Random(4)
    for _ in range(30):
        n = r.randint(1, 60)
        lengths = [r.randint(1, 50) for _ in range(n)]
        sources, clusters = [r.choice("aaabcdefgh") for _ in range(n)], [r.randint(0, 40) for _ in range(n)]
        places = best_fit(lengths, sources, clusters, 50)
        held = defaultdict(list)
        for i, (s, o) in enumerate(places):
            held[s].append((o, lengths[i], sources[i], clusters[i]))
        for items in held.values():
            items.sort()
            assert all(a[0] + a[1] == b[0] for a, b in zip(items, items[1:])) and items[0][0] == 0
            assert items[-1][0] + items[-1][1] <= 50
            assert len({x[2] for x in items}) == len({x[3] for x in items}) == len(items)
        assert abs(len(held) - slow_best_fit(lengths, sources, clusters, 50)) <= 1


def test_every_token_once(spark):
    r = random.Random(1)
    texts = [" ".join("w" * (1 + i % 3) for i in range(r.choice([0, 1, 5, 30, 64, 100, 129]))) for _ in range(300)] + [None]
    docs = spark.createDataFrame([(i, t, r.choice(["a", "b", None]), 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, part int")
    out = pack(docs, capacity=64).collect()
    pieces = defaultdict(list)
    for x in out:
        pieces[x.doc_id].append((x.start, x.tokens))
        assert (x.sequence is None) == (x.tokens == 0)
    for i, t in enumerate(texts):
        end = 0
        for start, n in sorted(pieces[i]):
            assert start == end
            end += n
        assert end == len((t or "").split())
    used = defaultdict(int)
    for x in out:
        used[x.sequence] += x.tokens
    assert max(used.values()) <= 64


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    rows = [(None, "a b", None), (1, "a b", "x"), (1, "a b", "x")]
    out = pack(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 3 and len({x.sequence for x in out}) == 3
    assert pack(spark.createDataFrame([], schema)).count() == 0


def test_near_copies_never_share_a_sequence(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    held = defaultdict(list)
    for x in document_sequences(spark, medium).where("sequence is not null").collect():
        held[x.sequence].append(groups[x.doc_id])
    assert len(set(groups.values())) < len(groups)
    assert all(len(set(g)) == len(g) for g in held.values())


def test_rows_without_an_id_are_spread(spark):
    rows = [(None, f"a {i}", f"s{i % 50}") for i in range(20_000)]
    out = pack(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("sequence is not null").collect()
    groups = defaultdict(int)
    for x in out:
        groups[x.sequence.split("-")[0]] += 1
    assert len(out) == 20_000 and len(groups) == 3 and max(groups.values()) < 8000
