import hashlib
import random
from collections import defaultdict

import pytest

from courtline.llm.prefixes import trie, turn_names

COLUMNS = "conv_id long, turn int, role string, text string, node string"


def brute(conversations):
    """The nodes, by walking every beginning of every conversation (id: list of role and text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n] for n in members}

    def below(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block", [2, 5, 64])
def test_equals_a_walk_over_all_beginnings(spark, block):
    r = random.Random(block)
    said = [("user", "é"), ("bot", "ab"), ("", ""), ("user", "b" * 50), ("us", "erb")]
    convs = {}
    for c in r.sample(range(9000), 60):
        start = r.choice(list(convs.values()) or [[]])
        convs[c] = start[: r.randint(0, len(start))] + [r.choice(said[: r.choice([1, 5])]) for _ in range(r.randint(0, 12))]
    convs |= {9000 + i: convs[min(convs)] for i in range(5)} | {5: []}
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    turns = rows(convs)
    r.shuffle(turns)
    out = trie(turn_names(spark.createDataFrame(turns, COLUMNS)), ids, block=block)
    assert sorted(map(tuple, out.collect()), key=str) == brute(convs)


def test_odd_rows(spark):
    turns = [(1, None, None, None, "x"), (1, 0, "a", "b", "x"), (1, 0, "a", "b", "x"), (2, 7, "", "", "x"), (None, 1, "a", "b", "x")]
    out = trie(turn_names(spark.createDataFrame(turns, COLUMNS)))
    assert sorted(map(tuple, out.collect()), key=str) == brute({1: [("", ""), ("a", "b"), ("a", "b")], 2: [("", "")]})
    assert trie(turn_names(spark.createDataFrame([], COLUMNS))).collect() == []


def test_a_digest_over_many_conversations(spark):
    convs = {c: [("a", "b")] for c in range(0, 30_000, 3)}
    out = trie(turn_names(spark.createDataFrame(rows(convs), COLUMNS)))
    assert sorted(map(tuple, out.collect()), key=str) == brute(convs)
