from collections import Counter

from courtline.llm.mixing import mix, plan_slots


def test_every_prefix_is_within_one_block(spark):
    shares = {"a": 5.0, "b": 0.3, "c": 0.01, None: 1.7, "d": 1.7}
    rows = plan_slots(spark.createDataFrame(list(shares.items()), "source string, share double"), 200).collect()
    period = rows[0].period
    order = {slot: r.source for r in rows for slot in r.slots}
    assert sorted(order) == list(range(period))
    got = Counter()
    for slot in range(period):
        got[order[slot]] += 1
        for r in rows:
            assert abs(got[r.source] - len(r.slots) * (slot + 1) / period) < 1


def test_all_rows_once_and_on_target(spark):
    n = {"big": 3000, "mid": 700, None: 500, "one": 1}
    docs = spark.createDataFrame([(i, s, 9) for s, k in n.items() for i in range(k)], "doc_id long, source string, slot int")
    out = sorted(mix(docs, {"big": 0.5, "mid": 0.3}, block=10).collect(), key=lambda r: (r.slot, r.place))
    assert Counter((r.doc_id, r.source) for r in out) == Counter((r.doc_id, r.source) for r in docs.collect())
    assert len({(r.slot, r.place) for r in out}) == len(out)
    blocks = {}
    for r in out:
        blocks.setdefault(r.slot, set()).add((r.source, r.block))
    assert all(len(b) == 1 for b in blocks.values())
    first = [r.source for r in out[:1000]]
    assert first.count("big") > first.count("mid") > 150


def test_odd_rows(spark):
    schema = "doc_id long, source string"
    rows = [(None, None), (None, None), (1, "x"), (1, "x")]
    assert mix(spark.createDataFrame(rows, schema)).count() == 4
    assert mix(spark.createDataFrame([], schema)).count() == 0
