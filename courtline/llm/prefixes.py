"""The trie of conversations: which of them begin alike, and what sharing that saves.

Conversations can be long, so a sequence of turns is cut at half its depth, and
the halves are cut again, down to blocks that one window can go over.  Going
down, each cut names the prefix above it, so that the lower half knows where it
belongs; all halves of one depth are worked on together.  Going back up, the
totals of a lower half are grafted on to the upper one.

Every node belongs to its smallest conversation, and that one alone carries the
node's weight to the nodes above.  So each turn sends one row, however many
nodes lie below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import numbered, saved

PIECE = 4096  # conversation ids joined into one text
NOTHING = hashlib.sha256().hexdigest()


def turn_names(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turn`` with the ``name`` (digest) of role and text, and the text's ``n_bytes``; null is empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    name = F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", name.alias("name"), F.octet_length(text).cast("long").alias("n_bytes"))


def _over_halves(parts: DataFrame, longest: int, whole: str, start: str, upper: str, lower: str) -> DataFrame:
    """What each part of a sequence must be told (``known``) about the others.

    ``parts`` has ``conv_id``, ``at`` (0 up to ``longest``) and ``value``.  Two
    halves ``u`` and ``l`` (null where the sequence ends before) have the value
    ``whole``.  The full sequence knows ``start``, and the halves of a part
    know ``upper`` and ``lower``.
    """
    if longest <= 1:
        return parts.selectExpr("conv_id", "at", f"{start} known")
    pairs = saved(parts.groupBy("conv_id", F.expr("at div 2").alias("at")).agg(
        F.expr("max(value) filter (where at % 2 = 0)").alias("u"), F.expr("max(value) filter (where at % 2 = 1)").alias("l")
    ), "halves")
    above = _over_halves(pairs.selectExpr("conv_id", "at", f"{whole} value"), -(-longest // 2), whole, start, upper, lower)
    both = f"inline(array(struct(2 * at as at, {upper} as known), struct(2 * at + 1 as at, {lower} as known)))"
    return above.join(pairs, ["conv_id", "at"]).selectExpr("conv_id", both)


def _paths(turns: DataFrame, conversations: DataFrame, block: int) -> tuple[DataFrame, int]:
    """The ``node`` and its ``parent`` at each ``place`` of each conversation, from the root (0) on; and the most blocks of one."""
    steps = turns.selectExpr("conv_id", "1 step", "turn", "name", "n_bytes").unionByName(
        conversations.selectExpr("conv_id", "0 step", "null turn", "'' name", "0L n_bytes")
    )
    placed = numbered(steps.where("conv_id is not null"), ["conv_id"], ["step", "turn", "name"])
    longest = placed.agg(F.max("size")).first()[0] or 0
    window = "over (partition by conv_id, block order by place)"
    named = placed.selectExpr("*", f"place div {block} block").selectExpr(
        "conv_id", "block", "place", "n_bytes", "size", f"md5(array_join(collect_list(name) {window}, '')) part"
    )
    node = "unhex(md5(concat(coalesce(known, ''), part)))"
    if longest > block:
        named = saved(named, "named-turns")
        ends = named.where(f"size > {block} and (place % {block} = {block - 1} or place = size - 1)").selectExpr("conv_id", "block at", "part value")
        cuts = _over_halves(ends, -(-longest // block), "md5(concat(u, coalesce(l, '')))", "''", "known", "md5(concat(known, u))")
        cuts = saved(cuts.join(ends, ["conv_id", "at"]).withColumnRenamed("value", "part"), "cuts")
        told = cuts.selectExpr("conv_id", "at block", "known").join(cuts.selectExpr("conv_id", "at + 1 block", f"{node} cut"), ["conv_id", "block"], "left")
        named = named.join(told, ["conv_id", "block"], "left")
    else:
        named = named.selectExpr("*", "'' known", "cast(null as binary) cut")
    paths = named.withColumn("node", F.expr(node)).selectExpr(
        "conv_id", "block", "place", "n_bytes", "place = size - 1 last", "node", f"coalesce(lag(node) {window}, cut) parent"
    )
    return saved(paths, "paths"), -(-longest // block)


def _totals(paths: DataFrame, nodes: DataFrame, blocks: int) -> DataFrame:
    """What the nodes below each node and itself save, and how many of them are leaves."""
    own = nodes.selectExpr("conv_id", "depth place", "(n_convs - 1) * n_bytes saved", "int(n_ends = n_convs) leaf")
    below = "over (partition by conv_id, block order by place desc)"
    sums = paths.join(own, ["conv_id", "place"], "left").selectExpr(
        "conv_id", "block", "place", "node", f"struct(coalesce(sum(saved) {below}, 0L) as saved, coalesce(sum(leaf) {below}, 0L) as leaves) value"
    )
    if blocks > 1:
        sums = saved(sums, "sums")
        long = sums.groupBy("conv_id").agg(F.max("block").alias("most")).where("most > 0").select("conv_id")
        tops = sums.join(sums.groupBy("conv_id", "block").agg(F.min("place").alias("place")), ["conv_id", "block", "place"]).join(long, "conv_id")
        add = "struct({0}.saved + coalesce({1}.saved, 0L) as saved, {0}.leaves + coalesce({1}.leaves, 0L) as leaves)".format
        later = _over_halves(tops.selectExpr("conv_id", "block at", "value"), blocks, add("u", "l"), "struct(0L as saved, 0L as leaves)", add("known", "l"), "known")
        sums = sums.join(later.withColumnRenamed("at", "block"), ["conv_id", "block"], "left").withColumn("value", F.expr(add("value", "known")))
    return sums.groupBy("node").agg(F.sum("value.saved").alias("saved"), F.sum("value.leaves").alias("n_leaves"))


def _digests(ends: DataFrame) -> DataFrame:
    """The digest of the conversations (``conv_id``, ascending) of each ``node``.

    Their ids are joined in pieces first; a task then only runs over the pieces
    of a node in order, without holding them.
    """
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("node", F.expr(f"conv_id div {PIECE}").alias("piece")).agg(joined.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node == open_:
                    state.update(b",")
                else:
                    done.append((open_, state))
                    open_, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield told(done)
        yield told([(open_, state)])

    def told(done: list) -> pa.RecordBatch:
        real = [(node, state.hexdigest()) for node, state in done if state]
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in real], pa.binary()), pa.array([d for _, d in real], pa.string())], names=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(run, "node binary, ends_sha256 string")


def trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 64) -> DataFrame:
    """Every different beginning of the conversations in ``turns``, as given by ``turn_names``.

    Returns a row for each node: ``conv_id`` (the smallest conversation that
    begins so) and ``depth`` (turns) name it, ``parent_conv_id`` and ``depth - 1``
    its parent; ``n_convs`` conversations begin so, ``n_children`` nodes go on
    from it, and ``n_leaves`` of the nodes from it on have no child.  ``saved``
    is the number of text bytes that need not be worked out again if each node
    from it on is worked out once; ``ends_sha256`` is the digest of the ids of
    the conversations that end here.  The root has depth 0 and no parent.

    Turns stand by ``turn``, null first, and by name where it repeats.
    ``conversations`` (``conv_id``) names those that may lack turns; they end at
    the root.  Rows without ``conv_id`` belong to none and are left out.  Without
    a conversation there is no node.  ``block`` is the number of turns that one
    window goes over.
    """
    if conversations is None:
        conversations = turns
    paths, blocks = _paths(turns, conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), block)
    nodes = saved(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("place").alias("depth"), F.min("parent").alias("parent"),
        F.min("n_bytes").alias("n_bytes"), F.count_if("last").alias("n_ends"),
    ), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.join(children, "node").selectExpr("node parent", "conv_id parent_conv_id")
    return (
        nodes.join(_totals(paths, nodes, blocks), "node").join(children, "node", "left")
        .join(_digests(paths.where("last").select("node", "conv_id")), "node", "left").join(above, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved",
            F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
        )
    )
