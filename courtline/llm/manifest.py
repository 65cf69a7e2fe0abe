"""A Merkle tree over the documents of a dataset, one subtree for each source.

A document's leaf is a digest of its columns.  On every level the nodes of a
source are cut into runs of 16, and a run's digests make their parent.  The
siblings of a node lie at fixed distances from it, so lag and lead columns fetch
them; a column counts where the node's slot and the length of its run say that
the sibling is there.  The first node of each run works out the parent.  The
roots of the sources are the leaves of a last tree, whose root stands for the
whole dataset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import numbered, saved

RUN = 16  # nodes with one parent
STRETCH = 16 * RUN  # nodes that one window goes over
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*fields: Column | str) -> Column:
    """The digest of a document's fields, each with its length; null differs from every value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof(path: Column | str) -> Column:
    """One digest for all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s.before, s.after)), ""), 256)


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that ``digest`` leads to along ``path``."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add to each node the joined digests ``before`` and ``after`` it in its run."""
    window = "over (partition by grp, stretch order by place)"
    slot, length = f"place % {RUN}", f"least({RUN}, size - place + place % {RUN})"
    before = [f"if({slot} >= {k}, lag(digest, {k}) {window}, '')" for k in range(RUN - 1, 0, -1)]
    after = [f"if({slot} + {k} < {length}, lead(digest, {k}) {window}, '')" for k in range(1, RUN)]
    nodes = nodes.withColumn("stretch", F.expr(f"place div {STRETCH}"))
    return nodes.selectExpr("*", f"concat({', '.join(before)}) before", f"concat({', '.join(after)}) after")


def _grow(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to ``nodes`` (``grp``, ``place``, ``size``, ``digest``).

    Levels are built until the ``largest`` group is down to one node; ``finish``
    then gives the last node of each group the three columns.
    """
    if largest <= 1:
        return finish(nodes)
    run = _with_siblings(nodes)
    parents = run.where(f"place % {RUN} = 0").selectExpr(
        "grp", f"place div {RUN} place", f"cast(ceil(size / {RUN}) as long) size", "if(size = 1, digest, sha2(concat(digest, after), 256)) digest"
    )
    above = _grow(saved(parents, "merkle"), -(-largest // RUN), finish)
    above = above.selectExpr("grp", f"place div {STRETCH // RUN} stretch", f"place * {RUN} first", "path up", "subroot", "root")
    # Parents are looked up by stretch, as the windows are, so that the siblings need not travel.
    found = run.join(above, ["grp", "stretch"]).where(f"place between first and first + {RUN - 1}")
    step = "if(size = 1, up, concat(array(struct(before, after)), up)) path"
    return found.selectExpr(*[f"`{c}`" for c in nodes.columns], step, "subroot", "root")


def _last(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("*", "cast(array() as array<struct<before: string, after: string>>) path", "digest subroot", "digest root")


def _join_sources(sources: int) -> Callable[[DataFrame], DataFrame]:
    """The tree over the last node of each source."""

    def finish(tops: DataFrame) -> DataFrame:
        ranked = numbered(tops.selectExpr("grp source", "digest"), [], ["source"])
        tree = _grow(ranked.selectExpr("0 grp", "place", "size", "digest", "source"), sources, _last)
        return tree.selectExpr("source grp", "0L place", "path", "digest subroot", "root")

    return finish


def manifest(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """The place of every document in the tree, to prove later that it is unchanged.

    Returns for each row of ``docs``: ``doc_id``, ``leaf``, ``path`` (on each
    level the digests ``before`` and ``after`` its own), ``subroot`` (its
    source's root), ``root`` and ``found``.  The last is ``found`` as given: the
    ``leaf`` of the row as it was received, null if it is the same.
    ``folded(found, path)`` then equals ``root`` only if nothing has changed.

    Within a source, documents stand by ``doc_id``, null first; rows that share
    one stand by digest, and a repeated row has leaves of its own.  Null is a
    source, before all others.  A table without rows has no root, and gives none.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("grp"),
        F.col("doc_id").cast("long").alias("doc_id"), leaf(*FIELDS).alias("digest"), (F.lit(None).cast("string") if found is None else found).alias("found"),
    )
    nodes = numbered(leaves, ["grp"], ["doc_id", "digest"])
    largest, sources = nodes.where("place = 0").agg(F.max("size"), F.count("*")).first()
    # one level at least, as the last nodes have no columns of a document
    return _grow(nodes, max(2, largest or 0), _join_sources(sources)).selectExpr("doc_id", "digest leaf", "path", "subroot", "root", "found")


def audit(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """Check each document of ``docs``, as ``found``, against the root of the dataset.

    Adds to ``doc_id``, ``leaf``, ``subroot`` and ``root`` the digest of the
    siblings (``proof_sha256``), the root that the row leads to as it was found
    (``folded_root``), and whether both roots are equal (``verified``).
    """
    checked = manifest(docs, found).withColumn("folded_root", folded(F.coalesce("found", "leaf"), "path"))
    return checked.select("doc_id", "leaf", "subroot", "root", proof("path").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
