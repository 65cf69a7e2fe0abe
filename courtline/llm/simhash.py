"""Near-duplicate documents by SimHash and pigeonring filtering.

A fingerprint is cut into a ring of equal segments.  Two fingerprints that
differ in at most ``d`` bits have a segment from which every chain of following
segments differs in no more than its share of ``d``.  The start of such a chain
has a share under one and must be equal, and the part up to a share of two holds
one difference at most, so one half of it is equal too.  Both together are the
join key; the chain is checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import saved, table, without
from courtline.llm.components import connected_components

BITS = 64
PIECE = 1 << 15  # shingles turned into bits at once


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number."""
    words = text.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    size = min(shingle, len(words))
    ones, count = np.zeros(BITS, np.int64), len(words) - size + 1
    for lo in range(0, count, PIECE):
        part = words[lo : min(lo + PIECE, count) + size - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(part[i:] for i in range(size)), strict=False)]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the SimHash ``fp`` of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fp long")


def near_pairs(fps: DataFrame, distance: int, segments: int = 8) -> DataFrame:
    """Pairs ``a < b`` of different values of ``fp`` that differ in at most ``distance`` bits."""
    if BITS % segments or not 0 <= distance < segments:
        raise ValueError("segments must divide 64 and be more than distance")
    width = BITS // segments
    share = [n * distance // segments for n in range(segments + 1)]
    equal = width * max(n for n in range(segments + 1) if share[n] == 0)
    single = width * max(n for n in range(segments + 1) if share[n] <= 1)
    half = (single - equal) // 2
    turned = fps.select("fp", F.posexplode(F.array(*[
        F.expr(f"shiftleft(fp, {width * i}) | shiftrightunsigned(fp, {BITS - width * i})") if i else F.col("fp") for i in range(segments)
    ])).alias("turn", "ring"))
    bits = lambda lo, n: f"(shiftrightunsigned(ring, {BITS - lo - n}) & {(1 << n) - 1}L)" if n and n < BITS else "ring" if n else "0L"
    keyed = turned.selectExpr(
        "fp", "turn", "ring", f"{bits(0, equal)} same",
        f"inline(array(struct(0 side, {bits(equal, half)} part), struct(1 side, {bits(equal + half, single - equal - half)} part)))",
    )
    a, b = (keyed.select(*[F.col(c).alias(f"{c}{s}" if c in ("fp", "ring") else c) for c in keyed.columns]) for s in "ab")
    chains = " and ".join(f"bit_count({bits(0, width * n).replace('ring', '(ringa ^ ringb)')}) <= {share[n]}" for n in range(1, segments + 1))
    return (
        a.join(b, ["turn", "same", "side", "part"]).where("fpa < fpb").where(chains).where(f"bit_count(fpa ^ fpb) <= {distance}")
        .selectExpr("fpa a", "fpb b").distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fp`` and ``component_id`` (the smallest ``doc_id`` of
    the group) for each row.  Equal fingerprints are compared once, so copies
    cost nothing.  A text with fewer words than ``shingle`` is one shingle; a
    null text or one without words has fingerprint zero, which links like any
    other.  Rows without ``doc_id`` take part, but give a group its name never;
    a group of only such rows has a null ``component_id``.
    """
    fps = saved(fingerprints(without(docs, "fp", "component_id"), shingle), "simhash")
    groups = fps.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_pairs(groups.select("fp"), distance))
    rooted = groups.join(roots, groups.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return fps.join(rooted.join(named, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents")).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
