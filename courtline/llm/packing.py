"""Best-fit packing of documents into training sequences, with conflicts.

Open sequences stand in order of the room they have left.  Each carries two bit
sets: the sources and the clusters of duplicates in it.  A document goes into
the tightest sequence that has room for it and neither its source nor its
cluster yet; the search goes on to the next roomier one until it finds such a
sequence, or opens a new one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import table
from courtline.llm.simhash import near_duplicates

GROUP = 8192  # documents packed together


def words() -> Column:
    """The number of words of ``text``."""
    return F.regexp_count("text", F.lit(r"\S+"))


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """Sequence and offset of each item, longest items first; no length may be over ``capacity``."""
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    repeated = [c for c, n in Counter(clusters).items() if n > 1]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    levels: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by room left
    held: list[list[int]] = []  # bit sets of each sequence
    places, occupied = [(0, 0)] * len(lengths), 0  # occupied: levels that hold a sequence
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, source, cluster = lengths[i], source_bit[sources[i]], cluster_bit.get(clusters[i], 0)
        found, room, later = -1, capacity, occupied >> need
        while later and found < 0:
            level = need + (later & -later).bit_length() - 1
            found = next((b for b in levels[level] if not (held[b][0] & source or held[b][1] & cluster)), -1)
            room = level if found >= 0 else capacity
            later &= later - 1
        if found < 0:
            found = len(held)
            held.append([0, 0])
        else:
            levels[room].remove(found)
            if not levels[room]:
                occupied ^= 1 << room
        held[found][0] |= source
        held[found][1] |= cluster
        places[i] = (found, capacity - room)
        levels[room - need].append(found)
        occupied |= 1 << (room - need)
    return places


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    length: Column | None = None,
    cluster: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Pack the documents into sequences of ``capacity`` tokens.

    ``length`` is a document's number of tokens (default: its words), ``cluster``
    names its group of duplicates (default: a hash of its text), and ``group``
    says which documents are packed together (default: random groups of about
    8192, so that the work is spread and no task's share grows with the corpus).
    A group's number of documents bounds a task's memory.

    Returns one row for each piece of a document: ``doc_id``, ``part``,
    ``start`` and ``tokens`` (its range within the document), ``sequence`` and
    ``offset`` (its place).  A document of more than ``capacity`` tokens fills
    whole sequences first, and its last piece is packed like any other.  One
    without tokens (a null or empty text) has a row with a null ``sequence``.
    Null sources are one source.  Repeated rows are packed apart, as copies.
    """
    length = words() if length is None else length
    cluster = F.xxhash64("text") if cluster is None else cluster
    if group is None:  # rows without an id are dealt by their cluster, as they must not all meet
        dealt_by = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), cluster))
        group = F.pmod(dealt_by, F.lit(1 + docs.count() // GROUP))
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(length, F.lit(0)).cast("long").alias("tokens"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        cluster.alias("cluster"),
        group.alias("grp"),
    )

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "tokens", "source", "cluster"], ignore_index=True)
        full, rest = np.divmod(rows["tokens"].to_numpy(), capacity)
        last = np.flatnonzero(rest)
        places = best_fit(rest[last].tolist(), rows["source"][last].tolist(), rows["cluster"][last].tolist(), capacity)
        opened = 1 + max((s for s, _ in places), default=-1)
        whole = np.repeat(np.arange(len(rows)), full)
        none = np.flatnonzero(rows["tokens"].to_numpy() == 0)
        part = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
        at = np.concatenate((last, whole, none))
        parts = np.concatenate((full[last], part, np.zeros(len(none), np.int64)))
        sequence = pd.array([f"{key[0]}-{s}" for s, _ in places] + [f"{key[0]}-{opened + i}" for i in range(len(whole))] + [None] * len(none), dtype="object")
        return pd.DataFrame({
            "doc_id": rows["doc_id"].to_numpy()[at], "part": parts, "start": parts * capacity,
            "tokens": np.concatenate((rest[last], np.full(len(whole), capacity), np.zeros(len(none), np.int64))),
            "sequence": sequence, "offset": [o for _, o in places] + [0] * (len(whole) + len(none)),
        })

    # a fixed number of partitions: the rows are few bytes but much work, and must not be merged into one task
    dealt = narrow.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "grp")
    return dealt.groupBy("grp").applyInPandas(run, "doc_id long, part int, start long, tokens int, sequence string, offset int")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and offset of every piece of every document; near duplicates never share a sequence."""
    docs = table(spark, folder, "documents")
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    counted = docs.select("doc_id", "source", words().alias("tokens"), F.xxhash64("text").alias("copies"))  # the texts need not travel
    told = counted.join(groups, "doc_id", "left")
    return pack(told, length=F.col("tokens"), cluster=F.coalesce("component_id", "copies"))
