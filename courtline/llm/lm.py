"""Stupid-backoff language model scores, worked out by relational steps.

The pairs of every document are partitioned by the pair.  There each gets its
count over the whole corpus and takes that of one of its words; the scores are
summed for each document.  A pair that no other document holds backs off to the
count of its second word.

A few pairs occur in nearly every document.  Their rows would all meet in one
task, so their counts go to the documents instead.  The counts of frequent words
are looked up as well; only those of the others are joined by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.common import saved, table

BACKOFF = 0.4
PLACE_BITS = 20  # for a place among the frequent words
TURNED = 1 << 40  # marks a pair whose second word is its key
PIECE = 1 << 18  # rows handed to Spark at once
_TOP = np.uint64(1 << 63)


def _words(text: pa.Scalar) -> np.ndarray:
    """Hashes of a text's start (as the empty word) and of its words, all negative."""
    words = [b"", *text.as_buffer().to_pybytes().lower().split()] if text.is_valid else [b""]
    return (np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64) | _TOP).view(np.int64)


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each two neighbours, negative too."""
    first, second = words[:-1].view(np.uint64), words[1:].view(np.uint64)
    return ((first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F) | _TOP).view(np.int64)


def _find(pairs: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``pairs`` are in the sorted ``common``, and where."""
    at = np.searchsorted(common, pairs)
    hit = at < len(common)
    hit[hit] = common[at[hit]] == pairs[hit]
    return hit, at[hit]


class _Places:
    """Finds hashes in a long sorted array, from where their first bits say that they would be."""

    def __init__(self, ids: np.ndarray) -> None:
        self.ids = np.append(ids, np.iinfo(np.int64).max)
        counts = np.bincount(self._slot(ids), minlength=1 << PLACE_BITS)
        self.first, self.most = np.append(0, np.cumsum(counts)), int(counts.max())

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (63 - PLACE_BITS)) + (1 << PLACE_BITS)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.first[self._slot(hashes)]
        for _ in range(self.most):
            at += self.ids[at] < hashes
        hit = self.ids[at] == hashes
        return hit, at[hit]


def common_pairs(docs: DataFrame, size: int, sample: int) -> np.ndarray:
    """The ``size`` most frequent pairs of about ``sample`` documents, sorted, each with its two words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                words = _words(text)
                pairs, at, n = np.unique(_pairs(words), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (pairs, words[at], words[at + 1], n)], names=["pair", "first", "second", "n"])

    some = docs.sample(min(1.0, sample / max(1, docs.count())), seed=1).select("text")
    counts = some.mapInArrow(run, "pair long, first long, second long, n long").groupBy("pair", "first", "second").agg(F.sum("n").alias("total"))
    top = counts.orderBy(F.desc("total"), "pair").limit(size).collect()
    return np.array(sorted((r.pair, r.first, r.second) for r in top), np.int64).reshape(-1, 3)


def _totals(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Counts over all texts by ``id``: a word's hash, or the place of a pair in ``common``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, held, size = np.zeros(len(common), np.int64), [], 0

        def rows(ids: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n)], names=["id", "n"])

        for batch in batches:
            for text in batch.column(0):
                words = _words(text)
                np.add.at(pairs, _find(_pairs(words), common)[1], 1)
                held.append(words)
                size += len(words)
                if size > PIECE:
                    yield rows(*np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
        if held:
            yield rows(*np.unique(np.concatenate(held), return_counts=True))
        yield rows(np.flatnonzero(pairs), pairs[pairs > 0])

    return docs.select("text").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _document_pairs(docs: DataFrame, frequent: np.ndarray, common: np.ndarray, counts: np.ndarray, first: np.ndarray, backed_off: np.ndarray) -> DataFrame:
    """A row for each different pair of a document, and one that sums up its ``common`` pairs in ``known``.

    ``key`` and ``other`` name the pair.  Two ``frequent`` words make a key of
    their places.  Else the key is the hash of a rare word, so that few pairs
    share it, and ``other`` is the place or hash of the other word, plus
    ``TURNED`` if that comes first.  In a document's sum, ``other`` is the number
    of words without a known pair.
    ``counts`` are those of the common pairs; ``first`` and ``backed_off`` are
    the logs that a pair takes from its first and from its second word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places(frequent)
        for batch in batches:
            rows, found, size = [], [], 0
            for i, (doc, text) in enumerate(zip(*batch.columns, strict=True)):
                words = _words(text)
                pairs, start, n = np.unique(_pairs(words), return_index=True, return_counts=True)
                hit, at = _find(pairs, common)
                here, rest = n[hit], counts[at] - n[hit]
                logs = np.where(rest > 0, np.log(np.maximum(rest, 1)) - first[at], backed_off[at])
                often, place = places.find(words)
                words[often] = place
                one, two = words[start[~hit]], words[start[~hit] + 1]
                both, turned = (one >= 0) & (two >= 0), (one >= 0) & (two < 0)
                key = np.where(both, one << PLACE_BITS | two, np.where(turned, two, one))
                other = np.where(both, 0, np.where(turned, one + TURNED, two))
                # the sum needs no partner, only a key that no pair has
                spread = (doc.as_py() or 0) * 0x9E3779B97F4A7C15 & (1 << 62) - 1 | 1 << 62
                found.append((
                    np.append(key, spread), np.append(other, here[rest == 0].sum()),
                    np.append(n[~hit], here.sum()), np.append(np.full(len(key), np.nan), here @ logs),
                ))
                rows.append(np.full(len(key) + 1, i))
                size += len(key) + 1
                if size > PIECE or i == len(batch) - 1:
                    key, other, n, known = map(np.concatenate, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(key), pa.array(other.astype(np.int64)),
                            pa.array(n.astype(np.int32)), pa.array(known, from_pandas=True),
                        ],
                        names=["doc_id", "key", "other", "n", "known"],
                    )
                    rows, found, size = [], [], 0

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, key long, other long, n int, known double"
    )


def score(docs: DataFrame, common: int = 1 << 16, sample: int = 4000, frequent: int = 1 << PLACE_BITS) -> DataFrame:
    """The stupid-backoff log score of every whole ``text``, by what the rest of the corpus holds.

    Returns ``doc_id``, ``n_words``, ``n_backed_off`` (words after which no other
    document has the same pair), ``log_score`` and ``mean_log_score`` (null
    without words).  All words and pairs of all texts count, each by itself.
    ``common`` pairs, found in ``sample`` documents, and up to ``frequent`` words
    (a million at most) are looked up instead of joined; this changes the work
    and not the scores.  Case is ignored for ASCII letters.  A null or empty text
    has no words and score 0.  Rows that share a ``doc_id``, or have none, get
    one score, the sum of theirs.
    """
    if not 0 <= frequent <= 1 << PLACE_BITS:
        raise ValueError(f"frequent must lie between 0 and {1 << PLACE_BITS}")
    top = common_pairs(docs, common, sample)
    totals = saved(_totals(docs, top[:, 0].copy()), "word-counts").withColumn("level", F.expr("cast(8 * log2(n) as int)"))
    words = totals.where("id < 0")
    start = int(_words(pa.scalar(None, pa.string()))[0])
    levels = words.groupBy("level").agg(F.count("*").alias("words"), F.sum(F.when(F.col("id") != start, F.col("n"))).alias("n")).collect()
    discount, least, room = float(np.log(BACKOFF / max(1, sum(r.n or 0 for r in levels)))), 1 << 10, frequent
    for r in sorted(levels, reverse=True):
        room -= r.words
        if room < 0:
            break
        least = r.level
    seen = totals.where((F.col("id") >= 0) | (F.col("level") >= least)).select("id", "n").orderBy("id").toArrow()
    ids, n = seen["id"].to_numpy(), seen["n"].to_numpy()
    known, logs = ids[ids < 0], np.log(n[ids < 0])
    counts = np.zeros(len(top), np.int64)
    counts[ids[ids >= 0]] = n[ids >= 0]
    both = _find(top[:, 1], known)[0] & _find(top[:, 2], known)[0]
    top, counts = top[both], counts[both]
    first, second = (logs[_find(top[:, i], known)[1]] for i in (1, 2))
    pairs = _document_pairs(docs, known, top[:, 0].copy(), counts, first, second + discount)
    counted = pairs.withColumn("rest", F.sum("n").over(Window.partitionBy("key", "other")) - F.col("n"))
    by = F.expr(
        f"if(key >= 0, if(rest > 0, shiftright(key, {PLACE_BITS}), key & {(1 << PLACE_BITS) - 1}L),"
        f" if((rest > 0) = (other >= {TURNED}L), if(other >= {TURNED}L, other - {TURNED}L, other), key))"
    )
    places = docs.sparkSession.createDataFrame(pa.table({"place": np.arange(len(known)), "log": logs}))
    looked_up = counted.withColumn("word", by).join(F.broadcast(places), F.col("word") == F.col("place"), "left")
    # One row for each document and word still to be joined; the rest of a document has a number that no word has.
    parts = (
        looked_up.withColumn("word", F.expr(f"if(word < 0, word, xxhash64(doc_id) & {(1 << 63) - 1}L)"))
        .groupBy("doc_id", "word")
        .agg(
            F.sum("n").alias("n_words"),
            F.expr("sum(if(known is not null, other, if(rest = 0, n, 0)))").alias("n_backed_off"),
            F.expr(f"sum(coalesce(known, n * if(rest > 0, ln(cast(rest as double)) - coalesce(log, 0), coalesce(log, 0) + {discount!r}D)))").alias("part"),
            F.expr("sum(if(rest > 0, -n, n))").alias("times"),
        )
    )
    rare = words.where(F.col("level") < least).select("id", F.log("n").alias("log"))
    return (
        parts.join(rare, F.col("word") == F.col("id"), "left")
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum("n_backed_off").alias("n_backed_off"), F.expr("sum(part + coalesce(times * log, 0))").alias("log_score"))
        .withColumn("mean_log_score", F.expr("log_score / nullif(n_words, 0)"))
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return score(table(spark, folder, "documents"))
