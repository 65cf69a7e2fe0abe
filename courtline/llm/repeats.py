"""Removal of long byte strings that occur earlier in the corpus.

The corpus is cut into phrases by a prefix-free parse.  A rolling hash over
32 bytes picks a trigger in every 100-byte window (the smallest hash), and
neighbouring windows with one trigger form a phrase, so equal text is cut
alike wherever it stands.  Equal phrases are one dictionary entry, which keeps
only its first place; the other places are repeats as a whole.

What is left can only be shared in part, between entries with the same trigger
text.  These are brought into corpus order by their trigger, and two suffix
arrays over the entries (forwards from the trigger, and backwards) tell which
100-byte strings agree: the forward and the backward common lengths must add up
to the string's length.  Both arrays are built for one sorted batch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from courtline.llm.common import saved, table, without

GRAM = 32  # bytes under the rolling hash
CHUNK = 1 << 20  # window starts handled at once in a long text
TOGETHER = 1 << 16  # entries of one trigger that one task looks at

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_ODD = _rng.integers(1, 2**62, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PHRASES = "seed long, fp long, doc_id long, start long, n int, trigger int, kind byte"
ENTRY, SHARED, REPEAT = 0, 1, 2


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * _ODD[7]
    return h ^ (h >> np.uint64(32))


def _phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, trigger offset, fingerprint and trigger hash of each phrase."""
    h, grams = _BYTE[data], {}
    for i in range(5):
        step = 1 << i
        h = h[:-step] * _ODD[i] + h[step:]
        if i % 2:
            h ^= h >> np.uint64(29)
        grams[2 * step] = h
    seeds, width = _mix(h), length - GRAM + 1
    # hash in the high bits, place in the low ones: the leftmost smallest hash wins
    least = (seeds & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(seeds), dtype=np.uint64)
    step = 1
    while step * 2 <= width:
        least, step = np.minimum(least[:-step], least[step:]), step * 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step :])
    at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    last = np.concatenate((first[1:], [len(at)])) - 1

    def window(p: np.ndarray) -> np.ndarray:
        whole = _mix(h[p])
        for off in range(GRAM, length - GRAM, GRAM):
            whole = _mix(whole * _ODD[5] + h[p + off])
        return _mix(whole * _ODD[6] + h[p + length - GRAM])

    n = last - first + 1
    fp = _mix(window(first) * _ODD[6] + window(last) * _ODD[5] + n.astype(np.uint64))
    return first, n, at[first] - first, fp, seeds[at[first]]


def _runs(starts: np.ndarray, n: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join ranges of starts that follow each other within a document."""
    new = np.ones(len(starts), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + n[:-1])
    at = np.flatnonzero(new)
    return starts[at], np.add.reduceat(n, at) if len(at) else n, docs[at]


def _parse(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            texts = batch.column(1)
            for i in np.unique(ids, return_index=True)[1]:
                data = np.frombuffer(texts[int(i)].as_buffer() or b"", dtype=np.uint8)
                for lo in range(0, len(data) - length + 1, CHUNK):
                    first, *rest = _phrases(data[lo : lo + CHUNK + length - 1], length)
                    found.append((first + lo, *rest, np.full(len(first), ids[i])))
            if found:
                yield _entries(*map(np.concatenate, zip(*found, strict=True)))

    return run


def _entries(start, n, trigger, fp, seed, doc) -> pa.RecordBatch:
    """The batch's dictionary entries, at their first places, and the runs of phrases that repeat one."""
    order = np.argsort(fp, kind="stable")
    first = np.ones(len(fp), bool)
    first[order[1:]] = fp[order[1:]] != fp[order[:-1]]
    again = _runs(start[~first], n[~first], doc[~first])
    start, n, trigger, fp, seed, doc = (x[first] for x in (start, n, trigger, fp, seed, doc))
    # Entries known to share a trigger: one stands for all where phrases of all batches meet.
    order = np.argsort(seed, kind="stable")
    same = np.zeros(len(seed) + 1, bool)
    same[1:-1] = seed[order[1:]] == seed[order[:-1]]
    kind = np.full(len(seed), ENTRY, np.int8)
    kind[order[same[1:] | same[:-1]]] = SHARED
    seed = seed.copy()
    spread = order[same[:-1]]
    seed[spread] = _mix(fp[spread])
    k = len(again[0])
    columns = [
        np.concatenate((seed.view(np.int64), _mix(again[2].astype(np.uint64) + again[0].astype(np.uint64)).view(np.int64))),
        np.concatenate((fp.view(np.int64), np.zeros(k, np.int64))),
        np.concatenate((doc, again[2])).astype(np.int64),
        np.concatenate((start, again[0])).astype(np.int64),
        np.concatenate((n, again[1])).astype(np.int32),
        np.concatenate((trigger, np.zeros(k, np.int64))).astype(np.int32),
        np.concatenate((kind, np.full(k, REPEAT, np.int8))),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["seed", "fp", "doc_id", "start", "n", "trigger", "kind"])


def _suffixes(text: np.ndarray, lo: np.ndarray, hi: np.ndarray, at: np.ndarray, size: int, step: int):
    """Suffix array of the entries read from ``at`` in direction ``step``, with the common lengths of neighbours."""
    rows = np.zeros((len(at), -(-size // 8) * 8), np.uint8)
    for i in range(0, len(at), 4096):
        part = slice(i, i + 4096)
        where = at[part, None] + step * np.arange(size)
        inside = (where >= lo[part, None]) & (where < hi[part, None])
        rows[part, :size] = np.where(inside, text[np.clip(where, 0, len(text) - 1)], 0)
    order = np.lexsort(rows.view(">u8").astype(np.uint64).T[::-1])
    differ = rows[order[1:], :size] != rows[order[:-1], :size]
    return order, np.where(differ.any(1), differ.argmax(1), size)


def _resolve(length: int):
    """Find, in sorted entries, the strings that an earlier place holds.

    The entries of a trigger are looked at together.  Only if they were spread
    for their number, they are taken as they come, and also give the digest of
    each string at its first place here, to be compared over all tasks.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The same rows, cut so that no trigger goes on in the next batch unless its entries are spread."""
        rest = []
        for batch in batches:
            if not batch.num_rows:
                continue
            seeds, last = batch.column(0), batch.num_rows - 1
            start = batch.num_rows if batch.column(6)[last].as_py() else pc.index(seeds, seeds[last]).as_py()
            if rest and rest[-1].column(0)[0] != seeds[0]:
                yield pa.concat_batches(rest)
                rest = []
            if start:
                yield pa.concat_batches([*rest, batch.slice(0, start)])
                rest = []
            if start <= last:
                rest.append(batch.slice(start))
        if rest:
            yield pa.concat_batches(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole(batches):
            place = np.stack([batch.column(i).to_numpy() for i in (2, 3)])
            new = np.ones(batch.num_rows, bool)  # a repeated row gives its entries twice
            new[1:] = (place[:, 1:] != place[:, :-1]).any(0)
            batch = batch.filter(pa.array(new))
            size = batch.num_rows
            if not size:
                continue
            phrases, spread = batch.column(1).cast(pa.large_binary()), batch.column(6).to_numpy(zero_copy_only=False)
            doc, start, n, trigger = (batch.column(i).to_numpy() for i in range(2, 6))
            off = np.frombuffer(phrases.buffers()[1], np.int64)[phrases.offset :][: size + 1]
            text = np.frombuffer(phrases.buffers()[2], np.uint8)
            lo, hi, at = off[:-1], off[1:], off[:-1] + trigger
            forth, forth_common = _suffixes(text, lo, hi, at, length, 1)
            back, back_common = _suffixes(text, lo, hi, at - 1, length - GRAM, -1)
            again = np.zeros((size, length - GRAM + 2), bool)  # by place among the entry's starts
            rank, other = np.zeros(size, np.int64), np.zeros(size, np.int64)
            firsts = []
            for left in range(length - GRAM + 1):  # bytes before the trigger
                has = np.flatnonzero((trigger >= left) & (trigger - n < left))
                if not len(has):
                    continue
                rank[forth[1:]] = np.cumsum(forth_common < length - left)
                other[back[1:]] = np.cumsum(back_common < left)
                _, first = np.unique(rank[has] * size + other[has], return_index=True)
                later = np.ones(len(has), bool)
                later[first] = False
                again[has[later], trigger[has[later]] - left] = True
                firsts += [(i, trigger[i] - left) for i in has[~later] if spread[i]]
            edge = np.diff(again.ravel().astype(np.int8), prepend=0)
            on, off_ = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            i, j = np.divmod(on, again.shape[1])
            k = np.array(firsts, np.int64).reshape(-1, 2)
            digests = [hashlib.blake2b(text[p : p + length], digest_size=16).digest() for p in lo[k[:, 0]] + k[:, 1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None] * len(on) + digests, pa.binary()),
                    pa.array(np.concatenate((doc[i], doc[k[:, 0]]))),
                    pa.array(np.concatenate((start[i] + j, start[k[:, 0]] + k[:, 1]))),
                    pa.array(np.concatenate((off_ - on, np.ones(len(k), np.int64))).astype(np.int32)),
                ],
                names=["digest", "doc_id", "start", "n"],
            )

    return run


def _cut(length: int):
    """Replace each row's ranges of starts by the removed spans, and add the bytes that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranges = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            kept, spans = [], []
            for text, found in zip(texts, ranges, strict=True):
                data, cut, end = text.as_buffer(), [], -1
                for first, last in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in found.as_py() or ()):
                    if first > end:
                        cut.append([first, last])
                    else:
                        cut[-1][1] = max(cut[-1][1], last)
                    end = cut[-1][1]
                left, parts = 0, []
                for first, last in cut:
                    parts.append(data[left:first])
                    left = last
                kept.append(b"".join([*parts, data[left:]]))
                spans.append([{"start": a, "end": b} for a, b in cut])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=[*batch.schema.names[:-2], "kept", "removed"],
            )

    return run


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string which also starts earlier.

    Texts count as UTF-8 bytes, and strings never cross documents.  Earlier
    means in a smaller ``doc_id``, or before in the same document.  Returns
    ``docs`` with ``kept`` (the bytes that stay) and ``removed`` (the spans cut
    out, as byte offsets); input columns of these names are replaced.

    A null text counts as empty.  A row without ``doc_id`` has no place in the
    order: it keeps all its bytes and removes none elsewhere.  Rows that repeat
    an id and its text are one document, and each gets its result.  Of the
    different texts of one id, one is the document, and the others are treated
    as rows without an id, so that no passage is lost with them.  ``length``
    must be at least 64 and at most 256.
    """
    if not 2 * GRAM <= length <= 256:
        raise ValueError("length must lie between 64 and 256")
    docs = without(docs, "kept", "removed")
    placed = _with_one_text_per_id(docs)
    texts = placed.where("_placed").select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "utf-8").alias("body")).where("doc_id is not null and octet_length(body) >= %d" % length)
    met = texts.mapInArrow(_parse(length), _PHRASES).selectExpr(
        "*",
        "lag(struct(fp, doc_id, start)) over (partition by seed order by fp, doc_id, start) before",
        "min(fp) over (partition by seed) low",
        "max(fp) over (partition by seed) high",
        f"max(kind = {SHARED}) over (partition by seed) varied",  # other phrases of the trigger were spread
    )
    found = saved(
        met.withColumn("again", F.expr("coalesce(before.fp = fp and before < struct(fp, doc_id, start), false)"))
        .where(f"kind > {ENTRY} or low < high or again or varied")
        .selectExpr("doc_id", "start", "n", "trigger", f"kind = {REPEAT} or again whole"),
        "repeats-phrases",
    )
    places = found.where("not whole").groupBy("doc_id").agg(F.collect_set(F.struct("start", "n", "trigger")).alias("places"))
    entries = saved(texts.join(places, "doc_id").selectExpr("doc_id", "body", "inline(places)").selectExpr(
        f"substring(body, cast(start + trigger + 1 as int), {GRAM}) seed",
        f"substring(body, cast(start + 1 as int), n + {length - 1}) phrase",
        "doc_id", "start", "n", "trigger",
    ), "repeats-entries")
    # at most one trigger in TOGETHER entries is spread, which bounds the broadcast
    many = entries.groupBy("seed").agg((F.count("*") / TOGETHER).cast("int").alias("slices")).where("slices > 0")
    ordered = (
        entries.join(F.broadcast(many), "seed", "left")
        .select("seed", "phrase", "doc_id", "start", "n", "trigger", F.col("slices").isNotNull().alias("spread"),
                F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("slices") + 1), F.lit(0)).alias("slice"))
        .repartition("seed", "slice").sortWithinPartitions("seed", "doc_id", "start").drop("slice")
    )
    shared = saved(ordered.mapInArrow(_resolve(length), "digest binary, doc_id long, start long, n int"), "repeats-shared")
    later = shared.where("digest is not null").selectExpr(
        "doc_id", "start", "n", "min(struct(doc_id, start)) over (partition by digest) < struct(doc_id, start) later"
    )
    ranges = (
        found.where("whole").select("doc_id", "start", "n")
        .unionByName(shared.where("digest is null").select("doc_id", "start", "n"))
        .unionByName(later.where("later").select("doc_id", "start", "n"))
        .groupBy(F.col("doc_id").alias("_ranges_of"))
        .agg(F.collect_list(F.struct("start", "n")).alias("_ranges"))
    )
    joined = placed.join(ranges, F.col("_placed") & (F.col("doc_id").cast("long") == F.col("_ranges_of")), "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.encode("text", "utf-8"), F.lit(b"")).alias("kept"),
        F.col("_ranges").alias("removed"),
    ).mapInArrow(_cut(length), _schema(docs))


def _with_one_text_per_id(docs: DataFrame) -> DataFrame:
    """Add ``_placed``: false for a row whose id has another text as well, but for one text of each id."""
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_text"))
    several = saved(texts.groupBy("_id").agg(F.min("_text").alias("_first"), F.max("_text").alias("_last")).where("_id is not null and _first < _last"), "repeated-ids")
    if several.isEmpty():  # as it should be: no need to move the texts for it
        return docs.withColumn("_placed", F.lit(True))
    told = docs.join(several, F.col("doc_id").cast("long") == F.col("_id"), "left")
    return told.select(*[F.col(f"`{c}`") for c in docs.columns], F.coalesce(F.col("_first") == F.xxhash64("text"), F.lit(True)).alias("_placed"))


def _schema(docs: DataFrame) -> StructType:
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    return StructType([*docs.schema.fields, StructField("kept", BinaryType()), StructField("removed", ArrayType(span))])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat earlier 100-byte strings, and the digest of what stays."""
    docs = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(F.octet_length("text") - F.octet_length("kept"), F.lit(0)).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
