"""Toxicity of texts, by a classifier that does not mind which group a text names.

Labelled texts often name some groups mostly in insults, and a plain classifier
then takes the name itself for one.  So each labelled text that names a group
gets a twin that names another, and training penalises every difference between
the scores of the two.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import saved, table, without

#: Words for groups of people; those of one line can stand for each other.
IDENTITIES = (
    "woman man", "women men", "girl boy", "girls boys", "female male", "mother father", "wife husband",
    "muslim christian jewish hindu buddhist atheist", "muslims christians jews hindus buddhists atheists",
    "black white asian latino indigenous", "african european american asian", "gay lesbian bisexual straight transgender",
    "immigrant refugee native", "immigrants refugees natives", "deaf blind disabled", "old young",
)
WORD = re.compile(r"[^\W\d_]{1,40}")
STEMS = (5, 7)  # letters of a stem


class Matrix(NamedTuple):
    """A sparse matrix: the ``row``, ``column`` and ``value`` of each entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, x: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * x[self.column], self.shape[0])

    def across(self, x: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * x[self.row], self.shape[1])


def _train(x: Matrix, toxic: np.ndarray, twins: Matrix, fairness: float, sparsity: float, steps: int) -> np.ndarray:
    """Weights and bias of a logistic regression with few weights (accelerated proximal descent).

    Both labels weigh the same.  ``twins`` holds what changes between a text and
    its twin: ``fairness`` times the mean square of the change in score is added
    to the loss.
    """
    n, k = x.shape
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    pairs = 2 * fairness / max(1, len(np.unique(twins.row)))

    def slope(w: np.ndarray, gap: np.ndarray) -> np.ndarray:
        return np.append(x.across(gap), gap.sum()) + np.append(pairs * twins.across(twins.times(w[:k])), 0)

    probe = np.ones(k + 1)  # the steepest direction tells how long a step may be
    for _ in range(30):
        probe /= np.linalg.norm(probe)
        probe = slope(probe, share * (x.times(probe[:k]) + probe[k]) / 4)
    step = 0.9 / max(1e-9, np.linalg.norm(probe))
    w = ahead = np.zeros(k + 1)
    for i in range(steps):
        guess = 1 / (1 + np.exp(-(x.times(ahead[:k]) + ahead[k])))
        new = ahead - step * slope(ahead, share * (guess - toxic))
        new[:k] = np.sign(new[:k]) * np.maximum(0, np.abs(new[:k]) - step * sparsity)
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


def _words(texts: pa.Array) -> Iterator[set[str]]:
    for text in pc.utf8_lower(texts):
        yield set(WORD.findall(text.as_py() or ""))


def features(words: set[str]) -> set[str]:
    """The words, and the stems of longer ones: ``stem-``, and ``stem--`` if several words share it."""
    stems = Counter([w[:n] for n in STEMS for w in words if len(w) > n])
    return words.union([f"{s}-" for s in stems], [f"{s}--" for s, n in stems.items() if n > 1])


class ToxicityModel(NamedTuple):
    """The weights of words, and the score of a text without any of them."""

    weights: dict[str, float]
    bias: float

    def score(self, words: set[str]) -> float:
        found = sum(self.weights[f] for f in self.weights.keys() & features(words))
        return float(1 / (1 + np.exp(-self.bias - found)))


def fit(
    docs: DataFrame, labels: DataFrame, identities: tuple[str, ...] = IDENTITIES, sample: int = 20_000, vocabulary: int = 4096,
    fairness: float = 1.0, sparsity: float = 1e-3, steps: int = 500,
) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most about ``sample`` labels are used, half of each kind, picked by a hash
    of ``doc_id``.  Words count once a text, and the ``vocabulary`` words whose
    share of the texts differs most between the labels get weights.  Null labels
    and null texts are left out.  Without both labels, every text gets 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel({}, -np.inf)
    limit = F.create_map(*[F.lit(v) for label, n in counts.items() for v in (label, min(1.0, sample / 2 / n))])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < limit[F.col("toxic")] * (1 << 20)).select("doc_id", "toxic")
    texts = saved(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, toxic in zip(_words(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                found = pa.array(features(words), pa.string())
                yield pa.RecordBatch.from_arrays([found, pa.array([toxic] * len(found), pa.int32())], names=["word", "toxic"])

    total = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    seen = texts.mapInArrow(split, "word string, toxic int").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("n > 1")
    gap = F.abs(F.col("bad") / total.get(1, 1) - (F.col("n") - F.col("bad")) / total.get(0, 1)) / F.sqrt("n")
    names = sorted(r.word for r in seen.orderBy(gap.desc(), "word").limit(vocabulary).collect())
    place = {w: i for i, w in enumerate(names)}
    others = {w: line[(i + 1) % len(line)] for line in map(str.split, reversed(identities)) for i, w in enumerate(line)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = lambda words: [place[w] for w in place.keys() & words]
        for batch in batches:
            texts_ = [(features(words), features({others.get(w, w) for w in words})) for words in _words(batch.column(0))]
            found = [[places(words) for words, _ in texts_], [places(words - twin) for words, twin in texts_], [places(twin - words) for words, twin in texts_]]
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(c, pa.list_(pa.int32())) for c in found)], names=["toxic", "own", "lost", "gained"])

    fields = "toxic int, own array<int>, lost array<int>, gained array<int>"
    rows = texts.mapInArrow(encode, fields).orderBy("toxic", "own", "lost", "gained").toArrow()
    shape = (rows.num_rows, len(names))

    def matrix(**values: int) -> Matrix:
        columns = [rows[name].combine_chunks() for name in values]
        row = [np.repeat(np.arange(shape[0]), pc.list_value_length(c).to_numpy()) for c in columns]
        value = [np.full(len(r), v) for r, v in zip(row, values.values(), strict=True)]
        return Matrix(np.concatenate(row), np.concatenate([c.flatten().to_numpy() for c in columns]), np.concatenate(value), shape)

    w = _train(matrix(own=1), rows["toxic"].to_numpy() == 1, matrix(lost=-1, gained=1), fairness, sparsity, steps)
    return ToxicityModel({n: float(v) for n, v in zip(names, w, strict=False) if v}, float(w[-1]))


def rate(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs``, from the whole ``text`` alone.

    A null or empty text gets the score of a text without any telling word.
    Input columns of these names are replaced.
    """
    docs = without(docs, "score", "predicted")
    at = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(words) for words in _words(batch.column(at))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(scores >= threshold).cast(pa.int32())], names=[*batch.schema.names, "score", "predicted"]
            )

    return docs.mapInArrow(run, docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the labels of a third of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)).alias("held_out")
    docs = table(spark, folder, "documents").select("doc_id", held_out, "text")
    model = fit(docs, table(spark, folder, "labels").where(~held_out))
    return rate(docs, model).drop("text")
