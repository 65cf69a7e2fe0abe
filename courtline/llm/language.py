"""Language identification in two steps: the family first, then the language.

Linear support vector machines tell every two families apart, and within a
family every two of its languages; each machine has one vote.  Closely related
languages thus get machines that never saw the others and spend all their weight
on what differs between the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import table, without

#: Languages of one family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
}
UNKNOWN = "und"
SLOTS = 2048  # features: hashed 2- and 3-byte sequences


def features(text: bytes) -> np.ndarray:
    """Unit vector of the square roots of a lower-case text's hashed byte sequences."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    pairs = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + data[2:] * np.uint32(0x27D4EB2F)
    counts = sum(np.bincount(h >> np.uint32(21), minlength=SLOTS) for h in (pairs, triples))
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def _train(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss, accelerated descent).

    ``y`` is 1 or -1, and 0 for a row that takes no part.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), (y < 0) * 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        pull = share * y * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        new = ahead - 0.2 * (ridge * ahead - 2 * np.append(x.T @ pull, pull.sum()))
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


class _Votes:
    """One machine for every two classes; rows without a label take no part."""

    def __init__(self, x: np.ndarray, labels: np.ndarray) -> None:
        self.classes = sorted(set(labels) - {None})
        self.pairs = list(combinations(range(len(self.classes)), 2))
        sides = lambda a, b: (labels == self.classes[a]).astype(np.float32) - (labels == self.classes[b])
        weights = [_train(x, sides(a, b)) for a, b in self.pairs]
        self.weights = np.array(weights, np.float32).reshape(-1, SLOTS + 1)

    def __call__(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most votes, and how surely its closest rival lost."""
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        table_ = np.zeros((len(self.classes), len(self.classes)))
        for (a, b), m in zip(self.pairs, margins, strict=True):
            table_[a, b], table_[b, a] = m, -m
        best = max(range(len(self.classes)), key=lambda c: ((table_[c] > 0).sum(), table_[c].sum()))
        rivals = np.delete(table_[best], best)
        return self.classes[best], float(1 / (1 + np.exp(-3 * rivals.min()))) if len(rivals) else 1.0


class LanguageModel:
    """Predicts a language from text alone."""

    def __init__(self, x: np.ndarray, langs: list[str], families: dict[str, tuple[str, ...]] = FAMILIES) -> None:
        family = {lang: name for name, members in families.items() for lang in members}
        langs_, groups = np.array(langs, object), np.array([family.get(v, v) for v in langs], object)
        self.families = _Votes(x, groups)
        self.languages = {g: _Votes(x, np.where(groups == g, langs_, None)) for g in self.families.classes}

    def predict(self, text: bytes) -> tuple[str, float]:
        if not self.families.classes:
            return UNKNOWN, 0.0
        x = features(text)
        family, sure = self.families(x)
        lang, within = self.languages[family](x)
        return lang, min(sure, within)


def fit(labelled: DataFrame, sample: int = 4000) -> LanguageModel:
    """Learn from about ``sample`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``), as many of each language.

    The rows are picked by a hash of ``doc_id``.  Null texts and languages are
    left out.  A model that saw no row predicts ``und``.
    """
    rows = labelled.where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, SLOTS), np.float32), [])
    each = max(1, sample // len(counts))
    limit = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n))])
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= limit[F.col("lang")] * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_buffer().to_pybytes()).astype(np.float16).tobytes() for t in pc.utf8_lower(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["lang", "x"])

    seen = picked.select("lang", "text").mapInArrow(run, "lang string, x binary").sort("lang", "x").toArrow()
    x = np.concatenate([np.zeros((0, SLOTS), np.float32), *(np.array(row.as_buffer()).view(np.float16)[None].astype(np.float32) for row in seen["x"])])
    return LanguageModel(x, seen["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole ``text`` alone.

    A text that is null or holds no letter gets ``und`` and score 0.  Input
    columns of these names are replaced.
    """
    docs = without(docs, "lang_pred", "score")
    at = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            letters = pc.match_substring_regex(texts, r"\p{L}")
            found = [
                model.predict(t.as_buffer().to_pybytes()) if has.as_py() else (UNKNOWN, 0.0)
                for t, has in zip(pc.utf8_lower(texts), letters, strict=True)
            ]
            langs, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(run, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", _held_out())
    model = fit(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
