"""Quality rules for texts, applied as a short-circuit cascade.

Each rule is timed on a sample and its share of rejected texts counted.  The
rules then run in the order of rejections for each second spent, and a text
that one rule rejects is spared the rest.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import table, without

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
LATER = bytes(range(0x80, 0xC0))  # bytes of a character after its first
PUNCTUATION = bytes(range(0x21, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x7F))
MARKS = (b"-", b"*", "•".encode(), "–".encode())


class Text:
    """A text and its measures, each worked out when first asked for."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        self.words = data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.data.translate(None, SPACE + LATER))

    @cached_property
    def symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words that lie in a run of five words found twice or more in the text."""
        if len(self.words) < 6:
            return 0
        words = np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)
        runs = words[4:].copy()
        for i in range(4):
            runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - 4 + i]
        order = np.argsort(runs)
        same = np.zeros(len(runs) + 1, bool)
        same[1:-1] = runs[order[1:]] == runs[order[:-1]]
        inside = np.zeros(len(words) + 1, np.int64)
        at = order[same[1:] | same[:-1]]
        inside[at] += 1
        inside[at + 5] -= 1
        return int((np.cumsum(inside) > 0).sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


RULES = (
    Rule("word length", lambda t: not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)),
    Rule("symbols", lambda t: t.symbols > 0.5 * len(t.words)),
    Rule("repeated lines", lambda t: t.repeated_lines > 0.5 * len(t.lines)),
    Rule("bullet lines", lambda t: sum(line.lstrip().startswith(MARKS) for line in t.lines) > 0.9 * len(t.lines)),
    Rule("cut-off lines", lambda t: sum(line.rstrip().endswith((b"...", "…".encode())) for line in t.lines) > 0.3 * len(t.lines)),
    Rule("words without letters", lambda t: sum(not w.translate(None, PUNCTUATION + b"0123456789") for w in t.words) > 0.4 * len(t.words)),
)


def in_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = 2000) -> tuple[Rule, ...]:
    """The rules by rejections for each second spent, as measured on about ``sample`` rows picked by a hash of their text."""
    share = min(1.0, sample / max(1, docs.count()))
    picked = docs.select("text").where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(share * (1 << 20))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, hits = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for text in batch.column(0):
                for i, rule in enumerate(rules):
                    fresh = Text(text.as_buffer().to_pybytes())  # no rule profits from another's measures
                    began = time.perf_counter()
                    hits[i] += rule.rejects(fresh)
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(hits)], names=["rule", "seconds", "hits"])

    seen = picked.mapInArrow(run, "rule int, seconds double, hits double").groupBy("rule").agg(F.sum("hits") / (F.sum("seconds") + 1e-9))
    gain = {r[0]: r[1] for r in seen.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0)))


def judge(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Measure every whole ``text`` and say whether it passes.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ten words, or over a fifth
    of them repeated) and ``kept``, which is false if the text failed the base
    rule or any of ``rules``, taken in their order.  A null text has no words.
    Input columns with these names are replaced.
    """
    numbers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = without(docs, *numbers, "base_failed", "kept")
    at = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(at):
                t = Text(text.as_buffer().to_pybytes() if text.is_valid else b"")
                n = len(t.words)
                failed = n < 10 or 100 * t.repeated_words > 20 * n
                found.append((n, t.word_chars, t.symbols, t.repeated_lines, t.repeated_words, failed, not failed and not any(r.rejects(t) for r in rules)))
            columns = list(zip(*found, strict=True)) or [()] * 7
            types = [pa.int64()] * 5 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=[*batch.schema.names, *numbers, "base_failed", "kept"],
            )

    added = dict.fromkeys(numbers, F.lit(0).cast("long")) | dict.fromkeys(("base_failed", "kept"), F.lit(True))
    return docs.mapInArrow(run, docs.withColumns(added).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, in_order(docs)).drop("text")
