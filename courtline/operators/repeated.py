"""Rows whose key occurs again, told apart from the many whose key doesn't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter that every task gets, 64 to a row: at most a million rows of two numbers.
FILTER_BITS = 2**26


def split_repeated(rows: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """(the rows whose key may occur more than once, the rows whose key is unique).

    Only hashes of the keys are shuffled.  Those that occur again set a bit in a
    filter of fixed size, which is looked up in place, so that a long table with
    few repeats never moves its full rows.  A unique key may share a bit with a
    repeated one and end up in the first part; a repeated key is never in the second.
    """
    slot = F.pmod("_hash", F.lit(FILTER_BITS))
    word, bit = F.shiftright(slot, 6), F.pmod("_hash", F.lit(64)).cast("int")
    hashed = rows.withColumn("_hash", F.xxhash64(*key))
    again = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1")
    words = again.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    told = hashed.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    repeated = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return tuple(told.where(c).select(*rows.columns) for c in (repeated, ~repeated))
