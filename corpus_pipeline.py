"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept.  All but the last return
the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import saved, table
from courtline.llm.language import UNKNOWN, fit, identify
from courtline.llm.mixing import mix
from courtline.llm.packing import GROUP, pack
from courtline.llm.repeats import remove_repeats
from courtline.llm.simhash import near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter."""
    return identify(docs, fit(docs)).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once, and every different row without ``doc_id``."""
    groups = near_duplicates(docs, shingle=3, distance=3)
    kept = docs.join(groups.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates()  # the same row twice has one id


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes and more that an earlier document holds; a document of which no word is left goes.

    A character that a cut went through is dropped.
    """
    cut = remove_repeats(docs)
    whole = F.size("removed") == 0
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return (
        cut.withColumn("text", F.when(whole, F.col("text")).otherwise(text))
        .where(whole | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.char_length("text")).cast("long"))
        .select(docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which every stretch holds the sources in their target weights."""
    mixed = mix(docs.select(F.struct("*").alias("row"), "doc_id", "source"))
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack neighbouring documents into training sequences, so that these keep the mixture of the sources."""
    group = F.shiftright(F.monotonically_increasing_id(), GROUP.bit_length() - 1)
    return pack(docs, group=group)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a folder's ``documents`` and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
