"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of a folder's Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a rerun, and
    a result that several later steps use is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def numbered(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Write ``df`` with each row's ``place`` in its group (from 0) and the group's ``size``.

    The rows are dealt to ranges of ``group`` and ``order``, and numbered within
    these, so that no task has to sort a large group.  Nulls come first, and are
    a group like any other.
    """
    dealt = df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    rows = saved(dealt, "numbered")
    parts = rows.groupBy(*group, "_range").agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group)
    told = parts.select(
        *[F.col(c).alias(f"_{c}") for c in group], F.col("_range").alias("_of"),
        (F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")).alias("_before"), F.sum("_rows").over(whole).alias("size"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    within = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    placed = rows.withColumn("_row", within).join(told, [F.col("_range") == F.col("_of"), *same])
    return placed.select(*df.columns, (F.col("_before") + F.col("_row") - 1).alias("place"), "size")
