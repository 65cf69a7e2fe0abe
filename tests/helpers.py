"""Small hand-built feed rows for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def feed(spark: SparkSession, schema: str, rows: list[tuple], file: str = "f.parquet") -> DataFrame:
    """A feed DataFrame with the scan's ``_file`` and ``_row`` columns added in row order."""
    full = schema + ", _file string, _row bigint"
    return spark.createDataFrame([tuple(r) + (file, i) for i, r in enumerate(rows)], full)


def rows(df: DataFrame, order: list[str] | None = None) -> list[tuple]:
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]
