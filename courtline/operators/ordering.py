"""The feed position of a built row, used by every first-wins rule.

Rows are ordered by feed rank (which feed a row came from, e.g. native box
scores before JSON ones), then file name, then row position in the file,
then side (home 0, away 1) and position inside an unnested array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.schema import ORDER_COL, TYPE_OK_COL
from courtline.sources.feeds import FILE_COL, ROW_COL

def order_struct(rank: int | Column = 0, side: int | Column = 0, pos: int | Column = 0) -> Column:
    """The position struct; literal parts are inlined into one SQL expression."""
    if all(not isinstance(v, Column) for v in (rank, side, pos)):
        return F.expr(
            f"named_struct('rank', CAST({int(rank)} AS INT), 'file', {FILE_COL}, "
            f"'row', CAST({ROW_COL} AS BIGINT), 'side', CAST({int(side)} AS INT), "
            f"'pos', CAST({int(pos)} AS INT))"
        ).alias(ORDER_COL)

    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    return F.struct(
        lit(rank).cast("int").alias("rank"),
        F.col(FILE_COL).alias("file"),
        F.col(ROW_COL).cast("bigint").alias("row"),
        lit(side).cast("int").alias("side"),
        lit(pos).cast("int").alias("pos"),
    ).alias(ORDER_COL)


def hidden(order: Column, type_ok: Column | None = None) -> list[Column]:
    return [order.alias(ORDER_COL), (type_ok if type_ok is not None else F.lit(True)).alias(TYPE_OK_COL)]
