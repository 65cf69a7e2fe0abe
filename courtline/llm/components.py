"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import saved


def _least(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the smallest ``v`` of each ``u``; the join lets Spark split a hot ``u``."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("least")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) of the component of each linked ``node``.

    ``links`` holds pairs of nodes in its first two columns.  Each round turns
    the links of every node into a star around the smallest node in reach, first
    for its larger and then for its smaller neighbours, until nothing changes;
    the number of rounds grows with the logarithm of the longest chain.  Links
    with a null end are ignored, and a node that only links to itself is its own
    root.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    pairs = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull()).distinct(), "links")
    state, before = _state(pairs), None
    while state != before:
        both = pairs.where("u > v").union(pairs.where("u > v").select("v", "u"))
        large = _least(both.toDF("u", "v")).where("v > u").selectExpr("v u", "least(u, least) v").distinct()
        small = _least(large)
        pairs_next = small.selectExpr("u", "least v").union(small.where("v > least").selectExpr("v", "least")).distinct()
        loops = pairs.where("u = v")
        pairs = saved(pairs_next.union(loops).distinct(), "links")
        before, state = state, _state(pairs)
    return pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root")).unionByName(
        pairs.where("u > v").select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
