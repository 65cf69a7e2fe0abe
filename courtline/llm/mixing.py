"""Mixing sources to target weights by Pfair scheduling.

The documents of a source are cut into blocks.  Over ``T`` slots a source with
weight ``w`` must get ``w`` slots: its block ``j`` is released at slot
``floor(j T / w)`` and due before slot ``ceil((j + 1) T / w)``.  Giving each
slot to the released block that is due first meets every deadline, so no prefix
is a whole block away from the target.  After ``T`` slots all sources are even
and the plan repeats, so only one period is ever worked out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import table, without

#: One period: which source (by its place in ``w``) has each slot.
_PLAN = """
aggregate(
  sequence(0, total - 1),
  struct(transform(w, x -> 0) as done, cast(array() as array<int>) as picks),
  (s, t) -> transform(
    array(array_min(transform(w, (x, i) -> if(
      s.done[i] < x and floor(s.done[i] * total / x) <= t,
      struct(ceil((s.done[i] + 1) * total / x) as due, i as i), null))).i),
    p -> struct(transform(s.done, (d, i) -> if(i = p, d + 1, d)) as done, concat(s.picks, array(p)) as picks)
  )[0],
  s -> s.picks)
"""


def plan_slots(shares: DataFrame, resolution: int = 1000) -> DataFrame:
    """The slots of each source in one period, from its ``share``.

    ``shares`` has one row for each ``source`` (null is a source too).  Shares
    are rounded to about one part in ``resolution``, to one part at least.
    Returns ``source``, ``slots`` (ascending) and ``period``, the number of
    slots of all sources.  The work grows with sources times slots, and takes
    place in one row: right for up to some ten thousand sources.
    """
    whole = shares.agg(F.sum("share").alias("all"), F.array_sort(F.collect_list(F.struct("source", "share"))).alias("s"))
    weighed = whole.selectExpr("s", f"transform(s, x -> cast(greatest(1, round(x.share * {resolution} / all)) as int)) w")
    planned = weighed.selectExpr("s", "w", "aggregate(w, 0, (a, x) -> a + x) total").selectExpr("s", "total", f"{_PLAN} picks")
    return (
        planned.selectExpr("s", "total period", "posexplode(picks) (slot, i)")
        .groupBy(F.expr("s[i].source").alias("source"), "period")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )


def mix(docs: DataFrame, targets: dict[str, float] | None = None, temperature: float = 0.5, block: int = 64, resolution: int = 1000) -> DataFrame:
    """Give every document its place in a mixture of the sources.

    ``targets`` maps sources to weights; a source that it leaves out has the
    smallest weight named.  Without it, a source weighs as its number of
    documents to the power ``temperature``.  Adds ``block`` (the number of the
    block within its source), ``slot`` and ``place`` (within the block): sorted
    by slot and place, every prefix that ends before the first source runs out
    is less than one block of ``block`` documents off the target.  A source
    that has run out leaves its slots empty, and the others keep their
    proportions.  Every row is kept once.

    Documents of a source come in a random but fixed order; repeated rows and
    null ids have their own places.  Input columns with the added names are
    replaced.
    """
    docs = without(docs, "block", "slot", "place")
    counts = docs.groupBy("source").count()
    if targets:
        named = F.create_map(*[F.lit(v) for pair in targets.items() for v in pair])
        share = F.coalesce(named[F.col("source")], F.lit(min(targets.values()))).cast("double")
    else:
        share = F.pow(F.col("count").cast("double"), temperature)
    plan = plan_slots(counts.select("source", share.alias("share")), resolution)

    # Documents are numbered within small parts of a source, so that none is sorted by one task.
    parts = 1 + docs.count() // 4096
    dealt = docs.withColumn("_deal", F.xxhash64("doc_id")).withColumn("_part", F.pmod("_deal", F.lit(parts)))
    before = dealt.groupBy("source", "_part").count().selectExpr(
        "source _source", "_part _of", "sum(count) over (partition by source order by _part) - count _before"
    )
    numbered = dealt.withColumn("_row", F.expr("row_number() over (partition by source, _part order by _deal, doc_id) - 1"))
    return (
        numbered.join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of")))
        .join(plan.select(F.col("source").alias("_named"), "slots", "period"), F.col("source").eqNullSafe(F.col("_named")))
        .withColumn("_at", F.expr("_row + _before"))
        .withColumn("block", F.expr(f"_at div {block}"))
        .selectExpr(
            *[f"`{c}`" for c in docs.columns], "block",
            "(block div size(slots)) * period + slots[cast(block % size(slots) as int)] slot",
            f"cast(_at % {block} as int) place",
        )
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that damps large sources."""
    return mix(table(spark, folder, "documents").select("doc_id", "source"))
