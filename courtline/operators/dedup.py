"""Latest-delivery-wins reduction of re-sent play-by-play rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.repeated import split_repeated
from courtline.schema import FACT_PLAY_BY_PLAY, ORDER_COL


def latest_per_action(pbp_fact: DataFrame) -> DataFrame:
    """One row per (game_id, action_number): the last delivered, plus ``versions``.

    Actions delivered once are kept as they are, without a shuffle of their rows.
    For the others, the latest position and the delivery count per action come from an
    aggregate over narrow (key, position) rows with a map-side partial step,
    so an action re-sent millions of times is reduced before the shuffle;
    the winning rows are then picked by a join on the position, unique per row and so free of key skew.
    """
    several, once = split_repeated(pbp_fact, list(FACT_PLAY_BY_PLAY.key))
    won = (several.groupBy("game_id", "action_number")
           .agg(F.max(ORDER_COL).alias(ORDER_COL), F.count(F.lit(1)).alias("versions"))
           .select(ORDER_COL, "versions"))
    rows = several.join(won, ORDER_COL).unionByName(once.withColumn("versions", F.lit(1).cast("bigint")))
    return rows.select(*FACT_PLAY_BY_PLAY.column_names, "versions")
