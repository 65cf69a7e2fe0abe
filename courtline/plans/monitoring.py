"""What changes from one delivery to the next, and which days of a load look unusual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans.star import loaded_tables
from courtline.session import configure, scratch_path
from courtline.sources.feeds import Feeds

NOT_COMPARED = {"gameId", "pointsLeaders", "_file", "_row"}  # leaders come in another form in each delivery


def schedule_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each value of a game that differs between two schedules, and one for each added game.

    Values compare as exact text; a null differs from every text.  Rows that
    repeat a game are copies.  Games that ``new`` doesn't name are left alone.
    """
    names = [c for c in new.columns if c in set(old.columns) - NOT_COMPARED]
    # one map a game, so that all columns are compared in a single join
    told = lambda df, name: df.select("gameId", F.struct(*[F.col(c).cast("string").alias(c) for c in names]).alias(name)).dropDuplicates(["gameId"])
    both = told(new, "new").join(told(old, "old"), "gameId", "left")
    changed = F.filter(
        F.array(*[F.struct(F.lit("changed").alias("change"), F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in names]),
        lambda v: ~v.old_value.eqNullSafe(v.new_value),
    )
    nothing = F.lit(None).cast("string")
    added = F.array(F.struct(F.lit("added").alias("change"), F.lit("").alias("column_name"), nothing.alias("old_value"), nothing.alias("new_value")))
    return both.select(F.col("gameId").alias("game_id"), F.inline(F.when(F.col("old").isNull(), added).otherwise(changed)))


def schedule_change_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write what the later schedule delivery changes to ``target``, and return it."""
    configure(spark)
    feeds, target = Feeds.in_folder(spark, folder), target or scratch_path(spark, "schedule_changes")
    schedule_changes(feeds.schedule, feeds.schedule_update).write.parquet(target)
    return spark.read.parquet(target)


def load_trend(games: DataFrame, plays: DataFrame, lines: DataFrame, min_days: int = 10, threshold: float = 3.0) -> DataFrame:
    """Volumes and scores of each day with final games, beside those of all days before it.

    A value is unusual if it lies more than ``threshold`` standard deviations
    from the mean of at least ``min_days`` earlier days.  Later days never change
    a row.  The history has one row a day and metric, whatever the number of games.
    """
    final = games.where("game_status = 3").select("game_id", "game_date_id", (F.col("home_score") + F.col("away_score")).alias("score"))
    rows = lambda df, name: df.groupBy("game_id").agg(F.count("*").alias(name))
    days = final.join(rows(plays, "plays"), "game_id", "left").join(rows(lines, "lines"), "game_id", "left").groupBy("game_date_id").agg(
        F.count("*").cast("double").alias("games"), F.sum("plays").alias("plays"), F.sum("lines").alias("lines"), F.avg("score").alias("points"))
    per_game = lambda c: F.coalesce(F.col(c), F.lit(0)) / F.col("games")
    values = days.select(
        F.to_date(F.col("game_date_id").cast("string"), "yyyyMMdd").alias("game_date"),
        F.explode(F.create_map(F.lit("games"), "games", F.lit("plays_per_game"), per_game("plays"), F.lit("player_lines_per_game"), per_game("lines"), F.lit("points_per_game"), "points")).alias("metric", "value"))
    before = Window.partitionBy("metric").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    spread = F.stddev_pop("value").over(before)
    told = values.select("*", F.avg("value").over(before).alias("history_mean"), F.when(spread < 1e-9, 0.0).otherwise(spread).alias("history_stddev"), F.count("value").over(before).alias("_days"))
    far = F.abs(F.col("value") - F.col("history_mean")) > threshold * F.col("history_stddev") + 1e-9
    return told.withColumn("unusual", F.coalesce((F.col("_days") >= min_days) & far, F.lit(False))).drop("_days")


def load_trend_check(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the trend of the loaded tables, day by day, to ``target``, and return it."""
    configure(spark)
    tables, target = loaded_tables(Feeds.in_folder(spark, folder)), target or scratch_path(spark, "load_trend")
    load_trend(tables["fact_games"], tables["fact_play_by_play"], tables["fact_player_game_stats"]).write.parquet(target)
    return spark.read.parquet(target)
