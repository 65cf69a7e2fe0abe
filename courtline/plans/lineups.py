"""Who is on court, and how the score moves meanwhile.

A player is on court from one substitution to another.  While they are, the
score moves by its difference between the two, so no play has to be matched with
the players on court.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.columns import clock_seconds
from courtline.plans.plays import actions
from courtline.plans.star import loaded_tables, stored
from courtline.session import configure, scratch_path
from courtline.sources.feeds import Feeds


def home_teams(feeds: Feeds) -> DataFrame:
    """The home team of each game with a box score."""
    boxes = [b.select(F.col("gameId").alias("game_id"), F.col("homeTeam_teamId").alias("home_team_id")) for b in (feeds.boxscore_native, feeds.boxscore_text) if b is not None]
    return reduce(DataFrame.unionByName, boxes).groupBy("game_id").agg(F.min("home_team_id").alias("home_team_id"))


def margins(acts: DataFrame) -> DataFrame:
    """Each action with its place ``at`` in the game (from 1) and the home side's lead after it."""
    order = Window.partitionBy("game_id").orderBy("order_number", "action_number")
    score = lambda side: F.coalesce(F.last(f"score_{side}", ignorenulls=True).over(order), F.lit(0))
    return acts.select("game_id", "player_id", "action_type", "sub_type", F.row_number().over(order).alias("at"), (score("home") - score("away")).alias("lead"))


def plus_minus_of(acts: DataFrame, stats: DataFrame, homes: DataFrame) -> DataFrame:
    """The score of each player's side less the other's over the actions just before which they were on court.

    Starters begin on court.  Coming on twice, or going off twice, counts once.
    Every player of ``stats`` has a row in the games that ``acts`` has actions of.
    """
    played = margins(acts)
    ends = played.groupBy("game_id").agg(F.max_by("lead", "at").alias("last_lead"))
    moves = played.where("action_type = 'substitution' and sub_type in ('in', 'out')").select("game_id", "player_id", "at", (F.col("sub_type") == "in").alias("on"), "lead")
    begins = stats.select("game_id", "player_id", F.lit(0).alias("at"), "starter", F.lit(0).cast("long").alias("lead")).withColumnRenamed("starter", "on")
    order = Window.partitionBy("game_id", "player_id").orderBy("at")
    changes = begins.unionByName(moves).withColumn("changed", F.col("on") != F.lag("on", 1, False).over(order))
    gained = changes.groupBy("game_id", "player_id").agg(
        F.sum(F.when(F.col("changed"), F.when(F.col("on"), -F.col("lead")).otherwise(F.col("lead"))).otherwise(0)).alias("gain"), F.max_by("on", "at").alias("still_on")
    )
    side = F.when(F.col("team_id") == F.col("home_team_id"), 1).otherwise(-1)
    return stats.join(ends, "game_id").join(gained, ["game_id", "player_id"]).join(homes, "game_id", "left").select(
        "game_id", "player_id",
        (side * (F.col("gain") + F.when(F.col("still_on"), F.col("last_lead")).otherwise(0))).cast("long").alias("pbp_plus_minus"),
        F.col("plus_minus").alias("box_plus_minus"),
    )


def player_plus_minus(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's plus-minus per game from substitutions and the score, beside the box score's."""
    configure(spark)
    feeds = Feeds.in_folder(spark, folder)
    return plus_minus_of(actions(spark, folder), loaded_tables(feeds)["fact_player_game_stats"], home_teams(feeds))


def lineup_ratings_of(acts: DataFrame, stats: DataFrame, homes: DataFrame) -> DataFrame:
    """Time on court, points scored and points allowed of each five-player lineup.

    A game's substitutions cut it into numbered stretches, in each of which the
    same players are on court.  Points and time are summed up by stretch, and the
    players are listed by stretch, so that no play is matched with ten players.
    Stretches with more or fewer than five players of a side don't count for it.
    """
    order = Window.partitionBy("game_id").orderBy("order_number", "action_number")
    period = Window.partitionBy("game_id", "period").orderBy("order_number", "action_number")
    moves = F.coalesce((F.col("action_type") == "substitution") & F.col("sub_type").isin("in", "out"), F.lit(False))
    score = lambda side: F.coalesce(F.last(f"score_{side}", ignorenulls=True).over(order), F.lit(0))
    length = F.when(F.col("period") >= 5, 300.0).otherwise(720.0)
    left = F.when(F.row_number().over(period) == 1, length).otherwise(F.lag("left").over(period))
    played = (
        acts.select("game_id", "period", "order_number", "action_number", "player_id", moves.alias("moves"), (F.col("sub_type") == "in").alias("on"),
                    score("home").alias("home"), score("away").alias("away"), clock_seconds(F.col("clock")).alias("left"))
        .select("game_id", "player_id", "moves", "on", F.sum(F.col("moves").cast("int")).over(order).alias("after"),
                (F.col("home") - F.lag("home", 1, 0).over(order)).alias("home"), (F.col("away") - F.lag("away", 1, 0).over(order)).alias("away"),
                F.greatest(left - F.col("left"), F.lit(0.0)).alias("seconds"))
    )
    played = stored({"played": played}, scratch_path(acts.sparkSession, "lineups"))["played"]  # read for the points and for the players
    stretches = played.groupBy("game_id", (F.col("after") - F.col("moves").cast("int")).alias("stretch")).agg(
        F.sum("home").alias("home"), F.sum("away").alias("away"), F.sum("seconds").alias("seconds"))
    ends = stretches.groupBy("game_id").agg(F.max("stretch").alias("last"))

    changes = played.where("moves").select("game_id", "player_id", "on", F.col("after").alias("from")).unionByName(
        stats.select("game_id", "player_id", F.col("starter").alias("on"), F.lit(0).cast("long").alias("from")))
    turns = Window.partitionBy("game_id", "player_id").orderBy("from")
    real = changes.withColumn("changed", F.col("on") != F.lag("on", 1, False).over(turns)).where("changed")
    spells = real.withColumn("until", F.lead("from").over(turns) - 1).where("on").join(ends, "game_id")
    court = spells.join(stats.select("game_id", "player_id", "team_id"), ["game_id", "player_id"]).join(homes, "game_id").select(
        "game_id", "player_id", "team_id", (F.col("team_id") == F.col("home_team_id")).alias("at_home"),
        # a player who comes on with the last action is on court in no stretch
        F.explode(F.when(F.col("from") <= F.col("last"), F.sequence("from", F.coalesce("until", "last")))).alias("stretch"))
    fives = court.groupBy("game_id", "stretch", "at_home").agg(F.min("team_id").alias("team_id"), F.sort_array(F.collect_list("player_id")).alias("five")).where(F.size("five") == 5)
    own, other = (F.when(F.col("at_home"), a).otherwise(F.col(b)) for a, b in ((F.col("home"), "away"), (F.col("away"), "home")))
    by_game = fives.join(stretches, ["game_id", "stretch"]).groupBy("team_id", F.array_join("five", "-").alias("lineup"), "game_id").agg(
        F.sum("seconds").alias("seconds"), F.sum(own).alias("own"), F.sum(other).alias("other"))
    return by_game.groupBy("team_id", "lineup").agg(
        F.count("*").alias("games"), F.sum("seconds").alias("seconds"),
        F.sum("own").cast("long").alias("points_for"), F.sum("other").cast("long").alias("points_against"))


def lineup_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """How each five-player lineup did over all games."""
    configure(spark)
    feeds = Feeds.in_folder(spark, folder)
    return lineup_ratings_of(actions(spark, folder), loaded_tables(feeds)["fact_player_game_stats"], home_teams(feeds))
