"""Player analytics over the warehouse: averages, shooting, form, rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans.analytics import warehouse
from courtline.session import configure
from courtline.sources.feeds import Feeds


def player_season_averages_of(t) -> DataFrame:
    """Totals and per-game averages over box scores of final games with points."""
    final = t["fact_games"].where(F.col("game_status") == 3).select("game_id").distinct()
    s = t["fact_player_game_stats"].where(F.col("points").isNotNull()).join(final, "game_id", "left_semi")
    agg = s.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("points").alias("total_points"),
        F.avg("rebounds_total").alias("rebounds_per_game"),
        F.avg("assists").alias("assists_per_game"),
        F.avg("minutes").alias("minutes_per_game"),
    )
    return agg.select(
        "player_id", F.col("games").cast("bigint"), F.col("total_points").cast("bigint"),
        (F.col("total_points") / F.col("games")).alias("points_per_game"),
        "rebounds_per_game", "assists_per_game", "minutes_per_game",
    )


def player_season_averages(spark: SparkSession, folder: str) -> DataFrame:
    return player_season_averages_of(warehouse(spark, folder))


def player_double_doubles_of(t) -> DataFrame:
    cats = ["points", "rebounds_total", "assists", "steals", "blocks"]
    tally = sum(F.when(F.col(c) >= 10, 1).otherwise(0) for c in cats)
    s = t["fact_player_game_stats"].select("player_id", tally.alias("tally"))
    return s.groupBy("player_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(F.col("tally") >= 2).cast("bigint").alias("double_doubles"),
        F.count_if(F.col("tally") >= 3).cast("bigint").alias("triple_doubles"),
    )


def player_double_doubles(spark: SparkSession, folder: str) -> DataFrame:
    return player_double_doubles_of(warehouse(spark, folder))


def player_true_shooting_of(t) -> DataFrame:
    s = t["fact_player_game_stats"]
    agg = s.groupBy("player_id").agg(
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"),
        F.coalesce(F.sum("field_goals_attempted"), F.lit(0)).cast("bigint").alias("fga"),
        F.coalesce(F.sum("free_throws_attempted"), F.lit(0)).cast("bigint").alias("fta"),
        F.coalesce(F.sum("field_goals_made"), F.lit(0)).cast("bigint").alias("fgm"),
        F.coalesce(F.sum("three_pointers_made"), F.lit(0)).cast("bigint").alias("three_pm"),
    )
    denom = 2 * (F.col("fga") + 0.44 * F.col("fta"))
    return agg.select(
        "player_id", "points", "fga", "fta", "fgm", "three_pm",
        F.when(denom != 0, F.col("points") / denom).alias("ts_pct"),
        F.when(F.col("fga") != 0, (F.col("fgm") + 0.5 * F.col("three_pm")) / F.col("fga")).alias("efg_pct"),
    )


def player_true_shooting(spark: SparkSession, folder: str) -> DataFrame:
    return player_true_shooting_of(warehouse(spark, folder))


def rolling_player_form_of(t) -> DataFrame:
    """Points beside the average over this and up to four previous games.

    The window is per player, whose games are bounded by a career's length.
    """
    games = t["fact_games"].select("game_id", "game_datetime_utc").dropDuplicates(["game_id"])
    s = (t["fact_player_game_stats"].where(F.col("points").isNotNull())
         .select("player_id", "game_id", "points").join(games, "game_id"))
    w = Window.partitionBy("player_id").orderBy("game_datetime_utc", "game_id").rowsBetween(-4, 0)
    return s.select(
        "player_id", "game_id", "game_datetime_utc", "points",
        F.avg("points").over(w).alias("rolling_points_5"),
        F.count(F.lit(1)).over(w).cast("int").alias("games_in_window"),
    )


def rolling_player_form(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_player_form_of(warehouse(spark, folder))


def team_player_points_reconcile_of(t) -> DataFrame:
    team = t["fact_team_game_stats"].select("game_id", "team_id", F.col("points").alias("team_points"))
    players = (t["fact_player_game_stats"].groupBy("game_id", "team_id")
               .agg(F.sum(F.coalesce("points", F.lit(0))).alias("player_points")))
    j = team.join(players, ["game_id", "team_id"], "left").select(
        "game_id", "team_id", "team_points",
        F.coalesce("player_points", F.lit(0)).cast("bigint").alias("player_points"),
    )
    return j.where(F.col("team_points") != F.col("player_points")).select(
        "game_id", "team_id", "team_points", "player_points",
        (F.col("team_points") - F.col("player_points")).alias("difference"),
    )


def team_player_points_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return team_player_points_reconcile_of(warehouse(spark, folder))


def approx_points_quantiles_of(t, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of single-game points per team.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy) with a partial step, so a hot team costs no more memory.
    """
    s = t["fact_player_game_stats"].where(F.col("points").isNotNull())
    q = s.groupBy("team_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx("points", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("team_id", "rows", F.col("_q")[0].cast("double").alias("p50_points"),
                    F.col("_q")[1].cast("double").alias("p90_points"))


def approx_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_points_quantiles_of(warehouse(spark, folder))


def roster_history_scd2_of(players: DataFrame) -> DataFrame:
    """Roster stints with validity ranges by season.

    valid_to_season is the player's next season on any team; the window runs
    over one player's distinct seasons, a handful of rows.
    """
    rows = (players.where(F.col("season").isNotNull())
            .select(F.col("playerId").alias("player_id"), F.col("teamId").alias("team_id"), "season")
            .distinct())
    seasons = rows.select("player_id", "season", F.col("season").try_cast("int").alias("_n")).distinct()
    w = Window.partitionBy("player_id").orderBy("_n")
    nxt = seasons.select("player_id", "season", F.lead("season").over(w).alias("valid_to_season"))
    return rows.join(nxt, ["player_id", "season"]).select(
        "player_id", "team_id", "season", "valid_to_season",
        F.col("valid_to_season").isNull().alias("is_current"),
    )


def roster_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return roster_history_scd2_of(Feeds.in_folder(spark, folder).players)


ROSTER_HISTORY_SCD2_SQL = """
WITH r AS (SELECT DISTINCT playerId player_id, teamId team_id, season FROM players
           WHERE season IS NOT NULL)
SELECT r.player_id, r.team_id, r.season,
       (SELECT s.season FROM r s WHERE s.player_id = r.player_id
          AND CAST(s.season AS INT) > CAST(r.season AS INT)
        ORDER BY CAST(s.season AS INT) LIMIT 1) AS valid_to_season,
       (SELECT count(*) FROM r s WHERE s.player_id = r.player_id
          AND CAST(s.season AS INT) > CAST(r.season AS INT)) = 0 AS is_current
FROM r
"""
