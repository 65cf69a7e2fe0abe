"""Analytical queries over the warehouse tables.

Functions named ``*_of`` take the warehouse tables as a dict of DataFrames
(as written by a load, or the lazy first-wins view of the feeds); the job
functions take a session and the folder of raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.star import loaded_tables
from courtline.session import configure
from courtline.sources.feeds import Feeds


def warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    configure(spark)
    return loaded_tables(Feeds.in_folder(spark, folder))


# ---------------------------------------------------------------- top scorers

def top_scorers_of(t: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The n highest single-game point totals with the player's full name.

    Ordered by points (nulls last), then game and player id for a total order;
    Spark plans the sort plus limit as a per-partition top-n (no full sort).
    """
    stats = t["fact_player_game_stats"].select("game_id", "player_id", "points",
                                               "rebounds_total", "assists")
    players = t["dim_players"].select("player_id", "first_name", "last_name")
    return (
        stats.join(players, "player_id")
        .orderBy(F.desc_nulls_last("points"), "game_id", "player_id")
        .limit(n)
        .select(
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("player"),
            "points", "rebounds_total", "assists",
        )
    )


def top_scorers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return top_scorers_of(warehouse(spark, folder), n)


# ------------------------------------------------------------ games at arena

def games_at_arena_of(t: dict[str, DataFrame], arena_name: str) -> DataFrame:
    """Games at every arena of that exact name, with both team names and scores."""
    arenas = t["dim_arenas"].where(F.col("arena_name") == arena_name).select("arena_id")
    teams = t["dim_teams"].select("team_id", "team_name")
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team"))
    return (
        t["fact_games"].join(arenas, "arena_id", "left_semi")
        .join(home, "home_team_id")
        .join(away, "away_team_id")
        .select("game_id", "home_team", "away_team", "home_score", "away_score")
    )


def games_at_arena(spark: SparkSession, folder: str, arena_name: str = "Lumen Center") -> DataFrame:
    return games_at_arena_of(warehouse(spark, folder), arena_name)


# -------------------------------------------------------------- player trend

def player_trend_of(t: dict[str, DataFrame], player_id: int) -> DataFrame:
    """One player's game lines, newest date first."""
    stats = t["fact_player_game_stats"].where(F.col("player_id") == F.lit(player_id))
    games = t["fact_games"].select("game_id", "game_date_id")
    dates = t["dim_dates"].select(F.col("date_id").alias("game_date_id"), "full_date")
    return (
        stats.join(games, "game_id").join(dates, "game_date_id")
        .select("full_date", "points", "rebounds_total", "assists")
        .orderBy(F.desc("full_date"))
    )


def busiest_player(t: dict[str, DataFrame]) -> int | None:
    """The player with the most box score rows (ties: smallest id); a default subject."""
    row = (t["fact_player_game_stats"].groupBy("player_id").count()
           .orderBy(F.desc("count"), "player_id").limit(1).collect())
    return row[0]["player_id"] if row else None


def player_trend(spark: SparkSession, folder: str, player_id: int | None = None) -> DataFrame:
    t = warehouse(spark, folder)
    if player_id is None:
        player_id = busiest_player(t)
    return player_trend_of(t, -1 if player_id is None else player_id)
