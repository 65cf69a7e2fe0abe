"""Tables made for others to use: rebuilt box scores and one document per game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.lineups import home_teams
from courtline.plans.plays import actions, quarter_scores_of
from courtline.plans.star import loaded_tables
from courtline.session import configure, scratch_path
from courtline.sources.feeds import Feeds

#: Box score counts of a player's own actions.
OWN_COUNTS = {
    "field_goals_made": "action_type in ('2pt', '3pt') and shot_result = 'Made'", "field_goals_attempted": "action_type in ('2pt', '3pt')",
    "three_pointers_made": "action_type = '3pt' and shot_result = 'Made'", "three_pointers_attempted": "action_type = '3pt'",
    "free_throws_made": "action_type = 'freethrow' and shot_result = 'Made'", "free_throws_attempted": "action_type = 'freethrow'",
    "rebounds_offensive": "action_type = 'rebound' and sub_type = 'offensive'", "rebounds_defensive": "action_type = 'rebound' and sub_type = 'defensive'",
    "rebounds_total": "action_type = 'rebound'", "assists": None, "turnovers": "action_type = 'turnover'", "steals": None,
    "blocks": "action_type = 'block'", "fouls_personal": "action_type = 'foul'",
}


def box_scores_from_plays(acts: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each player's box score line counted from the plays that name them.

    ``box_score_missing`` marks the games that ``delivered`` doesn't have.
    Players with id 0 or null are no players.
    """
    roles = {"own": "player_id", "assist": "assist_person_id", "steal": "steal_person_id"}
    named = acts.select("game_id", "team_id", "action_type", "sub_type", "shot_result", F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("player_id")) for r, c in roles.items()])))
    counts = {name: f"role = 'own' and {rule}" if rule else f"role = '{name[:-1]}'" for name, rule in OWN_COUNTS.items()}
    lines = named.where("player_id != 0").groupBy("game_id", "player_id").agg(
        F.min(F.when(F.col("role") != "steal", F.col("team_id"))).alias("team_id"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in counts.items()])
    known = delivered.select("game_id").distinct().withColumn("_known", F.lit(True))
    points = 2 * F.col("field_goals_made") + F.col("three_pointers_made") + F.col("free_throws_made")
    return lines.join(known, "game_id", "left").select("game_id", "player_id", "team_id", points.alias("points"), *counts, F.col("_known").isNull().alias("box_score_missing"))


def rebuild_box_scores(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every player's line rebuilt from the play-by-play to ``target``, and return it."""
    configure(spark)
    target = target or scratch_path(spark, "rebuilt_box_scores")
    box_scores_from_plays(actions(spark, folder), home_teams(Feeds.in_folder(spark, folder))).write.parquet(target)
    return spark.read.parquet(target)


def game_documents(tables: dict[str, DataFrame], acts: DataFrame) -> DataFrame:
    """One row per game that holds its teams, periods, player lines and plays, each in order."""

    def listed(df: DataFrame, name: str, order: list[str], fields: list[str]) -> DataFrame:
        """Each game's rows as one array; a game has a bounded number of them."""
        rows = F.sort_array(F.collect_list(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)], F.struct(*fields).alias("row"))))
        return df.groupBy("game_id").agg(F.transform(rows, lambda r: r.row).alias(name))

    people = tables["dim_players"].select("player_id", F.concat_ws(" ", "first_name", "last_name").alias("name"))
    team = lambda side: tables["dim_teams"].select(F.col("team_id").alias(f"{side}_team_id"), F.col("team_name").alias(f"{side}_team"))
    parts = [
        listed(quarter_scores_of(acts), "periods", ["period"], ["period", "home_points", "away_points"]),
        listed(tables["fact_player_game_stats"].join(people, "player_id", "left"), "players", ["player_id"], ["player_id", "name", "team_id", "points", "rebounds_total", "assists"]),
        listed(acts, "plays", ["order_number", "action_number"], ["action_number", "period", "clock", "team_id", "player_id", "action_type", "score_home", "score_away", "description"]),
    ]
    games = tables["fact_games"].join(tables["dim_arenas"].select("arena_id", "arena_name"), "arena_id", "left").join(team("home"), "home_team_id", "left").join(team("away"), "away_team_id", "left")
    for part in parts:
        games = games.join(part, "game_id", "left")
    return games.select(
        "game_id", F.to_date(F.col("game_date_id").cast("string"), "yyyyMMdd").alias("game_date"), "arena_name", "home_team", "away_team", "home_score", "away_score",
        *[F.coalesce(c, F.array().cast(part.schema[c].dataType)).alias(c) for part in parts for c in part.columns[1:]])


def publish_game_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one JSON document per game and line to ``target``, and return what a reader gets."""
    configure(spark)
    target = target or scratch_path(spark, "game_documents")
    documents = game_documents(loaded_tables(Feeds.in_folder(spark, folder)), actions(spark, folder))
    documents.write.json(target)
    return spark.read.schema(documents.schema).json(target)
