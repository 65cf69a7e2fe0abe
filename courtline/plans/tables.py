"""Jobs that build warehouse tables from a folder of raw feeds, without loading.

Each job returns the table with exactly its contract's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.functions.columns import truthy_id
from courtline.operators import dimensions as D
from courtline.operators import facts as X
from courtline.operators.firstwins import public
from courtline.plans.star import build_tables, star_schema_counts, built_public
from courtline.session import configure
from courtline.sources import feeds as src
from courtline.sources.feeds import Feeds


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    configure(spark)
    return Feeds.in_folder(spark, folder)


def dim_teams(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return public(D.build_dim_teams(f.players, f.schedule), S.DIM_TEAMS)


def dim_players(spark: SparkSession, folder: str) -> DataFrame:
    return public(D.build_dim_players(_feeds(spark, folder).players), S.DIM_PLAYERS)


def dim_arenas(spark: SparkSession, folder: str) -> DataFrame:
    return public(D.build_dim_arenas(_feeds(spark, folder).schedule), S.DIM_ARENAS)


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return public(D.build_dim_dates(_feeds(spark, folder).schedule), S.DIM_DATES)


def fact_player_roster(spark: SparkSession, folder: str) -> DataFrame:
    return public(X.build_fact_player_roster(_feeds(spark, folder).players), S.FACT_PLAYER_ROSTER)


def fact_games(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return public(X.build_fact_games(f.schedule, D.build_dim_arenas(f.schedule)), S.FACT_GAMES)


def fact_team_game_stats(spark: SparkSession, folder: str) -> DataFrame:
    return built_public(_feeds(spark, folder))["fact_team_game_stats"]


def fact_player_game_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Player box scores of the native feed only."""
    f = _feeds(spark, folder)
    if f.boxscore_native is None:
        return public(X.empty_like(spark, S.FACT_PLAYER_GAME_STATS), S.FACT_PLAYER_GAME_STATS)
    return public(X.build_fact_player_game_stats(f.boxscore_native), S.FACT_PLAYER_GAME_STATS)


def fact_player_game_stats_json(spark: SparkSession, folder: str) -> DataFrame:
    """Player box scores of the JSON-text feed only."""
    f = _feeds(spark, folder)
    if f.boxscore_text is None:
        return public(X.empty_like(spark, S.FACT_PLAYER_GAME_STATS), S.FACT_PLAYER_GAME_STATS)
    return public(X.build_fact_player_game_stats_json(f.boxscore_text), S.FACT_PLAYER_GAME_STATS)


def fact_play_by_play(spark: SparkSession, folder: str) -> DataFrame:
    return public(X.build_fact_play_by_play(_feeds(spark, folder).pbp), S.FACT_PLAY_BY_PLAY)


def fact_game_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return public(X.build_fact_game_leaders(_feeds(spark, folder).schedule), S.FACT_GAME_LEADERS)


def fact_game_leaders_json(spark: SparkSession, folder: str) -> DataFrame:
    """Leaders of the later schedule delivery, whose leaders are JSON text."""
    f = _feeds(spark, folder)
    return public(X.build_fact_game_leaders_json(f.schedule_update), S.FACT_GAME_LEADERS)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the ten built tables (repeated keys included)."""
    return star_schema_counts(spark, built_public(_feeds(spark, folder)))


def read_sources(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_sources(spark, _feeds(spark, folder))


def scan_boxscore_feeds(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return src.scan_boxscore_feeds(spark, list(src.FeedPaths.in_folder(folder).boxscore))


def transform_diagnostics_of(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """What the builders leave out: one (metric, value) row per count.

    All four counts come from single aggregate passes over the feeds.
    """
    players_without_season = feeds.players.select(
        F.count_if(F.col("season").isNull()).alias("v"))
    arenas = D.build_dim_arenas(feeds.schedule)
    games_without_arena = X.games_with_arena(feeds.schedule, arenas).select(
        F.count_if(F.col("arena_id").isNull()).alias("v"))
    box_parts = []
    for box, is_json in ((feeds.boxscore_native, False), (feeds.boxscore_text, True)):
        if box is None:
            continue
        sides = []
        for side, _ in X.SIDES:
            if is_json:
                arr = F.try_variant_get(F.try_parse_json(F.col(f"{side}_players")), "$", "array<variant>")
                has = F.exists(arr, lambda p: F.schema_of_variant(p).startswith("OBJECT")
                               & truthy_id(F.try_variant_get(p, "$.personId", "bigint")))
            else:
                has = F.exists(F.col(f"{side}_players"), lambda p: truthy_id(p.getField("personId")))
            sides.append(F.coalesce(has, F.lit(False)))
        box_parts.append(box.select(F.count_if(~(sides[0] | sides[1])).alias("v")))
    no_players = box_parts[0]
    for p in box_parts[1:]:
        no_players = no_players.unionByName(p)
    no_players = no_players.agg(F.sum("v").alias("v"))
    player_rows = build_tables(feeds)["fact_player_game_stats"].select(F.count(F.lit(1)).alias("v"))
    empty = player_rows.select(F.when(F.col("v") == 0, 1).otherwise(0).alias("v"))
    rows = [
        players_without_season.select(F.lit("players_without_season").alias("metric"), "v"),
        games_without_arena.select(F.lit("games_without_arena").alias("metric"), "v"),
        no_players.select(F.lit("boxscore_games_without_players").alias("metric"), "v"),
        empty.select(F.lit("player_stats_empty").alias("metric"), "v"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("metric", F.coalesce("v", F.lit(0)).cast("bigint").alias("value"))


def transform_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return transform_diagnostics_of(spark, _feeds(spark, folder))


def pbp_action_dedup_of(feeds: Feeds) -> DataFrame:
    """Play-by-play reduced to one row per action, the latest delivery winning."""
    from courtline.operators.dedup import latest_per_action

    return latest_per_action(X.build_fact_play_by_play(feeds.pbp))


def write_pbp_action_dedup(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the deduplicated play-by-play to ``target``, by block of games; return it."""
    from courtline.plans.warehouse import BLOCK_COL, game_block

    dedup = pbp_action_dedup_of(_feeds(spark, folder))
    (dedup.withColumn(BLOCK_COL, game_block("game_id"))
     .repartition(BLOCK_COL, F.pmod(F.xxhash64("game_id"), F.lit(8)))
     .sortWithinPartitions("game_id", "action_number")
     .write.mode("errorifexists").partitionBy(BLOCK_COL).parquet(target))
    return spark.read.parquet(target).drop(BLOCK_COL)


def pbp_action_dedup(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The deduplicated play-by-play, written to ``target`` (a fresh scratch table by default)."""
    from courtline.session import scratch_path

    return write_pbp_action_dedup(spark, folder, target or scratch_path(spark, "pbp_dedup"))


# Reference SQL (DuckDB dialect) over the raw feeds, registered as views by
# their file names, for queries whose result does not depend on row order.

FACT_PLAYER_ROSTER_SQL = """
SELECT playerId AS player_id, teamId AS team_id, season, rosterStatus AS roster_status,
       fromYear AS from_year, toYear AS to_year, isTwoWay AS is_two_way, isTenDay AS is_ten_day,
       jerseyNum AS jersey_num, seasonExperience AS season_experience
FROM players WHERE season IS NOT NULL
"""


def _team_stats_side_sql(feed: str, side: str, home: bool) -> str:
    stats = ", ".join(f"{side}_statistics_{src} AS {dst}" for dst, src in X.TEAM_STATS)
    return (f"SELECT gameId AS game_id, {side}_teamId AS team_id, {str(home).upper()} AS is_home_team, "
            f"{stats} FROM {feed}")


FACT_TEAM_GAME_STATS_SQL = "\nUNION ALL\n".join(
    _team_stats_side_sql(feed, side, side == "homeTeam")
    for feed in ("boxscore", "boxscore_text") for side in ("homeTeam", "awayTeam")
)

DIM_DATES_SQL = """
WITH d AS (SELECT DISTINCT CAST(substr(gameDateEst, 1, 10) AS DATE) AS full_date
           FROM game_schedule WHERE gameDateEst IS NOT NULL)
SELECT CAST(strftime(full_date, '%Y%m%d') AS BIGINT) AS date_id, full_date,
       CAST(year(full_date) AS BIGINT) AS year, CAST(month(full_date) AS BIGINT) AS month,
       CAST(isodow(full_date) AS BIGINT) AS day_of_week, CAST(week(full_date) AS BIGINT) AS week_number,
       CAST(NULL AS VARCHAR) AS season_type
FROM d
"""

FACT_GAME_LEADERS_SQL = """
WITH l AS (SELECT gameId, unnest(pointsLeaders) AS e FROM game_schedule)
SELECT gameId AS game_id, e.teamId AS team_id, e.personId AS player_id, 'points' AS stat_type,
       coalesce(CAST(e.points AS DOUBLE), 0.0) AS value
FROM l WHERE e.personId IS NOT NULL AND e.personId <> 0
"""

READ_SOURCES_SQL = """
SELECT 'players' AS source, CAST(count(*) AS BIGINT) AS row_count FROM players
UNION ALL SELECT 'schedule', CAST(count(*) AS BIGINT) FROM game_schedule
UNION ALL SELECT 'boxscore', CAST((SELECT count(*) FROM boxscore) + (SELECT count(*) FROM boxscore_text) AS BIGINT)
UNION ALL SELECT 'pbp', CAST(count(*) AS BIGINT) FROM pbp
"""
