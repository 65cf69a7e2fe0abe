"""Quality jobs: each check, the report, its summary and the gate, over built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import quality as Q
from courtline.plans.star import built_public, loaded_tables, stored
from courtline.session import configure, scratch_path
from courtline.sources.feeds import Feeds


def built(spark: SparkSession, folder: str):
    configure(spark)
    return built_public(Feeds.in_folder(spark, folder))


def loaded(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The ten tables as a first-wins load leaves them, written once."""
    configure(spark)
    return stored(loaded_tables(Feeds.in_folder(spark, folder)), scratch_path(spark, "loaded"), parallel=8)


def dq_pbp_duplicates(spark, folder):
    return Q.pbp_duplicates(built(spark, folder))


def dq_player_stats_duplicates(spark, folder):
    return Q.player_stats_duplicates(built(spark, folder))


def dq_team_stats_duplicates(spark, folder):
    return Q.team_stats_duplicates(built(spark, folder))


def dq_player_stats_player_fk(spark, folder):
    return Q.player_stats_player_fk(built(spark, folder))


def dq_games_team_fk(spark, folder):
    return Q.games_team_fk(built(spark, folder))


def dq_team_stats_game_fk(spark, folder):
    return Q.team_stats_game_fk(built(spark, folder))


def dq_games_arena_fk(spark, folder):
    return Q.games_arena_fk(built(spark, folder))


def dq_missing_scores(spark, folder):
    return Q.missing_scores(built(spark, folder))


def dq_negative_stats(spark, folder):
    return Q.negative_stats(built(spark, folder))


def dq_missing_names(spark, folder):
    return Q.missing_names(built(spark, folder))


def dq_invalid_dates(spark, folder, as_of: dt.datetime | None = None):
    return Q.invalid_dates(built(spark, folder), as_of)


def dq_team_stats_count(spark, folder):
    return Q.team_stats_count(built(spark, folder))


def dq_score_vs_team_stats(spark, folder):
    return Q.score_vs_team_stats(built(spark, folder))


def dq_pbp_final_score(spark, folder):
    return Q.pbp_final_score(built(spark, folder))


def dq_player_not_on_roster(spark, folder, limit: int = Q.ROSTER_LIST_LIMIT) -> DataFrame:
    """The first ``limit`` combinations by key; the report counts all of them."""
    v = Q.player_not_on_roster(built(spark, folder))
    return v.orderBy("game_id", "player_id", "team_id").limit(limit)


def dq_report(spark, folder, as_of: dt.datetime | None = None, report_path: str | None = None):
    """The fifteen-check report, written as Parquet to ``report_path``.

    Without a path the report goes to a fresh folder under the checkpoint
    root.  Several checks read each table, so the built tables are written
    first; the report itself is fifteen collected rows.
    """
    report = Q.quality_report(stored(built(spark, folder), scratch_path(spark, "built")), as_of)
    path = report_path or scratch_path(spark, "quality_report")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("check_order")


def dq_summary(spark, folder, as_of: dt.datetime | None = None):
    return Q.quality_summary(dq_report(spark, folder, as_of))


def dq_gate(spark, folder, as_of: dt.datetime | None = None, report_path: str | None = None):
    """The exit status that the report calls for, after writing the report."""
    return Q.quality_gate(dq_report(spark, folder, as_of, report_path))


def dq_stat_outliers(spark, folder, threshold: float = 4.0):
    """Player box score values more than ``threshold`` standard deviations from the mean."""
    configure(spark)
    stats = loaded_tables(Feeds.in_folder(spark, folder))["fact_player_game_stats"]
    return Q.stat_outliers(stats, threshold)


def foreign_key_audit(spark, folder):
    """Values and rows without a parent, for each foreign key of the loaded warehouse."""
    return Q.orphans(loaded(spark, folder))


def warehouse_profile(spark, folder, path: str | None = None):
    """The profile of every column of the loaded warehouse, written to ``path`` (a fresh folder by default)."""
    path = path or scratch_path(spark, "profile")
    Q.profile(loaded(spark, folder)).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def quality_gate_job(spark, folder, report_path: str, as_of: dt.datetime | None = None) -> None:
    """Write the report, then fail the job if the gate says 1."""
    report = dq_report(spark, folder, as_of, report_path)
    Q.enforce_gate(report)



# Reference SQL (DuckDB dialect) over the raw feeds for checks that need no row order.

DQ_PBP_DUPLICATES_SQL = """
SELECT gameId AS game_id, actionNumber AS action_number, CAST(count(*) AS BIGINT) AS cnt
FROM pbp GROUP BY gameId, actionNumber HAVING count(*) > 1
"""

_TEAM_ROWS = """
SELECT gameId AS game_id, homeTeam_teamId AS team_id FROM boxscore
UNION ALL SELECT gameId, awayTeam_teamId FROM boxscore
UNION ALL SELECT gameId, homeTeam_teamId FROM boxscore_text
UNION ALL SELECT gameId, awayTeam_teamId FROM boxscore_text
"""

DQ_TEAM_STATS_DUPLICATES_SQL = f"""
WITH t AS ({_TEAM_ROWS})
SELECT game_id, team_id, CAST(count(*) AS BIGINT) AS cnt FROM t
GROUP BY game_id, team_id HAVING count(*) > 1
"""

DQ_TEAM_STATS_COUNT_SQL = f"""
WITH t AS ({_TEAM_ROWS})
SELECT game_id, CAST(count(*) AS BIGINT) AS team_count FROM t
GROUP BY game_id HAVING count(*) <> 2
"""

# Every schedule row finds its arena (the arena dimension is built from the
# same schedule), so over the raw feeds fact_games is the schedule itself.

DQ_GAMES_TEAM_FK_SQL = """
WITH teams AS (SELECT teamId AS team_id FROM players
               UNION SELECT homeTeam_teamId FROM game_schedule
               UNION SELECT awayTeam_teamId FROM game_schedule)
SELECT DISTINCT gameId AS game_id, homeTeam_teamId AS home_team_id, awayTeam_teamId AS away_team_id
FROM game_schedule g
WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = g.homeTeam_teamId)
   OR NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = g.awayTeam_teamId)
"""

DQ_TEAM_STATS_GAME_FK_SQL = f"""
WITH t AS ({_TEAM_ROWS})
SELECT DISTINCT game_id FROM t WHERE game_id NOT IN (SELECT gameId FROM game_schedule)
"""

DQ_MISSING_SCORES_SQL = """
SELECT DISTINCT gameId AS game_id, homeTeam_score AS home_score, awayTeam_score AS away_score
FROM game_schedule WHERE homeTeam_score IS NULL OR awayTeam_score IS NULL
"""

_TEAM_POINTS = """
SELECT gameId AS game_id, TRUE AS is_home, homeTeam_statistics_points AS points FROM boxscore
UNION ALL SELECT gameId, FALSE, awayTeam_statistics_points FROM boxscore
UNION ALL SELECT gameId, TRUE, homeTeam_statistics_points FROM boxscore_text
UNION ALL SELECT gameId, FALSE, awayTeam_statistics_points FROM boxscore_text
"""

DQ_SCORE_VS_TEAM_STATS_SQL = f"""
WITH t AS ({_TEAM_POINTS})
SELECT DISTINCT g.gameId AS game_id, g.homeTeam_score AS home_score, g.awayTeam_score AS away_score,
       h.points AS home_team_points, a.points AS away_team_points
FROM game_schedule g
JOIN t h ON h.game_id = g.gameId AND h.is_home
JOIN t a ON a.game_id = g.gameId AND NOT a.is_home
WHERE g.homeTeam_score <> h.points OR g.awayTeam_score <> a.points
"""

DQ_PBP_FINAL_SCORE_SQL = """
WITH p AS (SELECT gameId, max(CAST(scoreHome AS BIGINT)) AS pbp_home,
                  max(CAST(scoreAway AS BIGINT)) AS pbp_away
           FROM pbp GROUP BY gameId)
SELECT DISTINCT p.gameId AS game_id, pbp_home, pbp_away, g.homeTeam_score AS home_score,
       g.awayTeam_score AS away_score
FROM p JOIN game_schedule g ON g.gameId = p.gameId
WHERE pbp_home <> g.homeTeam_score OR pbp_away <> g.awayTeam_score
"""
