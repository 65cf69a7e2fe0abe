"""Queries against their reference SQL, run by DuckDB over the same Parquet feeds."""

import math
from pathlib import Path

import duckdb
import pytest

from courtline.plans import players, quality, tables, teams

FEEDS = ["players", "game_schedule", "schedule_update", "boxscore", "boxscore_text", "pbp"]

CASES = [
    ("team_standings", teams.team_standings, teams.TEAM_STANDINGS_SQL),
    ("head_to_head", teams.head_to_head, teams.HEAD_TO_HEAD_SQL),
    ("team_rest_days", teams.team_rest_days, teams.TEAM_REST_DAYS_SQL),
    ("roster_history_scd2", players.roster_history_scd2, players.ROSTER_HISTORY_SCD2_SQL),
    ("fact_player_roster", tables.fact_player_roster, tables.FACT_PLAYER_ROSTER_SQL),
    ("fact_team_game_stats", tables.fact_team_game_stats, tables.FACT_TEAM_GAME_STATS_SQL),
    ("dim_dates", tables.dim_dates, tables.DIM_DATES_SQL),
    ("fact_game_leaders", tables.fact_game_leaders, tables.FACT_GAME_LEADERS_SQL),
    ("read_sources", tables.read_sources, tables.READ_SOURCES_SQL),
    ("dq_pbp_duplicates", quality.dq_pbp_duplicates, quality.DQ_PBP_DUPLICATES_SQL),
    ("dq_team_stats_duplicates", quality.dq_team_stats_duplicates, quality.DQ_TEAM_STATS_DUPLICATES_SQL),
    ("dq_team_stats_count", quality.dq_team_stats_count, quality.DQ_TEAM_STATS_COUNT_SQL),
    ("dq_games_team_fk", quality.dq_games_team_fk, quality.DQ_GAMES_TEAM_FK_SQL),
    ("dq_team_stats_game_fk", quality.dq_team_stats_game_fk, quality.DQ_TEAM_STATS_GAME_FK_SQL),
    ("dq_missing_scores", quality.dq_missing_scores, quality.DQ_MISSING_SCORES_SQL),
    ("dq_score_vs_team_stats", quality.dq_score_vs_team_stats, quality.DQ_SCORE_VS_TEAM_STATS_SQL),
    ("dq_pbp_final_score", quality.dq_pbp_final_score, quality.DQ_PBP_FINAL_SCORE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in FEEDS:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_query_matches_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    got = sorted((tuple(_norm(v) for v in r) for r in query(spark, folder).collect()), key=_key)
    want = sorted(duck(folder, sql), key=_key)
    assert got == want


def test_top_scorers_equal_sorted_box_scores(spark, medium):
    from courtline.plans import analytics

    t = analytics.warehouse(spark, medium)
    names = {r.player_id: f"{r.first_name} {r.last_name}" for r in t["dim_players"].collect()}
    lines = [r for r in t["fact_player_game_stats"].collect() if r.player_id in names]
    lines.sort(key=lambda r: (r.points is None, -(r.points or 0), r.game_id, r.player_id))
    want = [(names[r.player_id], r.points, r.rebounds_total, r.assists) for r in lines[:10]]
    assert [tuple(r) for r in analytics.top_scorers_of(t).collect()] == want
