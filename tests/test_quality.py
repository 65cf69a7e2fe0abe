import datetime as dt

from pyspark.sql import functions as F

from courtline.operators import quality as Q
from tests.helpers import rows

GAMES = ("game_id string, home_team_id bigint, away_team_id bigint, arena_id bigint, "
         "home_score bigint, away_score bigint, game_datetime_est timestamp_ntz")


def _games(spark, data):
    return spark.createDataFrame(data, GAMES)


def test_games_team_fk_one_row_when_both_unknown(spark):
    t = {
        "fact_games": _games(spark, [("g1", 1, 2, 0, 1, 1, None), ("g2", 8, 9, 0, 1, 1, None),
                                     ("g2", 8, 9, 0, 1, 1, None), ("g3", 1, 9, 0, 1, 1, None)]),
        "dim_teams": spark.createDataFrame([(1,), (2,)], "team_id bigint"),
    }
    assert rows(Q.games_team_fk(t), ["game_id"]) == [("g2", 8, 9), ("g3", 1, 9)]


def test_missing_names_no_trimming(spark):
    t = {"dim_players": spark.createDataFrame(
        [(1, "", "A"), (2, " ", "B"), (3, "C", None), (4, "D", "E")],
        "player_id bigint, first_name string, last_name string")}
    assert rows(Q.missing_names(t), ["player_id"]) == [(1, "", "A"), (3, "C", None)]


def test_team_stats_count_sees_one_and_three(spark):
    ts = spark.createDataFrame(
        [("g1", 1), ("g2", 1), ("g2", 2), ("g3", 1), ("g3", 2), ("g3", 3)], "game_id string, team_id bigint")
    assert rows(Q.team_stats_count({"fact_team_game_stats": ts}), ["game_id"]) == [("g1", 1), ("g3", 3)]


def test_pbp_final_score_compares_numbers(spark):
    pbp = spark.createDataFrame([("g1", 99, 80), ("g1", 100, 90), ("g2", 50, 50)],
                                "game_id string, score_home bigint, score_away bigint")
    t = {"fact_play_by_play": pbp,
         "fact_games": _games(spark, [("g1", 1, 2, 0, 100, 90, None), ("g2", 1, 2, 0, 51, None, None)])}
    assert rows(Q.pbp_final_score(t)) == [("g2", 50, 50, 51, None)]


def test_player_not_on_roster_any_season(spark):
    stats = spark.createDataFrame([("g1", 7, 1), ("g1", 8, 1)], "game_id string, player_id bigint, team_id bigint")
    roster = spark.createDataFrame([(7, 1, "2023")], "player_id bigint, team_id bigint, season string")
    t = {"fact_player_game_stats": stats, "fact_player_roster": roster}
    assert rows(Q.player_not_on_roster(t)) == [("g1", 8, 1)]


def test_invalid_dates_against_as_of(spark):
    t = {"fact_games": _games(spark, [
        ("g1", 1, 2, 0, 1, 1, None),
        ("g2", 1, 2, 0, 1, 1, dt.datetime(1900, 1, 1)),
        ("g3", 1, 2, 0, 1, 1, dt.datetime(2025, 1, 1, 19)),
        ("g4", 1, 2, 0, 1, 1, dt.datetime(2026, 6, 1)),
    ])}
    out = rows(Q.invalid_dates(t, dt.datetime(2025, 3, 1)), ["game_id"])
    assert [r[0] for r in out] == ["g1", "g2", "g4"]


def test_report_summary_and_gate(spark):
    empty_stats = spark.createDataFrame([], "game_id string, player_id bigint, team_id bigint, "
                                            "points bigint, rebounds_total bigint, assists bigint")
    t = {
        "fact_play_by_play": spark.createDataFrame([("g1", 1, 5, 5), ("g1", 1, 5, 5)],
                                                   "game_id string, action_number bigint, score_home bigint, score_away bigint"),
        "fact_player_game_stats": empty_stats,
        "fact_team_game_stats": spark.createDataFrame([("g1", 1, True, 5), ("g1", 2, False, 5)],
                                                      "game_id string, team_id bigint, is_home_team boolean, points bigint"),
        "dim_players": spark.createDataFrame([], "player_id bigint, first_name string, last_name string"),
        "dim_teams": spark.createDataFrame([(1,), (2,)], "team_id bigint"),
        "dim_arenas": spark.createDataFrame([(0,)], "arena_id bigint"),
        "fact_games": _games(spark, [("g1", 1, 2, 0, 5, None, dt.datetime(2025, 1, 1))]),
        "fact_player_roster": spark.createDataFrame([], "player_id bigint, team_id bigint, season string"),
    }
    report = Q.quality_report(t, dt.datetime(2025, 3, 1))
    got = {r.check_order: r for r in report.collect()}
    assert len(got) == 15
    assert (got[1].passed, got[1].severity, got[1].violation_count) == (False, "ERROR", 1)
    assert got[1].examples == ['{"game_id":"g1","action_number":1,"cnt":2}']
    assert (got[8].passed, got[8].severity) == (True, "WARNING")
    assert (got[2].passed, got[2].severity, got[2].examples) == (True, "INFO", [])
    s = Q.quality_summary(report).collect()[0]
    assert (s.total_checks, s.failed, s.errors, s.verdict) == (15, 1, 1, "critical")
    assert Q.quality_gate(report).collect()[0].exit_status == 1
    warn_only = report.where(F.col("check_order") != 1)
    assert Q.quality_gate(warn_only).collect()[0].exit_status == 0


def test_orphans_fire_and_stay_quiet(spark):
    stats = spark.createDataFrame([("g1", 7, 1, 5, 1, 1), ("g1", 8, 1, -1, None, 2), ("g9", 7, 2, 1, 1, 1)],
                                  "game_id string, player_id bigint, team_id bigint, points bigint, "
                                  "rebounds_total bigint, assists bigint")
    t = {
        "fact_player_game_stats": stats,
        "dim_players": spark.createDataFrame([(7,)], "player_id bigint"),
        "fact_team_game_stats": spark.createDataFrame([("g1", 1, True, 5), ("g9", 2, False, 3)],
                                                      "game_id string, team_id bigint, is_home_team boolean, points bigint"),
        "fact_games": _games(spark, [("g1", 1, 2, 0, 5, 4, None), ("g2", 1, 2, 3, None, 4, None)]),
        "dim_arenas": spark.createDataFrame([(0,)], "arena_id bigint"),
    }
    assert rows(Q.player_stats_player_fk(t)) == [(8,)]
    assert rows(Q.team_stats_game_fk(t)) == [("g9",)]
    assert rows(Q.games_arena_fk(t)) == [("g2", 3)]
    assert rows(Q.missing_scores(t)) == [("g2", None, 4)]
    assert rows(Q.negative_stats(t)) == [("g1", 8, -1, None, 2)]
    clean = dict(t, dim_players=spark.createDataFrame([(7,), (8,)], "player_id bigint"),
                 dim_arenas=spark.createDataFrame([(0,), (3,)], "arena_id bigint"))
    assert Q.player_stats_player_fk(clean).count() == 0
    assert Q.games_arena_fk(clean).count() == 0


def test_score_vs_team_stats_by_side_flag(spark):
    games = _games(spark, [("g1", 1, 2, 0, 100, 90, None), ("g2", 1, 2, 0, 80, 70, None),
                           ("g3", 1, 2, 0, None, 70, None), ("g4", 1, 2, 0, 50, 40, None)])
    ts = spark.createDataFrame([
        ("g1", 1, True, 100), ("g1", 2, False, 91),
        ("g2", 1, True, 80), ("g2", 2, False, 70),
        ("g3", 1, True, 1), ("g3", 2, False, 70),
        ("g4", 1, True, 49),
    ], "game_id string, team_id bigint, is_home_team boolean, points bigint")
    t = {"fact_games": games, "fact_team_game_stats": ts}
    assert rows(Q.score_vs_team_stats(t)) == [("g1", 100, 90, 100, 91)]
    dupes = {"fact_games": games.unionByName(games), "fact_team_game_stats": ts.unionByName(ts)}
    assert rows(Q.score_vs_team_stats(dupes)) == [("g1", 100, 90, 100, 91)]
