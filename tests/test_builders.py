import datetime as dt

import pytest

from courtline.operators import dimensions as D
from courtline.operators import facts as X
from courtline.operators.firstwins import first_wins, public, quarantine
from courtline import schema as S
from tests.helpers import feed, rows

PLAYER_TEAM = ("teamId bigint, teamName string, teamCity string, teamAbbreviation string, "
               "teamIsDefunct bigint")
SIDE = "teamId bigint, teamName string, teamCity string, teamTricode string, teamSlug string"
SCHED_TEAMS = ", ".join(f"{side}_{c}" for side in ("homeTeam", "awayTeam") for c in SIDE.split(", "))


def test_dim_teams_first_candidate_wins_and_slug(spark):
    players = feed(spark, PLAYER_TEAM, [(1, "Red Foxes", "Port", "RFX", None), (9, "Old", "X", "O", 1)])
    sched = feed(spark, SCHED_TEAMS, [
        (5, "Five", "C5", "F5", "five", 2, "AwayName", "CA", "AW", "away-slug"),
        (2, "HomeName", "CH", "HO", "home-slug", 1, "Foxes", "P", "F", "foxes"),
    ])
    out = rows(public(D.build_dim_teams(players, sched), S.DIM_TEAMS), ["team_id"])
    # roster rows come first and derive their slug
    assert out[0] == (1, "Red Foxes", "Port", "RFX", "red-foxes", False)
    # team 2 is away in row 1 and home in row 2: home candidates outrank away ones
    assert out[1] == (2, "HomeName", "CH", "HO", "home-slug", False)
    assert out[2] == (5, "Five", "C5", "F5", "five", False)
    assert out[3] == (9, "Old", "X", "O", "old", True)


def test_dim_players_first_row_whole_with_nulls(spark):
    cols = ("playerId bigint, firstName string, lastName string, playerSlug string, position string, "
            "height string, weight string, birthdate string, country string, draftYear bigint, "
            "draftRound bigint, draftNumber bigint, lastAffiliation string, lastAffiliationType string")
    players = feed(spark, cols, [
        (7, "A", "B", "a-b", "G", "6-7", "200", "1999-02-03T00:00:00", None, 0, 0, 0, "X", "Y"),
        (7, "Z", "Z", "z-z", "F", "7-0", "250", "2000-01-01T00:00:00", "Land", 1, 1, 1, "Q", "R"),
        (8, "C", "D", "c-d", None, None, None, "not a date", None, 2010, 1, 5, None, None),
    ])
    out = rows(public(D.build_dim_players(players), S.DIM_PLAYERS), ["player_id"])
    assert out[0][:9] == (7, "A", "B", "a-b", "G", "6-7", "200", dt.date(1999, 2, 3), None)
    assert out[1][7] is None
    # a birthdate text that is not a date is a type failure for the loader
    built = D.build_dim_players(players)
    q = rows(quarantine(built, S.DIM_PLAYERS, first_wins(built, S.DIM_PLAYERS)).select("reason"))
    assert q == [("type",)]


def test_dim_arenas_numbered_by_first_appearance_null_state(spark):
    sched = feed(spark, "arenaName string, arenaCity string, arenaState string", [
        ("B", "c", None), ("A", "c", "s"), ("B", "c", None), ("B ", "c", None),
    ])
    out = rows(public(D.build_dim_arenas(sched), S.DIM_ARENAS), ["arena_id"])
    assert out == [(0, "B", "c", None), (1, "A", "c", "s"), (2, "B ", "c", None)]


def test_dim_dates_iso_weeks(spark):
    sched = feed(spark, "gameDateEst string", [
        ("2024-12-29T00:00:00Z",), ("2024-12-30T00:00:00Z",), ("2024-12-30T00:00:00Z",), (None,),
    ])
    out = rows(public(D.build_dim_dates(sched), S.DIM_DATES), ["date_id"])
    assert out == [
        (20241229, dt.date(2024, 12, 29), 2024, 12, 7, 52, None),
        (20241230, dt.date(2024, 12, 30), 2024, 12, 1, 1, None),
    ]


PLAYER_ELEM = ("array<struct<personId:bigint,jerseyNum:string,position:string,starter:string,"
               "statistics:struct<minutes:string,points:bigint,reboundsTotal:bigint,assists:bigint>>>")


def test_player_stats_filter_starter_minutes(spark):
    box = feed(spark, f"gameId string, homeTeam_teamId bigint, homeTeam_players {PLAYER_ELEM}, "
                      f"awayTeam_teamId bigint, awayTeam_players {PLAYER_ELEM}", [
        ("g1", 10, [
            (0, "1", "G", "1", ("PT34M12.50S", 10, 1, 1)),
            (None, "2", "G", "1", None),
            (7, "3", "F", "1", ("34:12", 5, 2, 3)),
            (8, "4", "C", None, None),
        ], 20, [
            (9, "5", "C", "0", ("12", -2, None, 1)),
            (11, "6", "C", "1", ("", None, None, None)),
        ]),
    ])
    out = rows(public(X.build_fact_player_game_stats(box), S.FACT_PLAYER_GAME_STATS)
               .select("player_id", "team_id", "starter", "minutes", "points", "rebounds_total"),
               ["player_id"])
    assert out == [
        (7, 10, True, 34, 5, 2),
        (8, 10, False, None, None, None),
        (9, 20, False, 12, -2, None),
        (11, 20, True, None, None, None),
    ]


def test_player_stats_json_lenient(spark):
    # JSON fragments made up for the test, including malformed ones
    box = feed(spark, "gameId string, homeTeam_teamId bigint, homeTeam_players string, "
                      "awayTeam_teamId bigint, awayTeam_players string", [
        ("g1", 1, '[{oops', 2, '{"personId": 1}'),
        ("g2", 1, '[{"personId": 1, "starter": 1}, 7, {"personId": 2, "starter": "1", '
                  '"statistics": {"minutes": "PT05M00S", "points": 4}}]', 2, None),
        ("g3", 1, 'null', 2, '[{"personId": 0}, {"personId": 3, "statistics": {"points": "x"}}]'),
    ])
    built = X.build_fact_player_game_stats_json(box)
    out = rows(public(built, S.FACT_PLAYER_GAME_STATS)
               .select("game_id", "player_id", "team_id", "starter", "minutes", "points"),
               ["game_id", "player_id"])
    assert out == [
        ("g2", 1, 1, False, None, None),
        ("g2", 2, 1, True, 5, 4),
        ("g3", 3, 2, False, None, None),
    ]
    bad = rows(built.where(~built["_type_ok"]).select("player_id"))
    assert bad == [(3,)]


def test_play_by_play_nulls_to_empty(spark):
    cols = ("gameId string, actionNumber bigint, orderNumber bigint, period bigint, clock string, "
            "timeActual string, teamId bigint, personId bigint, actionType string, subType string, "
            "descriptor string, qualifiers string, x double, y double, side string, "
            "shotDistance double, shotResult string, isFieldGoal bigint, scoreHome string, "
            "scoreAway string, possession bigint, location string, description string, "
            "assistPersonId bigint, assistTotal double, stealPersonId bigint, turnoverTotal double, "
            "reboundTotal double, foulPersonalTotal double, foulDrawnPersonId bigint")
    pbp = feed(spark, cols, [
        ("g", 1, 10, 1, "12:00", "2024-10-23T23:00:03.432Z", None, 0, "period", "start", None, None,
         None, None, None, None, None, 0, "0", "100", 0, None, None, None, None, None, None, None,
         None, None),
    ])
    r = public(X.build_fact_play_by_play(pbp), S.FACT_PLAY_BY_PLAY).collect()[0]
    assert (r.location, r.description, r.score_away, r.is_field_goal) == ("", "", 100, False)
    assert r.time_actual == dt.datetime(2024, 10, 23, 23, 0, 3, 432000)


def test_game_leaders_array_and_json(spark):
    sched = feed(spark, "gameId string, pointsLeaders array<struct<personId:bigint,teamId:bigint,points:double>>", [
        ("g1", [(1, 10, 30.0), (2, 10, 30.0), (0, 10, 5.0)]),
        ("g2", []),
        ("g3", [(4, 20, None)]),
    ])
    out = rows(public(X.build_fact_game_leaders(sched), S.FACT_GAME_LEADERS), ["game_id", "player_id"])
    assert out == [("g1", 10, 1, "points", 30.0), ("g1", 10, 2, "points", 30.0),
                   ("g3", 20, 4, "points", 0.0)]
    # leader texts made up for the test, valid and broken
    upd = feed(spark, "gameId string, homeTeam_teamId bigint, awayTeam_teamId bigint, pointsLeaders string", [
        ("g1", 1, 2, '{"homeLeaders": {"points": {"personId": 1, "value": 31}, '
                     '"assists": {"personId": 2, "value": 9}}, '
                     '"awayLeaders": {"points": {"personId": 3, "value": 27}, "rebounds": {"personId": 4}}}'),
        ("g2", 1, 2, '[{"personId": 1}]'),
        ("g3", 1, 2, ''),
        ("g4", 1, 2, '{"homeLeaders": {"points": {"personId": 5, "val'),
        ("g5", 1, 2, None),
        ("g6", 1, 2, '{"homeLeaders": 5, "awayLeaders": {"points": {"personId": 0, "value": 1}}}'),
    ])
    out = rows(public(X.build_fact_game_leaders_json(upd), S.FACT_GAME_LEADERS),
               ["game_id", "team_id", "stat_type"])
    assert out == [("g1", 1, 2, "assists", 9.0), ("g1", 1, 1, "points", 31.0),
                   ("g1", 2, 3, "points", 27.0), ("g1", 2, 4, "rebounds", 0.0)]


def test_team_stats_unpivot(spark):
    stats = ", ".join(f"{side}_statistics_{s} {'double' if 'Percentage' in s else 'bigint'}"
                      for side in ("homeTeam", "awayTeam") for _, s in X.TEAM_STATS)
    box = feed(spark, f"gameId string, homeTeam_teamId bigint, awayTeam_teamId bigint, {stats}",
               [tuple(["g", 1, 2] + [float(i) if "Percentage" in s else i
                                     for side in (0, 1) for i, (_, s) in enumerate(X.TEAM_STATS)])])
    out = rows(public(X.build_fact_team_game_stats(box), S.FACT_TEAM_GAME_STATS)
               .select("team_id", "is_home_team", "points", "fouls_drawn"), ["team_id"])
    assert out == [(1, True, 0, 23), (2, False, 0, 23)]


def test_first_wins_quarantine_reasons(spark):
    players = feed(spark, "playerId bigint, teamId bigint, season string, rosterStatus bigint, "
                          "fromYear bigint, toYear bigint, isTwoWay boolean, isTenDay boolean, "
                          "jerseyNum string, seasonExperience bigint", [
        (1, 5, "2024", 1, 2020, 2024, False, None, "00", 3),
        (1, 5, "2024", 0, 2020, 2024, True, None, "0", 3),
        (2, 5, "2024", None, 2020, 2024, False, False, "1", -1),
        (3, 5, None, 1, 2020, 2024, False, False, "1", -1),
    ])
    built = X.build_fact_player_roster(players)
    won = first_wins(built, S.FACT_PLAYER_ROSTER)
    assert rows(public(won, S.FACT_PLAYER_ROSTER).select("player_id", "jersey_num")) == [(1, "00")]
    q = rows(quarantine(built, S.FACT_PLAYER_ROSTER, won).select("reason"), ["reason"])
    assert q == [("duplicate_key",), ("not_null",)]


def test_rest_days_same_day_and_gaps(spark):
    from courtline.plans.teams import team_rest_days_of

    sched = feed(spark, "gameId string, gameDateEst string, gameSequence bigint, "
                        "homeTeam_teamId bigint, awayTeam_teamId bigint", [
        ("g3", "2025-01-01T00:00:00Z", 2, 1, 3),
        ("g1", "2025-01-01T00:00:00Z", 1, 1, 2),
        ("g4", "2025-01-02T00:00:00Z", 1, 2, 1),
        ("g5", "2025-01-06T00:00:00Z", 1, 1, 2),
        ("g5", "2025-01-06T00:00:00Z", 1, 1, 2),
    ])
    out = {(r.team_id, r.game_id): (r.prev_game_date, r.rest_days, r.back_to_back)
           for r in team_rest_days_of(sched).collect()}
    d = dt.date
    assert out == {
        (1, "g1"): (None, None, False),
        (1, "g3"): (d(2025, 1, 1), 0, False),
        (1, "g4"): (d(2025, 1, 1), 1, True),
        (1, "g5"): (d(2025, 1, 2), 4, False),
        (2, "g1"): (None, None, False),
        (2, "g4"): (d(2025, 1, 1), 1, True),
        (2, "g5"): (d(2025, 1, 2), 4, False),
        (3, "g3"): (None, None, False),
    }


def test_clutch_scoring_margin_before_the_shot(spark):
    from courtline.plans.plays import clutch_scoring_of

    acts = spark.createDataFrame([
        # made 3 by home with 10 s left: 100-98 after, 97-98 before -> margin 1, counts
        ("g", 1, 4, "00:10.0", 1, 7, "3pt", "Made", 100, 98),
        # made 2 by away at 4:59: 100-100 after, 100-98 before -> margin 2, counts
        ("g", 2, 4, "04:59", 2, 8, "2pt", "Made", 100, 100),
        # made free throw by home at 5:01 left: too early
        ("g", 3, 4, "05:01", 1, 7, "freethrow", "Made", 101, 100),
        # made 2 in the third period: not late enough
        ("g", 4, 3, "00:05", 1, 7, "2pt", "Made", 60, 40),
        # margin 10 before: not close
        ("g", 5, 5, "01:00", 1, 9, "2pt", "Made", 120, 108),
        # missed, and a team-less action
        ("g", 6, 4, "00:30", 1, 7, "3pt", "Missed", 100, 98),
        ("g", 7, 4, "00:30", None, 7, "2pt", "Made", 102, 98),
    ], "game_id string, action_number bigint, period bigint, clock string, team_id bigint, "
       "player_id bigint, action_type string, shot_result string, score_home bigint, score_away bigint")
    sched = feed(spark, "gameId string, homeTeam_teamId bigint", [("g", 1)])
    out = {r.player_id: (r.clutch_points, r.clutch_makes) for r in clutch_scoring_of(acts, sched).collect()}
    assert out == {7: (3, 1), 8: (2, 1)}


def test_shot_zones_and_grid_bins(spark):
    from courtline.plans.plays import shot_chart_grid_of, shot_zone_splits_of

    acts = spark.createDataFrame([
        (1, 7, True, "3pt", "Made", 3.0, 100.0, 100.0),
        (1, 7, True, "2pt", "Made", None, 0.0, 0.0),
        (1, 7, True, "2pt", "Missed", 3.99, 9.99, 10.0),
        (1, 7, True, "2pt", "Made", 4.0, 50.0, 50.0),
        (1, 7, True, "2pt", "Made", 14.0, 101.0, 50.0),
        (1, 0, True, "2pt", "Made", 1.0, 50.0, 50.0),
        (1, 7, False, "freethrow", "Made", None, 50.0, 50.0),
    ], "team_id bigint, player_id bigint, is_field_goal boolean, action_type string, "
       "shot_result string, shot_distance double, x_coord double, y_coord double")
    zones = {r.zone: (r.attempts, r.makes) for r in shot_zone_splits_of(acts).where("player_id = 7").collect()}
    assert zones == {"three": (1, 1), "unknown": (1, 1), "rim": (1, 0), "short": (1, 1), "mid": (1, 1)}
    grid = {(r.x_bin, r.y_bin): (r.attempts, r.makes, r.points) for r in shot_chart_grid_of(acts).collect()}
    assert grid == {(9, 9): (1, 1, 3), (0, 0): (1, 1, 2), (0, 1): (1, 0, 0), (5, 5): (2, 2, 4)}


def test_team_pace_opponent_and_empty_possessions(spark):
    from courtline.plans.teams import team_pace_of

    ts = spark.createDataFrame([
        ("g1", 1, 100, 80, 20, 10, 12), ("g1", 2, 90, 85, 10, 12, 15),
        ("g2", 1, 50, 40, 10, 5, 5),
        ("g3", 1, 0, 0, 0, 2, 0), ("g3", 2, 10, 10, 0, 0, 0),
    ], "game_id string, team_id bigint, points bigint, field_goals_attempted bigint, "
       "free_throws_attempted bigint, rebounds_offensive bigint, turnovers bigint")
    out = {(r.game_id, r.team_id): r for r in team_pace_of({"fact_team_game_stats": ts}).collect()}
    r = out[("g1", 1)]
    assert r.possessions == pytest.approx(80 + 0.44 * 20 - 10 + 12)
    assert r.offensive_rating == pytest.approx(100 * 100 / r.possessions)
    assert r.defensive_rating == pytest.approx(100 * 90 / r.possessions)
    assert out[("g2", 1)].defensive_rating is None and out[("g2", 1)].offensive_rating is not None
    assert out[("g3", 1)].offensive_rating is None and out[("g3", 1)].defensive_rating is None
