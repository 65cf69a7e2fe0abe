"""Plus-minus and daily ratings against plain replays of the events."""

import pandas as pd
import pytest

from courtline.plans import lineups, plays, ratings
from courtline.plans.quality import loaded


def test_plus_minus_equals_a_replay(spark, small):
    stats = loaded(spark, small)["fact_player_game_stats"].collect()
    homes = {r.gameId: r.homeTeam_teamId for f in ("boxscore", "boxscore_text") for r in pd.read_parquet(f"{small}/{f}.parquet").itertuples()}
    games = {}
    for r in plays.actions(spark, small).collect():
        games.setdefault(r.game_id, []).append(r)
    want = {}
    for game, acts in games.items():
        court = {s.player_id for s in stats if s.game_id == game and s.starter}
        total = dict.fromkeys((s.player_id for s in stats if s.game_id == game), 0)
        before = 0
        for a in sorted(acts, key=lambda a: (a.order_number, a.action_number)):
            lead = a.score_home - a.score_away
            for p in court & total.keys():
                total[p] += lead - before
            before = lead
            if a.action_type == "substitution":
                court = court | {a.player_id} if a.sub_type == "in" else court - {a.player_id}
        want |= {(game, s.player_id): total[s.player_id] * (1 if s.team_id == homes[game] else -1) for s in stats if s.game_id == game}
    got = {(r.game_id, r.player_id): r.pbp_plus_minus for r in lineups.player_plus_minus(spark, small).collect()}
    assert got == want and any(want.values())


def test_repeated_substitutions_count_once(spark):
    # One made-up game: player 1 starts, is sent off twice and comes back twice.
    events = [(1, "2pt", None, 9, 2, 0), (2, "substitution", "out", 1, 2, 0), (3, "2pt", None, 9, 5, 0), (4, "substitution", "out", 1, 5, 0),
              (5, "substitution", "in", 1, 5, 1), (6, "substitution", "in", 1, 5, 3), (7, "2pt", None, 9, None, 7)]
    acts = spark.createDataFrame([("g", n, n, *e) for n, *e in events],
                                 "game_id string, order_number long, action_number long, action_type string, sub_type string, player_id long, score_home long, score_away long")
    stats = spark.createDataFrame([("g", 1, 20, True, None), ("g", 2, 10, False, 4), ("h", 1, 20, True, 1)],
                                  "game_id string, player_id long, team_id long, starter boolean, plus_minus long")
    out = lineups.plus_minus_of(acts, stats, spark.createDataFrame([("g", 10)], "game_id string, home_team_id long")).collect()
    assert sorted(map(tuple, out)) == [("g", 1, -(2 + -2 - 4), None), ("g", 2, 0, 4)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_daily_ratings_equal_a_plain_loop(spark, request, folder):
    path = request.getfixturevalue(folder)
    games = pd.read_parquet(f"{path}/game_schedule.parquet").drop_duplicates("gameId")
    games = games[(games.gameStatus == 3) & games.homeTeam_score.notna() & games.awayTeam_score.notna()]
    elo, played = {}, {}
    for _, day in games.groupby(games.gameDateEst.str[:10]):
        moved = {}
        for g in day.itertuples():
            home, away = g.homeTeam_teamId, g.awayTeam_teamId
            expected = 1 / (1 + 10 ** ((elo.get(away, 1500) - elo.get(home, 1500)) / 400))
            change = 20 * ((g.homeTeam_score > g.awayTeam_score) + 0.5 * (g.homeTeam_score == g.awayTeam_score) - expected)
            for team, c in ((home, change), (away, -change)):
                moved[team] = moved.get(team, 0) + c
                played[team] = played.get(team, 0) + 1
        elo |= {team: elo.get(team, 1500) + c for team, c in moved.items()}
    out = ratings.team_elo_daily(spark, path).collect()
    assert {r.team_id: r.games for r in out} == played
    assert all(abs(r.elo - elo[r.team_id]) < 1e-9 for r in out)
    assert abs(sum(r.elo for r in out) - 1500 * len(out)) < 1e-6


def test_no_games_no_ratings(spark, small):
    schedule = spark.read.parquet(f"{small}/game_schedule.parquet").selectExpr("*", "'f' _file", "0L _row").where("false")
    assert ratings.team_elo_daily_of(schedule).collect() == []
