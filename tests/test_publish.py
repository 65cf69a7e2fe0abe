"""Lineups, rebuilt box scores, game documents and delivery reports against plain replays."""

from collections import Counter, defaultdict
from statistics import mean, pstdev

import pandas as pd
import pytest

from courtline.plans import lineups, monitoring, plays, publish
from courtline.plans.quality import loaded


@pytest.fixture(scope="module")
def games(spark, small):
    found = defaultdict(list)
    for r in plays.actions(spark, small).collect():
        found[r.game_id].append(r)
    return {g: sorted(acts, key=lambda a: (a.order_number, a.action_number)) for g, acts in found.items()}


@pytest.fixture(scope="module")
def tables(spark, small):
    return loaded(spark, small)


def boxes(folder):
    return {r.gameId: r.homeTeam_teamId for f in ("boxscore", "boxscore_text") for r in pd.read_parquet(f"{folder}/{f}.parquet").itertuples()}


def test_lineups_equal_a_replay(spark, small, games, tables):
    homes, players = boxes(small), defaultdict(dict)
    for s in tables["fact_player_game_stats"].collect():
        players[s.game_id][s.player_id] = s
    want = defaultdict(lambda: [set(), 0.0, 0, 0])
    for game, acts in games.items():
        known = players.get(game, {})
        court, score, left = {p for p, s in known.items() if s.starter}, (0, 0), {}
        for a in acts:
            minutes, seconds = a.clock.split(":")
            clock = int(minutes) * 60 + float(seconds)
            spent = max(left.get(a.period, 300 if a.period >= 5 else 720) - clock, 0)
            left[a.period], gained = clock, (a.score_home - score[0], a.score_away - score[1])
            score = (a.score_home, a.score_away)
            for home in (True, False):
                five = sorted(p for p in court if p in known and (known[p].team_id == homes[game]) == home)
                if len(five) == 5:
                    row = want[known[five[0]].team_id, "-".join(map(str, five))]
                    row[0].add(game)
                    row[1] += spent
                    row[2] += gained[not home]
                    row[3] += gained[home]
            if a.action_type == "substitution" and a.sub_type in ("in", "out"):
                court = court | {a.player_id} if a.sub_type == "in" else court - {a.player_id}
    got = {(r.team_id, r.lineup): (r.games, round(r.seconds, 6), r.points_for, r.points_against) for r in lineups.lineup_ratings(spark, small).collect()}
    assert got == {k: (len(g), round(s, 6), f, a) for k, (g, s, f, a) in want.items()} and len(got) > 10


def test_rebuilt_box_scores_equal_a_count(spark, small, games):
    delivered, want = boxes(small), defaultdict(Counter)
    for game, acts in games.items():
        for a in acts:
            if a.player_id:
                line, hit = want[game, a.player_id], a.shot_result == "Made"
                line["points"] += hit * {"2pt": 2, "3pt": 3, "freethrow": 1}.get(a.action_type, 0)
                line["field_goals_attempted"] += a.action_type in ("2pt", "3pt")
                line["rebounds_total"] += a.action_type == "rebound"
                line["rebounds_defensive"] += a.action_type == "rebound" and a.sub_type == "defensive"
            for who, what in ((a.assist_person_id, "assists"), (a.steal_person_id, "steals")):
                if who:
                    want[game, who][what] += 1
    rows = publish.rebuild_box_scores(spark, small).collect()
    assert {(r.game_id, r.player_id) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        assert all(r[c] == want[r.game_id, r.player_id][c] for c in ("points", "field_goals_attempted", "rebounds_total", "rebounds_defensive", "assists", "steals"))
        assert r.box_score_missing == (r.game_id not in delivered)


def test_game_documents_hold_all_rows_in_order(spark, small, games, tables, tmp_path):
    target = f"{tmp_path}/documents"
    rows = {r.game_id: r for r in publish.publish_game_documents(spark, small, target).collect()}
    built = publish.game_documents(tables, plays.actions(spark, small))
    assert rows == {r.game_id: r for r in built.collect()}
    assert set(rows) == {r.game_id for r in tables["fact_games"].collect()}
    assert spark.read.text(target).count() == len(rows)
    lines = Counter(s.game_id for s in tables["fact_player_game_stats"].collect())
    for game, r in rows.items():
        assert [p.action_number for p in r.plays] == [a.action_number for a in games.get(game, [])]
        assert len(r.players) == lines[game] and r.players == sorted(r.players, key=lambda p: p.player_id)
        assert sum(p.home_points for p in r.periods) == max((a.score_home for a in games.get(game, [])), default=0)


def test_schedule_changes(spark, medium, tmp_path):
    # Made-up schedules: a corrected score, a text that became null, an equal row sent twice, a new game.
    schema = "gameId string, score long, label string, neutral boolean, pointsLeaders string"
    old = spark.createDataFrame([("a", 1, "", False, "x"), ("a", 1, "", False, "x"), ("b", None, None, True, "x"), ("d", 1, "", True, "x")], schema)
    new = spark.createDataFrame([("a", 2, None, False, "y"), ("b", None, None, False, "y"), ("c", 1, "", True, "y")], schema)
    out = sorted(map(tuple, monitoring.schedule_changes(old, new).collect()), key=str)
    assert out == [("a", "changed", "label", "", None), ("a", "changed", "score", "1", "2"), ("b", "changed", "neutral", "true", "false"), ("c", "added", "", None, None)]
    assert monitoring.schedule_changes(old, old).count() == 0
    assert {r.change for r in monitoring.schedule_change_log(spark, medium, f"{tmp_path}/log").collect()} == {"added", "changed"}


def test_load_trend_equals_a_plain_loop(spark, medium, tmp_path):
    out = monitoring.load_trend_check(spark, medium, f"{tmp_path}/trend").collect()
    history = defaultdict(list)
    for r in sorted(out, key=lambda r: r.game_date):
        past = history[r.metric]
        if past:
            assert abs(r.history_mean - mean(past)) < 1e-6 and abs(r.history_stddev - pstdev(past)) < 1e-6
            assert r.unusual == (r.value is not None and len(past) >= 10 and abs(r.value - mean(past)) > 3 * pstdev(past) + 1e-9)
        else:
            assert r.history_mean is r.history_stddev is None and not r.unusual
        past += [r.value] if r.value is not None else []
    schedule = pd.read_parquet(f"{medium}/game_schedule.parquet").drop_duplicates("gameId")
    final = schedule[schedule.gameStatus == 3]
    assert {(str(r.game_date), r.value) for r in out if r.metric == "games"} == {(d, float(n)) for d, n in final.gameDateEst.str[:10].value_counts().items()}


def test_an_unusual_day_is_marked(spark):
    # Made-up days of one game each, with 200 points until the last one.
    games = spark.createDataFrame([(str(d), 20250100 + d, 3, 100, 100 if d < 15 else 300) for d in range(1, 16)] + [("x", 20250115, 1, None, None)], "game_id string, game_date_id long, game_status long, home_score long, away_score long")
    out = monitoring.load_trend(games, games, games.limit(0)).where("unusual").collect()
    assert [(r.game_date.day, r.metric, r.value, r.history_stddev) for r in out] == [(15, "points_per_game", 400.0, 0.0)]
