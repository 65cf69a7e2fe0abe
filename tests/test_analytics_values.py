"""Analytics over loaded tables against plain Python calculations on the same rows."""

import math
import tempfile
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from courtline.plans import analytics, players, plays, teams

TABLES = ("dim_teams", "dim_arenas", "dim_dates", "fact_games", "fact_team_game_stats", "fact_player_game_stats")
SHOTS = {"3pt": 3, "2pt": 2, "freethrow": 1}


@pytest.fixture(scope="module")
def world(spark, medium):
    """The loaded tables and deduplicated actions, as DataFrames (``t``, ``a``) and as rows."""
    root, t = tempfile.mkdtemp(prefix="analytics-"), analytics.warehouse(spark, medium)
    kept = {}
    for name in TABLES:
        t[name].write.parquet(f"{root}/{name}")
        kept[name] = spark.read.parquet(f"{root}/{name}")
    plays.actions(spark, medium).write.parquet(f"{root}/actions")
    a = spark.read.parquet(f"{root}/actions")
    return SimpleNamespace(t=kept, a=a, actions=a.collect(), **{n: df.collect() for n, df in kept.items()})


def test_games_at_arena(world):
    names = {r.team_id: r.team_name for r in world.dim_teams}
    for arena in {r.arena_name for r in world.dim_arenas[:3]}:
        ids = {r.arena_id for r in world.dim_arenas if r.arena_name == arena}
        want = [(g.game_id, names[g.home_team_id], names[g.away_team_id], g.home_score, g.away_score) for g in world.fact_games
                if g.arena_id in ids and g.home_team_id in names and g.away_team_id in names]
        assert sorted(map(tuple, analytics.games_at_arena_of(world.t, arena).collect()), key=str) == sorted(want, key=str)


def test_player_trend(world):
    player = analytics.busiest_player(world.t)
    lines = [r for r in world.fact_player_game_stats if r.player_id == player]
    assert len(lines) == max(Counter(r.player_id for r in world.fact_player_game_stats).values())
    dates, games = {r.date_id: r.full_date for r in world.dim_dates}, {g.game_id: g.game_date_id for g in world.fact_games}
    want = [(dates[games[r.game_id]], r.points, r.rebounds_total, r.assists) for r in lines if games.get(r.game_id) in dates]
    got = [tuple(r) for r in analytics.player_trend_of(world.t, player).collect()]
    assert [r[0] for r in got] == sorted((r[0] for r in want), reverse=True)
    assert sorted(got, key=str) == sorted(want, key=str)
    assert analytics.player_trend_of(world.t, -5).count() == 0


def test_player_season_averages(world):
    final = {g.game_id for g in world.fact_games if g.game_status == 3}
    lines = defaultdict(list)
    for r in world.fact_player_game_stats:
        if r.game_id in final and r.points is not None:
            lines[r.player_id].append(r)

    def mean(rows, column):
        values = [r[column] for r in rows if r[column] is not None]
        return sum(values) / len(values) if values else None

    got = {r.player_id: r for r in players.player_season_averages_of(world.t).collect()}
    assert got.keys() == lines.keys()
    for player, rows in lines.items():
        r = got[player]
        assert (r.games, r.total_points) == (len(rows), sum(x.points for x in rows))
        for name, column in (("points", "points"), ("rebounds", "rebounds_total"), ("assists", "assists")):
            want, value = mean(rows, column), r[f"{name}_per_game"]
            assert value == want or math.isclose(value, want)


def test_home_court_by_arena(world):
    games = defaultdict(list)
    for g in world.fact_games:
        if g.game_status == 3 and g.is_neutral is False and None not in (g.home_score, g.away_score):
            games[g.arena_id].append(g.home_score > g.away_score)
    got = {r.arena_id: (r.games, r.home_wins, round(r.home_win_pct, 9)) for r in teams.home_court_by_arena_of(world.t).collect()}
    assert got == {k: (len(v), sum(v), round(sum(v) / len(v), 9)) for k, v in games.items()}


def test_team_player_points_reconcile(world):
    points = Counter()
    for r in world.fact_player_game_stats:
        points[r.game_id, r.team_id] += r.points or 0
    want = {(r.game_id, r.team_id, r.points, p, r.points - p) for r in world.fact_team_game_stats
            if r.points is not None and r.points != (p := points[r.game_id, r.team_id])}
    assert set(map(tuple, players.team_player_points_reconcile_of(world.t).collect())) == want


def _points_by_player(actions):
    points, shots = Counter(), Counter()
    for a in actions:
        if a.shot_result == "Made" and a.action_type in SHOTS and a.player_id:
            points[a.game_id, a.player_id] += SHOTS[a.action_type]
            shots[a.game_id, a.player_id] += 1
    return points, shots


def test_pbp_box_reconcile(world):
    pbp, _ = _points_by_player(world.actions)
    box = {(r.game_id, r.player_id): r.points or 0 for r in world.fact_player_game_stats}
    both = {a.game_id for a in world.actions} & {g for g, _ in box}
    want = {(*k, pbp.get(k, 0), box.get(k, 0)) for k in pbp.keys() | box.keys() if k[0] in both and pbp.get(k, 0) != box.get(k, 0)}
    assert set(map(tuple, plays.pbp_box_reconcile_of(world.a, world.t).collect())) == want


def test_assist_pairs(world):
    pairs = defaultdict(list)
    for a in world.actions:
        if a.is_field_goal and a.shot_result == "Made" and a.assist_person_id and a.player_id:
            pairs[a.assist_person_id, a.player_id].append(a)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in plays.assist_pairs_of(world.a).collect()}
    assert got == {k: (len(v), sum(3 if a.action_type == "3pt" else 2 for a in v), len({a.game_id for a in v})) for k, v in pairs.items()}


def _near_quantile(value, values, q):
    """Whether ``value`` occurs and its rank is within a hundredth of the rows of ``q``."""
    n, low, high = len(values), sum(v < value for v in values), sum(v <= value for v in values)
    return low < high and low - 0.01 * n <= q * n <= high + 0.01 * n


def test_approximate_quantiles(world):
    points, distances = defaultdict(list), defaultdict(list)
    for r in world.fact_player_game_stats:
        if r.points is not None:
            points[r.team_id].append(r.points)
    for a in world.actions:
        if a.action_type in ("2pt", "3pt") and a.shot_distance is not None:
            distances[a.action_type].append(a.shot_distance)
    for df, values in ((players.approx_points_quantiles_of(world.t), points), (plays.approx_shot_distance_quantiles_of(world.a), distances)):
        rows = df.collect()
        assert {r[0]: r[1] for r in rows} == {k: len(v) for k, v in values.items()}
        assert all(_near_quantile(r[2], values[r[0]], 0.5) and _near_quantile(r[3], values[r[0]], 0.9) for r in rows)


def test_approximate_distinct_players(spark, medium):
    pbp, seen = spark.read.parquet(f"{medium}/pbp.parquet"), defaultdict(set)
    for r in pbp.select("teamId", "personId").where("teamId is not null").distinct().collect():
        seen[r.teamId] |= {r.personId} - {0, None}
    got = {r.team_id: r.approx_players for r in plays.approx_distinct_players_of(pbp).collect()}
    assert got.keys() == seen.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in seen.items())
