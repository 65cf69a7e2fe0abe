"""Ratings, components and rankings against small direct calculations."""

import numpy as np

from courtline.plans.ratings import massey_ratings_of, pagerank_of, player_team_components_of
from courtline.plans.teams import final_games


def test_massey_equals_least_squares(spark, medium):
    schedule = spark.read.parquet(f"{medium}/game_schedule.parquet")
    games = final_games(schedule).collect()
    teams = sorted({t for g in games for t in (g.homeTeam_teamId, g.awayTeam_teamId)})
    x = np.zeros((len(games), len(teams)))
    for i, g in enumerate(games):
        x[i, teams.index(g.homeTeam_teamId)] += 1
        x[i, teams.index(g.awayTeam_teamId)] -= 1
    want = np.linalg.lstsq(x, [g.homeTeam_score - g.awayTeam_score for g in games], rcond=None)[0]
    got = {r.team_id: r.rating for r in massey_ratings_of(spark, schedule).collect()}
    assert np.allclose([got[t] for t in teams], want, atol=1e-8)


def test_components_of_a_long_chain(spark):
    # player i joins teams i and i + 1; teams 50 and 51 share nobody
    rows = [(i, t, "2024") for i in range(1, 80) if i != 50 for t in (i, i + 1)] + [(500, 0, "2024"), (501, 1, None)]
    out = player_team_components_of(spark.createDataFrame(rows, "playerId long, teamId long, season string")).collect()
    assert {r.team_id: r.component for r in out} == {t: 1 if t <= 50 else 51 for t in range(1, 81)}


def test_pagerank_equals_matrix_iteration(spark):
    edges = [(1, 2, 3.0), (1, 3, 1.0), (2, 3, 2.0), (3, 1, 1.0), (4, 3, 1.0), (2, 5, 1.0)]
    m = np.zeros((5, 5))
    for a, b, w in edges:
        m[b - 1, a - 1] = w
    m = np.divide(m, m.sum(0), out=np.full((5, 5), 0.2), where=m.sum(0) > 0)
    rank = np.full(5, 0.2)
    for _ in range(300):
        rank = 0.03 + 0.85 * m @ rank
    got = {r.node: r["rank"] for r in pagerank_of(spark.createDataFrame(edges, "src long, dst long, w double"), tol=1e-8).collect()}
    assert np.allclose([got[i] for i in range(1, 6)], rank, atol=1e-6)
