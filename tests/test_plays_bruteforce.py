"""Play-by-play analytics against plain-Python versions of the same definitions."""

import pandas as pd
import pytest

from courtline.plans import plays


@pytest.fixture(scope="module")
def pbp_pd(odd):
    raw = pd.read_parquet(f"{odd}/pbp.parquet")
    raw["_pos"] = range(len(raw))
    latest = raw.sort_values("_pos").groupby(["gameId", "actionNumber"], as_index=False).tail(1)
    latest = latest.assign(sh=pd.to_numeric(latest.scoreHome), sa=pd.to_numeric(latest.scoreAway))
    return latest.sort_values(["gameId", "orderNumber", "actionNumber"])


def _by_game(df):
    for gid, g in df.groupby("gameId"):
        yield gid, list(zip(g.sh.tolist(), g.sa.tolist()))


def test_dedup_keeps_last_delivery(spark, odd, pbp_pd):
    got = {(r.game_id, r.action_number): r.description for r in plays.actions(spark, odd).collect()}
    want = {(r.gameId, r.actionNumber): (r.description if r.description is not None else "")
            for r in pbp_pd.itertuples()}
    assert got == want


def test_lead_changes(spark, odd, pbp_pd):
    want = {}
    for gid, seq in _by_game(pbp_pd):
        changes = ties = 0
        lead, prev = None, 0
        for h, a in seq:
            s = (h > a) - (h < a)
            if s != 0:
                if lead is not None and s != lead:
                    changes += 1
                lead = s
            elif prev != 0:
                ties += 1
            prev = s
        want[gid] = (changes, ties)
    got = {r.game_id: (r.lead_changes, r.times_tied) for r in plays.lead_changes(spark, odd).collect()}
    assert got == want


def test_scoring_runs(spark, odd, pbp_pd):
    want = {}
    for gid, seq in _by_game(pbp_pd):
        ph = pa = 0
        best = {}
        side, run = None, 0
        for h, a in seq:
            dh, da = h - ph, a - pa
            ph, pa = h, a
            if dh <= 0 and da <= 0:
                continue
            if dh > 0 and da > 0:
                side, run = None, 0
                continue
            s, pts = ("home", dh) if dh > 0 else ("away", da)
            run = run + pts if s == side else pts
            side = s
            best[s] = max(best.get(s, 0), run)
        for s, v in best.items():
            want[(gid, s)] = v
    got = {(r.game_id, r.side): r.longest_run for r in plays.scoring_runs(spark, odd).collect()}
    assert got == want


def test_largest_lead_and_quarters(spark, odd, pbp_pd):
    want_lead = {gid: (max(0, max(h - a for h, a in seq)), max(0, max(a - h for h, a in seq)))
                 for gid, seq in _by_game(pbp_pd)}
    got = {r.game_id: (r.home_largest_lead, r.away_largest_lead)
           for r in plays.largest_lead(spark, odd).collect()}
    assert got == want_lead
    want_q = {}
    for gid, g in pbp_pd.groupby("gameId"):
        prev_h = prev_a = 0
        for p in sorted(g.period.unique()):
            upto = g[g.period <= p]
            h, a = int(upto.sh.max()), int(upto.sa.max())
            want_q[(gid, int(p))] = (h - prev_h, a - prev_a)
            prev_h, prev_a = h, a
    got_q = {(r.game_id, r.period): (r.home_points, r.away_points)
             for r in plays.quarter_scores(spark, odd).collect()}
    assert got_q == want_q


def test_team_four_factors_bruteforce(spark, odd):
    from courtline.plans import analytics, teams

    t = analytics.warehouse(spark, odd)
    stats = t["fact_team_game_stats"].toPandas()
    want = {}
    for gid, g in stats.groupby("game_id"):
        for r in g.itertuples():
            opp = g[g.team_id != r.team_id]
            fga, fta = r.field_goals_attempted, r.free_throws_attempted
            tov_den = fga + 0.44 * fta + r.turnovers
            orb_den = r.rebounds_offensive + opp.rebounds_defensive.iloc[0] if len(g) == 2 else None
            want[(gid, r.team_id)] = (
                (r.field_goals_made + 0.5 * r.three_pointers_made) / fga if fga else None,
                r.turnovers / tov_den if tov_den else None,
                r.rebounds_offensive / orb_den if orb_den else None,
                r.free_throws_made / fga if fga else None,
            )
    got = {(r.game_id, r.team_id): (r.efg_pct, r.tov_pct, r.orb_pct, r.ft_rate)
           for r in teams.team_four_factors_of(t).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, nan_ok=True), k


def test_models_beat_base_rate(spark, medium):
    import pyspark.sql.functions as F

    from courtline.plans import models

    a = plays.actions(spark, medium)
    shots = a.where(F.col("is_field_goal") & F.col("shot_result").isNotNull())
    label = (F.col("shot_result") == "Made").cast("double")
    base = shots.where(F.to_date("time_actual") < F.lit("2025-02-01")).agg(F.avg(label)).first()[0]
    scored = models.shot_make_model_of(a).join(
        shots.select("game_id", "action_number", label.alias("y")), ["game_id", "action_number"])

    def logloss(p):
        return -(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))

    r = scored.agg(F.avg(logloss(F.col("p_make"))).alias("m"), F.avg(logloss(F.lit(base))).alias("b")).first()
    assert r.m < r.b
    empty = models._fit_score(scored.limit(0), scored, ["p_make"], "y")
    assert {x.p for x in empty.select("p").distinct().collect()} == {0.5}


def test_win_probability_beats_base_rate_and_late_threshold(spark, medium):
    import pyspark.sql.functions as F

    from courtline.functions.columns import clock_seconds
    from courtline.plans import models
    from courtline.sources.feeds import Feeds

    a = plays.actions(spark, medium)
    sched = Feeds.in_folder(spark, medium).schedule.select(
        F.col("gameId").alias("game_id"), F.substring("gameDateEst", 1, 10).alias("d"), "gameStatus",
        (F.col("homeTeam_score") > F.col("awayTeam_score")).cast("double").alias("y"),
        (F.col("homeTeam_score") != F.col("awayTeam_score")).alias("decided")).distinct()
    base = sched.where((F.col("gameStatus") == 3) & F.col("decided") & (F.col("d") < "2025-02-01")) \
        .agg(F.avg("y")).first()[0]
    scored = (models.win_probability_model_of(a, Feeds.in_folder(spark, medium).schedule)
              .join(sched, "game_id").join(a.select("game_id", "action_number", "period", "clock"),
                                           ["game_id", "action_number"]))

    def logloss(p):
        return -(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))

    r = scored.agg(F.avg(logloss(F.col("p_home_win"))).alias("m"), F.avg(logloss(F.lit(base))).alias("b")).first()
    assert r.m < r.b
    late = (F.col("period") > 4) | ((F.col("period") == 4) & (clock_seconds(F.col("clock")) <= 120))
    assert scored.where(late).agg(F.avg(logloss(F.col("p_home_win")))).first()[0] < 0.45


def test_rolling_player_form_bruteforce(spark, odd):
    from courtline.plans import analytics, players

    t = analytics.warehouse(spark, odd)
    stats = t["fact_player_game_stats"].select("player_id", "game_id", "points").toPandas()
    games = t["fact_games"].select("game_id", "game_datetime_utc").toPandas().drop_duplicates("game_id")
    m = stats[stats.points.notna()].merge(games, on="game_id")
    want = {}
    for pid, g in m.groupby("player_id"):
        g = g.sort_values(["game_datetime_utc", "game_id"])
        pts = g.points.tolist()
        for i, gid in enumerate(g.game_id.tolist()):
            window = pts[max(0, i - 4): i + 1]
            want[(pid, gid)] = (sum(window) / len(window), len(window))
    got = {(r.player_id, r.game_id): (r.rolling_points_5, r.games_in_window)
           for r in players.rolling_player_form_of(t).collect()}
    assert got.keys() == want.keys()
    for k, (avg, n) in want.items():
        assert got[k][1] == n and got[k][0] == pytest.approx(avg)


def test_player_box_aggregates_bruteforce(spark, odd):
    from courtline.plans import analytics, players

    t = analytics.warehouse(spark, odd)
    s = t["fact_player_game_stats"].toPandas()
    dd = {}
    for pid, g in s.groupby("player_id"):
        tally = sum((g[c].fillna(-1) >= 10).astype(int)
                    for c in ["points", "rebounds_total", "assists", "steals", "blocks"])
        dd[pid] = (len(g), int((tally >= 2).sum()), int((tally >= 3).sum()))
    got = {r.player_id: (r.games, r.double_doubles, r.triple_doubles)
           for r in players.player_double_doubles_of(t).collect()}
    assert got == dd
    ts = {}
    for pid, g in s.groupby("player_id"):
        pts, fga, fta = g.points.sum(), g.field_goals_attempted.sum(), g.free_throws_attempted.sum()
        den = 2 * (fga + 0.44 * fta)
        ts[pid] = (int(pts), int(fga), pts / den if den else None)
    got = {r.player_id: (r.points, r.fga, r.ts_pct) for r in players.player_true_shooting_of(t).collect()}
    assert got.keys() == ts.keys()
    for k, (p, f, v) in ts.items():
        assert got[k][:2] == (p, f) and got[k][2] == pytest.approx(v)
