"""Who gets a points forecast, and for which team."""

from courtline.plans import models


def test_forecasts_active_players_for_their_latest_team(spark, medium):
    latest = {}
    for r in spark.read.parquet(f"{medium}/players.parquet").where("season is not null and teamId <> 0").collect():
        entry = (r.season, r.rosterStatus or 0, r.teamId)
        latest[r.playerId] = max(latest.get(r.playerId, entry), entry)
    rows = models.player_points_forecast(spark, medium).select("player_id", "game_id").collect()
    assert rows and len(set(rows)) == len(rows)
    teams = {r.gameId: {r.homeTeam_teamId, r.awayTeam_teamId} for r in spark.read.parquet(f"{medium}/game_schedule.parquet").collect()}
    for r in rows:
        assert latest[r.player_id][1] == 1 and latest[r.player_id][2] in teams[r.game_id]
