"""Merges of later deliveries, contract counts and diagnostics against plain Python calculations."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from courtline import schema as S
from courtline.operators.firstwins import public
from courtline.plans import loads, tables
from courtline.plans.star import build_tables
from courtline.sources.feeds import Feeds


@pytest.fixture(scope="module")
def schedule(spark, small):
    return spark.read.parquet(f"{small}/game_schedule.parquet").collect()


def _arena(r):
    return r.arenaName, r.arenaCity, r.arenaState


def test_stable_arena_ids(spark, small, schedule):
    known = {v: i for i, v in enumerate(dict.fromkeys(map(_arena, schedule)))}
    update = spark.read.parquet(f"{small}/schedule_update.parquet").coalesce(1).collect()
    want = known | {v: len(known) + i for i, v in enumerate((v for v in dict.fromkeys(map(_arena, update)) if v not in known))}
    got = {(r.arena_name, r.arena_city, r.arena_state): (r.arena_id, r.is_new) for r in loads.stable_arena_ids(spark, small).collect()}
    assert got == {v: (i, v not in known) for v, i in want.items()}


def test_fact_games_times_dates_and_arenas(spark, small, schedule):
    arenas = {v: i for i, v in enumerate(dict.fromkeys(map(_arena, schedule)))}
    want = Counter(
        (r.gameId, int(r.gameDateEst[:10].replace("-", "")), dt.datetime.fromisoformat(r.gameDateTimeEst.rstrip("Z")).isoformat(" "),
         dt.datetime.fromisoformat(r.gameDateTimeUTC.rstrip("Z")).isoformat(" "), arenas[_arena(r)], r.homeTeam_score)
        for r in schedule
    )
    got = tables.fact_games(spark, small).selectExpr(
        "game_id", "game_date_id", "cast(game_datetime_est as string)", "cast(game_datetime_utc as string)", "arena_id", "home_score"
    )
    assert Counter(map(tuple, got.collect())) == want


def test_upsert_roster(spark, small):
    feed = spark.read.parquet(f"{small}/players.parquet").coalesce(1).collect()
    key = lambda r: (r.playerId, r.teamId, r.season)
    half = len(feed) // 2
    now, later = ({key(r) for r in part if r.season is not None} for part in (feed[:half], feed[half:]))
    row = loads.upsert_roster(spark, small, tempfile.mkdtemp(prefix="roster-")).first()
    assert tuple(row) == (len(now & later), len(later - now), len(now | later))


def test_upsert_dimension(spark, small):
    feeds, root = Feeds.in_folder(spark, small), tempfile.mkdtemp(prefix="dimensions-")
    report = {r.table_name: r for r in loads.upsert_dimension(spark, small, root).collect()}
    assert set(report) == set(S.DIMENSIONS)
    current = build_tables(feeds)
    for name, r in report.items():
        c = S.BY_NAME[name]
        before = {row[c.key[0]]: row for row in public(current[name], c).collect()}
        after = {row[c.key[0]]: row for row in spark.read.parquet(f"{root}/{name}").collect()}
        assert r.row_count == len(after) == len(before) + r.inserted and before.keys() <= after.keys()
        assert r.updated <= len(before) and sum(before[k] != after[k] for k in before) <= r.updated


def test_replace_game_facts(spark, small):
    root = tempfile.mkdtemp(prefix="replace-")
    report = {r.table_name: r for r in loads.replace_game_facts(spark, small, root).collect()}
    touched = {r.gameId for r in spark.read.parquet(f"{small}/schedule_update.parquet").select("gameId").collect()}
    wh = loads.Warehouse(spark, root)
    before, after = (wh.tables(i) for i in (wh.manifest_ids()[0], wh.manifest_ids()[-1]))
    assert set(report) == set(S.GAME_FACTS)
    for name, r in report.items():
        old, new = (Counter(map(tuple, df.select("game_id", *df.columns).collect())) for df in (before[name], after[name]))
        outside = lambda rows: {k: n for k, n in rows.items() if k[0] not in touched}
        assert outside(old) == outside(new), name
        assert r.deleted == sum(n for k, n in old.items() if k[0] in touched)
        assert r.inserted == sum(n for k, n in new.items() if k[0] in touched)
        assert r.row_count == new.total()


def test_contract_counts(spark, small):
    got = {(r.table_name, r.rule): r.violations for r in loads.enforce_contract(spark, small).collect()}
    assert len(got) == 30
    for name, df in build_tables(Feeds.in_folder(spark, small)).items():
        c = S.BY_NAME[name]
        keys = Counter(tuple(r) for r in df.select(*c.key).collect())
        assert got[name, "primary_key"] == sum(n > 1 for k, n in keys.items() if None not in k), name
        assert got[name, "type"] == df.where(f"not {S.TYPE_OK_COL}").count(), name
        assert got[name, "not_null"] >= sum(n for k, n in keys.items() if None in k), name


def test_diagnostics(spark, small):
    players = spark.read.parquet(f"{small}/players.parquet")
    got = {r.metric: r.value for r in tables.transform_diagnostics(spark, small).collect()}
    empty = spark.read.parquet(f"{small}/boxscore.parquet").where(
        "not coalesce(exists(homeTeam_players, p -> p.personId <> 0), false) and not coalesce(exists(awayTeam_players, p -> p.personId <> 0), false)"
    ).count()
    assert got["players_without_season"] == players.where("season is null").count()
    assert got["games_without_arena"] == got["player_stats_empty"] == 0
    assert got["boxscore_games_without_players"] >= empty
