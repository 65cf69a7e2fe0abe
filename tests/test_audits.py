"""Audits over whole sets of tables, with seeded faults and clean cases."""

import pandas as pd
import pytest

from courtline import schema as S
from courtline.operators import quality as Q
from courtline.plans import quality
from courtline.plans.star import star_schema_counts


@pytest.fixture(scope="module")
def empty(spark):
    return {n: spark.createDataFrame([], S.BY_NAME[n].struct_type()) for n in S.TABLE_NAMES}


def table(spark, name, rows, columns):
    """Rows with some columns of a warehouse table, null in the others."""
    c = S.BY_NAME[name]
    return spark.createDataFrame([tuple(dict(zip(columns, r, strict=True)).get(n) for n in c.column_names) for r in rows], c.struct_type())


def test_orphans(spark, empty):
    clean = {(r.child_table, r.child_column): (r.orphan_keys, r.orphan_rows) for r in Q.orphans(empty).collect()}
    assert len(clean) == 17 and set(clean.values()) == {(0, 0)}
    t = empty | {
        "dim_players": table(spark, "dim_players", [(1,), (2,)], ["player_id"]),
        "fact_games": table(spark, "fact_games", [("01", 7)], ["game_id", "home_team_id"]),
        "fact_play_by_play": table(spark, "fact_play_by_play", [("01", 1), ("1", 0), ("1", 0), (None, 5), ("01", None)], ["game_id", "player_id"]),
    }
    found = {(r.child_table, r.child_column): (r.parent_table, r.orphan_keys, r.orphan_rows) for r in Q.orphans(t).collect()}
    assert found["fact_play_by_play", "game_id"] == ("fact_games", 1, 2)
    assert found["fact_play_by_play", "player_id"] == ("dim_players", 2, 3)
    assert found["fact_games", "home_team_id"] == ("dim_teams", 1, 1)
    assert sum(k > 0 for _, k, _ in found.values()) == 3


def test_profile_equals_a_count_of_each_column(spark, odd, empty):
    tables = quality.loaded(spark, odd)
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count) for r in Q.profile(tables).collect()}
    assert len(got) == sum(len(c.columns) for c in S.TABLES)
    for name, df in tables.items():
        rows = df.collect()
        for i, column in enumerate(df.columns):
            values = [r[i] for r in rows if r[i] is not None]
            assert got[name, column] == (len(rows), len(rows) - len(values), len(set(values))), (name, column)
    assert {tuple(r)[2:] for r in Q.profile(empty).collect()} == {(0, 0, 0)}


def test_outliers(spark):
    lines = [("g", i, 10 + i % 2, None) for i in range(50)] + [("g", 99, 200, None)]
    stats = table(spark, "fact_player_game_stats", lines, ["game_id", "player_id", "points", "assists"])
    out = Q.stat_outliers(stats, 4.0).collect()
    assert [(r.player_id, r.statistic, r.value) for r in out] == [(99, "points", 200)]
    assert Q.stat_outliers(stats.where("player_id < 99"), 4.0).count() == 0


def test_repeated_player_lines(spark, empty):
    stats = table(spark, "fact_player_game_stats", [("a", 1, 2), ("a", 1, 2), ("a", 2, 2), ("b", 1, 2)], ["game_id", "player_id", "team_id"])
    assert [tuple(r) for r in Q.player_stats_duplicates(empty | {"fact_player_game_stats": stats}).collect()] == [("a", 1, 2)]
    assert Q.player_stats_duplicates(empty).count() == 0


def test_counts_of_built_tables(spark, small):
    tables = quality.built(spark, small)
    counts = {r.table_name: r.row_count for r in star_schema_counts(spark, tables).collect()}
    feed = lambda name: len(pd.read_parquet(f"{small}/{name}.parquet"))
    assert counts["fact_games"] == feed("game_schedule") and counts["fact_play_by_play"] == feed("pbp")
    assert counts["fact_team_game_stats"] == 2 * (feed("boxscore") + feed("boxscore_text"))
