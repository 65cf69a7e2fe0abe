"""Long tables: only rows whose key repeats are moved, and only once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from courtline.operators import merge as M
from courtline.operators.repeated import split_repeated
from courtline.plans import lineups, models, plays
from courtline.plans.star import loaded_tables
from courtline.sources.feeds import Feeds


def test_split_repeated(spark):
    keys = [(f"{i}", i) for i in range(500)] + [("7", 7)] * 3 + [(None, 1), (None, 1), (None, 2), ("8", None)]
    rows = spark.createDataFrame([(*k, i) for i, k in enumerate(keys)], "g string, n long, place long")
    several, once = split_repeated(rows, ["g", "n"])
    assert once.groupBy("g", "n").count().where("count > 1").count() == 0
    assert sorted(r.place for r in several.unionByName(once).collect()) == list(range(len(keys)))
    found = {r.place for r in several.collect()}
    assert {7, 500, 501, 502, 503, 504} <= found and len(found) < 20


def test_unique_actions_are_not_joined_by_position(spark, small):
    """The part without repeats reaches the result by a filter alone, however large the table."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plays.actions(spark, small)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") >= 2


def _counted(spark, acts):
    """``acts`` with a count of how often its rows are worked out."""
    seen = spark.sparkContext.accumulator(0)

    def look(period):
        seen.add(1)
        return period

    return acts.withColumn("period", F.udf(look, "bigint")("period")), seen


@pytest.mark.parametrize("name", ["shots", "wins", "lineups"])
def test_actions_are_worked_out_once(spark, small, name):
    feeds = Feeds.in_folder(spark, small)
    acts = plays.actions(spark, small).localCheckpoint()
    counted, seen = _counted(spark, acts)
    if name == "shots":
        out = models.shot_make_model_of(counted)
    elif name == "wins":
        out = models.win_probability_model_of(counted, feeds.schedule)
    else:
        out = lineups.lineup_ratings_of(counted, loaded_tables(feeds)["fact_player_game_stats"], lineups.home_teams(feeds))
    out.collect()
    assert 0 < seen.value <= acts.count()


def test_replacing_games_leaves_current_rows_in_place(spark):
    current = spark.range(1000).selectExpr("cast(id % 10 as string) game_id", "id")
    scope = spark.range(2).selectExpr("cast(id as string) game_id").distinct()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        change = M.replace_games(current, current.limit(0), scope)
        assert "SortMergeJoin" not in change.table._jdf.queryExecution().sparkPlan().toString()
        assert change.table.count() == 800 and change.removed.count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_content_digest_tells_multisets_apart(spark):
    def digest(*rows):
        return M.content_digest(spark.createDataFrame(list(rows), "a string, b string, c double"), "t").first()

    base = digest(("x", None, 1.0), ("y", "z", None))
    assert base == digest(("y", "z", None), ("x", None, 1.0)) and base.rows == 2
    for other in ([(None, "x", 1.0), ("y", "z", None)], [("x", None, 1.0)] * 2, [("x", None, 1.0), ("z", "y", None)], [("x", "", 1.0), ("y", "z", None)]):
        assert digest(*other).digest != base.digest
    assert digest().rows == 0
