"""Play-by-play analytics over the deduplicated actions (latest delivery per action).

Ordered computations (runs, lead changes, period splits) use windows
partitioned by game: a game holds a bounded number of actions, so no task
ever receives more than one game's worth per partition key, whatever the
skew between teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.columns import clock_seconds, made, shot_value
from courtline.operators.dedup import latest_per_action
from courtline.operators.facts import build_fact_play_by_play
from courtline.plans.analytics import warehouse
from courtline.plans.teams import schedule_games
from courtline.session import configure
from courtline.sources.feeds import Feeds


def actions(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return latest_per_action(build_fact_play_by_play(Feeds.in_folder(spark, folder).pbp))


def _game_order() -> Window:
    return Window.partitionBy("game_id").orderBy("order_number", "action_number")


# ------------------------------------------------------------- quarter scores

def quarter_scores_of(a: DataFrame) -> DataFrame:
    per = a.groupBy("game_id", "period").agg(
        F.max("score_home").alias("_h"), F.max("score_away").alias("_a"))
    w = Window.partitionBy("game_id").orderBy("period")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    cum = per.select("game_id", "period", F.max("_h").over(upto).alias("ch"),
                     F.max("_a").over(upto).alias("ca"))
    return cum.select(
        "game_id", "period",
        (F.col("ch") - F.coalesce(F.lag("ch").over(w), F.lit(0))).cast("bigint").alias("home_points"),
        (F.col("ca") - F.coalesce(F.lag("ca").over(w), F.lit(0))).cast("bigint").alias("away_points"),
    )


def quarter_scores(spark, folder):
    return quarter_scores_of(actions(spark, folder))


# --------------------------------------------------------------- lead changes

def lead_changes_of(a: DataFrame) -> DataFrame:
    w = _game_order()
    state = F.signum(F.col("score_home") - F.col("score_away"))
    s = a.select("game_id", "order_number", "action_number", state.alias("state"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    s = s.select(
        "game_id", "state",
        F.last(F.when(F.col("state") != 0, F.col("state")), ignorenulls=True).over(before).alias("_lead"),
        F.lag("state", 1, 0.0).over(w).alias("_prev"),
    )
    return s.groupBy("game_id").agg(
        F.count_if((F.col("state") != 0) & F.col("_lead").isNotNull()
                   & (F.col("state") != F.col("_lead"))).cast("bigint").alias("lead_changes"),
        F.count_if((F.col("state") == 0) & (F.col("_prev") != 0)).cast("bigint").alias("times_tied"),
    )


def lead_changes(spark, folder):
    return lead_changes_of(actions(spark, folder))


# --------------------------------------------------------------- largest lead

def largest_lead_of(a: DataFrame) -> DataFrame:
    d = F.col("score_home") - F.col("score_away")
    return a.groupBy("game_id").agg(
        F.greatest(F.coalesce(F.max(d), F.lit(0)), F.lit(0)).cast("bigint").alias("home_largest_lead"),
        F.greatest(F.coalesce(F.max(-d), F.lit(0)), F.lit(0)).cast("bigint").alias("away_largest_lead"),
    )


def largest_lead(spark, folder):
    return largest_lead_of(actions(spark, folder))



# --------------------------------------------------------------- scoring runs

def scoring_runs_of(a: DataFrame) -> DataFrame:
    """Longest unanswered run per side.  Actions raising both scores break runs."""
    w = _game_order()
    s = a.select(
        "game_id", "order_number", "action_number",
        (F.col("score_home") - F.coalesce(F.lag("score_home").over(w), F.lit(0))).alias("dh"),
        (F.col("score_away") - F.coalesce(F.lag("score_away").over(w), F.lit(0))).alias("da"),
    )
    hu, au = F.col("dh") > 0, F.col("da") > 0
    scoring = s.where(hu | au).select(
        "game_id", "order_number", "action_number",
        F.when(hu & au, "both").when(hu, "home").otherwise("away").alias("side"),
        F.when(hu & ~au, F.col("dh")).when(au & ~hu, F.col("da")).otherwise(0).alias("pts"),
    )
    changed = F.coalesce(F.col("side") != F.lag("side").over(w), F.lit(True))
    runs = scoring.select(
        "game_id", "side", "pts",
        F.sum(F.when(changed, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    per_run = runs.where(F.col("side") != "both").groupBy("game_id", "side", "run").agg(
        F.sum("pts").alias("pts"))
    return per_run.groupBy("game_id", "side").agg(F.max("pts").cast("bigint").alias("longest_run"))


def scoring_runs(spark, folder):
    return scoring_runs_of(actions(spark, folder))


# ------------------------------------------------------------- clutch scoring

def clutch_scoring_of(a: DataFrame, schedule: DataFrame) -> DataFrame:
    """Points in period 4 or later, 5 minutes or less left, margin at most 5 before the shot."""
    home = schedule_games(schedule, ["gameId", "homeTeam_teamId"]).select(F.col("gameId").alias("game_id"),
                                           F.col("homeTeam_teamId").alias("_home"))
    pts = shot_value(F.col("action_type"))
    m = (a.where(made(F.col("shot_result")) & pts.isNotNull() & (F.col("period") >= 4)
                 & (clock_seconds(F.col("clock")) <= 300)
                 & F.col("team_id").isNotNull() & (F.col("player_id") != 0))
         .join(home, "game_id"))
    is_home = F.col("team_id") == F.col("_home")
    margin = F.when(is_home, F.abs(F.col("score_home") - pts - F.col("score_away"))) \
        .otherwise(F.abs(F.col("score_home") - (F.col("score_away") - pts)))
    return (m.where(margin <= 5).groupBy("player_id")
            .agg(F.sum(pts).cast("bigint").alias("clutch_points"),
                 F.count(F.lit(1)).cast("bigint").alias("clutch_makes")))


def clutch_scoring(spark, folder):
    configure(spark)
    return clutch_scoring_of(actions(spark, folder), Feeds.in_folder(spark, folder).schedule)


# ------------------------------------------------------------------ shot zones

def shot_zone_splits_of(a: DataFrame) -> DataFrame:
    d = F.col("shot_distance")
    zone = (F.when(F.col("action_type") == "3pt", "three").when(d.isNull(), "unknown")
            .when(d < 4, "rim").when(d < 14, "short").otherwise("mid"))
    s = a.where(F.col("is_field_goal") & (F.col("player_id") != 0))
    agg = s.groupBy("player_id", zone.alias("zone")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(made(F.col("shot_result"))).cast("bigint").alias("makes"),
    )
    return agg.withColumn("fg_pct", F.col("makes") / F.col("attempts"))


def shot_zone_splits(spark, folder):
    return shot_zone_splits_of(actions(spark, folder))


def shot_chart_grid_of(a: DataFrame) -> DataFrame:
    x, y = F.col("x_coord"), F.col("y_coord")
    inside = (x >= 0) & (x <= 100) & (y >= 0) & (y <= 100)
    s = a.where(F.col("is_field_goal") & F.col("team_id").isNotNull() & x.isNotNull()
                & y.isNotNull() & inside)
    xb = F.least(F.floor(x / 10), F.lit(9)).cast("int")
    yb = F.least(F.floor(y / 10), F.lit(9)).cast("int")
    ok = made(F.col("shot_result"))
    p = F.when(ok, F.when(F.col("action_type") == "3pt", 3).otherwise(2)).otherwise(0)
    return s.groupBy("team_id", xb.alias("x_bin"), yb.alias("y_bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(ok).cast("bigint").alias("makes"),
        F.sum(p).cast("bigint").alias("points"),
    )


def shot_chart_grid(spark, folder):
    return shot_chart_grid_of(actions(spark, folder))


# --------------------------------------------------------------- assist pairs

def assist_pairs_of(a: DataFrame) -> DataFrame:
    s = a.where(F.col("is_field_goal") & made(F.col("shot_result"))
                & F.col("assist_person_id").isNotNull() & (F.col("assist_person_id") != 0)
                & (F.col("player_id") != 0))
    p = F.when(F.col("action_type") == "3pt", 3).otherwise(2)
    per_game = s.groupBy("assist_person_id", "player_id", "game_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("p"))
    return per_game.groupBy("assist_person_id", "player_id").agg(
        F.sum("n").cast("bigint").alias("assists"),
        F.sum("p").cast("bigint").alias("points"),
        F.count(F.lit(1)).cast("bigint").alias("games"),
    )


def assist_pairs(spark, folder):
    return assist_pairs_of(actions(spark, folder))


# ------------------------------------------------------------------ reconcile

def pbp_points(a: DataFrame) -> DataFrame:
    pts = shot_value(F.col("action_type"))
    return (a.where(made(F.col("shot_result")) & pts.isNotNull() & (F.col("player_id") != 0))
            .groupBy("game_id", "player_id").agg(F.sum(pts).cast("bigint").alias("pbp_points")))


def pbp_box_reconcile_of(a: DataFrame, t) -> DataFrame:
    """Players whose play-by-play points differ from their box score points."""
    box = t["fact_player_game_stats"].select(
        "game_id", "player_id", F.coalesce("points", F.lit(0)).alias("box_points"))
    common = a.select("game_id").distinct().join(box.select("game_id").distinct(), "game_id")
    pbp = pbp_points(a).join(common, "game_id", "left_semi")
    box = box.join(common, "game_id", "left_semi")
    j = pbp.join(box, ["game_id", "player_id"], "full_outer").select(
        "game_id", "player_id",
        F.coalesce("pbp_points", F.lit(0)).cast("bigint").alias("pbp_points"),
        F.coalesce("box_points", F.lit(0)).cast("bigint").alias("box_points"),
    )
    return j.where(F.col("pbp_points") != F.col("box_points"))


def pbp_box_reconcile(spark, folder):
    return pbp_box_reconcile_of(actions(spark, folder), warehouse(spark, folder))


# --------------------------------------------------------------- approximations

def approx_distinct_players_of(pbp: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per team (about 1% error)."""
    return (pbp.where(F.col("teamId").isNotNull())
            .groupBy(F.col("teamId").cast("bigint").alias("team_id"))
            .agg(F.approx_count_distinct(F.when(F.col("personId") != 0, F.col("personId")), rsd)
                 .cast("double").alias("approx_players")))


def approx_distinct_players(spark, folder):
    configure(spark)
    return approx_distinct_players_of(Feeds.in_folder(spark, folder).pbp)


def approx_shot_distance_quantiles_of(a: DataFrame, accuracy: int = 10000) -> DataFrame:
    s = a.where(F.col("action_type").isin("2pt", "3pt") & F.col("shot_distance").isNotNull())
    q = s.groupBy("action_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.percentile_approx("shot_distance", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("action_type", "attempts", F.col("_q")[0].alias("p50_distance"),
                    F.col("_q")[1].alias("p90_distance"))


def approx_shot_distance_quantiles(spark, folder):
    return approx_shot_distance_quantiles_of(actions(spark, folder))
