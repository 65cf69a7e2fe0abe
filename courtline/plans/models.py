"""Learned models: shot make probability, in-game win probability, points forecast.

Training and scoring run on Spark ML (logistic regression on assembled
feature vectors), so both scale with the data; features are built with
built-in column expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.columns import clock_seconds, date_from_text
from courtline.plans.analytics import warehouse
from courtline.plans.plays import actions
from courtline.plans.star import stored
from courtline.plans.teams import schedule_games
from courtline.session import configure, scratch_path
from courtline.sources.feeds import Feeds

SPLIT_DATE = dt.date(2025, 2, 1)
REGULATION_PERIOD_SECONDS = 720.0


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once: learning passes over them several times."""
    return stored({name: rows}, scratch_path(rows.sparkSession, "features"))[name]


def _fit_score(train: DataFrame, score: DataFrame, features: list[str], label: str) -> DataFrame:
    """Fit a regularised logistic regression on ``train`` and add ``p`` to ``score``.

    With nothing to learn from (no training rows, or a single class), every
    scored row gets the training rate, or 0.5 without any training rows.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("rate"),
                      F.countDistinct(label).alias("classes")).first()
    if stats["n"] == 0 or stats["classes"] < 2:
        rate = 0.5 if stats["n"] == 0 else float(stats["rate"])
        return score.withColumn("p", F.lit(rate))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=1e-4,
                           standardization=True),
    ])
    model = pipe.fit(train)
    # scored by a plain expression over the learned weights: tasks get neither vectors nor the model
    learned = model.stages[-1]
    total = sum((F.col(f) * float(w) for f, w in zip(features, learned.coefficients, strict=True)), F.lit(float(learned.intercept)))
    return score.withColumn("p", 1 / (1 + F.exp(-total)))


# ------------------------------------------------------------------ shots

def _shot_features(a: DataFrame) -> DataFrame:
    """Each shot with its place, kind and the state of the game before it.

    An action's own score already counts the shot, so the score is taken from
    the action before.
    """
    w = Window.partitionBy("game_id").orderBy("action_number")
    before = F.lag(F.col("score_home") - F.col("score_away")).over(w)
    a = a.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("is_field_goal") & F.col("shot_result").isNotNull())
    d = F.coalesce(F.col("shot_distance"), F.lit(0.0))
    diff = F.col("_before")
    own_diff = F.when(F.col("location") == "h", diff).otherwise(-diff)
    return a.select(
        "game_id", "action_number",
        F.to_date("time_actual").alias("shot_date"),
        (F.col("shot_result") == "Made").cast("double").alias("label"),
        d.alias("dist"), (d * d).alias("dist2"), F.sqrt(d).alias("dist_sqrt"),
        F.col("shot_distance").isNull().cast("double").alias("dist_missing"),
        (F.col("action_type") == "3pt").cast("double").alias("is3"),
        F.coalesce(F.col("x_coord"), F.lit(50.0)).alias("x"),
        F.coalesce(F.col("y_coord"), F.lit(50.0)).alias("y"),
        F.abs(F.coalesce(F.col("y_coord"), F.lit(50.0)) - 50).alias("y_off"),
        F.col("period").cast("double").alias("period"),
        F.coalesce(clock_seconds(F.col("clock")), F.lit(0.0)).alias("clock_s"),
        F.coalesce(own_diff, F.lit(0)).cast("double").alias("own_diff"),
        F.coalesce(F.lower(F.col("sub_type")).contains("dunk"), F.lit(False)).cast("double").alias("dunk"),
        F.coalesce(F.lower(F.col("sub_type")).contains("layup"), F.lit(False)).cast("double").alias("layup"),
        F.coalesce(F.lower(F.col("sub_type")).contains("jump"), F.lit(False)).cast("double").alias("jump"),
    )


SHOT_FEATURES = ["dist", "dist2", "dist_sqrt", "dist_missing", "is3", "x", "y", "y_off", "period",
                 "clock_s", "own_diff", "dunk", "layup", "jump"]


def shot_make_model_of(a: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Probability that each later shot goes in, learned from earlier shots."""
    shots = _written(_shot_features(a), "shots")
    cut = F.lit(split)
    train = shots.where(F.col("shot_date") < cut)
    later = shots.where(~(F.col("shot_date") < cut) | F.col("shot_date").isNull())
    scored = _fit_score(train, later, SHOT_FEATURES, "label")
    return scored.select("game_id", "action_number", F.col("p").alias("p_make"))


def shot_make_model(spark: SparkSession, folder: str) -> DataFrame:
    return shot_make_model_of(actions(spark, folder))


# --------------------------------------------------------- win probability

def _state_features(a: DataFrame) -> DataFrame:
    """In-game state: margin, time left, and the margin scaled by time left."""
    clock = F.coalesce(clock_seconds(F.col("clock")), F.lit(0.0))
    period = F.col("period")
    left = F.when(period <= 4, (4 - period) * REGULATION_PERIOD_SECONDS + clock).otherwise(clock)
    diff = (F.col("score_home") - F.col("score_away")).cast("double")
    return a.select(
        "*",
        F.coalesce(diff, F.lit(0.0)).alias("diff"),
        left.alias("secs_left"),
        (F.coalesce(diff, F.lit(0.0)) / F.sqrt(left / 60.0 + 1.0)).alias("diff_scaled"),
        (period > 4).cast("double").alias("overtime"),
        (F.coalesce(diff, F.lit(0.0)) / (left / 60.0 + 1.0)).alias("diff_urgency"),
    )


WIN_FEATURES = ["diff", "secs_left", "diff_scaled", "overtime", "diff_urgency"]


def win_probability_model_of(a: DataFrame, schedule: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Home win probability for every action of games after the split date."""
    day, _ = date_from_text(F.col("gameDateEst"))
    games = schedule_games(schedule, ["gameId", "gameStatus", "gameDateEst", "homeTeam_score",
                                      "awayTeam_score"]).where(
        (F.col("gameStatus") == 3) & F.col("homeTeam_score").isNotNull()
        & F.col("awayTeam_score").isNotNull() & (F.col("homeTeam_score") != F.col("awayTeam_score"))
    ).select(F.col("gameId").alias("game_id"), day.alias("game_date"),
             (F.col("homeTeam_score") > F.col("awayTeam_score")).cast("double").alias("label"))
    states = _written(_state_features(a.join(games, "game_id")).select("game_id", "action_number", "game_date", "label", *WIN_FEATURES), "states")
    cut = F.lit(split)
    train = states.where(F.col("game_date") < cut)
    later = states.where(~(F.col("game_date") < cut))
    scored = _fit_score(train, later, WIN_FEATURES, "label")
    return scored.select("game_id", "action_number", F.col("p").alias("p_home_win"))


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return win_probability_model_of(actions(spark, folder), Feeds.in_folder(spark, folder).schedule)


# ------------------------------------------------------------ points forecast

def player_points_forecast_of(t, schedule: DataFrame, recent: int = 10) -> DataFrame:
    """Expected points of each player in each upcoming (scheduled) game of their team.

    A player's form is the average of their last ``recent`` scoring lines
    (window per player, bounded by a career).  Only active players are
    forecast, for the team of their latest roster entry.  The forecast scales form by the opponent's points
    allowed relative to the league average.
    """
    games = t["fact_games"].select("game_id", "game_datetime_utc", "home_team_id", "away_team_id")
    lines = (t["fact_player_game_stats"].where(F.col("points").isNotNull())
             .select("game_id", "player_id", "team_id", "points").join(games, "game_id"))
    w = Window.partitionBy("player_id").orderBy(F.desc("game_datetime_utc"), F.desc("game_id"))
    ranked = lines.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= recent)
    form = ranked.groupBy("player_id").agg(
        F.avg("points").alias("form"), F.count(F.lit(1)).alias("games_used"))
    current = t["fact_player_roster"].where("team_id <> 0").groupBy("player_id").agg(
        F.max_by(F.struct("team_id", "roster_status"), F.struct("season", "roster_status", "team_id")).alias("now")
    ).where("now.roster_status = 1").select("player_id", "now.team_id")
    form = form.join(current, "player_id")
    # Points each team allows per game, against the league's average.
    team_pts = t["fact_team_game_stats"].select("game_id", "team_id", "points")
    allowed = (team_pts.alias("x").join(team_pts.alias("y"), "game_id")
               .where(F.col("x.team_id") != F.col("y.team_id"))
               .groupBy(F.col("x.team_id").alias("team_id"))
               .agg(F.avg("y.points").alias("allowed")))
    league = team_pts.agg(F.avg("points")).first()[0] or 1.0
    upcoming = schedule_games(schedule, ["gameId", "gameStatus", "homeTeam_teamId",
                                         "awayTeam_teamId"]).where(F.col("gameStatus") == 1).select(
        F.col("gameId").alias("game_id"),
        F.inline(F.array(
            F.struct(F.col("homeTeam_teamId").alias("team_id"), F.col("awayTeam_teamId").alias("opp_id"),
                     F.lit(True).alias("is_home")),
            F.struct(F.col("awayTeam_teamId").alias("team_id"), F.col("homeTeam_teamId").alias("opp_id"),
                     F.lit(False).alias("is_home")),
        )))
    opp = allowed.select(F.col("team_id").alias("opp_id"), (F.col("allowed") / F.lit(league)).alias("opp_factor"))
    return (upcoming.join(form, "team_id").join(opp, "opp_id", "left")
            .select("game_id", "player_id", "team_id", "is_home", "games_used",
                    (F.col("form") * F.coalesce("opp_factor", F.lit(1.0))).alias("forecast_points")))


def player_points_forecast(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return player_points_forecast_of(warehouse(spark, folder), Feeds.in_folder(spark, folder).schedule)
