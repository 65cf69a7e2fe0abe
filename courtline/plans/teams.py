"""Team and schedule analytics: standings, head-to-head, home court, rest, pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.columns import date_from_text
from courtline.plans.analytics import warehouse
from courtline.session import configure
from courtline.sources.feeds import Feeds


def schedule_games(schedule: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per gameId; repeated schedule rows of a game are identical copies.

    With ``columns`` (which must include gameId) the feed is narrowed first
    and deduplicated with ``distinct``: a key-only hash aggregate with a
    map-side partial step, so many copies of a game are reduced before the
    shuffle and only the needed columns are read.
    """
    if columns:
        return schedule.select(*columns).distinct()
    return schedule.drop("_file", "_row").dropDuplicates(["gameId"])


FINAL_COLUMNS = ["gameId", "gameStatus", "seasonType", "gameDateEst", "gameDateTimeUTC",
                 "homeTeam_teamId", "awayTeam_teamId", "homeTeam_score", "awayTeam_score"]


def final_games(schedule: DataFrame, regular_only: bool = False) -> DataFrame:
    g = schedule_games(schedule, FINAL_COLUMNS).where(
        (F.col("gameStatus") == 3)
        & F.col("homeTeam_score").isNotNull() & F.col("awayTeam_score").isNotNull()
    )
    if regular_only:
        g = g.where(F.col("seasonType") == "Regular Season")
    return g


def _schedule(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return Feeds.in_folder(spark, folder).schedule


# ------------------------------------------------------------------ standings

def team_standings_of(schedule: DataFrame) -> DataFrame:
    """Regular-season wins and losses per team from final scores; ties count for neither."""
    g = final_games(schedule, regular_only=True)
    hs, as_ = F.col("homeTeam_score"), F.col("awayTeam_score")
    sides = F.array(
        F.struct(F.col("homeTeam_teamId").alias("team_id"), (hs > as_).alias("won"),
                 (hs < as_).alias("lost"), F.lit(True).alias("home")),
        F.struct(F.col("awayTeam_teamId").alias("team_id"), (as_ > hs).alias("won"),
                 (as_ < hs).alias("lost"), F.lit(False).alias("home")),
    )
    per_team = g.select(F.inline(sides)).groupBy("team_id").agg(
        F.count_if("won").alias("wins"),
        F.count_if("lost").alias("losses"),
        F.count_if(F.col("won") & F.col("home")).alias("home_wins"),
        F.count_if(F.col("won") & ~F.col("home")).alias("away_wins"),
    )
    total = F.col("wins") + F.col("losses")
    return per_team.select(
        "team_id", F.col("wins").cast("bigint"), F.col("losses").cast("bigint"),
        F.when(total > 0, F.col("wins") / total).alias("win_pct"),
        F.col("home_wins").cast("bigint"), F.col("away_wins").cast("bigint"),
    )


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    return team_standings_of(_schedule(spark, folder))


TEAM_STANDINGS_SQL = """
WITH g AS (
  SELECT DISTINCT gameId, seasonType, gameStatus, homeTeam_teamId h, awayTeam_teamId a,
         homeTeam_score hs, awayTeam_score as_
  FROM game_schedule),
c AS (SELECT * FROM g WHERE gameStatus = 3 AND seasonType = 'Regular Season'
      AND hs IS NOT NULL AND as_ IS NOT NULL),
s AS (
  SELECT h AS team_id, hs > as_ AS won, hs < as_ AS lost, TRUE AS home FROM c
  UNION ALL
  SELECT a, as_ > hs, as_ < hs, FALSE FROM c)
SELECT team_id,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE lost) AS BIGINT) AS losses,
       CASE WHEN count(*) FILTER (WHERE won OR lost) > 0
            THEN count(*) FILTER (WHERE won) * 1.0 / count(*) FILTER (WHERE won OR lost) END AS win_pct,
       CAST(count(*) FILTER (WHERE won AND home) AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE won AND NOT home) AS BIGINT) AS away_wins
FROM s GROUP BY team_id
"""


# --------------------------------------------------------------- head to head

def head_to_head_of(schedule: DataFrame) -> DataFrame:
    """Record between every pair of teams that met in a final game, any season type."""
    g = final_games(schedule)
    h, a = F.col("homeTeam_teamId"), F.col("awayTeam_teamId")
    hs, as_ = F.col("homeTeam_score"), F.col("awayTeam_score")
    winner = F.when(hs > as_, h).when(as_ > hs, a)
    pairs = g.select(
        F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"), winner.alias("winner"),
        (hs == as_).alias("tie"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(F.col("winner") == F.col("team_a")).cast("bigint").alias("team_a_wins"),
        F.count_if(F.col("winner") == F.col("team_b")).cast("bigint").alias("team_b_wins"),
        F.count_if("tie").cast("bigint").alias("ties"),
    )


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return head_to_head_of(_schedule(spark, folder))


HEAD_TO_HEAD_SQL = """
WITH g AS (SELECT DISTINCT gameId, gameStatus, homeTeam_teamId h, awayTeam_teamId a,
                  homeTeam_score hs, awayTeam_score as_ FROM game_schedule),
c AS (SELECT least(h, a) team_a, greatest(h, a) team_b,
             CASE WHEN hs > as_ THEN h WHEN as_ > hs THEN a END winner, hs = as_ tie
      FROM g WHERE gameStatus = 3 AND hs IS NOT NULL AND as_ IS NOT NULL)
SELECT team_a, team_b, CAST(count(*) AS BIGINT) games,
       CAST(count(*) FILTER (WHERE winner = team_a) AS BIGINT) team_a_wins,
       CAST(count(*) FILTER (WHERE winner = team_b) AS BIGINT) team_b_wins,
       CAST(count(*) FILTER (WHERE tie) AS BIGINT) ties
FROM c GROUP BY team_a, team_b
"""


# ------------------------------------------------------------------ home court

def home_court_by_arena_of(t) -> DataFrame:
    g = t["fact_games"].where(
        (F.col("game_status") == 3) & ~F.col("is_neutral")
        & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    )
    per_arena = g.groupBy("arena_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("home_score") > F.col("away_score")).alias("home_wins"),
    )
    return per_arena.join(t["dim_arenas"].select("arena_id", "arena_name"), "arena_id").select(
        "arena_id", "arena_name", F.col("games").cast("bigint"),
        F.col("home_wins").cast("bigint"), (F.col("home_wins") / F.col("games")).alias("home_win_pct"),
    )


def home_court_by_arena(spark: SparkSession, folder: str) -> DataFrame:
    return home_court_by_arena_of(warehouse(spark, folder))


# ------------------------------------------------------------------- rest days

def team_rest_days_of(schedule: DataFrame) -> DataFrame:
    """Days since each team's previous game, and back-to-backs.

    A team's games are ordered by date, sequence, then id.  Instead of one
    window over all of a team's games (a hot team would land whole in one
    task), the previous game is found in two bounded steps: within a day, every
    game but the first has rest 0; the first game of a day looks back to the
    team's previous playing day, from a window over distinct (team, day)
    rows, which number at most the days of the calendar.
    """
    g = schedule_games(schedule, ["gameId", "gameDateEst", "gameSequence",
                                  "homeTeam_teamId", "awayTeam_teamId"])
    day, _ = date_from_text(F.col("gameDateEst"))
    sides = F.array(
        F.struct(F.col("homeTeam_teamId").alias("team_id")),
        F.struct(F.col("awayTeam_teamId").alias("team_id")),
    )
    tg = g.select(
        F.col("gameId").alias("game_id"), day.alias("game_date"),
        F.col("gameSequence").alias("seq"), F.inline(sides),
    )
    per_day = tg.groupBy("team_id", "game_date").agg(
        F.min(F.struct("seq", "game_id")).alias("_first")
    )
    w = Window.partitionBy("team_id").orderBy("game_date")
    per_day = per_day.withColumn("_prev_day", F.lag("game_date").over(w))
    joined = tg.join(per_day, ["team_id", "game_date"])
    is_first = F.struct("seq", "game_id") == F.col("_first")
    prev = F.when(is_first, F.col("_prev_day")).otherwise(F.col("game_date"))
    rest = F.datediff("game_date", "prev_game_date")
    return joined.select(
        "team_id", "game_id", "game_date", prev.alias("prev_game_date")
    ).select(
        "team_id", "game_id", "game_date", "prev_game_date",
        rest.cast("int").alias("rest_days"),
        F.coalesce(rest == 1, F.lit(False)).alias("back_to_back"),
    )


def team_rest_days(spark: SparkSession, folder: str) -> DataFrame:
    return team_rest_days_of(_schedule(spark, folder))


TEAM_REST_DAYS_SQL = """
WITH g AS (SELECT DISTINCT gameId, gameSequence, CAST(substr(gameDateEst, 1, 10) AS DATE) d,
                  homeTeam_teamId h, awayTeam_teamId a FROM game_schedule),
tg AS (SELECT h team_id, gameId game_id, d game_date, gameSequence seq FROM g
       UNION ALL SELECT a, gameId, d, gameSequence FROM g),
o AS (SELECT *, lag(game_date) OVER (PARTITION BY team_id ORDER BY game_date, seq, game_id)
             AS prev_game_date FROM tg)
SELECT team_id, game_id, game_date, prev_game_date,
       CAST(date_diff('day', prev_game_date, game_date) AS INTEGER) rest_days,
       coalesce(date_diff('day', prev_game_date, game_date) = 1, FALSE) back_to_back
FROM o
"""


# ------------------------------------------------------------------------ pace

def team_pace_of(t) -> DataFrame:
    """Possessions and offensive/defensive ratings of each team in each game.

    The opponent is the game's other team row; the window is per game, which
    holds two rows.
    """
    s = t["fact_team_game_stats"]
    poss = (F.col("field_goals_attempted") + 0.44 * F.col("free_throws_attempted")
            - F.col("rebounds_offensive") + F.col("turnovers"))
    w = Window.partitionBy("game_id")
    with_opp = s.select(
        "game_id", "team_id", "points", poss.alias("possessions"),
        F.count(F.lit(1)).over(w).alias("_n"), F.sum("points").over(w).alias("_sum"),
    )
    opp = F.when(F.col("_n") == 2, F.col("_sum") - F.col("points"))
    ok = F.col("possessions") > 0
    return with_opp.select(
        "game_id", "team_id", F.col("possessions").cast("double"),
        F.when(ok, 100 * F.col("points") / F.col("possessions")).alias("offensive_rating"),
        F.when(ok, 100 * opp / F.col("possessions")).alias("defensive_rating"),
    )


def team_pace(spark: SparkSession, folder: str) -> DataFrame:
    return team_pace_of(warehouse(spark, folder))


# --------------------------------------------------------------- four factors

def team_four_factors_of(t) -> DataFrame:
    """The four factors of each team in each game.

    efg_pct = (FGM + 0.5 * 3PM) / FGA; tov_pct = turnovers / (FGA + 0.44 * FTA
    + turnovers); orb_pct = offensive rebounds / (offensive rebounds + the
    opponent's defensive rebounds); ft_rate = FTM / FGA.  Each is null when its
    denominator is 0 or the opponent row is missing (a game needs exactly two
    team rows).  The opponent comes from a window over the game's rows.
    """
    s = t["fact_team_game_stats"]
    w = Window.partitionBy("game_id")
    opp_dreb = F.when(F.count(F.lit(1)).over(w) == 2,
                      F.sum("rebounds_defensive").over(w) - F.col("rebounds_defensive"))
    x = s.select("game_id", "team_id", "field_goals_made", "field_goals_attempted",
                 "three_pointers_made", "free_throws_made", "free_throws_attempted",
                 "turnovers", "rebounds_offensive", opp_dreb.alias("opp_dreb"))
    fga, fta = F.col("field_goals_attempted"), F.col("free_throws_attempted")
    tov_den = fga + 0.44 * fta + F.col("turnovers")
    orb_den = F.col("rebounds_offensive") + F.col("opp_dreb")
    return x.select(
        "game_id", "team_id",
        F.when(fga != 0, (F.col("field_goals_made") + 0.5 * F.col("three_pointers_made")) / fga).alias("efg_pct"),
        F.when(tov_den != 0, F.col("turnovers") / tov_den).alias("tov_pct"),
        F.when(orb_den != 0, F.col("rebounds_offensive") / orb_den).alias("orb_pct"),
        F.when(fga != 0, F.col("free_throws_made") / fga).alias("ft_rate"),
    )


def team_four_factors(spark: SparkSession, folder: str) -> DataFrame:
    return team_four_factors_of(warehouse(spark, folder))
