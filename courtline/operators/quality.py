"""Data-quality rules over the warehouse tables.

Each check takes the tables (a mapping of name to DataFrame) and returns its
violating rows as a DataFrame, so violations stay distributed; only the
fifteen report rows of ``quality_report`` ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]


# --------------------------------------------------------------- generic rules

def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys occurring in more than one row, with ``cnt`` (partial aggregate first)."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def orphan_keys(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Distinct values of ``child_col`` with no equal ``parent_col`` in ``parent``."""
    ids = child.select(child_col).distinct()
    return ids.join(parent.select(F.col(parent_col).alias(child_col)).distinct(),
                    child_col, "left_anti")


def rows_where(df: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    return df.where(cond).select(*cols).distinct()


# ------------------------------------------------------------ the fifteen checks

def pbp_duplicates(t: Tables) -> DataFrame:
    return repeated_keys(t["fact_play_by_play"], ["game_id", "action_number"])


def player_stats_duplicates(t: Tables) -> DataFrame:
    return repeated_keys(t["fact_player_game_stats"], ["game_id", "player_id"])


def team_stats_duplicates(t: Tables) -> DataFrame:
    return repeated_keys(t["fact_team_game_stats"], ["game_id", "team_id"])


def player_stats_player_fk(t: Tables) -> DataFrame:
    return orphan_keys(t["fact_player_game_stats"], t["dim_players"], "player_id", "player_id")


def games_team_fk(t: Tables) -> DataFrame:
    """Games whose home or away team is unknown; one row per game even if both are."""
    team_ids = t["dim_teams"].select("team_id").distinct()
    games = t["fact_games"].select("game_id", "home_team_id", "away_team_id").distinct()
    home = team_ids.select(F.col("team_id").alias("home_team_id"), F.lit(True).alias("_h"))
    away = team_ids.select(F.col("team_id").alias("away_team_id"), F.lit(True).alias("_a"))
    return (games.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
            .where(F.col("_h").isNull() | F.col("_a").isNull())
            .select("game_id", "home_team_id", "away_team_id"))


def team_stats_game_fk(t: Tables) -> DataFrame:
    return orphan_keys(t["fact_team_game_stats"], t["fact_games"], "game_id", "game_id")


def games_arena_fk(t: Tables) -> DataFrame:
    arenas = t["dim_arenas"].select("arena_id").distinct()
    return (t["fact_games"].select("game_id", "arena_id").distinct()
            .join(arenas, "arena_id", "left_anti").select("game_id", "arena_id"))


def missing_scores(t: Tables) -> DataFrame:
    g = t["fact_games"]
    return rows_where(g, F.col("home_score").isNull() | F.col("away_score").isNull(),
                      ["game_id", "home_score", "away_score"])


def negative_stats(t: Tables) -> DataFrame:
    s = t["fact_player_game_stats"]
    cond = (F.col("points") < 0) | (F.col("rebounds_total") < 0) | (F.col("assists") < 0)
    return rows_where(s, F.coalesce(cond, F.lit(False)),
                      ["game_id", "player_id", "points", "rebounds_total", "assists"])


def missing_names(t: Tables) -> DataFrame:
    p = t["dim_players"]
    cond = (F.col("first_name").isNull() | (F.col("first_name") == "")
            | F.col("last_name").isNull() | (F.col("last_name") == ""))
    return p.where(cond).select("player_id", "first_name", "last_name")


def invalid_dates(t: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Start time missing, before 2000, or more than a year past ``as_of``."""
    ref = F.localtimestamp() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    est = F.col("game_datetime_est")
    cond = (est.isNull()
            | (est < F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz"))
            | (est > ref + F.expr("INTERVAL 1 YEAR")))
    return rows_where(t["fact_games"], cond, ["game_id", "game_datetime_est"])


def team_stats_count(t: Tables) -> DataFrame:
    return (t["fact_team_game_stats"].groupBy("game_id")
            .agg(F.count(F.lit(1)).alias("team_count"))
            .where(F.col("team_count") != 2))


def score_vs_team_stats(t: Tables) -> DataFrame:
    """Schedule score against the home and away box score rows, matched by side flag.

    The result is a set of distinct tuples, so each side is made distinct
    before the joins: re-sent copies of a game's rows then add nothing, where
    pairing them all would grow with the square of the copies.
    """
    games = t["fact_games"].select("game_id", "home_score", "away_score").distinct()
    ts = t["fact_team_game_stats"]
    home = (ts.where(F.col("is_home_team"))
            .select("game_id", F.col("points").alias("home_team_points")).distinct())
    away = (ts.where(~F.col("is_home_team"))
            .select("game_id", F.col("points").alias("away_team_points")).distinct())
    flagged = (games.join(home, "game_id").join(away, "game_id")
               .where((F.col("home_score") != F.col("home_team_points"))
                      | (F.col("away_score") != F.col("away_team_points"))))
    return flagged.select("game_id", "home_score", "away_score",
                          "home_team_points", "away_team_points").distinct()


def pbp_final_score(t: Tables) -> DataFrame:
    """Highest play-by-play score per game against the final score.

    The play-by-play is aggregated to one row per game before the join.
    """
    pbp = (t["fact_play_by_play"].groupBy("game_id")
           .agg(F.max("score_home").alias("pbp_home"), F.max("score_away").alias("pbp_away")))
    games = t["fact_games"].select("game_id", "home_score", "away_score").distinct()
    flagged = (pbp.join(games, "game_id")
               .where((F.col("pbp_home") != F.col("home_score"))
                      | (F.col("pbp_away") != F.col("away_score"))))
    return flagged.select("game_id", "pbp_home", "pbp_away", "home_score", "away_score").distinct()


def player_not_on_roster(t: Tables) -> DataFrame:
    """Distinct (game, player, team) whose player was never on that team's roster."""
    roster = t["fact_player_roster"].select("player_id", "team_id").distinct()
    return (t["fact_player_game_stats"].select("game_id", "player_id", "team_id").distinct()
            .join(roster, ["player_id", "team_id"], "left_anti")
            .select("game_id", "player_id", "team_id"))


@dataclass(frozen=True)
class Check:
    order: int
    name: str
    title: str
    category: str
    key: tuple[str, ...]
    run: Callable[[Tables], DataFrame]
    warn_only: bool = False


CHECKS: tuple[Check, ...] = (
    Check(1, "dq_pbp_duplicates", "Play-by-Play Duplicates", "Duplicates",
          ("game_id", "action_number"), pbp_duplicates),
    Check(2, "dq_player_stats_duplicates", "Player Game Stats Duplicates", "Duplicates",
          ("game_id", "player_id"), player_stats_duplicates),
    Check(3, "dq_team_stats_duplicates", "Team Game Stats Duplicates", "Duplicates",
          ("game_id", "team_id"), team_stats_duplicates),
    Check(4, "dq_player_stats_player_fk", "Player Stats → Players FK", "Referential Integrity",
          ("player_id",), player_stats_player_fk),
    Check(5, "dq_games_team_fk", "Games → Teams FK", "Referential Integrity",
          ("game_id",), games_team_fk),
    Check(6, "dq_team_stats_game_fk", "Team Stats → Games FK", "Referential Integrity",
          ("game_id",), team_stats_game_fk),
    Check(7, "dq_games_arena_fk", "Games → Arenas FK", "Referential Integrity",
          ("game_id",), games_arena_fk),
    Check(8, "dq_missing_scores", "Games with Missing Scores", "Missing Data",
          ("game_id",), missing_scores, warn_only=True),
    Check(9, "dq_negative_stats", "Negative Player Stats", "Malformed Data",
          ("game_id", "player_id"), negative_stats),
    Check(10, "dq_missing_names", "Players with Missing Names", "Missing Data",
          ("player_id",), missing_names),
    Check(11, "dq_invalid_dates", "Invalid Game Dates", "Malformed Data",
          ("game_id",), invalid_dates),
    Check(12, "dq_team_stats_count", "Team Stats Count per Game", "Consistency",
          ("game_id",), team_stats_count),
    Check(13, "dq_score_vs_team_stats", "Game Score vs Team Stats", "Consistency",
          ("game_id",), score_vs_team_stats),
    Check(14, "dq_pbp_final_score", "Play-by-Play Final Score", "Consistency",
          ("game_id",), pbp_final_score, warn_only=True),
    Check(15, "dq_player_not_on_roster", "Player Stats vs Roster", "Consistency",
          ("game_id", "player_id", "team_id"), player_not_on_roster, warn_only=True),
)

ROSTER_LIST_LIMIT = 100


def _summarize(check: Check, violations: DataFrame, examples: int = 5) -> DataFrame:
    """One report row: the violation count and the first examples by key.

    The count is a global aggregate; examples come from a top-n (bounded by
    ``examples``), so nothing unbounded is gathered.
    """
    cols = violations.columns
    ordered = [F.col(c).asc_nulls_first() for c in check.key] + \
              [F.col(c).asc_nulls_first() for c in cols if c not in check.key]
    top = (violations.orderBy(*ordered).limit(examples)
           .select(F.struct(*[F.col(c) for c in check.key]).alias("_k"),
                   F.to_json(F.struct(*cols)).alias("_ex"), F.lit(0).alias("_one")))
    every = violations.select(F.lit(None).cast(top.schema["_k"].dataType).alias("_k"),
                              F.lit(None).cast("string").alias("_ex"), F.lit(1).alias("_one"))
    agg = every.unionByName(top).agg(
        F.sum("_one").alias("violation_count"),
        F.array_sort(F.collect_list(F.when(F.col("_ex").isNotNull(),
                                           F.struct("_k", "_ex")))).alias("_exs"),
    )
    n = F.coalesce(F.col("violation_count"), F.lit(0)).cast("bigint")
    passed = (n == 0) | F.lit(check.warn_only)
    severity = F.when(n == 0, "INFO").otherwise("WARNING" if check.warn_only else "ERROR")
    message = F.when(n == 0, F.lit(f"{check.title}: no violations")).otherwise(
        F.format_string(f"{check.title}: %d violation(s)", n))
    return agg.select(
        F.lit(check.order).cast("int").alias("check_order"),
        F.lit(check.title).alias("check_name"),
        F.lit(check.category).alias("category"),
        passed.alias("passed"),
        severity.alias("severity"),
        n.alias("violation_count"),
        message.alias("message"),
        F.transform("_exs", lambda e: e["_ex"]).alias("examples"),
    )


def quality_report(t: Tables, as_of: dt.datetime | None = None, parallel: int = 8) -> DataFrame:
    """The fifteen checks in order: name, category, outcome, severity, count, examples.

    A clean check passes with INFO; checks 8, 14 and 15 only warn (passed,
    WARNING); any other violation fails with ERROR.  Each check is an
    independent Spark job giving one row; up to ``parallel`` of them run at
    once from driver threads, so small checks share the cluster instead of
    queueing behind each other.  The report is the fifteen collected rows.
    """
    def run(check: Check):
        v = invalid_dates(t, as_of) if check.order == 11 else check.run(t)
        summary = _summarize(check, v)
        return summary.schema, summary.collect()[0]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(run, CHECKS))
    schema = results[0][0]
    spark = next(iter(t.values())).sparkSession
    return spark.createDataFrame([r for _, r in results], schema)


def quality_summary(report: DataFrame) -> DataFrame:
    """Totals over the report and a verdict: critical, acceptable or clean."""
    agg = report.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count_if(F.col("severity") == "WARNING").alias("warnings"),
        F.count_if(F.col("severity") == "ERROR").alias("errors"),
    )
    return agg.select(
        *[F.col(c).cast("bigint").alias(c)
          for c in ("total_checks", "passed", "failed", "warnings", "errors")],
        F.when(F.col("errors") > 0, "critical")
        .when(F.col("warnings") > 0, "acceptable").otherwise("clean").alias("verdict"),
    )


def stat_outliers(stats: DataFrame, threshold: float, names: tuple[str, ...] = ("points", "rebounds_total", "assists")) -> DataFrame:
    """One row for each value of ``names`` more than ``threshold`` standard deviations from its mean."""
    long = stats.select("game_id", "player_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("statistic"), F.col(n).alias("value")) for n in names]))).where("value is not null")
    usual = long.groupBy("statistic").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"))
    return long.join(F.broadcast(usual), "statistic").where(  # one row for each statistic
        (F.col("stddev") > 0) & (F.abs(F.col("value") - F.col("mean")) > threshold * F.col("stddev"))
    ).select("game_id", "player_id", "statistic", "value", "mean", "stddev")


#: Parent table and its key for each column that refers to one.
PARENTS = {
    "player_id": ("dim_players", "player_id"), "team_id": ("dim_teams", "team_id"), "game_id": ("fact_games", "game_id"),
    "home_team_id": ("dim_teams", "team_id"), "away_team_id": ("dim_teams", "team_id"),
    "game_date_id": ("dim_dates", "date_id"), "arena_id": ("dim_arenas", "arena_id"),
}
FOREIGN_KEYS = {
    "fact_player_roster": ("player_id", "team_id"),
    "fact_games": ("game_date_id", "arena_id", "home_team_id", "away_team_id"),
    "fact_team_game_stats": ("game_id", "team_id"),
    "fact_player_game_stats": ("game_id", "team_id", "player_id"),
    "fact_play_by_play": ("game_id", "team_id", "player_id"),
    "fact_game_leaders": ("game_id", "team_id", "player_id"),
}


def orphans(t: Tables) -> DataFrame:
    """For each foreign key, its non-null values without a parent and the rows that hold them.

    Each table is read once.  The values of all keys are counted first, so that
    a frequent value reaches the join as one row, and then meet those of all
    parents in one join.
    """
    keys = [(child, column, *PARENTS[column]) for child, columns in FOREIGN_KEYS.items() for column in columns]
    named = lambda table, **columns: F.struct(*[F.lit(v).alias(k) for k, v in columns.items()], F.col(table).cast("string").alias("value"))
    uses = [
        t[child].select(F.inline(F.array(*[named(c, child_table=child, child_column=c, parent_table=PARENTS[c][0]) for c in columns])))
        for child, columns in FOREIGN_KEYS.items()
    ]
    parents = [t[name].select(F.lit(name).alias("parent_table"), F.col(key).cast("string").alias("value")) for name, key in dict(PARENTS.values()).items()]
    counted = reduce(DataFrame.unionByName, uses).where("value is not null").groupBy("child_table", "child_column", "parent_table", "value").count()
    lost = counted.join(reduce(DataFrame.unionByName, parents), ["parent_table", "value"], "left_anti").groupBy("child_table", "child_column").agg(
        F.count("*").alias("orphan_keys"), F.sum("count").alias("orphan_rows"))
    every = lost.sparkSession.createDataFrame([k[:3] for k in keys], "child_table string, child_column string, parent_table string")
    return every.join(lost, ["child_table", "child_column"], "left").select(
        *every.columns, F.coalesce("orphan_keys", F.lit(0)).alias("orphan_keys"), F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"))


def profile(t: Tables) -> DataFrame:
    """Rows, nulls and exact number of different values of every column of every table.

    Each table is read once: its rows are turned into one row for each column,
    and equal values are counted together before they are sent anywhere.  Long
    texts count by their digest.
    """
    parts = []
    for name, df in t.items():
        texts = {c: F.col(c).cast("string") for c in df.columns}
        values = [F.struct(F.lit(c).alias("column_name"), F.when(F.octet_length(v) < 64, v).otherwise(F.sha2(v, 256)).alias("value")) for c, v in texts.items()]
        seen = df.select(F.inline(F.array(*values))).groupBy("column_name", "value").count().groupBy("column_name").agg(
            F.sum("count").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"))
        columns = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "table_name string, column_name string")
        parts.append(columns.join(seen, "column_name", "left"))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", *numbers)


def quality_gate(report: DataFrame) -> DataFrame:
    """exit_status 1 when any check failed with ERROR, else 0; warnings never block."""
    return report.agg(
        F.max(F.when(~F.col("passed") & (F.col("severity") == "ERROR"), 1).otherwise(0))
        .alias("exit_status")
    ).select(F.coalesce("exit_status", F.lit(0)).cast("int").alias("exit_status"))


class QualityGateFailed(RuntimeError):
    """Raised by a job whose quality report holds a failed ERROR check."""


def enforce_gate(report: DataFrame) -> None:
    status = quality_gate(report).collect()[0]["exit_status"]
    if status == 1:
        raise QualityGateFailed("a data-quality check failed with severity ERROR")
