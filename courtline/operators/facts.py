"""Builders of the six fact tables.

Nested feeds (player arrays, leader arrays and their JSON-text variants) are
unnested with Spark generators and the variant functions, so no row ever
passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.columns import (
    sql_all,
    sql_minutes,
    sql_variant,
    all_true,
    date_from_text,
    date_key,
    instant,
    minutes_whole,
    truthy_id,
    wall_clock,
)
from courtline.operators.dimensions import ARENA_KEY
from courtline.operators.ordering import hidden, order_struct
from courtline.schema import (
    FACT_GAME_LEADERS,
    FACT_GAMES,
    FACT_PLAY_BY_PLAY,
    FACT_PLAYER_GAME_STATS,
    FACT_TEAM_GAME_STATS,
    ORDER_COL,
    TYPE_OK_COL,
)

SIDES = (("homeTeam", 0), ("awayTeam", 1))

# Team box score statistics: warehouse column <- feed statistic name.
TEAM_STATS = (
    ("points", "points"),
    ("field_goals_made", "fieldGoalsMade"),
    ("field_goals_attempted", "fieldGoalsAttempted"),
    ("field_goal_pct", "fieldGoalsPercentage"),
    ("three_pointers_made", "threePointersMade"),
    ("three_pointers_attempted", "threePointersAttempted"),
    ("three_pointer_pct", "threePointersPercentage"),
    ("free_throws_made", "freeThrowsMade"),
    ("free_throws_attempted", "freeThrowsAttempted"),
    ("free_throw_pct", "freeThrowsPercentage"),
    ("rebounds_offensive", "reboundsOffensive"),
    ("rebounds_defensive", "reboundsDefensive"),
    ("rebounds_team", "reboundsTeam"),
    ("rebounds_total", "reboundsTotal"),
    ("assists", "assists"),
    ("turnovers", "turnovers"),
    ("steals", "steals"),
    ("blocks", "blocks"),
    ("fouls_personal", "foulsPersonal"),
    ("points_in_paint", "pointsInThePaint"),
    ("points_second_chance", "pointsSecondChance"),
    ("points_fast_break", "pointsFastBreak"),
    ("points_from_turnovers", "pointsFromTurnovers"),
    ("fouls_drawn", "foulsDrawn"),
)

# Player box score statistics: warehouse column <- field of `statistics`.
PLAYER_STATS = (
    ("points", "points"),
    ("field_goals_made", "fieldGoalsMade"),
    ("field_goals_attempted", "fieldGoalsAttempted"),
    ("three_pointers_made", "threePointersMade"),
    ("three_pointers_attempted", "threePointersAttempted"),
    ("free_throws_made", "freeThrowsMade"),
    ("free_throws_attempted", "freeThrowsAttempted"),
    ("rebounds_offensive", "reboundsOffensive"),
    ("rebounds_defensive", "reboundsDefensive"),
    ("rebounds_total", "reboundsTotal"),
    ("assists", "assists"),
    ("turnovers", "turnovers"),
    ("steals", "steals"),
    ("blocks", "blocks"),
    ("fouls_personal", "foulsPersonal"),
    ("plus_minus", "plusMinusPoints"),
)

# Feed rank of the two box score shapes: native arrays load before JSON text.
NATIVE_RANK, JSON_RANK = 0, 1


def _contract_cols(contract) -> list[str]:
    return [*contract.column_names, ORDER_COL, TYPE_OK_COL]


def build_fact_player_roster(players: DataFrame) -> DataFrame:
    """Roster rows with a season; repeated rows and keys are kept."""
    return players.where(F.col("season").isNotNull()).select(
        F.col("playerId").alias("player_id"),
        F.col("teamId").alias("team_id"),
        "season",
        F.col("rosterStatus").alias("roster_status"),
        F.col("fromYear").alias("from_year"),
        F.col("toYear").alias("to_year"),
        F.col("isTwoWay").alias("is_two_way"),
        F.col("isTenDay").alias("is_ten_day"),
        F.col("jerseyNum").alias("jersey_num"),
        F.col("seasonExperience").alias("season_experience"),
        *hidden(order_struct(0)),
    )


def games_with_arena(schedule: DataFrame, arenas: DataFrame) -> DataFrame:
    """Schedule rows with the arena id of their (name, city, state), null-safe.

    The arena dimension is bounded by the number of venues, so the join is
    planned as a broadcast by the runtime size check of adaptive execution.
    """
    a = arenas.select(
        "arena_id", *[F.col(c).alias("_a_" + c) for c in ARENA_KEY]
    )
    cond = (
        F.col("arenaName").eqNullSafe(F.col("_a_arena_name"))
        & F.col("arenaCity").eqNullSafe(F.col("_a_arena_city"))
        & F.col("arenaState").eqNullSafe(F.col("_a_arena_state"))
    )
    return schedule.join(a, cond, "left")


def build_fact_games(schedule: DataFrame, arenas: DataFrame) -> DataFrame:
    """One row per schedule row that has an arena; times typed, keys derived."""
    joined = games_with_arena(schedule, arenas).where(F.col("arena_id").isNotNull())
    day, day_ok = date_from_text(F.col("gameDateEst"))
    est, est_ok = wall_clock(F.col("gameDateTimeEst"))
    utc, utc_ok = instant(F.col("gameDateTimeUTC"))
    return joined.select(
        F.col("gameId").alias("game_id"),
        F.col("gameCode").alias("game_code"),
        date_key(day).alias("game_date_id"),
        est.alias("game_datetime_est"),
        utc.alias("game_datetime_utc"),
        F.col("seasonType").alias("season_type"),
        F.col("gameStatus").alias("game_status"),
        F.col("gameStatusText").alias("game_status_text"),
        F.col("gameSequence").alias("game_sequence"),
        "arena_id",
        F.col("homeTeam_teamId").alias("home_team_id"),
        F.col("awayTeam_teamId").alias("away_team_id"),
        F.col("homeTeam_score").alias("home_score"),
        F.col("awayTeam_score").alias("away_score"),
        F.col("homeTeam_wins").alias("home_wins"),
        F.col("homeTeam_losses").alias("home_losses"),
        F.col("homeTeam_seed").alias("home_seed"),
        F.col("awayTeam_wins").alias("away_wins"),
        F.col("awayTeam_losses").alias("away_losses"),
        F.col("awayTeam_seed").alias("away_seed"),
        F.col("isNeutral").alias("is_neutral"),
        F.col("seriesGameNumber").alias("series_game_number"),
        F.col("seriesText").alias("series_text"),
        F.col("seriesConference").alias("series_conference"),
        F.col("gameLabel").alias("game_label"),
        F.col("gameSubtype").alias("game_subtype"),
        *hidden(order_struct(0), all_true([day_ok, est_ok, utc_ok])),
    ).select(*_contract_cols(FACT_GAMES))


def build_fact_team_game_stats(box: DataFrame, rank: int = NATIVE_RANK) -> DataFrame:
    """Each wide box score row becomes a home row and an away row, in one scan."""
    sides = []
    for side, side_no in SIDES:
        fields = [f"'game_id', gameId", f"'team_id', {side}_teamId",
                  f"'is_home_team', {str(side_no == 0).lower()}"]
        fields += [f"'{dst}', {side}_statistics_{src}" for dst, src in TEAM_STATS]
        fields += [f"'{ORDER_COL}', named_struct('rank', CAST({rank} AS INT), 'file', _file, "
                   f"'row', CAST(_row AS BIGINT), 'side', CAST({side_no} AS INT), 'pos', CAST(0 AS INT))",
                   f"'{TYPE_OK_COL}', true"]
        sides.append(f"named_struct({', '.join(fields)})")
    return box.selectExpr(f"inline(array({', '.join(sides)}))").select(*_contract_cols(FACT_TEAM_GAME_STATS))


def _field(struct_col: Column, struct_type: T.DataType | None, name: str, typ: str) -> Column:
    """A struct field, or a typed null when the feed's struct lacks it."""
    if isinstance(struct_type, T.StructType) and name in struct_type.fieldNames():
        return struct_col.getField(name)
    return F.lit(None).cast(typ)


def build_fact_player_game_stats(box: DataFrame, rank: int = NATIVE_RANK) -> DataFrame:
    """Unnest both sides' native player arrays; keep elements with a present id."""
    parts = []
    for side, side_no in SIDES:
        elem_type = box.schema[f"{side}_players"].dataType.elementType
        stats_type = elem_type["statistics"].dataType if "statistics" in elem_type.fieldNames() else None
        exploded = box.select(
            "gameId", F.col(f"{side}_teamId").alias("_team"), "_file", "_row",
            F.posexplode_outer(f"{side}_players").alias("_pos", "_p"),
        ).where(truthy_id(F.col("_p.personId")))
        p = F.col("_p")
        s = p.getField("statistics") if stats_type is not None else None
        starter_is_text = isinstance(elem_type["starter"].dataType, T.StringType) \
            if "starter" in elem_type.fieldNames() else False
        starter = (p.getField("starter") == "1") if starter_is_text else F.lit(False)
        minutes, minutes_ok = minutes_whole(
            _field(s, stats_type, "minutes", "string").cast("string")
        )
        parts.append(
            exploded.select(
                F.col("gameId").alias("game_id"),
                p.getField("personId").cast("bigint").alias("player_id"),
                F.col("_team").alias("team_id"),
                _field(p, elem_type, "jerseyNum", "string").cast("string").alias("jersey_num"),
                _field(p, elem_type, "position", "string").cast("string").alias("position"),
                F.coalesce(starter, F.lit(False)).alias("starter"),
                minutes.alias("minutes"),
                *[
                    _field(s, stats_type, src, "bigint").cast("bigint").alias(dst)
                    for dst, src in PLAYER_STATS
                ],
                *hidden(order_struct(rank, side_no, F.col("_pos")), minutes_ok),
            )
        )
    return parts[0].unionByName(parts[1]).select(*_contract_cols(FACT_PLAYER_GAME_STATS))


def _variant_value(v: Column, path: str, typ: str) -> tuple[Column, Column]:
    """A typed value at ``path``; ok is false when a present, non-null value did not cast."""
    raw = F.try_variant_get(v, path, "variant")
    value = F.try_variant_get(v, path, typ)
    ok = raw.isNull() | F.is_variant_null(raw) | value.isNotNull()
    return value, ok


def build_fact_player_game_stats_json(box: DataFrame, rank: int = JSON_RANK) -> DataFrame:
    """The same unnesting when player arrays arrive as JSON text, parsed leniently.

    Malformed text, JSON null and non-arrays give no rows for that side;
    non-object elements are skipped one by one.  Projections are written as
    SQL expression text so each column costs one call into Spark.
    """
    parts = []
    for side, side_no in SIDES:
        exploded = box.selectExpr(
            "gameId", f"{side}_teamId AS _team", "_file", "_row",
            f"posexplode(try_variant_get(try_parse_json({side}_players), '$', 'array<variant>')) AS (_pos, _p)",
        ).where("startswith(schema_of_variant(_p), 'OBJECT')")
        pid, pid_ok = sql_variant("_p", "$.personId", "bigint")
        exploded = exploded.where(f"coalesce({pid} <> 0, false)")
        jersey, jersey_ok = sql_variant("_p", "$.jerseyNum", "string")
        position, position_ok = sql_variant("_p", "$.position", "string")
        minutes_text, minutes_text_ok = sql_variant("_p", "$.statistics.minutes", "string")
        minutes, minutes_ok = sql_minutes(minutes_text)
        starter = ("coalesce(schema_of_variant(try_variant_get(_p, '$.starter', 'variant')) = 'STRING' "
                   "AND try_variant_get(_p, '$.starter', 'string') = '1', false)")
        cols, oks = [], [pid_ok, jersey_ok, position_ok, minutes_text_ok, minutes_ok]
        for dst, src in PLAYER_STATS:
            val, ok = sql_variant("_p", f"$.statistics.{src}", "bigint")
            cols.append(f"{val} AS {dst}")
            oks.append(ok)
        parts.append(exploded.selectExpr(
            "gameId AS game_id", f"{pid} AS player_id", "_team AS team_id",
            f"{jersey} AS jersey_num", f"{position} AS position", f"{starter} AS starter",
            f"{minutes} AS minutes", *cols,
            f"named_struct('rank', CAST({rank} AS INT), 'file', _file, 'row', CAST(_row AS BIGINT), "
            f"'side', CAST({side_no} AS INT), 'pos', CAST(_pos AS INT)) AS {ORDER_COL}",
            f"{sql_all(oks)} AS {TYPE_OK_COL}",
        ))
    return parts[0].unionByName(parts[1]).select(*_contract_cols(FACT_PLAYER_GAME_STATS))


# Play-by-play columns: warehouse name <- SQL over the feed's columns.
PBP_COLUMNS = (
    ("game_id", "gameId"), ("action_number", "actionNumber"), ("order_number", "orderNumber"),
    ("period", "period"), ("clock", "clock"),
    ("time_actual", "try_to_timestamp(timeActual)"),
    ("team_id", "CAST(teamId AS BIGINT)"), ("player_id", "CAST(personId AS BIGINT)"),
    ("action_type", "actionType"), ("sub_type", "subType"), ("descriptor", "descriptor"),
    ("qualifiers", "qualifiers"), ("x_coord", "x"), ("y_coord", "y"), ("side", "side"),
    ("shot_distance", "shotDistance"), ("shot_result", "shotResult"),
    ("is_field_goal", "isFieldGoal <> 0"),
    ("score_home", "try_cast(trim(CAST(scoreHome AS STRING)) AS BIGINT)"),
    ("score_away", "try_cast(trim(CAST(scoreAway AS STRING)) AS BIGINT)"),
    ("possession", "possession"),
    ("location", "coalesce(location, '')"), ("description", "coalesce(description, '')"),
    ("assist_person_id", "CAST(assistPersonId AS BIGINT)"), ("assist_total", "assistTotal"),
    ("steal_person_id", "CAST(stealPersonId AS BIGINT)"), ("turnover_total", "turnoverTotal"),
    ("rebound_total", "reboundTotal"), ("foul_personal_total", "foulPersonalTotal"),
    ("foul_drawn_person_id", "CAST(foulDrawnPersonId AS BIGINT)"),
)

# Source values whose conversion can fail, with the converted column.
PBP_CONVERTED = (("timeActual", "time_actual"), ("scoreHome", "score_home"), ("scoreAway", "score_away"))


def build_fact_play_by_play(pbp: DataFrame) -> DataFrame:
    """Every action row typed and renamed; nothing filtered or deduplicated."""
    ok = " AND ".join(f"({src} IS NULL OR {expr} IS NOT NULL)"
                      for src, dst in PBP_CONVERTED
                      for name, expr in PBP_COLUMNS if name == dst)
    return pbp.selectExpr(
        *[f"{expr} AS {name}" for name, expr in PBP_COLUMNS],
        f"named_struct('rank', CAST(0 AS INT), 'file', _file, 'row', CAST(_row AS BIGINT), "
        f"'side', CAST(0 AS INT), 'pos', CAST(0 AS INT)) AS {ORDER_COL}",
        f"{ok} AS {TYPE_OK_COL}",
    ).select(*_contract_cols(FACT_PLAY_BY_PLAY))


def build_fact_game_leaders(schedule: DataFrame) -> DataFrame:
    """One row per points leader with a present id; team from the element."""
    exploded = schedule.select(
        "gameId", "_file", "_row", F.posexplode("pointsLeaders").alias("_pos", "_l")
    ).where(truthy_id(F.col("_l.personId")))
    return exploded.select(
        F.col("gameId").alias("game_id"),
        F.col("_l.teamId").cast("bigint").alias("team_id"),
        F.col("_l.personId").cast("bigint").alias("player_id"),
        F.lit("points").alias("stat_type"),
        F.coalesce(F.col("_l.points").cast("double"), F.lit(0.0)).alias("value"),
        *hidden(order_struct(0, 0, F.col("_pos"))),
    ).select(*_contract_cols(FACT_GAME_LEADERS))


def build_fact_game_leaders_json(schedule: DataFrame) -> DataFrame:
    """Leaders from JSON objects holding optional homeLeaders/awayLeaders maps.

    The map key is the stat type; the team comes from the parent row.  Text
    that is not a JSON object, or a side that is not an object, gives no rows.
    """
    doc = F.try_parse_json(F.col("pointsLeaders").cast("string"))
    parts = []
    for side, side_no in SIDES:
        leaders = F.try_variant_get(doc, f"$.{side[:4]}Leaders", "map<string,variant>")
        exploded = schedule.select(
            "gameId", F.col(f"{side}_teamId").alias("_team"), "_file", "_row",
            F.posexplode(leaders).alias("_pos", "stat_type", "_v"),
        ).where(F.schema_of_variant("_v").startswith("OBJECT"))
        pid, pid_ok = _variant_value(F.col("_v"), "$.personId", "bigint")
        value, value_ok = _variant_value(F.col("_v"), "$.value", "double")
        parts.append(
            exploded.where(truthy_id(pid)).select(
                F.col("gameId").alias("game_id"),
                F.col("_team").cast("bigint").alias("team_id"),
                pid.alias("player_id"),
                "stat_type",
                F.coalesce(value, F.lit(0.0)).alias("value"),
                *hidden(order_struct(0, side_no, F.col("_pos")), all_true([pid_ok, value_ok])),
            )
        )
    return parts[0].unionByName(parts[1]).select(*_contract_cols(FACT_GAME_LEADERS))


def empty_like(spark, contract) -> DataFrame:
    """An empty table with the contract's columns and the hidden columns."""
    schema = contract.struct_type()
    order_type = T.StructType([
        T.StructField("rank", T.IntegerType()), T.StructField("file", T.StringType()),
        T.StructField("row", T.LongType()), T.StructField("side", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ])
    schema = T.StructType(schema.fields + [
        T.StructField(ORDER_COL, order_type), T.StructField(TYPE_OK_COL, T.BooleanType()),
    ])
    return spark.createDataFrame([], schema)


__all__ = [
    "build_fact_player_roster", "build_fact_games", "build_fact_team_game_stats",
    "build_fact_player_game_stats", "build_fact_player_game_stats_json",
    "build_fact_play_by_play", "build_fact_game_leaders", "build_fact_game_leaders_json",
    "games_with_arena", "empty_like",
]
