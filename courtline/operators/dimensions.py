"""Builders of the four dimensions: teams, players, arenas and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import date_from_text, date_key
from courtline.operators.ordering import hidden, order_struct
from courtline.schema import DIM_ARENAS, DIM_DATES, DIM_PLAYERS, DIM_TEAMS, ORDER_COL, TYPE_OK_COL

ARENA_KEY = ("arena_name", "arena_city", "arena_state")


def first_row_per_key(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Keep the whole row with the smallest ``_order`` per key.

    ``min_by`` over a struct keeps the winner's nulls (a per-column ``first``
    would fill them from other rows), and runs as a hash aggregate with a
    map-side partial step, so a hot key never gathers its rows in one task.
    """
    payload = [c for c in columns if c not in key] + [ORDER_COL, TYPE_OK_COL]
    won = df.groupBy(*key).agg(
        F.min_by(F.struct(*payload), F.col(ORDER_COL)).alias("_w")
    )
    return won.select(*key, *[F.col("_w." + c).alias(c) for c in payload]).select(
        *columns, ORDER_COL, TYPE_OK_COL
    )


def build_dim_teams(players: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per team id; roster rows first, then schedule home, then away sides."""
    from_players = players.select(
        F.col("teamId").alias("team_id"),
        F.col("teamName").alias("team_name"),
        F.col("teamCity").alias("team_city"),
        F.col("teamAbbreviation").alias("team_tricode"),
        F.replace(F.lower("teamName"), F.lit(" "), F.lit("-")).alias("team_slug"),
        F.coalesce(F.col("teamIsDefunct") != 0, F.lit(False)).alias("is_defunct"),
        *hidden(order_struct(0)),
    )
    sides = []
    for rank, side in ((1, "homeTeam"), (2, "awayTeam")):
        sides.append(
            schedule.select(
                F.col(f"{side}_teamId").alias("team_id"),
                F.col(f"{side}_teamName").alias("team_name"),
                F.col(f"{side}_teamCity").alias("team_city"),
                F.col(f"{side}_teamTricode").alias("team_tricode"),
                F.col(f"{side}_teamSlug").alias("team_slug"),
                F.lit(False).alias("is_defunct"),
                *hidden(order_struct(rank)),
            )
        )
    candidates = from_players.unionByName(sides[0]).unionByName(sides[1])
    return first_row_per_key(candidates, ["team_id"], DIM_TEAMS.column_names)


def build_dim_players(players: DataFrame) -> DataFrame:
    """One row per player id: the first roster row in file order, taken whole."""
    birthdate, birth_ok = date_from_text(F.col("birthdate"))
    rows = players.select(
        F.col("playerId").alias("player_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("playerSlug").alias("player_slug"),
        "position", "height", "weight",
        birthdate.alias("birthdate"),
        "country",
        F.col("draftYear").alias("draft_year"),
        F.col("draftRound").alias("draft_round"),
        F.col("draftNumber").alias("draft_number"),
        F.col("lastAffiliation").alias("last_affiliation"),
        F.col("lastAffiliationType").alias("last_affiliation_type"),
        *hidden(order_struct(0), birth_ok),
    )
    return first_row_per_key(rows, ["player_id"], DIM_PLAYERS.column_names)


def arena_first_seen(schedule: DataFrame) -> DataFrame:
    """Distinct (name, city, state) triples with the position of their first row.

    Grouping treats null as equal to null, so venues without a state form one
    group each, as required.
    """
    return schedule.groupBy(
        F.col("arenaName").alias("arena_name"),
        F.col("arenaCity").alias("arena_city"),
        F.col("arenaState").alias("arena_state"),
    ).agg(F.min(order_struct(0)).alias(ORDER_COL))


def build_dim_arenas(schedule: DataFrame) -> DataFrame:
    """Distinct venues numbered from 0 in order of first appearance.

    The numbering window runs over the distinct venues only (a few hundred rows
    at most), after the schedule has been reduced by a partial aggregate.
    """
    first = arena_first_seen(schedule)
    return first.select(
        (F.row_number().over(Window.orderBy(ORDER_COL)) - 1).cast("bigint").alias("arena_id"),
        *ARENA_KEY,
        ORDER_COL,
        F.lit(True).alias(TYPE_OK_COL),
    ).select(*DIM_ARENAS.column_names, ORDER_COL, TYPE_OK_COL)


def build_dim_dates(schedule: DataFrame) -> DataFrame:
    """One row per calendar date that has a game; ISO weeks, Monday = 1."""
    day, _ = date_from_text(F.col("gameDateEst"))
    days = (
        schedule.select(day.alias("full_date"), order_struct(0).alias(ORDER_COL))
        .where(F.col("full_date").isNotNull())
        .groupBy("full_date")
        .agg(F.min(ORDER_COL).alias(ORDER_COL))
    )
    return days.select(
        date_key(F.col("full_date")).alias("date_id"),
        "full_date",
        F.year("full_date").cast("bigint").alias("year"),
        F.month("full_date").cast("bigint").alias("month"),
        (F.weekday("full_date") + 1).cast("bigint").alias("day_of_week"),
        F.weekofyear("full_date").cast("bigint").alias("week_number"),
        F.lit(None).cast("string").alias("season_type"),
        ORDER_COL,
        F.lit(True).alias(TYPE_OK_COL),
    ).select(*DIM_DATES.column_names, ORDER_COL, TYPE_OK_COL)
