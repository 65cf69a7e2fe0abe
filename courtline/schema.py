"""Contracts of the ten warehouse tables: columns, types, keys, NOT NULL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    is_game_fact: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        """Key columns plus declared NOT NULL columns, in column order."""
        need = set(self.key) | set(self.not_null)
        return [c for c in self.column_names if c in need]

    def struct_type(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, _TYPES[t], True) for c, t in self.columns]
        )


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append((name, typ))
    return tuple(out)


DIM_TEAMS = TableContract(
    "dim_teams",
    _cols("team_id bigint, team_name string, team_city string, team_tricode string, "
          "team_slug string, is_defunct boolean"),
    key=("team_id",),
    not_null=("team_name", "team_city", "team_tricode", "team_slug", "is_defunct"),
)

DIM_PLAYERS = TableContract(
    "dim_players",
    _cols("player_id bigint, first_name string, last_name string, player_slug string, "
          "position string, height string, weight string, birthdate date, country string, "
          "draft_year bigint, draft_round bigint, draft_number bigint, "
          "last_affiliation string, last_affiliation_type string"),
    key=("player_id",),
    not_null=("first_name", "last_name", "player_slug"),
)

DIM_ARENAS = TableContract(
    "dim_arenas",
    _cols("arena_id bigint, arena_name string, arena_city string, arena_state string"),
    key=("arena_id",),
    not_null=("arena_name", "arena_city"),
)

DIM_DATES = TableContract(
    "dim_dates",
    _cols("date_id bigint, full_date date, year bigint, month bigint, day_of_week bigint, "
          "week_number bigint, season_type string"),
    key=("date_id",),
    not_null=("full_date", "year", "month", "day_of_week", "week_number"),
)

FACT_PLAYER_ROSTER = TableContract(
    "fact_player_roster",
    _cols("player_id bigint, team_id bigint, season string, roster_status bigint, "
          "from_year bigint, to_year bigint, is_two_way boolean, is_ten_day boolean, "
          "jersey_num string, season_experience bigint"),
    key=("player_id", "team_id", "season"),
    not_null=("roster_status", "from_year", "to_year"),
)

# Scores are nullable on purpose: unplayed games have none, and the
# missing-scores check reports them as warnings.
FACT_GAMES = TableContract(
    "fact_games",
    _cols("game_id string, game_code string, game_date_id bigint, "
          "game_datetime_est timestamp_ntz, game_datetime_utc timestamp, season_type string, "
          "game_status bigint, game_status_text string, game_sequence bigint, arena_id bigint, "
          "home_team_id bigint, away_team_id bigint, home_score bigint, away_score bigint, "
          "home_wins bigint, home_losses bigint, home_seed bigint, away_wins bigint, "
          "away_losses bigint, away_seed bigint, is_neutral boolean, "
          "series_game_number string, series_text string, series_conference string, "
          "game_label string, game_subtype string"),
    key=("game_id",),
    not_null=("game_code", "game_date_id", "game_datetime_est", "game_datetime_utc",
              "season_type", "game_status", "game_status_text", "game_sequence", "arena_id",
              "home_team_id", "away_team_id", "home_wins", "home_losses", "away_wins",
              "away_losses", "is_neutral"),
    is_game_fact=True,
)

FACT_TEAM_GAME_STATS = TableContract(
    "fact_team_game_stats",
    _cols("game_id string, team_id bigint, is_home_team boolean, points bigint, "
          "field_goals_made bigint, field_goals_attempted bigint, field_goal_pct double, "
          "three_pointers_made bigint, three_pointers_attempted bigint, three_pointer_pct double, "
          "free_throws_made bigint, free_throws_attempted bigint, free_throw_pct double, "
          "rebounds_offensive bigint, rebounds_defensive bigint, rebounds_team bigint, "
          "rebounds_total bigint, assists bigint, turnovers bigint, steals bigint, blocks bigint, "
          "fouls_personal bigint, points_in_paint bigint, points_second_chance bigint, "
          "points_fast_break bigint, points_from_turnovers bigint, fouls_drawn bigint"),
    key=("game_id", "team_id"),
    not_null=("is_home_team", "points", "field_goals_made", "field_goals_attempted",
              "three_pointers_made", "three_pointers_attempted", "free_throws_made",
              "free_throws_attempted", "rebounds_offensive", "rebounds_defensive",
              "rebounds_team", "rebounds_total", "assists", "turnovers", "steals", "blocks",
              "fouls_personal", "points_in_paint", "points_second_chance", "points_fast_break",
              "points_from_turnovers", "fouls_drawn"),
    is_game_fact=True,
)

FACT_PLAYER_GAME_STATS = TableContract(
    "fact_player_game_stats",
    _cols("game_id string, player_id bigint, team_id bigint, jersey_num string, "
          "position string, starter boolean, minutes bigint, points bigint, "
          "field_goals_made bigint, field_goals_attempted bigint, three_pointers_made bigint, "
          "three_pointers_attempted bigint, free_throws_made bigint, free_throws_attempted bigint, "
          "rebounds_offensive bigint, rebounds_defensive bigint, rebounds_total bigint, "
          "assists bigint, turnovers bigint, steals bigint, blocks bigint, fouls_personal bigint, "
          "plus_minus bigint"),
    key=("game_id", "player_id"),
    not_null=("team_id", "starter"),
    is_game_fact=True,
)

FACT_PLAY_BY_PLAY = TableContract(
    "fact_play_by_play",
    _cols("game_id string, action_number bigint, order_number bigint, period bigint, "
          "clock string, time_actual timestamp, team_id bigint, player_id bigint, "
          "action_type string, sub_type string, descriptor string, qualifiers string, "
          "x_coord double, y_coord double, side string, shot_distance double, "
          "shot_result string, is_field_goal boolean, score_home bigint, score_away bigint, "
          "possession bigint, location string, description string, assist_person_id bigint, "
          "assist_total double, steal_person_id bigint, turnover_total double, "
          "rebound_total double, foul_personal_total double, foul_drawn_person_id bigint"),
    key=("game_id", "action_number"),
    not_null=("order_number", "period", "clock", "time_actual", "action_type",
              "is_field_goal", "score_home", "score_away", "possession", "location",
              "description"),
    is_game_fact=True,
)

FACT_GAME_LEADERS = TableContract(
    "fact_game_leaders",
    _cols("game_id string, team_id bigint, player_id bigint, stat_type string, value double"),
    key=("game_id", "team_id", "player_id", "stat_type"),
    not_null=("value",),
    is_game_fact=True,
)

# Dependency order: dimensions first, then facts.
TABLES: tuple[TableContract, ...] = (
    DIM_TEAMS, DIM_PLAYERS, DIM_ARENAS, DIM_DATES, FACT_PLAYER_ROSTER, FACT_GAMES,
    FACT_TEAM_GAME_STATS, FACT_PLAYER_GAME_STATS, FACT_PLAY_BY_PLAY, FACT_GAME_LEADERS,
)
BY_NAME = {t.name: t for t in TABLES}
TABLE_NAMES = [t.name for t in TABLES]
DIMENSIONS = ("dim_teams", "dim_players", "dim_arenas", "dim_dates")
GAME_FACTS = tuple(t.name for t in TABLES if t.is_game_fact)

# Hidden columns that every built table carries until it is written.
ORDER_COL = "_order"      # struct giving the row's position in the feeds
TYPE_OK_COL = "_type_ok"  # false when a non-null source value did not convert
