"""The star schema built from the raw feeds, and the first-wins view of it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.operators import dimensions as D
from courtline.operators import facts as X
from courtline.operators.firstwins import first_wins, public
from courtline.sources.feeds import Feeds


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class LazyTables(Mapping):
    """A read-only dict of table name -> DataFrame whose plans are built on first use.

    Building a plan costs analysis time on the Spark driver, so a query that
    reads two tables does not pay for the other eight.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def build_tables(feeds: Feeds, arenas: DataFrame | None = None,
                 leaders_from_json: bool = False, schedule: DataFrame | None = None,
                 with_box_and_pbp: bool = True) -> LazyTables:
    """The ten warehouse tables, lazily, with their hidden order and type columns.

    ``arenas`` replaces the arena dimension built from the schedule (used when
    ids must stay stable across deliveries).  ``schedule`` replaces the base
    schedule feed, e.g. by a later delivery whose leaders are JSON text.
    """
    spark = feeds.spark

    def sched() -> DataFrame:
        return schedule if schedule is not None else feeds.schedule

    def dim_arenas() -> DataFrame:
        return arenas if arenas is not None else D.build_dim_arenas(sched())

    def team_stats() -> DataFrame:
        parts = []
        if with_box_and_pbp and feeds.boxscore_native is not None:
            parts.append(X.build_fact_team_game_stats(feeds.boxscore_native, X.NATIVE_RANK))
        if with_box_and_pbp and feeds.boxscore_text is not None:
            parts.append(X.build_fact_team_game_stats(feeds.boxscore_text, X.JSON_RANK))
        return _union(parts) if parts else X.empty_like(spark, S.FACT_TEAM_GAME_STATS)

    def player_stats() -> DataFrame:
        parts = []
        if with_box_and_pbp and feeds.boxscore_native is not None:
            parts.append(X.build_fact_player_game_stats(feeds.boxscore_native, X.NATIVE_RANK))
        if with_box_and_pbp and feeds.boxscore_text is not None:
            parts.append(X.build_fact_player_game_stats_json(feeds.boxscore_text, X.JSON_RANK))
        return _union(parts) if parts else X.empty_like(spark, S.FACT_PLAYER_GAME_STATS)

    def play_by_play() -> DataFrame:
        if not with_box_and_pbp:
            return X.empty_like(spark, S.FACT_PLAY_BY_PLAY)
        return X.build_fact_play_by_play(feeds.pbp)

    def leaders() -> DataFrame:
        if leaders_from_json:
            return X.build_fact_game_leaders_json(sched())
        return X.build_fact_game_leaders(sched())

    builders = {
        "dim_teams": lambda: D.build_dim_teams(feeds.players, sched()),
        "dim_players": lambda: D.build_dim_players(feeds.players),
        "dim_arenas": dim_arenas,
        "dim_dates": lambda: D.build_dim_dates(sched()),
        "fact_player_roster": lambda: X.build_fact_player_roster(feeds.players),
        "fact_games": lambda: X.build_fact_games(sched(), dim_arenas()),
        "fact_team_game_stats": team_stats,
        "fact_player_game_stats": player_stats,
        "fact_play_by_play": play_by_play,
        "fact_game_leaders": leaders,
    }
    return LazyTables(builders)


def _lazy_map(tables: Mapping[str, DataFrame],
              fn: Callable[[str, DataFrame], DataFrame]) -> LazyTables:
    return LazyTables({name: (lambda n=name: fn(n, tables[n])) for name in tables})


def loaded_tables(feeds: Feeds) -> LazyTables:
    """What a first-wins load of the feeds puts in an empty warehouse, as lazy plans.

    Read-side analytics use this view so they need no prior write; a job
    that already holds a loaded warehouse can pass its tables instead.
    """
    built = build_tables(feeds)
    return _lazy_map(built, lambda n, df: public(first_wins(df, S.BY_NAME[n]), S.BY_NAME[n]))


def built_public(feeds: Feeds) -> LazyTables:
    """The ten built tables with only their contract columns."""
    return _lazy_map(build_tables(feeds), lambda n, df: public(df, S.BY_NAME[n]))


def star_schema_counts(spark: SparkSession, tables: Mapping[str, DataFrame],
                       parallel: int = 4) -> DataFrame:
    """Build each table in full and count its rows.

    Every column is worked out (and thrown away) while the rows are observed,
    so a value that can't be built fails the job.  The tables are independent
    jobs submitted from a few driver threads, so small ones do not wait behind
    the play-by-play; only ten numbers reach the driver.
    """
    def build(name: str) -> tuple[str, int]:
        seen = Observation()
        tables[name].observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
        return name, seen.get["n"]

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(build, S.TABLE_NAMES))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stored(tables: Mapping[str, DataFrame], folder: str, parallel: int = 4) -> dict[str, DataFrame]:
    """Write each table once under ``folder`` and read it back, for jobs that use it many times.

    The files outlive lost executors, and no later step builds a table from the
    feeds again.  The tables are written as independent jobs.
    """
    def write(name: str) -> tuple[str, DataFrame]:
        df = tables[name]
        df.write.parquet(f"{folder}/{name}")
        return name, df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return dict(pool.map(write, list(tables)))
