"""Scans of the raw Parquet feeds.

Every scan adds ``_file`` (file name) and ``_row`` (0-based row position in
that file) from Spark's hidden ``_metadata`` column.  "First row wins" and
"latest delivery wins" rules are defined on that position, so it is captured
at the scan instead of relying on the order rows happen to arrive in.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.columns import date_from_text

FILE_COL = "_file"
ROW_COL = "_row"

# File names of the feeds inside one delivery folder.
PLAYERS_FILE = "players.parquet"
SCHEDULE_FILE = "game_schedule.parquet"
SCHEDULE_UPDATE_FILE = "schedule_update.parquet"
BOXSCORE_FILES = ("boxscore.parquet", "boxscore_text.parquet")
PBP_FILES = ("pbp.parquet",)


def _with_position(df: DataFrame, files: list[str] | None = None) -> DataFrame:
    """``df`` with each row's place in its feed, which ``files`` make up together.

    Files are told apart by name.  Where two folders of a feed hold the same
    name, their paths follow it, so that no two rows share a place.
    """
    names = [f.rsplit("/", 1)[-1] for f in files or df.inputFiles()]
    file = F.col("_metadata.file_name")
    if len(set(names)) < len(names):
        file = F.concat(file, F.lit("\t"), F.col("_metadata.file_path"))
    return df.select("*", file.alias(FILE_COL), F.col("_metadata.row_index").alias(ROW_COL))


def _read(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise


def scan_parquet_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file, or a folder of files that may disagree on column types."""
    df = _read(spark, path)
    files = df.inputFiles()
    return stack_files(spark, files) if len(files) > 1 else _with_position(df)


def existing_files(spark: SparkSession, paths: tuple[str, ...] | list[str]) -> dict[str, list[str]]:
    """The files of each of ``paths`` that exists, in the order of their names."""
    found = {}
    for path in paths:
        try:
            found[path] = sorted(_read(spark, path).inputFiles(), key=lambda p: p.rsplit("/", 1)[-1])
        except FileNotFoundError:
            continue
    return found


def list_parquet_files(spark: SparkSession, directory: str) -> list[str]:
    """Parquet files directly inside ``directory``, sorted by file name.

    Only names and sizes are listed (the binaryFile source never reads the
    content column when it is not selected).
    """
    pattern = directory.rstrip("/") + "/*.parquet"
    try:
        listing = spark.read.format("binaryFile").load(pattern).select("path")
        paths = [r.path for r in listing.collect()]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            paths = []
        else:
            raise
    return sorted(paths, key=lambda p: p.rsplit("/", 1)[-1])


def _json_text(name: str) -> Column:
    """A nested column as JSON text, null fields included."""
    return F.to_json(F.col(name), {"ignoreNullFields": "false"}).alias(name)


def _json_text_columns(df: DataFrame, names: set[str]) -> DataFrame:
    """Turn nested columns among ``names`` into JSON text."""
    nested = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))}
    return df.select(*[_json_text(c) if c in names & nested else F.col(c) for c in df.columns])


def _agreed_type(types: list[T.DataType]) -> str:
    """The type that holds the values of all ``types``: a wider number, or text."""
    if all(isinstance(t, T.IntegralType) for t in types):
        return "bigint"
    return "double" if all(isinstance(t, T.NumericType) for t in types) else "string"


def stack_files(spark: SparkSession, files: list[str], feed: list[str] | None = None) -> DataFrame:
    """Stack Parquet files by column name, nulls for absent columns.

    Files sharing a schema are read together.  Where files disagree on a
    column's type, numbers become the wider number, nested values JSON text,
    and other values text.  ``feed`` names all files of the feed, if more.
    """
    if not files:
        raise ValueError("no Parquet files to read")
    feed = feed or files
    try:
        return _with_position(spark.read.option("mergeSchema", "true").parquet(*files), feed)
    except (PySparkException, Py4JJavaError) as exc:
        if "MERG" not in str(exc).upper():  # anything but files that disagree on a type
            raise
    groups: dict[str, list[str]] = {}
    schemas: dict[str, T.StructType] = {}
    for f in files:
        schema = spark.read.parquet(f).schema
        groups.setdefault(schema.json(), []).append(f)
        schemas[schema.json()] = schema
    types: dict[str, dict[str, T.DataType]] = {}
    for schema in schemas.values():
        for fld in schema.fields:
            types.setdefault(fld.name, {})[fld.dataType.simpleString()] = fld.dataType
    agreed = {name: _agreed_type(list(ts.values())) for name, ts in types.items() if len(ts) > 1}
    parts = []
    for fs in groups.values():
        df = _json_text_columns(_with_position(spark.read.parquet(*fs), feed), set(agreed))
        parts.append(df.select(*[F.col(c).cast(agreed[c]).alias(c) if c in agreed else F.col(c) for c in df.columns]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def scan_parquet_dir(spark: SparkSession, directory: str) -> DataFrame:
    """Read every ``*.parquet`` directly inside ``directory`` (not recursive)."""
    files = list_parquet_files(spark, directory)
    if not files:
        raise ValueError(f"no Parquet file in {directory}")
    return stack_files(spark, files)


@dataclass(frozen=True)
class FeedPaths:
    """Where each raw feed lives.  Box score and play-by-play may be several files."""

    players: str
    schedule: str
    boxscore: tuple[str, ...]
    pbp: tuple[str, ...]
    schedule_update: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "FeedPaths":
        base = folder.rstrip("/")
        return cls(
            players=f"{base}/{PLAYERS_FILE}",
            schedule=f"{base}/{SCHEDULE_FILE}",
            boxscore=tuple(f"{base}/{f}" for f in BOXSCORE_FILES),
            pbp=tuple(f"{base}/{f}" for f in PBP_FILES),
            schedule_update=f"{base}/{SCHEDULE_UPDATE_FILE}",
        )


def _players_is_text(df: DataFrame) -> bool:
    return isinstance(df.schema["homeTeam_players"].dataType, T.StringType)


@dataclass
class Feeds:
    """Lazy scans of the raw feeds, each carrying ``_file`` and ``_row``.

    The box score feed arrives in two shapes: player arrays as native nested
    arrays, or as JSON text.  Files are split by that shape so each keeps its
    own schema; ``boxscore_native`` and ``boxscore_text`` hold the two.
    """

    spark: SparkSession
    paths: FeedPaths
    part: str = ""  # which games these are, if not all
    _cache: dict = field(default_factory=dict)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(spark, FeedPaths.in_folder(folder))

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def players(self) -> DataFrame:
        return self._memo("players", lambda: scan_parquet_file(self.spark, self.paths.players))

    @property
    def schedule(self) -> DataFrame:
        return self._memo("schedule", lambda: scan_parquet_file(self.spark, self.paths.schedule))

    @property
    def schedule_update(self) -> DataFrame:
        if self.paths.schedule_update is None:
            raise FileNotFoundError("no schedule update delivery configured")
        return self._memo(
            "schedule_update",
            lambda: scan_parquet_file(self.spark, self.paths.schedule_update),
        )

    def _box_groups(self) -> tuple[list[DataFrame], list[DataFrame]]:
        def build():
            found = existing_files(self.spark, self.paths.boxscore)
            if not found:
                raise FileNotFoundError(", ".join(self.paths.boxscore))
            native, text = [], []
            for files in found.values():
                df = stack_files(self.spark, files, [f for fs in found.values() for f in fs])
                (text if _players_is_text(df) else native).append(df)
            return native, text

        return self._memo("box_groups", build)

    @property
    def boxscore_native(self) -> DataFrame | None:
        native, _ = self._box_groups()
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), native) if native else None

    @property
    def boxscore_text(self) -> DataFrame | None:
        _, text = self._box_groups()
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), text) if text else None

    @property
    def pbp(self) -> DataFrame:
        """All play-by-play paths in one scan (per-schema groups only if files disagree)."""
        def build():
            if len(self.paths.pbp) == 1:
                return scan_parquet_file(self.spark, self.paths.pbp[0])
            found = existing_files(self.spark, self.paths.pbp)
            return stack_files(self.spark, [f for fs in found.values() for f in fs])

        return self._memo("pbp", build)

    def split_at(self, day: dt.date) -> tuple["Feeds", "Feeds"]:
        """The feeds of the games before ``day``, and of those from ``day`` on.

        A game's date is the one in the schedule.  Games without a schedule row
        or a readable date are in the first part.  Both parts have all players.
        """
        date, _ = date_from_text(F.col("gameDateEst"))
        later = F.broadcast(self.schedule.where(date >= F.lit(day)).select("gameId").distinct())
        native, text = self._box_groups()
        parts = []
        for how, name in (("left_anti", f"before {day}"), ("left_semi", f"from {day}")):
            cut = lambda df, how=how: df.join(later, "gameId", how)
            parts.append(Feeds(self.spark, self.paths, name, {
                "players": self.players, "schedule": cut(self.schedule), "pbp": cut(self.pbp),
                "box_groups": ([cut(df) for df in native], [cut(df) for df in text]),
            }))
        return parts[0], parts[1]


def read_sources(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Row count of every raw source: players, schedule, boxscore, pbp.

    The box score source is both of its files stacked; counts come back as one
    small DataFrame built from four distributed counts.
    """
    parts = [
        feeds.players.select(F.lit("players").alias("source")),
        feeds.schedule.select(F.lit("schedule").alias("source")),
        feeds.pbp.select(F.lit("pbp").alias("source")),
    ]
    for box in (feeds.boxscore_native, feeds.boxscore_text):
        if box is not None:
            parts.append(box.select(F.lit("boxscore").alias("source")))
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    names = spark.createDataFrame(
        [("players",), ("schedule",), ("boxscore",), ("pbp",)], "source string"
    )
    counts = stacked.groupBy("source").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, "source", "left").select(
        "source", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def scan_boxscore_feeds(spark: SparkSession, files: list[str]) -> DataFrame:
    """Stack box score files of differing schemas, keeping each row's position.

    Player arrays become JSON text; text is kept exactly as delivered.
    """
    stacked = stack_files(spark, sorted(files, key=lambda p: p.rsplit("/", 1)[-1]))
    stacked = _json_text_columns(stacked, {"homeTeam_players", "awayTeam_players"})
    return stacked.select(
        F.col("gameId").alias("game_id"),
        F.substring_index(FILE_COL, "\t", 1).alias("source_file"),
        F.col(ROW_COL).cast("bigint").alias("row_index"),
        F.col("homeTeam_players").alias("home_players_json"),
        F.col("awayTeam_players").alias("away_players_json"),
    )
