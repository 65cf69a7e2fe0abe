"""The warehouse on plain Parquet, and the load jobs that write it.

Layout under the warehouse root::

    <table>/v=<load id>/...                       one folder per written version
    <game fact>/v=<load id>/game_block=<b>/...    game facts, by block of game ids
    quarantine/v=<load id>/...                    rows a load left out, with reason
    staged/<load id>/                             what a load staged, before its commit
    manifests/<load id>/                          which folders make up each table

A load stages every changed table as new folders, then commits by writing
one manifest (a small Parquet dataset listing table -> folders).  Until the
manifest exists readers see the previous state, so no reader ever sees a
half-written table or a mix of old and new tables.  A load stopped after
staging is finished from its staged folders by writing the manifest; one
stopped earlier simply runs again.  Game facts are stored in blocks of
game ids, so replacing the facts of a few games rewrites only their blocks
and the new manifest points at the untouched blocks of the previous one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schema as S

MANIFESTS = "manifests"
BLOCK_COL = "game_block"


def game_block(game_id: str = "game_id") -> "F.Column":
    """Block of a game id: the id without its last two digits (100 games a block).

    A rescheduled game keeps its id and therefore its block.
    """
    return F.expr(f"CASE WHEN length({game_id}) > 2 THEN substring({game_id}, 1, length({game_id}) - 2) "
                  f"ELSE '' END")


def new_load_id() -> str:
    """Sortable by time, unique across concurrent writers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    # ------------------------------------------------------------ reading
    def _list(self, pattern: str) -> list[str]:
        try:
            rows = self.spark.read.format("binaryFile").load(pattern).select("path").collect()
        except AnalysisException:
            return []
        return sorted(r.path for r in rows)

    def manifest_ids(self) -> list[str]:
        """Load ids of committed manifests, oldest first."""
        paths = self._list(f"{self.root}/{MANIFESTS}/*/*.parquet")
        return sorted({p.rstrip("/").split("/")[-2] for p in paths})

    def manifest(self, load_id: str | None = None) -> DataFrame | None:
        """Rows (table_name, block, path) of a committed manifest; the latest by default."""
        ids = self.manifest_ids()
        if load_id is None:
            if not ids:
                return None
            load_id = ids[-1]
        return self.spark.read.parquet(f"{self.root}/{MANIFESTS}/{load_id}")

    def parts(self, load_id: str | None = None) -> dict[str, dict[str, str]]:
        """table -> block -> folder, for a committed state (bounded by tables x blocks)."""
        m = self.manifest(load_id)
        out: dict[str, dict[str, str]] = {n: {} for n in S.TABLE_NAMES}
        if m is None:
            return out
        for r in m.where(F.col("path") != "").collect():
            out.setdefault(r.table_name, {})[r.block] = r.path
        return out

    def read(self, name: str, parts: dict[str, dict[str, str]] | None = None) -> DataFrame:
        contract = S.BY_NAME[name]
        folders = sorted((parts if parts is not None else self.parts())[name].values())
        if not folders:
            return self.spark.createDataFrame([], contract.struct_type())
        return self.spark.read.schema(contract.struct_type()).parquet(*folders).select(
            *contract.column_names)

    def tables(self, load_id: str | None = None) -> dict[str, DataFrame]:
        parts = self.parts(load_id)
        return {n: self.read(n, parts) for n in S.TABLE_NAMES}

    # ------------------------------------------------------------ writing
    def stage(self, name: str, df: DataFrame, load_id: str, kept: DataFrame | None = None) -> dict[str, str]:
        """Write one table version; returns block -> folder of what was written.

        Game facts are written partitioned by block and sorted within each
        file by game, so a reader of one game touches few row groups.  The rows
        of a block in ``df`` become one file, written by one task, and there are
        as many tasks as blocks.  ``kept`` are rows read from this table's own
        blocks: they lie together already, so they are written by the tasks
        that read them.
        """
        contract = S.BY_NAME[name]
        base = f"{self.root}/{name}/v={load_id}"
        df = df.select(*contract.column_names)
        if contract.is_game_fact:
            sort = [c for c in ("game_id", "action_number", "player_id", "team_id") if c in df.columns]
            rows = df.withColumn(BLOCK_COL, game_block("game_id")).repartition(BLOCK_COL)
            if kept is not None:
                rows = rows.unionByName(kept.select(*df.columns, game_block("game_id").alias(BLOCK_COL)))
            (rows.sortWithinPartitions(BLOCK_COL, *sort)
             .write.mode("errorifexists").partitionBy(BLOCK_COL).parquet(base))
            blocks = self._list(f"{base}/{BLOCK_COL}=*/*.parquet")
            found = sorted({p.rsplit("/", 2)[-2].split("=", 1)[1] for p in blocks})
            return {b: f"{base}/{BLOCK_COL}={b}" for b in found}
        df.write.mode("errorifexists").parquet(base)
        return {"": base}

    def commit(self, parts: dict[str, dict[str, str]], load_id: str) -> None:
        """Write the manifest: the single step that makes a load visible."""
        rows = [("", "", "")]  # marker row: a manifest of ten empty tables still has a file
        rows += [(t, b, p) for t in S.TABLE_NAMES for b, p in sorted(parts.get(t, {}).items())]
        m = self.spark.createDataFrame(rows, "table_name string, block string, path string")
        m.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{MANIFESTS}/{load_id}")

    def write_quarantine(self, df: DataFrame, load_id: str) -> str:
        path = f"{self.root}/quarantine/v={load_id}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def create_missing(self) -> list[str]:
        """Create each missing table, empty and with its declared columns; returns their names."""
        parts, load_id = self.parts(), new_load_id()
        missing = [n for n in S.TABLE_NAMES if not parts[n]]
        for name in missing:
            path = f"{self.root}/{name}/v={load_id}"
            self.spark.createDataFrame([], S.BY_NAME[name].struct_type()).write.parquet(path)
            parts[name] = {"": path}
        if missing:
            self.commit(parts, load_id)
        return missing

    def create_schema(self) -> bool:
        """Make every missing table exist, empty; True when it created one."""
        return bool(self.create_missing())

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the current tables as temporary views for ``spark.sql``."""
        names = []
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def row_counts(self, load_id: str | None = None) -> DataFrame:
        """Rows in each of the ten tables, all ten always listed (empty gives 0)."""
        parts = self.parts(load_id)
        out = None
        for name in S.TABLE_NAMES:
            c = self.read(name, parts).select(F.lit(name).alias("table_name"))
            out = c if out is None else out.unionByName(c)
        counts = out.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
        return _all_tables(self.spark, counts, {"row_count": 0})


def _all_tables(spark: SparkSession, df: DataFrame, defaults: dict) -> DataFrame:
    """Left-join per-table results onto the ten table names, in warehouse order."""
    names = spark.createDataFrame([(n, i) for i, n in enumerate(S.TABLE_NAMES)],
                                  "table_name string, _i int")
    j = names.join(df, "table_name", "left")
    cols = ["table_name"] + [
        F.coalesce(F.col(c), F.lit(v)).cast("bigint").alias(c) if v is not None else F.col(c)
        for c, v in defaults.items()
    ]
    return j.orderBy("_i").select(*cols)
