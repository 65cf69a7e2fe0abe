"""Load jobs: first-wins load, contract-checked upsert, full refresh, incremental
schedule updates, game-fact replacement, idempotency audit and resume.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.operators import merge as M
from courtline.operators.dimensions import build_dim_arenas, first_row_per_key
from courtline.operators.facts import build_fact_player_roster
from courtline.operators.firstwins import REASON, first_wins, judged, left_out, public
from courtline.operators.quality import quality_report
from courtline.plans.star import build_tables, stored
from courtline.plans.warehouse import BLOCK_COL, Warehouse, _all_tables, game_block, new_load_id
from courtline.session import configure, scratch_path
from courtline.sources.feeds import FILE_COL, ROW_COL, Feeds, existing_files


class LoadRejected(RuntimeError):
    """A batch broke its table contracts; nothing was written."""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _count_by_table(frames: dict[str, DataFrame], col: str) -> DataFrame:
    parts = [df.select(F.lit(n).alias("table_name")) for n, df in frames.items()]
    return _union(parts).groupBy("table_name").agg(F.count(F.lit(1)).alias(col))


def input_fingerprint(spark: SparkSession, feeds: Feeds) -> str:
    """Hash of the input files' names, sizes and modification times, and of the part of them."""
    p = feeds.paths
    paths = [p.players, p.schedule, *p.boxscore, *p.pbp, *([p.schedule_update] if p.schedule_update else [])]
    files = [f for fs in existing_files(spark, paths).values() for f in fs]
    listing = (spark.read.format("binaryFile").load(files)
               .select("path", "length", "modificationTime").collect())
    text = "|".join([feeds.part, *sorted(f"{r.path},{r.length},{r.modificationTime}" for r in listing)])
    return hashlib.sha256(text.encode()).hexdigest()


# ------------------------------------------------------------ staged commits

def _stage_marker(wh: Warehouse, load_id: str, parts: dict, fingerprint: str, base: str,
                  job: str) -> None:
    rows = [(t, b, path, fingerprint, base, job) for t, blocks in parts.items()
            for b, path in sorted(blocks.items())]
    if not rows:
        rows = [("", "", "", fingerprint, base, job)]
    (wh.spark.createDataFrame(rows, "table_name string, block string, path string, "
                                    "fingerprint string, base string, job string")
     .coalesce(1).write.mode("errorifexists").parquet(f"{wh.root}/staged/{load_id}"))


def finish_staged(wh: Warehouse, fingerprint: str, job: str) -> str | None:
    """Commit a load that staged everything but stopped before its manifest.

    Only a staged load made by the same job from the same inputs on top of the
    state that is still current is finished; others are left as they are.
    """
    staged = sorted({p.rsplit("/", 2)[-2] for p in wh._list(f"{wh.root}/staged/*/*.parquet")})
    committed = set(wh.manifest_ids())
    ids = wh.manifest_ids()
    base = ids[-1] if ids else ""
    for load_id in sorted(staged, reverse=True):
        if load_id in committed or load_id < base:
            continue
        rows = wh.spark.read.parquet(f"{wh.root}/staged/{load_id}").collect()
        if not rows or rows[0].fingerprint != fingerprint or rows[0].base != base or rows[0].job != job:
            continue
        parts: dict[str, dict[str, str]] = {n: {} for n in S.TABLE_NAMES}
        for r in rows:
            if r.table_name:
                parts[r.table_name][r.block] = r.path
        wh.commit(parts, load_id)
        return load_id
    return None


def judged_tables(spark: SparkSession, built: Mapping[str, DataFrame], names: Sequence[str] = S.TABLE_NAMES) -> dict[str, DataFrame]:
    """The built rows, written once, each with the reason it is left out for."""
    return stored({n: judged(built[n], S.BY_NAME[n]) for n in names}, scratch_path(spark, "batch"))


def loaded_rows(rows: Mapping[str, DataFrame], name: str) -> DataFrame:
    return public(rows[name].where(F.col(REASON).isNull()), S.BY_NAME[name])


def _quarantined(rows: Mapping[str, DataFrame]) -> DataFrame:
    return _union([left_out(df, S.BY_NAME[n]) for n, df in rows.items()])


# -------------------------------------------------------------- first wins

def load_first_wins(spark: SparkSession, feeds: Feeds, wh: Warehouse, run_checks: bool = True,
                    stop_after_tables: int | None = None) -> DataFrame:
    """Load the feeds although keys repeat: first row per key, the rest quarantined.

    Every table is replaced (the result does not depend on what the warehouse
    held).  All tables and the quarantine are staged before the manifest is
    written.  ``stop_after_tables`` stops the run after staging that many
    tables, as a crash would (used to exercise resuming).
    """
    configure(spark)
    fingerprint = input_fingerprint(spark, feeds)
    finished = finish_staged(wh, fingerprint, "first_wins")
    if finished is None:
        base = (wh.manifest_ids() or [""])[-1]
        load_id = new_load_id()
        names = S.TABLE_NAMES[:stop_after_tables]
        rows = judged_tables(spark, build_tables(feeds), names)

        def stage(name: str) -> dict[str, str]:
            return wh.stage(name, loaded_rows(rows, name), load_id)

        def checks() -> None:
            if run_checks and stop_after_tables is None:
                quality_report({n: public(rows[n], S.BY_NAME[n]) for n in names}).coalesce(1).write.parquet(f"{wh.root}/reports/v={load_id}")

        # Independent Spark jobs from a few threads, so that small tables run beside the large ones.
        with ThreadPoolExecutor(max_workers=6) as pool:
            report = pool.submit(checks)
            parts = {n: pool.submit(stage, n) for n in names}
            if stop_after_tables is None:
                pool.submit(wh.write_quarantine, _quarantined(rows), load_id).result()
            parts = {n: staged.result() for n, staged in parts.items()}
            report.result()
        if stop_after_tables is not None:
            raise InterruptedError(f"load stopped after staging {len(names)} tables")
        _stage_marker(wh, load_id, parts, fingerprint, base, "first_wins")
        wh.commit(parts, load_id)
        finished = load_id
    q = spark.read.parquet(f"{wh.root}/quarantine/v={finished}")
    q_counts = q.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    written = wh.row_counts(finished).withColumnRenamed("row_count", "rows_written")
    rep = written.join(q_counts, "table_name", "left").select(
        "table_name", "rows_written", F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"))
    rep = rep.select("table_name", (F.col("rows_written") + F.col("rows_quarantined")).alias("rows_built"),
                     "rows_quarantined", "rows_written", F.col("rows_written").alias("row_count"))
    return _all_tables(spark, rep, {"rows_built": 0, "rows_quarantined": 0, "rows_written": 0,
                                    "row_count": 0})


def _fresh(spark: SparkSession, name: str, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_path(spark, name))


def warehouse_load_first_wins(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return load_first_wins(spark, Feeds.in_folder(spark, folder), _fresh(spark, "warehouse", root))


def table_row_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows per table of a warehouse after a first-wins load of the feeds."""
    wh = _fresh(spark, "warehouse", root)
    load_first_wins(spark, Feeds.in_folder(spark, folder), wh, run_checks=False)
    return wh.row_counts()


def warehouse_full_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace every table with the batch, whatever the warehouse held before."""
    wh = _fresh(spark, "warehouse", root)
    rep = load_first_wins(spark, Feeds.in_folder(spark, folder), wh)
    return rep.select("table_name", "row_count")


# --------------------------------------------------------- block replacement

def _replace_fact(wh: Warehouse, name: str, current_parts: dict[str, str], incoming: DataFrame,
                  scope: DataFrame, load_id: str) -> tuple[dict[str, str], DataFrame, DataFrame]:
    """Replace the scope games' rows of one game fact, rewriting only touched blocks.

    Current rows are written again by the tasks that read them, and only incoming
    rows are brought together by block.  That leaves a block in one file more, so
    blocks in more than two files on average are gathered again as a whole.
    Returns the new block -> folder map and the removed and added rows.
    """
    contract = S.BY_NAME[name]
    touched = (scope.select(game_block("game_id").alias(BLOCK_COL))
               .unionByName(incoming.select(game_block("game_id").alias(BLOCK_COL))).distinct())
    touched_blocks = {r[BLOCK_COL] for r in touched.collect()}
    old = [p for b, p in current_parts.items() if b in touched_blocks]
    current = (wh.spark.read.schema(contract.struct_type()).parquet(*old).select(*contract.column_names)
               if old else wh.spark.createDataFrame([], contract.struct_type()))
    change = M.replace_games(current, incoming.select(*contract.column_names), scope)
    scattered = len(current.inputFiles()) > 2 * len(old)
    moved, kept = (change.table, None) if scattered else (change.added, change.kept)
    written = wh.stage(name, moved, load_id, kept) if touched_blocks else {}
    parts = {b: p for b, p in current_parts.items() if b not in touched_blocks}
    parts.update(written)
    return parts, change.removed, change.added


def apply_batch(spark: SparkSession, wh: Warehouse, incoming: dict[str, DataFrame],
                scope_by_table: bool = True) -> DataFrame:
    """Upsert dimensions and roster by key; replace the game facts of incoming games.

    The scope is the incoming fact_games ids; with ``scope_by_table`` each
    fact table also adds its own incoming game ids, so child rows of games
    missing from the schedule are replaced rather than appended twice.
    Returns per table: deleted, inserted and row_count after the commit.
    """
    load_id = new_load_id()
    cur_parts = wh.parts()
    current = {n: wh.read(n, cur_parts) for n in S.TABLE_NAMES}
    games_scope = incoming["fact_games"].select("game_id").distinct()

    def merge(name: str):
        contract = S.BY_NAME[name]
        inc = incoming[name].select(*contract.column_names)
        if contract.is_game_fact:
            scope = games_scope
            if scope_by_table and name != "fact_games":
                scope = scope.unionByName(inc.select("game_id")).distinct()
            return _replace_fact(wh, name, cur_parts[name], inc, scope, load_id)
        change = M.replace_by_key(current[name], inc, list(contract.key))
        return wh.stage(name, change.table, load_id), change.removed, change.added

    # Tables are merged and staged as independent jobs from a few driver threads.
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = dict(zip(S.TABLE_NAMES, pool.map(merge, S.TABLE_NAMES)))
    parts = {n: r[0] for n, r in results.items()}
    removed = {n: r[1] for n, r in results.items()}
    added = {n: r[2] for n, r in results.items()}
    wh.commit(parts, load_id)
    d = _count_by_table(removed, "deleted")
    i = _count_by_table(added, "inserted")
    rc = wh.row_counts(load_id)
    rep = rc.join(d, "table_name", "left").join(i, "table_name", "left")
    return _all_tables(spark, rep, {"deleted": 0, "inserted": 0, "row_count": 0})


def first_wins_batch(built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {n: public(first_wins(df, S.BY_NAME[n]), S.BY_NAME[n]) for n, df in built.items()}


# ---------------------------------------------------------------- upsert load

def contract_report(built: dict[str, DataFrame]) -> DataFrame:
    """30 rows: violations per table and rule (primary_key, not_null, type)."""
    return _union([M.contract_violations(built[n], S.BY_NAME[n]) for n in S.TABLE_NAMES])


def enforce_contract(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return contract_report(build_tables(Feeds.in_folder(spark, folder)))


def check_batch(batch: dict[str, DataFrame]) -> None:
    """Reject a batch of which a table breaks its contract."""
    total = contract_report(batch).agg(F.sum("violations")).first()[0] or 0
    if total:
        raise LoadRejected(f"batch rejected: {total} contract violation(s)")


def upsert_load(spark: SparkSession, feeds: Feeds, wh: Warehouse, run_checks: bool = True) -> DataFrame:
    """Upsert the feeds: quarantine what breaks the row rules, check the rest, then merge it.

    Nothing is written to the warehouse but the quarantine until every contract
    holds.  Arenas that the warehouse knows keep their ids.
    """
    configure(spark)
    rows = judged_tables(spark, delivery_tables(feeds, wh.read("dim_arenas"), feeds.schedule))
    clean = {n: df.where(F.col(REASON).isNull()) for n, df in rows.items()}
    counts = _union([df.select(F.lit(n).alias("table_name"), REASON) for n, df in rows.items()]).groupBy("table_name").agg(
        F.count("*").alias("rows_built"), F.count_if(F.col(REASON).isNull()).alias("rows_written"))
    told = contract_report(rows).groupBy("table_name").agg(F.sum("violations").alias("violations")).join(counts, "table_name", "left")
    with ThreadPoolExecutor(max_workers=2) as pool:
        found = pool.submit(told.collect)
        check_batch(clean)
    wh.write_quarantine(_quarantined(rows), new_load_id())
    apply_batch(spark, wh, {n: loaded_rows(rows, n) for n in S.TABLE_NAMES})
    if run_checks:
        quality_report(wh.tables()).coalesce(1).write.parquet(f"{wh.root}/reports/v={new_load_id()}")
    told = spark.createDataFrame(found.result(), told.schema)
    return _all_tables(spark, wh.row_counts().join(told, "table_name", "left"),
                       {"rows_built": 0, "violations": 0, "rows_written": 0, "row_count": 0})


def load_from_date(spark: SparkSession, feeds: Feeds, wh: Warehouse, day: dt.date) -> DataFrame:
    """Add the games from ``day`` on to a warehouse that holds the earlier ones.

    Dimensions and roster are upserted, and only the facts of those games are
    replaced.  Returns each table's rows before and after.
    """
    before = wh.row_counts().withColumnRenamed("row_count", "rows_before").collect()
    upsert_load(spark, feeds.split_at(day)[1], wh, run_checks=False)
    known = spark.createDataFrame(before, "table_name string, rows_before long")
    return _all_tables(spark, wh.row_counts().join(known, "table_name"), {"rows_before": 0, "row_count": 0})


def warehouse_upsert_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return upsert_load(spark, Feeds.in_folder(spark, folder), _fresh(spark, "warehouse", root))


# ------------------------------------------------------- schedule deliveries

def delivery_arenas(current_arenas: DataFrame, delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all arenas with stable ids, the arenas named by the delivery) for a later schedule."""
    stable = M.stable_arena_ids(current_arenas, delivery)
    named = delivery.select(F.col("arenaName").alias("n"), F.col("arenaCity").alias("c"),
                            F.col("arenaState").alias("s")).distinct()
    cond = (F.col("arena_name").eqNullSafe(F.col("n")) & F.col("arena_city").eqNullSafe(F.col("c"))
            & F.col("arena_state").eqNullSafe(F.col("s")))
    in_delivery = stable.join(named, cond, "left_semi")
    return stable, in_delivery


def stable_arena_ids(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    feeds = Feeds.in_folder(spark, folder)
    stable = M.stable_arena_ids(build_dim_arenas(feeds.schedule), feeds.schedule_update)
    return stable.select("arena_id", "arena_name", "arena_city", "arena_state", "is_new")


def delivery_tables(feeds: Feeds, current_arenas: DataFrame, schedule: DataFrame, **options) -> dict[str, DataFrame]:
    """The ten built tables of a delivery, whose arenas keep the ids of ``current_arenas``."""
    stable, named = delivery_arenas(current_arenas, schedule)
    built = dict(build_tables(feeds, arenas=stable, schedule=schedule, **options))
    # Ids are unique in the delivery's arenas; order them by id so every row has
    # a position (min_by ignores rows whose ordering value is null).
    position = F.struct(F.lit(0).alias("rank"), F.lit("").alias("file"),
                        F.col("arena_id").alias("row"), F.lit(0).alias("side"), F.lit(0).alias("pos"))
    built["dim_arenas"] = named.drop("is_new").withColumn(S.ORDER_COL, position) \
        .withColumn(S.TYPE_OK_COL, F.lit(True))
    return built


def update_batch(feeds: Feeds, current_arenas: DataFrame) -> dict[str, DataFrame]:
    """The ten tables of a later schedule delivery under first-wins rules.

    No box score or play-by-play rows; leaders from the JSON text; arena ids
    stable against ``current_arenas``.
    """
    return first_wins_batch(delivery_tables(feeds, current_arenas, feeds.schedule_update, leaders_from_json=True, with_box_and_pbp=False))


def incremental_schedule_update(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply a later schedule delivery to a warehouse loaded from the base feeds."""
    feeds = Feeds.in_folder(spark, folder)
    wh = _fresh(spark, "warehouse", root)
    load_first_wins(spark, feeds, wh, run_checks=False)
    current_arenas = wh.read("dim_arenas")
    return apply_batch(spark, wh, update_batch(feeds, current_arenas))


def replace_game_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the facts of the delivery's games in the five game facts."""
    feeds = Feeds.in_folder(spark, folder)
    wh = _fresh(spark, "warehouse", root)
    load_first_wins(spark, feeds, wh, run_checks=False)
    batch = update_batch(feeds, wh.read("dim_arenas"))
    cur_parts = wh.parts()
    load_id = new_load_id()
    scope = batch["fact_games"].select("game_id").distinct()
    parts = {n: dict(cur_parts[n]) for n in S.TABLE_NAMES}
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = dict(zip(S.GAME_FACTS, pool.map(
            lambda n: _replace_fact(wh, n, cur_parts[n], batch[n], scope, load_id), S.GAME_FACTS)))
    removed, added = {}, {}
    for name, (p, r, a) in results.items():
        parts[name], removed[name], added[name] = p, r, a
    wh.commit(parts, load_id)
    rep = (wh.row_counts(load_id).join(_count_by_table(removed, "deleted"), "table_name", "left")
           .join(_count_by_table(added, "inserted"), "table_name", "left")
           .where(F.col("table_name").isin(*S.GAME_FACTS)))
    return rep.select("table_name", F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"),
                      F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                      F.col("row_count").cast("bigint"))


def upsert_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge each dimension of a later delivery into the current one; write the result."""
    configure(spark)
    feeds = Feeds.in_folder(spark, folder)
    current = build_tables(feeds)
    cur_arenas = public(current["dim_arenas"], S.DIM_ARENAS)
    stable, named = delivery_arenas(cur_arenas, feeds.schedule_update)
    incoming = build_tables(feeds, arenas=stable, schedule=feeds.schedule_update,
                            with_box_and_pbp=False)
    out_root = root or scratch_path(spark, "dimensions")
    rows = []
    for name in S.DIMENSIONS:
        c = S.BY_NAME[name]
        cur = public(current[name], c)
        inc = named.select(*c.column_names) if name == "dim_arenas" else public(incoming[name], c)
        change = M.replace_by_key(cur, inc, list(c.key))
        change.table.write.mode("errorifexists").parquet(f"{out_root}/{name}")
        merged = spark.read.parquet(f"{out_root}/{name}")
        counts = M.key_counts(cur, inc, list(c.key))
        rows.append(counts.select(F.lit(name).alias("table_name"), "updated", "inserted")
                    .join(merged.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                          .withColumn("table_name", F.lit(name)), "table_name"))
    return _union(rows)


def upsert_roster(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the later half of the roster feed into a roster built from the first half."""
    configure(spark)
    players = Feeds.in_folder(spark, folder).players
    # A row's place in the whole feed: rows of earlier files, then its place in its own.
    files = players.groupBy(FILE_COL).count().selectExpr(FILE_COL, f"sum(count) over (order by {FILE_COL}) - count _before")
    players = players.join(files, FILE_COL).withColumn("_place", F.col("_before") + F.col(ROW_COL))
    half = players.count() // 2
    c = S.FACT_PLAYER_ROSTER
    key = list(c.key)

    def roster(rows: DataFrame) -> DataFrame:
        return public(first_row_per_key(build_fact_player_roster(rows), key, c.column_names), c)

    cur = roster(players.where(F.col("_place") < half))
    inc = roster(players.where(F.col("_place") >= half))
    change = M.replace_by_key(cur, inc, key)
    path = f"{root or scratch_path(spark, 'roster')}/fact_player_roster"
    change.table.write.mode("errorifexists").parquet(path)
    merged_rows = spark.read.parquet(path).count()
    return M.key_counts(cur, inc, key).select(
        "updated", "inserted", F.lit(merged_rows).cast("bigint").alias("row_count"))


# --------------------------------------------------------------- audit, resume

def idempotency_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load, then upsert the same batch again, and compare every table."""
    feeds = Feeds.in_folder(spark, folder)
    wh = _fresh(spark, "warehouse", root)
    load_first_wins(spark, feeds, wh, run_checks=False)
    first_id = wh.manifest_ids()[-1]
    upsert_load(spark, feeds, wh, run_checks=False)
    second_id = wh.manifest_ids()[-1]
    first, second = (_union([M.content_digest(df, n) for n, df in wh.tables(i).items()]) for i in (first_id, second_id))
    both = first.withColumnsRenamed({"rows": "first_count", "digest": "_first"}).join(
        second.withColumnsRenamed({"rows": "second_count", "digest": "_second"}), "table_name")
    return both.select("table_name", "first_count", "second_count",
                       (F.col("first_count") == F.col("second_count")).alias("same_count"),
                       ((F.col("first_count") == F.col("second_count")) & (F.col("_first") == F.col("_second"))).alias("same_content"))


def resume_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Rerun the first-wins load on a warehouse left by a stopped run; report row counts."""
    wh = Warehouse(spark, root)
    load_first_wins(spark, Feeds.in_folder(spark, folder), wh, run_checks=False)
    return wh.row_counts()
