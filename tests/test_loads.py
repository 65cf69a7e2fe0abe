"""Load properties on real files: idempotence, refresh equivalence, game replacement, resume."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.operators.quality import QualityGateFailed, enforce_gate
from courtline.plans import loads
from courtline.plans.warehouse import Warehouse
from courtline.sources.feeds import Feeds


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, small):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    report = loads.load_first_wins(spark, Feeds.in_folder(spark, small), wh, run_checks=False)
    return wh, {r.table_name: r for r in report.collect()}


def test_first_wins_keys_unique_and_counts(spark, loaded):
    wh, report = loaded
    for name in S.TABLE_NAMES:
        c = S.BY_NAME[name]
        t = wh.read(name)
        assert t.groupBy(*c.key).count().where(F.col("count") > 1).count() == 0, name
        r = report[name]
        assert r.rows_written == r.row_count == t.count()
        assert r.rows_built == r.rows_written + r.rows_quarantined


def test_upsert_of_same_batch_changes_nothing(spark, small, loaded):
    out = loads.idempotency_audit(spark, small, tempfile.mkdtemp(prefix="wh-"))
    assert all(r.same_count and r.same_content for r in out.collect())


def test_full_refresh_ignores_old_content(spark, small, loaded):
    wh, _ = loaded
    fresh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    loads.load_first_wins(spark, Feeds.in_folder(spark, small), fresh, run_checks=False)
    # onto a warehouse that holds other rows
    other = {n: (df.limit(1) if n != "dim_teams" else df.selectExpr("team_id + 1 team_id", *df.columns[1:])) for n, df in wh.tables().items()}
    held = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    held.commit({n: held.stage(n, df, "1") for n, df in other.items()}, "1")
    loads.load_first_wins(spark, Feeds.in_folder(spark, small), held, run_checks=False)
    for name in S.TABLE_NAMES:
        assert _same(wh.read(name), fresh.read(name)), name
        assert _same(held.read(name), fresh.read(name)), name


def test_upsert_quarantines_and_loads_the_rest(spark, small, loaded):
    clean, report = loaded
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    out = {r.table_name: r for r in loads.upsert_load(spark, Feeds.in_folder(spark, small), wh, run_checks=False).collect()}
    assert sum(r.violations for r in out.values()) > 0
    for name in S.TABLE_NAMES:
        assert out[name].rows_built == report[name].rows_built
        assert out[name].rows_written == out[name].row_count == report[name].rows_written
        assert _same(wh.read(name), clean.read(name)), name


def test_batch_that_breaks_a_contract_is_rejected(spark, loaded):
    tables = loaded[0].tables()
    batch = {n: df.withColumn(S.TYPE_OK_COL, F.lit(True)) for n, df in tables.items()}
    loads.check_batch(batch)
    batch["dim_teams"] = batch["dim_teams"].union(batch["dim_teams"])
    with pytest.raises(loads.LoadRejected):
        loads.check_batch(batch)


def test_schedule_update_replaces_only_its_games(spark, small):
    feeds = Feeds.in_folder(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    loads.load_first_wins(spark, feeds, wh, run_checks=False)
    before = wh.tables(wh.manifest_ids()[-1])
    batch = loads.update_batch(feeds, wh.read("dim_arenas"))
    scope = [r.game_id for r in batch["fact_games"].select("game_id").distinct().collect()]
    loads.apply_batch(spark, wh, batch)
    after = wh.tables()
    for name in S.GAME_FACTS:
        outside_before = before[name].where(~F.col("game_id").isin(scope))
        outside_after = after[name].where(~F.col("game_id").isin(scope))
        assert _same(outside_before, outside_after), name
    pbp_in_scope = after["fact_play_by_play"].where(F.col("game_id").isin(scope)).count()
    assert pbp_in_scope == 0
    old_ids = {r.arena_id: tuple(r)[1:] for r in before["dim_arenas"].collect()}
    new_ids = {r.arena_id: tuple(r)[1:] for r in after["dim_arenas"].collect()}
    assert all(new_ids[k] == v for k, v in old_ids.items())


def test_replacing_games_moves_only_incoming_rows(spark):
    wh, name = Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), "fact_game_leaders"

    def leaders(games, value):
        return spark.createDataFrame([(f"{g:05d}", 1, 1, "points", float(value)) for g in games], S.BY_NAME[name].struct_type())

    parts, want, files = wh.stage(name, leaders(range(300), 0), "0"), dict.fromkeys(range(300), 0), []
    for turn in range(1, 5):
        games = [turn, turn + 10, turn + 100, turn + 200, 299]
        incoming = leaders(games[:-1], turn)
        scope = leaders(games, 0).select("game_id").distinct()
        parts, removed, added = loads._replace_fact(wh, name, parts, incoming, scope, str(turn))
        assert removed.count() == (5 if turn == 1 else 4) and added.count() == 4
        want = {g: v for g, v in want.items() if g != 299} | dict.fromkeys(games[:-1], turn)
        now = wh.read(name, {name: parts})
        assert sorted((int(r.game_id), r.value) for r in now.collect()) == sorted(want.items())
        files.append(len(now.inputFiles()))
    # the rows that stay have files apart from the new ones, until those become too many
    assert files[0] == 6 and max(files) <= 9


@pytest.mark.parametrize("stop_after", [0, 3, 10])
def test_resume_after_stop_equals_one_run(spark, small, loaded, stop_after):
    wh, _ = loaded
    root = tempfile.mkdtemp(prefix="wh-")
    stopped = Warehouse(spark, root)
    if stop_after < 10:
        with pytest.raises(InterruptedError):
            loads.load_first_wins(spark, Feeds.in_folder(spark, small), stopped, run_checks=False,
                                  stop_after_tables=stop_after)
    else:
        loads.load_first_wins(spark, Feeds.in_folder(spark, small), stopped, run_checks=False)
    assert len(stopped.manifest_ids()) <= 1
    loads.resume_load(spark, small, root)
    for name in S.TABLE_NAMES:
        assert _same(wh.read(name), stopped.read(name)), name


def test_loading_by_date_equals_one_full_load(spark, small, loaded):
    whole, _ = loaded
    feeds, day = Feeds.in_folder(spark, small), dt.date(2025, 2, 1)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    loads.load_first_wins(spark, feeds.split_at(day)[0], wh, run_checks=False)
    first = wh.manifest_ids()[-1]
    report = {r.table_name: r for r in loads.load_from_date(spark, feeds, wh, day).collect()}
    before, after = wh.tables(first), wh.tables()
    later = after["fact_games"].where("game_date_id >= 20250201").select("game_id")
    assert 0 < later.count() < report["fact_games"].row_count
    for name in S.TABLE_NAMES:
        assert report[name].rows_before == before[name].count()
        assert report[name].row_count == whole.read(name).count() == after[name].count(), name
    for name in S.GAME_FACTS:
        assert _same(after[name].join(later, "game_id", "left_anti"), before[name]), name
    known = {tuple(r) for r in before["dim_arenas"].collect()}
    assert known <= {tuple(r) for r in after["dim_arenas"].collect()}
    loads.load_from_date(spark, feeds, wh, day)  # again: nothing changes
    assert all(_same(wh.read(n), after[n]) for n in S.TABLE_NAMES)


def test_gate_raises_on_error(spark):
    report = spark.createDataFrame([(1, False, "ERROR"), (2, True, "WARNING")],
                                   "check_order int, passed boolean, severity string")
    with pytest.raises(QualityGateFailed):
        enforce_gate(report)
    enforce_gate(report.where("check_order = 2"))


def test_load_all_modes_and_views(spark, small):
    from courtline.plans.pipeline import load_all, run_pipeline

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    assert wh.create_schema() is True and wh.create_schema() is False
    assert all(r.row_count == 0 for r in wh.row_counts().collect())
    with pytest.raises(ValueError):
        load_all(spark, Feeds.in_folder(spark, small), wh, mode="MERGE")
    upserted = run_pipeline(spark, small, tempfile.mkdtemp(prefix="wh-"))
    res = run_pipeline(spark, small, wh.root, mode="FULL_REFRESH")
    assert _same(upserted.row_counts, res.row_counts)
    assert _same(upserted.quality_report.drop("examples"), res.quality_report.drop("examples"))
    counts = {r.table_name: r.row_count for r in res.row_counts.collect()}
    assert counts["dim_teams"] > 0 and res.quality_report.count() == 15
    # repeated keys never reach the warehouse
    assert res.quality_report.where("check_order <= 3 and violation_count = 0").count() == 3
    wh.register_views("t_")
    assert spark.sql("SELECT count(*) AS n FROM t_dim_teams").first().n == counts["dim_teams"]
