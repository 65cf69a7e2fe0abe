import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtline.sources import feeds


def _folder():
    d = tempfile.mkdtemp(prefix="feeds-")
    pq.write_table(pa.table({"gameId": ["b1", "b2"], "x": [1, 2]}), os.path.join(d, "b.parquet"))
    pq.write_table(pa.table({"gameId": ["a1"], "x": [3], "extra": ["e"]}), os.path.join(d, "a.parquet"))
    with open(os.path.join(d, "notes.txt"), "w") as fh:
        fh.write("not a feed")
    os.mkdir(os.path.join(d, "sub"))
    pq.write_table(pa.table({"gameId": ["s1"], "x": [9]}), os.path.join(d, "sub", "c.parquet"))
    return d


def test_directory_stacks_by_name_in_file_order(spark):
    df = feeds.scan_parquet_dir(spark, _folder())
    got = [(r.gameId, r.x, r.extra, r._file, r._row) for r in df.orderBy("_file", "_row").collect()]
    assert got == [("a1", 3, "e", "a.parquet", 0), ("b1", 1, None, "b.parquet", 0),
                   ("b2", 2, None, "b.parquet", 1)]


def test_missing_path_and_empty_directory(spark):
    with pytest.raises(FileNotFoundError):
        feeds.scan_parquet_file(spark, "/nonexistent/players.parquet")
    with pytest.raises(ValueError):
        feeds.scan_parquet_dir(spark, tempfile.mkdtemp(prefix="empty-"))


def test_box_files_with_differing_player_types(spark):
    d = tempfile.mkdtemp(prefix="box-")
    native = pa.table({
        "gameId": ["g1"],
        "homeTeam_players": pa.array([[{"personId": 1, "starter": "1"}]]),
        "awayTeam_players": pa.array([[]], type=pa.list_(pa.struct([("personId", pa.int64()),
                                                                    ("starter", pa.string())]))),
    })
    # player lists made up for the test; the second one is truncated on purpose
    text = pa.table({"gameId": ["g2"], "homeTeam_players": ['[{"personId": 2}]'],
                     "awayTeam_players": ['[{"personId": 3']})
    pq.write_table(native, os.path.join(d, "boxscore.parquet"))
    pq.write_table(text, os.path.join(d, "boxscore_text.parquet"))
    out = feeds.scan_boxscore_feeds(spark, [os.path.join(d, "boxscore_text.parquet"),
                                            os.path.join(d, "boxscore.parquet")])
    rows = {r.game_id: r for r in out.collect()}
    assert rows["g1"].source_file == "boxscore.parquet" and rows["g1"].row_index == 0
    assert rows["g1"].home_players_json == '[{"personId":1,"starter":"1"}]'
    assert rows["g2"].away_players_json == '[{"personId": 3'


def test_play_by_play_from_several_files_in_one_scan(spark, small):
    d = tempfile.mkdtemp(prefix="pbp-")
    table = pq.read_table(f"{small}/pbp.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(d, "pbp-a.parquet"))
    pq.write_table(table.slice(half), os.path.join(d, "pbp-b.parquet"))
    paths = feeds.FeedPaths.in_folder(small)
    split = feeds.FeedPaths(paths.players, paths.schedule, paths.boxscore,
                            (os.path.join(d, "pbp-a.parquet"), os.path.join(d, "pbp-b.parquet")))
    df = feeds.Feeds(spark, split).pbp
    assert df.count() == table.num_rows
    firsts = {r._file: r._row for r in df.groupBy("_file").agg({"_row": "min"})
              .withColumnRenamed("min(_row)", "_row").collect()}
    assert firsts == {"pbp-a.parquet": 0, "pbp-b.parquet": 0}


def _write(folder, name, **columns):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table(columns), os.path.join(folder, name))


def test_files_that_disagree_on_scalar_types(spark):
    d = tempfile.mkdtemp(prefix="drift-")
    _write(d, "a.parquet", n=[1], x=[1], t=["x"])
    _write(d, "b.parquet", n=[2.5], x=["7"], t=[None])
    rows = feeds.scan_parquet_file(spark, d).orderBy("_file").collect()
    assert [(r.n, r.x, r.t) for r in rows] == [(1.0, "1", "x"), (2.5, "7", None)]


def test_equal_file_names_in_two_folders_have_their_own_places(spark):
    d = tempfile.mkdtemp(prefix="two-")
    for part, value in (("1", 1), ("2", 2)):
        _write(f"{d}/{part}", "pbp.parquet", v=[value, value])
    paths = feeds.FeedPaths("", "", (), (f"{d}/1/pbp.parquet", f"{d}/2/pbp.parquet"))
    rows = feeds.Feeds(spark, paths).pbp.collect()
    assert len({(r._file, r._row) for r in rows}) == 4


def test_null_fields_stay_in_json_text(spark):
    d = tempfile.mkdtemp(prefix="null-")
    players = pa.array([[{"personId": 1, "starter": None}]], type=pa.list_(pa.struct([("personId", pa.int64()), ("starter", pa.string())])))
    _write(d, "boxscore.parquet", gameId=["g1"], homeTeam_players=players, awayTeam_players=players)
    _write(d, "boxscore_text.parquet", gameId=["g2"], homeTeam_players=["[]"], awayTeam_players=["[]"])
    out = feeds.scan_boxscore_feeds(spark, [f"{d}/boxscore.parquet", f"{d}/boxscore_text.parquet"])
    assert out.where("game_id = 'g1'").first().home_players_json == '[{"personId":1,"starter":null}]'


def test_optional_feeds_may_be_absent(spark, small):
    from courtline.plans.loads import input_fingerprint

    d = tempfile.mkdtemp(prefix="few-")
    for name in ("players", "game_schedule", "boxscore", "pbp"):
        os.symlink(f"{small}/{name}.parquet", f"{d}/{name}.parquet")
    few = feeds.Feeds.in_folder(spark, d)
    assert few.boxscore_text is None and few.boxscore_native.count() > 0
    assert input_fingerprint(spark, few)
