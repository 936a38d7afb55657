"""Clean boards are stored once for each state of the raw boards, and both are published together."""

import os

import pytest
from pyspark.sql import functions as F

from dealscope import jobs
from dealscope.operators import clean
from dealscope.plans import clean_store, snapshots
from dealscope.sources import boards


def _copy(spark, source, folder, **changes):
    """A data folder of our own with both boards, changed by the given functions."""
    for table in boards.BOARD_TABLES.values():
        df = spark.read.parquet(f"{source}/{table}.parquet")
        changes.get(table, lambda x: x)(df).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder


def _raws(spark, folder):
    return {b: boards.read_board(spark, folder, b) for b in boards.BOARD_TABLES}


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_unchanged_boards_are_cleaned_once(spark, small_dir, tmp_path):
    data, root = _copy(spark, small_dir, str(tmp_path / "data")), str(tmp_path / "store")
    first = clean_store.snapshot(_raws(spark, data), root)
    written = _files(root)
    again = clean_store.snapshot(_raws(spark, data), root)
    assert _files(root) == written
    assert again.summary.orderBy("board").collect() == first.summary.orderBy("board").collect()
    row = again.summary.where("board = 'deals'").first()
    direct = clean.clean_deals(boards.read_board(spark, data, "deals"))
    assert row.raw_rows == boards.read_board(spark, data, "deals").count() and row.clean_rows == direct.count()
    stored = again.boards["deals"].table
    assert stored.columns == direct.columns and stored.exceptAll(direct).count() == direct.exceptAll(stored).count() == 0


def test_a_change_gives_a_new_version_of_that_board_alone(spark, small_dir, tmp_path):
    data, root = _copy(spark, small_dir, str(tmp_path / "data")), str(tmp_path / "store")
    before = clean_store.snapshot(_raws(spark, data), root)
    boards.read_board(spark, data, "deals").withColumn("item_id", F.concat(F.lit("new"), "item_id")).write.parquet(str(tmp_path / "edited"))
    spark.read.parquet(str(tmp_path / "edited")).write.mode("overwrite").parquet(f"{data}/deal_board.parquet")
    after = clean_store.snapshot(_raws(spark, data), root)
    assert after.version != before.version
    assert after.boards["deals"].table.where("item_id not like 'new%'").count() == 0
    assert after.boards["work_orders"].rows.inputFiles() == before.boards["work_orders"].rows.inputFiles()
    # Who still reads the old version keeps its rows.
    assert before.boards["deals"].table.where("item_id like 'new%'").count() == 0


def test_half_written_versions_stay_invisible(spark, small_dir, tmp_path):
    data, root = _copy(spark, small_dir, str(tmp_path / "data")), str(tmp_path / "store")
    raws = _raws(spark, data)
    # A run that died: files of the deals table, but no commit.
    folder = f"{root}/deals/{clean_store.CLEANING}-{snapshots.input_version(raws['deals'])}"
    clean.clean_deals(raws["deals"]).limit(1).write.parquet(f"{folder}/v000000000000001-dead")
    os.remove(f"{folder}/v000000000000001-dead/_SUCCESS")
    assert clean_store.snapshot(raws, root).boards["deals"].table.count() > 1
    # A raw snapshot whose second board is missing.
    boards.board_snapshot_refresh(spark, data, root)
    whole = boards.raw_snapshot(spark, root)["deals"].inputFiles()
    raws["deals"].limit(1).write.parquet(f"{root}/raw/{snapshots.new_version_name()}/deals")
    assert boards.raw_snapshot(spark, root)["deals"].inputFiles() == whole


def test_refresh_stores_both_boards_whole(spark, small_dir, tmp_path):
    counts = dict(boards.board_snapshot_refresh(spark, small_dir, str(tmp_path)).collect())
    stored = boards.raw_snapshot(spark, str(tmp_path))
    assert counts == {b: df.count() for b, df in stored.items()} == {b: df.count() for b, df in _raws(spark, small_dir).items()}


def test_no_snapshot_yet(spark, tmp_path):
    with pytest.raises(boards.NoBoardAvailable):
        boards.raw_snapshot(spark, str(tmp_path))


def test_summary_job(spark, small_dir):
    first = jobs.clean_snapshot_tables(spark, small_dir)
    assert first.columns == ["board", "snapshot_version", "raw_rows", "clean_rows", "overall_completeness"]
    rows = {r.board: r for r in first.collect()}
    assert set(rows) == {"deals", "work_orders"} and len({r.snapshot_version for r in rows.values()}) == 1
    scores = {r.board: r.overall_completeness for r in jobs.board_quality(spark, small_dir).collect()}
    assert {b: r.overall_completeness for b, r in rows.items()} == scores


# Made-up entries that contradict the built-in ones, each other and the placeholders.
ENTRIES = [
    ("sector", " SOLAR\t", "Sun"), ("sector", "solar", "Sunlight"), ("sector", "tbd", "Never"),
    ("deal_stage", "pilot", "Closed Won"), ("execution_status", "Ongoing", "Completed"),
]


def test_user_labels_win_and_derived_columns_follow(spark, tmp_path):
    deals = spark.createDataFrame(
        [("1", "Solar ", "Pilot", "100"), ("2", "TBD", "lead", "100"), ("3", "wind", "Sunlight", "100")],
        "item_id string, `Sector/service` string, `Deal Stage` string, `Deal Value` string",
    )
    got = {r.item_id: r for r in clean.flag_board(deals, "deals", user_labels=ENTRIES).table.collect()}
    assert [got[i].sector for i in "123"] == ["Sunlight", None, "wind"]
    assert (got["1"].deal_stage, got["1"].stage, got["1"].probability, got["1"].weighted_value) == ("Closed Won", "Closed Won", 1.0, 100.0)
    orders = spark.createDataFrame([("1", "ongoing", "solar"), ("2", "done", "power")], "item_id string, `Execution Status` string, Sector string")
    got = {r.item_id: r for r in clean.flag_board(orders, "work_orders", user_labels=ENTRIES).table.collect()}
    assert (got["1"].execution_status, got["1"].is_complete, got["1"].is_on_time, got["1"].sector) == ("Completed", True, True, "Sunlight")
    assert (got["2"].execution_status, got["2"].sector) == ("Completed", "Energy")


def test_user_labels_are_checked():
    for entry in (("sectors", "a", "b"), ("sector", None, "b"), ("sector", "a", None)):
        with pytest.raises(ValueError):
            clean.merged_labels([entry])


def test_without_entries_labels_are_the_built_in_ones(spark, small_dir):
    got = jobs.clean_with_user_labels(spark, small_dir, [])
    deals = jobs.clean_deals(spark, small_dir).select("item_id", "sector", "deal_stage", "deal_status", "closure_probability")
    assert got.where("board = 'deals'").select(deals.columns).exceptAll(deals).count() == 0
    labelled = jobs.clean_with_user_labels(spark, small_dir)
    assert labelled.count() == got.count()
    assert labelled.where("lower(sector) in ('wind', 'solar', 'train')").count() == 0 < got.where("lower(sector) = 'wind'").count()
