"""Stream ingestion equals batch ingestion, across restarts and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dealscope import jobs
from dealscope.functions import vocab
from dealscope.operators import clean, sales
from dealscope.sources import pages as P
from dealscope.streaming import ingest as S
from tests.pagedata import BOARD as PAGE_BOARD
from tests.pagedata import PAGES_SCHEMA, first_page, item, landings, pages_df, schemas_df

BOARD = vocab.DEALS_BOARD_ID


def _land_one(spark, row, folder, name, schema):
    # Write aside, then publish the single part file by atomic rename, as a lander would.
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _land(spark, rows, folder, start, stop, schema):
    for i in range(start, stop):
        _land_one(spark, rows[i], folder, f"landing-{i:05d}", schema)


def test_stream_matches_batch_after_restart_and_replay(spark, small_dir, tmp_path):
    pages = P.read_pages(spark, small_dir)
    schemas = P.read_schemas(spark, small_dir)
    rows = [tuple(r) for r in pages.orderBy("landed_at", "sync_id", "page_no").collect()]
    schema = pages.schema
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    half = len(rows) // 2

    def run():
        S.run_snapshot_stream(spark, S.page_stream(spark, landing, max_files=2), state)

    def parquet_files():
        return [os.path.join(d, f) for d, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")]

    _land(spark, rows, landing, 0, half, schema)
    run()
    _land(spark, rows, landing, half, len(rows), schema)
    # A replayed landing: the first page lands again as a new file.
    _land_one(spark, rows[0], landing, "landing-replay", schema)
    # A batch that died half-way: its output is there in part, its commit is not.
    last = max(int(f) for f in os.listdir(f"{state}/checkpoint/commits") if f.isdigit())
    for f in os.listdir(f"{state}/checkpoint/commits"):
        if f.strip(".").startswith(str(last)):
            os.remove(f"{state}/checkpoint/commits/{f}")
    stored = f"{state}/versions/batch={last}"
    for f in os.listdir(stored):
        if f.endswith(".parquet") or f == "_SUCCESS":
            os.remove(f"{stored}/{f}")
    run()  # resumes from the checkpoint

    assert len(parquet_files()) == len(rows) + 1
    batch = P.board_pages_ingest(pages, schemas, BOARD)
    streamed = S.read_snapshot(spark, schemas, BOARD, state)
    assert streamed.columns == batch.columns
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))

    expected = sales.funnel_totals(clean.clean_deals(batch)).first().asDict()
    got = S.read_funnel_totals(spark, schemas, BOARD, state).first().asDict()
    assert got == expected

    quarantined = S.read_quarantine(spark, state)
    assert sorted(map(tuple, quarantined.collect())) == sorted(map(tuple, P.quarantine(pages).collect()))


def _run_landings(spark, tmp_path, rows, after_batch=None, state="state", max_files=1):
    """Land rows one by one in order and stream them into a state folder."""
    landing = str(tmp_path / f"landing-{state}")
    for i, row in enumerate(rows):
        _land_one(spark, row, landing, f"landing-{i:05d}", PAGES_SCHEMA)
    S.run_snapshot_stream(spark, S.page_stream(spark, landing, max_files=max_files), str(tmp_path / state), after_batch=after_batch)
    return str(tmp_path / state)


def _relanded():
    """Made-up landings in order, with one page landing again with other items."""
    rows = sorted(landings(), key=lambda r: r[4])
    changed = first_page([item("1", "2025-09-01T00:00:00Z", amt="777", extra=[{"id": "late", "text": "x", "value": None}]), item("9", "2025-09-01T00:00:00Z")], None)
    first = next(r for r in rows if r[1] == 1 and r[2] == 0)
    return [*rows, (*first[:4], rows[-1][4] + dt.timedelta(days=1), changed)]


def test_a_page_that_lands_again_with_other_items_counts_once(spark, tmp_path):
    rows = _relanded()
    batch = P.board_pages_ingest(spark.createDataFrame(rows, PAGES_SCHEMA), schemas_df(spark), PAGE_BOARD)
    streamed = S.read_snapshot(spark, schemas_df(spark), PAGE_BOARD, _run_landings(spark, tmp_path, rows))
    assert streamed.columns == batch.columns
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert "777" not in {r.masked_deal_value for r in streamed.collect()}


def test_compaction_changes_no_snapshot(spark, tmp_path):
    rows, schemas = _relanded(), schemas_df(spark)
    state, seen = str(tmp_path / "state"), []
    compactor = S.Compactor(spark, state, every=2)

    def check(number):
        before = sorted(map(tuple, S.read_snapshot(spark, schemas, PAGE_BOARD, state).collect()))
        reader = S.read_snapshot(spark, schemas, PAGE_BOARD, state)
        compactor(number)
        after = sorted(map(tuple, S.read_snapshot(spark, schemas, PAGE_BOARD, state).collect()))
        # Who began to read before the compaction can finish.
        assert before == after == sorted(map(tuple, reader.collect()))
        seen.append(len(before))

    _run_landings(spark, tmp_path, rows, check)
    assert len(seen) == len(rows)
    compactor.run()
    compactor.run()
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    batch = P.board_pages_ingest(pages, schemas, PAGE_BOARD)
    scanned = P.board_items_scan(pages)
    assert sorted(map(tuple, S.read_snapshot(spark, schemas, PAGE_BOARD, state).collect())) == sorted(map(tuple, batch.collect()))
    (row,) = S.compacted_boards(spark, state).collect()
    assert tuple(row) == (PAGE_BOARD, scanned.count(), scanned.select("item_id").distinct().count(), batch.count())
    # What was merged is gone, but for the last compaction and the one before.
    assert not [f for f in os.listdir(f"{state}/versions") if f.startswith("batch=")]
    assert len([f for f in os.listdir(f"{state}/compacted") if f.startswith("v")]) == 2


def test_landing_days_are_utc_days(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    pages = pages_df(spark)
    days = {r.landed_day for r in S.landing_counts(P.classify_landings(pages)).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert {r.landed_day for r in S.landing_counts(P.classify_landings(pages.where("true"))).collect()} == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_landing_monitor_counts_every_landing(spark, small_dir, tmp_path, layout):
    pages = P.read_pages(spark, small_dir)
    path = f"{small_dir}/api_pages.parquet"
    if layout == "folder":
        path = str(tmp_path / "api_pages.parquet")
        pages.repartition(3).write.parquet(path)
    state = str(tmp_path / "mon")
    S.run_landing_monitor(spark, S.page_stream(spark, path), state)
    counts = S.read_landing_counts(spark, state)
    assert counts.agg(F.sum("landings")).first()[0] == pages.count()
    assert "ok" in {r.status for r in counts.collect()}


def test_landing_counts_are_not_merged_in_one_task(spark, tmp_path):
    # Sixty days, so that every partition of the state has rows.
    pages = pages_df(spark).limit(1).crossJoin(spark.range(60)).withColumn("landed_at", F.expr("landed_at + make_dt_interval(int(id))")).drop("id")
    path, state = str(tmp_path / "api_pages.parquet"), str(tmp_path / "state")
    pages.write.parquet(path)
    S.run_landing_monitor(spark, S.page_stream(spark, path), state)
    counts = S.read_landing_counts(spark, state)
    assert counts.count() == 60
    assert len(counts.inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_replaced_pages_are_read_again(spark, small_dir, tmp_path):
    pages, folder = P.read_pages(spark, small_dir), str(tmp_path)
    for share in (0.5, 1.0):
        part = pages.where(F.pmod(F.xxhash64("sync_id", "page_no"), F.lit(100)) < share * 100)
        part.write.mode("overwrite").parquet(f"{folder}/api_pages.parquet")
        counted = jobs.landing_status_by_day(spark, folder).agg(F.sum("landings")).first()[0]
        assert counted == part.count()
