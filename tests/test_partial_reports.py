"""Reports when a board is missing or was never cleaned."""

import pytest

from dealscope import jobs
from dealscope.plans import reports
from dealscope.sources.boards import NoBoardAvailable
from tests.fixtures import AS_OF, clean_deals, clean_orders


def _figures(df):
    return sorted((r.section, r.item, r.metric, r.value_num, r.value_text) for r in df.collect())


def test_one_board_reports_as_in_the_full_update(spark):
    deals, orders = clean_deals(spark), clean_orders(spark)
    full = set(map(str, _figures(reports.leadership_report(deals, orders, as_of=AS_OF))))
    for tables, missing, sections in (
        ((deals, None), "work_orders", {"header", "pipeline", "win_loss", "sectors", "risks", "notes"}),
        ((None, orders), "deals", {"header", "operations", "risks", "notes"}),
    ):
        alone = _figures(reports.leadership_report(*tables, as_of=AS_OF))
        assert {r[0] for r in alone} == sections
        (note,) = [r for r in alone if r[0] == "notes"]
        assert note[1:4] == (missing, "note", None) and missing in note[4]
        # Every figure is the full update's, but for the table that compares both boards.
        own = [r for r in alone if r[0] != "notes" and not r[1].startswith("sector_deal_metrics")]
        assert own and set(map(str, own)) <= full
    with pytest.raises(NoBoardAvailable):
        reports.leadership_report(None, None)


def test_update_over_a_folder_without_work_orders(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/deal_board.parquet").write.parquet(f"{tmp_path}/deal_board.parquet")
    both = jobs.one_board_reports(spark, small_dir)
    alone = jobs.leadership_report(spark, str(tmp_path))
    assert _figures(alone) == _figures(both.where("loaded_board = 'deals'").drop("loaded_board"))
    assert alone.where("item = 'combined_quality' and metric = 'boards'").first().value_num == 1.0
    assert both.where("loaded_board = 'work_orders' and (section in ('pipeline', 'cross_board') or item like 'risk_stale%')").count() == 0
    with pytest.raises(NoBoardAvailable):
        jobs.leadership_report(spark, str(tmp_path / "nothing"))


def test_absent_columns_are_replaced_and_nulls_kept(spark):
    deals = spark.createDataFrame([("a", None, "Demo", "x"), ("b", "Lead", "Demo", "y")], "item_id string, deal_stage string, stage string, owner string")
    got = reports.with_fallbacks(deals, reports.DEAL_FALLBACKS)
    assert [(r.deal_stage, r.owner_code) for r in got.orderBy("item_id").collect()] == [(None, "x"), ("Lead", "y")]
    assert "close_date" not in got.columns, "nothing to take it from"
    orders = spark.createDataFrame([("Done",), ("Completed",), ("Ongoing",), (None,)], "status string")
    got = reports.with_fallbacks(orders, reports.ORDER_FALLBACKS)
    assert [(r.execution_status, r.is_complete) for r in got.collect()] == [("Done", True), ("Completed", True), ("Ongoing", False), (None, False)]


def test_sections_of_uncleaned_boards(spark):
    deals = clean_deals(spark).withColumnsRenamed({"deal_stage": "stage", "owner_code": "owner"})
    orders = clean_orders(spark).drop("revenue", "execution_status", "is_complete")
    sections = ["pipeline", "win_loss", "operations"]
    got = _figures(reports.sections_report(deals, orders, sections, AS_OF))
    full = _figures(reports.leadership_report(clean_deals(spark), clean_orders(spark), as_of=AS_OF))
    assert got == [r for r in full if r[0] in sections]
