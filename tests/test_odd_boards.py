"""Reports on boards with absurd amounts, absent columns, other time zones and empty fetch runs (all made up)."""

import datetime as dt

from pyspark.sql import functions as F

from dealscope import jobs
from dealscope.operators import clean, delivery, filters, linkage, quality, sales
from dealscope.plans import sync_trends
from dealscope.sources import pages as P
from tests.fixtures import clean_deals, clean_orders
from tests.pagedata import BOARD, PAGES_SCHEMA, first_page, landings, schemas_df

RAW = "item_id string, name string, state string, group_title string, created_at string, updated_at string, masked_deal_value string, deal_status string, sector_service string"


def raw_deals(spark, amounts):
    rows = [(str(n), f"deal {n}", "active", "", "2025-01-01", "2025-01-02", a, "Open", "Mining") for n, a in enumerate(amounts)]
    return spark.createDataFrame(rows, RAW)


def test_an_absurd_amount_stops_no_report(spark):
    deals = clean.clean_deals(raw_deals(spark, ["1e40", "0.1", "0.2", None]))
    assert sales.funnel_totals(deals).first()["total_pipeline_value"] == 1e40
    assert sales.sector_deal_metrics(deals).first()["total_value"] == 1e40
    shown = {r.deal_value: r.deal_value_fmt for r in clean.format_money_columns(deals).collect()}
    assert shown[1e40].startswith("₹") and shown[1e40].endswith(" Cr") and len(shown[1e40]) == 1 + 34 + 3 + 3
    orders = clean_orders(spark).withColumn("amount_receivable", F.when(F.col("item_id") == "w1", F.lit(1e30)).otherwise(F.col("amount_receivable")))
    assert {r.sector: r.amount_receivable for r in delivery.receivable_by_sector(orders).collect()} == {"Water": 1e30, "Mining": 7000.0}


def test_ordinary_amounts_stay_exact(spark):
    totals = sales.funnel_totals(clean.clean_deals(raw_deals(spark, ["0.1", "0.2", "0.305"]))).first()
    assert totals["total_pipeline_value"] == 0.6  # 0.605, half to even


def test_session_time_zone_does_not_move_dates(spark, small_dir):
    want = jobs.current_quarter_closings(spark, small_dir).collect(), jobs.parse_date_columns(spark, small_dir).agg(F.sum(F.unix_seconds("parsed"))).first()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    got = jobs.current_quarter_closings(spark, small_dir).collect(), jobs.parse_date_columns(spark, small_dir).agg(F.sum(F.unix_seconds("parsed"))).first()
    assert got == want


def test_absent_fields_are_named(spark):
    profile = quality.board_profile(clean.flag_board(raw_deals(spark, ["5"]), "deals"))
    warnings = {r.field: (r.code, r.amount) for r in quality.quality_warnings(profile).collect()}
    assert warnings["closure_probability"] == ("field_absent", None)
    assert "deal_value" not in warnings


def test_runs_without_items_have_a_row(spark, monkeypatch):
    when = dt.datetime(2026, 4, 1)
    pages = spark.createDataFrame([*landings(), (BOARD, 3, 0, when, when, first_page([], None))], PAGES_SCHEMA)
    funnel = {r.sync_id: r for r in sync_trends.funnel_by_sync(pages, schemas_df(spark), BOARD).collect()}
    assert [funnel[n].total_deals for n in (1, 2, 3)] == [4, 4, 0]
    assert (funnel[3].currency, funnel[3].total_pipeline_value, funnel[3].fetched_at) == ("INR", 0.0, when)
    monkeypatch.setattr(sync_trends, "BOARDS", {BOARD: "deals"})
    trend = {r.sync_id: r for r in sync_trends.sync_quality_trend(pages, schemas_df(spark)).collect()}
    assert (trend[3].total_rows, trend[3].overall_completeness, trend[3].warning_count, trend[3].has_caveat, trend[3].complete) == (0, 0.0, 1, True, True)
    alone = clean.flag_board(P.board_items_flatten(P.board_items_scan(pages.where("sync_id = 1")), schemas_df(spark), BOARD).drop("sync_id"), "deals")
    assert trend[1].overall_completeness == quality.board_quality(quality.board_profile(alone)).first().overall_completeness


def test_sector_notes(spark):
    deals, orders = clean_deals(spark), clean_orders(spark)
    notes = {r.board: (r.matched, r.fallback, r.kept_rows) for r in filters.sector_filter_notes(deals, orders, "health").collect()}
    assert notes == {"deals": (True, False, 1), "work_orders": (False, True, 3)}
    nothing = filters.sector_filter_notes(deals.limit(0), orders, "health").where("board = 'deals'").first()
    assert (nothing.fallback, nothing.kept_rows) == (True, 0)
    kept = filters.filter_sector_or_all(deals, orders, "health").groupBy("board", "fallback").count().collect()
    assert {tuple(r) for r in kept} == {("deals", False, 1), ("work_orders", True, 3)}


def test_sector_universe(spark):
    got = {r.sector for r in linkage.sector_universe(clean_deals(spark), clean_orders(spark)).collect()}
    assert got == {"Water", "Mining", "Health", "Transport"}


def test_sketches_are_close(spark):
    deals = spark.range(50_000).select(
        F.lit("Mining").alias("sector"), F.col("id").cast("double").alias("deal_value"), F.concat(F.lit("n"), F.col("id") % 20_000).alias("name")
    )
    q = sales.deal_value_quantiles(deals).first()
    assert abs(q.p50 - 25_000) <= 10 and abs(q.p90 - 45_000) <= 10
    keys = linkage.link_key_cardinality(deals, deals.limit(0)).where("board = 'deals'").first()
    assert abs(keys.distinct_keys - 20_000) <= 600 and keys.rows_with_key == 50_000


def test_temporal_columns_and_missing_flags(spark):
    raw = spark.createDataFrame([("1", "2025-03-04", "soon", "N/A", "7L")], "item_id string, created_at string, po_date string, amount_receivable string, billed string")
    row = clean.coerce_temporal_columns(raw).first()
    assert (row.created_at, row.po_date, row.billed) == (dt.datetime(2025, 3, 4), None, "7L")
