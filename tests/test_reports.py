"""Funnel, win/loss, delivery, linkage and risk reports on small clean boards."""

from pyspark.sql import functions as F

from dealscope.operators import delivery, linkage, risks, sales
from dealscope.plans import reports
from tests.fixtures import AS_OF, clean_deals, clean_orders

#: Weight of a deal labelled Low, of an unlabelled one at the proposal stage, and what the weighted funnel comes to.
LOW, PROPOSAL = 0.2, 0.6
WEIGHTED = 0.8 * 64000 + LOW * 32000 + PROPOSAL * 16000


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_funnel_totals(spark):
    r = sales.funnel_totals(clean_deals(spark)).first().asDict()
    assert r == {
        "total_deals": 5, "active_deals": 4, "won_deals": 2, "currency": "INR",
        "total_pipeline_value": 112000.0, "weighted_pipeline_value": WEIGHTED, "avg_deal_size": 30000.0,
    }


def test_funnel_by_status_and_stage(spark):
    by_status = {r["deal_status"]: (r["count"], r["total_value"], r["weighted_value"]) for r in rows(sales.funnel_by_status(clean_deals(spark)))}
    assert by_status == {"Dead": (1, 8000.0, LOW * 8000), "Open": (2, 48000.0, WEIGHTED - 51200), "Won": (2, 64000.0, 51200.0)}
    by_stage = {r["deal_stage"]: r for r in rows(sales.funnel_by_stage(clean_deals(spark)))}
    assert by_stage["Demo"]["avg_value"] == 32000.0
    assert by_stage["Proposal"]["null_probability_count"] == 1
    assert by_stage["Proposal"]["null_probability_value"] == 16000.0
    assert sum(r["count"] for r in by_stage.values()) == 5


def test_every_scope_equals_the_reports_on_its_deals(spark):
    deals = clean_deals(spark).withColumn("owner_code", F.when(F.col("owner_code") == "Noor", "\tNoor ").otherwise(F.col("owner_code")))
    cube = rows(sales.scope_cube(deals))
    assert len({(r["sector"], r["owner"], r["quarter"]) for r in cube}) == len(cube)
    quarter = F.concat_ws("-Q", F.year("close_date"), F.quarter("close_date"))
    for r in cube:
        mine = deals
        for column, name in ((F.col("sector"), "sector"), (F.trim(F.translate("owner_code", "\t", "")), "owner"), (quarter, "quarter")):
            mine = mine if r[name] is None else mine.where(column == r[name])
        full = sales.funnel_totals(mine).first().asDict() | sales.win_loss_totals(mine).first().asDict()
        assert r["total_deals"] > 0 and {k: full[k] for k in r if k in full} == {k: v for k, v in r.items() if k in full}
    assert sum(r["total_deals"] for r in cube) == 8 * 5
    (empty,) = rows(sales.scope_cube(deals.where("false")))
    assert (empty["sector"], empty["total_deals"], empty["avg_deal_size"]) == (None, 0, 0.0)


def test_probability_coverage_and_quarter(spark):
    cov = {r["has_probability"]: (r["deal_count"], r["total_value"]) for r in rows(sales.probability_coverage(clean_deals(spark)))}
    assert cov == {True: (4, 104000.0), False: (1, 16000.0)}
    q = sales.current_quarter_closings(clean_deals(spark), AS_OF).first().asDict()
    assert q == {"quarter_label": "Q2 2025", "deal_count": 1, "total_value": 32000.0}


def test_sector_metrics_and_top_sector(spark):
    m = {r["sector"]: r for r in rows(sales.sector_deal_metrics(clean_deals(spark)))}
    assert (m["Water"]["total_value"], m["Water"]["win_rate_pct"]) == (80000.0, 66.7)
    assert (m["Mining"]["total_value"], m["Mining"]["win_rate_pct"], m["Mining"]["avg_deal_size"]) == (32000.0, 0.0, 32000.0)
    assert rows(sales.top_sector(clean_deals(spark))) == [{"sector": "Water", "total_value": 80000.0}]


def test_top_sector_unknown_sorts_after_named_on_ties(spark):
    df = spark.createDataFrame([("1", None, 5.0, "Closed Won"), ("2", "Zeta", 5.0, "Closed Won")], "item_id string, sector string, deal_value double, deal_stage string")
    assert rows(sales.top_sector(df))[0]["sector"] == "Zeta"


def test_win_loss_and_cycle(spark):
    w = sales.win_loss_totals(clean_deals(spark)).first().asDict()
    assert w == {"total_deals": 5, "total_closed": 3, "total_won": 2, "total_lost": 1, "revenue_from_won": 64000.0, "overall_win_rate_pct": 66.7}
    c = sales.deal_cycle_time(clean_deals(spark)).first().asDict()
    assert c == {"won_with_dates": 2, "avg_deal_cycle_days": 50.0}


def test_cycle_time_null_when_no_won_deal(spark):
    df = clean_deals(spark).where("deal_stage != 'Closed Won'")
    assert sales.deal_cycle_time(df).first()["avg_deal_cycle_days"] is None


def test_top_closers(spark):
    t = {(r["owner_code"], r["deals_won"], r["deals_closed"]) for r in rows(sales.top_closers(clean_deals(spark)))}
    assert t == {("Noor", 1, 1), ("Ilse", 1, 2)}
    lone = clean_deals(spark).where("item_id != 'd5'")
    assert [r["owner_code"] for r in rows(sales.top_closers(lone))] == ["Noor", "Ilse"]


def test_delivery_kpis_and_receivables(spark):
    k = delivery.delivery_kpis(clean_orders(spark)).first().asDict()
    assert k == {"total_work_orders": 3, "completed": 2, "completion_rate_pct": 66.7, "on_time_rate_pct": 50.0, "delayed_count": 2, "avg_delay_days": 12.0}
    assert delivery.receivable_total(clean_orders(spark)).first()[0] == 9000.0
    by = {r["sector"]: r["amount_receivable"] for r in rows(delivery.receivable_by_sector(clean_orders(spark)))}
    assert by == {"Mining": 7000.0, "Water": 2000.0}


def test_breakdowns_add_up(spark):
    b = rows(delivery.billing_breakdown(clean_orders(spark)))
    assert sum(r["count"] for r in b) == 3 and abs(sum(r["pct"] for r in b) - 100) < 0.5
    e = {r["execution_status"]: (r["count"], r["pct"]) for r in rows(delivery.execution_breakdown(clean_orders(spark)))}
    assert e == {"Completed": (2, 66.7), "Ongoing": (1, 33.3)}


def test_overdue_collections(spark):
    o = rows(delivery.overdue_collections(clean_orders(spark), AS_OF))
    assert [(r["name"], r["days_since_delivery"], r["flagged_count"]) for r in o] == [("Quarry map", 29, 2), ("Harbour plan", 20, 2)]


def test_linkage(spark):
    links = linkage.link_table(clean_deals(spark), clean_orders(spark))
    cov = linkage.link_coverage(links).first().asDict()
    assert cov["matched_1_to_1_count"] == 2
    assert (cov["unmatched_deals_count"], cov["unmatched_wo_count"]) == (3, 1)
    assert (cov["deal_coverage_pct"], cov["wo_coverage_pct"]) == (40.0, 66.7)
    roll = linkage.linked_rollup(linkage.linked_pairs(links)).first().asDict()
    assert roll == {"clean_matched_pairs": 2, "clean_total_deal_value": 96000.0, "clean_total_wo_revenue": 12000.0, "clean_total_wo_billed": 3000.0, "clean_variance": -84000.0}
    tot = linkage.cross_board_totals(clean_deals(spark), clean_orders(spark)).first().asDict()
    assert tot == {"total_open_funnel": 48000.0, "total_won_revenue": 64000.0, "total_active_work_orders": 1}


def test_one_deal_with_two_orders_is_not_linked(spark):
    deals = spark.createDataFrame(
        [("a1", "Lighthouse", 7000.0, "Demo", None), ("a2", "Mill", 5000.0, "Proposal", None)],
        "item_id string, name string, deal_value double, deal_stage string, sector string",
    )
    orders = spark.createDataFrame(
        [("b1", "LIGHTHOUSE", 100.0, 0.0, "Ongoing", None, None), ("b2", " lighthouse", 200.0, 0.0, "Paused", None, None), ("b3", "mill", 4000.0, 0.0, "Completed", None, None)],
        "item_id string, name string, revenue double, billed_excl_gst double, execution_status string, sector string, billing_status string",
    )
    links = linkage.link_table(deals, orders)
    assert {r["link_key"]: r["link_class"] for r in rows(linkage.link_key_classes(links))} == {"lighthouse": "ambiguous", "mill": "clean"}
    (row,) = rows(linkage.ambiguous_links(links))
    assert (row["deal_count"], row["work_order_count"], row["total_deal_value"], row["total_wo_revenue"]) == (1, 2, 7000.0, 300.0)
    total = linkage.linked_rollup(linkage.linked_pairs(links)).first()
    assert (total["clean_total_deal_value"], total["clean_total_wo_revenue"]) == (5000.0, 4000.0)


def test_unmatched_rows_and_key_sets(spark):
    deals, orders = clean_deals(spark), clean_orders(spark)
    links = linkage.link_table(deals, orders)
    un = {(r["side"], r["item_id"]) for r in rows(linkage.unmatched_rows(deals, orders, links))}
    assert un == {("deal", "d3"), ("deal", "d4"), ("deal", "d5"), ("work_order", "w3")}
    sets = {r["key_set"] for r in rows(linkage.link_key_sets(links))}
    assert sets == {"both", "deals_only", "work_orders_only"}


def test_risks(spark):
    d, o = clean_deals(spark), clean_orders(spark)
    got = {
        r["risk"]: (r["row_count"], r["value"])
        for df in (risks.risk_late_stage_deals(d), risks.risk_stale_deals(d, AS_OF), risks.risk_overdue_work_orders(o), risks.risk_unbilled_deliveries(o, AS_OF))
        for r in rows(df)
    }
    assert got == {"late_stage_deals": (1, 16000.0), "stale_deals": (2, None), "overdue_work_orders": (1, None), "unbilled_deliveries": (2, None)}


def test_risk_with_zero_count_gives_no_row(spark):
    assert risks.risk_overdue_work_orders(clean_orders(spark).where("delay_days < 10")).count() == 0


def test_sector_performance_keeps_only_deal_sectors(spark):
    perf = {r["sector"]: r for r in rows(reports.sector_performance(clean_deals(spark), clean_orders(spark)))}
    assert set(perf) == {"Health", "Mining", "Water"}
    assert (perf["Health"]["wo_count"], perf["Health"]["wo_revenue"]) == (0, 0.0)
    assert perf["Water"]["wo_completion_rate_pct"] == 100.0


def test_sector_demand_vs_load(spark):
    d, o = clean_deals(spark), clean_orders(spark)
    pairs = linkage.linked_pairs(linkage.link_table(d, o))
    s = {r["sector"]: r for r in rows(linkage.sector_demand_vs_load(d, o, pairs))}
    assert s["Mining"]["open_deal_count"] == 1 and s["Mining"]["active_work_order_count"] == 1
    assert s["Water"]["clean_linked_pairs"] == 1 and s["Health"]["total_work_orders"] == 0


def test_revenue_by_definition(spark):
    got = dict((r["metric"], r["total"]) for r in rows(reports.revenue_by_definition(clean_deals(spark), clean_orders(spark))))
    assert got == {"deal_value": 120000.0, "order_amount": 28000.0, "billed_value": 3000.0, "collected_amount": 1000.0}
    one = rows(reports.revenue_by_definition(clean_deals(spark), clean_orders(spark), "billed_value"))
    assert one == [{"metric": "billed_value", "total": 3000.0}]


def test_empty_boards_give_zero_rows_not_errors(spark):
    d = clean_deals(spark).where(F.lit(False))
    assert sales.funnel_totals(d).first()["total_deals"] == 0
    assert sales.funnel_by_stage(d).count() == 0
    assert sales.top_sector(d).count() == 0
    assert delivery.delivery_kpis(clean_orders(spark).where(F.lit(False))).first()["avg_delay_days"] == 0.0


def test_leadership_report_is_flat(spark):
    flat = reports.leadership_report(clean_deals(spark), clean_orders(spark), as_of=AS_OF)
    assert flat.columns == ["section", "item", "metric", "value_num", "value_text"]
    got = {(r["item"], r["metric"]): (r["value_num"], r["value_text"]) for r in flat.collect()}
    assert got[("report", "period")] == (None, "As of 20 May 2025")
    assert got[("funnel_totals", "weighted_pipeline_value")][0] == WEIGHTED
    assert got[("top_closers:Noor", "deals_won")][0] == 1.0
    assert got[("risk_stale_deals:stale_deals", "row_count")][0] == 2.0


def test_scoped_report_filters_then_reports(spark):
    d, o = clean_deals(spark), clean_orders(spark)
    out = reports.scoped_report(d, o, intent="deals", sector="Powerline", stage="closed won", as_of=AS_OF)
    sections = {r["section"] for r in out.select("section").distinct().collect()}
    assert sections == {"header", "pipeline", "win_loss", "sectors", "notes"}
    notes = [r["value_text"] for r in out.where("section = 'notes'").collect()]
    assert any("kept every deals row" in n for n in notes) and any("deal stage" in n for n in notes)
    total = out.where("item = 'funnel_totals' and metric = 'total_deals'").first()["value_num"]
    assert total == 2.0  # sector fell back to all deals, then the stage filter kept the two won deals


def test_scoped_report_links_after_filtering(spark):
    # Made-up boards: one name on two deals becomes a clean link once one deal is filtered out.
    deals = spark.createDataFrame(
        [("1", "Twin", "Proposal", "Energy", 100.0, "A"), ("2", "twin", "Demo", "Energy", 50.0, "B")],
        "item_id string, name string, deal_stage string, sector string, deal_value double, owner_code string",
    ).select("*", F.lit(None).cast("string").alias("closure_probability"), F.lit(None).cast("string").alias("deal_status"),
             F.lit(None).cast("timestamp").alias("close_date"), F.lit(None).cast("timestamp").alias("created_date"),
             F.lit(None).cast("timestamp").alias("updated_at"))
    orders = clean_orders(spark).limit(1).withColumn("name", F.lit("TWIN"))
    before = reports.scoped_report(deals, orders, intent="cross", as_of=AS_OF)
    after = reports.scoped_report(deals, orders, intent="cross", stage="proposal", as_of=AS_OF)
    metric = "item = 'link_coverage' and metric = 'matched_1_to_1_count'"
    assert before.where(metric).first()["value_num"] == 0.0
    assert after.where(metric).first()["value_num"] == 1.0
