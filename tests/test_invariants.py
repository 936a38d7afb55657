"""Invariants on the real boards: totals add up, classes partition, order does not matter."""

import os

import pytest
from pyspark.sql import functions as F

from dealscope import jobs
from dealscope.operators import clean, delivery, linkage, quality, sales


@pytest.fixture(scope="module")
def boards(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    return jobs._deals(spark, d).checkpoint(), jobs._orders(spark, d).checkpoint(), d


def test_group_counts_add_up(boards):
    deals, orders, _ = boards
    total = sales.funnel_totals(deals).first()
    assert sales.funnel_by_stage(deals).agg(F.sum("count")).first()[0] == total.total_deals
    assert sales.funnel_by_status(deals).agg(F.sum("count")).first()[0] == total.total_deals
    assert sales.sector_deal_metrics(deals).agg(F.sum("deal_count")).first()[0] == total.total_deals
    cov = sales.probability_coverage(deals).agg(F.sum("deal_count")).first()[0]
    assert cov == total.total_deals
    kpis = delivery.delivery_kpis(orders).first()
    assert delivery.execution_breakdown(orders).agg(F.sum("count")).first()[0] == kpis.total_work_orders
    assert delivery.billing_breakdown(orders).agg(F.sum("count")).first()[0] == kpis.total_work_orders


def test_link_classes_partition_keyed_rows(boards):
    deals, orders, _ = boards
    links = linkage.link_table(deals, orders)
    c = linkage.link_coverage(links).first()
    assert c.matched_1_to_1_count + c.ambiguous_deals_count + c.unmatched_deals_count == c.total_deals
    assert c.matched_1_to_1_count + c.ambiguous_wo_count + c.unmatched_wo_count == c.total_work_orders
    assert c.total_deals == linkage.keyed(deals).count()
    un = linkage.unmatched_rows(deals, orders, links)
    assert un.where("side = 'deal'").count() == c.unmatched_deals_count
    assert un.where("side = 'work_order'").count() == c.unmatched_wo_count
    pairs = linkage.linked_pairs(links)
    assert pairs.count() == c.matched_1_to_1_count
    assert pairs.select("link_key").distinct().count() == pairs.count()


def test_results_do_not_depend_on_partitioning_or_order(spark, boards):
    _, _, d = boards
    raw_d, raw_o = jobs._raw(spark, d, "deals"), jobs._raw(spark, d, "work_orders")
    shuffled_d = raw_d.repartition(7).orderBy(F.rand(3))
    shuffled_o = raw_o.repartition(5).orderBy(F.rand(4))
    a = [clean.clean_deals(raw_d), clean.clean_work_orders(raw_o)]
    b = [clean.clean_deals(shuffled_d), clean.clean_work_orders(shuffled_o)]
    for f in (
        lambda d, o: sales.funnel_totals(d),
        lambda d, o: sales.sector_deal_metrics(d),
        lambda d, o: sales.top_closers(d),
        lambda d, o: delivery.overdue_collections(o),
        lambda d, o: linkage.link_coverage(linkage.link_table(d, o)),
        lambda d, o: linkage.ambiguous_links(linkage.link_table(d, o)),
    ):
        assert sorted(map(tuple, f(*a).collect())) == sorted(map(tuple, f(*b).collect()))


def test_quality_counts_match_clean_rows(boards, spark):
    _, _, d = boards
    fd = clean.flag_board(jobs._raw(spark, d, "deals"), "deals")
    q = quality.board_quality(quality.board_profile(fd)).first()
    assert q.total_rows == fd.table.count()
    raw = jobs._raw(spark, d, "deals")
    deduped = raw.dropDuplicates().count()
    assert q.total_rows + q.header_rows_dropped == deduped
