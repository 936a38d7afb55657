"""Physical plan checks: the shapes that keep the jobs scalable."""

import pytest

from dealscope import jobs
from dealscope.operators import clean, linkage, sales


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["funnel_totals", "delivery_kpis", "leadership_report", "link_coverage", "board_pages_ingest", "overdue_collections", "funnel_by_sync"],
)
def test_no_python_in_data_path(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_header_filter_runs_before_the_dedupe(spark, small_dir):
    o = optimized(clean.clean_deals(jobs._raw(spark, small_dir, "deals")))
    lines = o.splitlines()
    agg = max(i for i, line in enumerate(lines) if "Aggregate" in line)
    filt = max(i for i, line in enumerate(lines) if "Filter" in line)
    assert filt > agg  # the filter sits below (is printed after) the aggregate


def test_linkage_joins_reduced_sides_once(spark, small_dir):
    deals, orders = jobs._deals(spark, small_dir), jobs._orders(spark, small_dir)
    o = optimized(linkage.link_table(deals, orders))
    assert o.count("Join ") == 1
    p = plan(linkage.link_table(deals, orders))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_top_k_is_a_bounded_sort(spark, small_dir):
    p = plan(sales.top_closers(jobs._deals(spark, small_dir)))
    assert "TakeOrderedAndProject" in p


def test_flagged_count_is_a_scalar_subquery(spark, small_dir):
    p = plan(jobs.overdue_collections(spark, small_dir))
    assert "Subquery" in p and "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_unmatched_rows_semi_join(spark, small_dir):
    deals, orders = jobs._deals(spark, small_dir), jobs._orders(spark, small_dir)
    o = optimized(linkage.unmatched_rows(deals, orders, linkage.link_table(deals, orders)))
    assert "LeftSemi" in o


def test_dedupe_is_the_only_shuffle_of_cleaning(spark, small_dir):
    p = plan(clean.clean_deals(jobs._raw(spark, small_dir, "deals")))
    assert p.count("Exchange") == 1
