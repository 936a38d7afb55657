"""The whole way from landed pages to the report, stored step by step."""

import os

import pytest
from pyspark.sql import functions as F

from dealscope import jobs
from dealscope.plans.snapshots import StoredSteps


def _figures(df):
    return sorted(map(str, df.collect()))


def test_report_of_landed_pages(spark, small_dir, tmp_path):
    out = jobs.sync_to_report(spark, small_dir)
    got = {(r.item, r.metric): r.value_num for r in out.collect()}
    deals = jobs.board_pages_ingest(spark, small_dir)
    totals = jobs.sales.funnel_totals(jobs.clean.clean_deals(jobs.P.as_export(deals, deals.columns))).first()
    assert got[("funnel_totals", "total_deals")] == totals.total_deals
    assert got[("funnel_totals", "total_pipeline_value")] == totals.total_pipeline_value
    syncs = {r.sync_id: r.complete for r in jobs.sync_completeness(spark, small_dir).collect()}
    assert {k: got[(f"sync_completeness:{k}", "complete")] for k in syncs} == syncs
    # Landing order and repeated landings change nothing.
    pages = spark.read.parquet(f"{small_dir}/api_pages.parquet")
    pages.union(pages.limit(5)).orderBy(F.desc("landed_at")).write.parquet(f"{tmp_path}/api_pages.parquet")
    spark.read.parquet(f"{small_dir}/board_schemas.parquet").write.parquet(f"{tmp_path}/board_schemas.parquet")
    assert _figures(jobs.sync_to_report(spark, str(tmp_path))) == _figures(out)


def test_a_stopped_run_continues(spark, tmp_path):
    built = []

    def build(name, n):
        built.append(name)
        return spark.range(n)

    steps = StoredSteps(spark, str(tmp_path / "run"))
    steps.table("one", lambda: build("one", 3))
    with pytest.raises(ZeroDivisionError):
        steps.table("two", lambda: build("two", 1 // 0))
    again = StoredSteps(spark, str(tmp_path / "run"))
    assert again.table("one", lambda: build("one", 99)).count() == 3
    assert again.table("two", lambda: build("two", 5)).count() == 5
    assert built == ["one", "two"] and sorted(os.listdir(tmp_path / "run")) == ["one", "two"]
