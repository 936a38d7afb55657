"""Round trips and brute-force checks for jobs that have no reference SQL."""

import datetime as dt
import json

from pyspark.sql import functions as F

from dealscope import jobs
from dealscope.operators import clean, sales
from dealscope.plans import reports, sync_trends
from dealscope.sources import pages as P
from tests.fixtures import AS_OF, clean_deals, clean_orders


def test_report_json_round_trips_the_flat_report(spark):
    flat = reports.leadership_report(clean_deals(spark), clean_orders(spark), as_of=AS_OF)
    rows = reports.report_json(flat, AS_OF).collect()
    (index,) = [json.loads(r.report_json) for r in rows if r.item == "index"]
    documents = [json.loads(r.report_json) for r in rows if r.item != "index"]
    got = sorted(
        (d["section"], d["item"], f["metric"], f.get("number"), f.get("text")) for d in documents for f in d["figures"]
    )
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted((tuple(r) for r in flat.collect()), key=key)
    assert sum(c["items"] for c in index["contents"]) == len(documents)


def test_funnel_by_sync_equals_one_run_at_a_time(spark, small_dir):
    pages, schemas = P.read_pages(spark, small_dir), P.read_schemas(spark, small_dir)
    board = jobs.DEALS_BOARD
    got = {r["sync_id"]: r.asDict() for r in sync_trends.funnel_by_sync(pages, schemas, board).collect()}
    runs = [r.sync_id for r in P.landed_page_validation(pages).where(f"board_id = {board} and status = 'ok'").select("sync_id").distinct().collect()]
    assert sorted(got) == sorted(runs)
    for run in runs:
        items = P.board_items_scan(pages.where(F.col("sync_id") == run), board)
        flat = P.board_items_flatten(items, schemas, board).drop("sync_id")
        want = sales.funnel_totals(clean.clean_deals(flat)).first().asDict()
        row = dict(got[run])
        row.pop("sync_id")
        row.pop("fetched_at")
        assert row == want


def _pages_from_flat(rows, columns, board_id, fetched):
    """Render flat rows as one landed first page of the item-page API (made up for the test)."""
    items = []
    for r in rows:
        cvs = [{"id": cid, "text": r[name] if r[name] is not None else "", "value": None} for cid, name in columns]
        items.append({
            "id": r["item_id"], "name": r["name"], "state": r["state"], "created_at": r["created_at"],
            "updated_at": r["updated_at"], "group": {"title": r["group_title"]} if r["group_title"] else None,
            "column_values": cvs,
        })
    body = json.dumps({"data": {"boards": [{"items_page": {"cursor": None, "items": items}}]}})
    return [(board_id, 1, 0, fetched, fetched, body)]


def test_flat_board_to_pages_and_back(spark):
    columns = [("c_amt", "masked_deal_value"), ("c_stage", "deal_stage"), ("c_note", "notes")]
    schema_cols = [{"id": "name", "title": "Name", "type": "name", "settings_str": "{}"},
                   {"id": "c_amt", "title": "Masked Deal value", "type": "text", "settings_str": "{}"},
                   {"id": "c_stage", "title": "Deal Stage", "type": "status", "settings_str": "{}"},
                   {"id": "c_note", "title": "Notes", "type": "long-text", "settings_str": "{}"}]
    rows = [
        {"item_id": "1", "name": "A", "state": "active", "group_title": "G", "created_at": "2025-01-01T00:00:00Z",
         "updated_at": "2025-02-01T00:00:00Z", "masked_deal_value": "₹1,00,000", "deal_stage": "Lead", "notes": "x y"},
        {"item_id": "2", "name": "B", "state": "archived", "group_title": "", "created_at": "2025-01-01T00:00:00Z",
         "updated_at": None, "masked_deal_value": "5L", "deal_stage": None, "notes": None},
    ]
    fetched = dt.datetime(2026, 1, 1)
    pages = spark.createDataFrame(_pages_from_flat(rows, columns, 7, fetched), "board_id bigint, sync_id bigint, page_no int, fetched_at timestamp, landed_at timestamp, body string")
    schemas = spark.createDataFrame([(7, "b", None, schema_cols)], "board_id bigint, name string, description string, columns array<struct<id:string,title:string,type:string,settings_str:string>>")
    back = {r["item_id"]: r.asDict() for r in P.board_pages_ingest(pages, schemas, 7).collect()}
    assert set(back) == {"1", "2"}
    for r in rows:
        assert back[r["item_id"]] == r
