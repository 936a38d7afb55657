"""Landed pages: validation, scan, decoding, flattening, snapshots and upserts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealscope.sources import pages as P
from tests.pagedata import BOARD, PAGES_SCHEMA, first_page, item, pages_df, schemas_df


def test_validation_statuses(spark):
    v = {(r.sync_id, r.page_no): r for r in P.landed_page_validation(pages_df(spark)).collect()}
    assert (v[(1, 0)].status, v[(1, 0)].landings, v[(1, 0)].item_count, v[(1, 0)].has_next) == ("ok", 2, 3, True)
    assert (v[(1, 1)].status, v[(1, 1)].landings, v[(1, 1)].item_count, v[(1, 1)].has_next) == ("ok", 2, 1, False)
    assert (v[(2, 0)].status, v[(2, 0)].landings) == ("ok", 2)
    assert (v[(2, 2)].status, v[(2, 2)].item_count) == ("wrong_shape", None)
    statuses = sorted(r.status for r in P.classify_landings(pages_df(spark)).collect())
    assert statuses.count("truncated") == 1 and statuses.count("api_error") == 1


def test_sync_completeness(spark):
    s = {r.sync_id: r for r in P.sync_completeness(P.landed_page_validation(pages_df(spark))).collect()}
    assert (s[1].last_page, s[1].valid_pages, s[1].missing_pages, s[1].items, s[1].complete) == (1, 2, 0, 4, True)
    assert (s[2].last_page, s[2].valid_pages, s[2].missing_pages, s[2].items, s[2].complete) == (1, 2, 0, 4, True)


def test_incomplete_run_without_last_page(spark):
    only_first = pages_df(spark).where("sync_id = 1 and page_no = 0")
    s = P.sync_completeness(P.landed_page_validation(only_first)).first()
    assert (s.last_page, s.valid_pages, s.missing_pages, s.complete) == (None, 1, 0, False)


def test_scan_uses_each_page_once(spark):
    scan = P.board_items_scan(pages_df(spark))
    assert scan.count() == 8
    first = scan.where("sync_id = 1 and item_pos = 2").first()
    assert first.item_id == "3" and first.group_title is None and len(first.column_values) == 7


def test_catalog_and_unknown_board(spark):
    cat = P.board_schema_catalog(schemas_df(spark)).collect()
    assert [r.title for r in cat][:4] == ["Name", "Masked Deal value", "Sector/service", "Sector/service"]
    with pytest.raises(P.UnknownBoard):
        P.board_schema_catalog(schemas_df(spark), 999)


def test_cell_decoding(spark):
    cells = P.board_cells_decode(P.board_items_scan(pages_df(spark)), schemas_df(spark))
    got = {(r.sync_id, r.item_id, r.column_id): (r.title, r.type, r.decoded) for r in cells.collect()}
    assert got[(1, "1", "owner")] == ("Owner code", "multiple-person", "7, 8")
    assert got[(1, "2", "owner")][2] == "Person X"  # broken JSON falls back to the text
    assert got[(1, "1", "key")][2] == "true"
    assert got[(1, "2", "key")][2] == "true"  # '{bad' value, text 'yes'
    assert got[(2, "5", "key")][2] == "true"  # no value, text '✓'
    assert got[(1, "3", "key")][2] == "false"
    assert got[(1, "3", "mystery")] == ("mystery", None, "m")
    assert got[(1, "3", "sec_new")][2] == "Mining"


def test_flatten_last_title_wins_and_unknown_ids(spark):
    flat = P.board_items_flatten(P.board_items_scan(pages_df(spark)), schemas_df(spark), BOARD)
    assert flat.columns == ["sync_id", "item_id", "name", "state", "group_title", "created_at", "updated_at",
                            "masked_deal_value", "sector_service", "deal_stage", "owner_code", "key_account", "mystery"]
    r = {(x.sync_id, x.item_id): x for x in flat.collect()}
    assert r[(1, "1")].sector_service == "Mining"
    assert r[(1, "3")].group_title == "" and r[(1, "3")].mystery == "m"
    assert r[(1, "1")].key_account is True and r[(1, "3")].key_account is False
    assert dict(flat.dtypes)["key_account"] == "boolean"


def test_ingest_keeps_newest_live_version(spark):
    snap = {r.item_id: r for r in P.board_pages_ingest(pages_df(spark), schemas_df(spark), BOARD).collect()}
    assert set(snap) == {"1", "2", "4", "5"}  # item 3 was deleted in run 2
    assert snap["1"].masked_deal_value == "200"  # newer version wins
    assert snap["2"].masked_deal_value == "100"  # the later run's older version does not
    assert snap["4"].updated_at is None


def test_ingest_ignores_landing_order_and_repeats(spark):
    base = sorted(map(tuple, P.board_pages_ingest(pages_df(spark), schemas_df(spark), BOARD).collect()))
    shuffled = pages_df(spark).unionByName(pages_df(spark)).repartition(3).orderBy(F.rand(7))
    again = sorted(map(tuple, P.board_pages_ingest(shuffled, schemas_df(spark), BOARD).collect()))
    assert base == again


def test_upsert(spark):
    target = spark.createDataFrame(
        [("1", "old", "active", "2025-03-01T00:00:00Z"), ("1", "old", "active", "2025-03-01T00:00:00Z"),
         ("3", "keep?", "active", "2025-01-01T00:00:00Z"), ("9", "only target", "active", None),
         ("2", "newer", "active", "2025-12-01T00:00:00Z")],
        "item_id string, name string, state string, updated_at string",
    )
    source = spark.createDataFrame(
        [("1", "new", "active", "2025-05-01T00:00:00Z"), ("3", "gone", "deleted", "2025-06-01T00:00:00Z"),
         ("2", "stale", "active", "2025-01-01T00:00:00Z"), ("7", "brand new", "active", None)],
        "item_id string, name string, state string, updated_at string",
    )
    merged = P.upsert_items(target, source)
    live = {r.item_id: r.name for r in P.live_items(merged).collect()}
    assert live == {"1": "new", "2": "newer", "9": "only target", "7": "brand new"}
    counts = P.upsert_counts(merged).first()
    assert (counts.inserted, counts.updated, counts.deleted) == (1, 1, 1)


def test_merging_twice_does_not_bring_deleted_items_back(spark):
    columns = "item_id string, name string, state string, updated_at string"
    target = spark.createDataFrame([("1", "a", "deleted", "2025-12-01T00:00:00Z")], columns)
    source = spark.createDataFrame([("1", "a", "active", "2025-06-01T00:00:00Z"), ("2", "b", "deleted", None)], columns)
    once = P.upsert_items(target, source).drop("_change")
    twice = P.upsert_items(once, source).drop("_change")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert P.live_items(twice).count() == 0


def test_a_bad_field_costs_only_itself(spark):
    # Made-up page whose fields have types that the API does not promise.
    good = item("1", "2025-02-01T00:00:00Z")
    odd = {**item("2", None), "column_values": {}, "group": "x"}
    mixed = {**item("3", None), "column_values": ["x", {"id": "amt", "text": "7", "value": {"a": [1]}}, None]}
    when = dt.datetime(2026, 1, 1)
    bodies = [first_page([good, odd, mixed, None, 5], None), '"rate limited"', "17", '{"errors": [1]}', '{"data": {"boards": "x"}}', '{"data": {"boards"', ""]
    df = spark.createDataFrame([(BOARD, n, 0, when, when, b) for n, b in enumerate(bodies)], PAGES_SCHEMA)
    status = {r.sync_id: r.status for r in P.classify_landings(df).collect()}
    assert [status[n] for n in range(7)] == ["ok", "wrong_shape", "wrong_shape", "api_error", "wrong_shape", "truncated", "truncated"]
    items = P.board_items_scan(df).orderBy("item_pos").collect()
    assert [r.item_id for r in items] == ["1", "2", "3", None, None]
    assert len(items[0].column_values) == 6 and items[1].name == "Item 2" and items[1].column_values is None
    assert items[2].column_values[1].text == "7"
    assert {r.sync_id for r in P.quarantine(df.union(df)).collect()} == {1, 2, 3, 4, 5, 6} and P.quarantine(df.union(df)).count() == 6


def test_bodies_are_parsed_once(spark):
    plan = P.board_items_scan(pages_df(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(data") == 1
