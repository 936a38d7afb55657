"""Made-up landed API pages for the page and stream tests.

Bodies imitate the item-page API shape; every id, name and value is
invented, and some bodies are cut off or error documents on purpose.
"""

import datetime as dt
import json

BOARD = 11
SCHEMA_COLUMNS = [
    ("name", "Name", "name"),
    ("amt", "Masked Deal value", "text"),
    ("sec_old", "Sector/service", "text"),
    ("sec_new", "Sector/service", "dropdown"),
    ("stage", "Deal Stage", "status"),
    ("owner", "Owner code", "multiple-person"),
    ("key", "Key Account", "boolean"),
]


def item(iid, updated, state="active", amt="100", stage="Lead", owner=None, key=None, extra=None, group="G"):
    cvs = [
        {"id": "amt", "text": amt, "value": None},
        {"id": "sec_old", "text": "rail", "value": None},
        {"id": "sec_new", "text": " Mining ", "value": None},
        {"id": "stage", "text": stage, "value": None},
        {"id": "owner", "text": "Person X", "value": owner},
        {"id": "key", "text": key[0] if key else "", "value": key[1] if key else None},
    ] + (extra or [])
    return {
        "id": iid, "name": f"Item {iid}", "state": state, "created_at": "2025-01-01T00:00:00Z",
        "updated_at": updated, "group": {"title": group} if group else None, "column_values": cvs,
    }


def first_page(items, cursor):
    return json.dumps({"data": {"boards": [{"items_page": {"cursor": cursor, "items": items}}]}})


def next_page(items, cursor):
    return json.dumps({"data": {"next_items_page": {"cursor": cursor, "items": items}}})


T = dt.datetime


def landings():
    """(board_id, sync_id, page_no, fetched_at, landed_at, body) rows."""
    run1, run2 = T(2026, 1, 5), T(2026, 3, 6)
    p0 = first_page(
        [
            item("1", "2025-02-01T00:00:00Z", owner=json.dumps({"personsAndTeams": [{"id": 7}, {"id": 8}]}), key=("v", '{"checked": true}')),
            item("2", "2025-02-01T00:00:00Z", owner='{"personsAndTeams":[{"id":7', key=("yes", "{bad")),
            item("3", "2025-02-01T00:00:00Z", extra=[{"id": "mystery", "text": "m", "value": None}], group=None),
        ],
        "c1",
    )
    p1 = next_page([item("4", None, amt="5L")], None)
    r2p0 = first_page(
        [
            item("1", "2025-05-01T00:00:00Z", amt="200"),
            item("2", "2025-01-15T00:00:00Z", amt="999"),  # older than run 1's version
            item("3", "2025-06-01T00:00:00Z", state="deleted"),
        ],
        "c2",
    )
    r2p1 = next_page([item("5", "2025-06-01T00:00:00Z", key=("✓", None))], None)
    return [
        (BOARD, 1, 0, run1, run1 + dt.timedelta(minutes=1), p0),
        (BOARD, 1, 0, run1, run1 + dt.timedelta(minutes=1), p0),  # exact copy
        (BOARD, 1, 1, run1, run1 + dt.timedelta(minutes=2), p1[:40]),  # cut off
        (BOARD, 1, 1, run1, run1 + dt.timedelta(days=70), p1),  # lands validly months later
        (BOARD, 2, 0, run2, run2 + dt.timedelta(minutes=1), '{"errors": [{"message": "Rate limit"}]}'),
        (BOARD, 2, 0, run2, run2 + dt.timedelta(minutes=3), r2p0),
        (BOARD, 2, 1, run2, run2 + dt.timedelta(minutes=4), r2p1),
        (BOARD, 2, 2, run2, run2 + dt.timedelta(minutes=5), json.dumps({"data": {"foo": 1}})),
    ]


PAGES_SCHEMA = "board_id bigint, sync_id bigint, page_no int, fetched_at timestamp, landed_at timestamp, body string"


def pages_df(spark):
    return spark.createDataFrame(landings(), PAGES_SCHEMA)


def schemas_df(spark):
    cols = [{"id": i, "title": t, "type": ty, "settings_str": "{}"} for i, t, ty in SCHEMA_COLUMNS]
    return spark.createDataFrame(
        [(BOARD, "Test board", None, cols)],
        "board_id bigint, name string, description string, columns array<struct<id:string,title:string,type:string,settings_str:string>>",
    )
