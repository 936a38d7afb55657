"""Jobs against reference SQL run by DuckDB over the same raw tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from dealscope import jobs
from dealscope.operators import clean, linkage
from dealscope.sources import boards, pages

CASES = {
    "drop_duplicate_rows": (jobs.drop_duplicate_rows, clean.DISTINCT_RAW_DEALS_SQL),
    "drop_header_rows": (jobs.drop_header_rows, clean.NON_HEADER_DEALS_SQL),
    "nullify_sentinels": (jobs.nullify_sentinels, clean.NULLED_DEALS_SQL),
    "conform_columns": (jobs.conform_columns, clean.CONFORMED_DEALS_SQL),
    "parse_money_columns": (jobs.parse_money_columns, clean.MONEY_TEXT_AMOUNTS_SQL),
    "canonicalize_labels": (jobs.canonicalize_labels, clean.LABELS_BY_DICTIONARY_SQL),
    "board_load_status": (jobs.board_load_status, boards.BOARD_ROW_COUNTS_SQL),
    "board_schema_catalog": (jobs.board_schema_catalog, pages.BOARD_COLUMN_CATALOG_SQL),
    "landed_page_validation": (jobs.landed_page_validation, pages.PAGE_VALIDATION_SQL),
    "sync_completeness": (jobs.sync_completeness, pages.RUN_COMPLETENESS_SQL),
    "link_key_classes": (jobs.link_key_classes, linkage.LINK_KEY_CLASSES_SQL),
    "link_key_sets": (jobs.link_key_sets, linkage.LINK_KEY_SETS_SQL),
}

TABLES = ["deal_board", "order_board", "api_pages", "board_schemas"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, t)}.parquet')")
            cons[folder] = con
        return cons[folder]

    return get


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, duck, folder, name):
    job, sql = CASES[name]
    got = job(spark, os.path.join(data_root, folder))
    want_cur = duck(folder).execute(sql)
    want_cols = [d[0] for d in want_cur.description]
    want = want_cur.fetchall()
    assert got.columns == want_cols
    assert _rows(got.collect()) == _rows(want)
