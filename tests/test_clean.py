"""Raw-board cleaning, quality scoring and filters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealscope.functions import vocab
from dealscope.operators import clean, filters, quality


def raw(spark, columns, data):
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in columns))


def test_drop_header_rows_counts_echoes(spark):
    df = raw(spark, ["Sector/service", "Deal Stage", "Masked Deal value"], [
        ("Energy", "Proposal", "100"),
        (" Sector/service ", "Lead", "5"),
        ("Mining", "Lead", "7"),
    ])
    kept, dropped = clean.drop_header_rows(df)
    assert kept.count() == 2 and dropped.first()[0] == 1


def test_header_test_is_case_sensitive_and_covers_system_columns(spark):
    df = raw(spark, ["item_id", "name", "deal_stage"], [("1", "name", "x"), ("2", "a", "DEAL_STAGE"), ("3", None, None)])
    kept, dropped = clean.drop_header_rows(df)
    assert sorted(r.item_id for r in kept.collect()) == ["2", "3"] and dropped.first()[0] == 1


def test_duplicates_compare_all_columns_with_nulls_equal(spark):
    df = raw(spark, ["item_id", "name"], [("1", None), ("1", None), ("1", "a "), ("1", "a")])
    assert clean.drop_duplicate_rows(df).count() == 3


def test_nullify_sentinels_keeps_other_text_untrimmed(spark):
    df = raw(spark, ["a"], [(" N/A ",), ("\tTBD",), ("unknown",), (" x ",), ("",), ("--",), ("0",)])
    got = [r.a for r in clean.nullify_sentinels(df).collect()]
    assert got == [None, None, None, " x ", None, None, "0"]


def test_resolve_aliases_first_alias_wins_and_later_column_wins():
    cols = ["Deal Value", "masked_deal_value", "Sector", "sector_service", "Stage", "stage "]
    got = clean.resolve_aliases(cols, vocab.DEAL_ALIASES)
    assert got["deal_value"] == "masked_deal_value"
    assert got["sector"] == "sector_service"
    assert got["deal_stage"] == "stage "
    assert got["close_date"] is None


def test_clean_work_orders_from_titled_columns(spark):
    cols = ["item_id", "name", "Execution Status", "Billing Status", "Sector",
            "Amount in Rupees (Excl of GST) (Masked)", "Probable Start Date", "Probable End Date", "Data Delivery Date"]
    df = raw(spark, cols, [
        ("1", "A", "done", "BIlled", "govt", "5L", "2024-03-01", "2024-03-31", "05/04/2024"),
        ("2", "B", "in progress", "partial billed", "rail", "N/A", None, None, None),
        ("3", "C", "Pause / struck", "Stuck", "wind", "₹1,00,000", None, "2024-04-30", None),
    ])
    out = {r.item_id: r for r in clean.clean_work_orders(df).collect()}
    assert [out[i].execution_status for i in "123"] == ["Completed", "Ongoing", "Paused"]
    assert out["1"].delay_days == 5 and out["1"].is_complete and not out["1"].is_on_time
    assert out["3"].delay_days is None and out["3"].is_on_time is False
    assert out["2"].is_missing_amount and not out["1"].is_missing_amount
    assert out["1"].revenue == 500000.0 and out["3"].amount_excl_gst == 100000.0
    assert out["1"].sector == "Government" and out["3"].sector == "wind"
    assert out["1"].is_missing_qty  # absent column counts as missing


def test_on_time_counts_null_delay(spark):
    cols = ["item_id", "execution_status", "probable_end_date", "data_delivery_date"]
    df = raw(spark, cols, [("1", "Completed", None, None), ("2", "Completed", "2024-01-10", "2024-01-09"), ("3", None, None, None)])
    out = {r.item_id: (r.is_complete, r.is_on_time) for r in clean.clean_work_orders(df).collect()}
    assert out == {"1": (True, True), "2": (True, True), "3": (False, False)}


def test_clean_deals_columns_and_weighting(spark):
    cols = ["item_id", "name", "state", "group_title", "created_at", "updated_at", "masked_deal_value",
            "sector_service", "deal_stage", "deal_status", "closure_probability", "close_date_a", "owner_code", "notes"]
    df = raw(spark, cols, [
        ("1", " Alpha", "active", "", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00+05:30", "₹2,00,000",
         "agri", "f. negotiations", "active", "very high", "15/03/2024", " OWNER_7", "n"),
        ("1", " Alpha", "active", "", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00+05:30", "₹2,00,000",
         "agri", "f. negotiations", "active", "very high", "15/03/2024", " OWNER_7", "n"),
        ("2", "b", "active", "", None, None, " masked_deal_value", None, None, None, None, None, None, None),
    ])
    rows = clean.clean_deals(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.deal_value == 200000.0 and r.sector == "Agriculture" and r.deal_stage == "Negotiation" == r.stage
    assert r.probability == 0.8 and r.weighted_value == pytest.approx(160000.0)
    assert r.updated_at == dt.datetime(2024, 1, 31, 18, 30) and r.close_date == dt.datetime(2024, 3, 15)
    assert r.owner_code == " OWNER_7" == r.owner and r.group_title is None and r.notes == "n"
    assert r.created_date is None and r.client_code is None


def test_quality_profile_and_scores(spark):
    cols = ["item_id", "name", "Sector/service", "Deal Stage", "Masked Deal value"]
    df = raw(spark, cols, [("1", "a", "Energy", "Lead", "500000"), ("2", "b", "Mining", "Lead", ""), ("3", "c", "Aviation", "Demo", None)])
    flagged = clean.flag_board(df, "deals")
    prof = quality.board_profile(flagged)
    fields = {r.field: (r.missing_count, r.missing_pct, r.is_missing) for r in quality.field_completeness(prof).collect()}
    assert fields["deal_value"] == (2, 66.7, True)
    assert fields["sector"] == (0, 0.0, False)
    assert fields["owner_code"] == (3, 100.0, True)
    warnings = [(r.ordinal, r.code, r.field) for r in quality.quality_warnings(prof).orderBy("ordinal").collect()]
    assert warnings[0] == (1, "field_sparse", "deal_value")
    scores = quality.board_quality(prof).first()
    # (33.3 + 0 + 0 + 0 + 0 + 0 + 0 + 0) over 8 key fields
    assert scores.overall_completeness == pytest.approx(round((33.3 + 100 + 100) / 8, 1))
    assert scores.has_caveat


def test_empty_board_quality(spark):
    df = raw(spark, ["item_id", "name", "Deal Stage"], [("1", "x", "Deal Stage")])
    prof = quality.board_profile(clean.flag_board(df, "deals"))
    assert quality.field_completeness(prof).count() == 0
    w = quality.quality_warnings(prof).collect()
    assert [(r.code, r.ordinal) for r in w] == [("no_rows", 1)]
    s = quality.board_quality(prof).first()
    assert (s.total_rows, s.header_rows_dropped, s.overall_completeness, s.has_caveat) == (0, 1, 0.0, True)


def test_combined_quality_and_grades(spark):
    scores = spark.createDataFrame(
        [("deals", 80.0, 2, False, 10), ("work_orders", 95.0, 1, False, 5), ("other", 0.0, 1, True, 0)],
        "board string, overall_completeness double, warning_count long, has_caveat boolean, raw_rows long",
    )
    comb = quality.combined_quality(scores).first()
    assert (comb.boards, comb.overall_completeness, comb.warning_count, comb.has_caveat) == (2, 87.5, 3, False)
    grades = {r.scope: r.grade for r in quality.quality_grade(scores, quality.combined_quality(scores)).collect()}
    assert grades == {"deals": "warn", "work_orders": "good", "other": "bad", "combined": "warn"}
    none = quality.combined_quality(scores.where(F.lit(False))).first()
    assert (none.boards, none.overall_completeness) == (0, 100.0)


def test_sector_filter_falls_back_per_board(spark):
    deals = spark.createDataFrame([("1", "Energy"), ("2", "Mining"), ("3", None)], "item_id string, sector string")
    orders = spark.createDataFrame([("9", "Mining")], "item_id string, sector string")
    out = {(r.board, r.item_id, r.fallback) for r in filters.filter_sector_or_all(deals, orders, "energy").collect()}
    assert out == {("deals", "1", False), ("work_orders", "9", True)}
    allkept = filters.filter_sector_or_all(deals, orders, "Powerline").where("board = 'deals'").count()
    assert allkept == 3


def test_strict_sector_filter_errors_with_available_sectors(spark):
    deals = spark.createDataFrame([("1", "Energy"), ("2", "Mining")], "item_id string, sector string")
    orders = spark.createDataFrame([("9", "Mining")], "item_id string, sector string")
    with pytest.raises(filters.NoMatchingSector) as err:
        filters.filter_sector_strict(deals, orders, "Aviation")
    assert [r.sector for r in err.value.available.collect()] == ["Energy", "Mining"] and "Energy, Mining" in str(err.value)
    assert filters.filter_sector_strict(deals, orders, "mining").count() == 2


def test_owner_stage_status_and_date_filters(spark):
    deals = spark.createDataFrame(
        [("1", " OWNER_007", "Proposal", dt.datetime(2026, 7, 1)), ("2", None, None, dt.datetime(2026, 10, 1)), ("3", "owner_1", "proposal", None)],
        "item_id string, owner_code string, deal_stage string, close_date timestamp",
    )
    assert [r.item_id for r in filters.filter_owner(deals, "OWNER_00").collect()] == ["1"]
    assert sorted(r.item_id for r in filters.filter_deal_stage(deals, "PROPOSAL").collect()) == ["1", "3"]
    assert [r.item_id for r in filters.filter_date_window(deals, dt.datetime(2026, 8, 5)).collect()] == ["1"]
    orders = spark.createDataFrame([("9", "Completed"), ("8", None)], "item_id string, execution_status string")
    assert [r.item_id for r in filters.filter_execution_status(orders, "completed").collect()] == ["9"]


def test_format_money(spark):
    df = spark.createDataFrame([(None,), (25000000.0,), (-150000.0,), (12345.5,), (12344.5,), (99999.0,)], "deal_value double")
    got = dict(clean.format_money_columns(df).collect())
    assert got == {None: "N/A", 25000000.0: "₹2.50 Cr", -150000.0: "₹-1.50 L", 12345.5: "₹12,346", 12344.5: "₹12,344", 99999.0: "₹99,999"}
    usd = dict(clean.format_money_columns(df, "USD").collect())
    assert usd[25000000.0] == "$25,000,000"


def test_strict_sector_job_returns_no_rows_on_unknown_sector(spark, small_dir):
    from dealscope import jobs

    out = jobs.filter_sector_strict(spark, small_dir, sector="Powerline")
    assert out.columns == ["board", "item_id", "sector"] and out.count() == 0


def test_only_cells_that_hold_a_title_are_trimmed_to_find_header_rows(spark):
    rows = [("  stage ", "x"), ("stages", None), (None, None), ("Stage", "stage"), ("x", " owner\t"), ("", "")]
    df = spark.createDataFrame(rows, "stage string, owner string")
    flag = clean.header_row_flag(df)
    assert [r.header for r in df.select(flag.alias("header")).collect()] == [True, False, False, False, True, False]
    assert str(flag).lower().count("contains(") == 2
