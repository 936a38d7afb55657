"""Money, date and label parsing on single-column inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions import vocab

MONEY_CASES = [
    ("7315.25", 7315.25),
    ("₹48,36,900", 4836900.0),
    ("€2,222", 2222.0),
    ("\u00a031 900\t", 31900.0),
    ("£64 k", 64000.0),
    ("7L", 700000.0),
    ("0.125CR", 1250000.0),
    ("6.5l - 9l", 650000.0),
    ("3cR", 30000000.0),
    (".5K", 500.0),
    ("8e2", 800.0),
    ("6.25E+3k", 6250000.0),
    ("00", 0.0),
    (None, None),
    (" \t", None),
    ("Undefined", None),
    ("nan", None),
    ("--", None),
    ("-77", None),
    ("6e-2", None),
    ("9 lacs", None),
    ("Rs 41", None),
    ("8f", None),
    ("2_500", None),
    ("Infinity", None),
    ("9e999", None),
    ("1.2.3", None),
    ("₹ 812/-", None),
    ("deal value", None),
]


def test_parse_money(spark):
    df = spark.createDataFrame([(r,) for r, _ in MONEY_CASES], "raw string")
    got = dict(df.select("raw", X.parse_money("raw").alias("v")).collect())
    for raw, want in MONEY_CASES:
        assert got[raw] == pytest.approx(want) if want is not None else got[raw] is None, raw


DATE_CASES = [
    ("2027-11-09", dt.datetime(2027, 11, 9)),
    ("2027-1-9", dt.datetime(2027, 1, 9)),
    ("29/11/2027", dt.datetime(2027, 11, 29)),
    ("29-11-2027", dt.datetime(2027, 11, 29)),
    ("9 Nov 2027", dt.datetime(2027, 11, 9)),
    ("9 nOVEMBER 2027", dt.datetime(2027, 11, 9)),
    ("Nov 9, 2027", dt.datetime(2027, 11, 9)),
    ("9-Nov-2027", dt.datetime(2027, 11, 9)),
    ("2027-11-09T06:07:08", dt.datetime(2027, 11, 9, 6, 7, 8)),
    ("08/09/2027", dt.datetime(2027, 9, 8)),
    ("11/29/2027", dt.datetime(2027, 11, 29)),
    ("11-29-2027", dt.datetime(2027, 11, 29)),
    ("2027/11/9", dt.datetime(2027, 11, 9)),
    ("2027-11-09T01:30:00+03:00", dt.datetime(2027, 11, 8, 22, 30)),
    ("2027-11-09T23:30:00-0200", dt.datetime(2027, 11, 10, 1, 30)),
    ("2027-11-09T06:07:08Z", dt.datetime(2027, 11, 9, 6, 7, 8)),
    ("2027-11-09 6:07", dt.datetime(2027, 11, 9, 6, 7)),
    ("\u2003 2027-11-09\n", dt.datetime(2027, 11, 9)),
    ("31/11/2027", None),
    ("2027-02-29", None),
    ("next Tuesday", None),
    ("20271109", None),
    ("Q4 2027", None),
    ("?", None),
    (None, None),
]


def test_parse_timestamp(spark):
    df = spark.createDataFrame([(r,) for r, _ in DATE_CASES], "raw string")
    got = dict(df.select("raw", X.parse_timestamp("raw").alias("v")).collect())
    for raw, want in DATE_CASES:
        assert got[raw] == want, raw


LABEL_CASES = [
    ("billing_status", "FULLY billed", "Billed"),
    ("billing_status", " Stuck", "Stuck"),
    ("execution_status", "in-Progress", "Ongoing"),
    ("execution_status", "HOLD", "Paused"),
    ("execution_status", "details pending from client", "Pending"),
    ("execution_status", "pending\t", "Not Started"),
    ("deal_stage", "i. POC", "Demo"),
    ("deal_stage", "K. amount accrued", "Closed Won"),
    ("deal_stage", "warm", "warm"),
    ("deal_status", "Not relevant at all", "Dead"),
    ("sector", "Farming", "Agriculture"),
    ("sector", "oil and gas", "Energy"),
    ("sector", "\u00a0supply chain ", "Logistics"),
    ("sector", " Space tourism ", "Space tourism"),
    ("invoice_status", "cancelled", "Cancelled"),
    ("wo_billed_status", "CLOSE", "Closed"),
    ("closure_probability", "very low", "Low"),
    ("closure_probability", "7/10", "7/10"),
    ("sector", "#N/A", None),
    ("sector", "\t", None),
]


@pytest.mark.parametrize("dictionary,raw,want", LABEL_CASES)
def test_canonical_label(spark, dictionary, raw, want):
    df = spark.createDataFrame([(raw,)], "raw string")
    got = df.select(X.canonical_label("raw", vocab.LABEL_DICTIONARIES[dictionary])).first()[0]
    assert got == want


def test_strip_matches_python_whitespace(spark):
    # Every character Python's str.strip() removes is removed, and no other.
    text = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())
    df = spark.createDataFrame([(text + "a b" + text,), ("​x​",)], "raw string")
    got = [r[0] for r in df.select(X.strip("raw")).collect()]
    assert got == ["a b", "​x​"]


def test_pct_and_rounding(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 0), (1, 16), (3, 2000), (5, None)], "a long, b long")
    got = [r[0] for r in df.select(X.pct(F.col("a"), F.col("b"))).collect()]
    assert got == [33.3, 66.7, 0.0, 6.2, 0.2, 0.0]


def test_floor_days_rounds_down(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 31), dt.datetime(2024, 4, 5)), (dt.datetime(2024, 3, 31, 12), dt.datetime(2024, 3, 31))],
        "a timestamp, b timestamp",
    )
    got = [r[0] for r in df.select(X.floor_days(F.col("a"), F.col("b"))).collect()]
    assert got == [5, -1]


def test_scaled_money_keeps_every_decimal(spark):
    from dealscope.functions import exprs

    row = spark.range(1).select(exprs.parse_money("'1.123456789Cr'").alias("a"), exprs.parse_money("'123456789012.25'").alias("b")).first()
    assert (row.a, row.b) == (11234567.89, 123456789012.25)
