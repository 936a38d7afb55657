"""Texts that cleaning could not make sense of, for people to correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions import vocab
from dealscope.operators import clean

SYSTEM_DATES = ["created_at", "updated_at"]
# Board -> title aliases, amount, date and label columns, and the amount that a row is worth.
REVIEWED = {
    "deals": (
        vocab.DEAL_ALIASES,
        ["deal_value"],
        ["close_date", "tentative_close_date", "created_date"],
        ["sector", "deal_stage", "deal_status", "closure_probability"],
        "deal_value",
    ),
    "work_orders": (
        vocab.ORDER_ALIASES,
        list(vocab.ORDER_AMOUNT_FLAGS),
        vocab.ORDER_DATE_COLUMNS,
        ["execution_status", "billing_status", "wo_billed_status", "invoice_status", "sector"],
        "amount_excl_gst",
    ),
}


def _unknown_label(cell: str, dictionary: str) -> Column:
    known = ", ".join(X.sql_string(t) for t in vocab.lookup_table(vocab.LABEL_DICTIONARIES[dictionary]))
    return F.expr(f"lower({X.strip_sql(cell)}) NOT IN ({known})")


def cleaning_review_list(raw: DataFrame, board: str) -> DataFrame:
    """Each text of a raw board that no amount, date or label could be read from, with its rows and their value.

    Texts that differ in case or outer white space only are one entry.
    Placeholders are blanks, not problems. Columns that the board lacks are skipped.
    """
    aliases, amounts, dates, labels, worth = REVIEWED[board]
    rows = clean.nullify_sentinels(clean.drop_header_rows(clean.drop_duplicate_rows(raw))[0])
    source = clean.resolve_aliases([c for c in rows.columns if c not in clean.SYSTEM_COLUMNS], aliases)
    cell = {c: X.col_sql(s) for c, s in source.items() if s} | {c: X.col_sql(c) for c in SYSTEM_DATES if c in rows.columns}
    checks = [(c, "amount", X.parse_money(cell[c]).isNull()) for c in amounts if c in cell]
    checks += [(c, "date", X.parse_timestamp(cell[c]).isNull()) for c in [*SYSTEM_DATES, *dates] if c in cell]
    checks += [(c, "label", _unknown_label(cell[c], c)) for c in labels if c in cell]
    found = [
        F.when(F.expr(cell[c]).isNotNull() & wrong, F.struct(F.lit(c).alias("column_name"), F.lower(X.strip(cell[c])).alias("text"), F.lit(problem).alias("problem")))
        for c, problem, wrong in checks
    ]
    problems = F.array_compact(F.array(*found).cast("array<struct<column_name: string, text: string, problem: string>>"))
    value = X.parse_money(cell[worth]) if worth in cell else F.lit(None).cast("double")
    listed = rows.select("item_id", value.alias("value"), F.explode(problems).alias("p"))
    return (
        listed.groupBy("p.column_name", "p.text", "p.problem")
        .agg(F.count("*").alias("row_count"), X.money_sum(F.col("value")).alias("_value"), F.min("item_id").alias("example_item_id"))
        .select(F.lit(board).alias("board"), "column_name", "text", "problem", "row_count", X.money_out(F.col("_value")).alias("affected_value"), "example_item_id")
    )
