"""Row filters applied to clean boards before reporting.

Equality filters ignore case; null never matches. The sector filter with
fallback decides per board whether anything matched through a scalar
subquery (one aggregate evaluated once, its value broadcast as a constant),
so the decision never funnels rows through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.operators.sales import DEFAULT_AS_OF, available_sectors, in_window, quarter_bounds


def _equals_ignoring_case(c: Column, value: str) -> Column:
    return X.is_true(F.lower(c) == F.lit(value.lower()))


def sector_filter_notes(deals: DataFrame, orders: DataFrame, sector: str) -> DataFrame:
    """Per board: whether a row has the sector, or else the whole board is kept, and how many rows remain."""
    notes = []
    for board, rows in (("deals", deals), ("work_orders", orders)):
        n = rows.agg(F.count_if(_equals_ignoring_case(F.col("sector"), sector)).alias("n"), F.count(F.lit(1)).alias("total"))
        notes.append(
            n.select(
                F.lit(board).alias("board"),
                F.lit(sector).alias("sector"),
                (F.col("n") > 0).alias("matched"),
                (F.col("n") == 0).alias("fallback"),
                F.when(F.col("n") > 0, F.col("n")).otherwise(F.col("total")).alias("kept_rows"),
            )
        )
    return notes[0].unionByName(notes[1])


def note_text(notes: DataFrame) -> str:
    """The notes of ``sector_filter_notes`` (one row per board) in words."""
    said = []
    for n in sorted(notes.collect()):
        if n.fallback:
            said.append(f"no {n.board} row has sector '{n.sector}'; kept every {n.board} row ({n.kept_rows})")
        else:
            said.append(f"kept {n.kept_rows} {n.board} rows with sector '{n.sector}'")
    return "; ".join(said)


def kept_by_sector(deals: DataFrame, orders: DataFrame, notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both boards as ``notes`` decided: only the sector's rows, or the whole board."""
    decided = {n.board: n for n in notes.collect()}
    deal, order = decided["deals"], decided["work_orders"]
    return (
        deals if deal.fallback else strict_sector_rows(deals, deal.sector),
        orders if order.fallback else strict_sector_rows(orders, order.sector),
    )


def filter_sector_or_all(deals: DataFrame, orders: DataFrame, sector: str, notes: DataFrame | None = None) -> DataFrame:
    """Kept rows of both boards, each decided on its own, with the fallback flag."""
    notes = notes if notes is not None else sector_filter_notes(deals, orders, sector)
    fallback = {n.board: n.fallback for n in notes.collect()}
    out = [
        kept.select(F.lit(board).alias("board"), "item_id", "sector", F.lit(fallback[board]).alias("fallback"))
        for board, kept in zip(("deals", "work_orders"), kept_by_sector(deals, orders, notes))
    ]
    return out[0].unionByName(out[1])


class NoMatchingSector(ValueError):
    """No deal has the requested sector; ``available`` is the table of those there are."""

    def __init__(self, sector: str, available: DataFrame):
        some = [r.sector for r in available.limit(NAMED_SECTORS).collect()]
        super().__init__(f"no deal has sector '{sector}'; available sectors: {', '.join(some)}{', ...' if len(some) == NAMED_SECTORS else ''}")
        self.sector = sector
        self.available = available


# Sectors are free text: an error message names the first ones only.
NAMED_SECTORS = 30


def filter_sector_strict(deals: DataFrame, orders: DataFrame, sector: str, check: bool = True) -> DataFrame:
    """Rows of the sector on both boards; an error listing sectors when no deal matches.

    The check stops at the first matching row.
    """
    match = _equals_ignoring_case(F.col("sector"), sector)
    d = deals.where(match)
    if check and d.limit(1).count() == 0:
        raise NoMatchingSector(sector, available_sectors(deals))
    o = orders.where(match)
    return d.select(F.lit("deals").alias("board"), "item_id", "sector").unionByName(
        o.select(F.lit("work_orders").alias("board"), "item_id", "sector")
    )


def strict_sector_rows(rows: DataFrame, sector: str) -> DataFrame:
    return rows.where(_equals_ignoring_case(F.col("sector"), sector))


def filter_deal_stage(deals: DataFrame, stage: str) -> DataFrame:
    return deals.where(_equals_ignoring_case(F.col("deal_stage"), stage))


def filter_execution_status(orders: DataFrame, status: str) -> DataFrame:
    return orders.where(_equals_ignoring_case(F.col("execution_status"), status))


def filter_owner(deals: DataFrame, pattern: str) -> DataFrame:
    """Deals whose lower-cased owner code contains a match of the lower-cased regex."""
    return deals.where(X.is_true(F.lower(F.col("owner_code")).rlike(pattern.lower())))


def filter_date_window(
    deals: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    column: str = "close_date",
) -> DataFrame:
    """Deals dated in [start, end); by default the calendar quarter of as_of."""
    q_start, q_end = quarter_bounds(as_of)
    return deals.where(in_window(F.col(column), start or q_start, end or q_end))
