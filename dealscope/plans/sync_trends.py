"""Per-fetch-run trends: funnel figures and board quality of every run.

Each run's items (each valid page used once) are flattened, cleaned with the
board's cleaner and reported with the run id as a group key, so every run is
scored on its own rows in one pass over all runs, with no loop per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions import vocab
from dealscope.operators import clean, quality, sales
from dealscope.session import materialise
from dealscope.sources import pages as P

BOARDS = {vocab.DEALS_BOARD_ID: "deals", vocab.ORDERS_BOARD_ID: "work_orders"}


def _run_items(pages: DataFrame, schemas: DataFrame, board_id: int) -> DataFrame:
    # The scanned items are read twice (unknown column ids, then the flat
    # rows); storing them once keeps the JSON parse to one pass.
    items = materialise(P.board_items_scan(pages, board_id), "scanned-items")
    return P.board_items_flatten(items, schemas, board_id)


def _valid_runs(validation: DataFrame) -> DataFrame:
    """The fetch runs with at least one valid page, which may hold no items."""
    pages = validation.where(F.col("status") == "ok")
    return pages.groupBy("sync_id").agg(F.first("board_id").alias("board_id"), F.min("fetched_at").alias("fetched_at"))


def funnel_by_sync(pages: DataFrame, schemas: DataFrame, board_id: int = vocab.DEALS_BOARD_ID, currency: str = "INR") -> DataFrame:
    """Funnel headline figures of every fetch run of the deals board; zeros for a run without items."""
    pages = materialise(P.classify_landings(pages.where(F.col("board_id") == board_id)), "landings")
    flagged = clean.flag_board(_run_items(pages, schemas, board_id), "deals", group_by=["sync_id"])
    figures = sales.funnel_totals(flagged.table, currency, group_by=["sync_id"])
    runs = _valid_runs(P.landed_page_validation(pages)).drop("board_id")
    return runs.join(figures, "sync_id", "left").fillna(0).fillna(currency, ["currency"]).orderBy("sync_id")


def sync_quality_trend(pages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Completeness score of every fetch run's items after cleaning, with run completeness.

    A run without items scores as an empty board does: 0, with one warning.
    """
    pages = materialise(P.classify_landings(pages), "landings")
    scored = None
    for board_id, board in BOARDS.items():
        flagged = clean.flag_board(_run_items(pages, schemas, board_id), board, group_by=["sync_id"])
        part = quality.board_quality(quality.board_profile(flagged)).select(
            "sync_id", "total_rows", "overall_completeness", "warning_count", "has_caveat"
        )
        scored = part if scored is None else scored.unionByName(part)
    validation = materialise(P.landed_page_validation(pages), "page-validation")
    complete = P.sync_completeness(validation).select("sync_id", "complete")
    runs = _valid_runs(validation).where(F.col("board_id").isin(list(BOARDS)))
    return (
        runs.join(scored, "sync_id", "left")
        .fillna({"total_rows": 0, "overall_completeness": 0.0, "warning_count": 1, "has_caveat": True})
        .join(complete, "sync_id")
        .select("board_id", "sync_id", "fetched_at", "total_rows", "overall_completeness", "warning_count", "has_caveat", "complete")
        .orderBy("sync_id")
    )
