"""What became of deals, from the item versions that fetch runs have seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions import vocab
from dealscope.operators import clean
from dealscope.operators.delivery_load import CLOSED_STAGES
from dealscope.operators.stage_moves import item_versions

MOVEMENTS = ["added", "reopened", "won", "lost", "removed", "revalued"]


def probability_backtest(flat: DataFrame) -> DataFrame:
    """For each fixed probability, how many of the deals it was applied to were won, and the value it promised.

    ``flat`` is the flattened deals board with ``fetched_at``, ``page_no`` and
    ``item_pos``. A deal counts once for each rule that ever forecast it, with the
    value of its first such forecast, and is judged by its latest version.
    """
    versions = clean.with_effective_probability(clean.clean_deals(item_versions(flat)))
    outcome = versions.groupBy("item_id").agg(F.max_by(F.struct("deal_stage", "deal_value"), "version_at").alias("last"))
    labelled = X.is_true(F.col("closure_probability").isin(list(vocab.LABEL_PROBABILITY)))
    forecasts = versions.where(F.col("effective_prob").isNotNull() & X.not_in(F.col("deal_stage"), CLOSED_STAGES)).select(
        "item_id",
        "version_at",
        F.when(labelled, "label").otherwise("stage").alias("basis"),
        F.when(labelled, F.col("closure_probability")).otherwise(F.col("deal_stage")).alias("rule"),
        "effective_prob",
        "calculated_weighted_value",
    )
    first = forecasts.groupBy("item_id", "basis", "rule").agg(
        F.first("effective_prob").alias("assumed_prob"), F.min_by("calculated_weighted_value", "version_at").alias("forecast")
    )
    won, lost = (X.is_true(F.col("last.deal_stage") == s) for s in CLOSED_STAGES)
    counted = first.join(outcome, "item_id").groupBy("basis", "rule").agg(
        F.first("assumed_prob").alias("assumed_prob"),
        F.count("*").alias("deals"),
        F.count_if(won).alias("won"),
        F.count_if(lost).alias("lost"),
        F.count_if(~won & ~lost).alias("still_open"),
        X.money_sum(F.when(won | lost, F.col("forecast"))).alias("_forecast"),
        X.money_sum(F.when(won, F.col("last.deal_value"))).alias("_won"),
    )
    closed = F.col("won") + F.col("lost")
    return counted.select(
        *["basis", "rule", "assumed_prob", "deals", "won", "lost", "still_open"],
        F.when(closed > 0, X.pct(F.col("won"), closed)).alias("win_pct"),
        X.money_out(F.col("_forecast")).alias("forecast_value"),
        X.money_out(F.col("_won")).alias("won_value"),
    )


def _fetch_date() -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")).alias("fetch_date")


def funnel_bridge(flat: DataFrame, validation: DataFrame) -> DataFrame:
    """How the value of open deals got from one fetch date to the next.

    ``flat`` is the flattened deals board with ``fetched_at``, ``page_no`` and
    ``item_pos``, ``validation`` tells which of its pages were valid. An item keeps
    its newest version until a later fetch brings a newer one. Opening value and
    movements add up to the closing value.
    """
    rows = clean.flag_board(flat, "deals").rows
    on_board = ~F.col(clean.HEADER_FLAG) & ~X.is_true(F.col("state") == "deleted")
    version = F.struct(
        *["updated_at", "fetched_at", "sync_id", "page_no", "item_pos"],
        on_board.alias("here"),
        (on_board & X.not_in(F.col("deal_stage"), CLOSED_STAGES)).alias("open"),
        F.col("deal_stage").alias("stage"),
        F.coalesce("deal_value", F.lit(0.0)).alias("value"),
    )
    by_date = rows.groupBy("item_id", _fetch_date()).agg(F.max(version).alias("v"))
    history = Window.partitionBy("item_id").orderBy("fetch_date")
    now = by_date.withColumn("now", F.max("v").over(history)).withColumn("was", F.lag("now").over(history))
    was_open, was_here, is_open, is_here = (X.is_true(F.col(c)) for c in ("was.open", "was.here", "now.open", "now.here"))
    movement = (
        F.when(is_open & ~was_here, "added")
        .when(is_open & ~was_open, "reopened")
        .when(is_open & (F.col("now.value") != F.col("was.value")), "revalued")
        .when(was_open & ~is_here, "removed")
        .when(was_open & ~is_open & (F.col("now.stage") == CLOSED_STAGES[0]), "won")
        .when(was_open & ~is_open, "lost")
    )
    # Values before and after are added up as they are, so that no difference is rounded.
    sides = F.array(
        F.struct(F.lit(1).alias("deals"), F.when(is_open, F.col("now.value")).alias("value")),
        F.struct(F.lit(0).alias("deals"), F.when(was_open, -F.col("was.value")).alias("value")),
    )
    moved = now.select("fetch_date", movement.alias("movement"), F.explode(sides).alias("s")).where("movement is not null")
    moved = moved.groupBy("fetch_date", "movement").agg(F.sum("s.deals").alias("deals"), X.money_sum(F.col("s.value")).alias("total"))
    dates = validation.where("status = 'ok'").select(_fetch_date()).distinct()
    every = dates.withColumn("movement", F.explode(F.array(*map(F.lit, MOVEMENTS)))).join(moved, ["fetch_date", "movement"], "left")
    every = every.select("fetch_date", "movement", F.coalesce("deals", F.lit(0)).alias("deals"), "total.exact", "total.huge")
    sign = F.when(F.col("movement").isin("added", "reopened"), 1).when(F.col("movement") == "revalued", 0).otherwise(-1)
    net = every.groupBy("fetch_date").agg(F.sum(F.col("deals") * sign).alias("deals"), F.sum("exact").alias("exact"), F.sum("huge").alias("huge"))
    # One row for each fetch date.
    upto = Window.orderBy("fetch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("fetch_date").rowsBetween(Window.unboundedPreceding, -1)
    for name, span in (("opening", before), ("closing", upto)):
        totals = [F.sum(c).over(span).alias(c) for c in ("deals", "exact", "huge")]
        every = every.unionByName(net.select("fetch_date", F.lit(name).alias("movement"), *totals))
    return every.select("fetch_date", "movement", F.coalesce("deals", F.lit(0)).alias("deals"), X.money_out(F.struct("exact", "huge")).alias("value"))
