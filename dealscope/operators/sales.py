"""Deal-funnel and win/loss reports over the clean deals table.

Every report is a single hash aggregation (global or keyed by a label with a
handful of values), so map-side partial aggregation absorbs hot owners and
names, and only a few rows per task cross the network. Money is summed as
exact decimals and rounded half to even at the end.

Shared row sets (a null stage is inside every negated set):
active = stage is not Closed Lost; won = Closed Won; closed = won or lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions.onepass import OnePass
from dealscope.operators.clean import with_effective_probability

WON = "Closed Won"
LOST = "Closed Lost"
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.UTC)


def is_won(stage: Column | None = None) -> Column:
    return X.is_true((stage if stage is not None else F.col("deal_stage")) == F.lit(WON))


def is_lost() -> Column:
    return X.is_true(F.col("deal_stage") == F.lit(LOST))


def is_closed() -> Column:
    return is_won() | is_lost()


def is_active() -> Column:
    return ~is_lost()


def is_open() -> Column:
    return ~is_closed()


def _weighted(deals: DataFrame) -> DataFrame:
    if "calculated_weighted_value" in deals.columns:
        return deals
    return with_effective_probability(deals)


def funnel_totals_pass(currency: str = "INR") -> OnePass:
    """Deal counts, active funnel value, weighted value and average deal size.

    Needs ``calculated_weighted_value`` (``with_effective_probability``).
    """
    aggs = [
        ("total_deals", F.count(F.lit(1))),
        ("active_deals", F.count_if(is_active())),
        ("won_deals", F.count_if(is_won())),
        ("_active_value", X.money_sum(F.when(is_active(), F.col("deal_value")))),
        ("_weighted_value", X.money_sum(F.when(is_active(), F.col("calculated_weighted_value")))),
        ("_all_value", X.money_sum(F.col("deal_value"))),
        ("_valued", F.count("deal_value")),
    ]

    def finish(a: DataFrame, keys: list[str]) -> DataFrame:
        return a.select(
            *keys,
            "total_deals",
            "active_deals",
            "won_deals",
            F.lit(currency).alias("currency"),
            X.money_out(F.col("_active_value")).alias("total_pipeline_value"),
            X.money_out(F.col("_weighted_value")).alias("weighted_pipeline_value"),
            X.ratio_money(F.col("_all_value"), F.col("_valued")).alias("avg_deal_size"),
        )

    return OnePass(aggs, finish)


def funnel_totals(deals: DataFrame, currency: str = "INR", group_by: list[str] | None = None) -> DataFrame:
    """Deal counts, active funnel value, weighted value and average deal size."""
    return funnel_totals_pass(currency).run(_weighted(deals), group_by)


def funnel_by_stage(deals: DataFrame) -> DataFrame:
    """Per stage: count, value, weighted value and unlabelled-probability exposure."""
    d = _weighted(deals)
    no_label = F.col("closure_probability").isNull()
    agg = d.groupBy(X.label_or_unknown(F.col("deal_stage")).alias("deal_stage")).agg(
        F.count(F.lit(1)).alias("count"),
        X.money_sum(F.col("deal_value")).alias("_total"),
        X.money_sum(F.col("calculated_weighted_value")).alias("_weighted"),
        F.count_if(no_label).alias("null_probability_count"),
        X.money_sum(F.when(no_label, F.col("deal_value"))).alias("_null_value"),
    )
    return agg.select(
        "deal_stage",
        "count",
        X.money_out(F.col("_total")).alias("total_value"),
        X.money_out(F.col("_weighted")).alias("weighted_value"),
        "null_probability_count",
        X.money_out(F.col("_null_value")).alias("null_probability_value"),
        X.ratio_money(F.col("_total"), F.col("count")).alias("avg_value"),
    ).orderBy("deal_stage")


def funnel_by_status(deals: DataFrame) -> DataFrame:
    """Per deal status: count, value and weighted value."""
    d = _weighted(deals)
    agg = d.groupBy(X.label_or_unknown(F.col("deal_status")).alias("deal_status")).agg(
        F.count(F.lit(1)).alias("count"),
        X.money_sum(F.col("deal_value")).alias("_total"),
        X.money_sum(F.col("calculated_weighted_value")).alias("_weighted"),
    )
    return agg.select(
        "deal_status",
        "count",
        X.money_out(F.col("_total")).alias("total_value"),
        X.money_out(F.col("_weighted")).alias("weighted_value"),
    ).orderBy("deal_status")


def probability_coverage_pass() -> OnePass:
    """Count and value of deals with and without a closure-probability label."""
    has = F.col("closure_probability").isNotNull()
    aggs = [
        ("n_with", F.count_if(has)),
        ("v_with", X.money_sum(F.when(has, F.col("deal_value")))),
        ("n_without", F.count_if(~has)),
        ("v_without", X.money_sum(F.when(~has, F.col("deal_value")))),
    ]

    def finish(a: DataFrame, keys: list[str]) -> DataFrame:
        # Both rows always exist: the global aggregate, unpivoted.
        rows = F.array(
            F.struct(F.lit(True).alias("has_probability"), F.col("n_with").alias("deal_count"), F.col("v_with").alias("v")),
            F.struct(F.lit(False).alias("has_probability"), F.col("n_without").alias("deal_count"), F.col("v_without").alias("v")),
        )
        return a.select(F.inline(rows)).select("has_probability", "deal_count", X.money_out(F.col("v")).alias("total_value"))

    return OnePass(aggs, finish)


def probability_coverage(deals: DataFrame) -> DataFrame:
    return probability_coverage_pass().run(deals)


def quarter_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """First midnight of as_of's calendar quarter and of the next quarter."""
    q0 = (as_of.month - 1) // 3 * 3 + 1
    start = dt.datetime(as_of.year, q0, 1, tzinfo=dt.UTC)
    end = dt.datetime(as_of.year + (1 if q0 == 10 else 0), 1 if q0 == 10 else q0 + 3, 1, tzinfo=dt.UTC)
    return start, end


def in_window(c: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Half-open [start, end) test on a UTC timestamp; null is outside."""
    return X.is_true((c >= F.lit(start)) & (c < F.lit(end)))


def current_quarter_closings_pass(as_of: dt.datetime = DEFAULT_AS_OF) -> OnePass:
    """Count and value of deals whose close date is in as_of's quarter (lost included)."""
    start, end = quarter_bounds(as_of)
    inq = in_window(F.col("close_date"), start, end)
    label = f"Q{(as_of.month - 1) // 3 + 1} {as_of.year}"
    aggs = [("deal_count", F.count_if(inq)), ("_v", X.money_sum(F.when(inq, F.col("deal_value"))))]

    def finish(a: DataFrame, keys: list[str]) -> DataFrame:
        return a.select(*keys, F.lit(label).alias("quarter_label"), "deal_count", X.money_out(F.col("_v")).alias("total_value"))

    return OnePass(aggs, finish)


def current_quarter_closings(deals: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return current_quarter_closings_pass(as_of).run(deals)


def sector_deal_metrics(deals: DataFrame) -> DataFrame:
    """Per sector: counts, total, won and active value, win rate, average size."""
    agg = deals.groupBy(X.label_or_unknown(F.col("sector")).alias("sector")).agg(
        F.count(F.lit(1)).alias("deal_count"),
        X.money_sum(F.col("deal_value")).alias("_total"),
        X.money_sum(F.when(is_won(), F.col("deal_value"))).alias("_won"),
        X.money_sum(F.when(is_active(), F.col("deal_value"))).alias("_active"),
        F.count_if(is_won()).alias("_n_won"),
        F.count("deal_value").alias("_valued"),
    )
    return agg.select(
        "sector",
        "deal_count",
        X.money_out(F.col("_total")).alias("total_value"),
        X.money_out(F.col("_won")).alias("won_value"),
        X.money_out(F.col("_active")).alias("active_pipeline"),
        X.pct(F.col("_n_won"), F.col("deal_count")).alias("win_rate_pct"),
        X.ratio_money(F.col("_total"), F.col("_valued")).alias("avg_deal_size"),
    )


def win_loss_totals_pass() -> OnePass:
    """Closed, won and lost counts, won revenue and win rate among closed deals."""
    aggs = [
        ("total_deals", F.count(F.lit(1))),
        ("total_closed", F.count_if(is_closed())),
        ("total_won", F.count_if(is_won())),
        ("_won_value", X.money_sum(F.when(is_won(), F.col("deal_value")))),
    ]

    def finish(a: DataFrame, keys: list[str]) -> DataFrame:
        return a.select(
            *keys,
            "total_deals",
            "total_closed",
            "total_won",
            (F.col("total_closed") - F.col("total_won")).alias("total_lost"),
            X.money_out(F.col("_won_value")).alias("revenue_from_won"),
            X.pct(F.col("total_won"), F.col("total_closed")).alias("overall_win_rate_pct"),
        )

    return OnePass(aggs, finish)


def win_loss_totals(deals: DataFrame) -> DataFrame:
    return win_loss_totals_pass().run(deals)


def deal_cycle_time_pass() -> OnePass:
    """Mean whole days from creation to close over won deals with both dates."""
    cycle = X.floor_days(F.col("created_date"), F.col("close_date"))
    usable = is_won() & F.col("created_date").isNotNull() & F.col("close_date").isNotNull()
    aggs = [("won_with_dates", F.count_if(usable)), ("_days", F.sum(F.when(usable, cycle)))]

    def finish(a: DataFrame, keys: list[str]) -> DataFrame:
        mean = F.try_divide(F.col("_days").cast(X.COUNT), F.col("won_with_dates").cast(X.COUNT))
        return a.select(*keys, "won_with_dates", F.bround(mean, 1).cast("double").alias("avg_deal_cycle_days"))

    return OnePass(aggs, finish)


def deal_cycle_time(deals: DataFrame) -> DataFrame:
    return deal_cycle_time_pass().run(deals)


def top_closers(deals: DataFrame, k: int = 10) -> DataFrame:
    """The k owners with the most won deals (ties by owner code)."""
    agg = deals.where(F.col("owner_code").isNotNull()).groupBy("owner_code").agg(
        F.count_if(is_won()).alias("deals_won"),
        F.count_if(is_closed()).alias("deals_closed"),
        X.money_sum(F.when(is_won(), F.col("deal_value"))).alias("_won_value"),
    )
    return (
        agg.select(
            "owner_code",
            "deals_won",
            "deals_closed",
            X.pct(F.col("deals_won"), F.col("deals_closed")).alias("win_rate_pct"),
            X.money_out(F.col("_won_value")).alias("revenue_won"),
        )
        .orderBy(F.desc("deals_won"), F.asc("owner_code"))
        .limit(k)
    )


def top_sector(deals: DataFrame) -> DataFrame:
    """The sector with the largest total value; ties to the smallest name, Unknown last."""
    m = sector_deal_metrics(deals)
    return (
        m.orderBy(F.desc("total_value"), (F.col("sector") == F.lit("Unknown")).asc(), F.asc("sector"))
        .limit(1)
        .select("sector", "total_value")
    )


SCOPES = ["sector", "owner", "quarter"]


def scope_cube(deals: DataFrame) -> DataFrame:
    """Funnel and win/loss figures for every combination of sector, owner and closing quarter.

    Null in a scope column means all deals, 'Unknown' those without a value. Each
    deal counts in eight scopes; map-side aggregation merges them before the one
    shuffle. The row for all deals exists even without any.
    """
    quarter = F.concat(F.year("close_date").cast("string"), F.lit("-Q"), F.quarter("close_date").cast("string"))
    scoped = _weighted(deals).select(
        X.label_or_unknown(F.col("sector")).alias("sector"),
        X.label_or_unknown(X.strip_col(F.col("owner_code"))).alias("owner"),
        X.label_or_unknown(quarter).alias("quarter"),
        "deal_stage",
        "deal_value",
        "calculated_weighted_value",
    )
    funnel, closed = funnel_totals_pass(), win_loss_totals_pass()
    aggs = [c.alias(n) for n, c in dict(funnel.aggs + closed.aggs).items()]
    parts = scoped.cube(*SCOPES).agg(*aggs, F.grouping_id().alias("_all")).where("_all < 7").drop("_all")
    everything = scoped.agg(*aggs).select(*[F.lit(None).cast("string").alias(c) for c in SCOPES], "*")
    sums = parts.unionByName(everything)
    left = [n for n, _ in closed.aggs if n != "total_deals"]
    figures = funnel.finish(sums, SCOPES + left)
    kept = ["active_deals", "total_pipeline_value", "weighted_pipeline_value", "avg_deal_size"]
    won = ["total_won", "total_lost", "revenue_from_won", "overall_win_rate_pct"]
    return closed.finish(figures, SCOPES + kept).select(*SCOPES, "total_deals", *kept, *won)


def available_sectors(deals: DataFrame) -> DataFrame:
    """Distinct non-null deal sectors."""
    return deals.select("sector").where(F.col("sector").isNotNull()).distinct().orderBy("sector")


def deal_value_quantiles(deals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of deal value per sector.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot sector
    never gathers its rows in one place; relative rank error is 1/accuracy.
    """
    valued = deals.where(F.col("deal_value").isNotNull())
    return valued.groupBy(X.label_or_unknown(F.col("sector")).alias("sector")).agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx("deal_value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("deal_value", 0.9, accuracy).alias("p90"),
    )
