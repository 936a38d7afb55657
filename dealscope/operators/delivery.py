"""Delivery, billing and receivable reports over the clean work-order table.

Work orders are the rows of the clean table; repeated item ids count
separately. Each report is one small hash aggregation; shares of the total
are computed on the grouped rows (a handful of statuses), never on the fact
table, and the collection list is a bounded top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions import vocab
from dealscope.functions.onepass import OnePass

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.UTC)


def is_active_order() -> Column:
    return X.not_in(F.col("execution_status"), ["Completed", "Cancelled"])


def sector_work_order_metrics(orders: DataFrame) -> DataFrame:
    """Per sector: orders, completed orders, completion rate, billed / collected / order value."""
    agg = orders.groupBy(X.label_or_unknown(F.col("sector")).alias("sector")).agg(
        F.count(F.lit(1)).alias("wo_count"),
        F.count_if(X.is_true(F.col("is_complete"))).alias("wo_completed"),
        X.money_sum(F.col("billed_excl_gst")).alias("_billed"),
        X.money_sum(F.col("collected_amount")).alias("_collected"),
        X.money_sum(F.col("revenue")).alias("_revenue"),
    )
    return agg.select(
        "sector",
        "wo_count",
        "wo_completed",
        X.pct(F.col("wo_completed"), F.col("wo_count")).alias("wo_completion_rate_pct"),
        X.money_out(F.col("_billed")).alias("wo_billed_value"),
        X.money_out(F.col("_collected")).alias("wo_collected_value"),
        X.money_out(F.col("_revenue")).alias("wo_revenue"),
    )


def delivery_kpis_pass() -> OnePass:
    """Completion rate, on-time rate among completed orders, delayed count and mean delay."""
    delayed = X.is_true(F.col("delay_days") > 0)
    aggs = [
        ("total_work_orders", F.count(F.lit(1))),
        ("completed", F.count_if(X.is_true(F.col("is_complete")))),
        ("_on_time", F.count_if(X.is_true(F.col("is_on_time")))),
        ("delayed_count", F.count_if(delayed)),
        ("_delay_sum", F.sum(F.when(delayed, F.col("delay_days")))),
    ]

    def finish(a: DataFrame, keys: list[str]) -> DataFrame:
        avg_delay = F.bround(F.try_divide(F.col("_delay_sum").cast(X.COUNT), F.col("delayed_count").cast(X.COUNT)), 1)
        return a.select(
            *keys,
            "total_work_orders",
            "completed",
            X.pct(F.col("completed"), F.col("total_work_orders")).alias("completion_rate_pct"),
            X.pct(F.col("_on_time"), F.col("completed")).alias("on_time_rate_pct"),
            "delayed_count",
            F.coalesce(avg_delay.cast("double"), F.lit(0.0)).alias("avg_delay_days"),
        )

    return OnePass(aggs, finish)


def delivery_kpis(orders: DataFrame) -> DataFrame:
    return delivery_kpis_pass().run(orders)


def _share_of_total(grouped: DataFrame) -> Column:
    # The window runs over the grouped rows (one per status), not the orders.
    return X.pct(F.col("count"), F.sum("count").over(Window.partitionBy()))


def billing_breakdown(orders: DataFrame) -> DataFrame:
    """Per billing status: count, share of all orders, order value."""
    g = orders.groupBy(X.label_or_unknown(F.col("billing_status")).alias("billing_status")).agg(
        F.count(F.lit(1)).alias("count"), X.money_sum(F.col("revenue")).alias("_amount")
    )
    return g.select(
        "billing_status", "count", _share_of_total(g).alias("pct"), X.money_out(F.col("_amount")).alias("amount")
    ).orderBy(F.desc("count"), "billing_status")


def execution_breakdown(orders: DataFrame) -> DataFrame:
    """Per execution status: count and share of all orders."""
    g = orders.groupBy(X.label_or_unknown(F.col("execution_status")).alias("execution_status")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return g.select("execution_status", "count", _share_of_total(g).alias("pct")).orderBy(
        F.desc("count"), "execution_status"
    )


def receivable_total_pass() -> OnePass:
    """Total amount receivable over all orders."""
    aggs = [("_r", X.money_sum(F.col("amount_receivable")))]

    def finish(a: DataFrame, keys: list[str]) -> DataFrame:
        return a.select(*keys, X.money_out(F.col("_r")).alias("amount_receivable_total"))

    return OnePass(aggs, finish)


def receivable_total(orders: DataFrame) -> DataFrame:
    return receivable_total_pass().run(orders)


def receivable_by_sector(orders: DataFrame) -> DataFrame:
    """Sectors with a positive receivable: amount and number of orders."""
    g = orders.groupBy(X.label_or_unknown(F.col("sector")).alias("sector")).agg(
        X.money_sum(F.col("amount_receivable")).alias("_amount"), F.count(F.lit(1)).alias("work_order_count")
    )
    return (
        g.where((F.col("_amount.exact") > 0) | X.is_true(F.col("_amount.huge") > 0))
        .select("sector", X.money_out(F.col("_amount")).alias("amount_receivable"), "work_order_count")
        .orderBy(F.desc("amount_receivable"), "sector")
    )


def _midnight(as_of: dt.datetime) -> dt.datetime:
    return dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.UTC)


def unbilled_delivery(as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """Delivered before as_of's midnight and not invoiced (null status included)."""
    delivered = X.is_true(F.col("data_delivery_date") < F.lit(_midnight(as_of)))
    return delivered & X.not_in(F.lower(F.col("invoice_status")), vocab.INVOICED_STATES)


def overdue_collections(
    orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 15, flagged_count: Column | None = None
) -> DataFrame:
    """The k oldest delivered-but-not-invoiced orders, with the total flagged count.

    The count is a scalar subquery (one aggregate, evaluated once; callers
    that already aggregated the orders pass it in), and the list is a top-k,
    so no step gathers the flagged rows in one place.
    """
    flagged = orders.where(unbilled_delivery(as_of))
    midnight = _midnight(as_of)
    count = flagged_count if flagged_count is not None else flagged.agg(F.count(F.lit(1))).scalar()
    top = flagged.select(
        "item_id",
        "name",
        X.label_or_unknown(F.col("sector")).alias("sector"),
        "data_delivery_date",
        X.floor_days(F.col("data_delivery_date"), F.lit(midnight)).alias("days_since_delivery"),
        X.label_or_unknown(F.col("invoice_status")).alias("invoice_status"),
        X.label_or_unknown(F.col("billing_status")).alias("billing_status"),
        F.col("amount_excl_gst").alias("amount_at_risk"),
    ).orderBy(F.desc("days_since_delivery"), F.asc("item_id")).limit(k)
    return top.withColumn("flagged_count", count)
