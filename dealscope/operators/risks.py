"""Risk flags for the leadership update.

Each rule is one global aggregation giving ``risk, row_count, value,
message``, and gives no row when its count is 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions.onepass import OnePass
from dealscope.operators.delivery import DEFAULT_AS_OF, unbilled_delivery
from dealscope.operators.sales import is_open


def _flag_pass(risk: str, cond: Column, value: Column | None, message: Callable[[], Column]) -> OnePass:
    aggs = [("row_count", F.count_if(X.is_true(cond)))]
    if value is not None:
        aggs.append(("_value", X.money_sum(F.when(X.is_true(cond), value))))

    def finish(a: DataFrame, keys: list[str]) -> DataFrame:
        out = a.select(
            *keys,
            F.lit(risk).alias("risk"),
            F.col("row_count"),
            (X.money_out(F.col("_value")) if value is not None else F.lit(None).cast("double")).alias("value"),
        )
        return out.withColumn("message", message()).where(F.col("row_count") > 0)

    return OnePass(aggs, finish)


def late_stage_deals_pass() -> OnePass:
    """Deals in Proposal or Negotiation, whatever their age, with their value."""
    return _flag_pass(
        "late_stage_deals",
        F.col("deal_stage").isin("Proposal", "Negotiation"),
        F.col("deal_value"),
        lambda: F.format_string(
            "%d deals sit in Proposal or Negotiation, worth %s in total.",
            F.col("row_count"),
            F.format_number(F.col("value"), 2),
        ),
    )


def stale_deals_pass(as_of: dt.datetime = DEFAULT_AS_OF) -> OnePass:
    """Open deals not updated in the 30 days before as_of (null dates are not stale)."""
    cond = is_open() & X.is_true(F.col("updated_at") < F.lit(as_of - dt.timedelta(days=30)))
    return _flag_pass(
        "stale_deals",
        cond,
        None,
        lambda: F.format_string("%d open deals have not been updated for more than 30 days.", F.col("row_count")),
    )


def overdue_work_orders_pass() -> OnePass:
    """Incomplete orders delivered more than 14 days after their planned end."""
    cond = ~X.is_true(F.col("is_complete")) & X.is_true(F.col("delay_days") > 14)
    return _flag_pass(
        "overdue_work_orders",
        cond,
        None,
        lambda: F.format_string("%d incomplete work orders were delivered more than 14 days late.", F.col("row_count")),
    )


def unbilled_deliveries_pass(as_of: dt.datetime = DEFAULT_AS_OF) -> OnePass:
    """Delivered orders not yet invoiced."""
    return _flag_pass(
        "unbilled_deliveries",
        unbilled_delivery(as_of),
        None,
        lambda: F.format_string("%d delivered work orders have not been invoiced.", F.col("row_count")),
    )


def risk_late_stage_deals(deals: DataFrame) -> DataFrame:
    return late_stage_deals_pass().run(deals)


def risk_stale_deals(deals: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return stale_deals_pass(as_of).run(deals)


def risk_overdue_work_orders(orders: DataFrame) -> DataFrame:
    return overdue_work_orders_pass().run(orders)


def risk_unbilled_deliveries(orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return unbilled_deliveries_pass(as_of).run(orders)
