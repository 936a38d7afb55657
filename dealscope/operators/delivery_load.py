"""Work in delivery and deals due, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.operators.clean import with_effective_probability

CLOSED_STAGES = ["Closed Won", "Closed Lost"]


def _utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def delivery_load_calendar(deals: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month and sector: orders in delivery, the most on one day, and open deals due with their weighted value.

    An order is in delivery from its planned start to its delivery, or to its
    planned end while it isn't delivered. Orders without such a span and deals
    without a closing date count under no month.
    """
    active = orders.where(X.not_in(F.col("execution_status"), ["Cancelled"])).select(
        X.label_or_unknown(F.col("sector")).alias("sector"),
        _utc_day(F.col("probable_start_date")).alias("begin"),
        _utc_day(F.coalesce("data_delivery_date", "probable_end_date")).alias("end"),
    )
    # Equal spans are counted once, so what follows grows with the calendar, not with the orders.
    spans = active.groupBy("sector", F.when(F.col("begin") <= F.col("end"), F.struct("begin", "end")).alias("span")).agg(F.count("*").alias("n"))
    dated = spans.where("span is not null").select("sector", "n", "span.*")
    months = dated.groupBy("sector", _month(F.col("begin")).alias("first"), _month(F.col("end")).alias("last")).agg(F.sum("n").alias("n"))
    months = months.select("sector", "n", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    in_month = months.groupBy("month", "sector").agg(F.sum("n").alias("orders"))
    # The load changes on the day an order begins and on the day after its end; each month also starts with what is left.
    steps = dated.select("sector", F.explode(F.array(F.struct(F.col("begin").alias("day"), F.col("n").alias("step")), F.struct(F.date_add("end", 1).alias("day"), (-F.col("n")).alias("step")))).alias("s"))
    steps = steps.select("sector", "s.*").unionByName(in_month.select("sector", F.col("month").alias("day"), F.lit(0).cast("long").alias("step")))
    daily = steps.groupBy("sector", "day").agg(F.sum("step").alias("step"))
    load = daily.withColumn("load", F.sum("step").over(Window.partitionBy("sector").orderBy("day")))
    peaks = load.groupBy(_month(F.col("day")).alias("month"), "sector").agg(F.max("load").alias("peak_orders"))
    undated = spans.where("span is null").groupBy("sector").agg(F.sum("n").alias("orders"))
    due = with_effective_probability(deals.where(X.not_in(F.col("deal_stage"), CLOSED_STAGES)))
    due = due.groupBy(_month(_utc_day(F.col("close_date"))).alias("month"), X.label_or_unknown(F.col("sector")).alias("sector")).agg(
        F.count("*").alias("due_deals"), X.money_sum(F.col("calculated_weighted_value")).alias("_value")
    )
    parts = in_month.join(peaks, ["month", "sector"]).unionByName(undated.withColumn("month", F.lit(None).cast("date")), allowMissingColumns=True)
    parts = parts.unionByName(due.select("month", "sector", "due_deals", X.money_out(F.col("_value")).alias("due_value")), allowMissingColumns=True)
    # Each key has one row of orders and one of deals at most.
    figures = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("orders", "peak_orders", "due_deals", "due_value")]
    return parts.groupBy("month", "sector").agg(*figures).withColumn("peak_orders", F.when(F.col("month").isNotNull(), F.col("peak_orders")))
