"""Suggest a deal for each work order whose name is shared by several deals or orders.

A name can be shared by thousands of deals and thousands of orders, so they are
never paired. Within a name, deals and orders are put in order of value; an
order's closest deal is then its neighbour, and the number of deals close enough
is a difference of running counts. A hot name is cut into narrow value bands
that are ordered on their own; one row for each band carries counts and border
values from band to band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.operators.linkage import keyed, link_key_classes, link_table

# A deal fits an order if their amounts differ by at most this share of the deal's.
TOLERANCE = 0.05
# Bands in which amounts grow by a factor of e; each is 1% wide.
BANDS = 100


def _band(x: Column) -> Column:
    return F.when(x > 0, F.floor(F.log(x) * BANDS)).otherwise(F.lit(-1_000_000)).cast("long").alias("band")


def _fit(value: Column) -> tuple[Column, Column]:
    """Least and greatest order amount that a deal of this value fits."""
    return F.round(value * (1 - TOLERANCE), 4), F.round(value * (1 + TOLERANCE), 4)


def _fitting_count(deals: DataFrame, asked: DataFrame) -> DataFrame:
    """How many deals of the same name fit each asked amount: ranges begun up to it less ranges ended before it."""
    low, high = _fit(F.col("value"))
    starts = deals.select("link_key", low.alias("x"), F.lit(0).alias("turn"), F.col("n"), F.lit(None).cast("double").alias("value"))
    ends = deals.select("link_key", high.alias("x"), F.lit(2).alias("turn"), -F.col("n"), F.lit(None).cast("double"))
    points = asked.select("link_key", F.round("value", 4).alias("x"), F.lit(1).alias("turn"), F.lit(0).cast("long"), "value")
    events = starts.union(ends).union(points).withColumn("band", _band(F.col("x")))
    totals = events.groupBy("link_key", "band").agg(F.sum("n").alias("in_band"))
    before = F.sum("in_band").over(Window.partitionBy("link_key").orderBy("band")) - F.col("in_band")
    totals = totals.select("link_key", "band", before.alias("before"))
    inside = F.sum("n").over(Window.partitionBy("link_key", "band").orderBy("x", "turn").rowsBetween(Window.unboundedPreceding, 0))
    counted = events.withColumn("inside", inside).where("turn = 1").join(totals, ["link_key", "band"])
    return counted.select("link_key", "value", (F.col("before") + F.col("inside")).alias("candidate_count"))


def _closest(deals: DataFrame, asked: DataFrame, by: list[str], name: str) -> DataFrame:
    """The fitting deal closest to each asked amount among those equal in ``by``, as ``name`` (difference, deal_id, deal_value).

    It is the next one below or above. ``deals`` has one row for each value.
    """
    deal = F.struct(F.col("value").alias("deal_value"), "deal_id")
    events = deals.select(*by, "value", deal.alias("deal")).unionByName(asked.select(*by, "value"), allowMissingColumns=True)
    events = events.withColumn("band", _band(F.col("value")))
    order = Window.partitionBy(*by).orderBy("band")
    borders = events.groupBy(*by, "band").agg(F.max("deal").alias("greatest"), F.min("deal").alias("least"))
    borders = borders.select(
        *by,
        "band",
        F.last("greatest", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("band_below"),
        F.first("least", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("band_above"),
    )
    inside, so_far = Window.partitionBy(*by, "band"), (Window.unboundedPreceding, 0)
    last = F.last("deal", ignorenulls=True)
    # Of equal amounts, deals come first from either side.
    sided = events.withColumns(
        {
            "below": last.over(inside.orderBy("value", F.col("deal").isNull()).rowsBetween(*so_far)),
            "above": last.over(inside.orderBy(F.desc("value"), F.col("deal").isNull()).rowsBetween(*so_far)),
        }
    )
    sided = sided.where("deal is null").join(borders, [*by, "band"])
    options = F.array(F.coalesce("below", "band_below"), F.coalesce("above", "band_above"))
    amount = F.round("value", 4)

    def fits(d: Column) -> Column:
        low, high = _fit(d["deal_value"])
        return d.isNotNull() & (amount >= low) & (amount <= high)

    ranked = F.transform(F.filter(options, fits), lambda d: F.struct(F.abs(d["deal_value"] - F.col("value")).alias("difference"), d["deal_id"], d["deal_value"]))
    return sided.select(*by, "value", F.array_min(ranked).alias(name))


def ambiguous_link_suggestions(deals: DataFrame, orders: DataFrame) -> DataFrame:
    """Per work order with an ambiguous name: how many deals fit it, and the likeliest one.

    A deal fits if it has the order's name and its value differs from the order's
    revenue by at most 5% of it. Deals of the order's own account manager go
    first, then the smallest difference, then the smallest item id.
    """
    ambiguous = link_key_classes(link_table(deals, orders)).where("link_class = 'ambiguous'").select("link_key")

    def owner(code: str) -> Column:
        return F.coalesce(X.strip_col(F.col(code)), F.lit("")).alias("owner")

    shared = keyed(orders).join(ambiguous, "link_key", "left_semi")
    shared = shared.select(F.col("item_id").alias("work_order_id"), "link_key", F.col("revenue").alias("value"), owner("bd_kam_personnel_code"))
    valued = keyed(deals).where("deal_value is not null").join(ambiguous, "link_key", "left_semi")
    valued = valued.select("link_key", F.col("deal_value").alias("value"), owner("owner_code"), "item_id")
    own = valued.groupBy("link_key", "owner", "value").agg(F.min("item_id").alias("deal_id"), F.count("*").alias("n"))
    anyone = own.groupBy("link_key", "value").agg(F.min("deal_id").alias("deal_id"), F.sum("n").alias("n"))

    # Equal questions are answered once.
    asked = shared.where("value is not null").select("link_key", "owner", "value").distinct()
    amounts = asked.select("link_key", "value").distinct()
    answers = (
        asked.join(_fitting_count(anyone, amounts), ["link_key", "value"])
        .join(_closest(anyone, amounts, ["link_key"], "closest"), ["link_key", "value"])
        .join(_closest(own.where("owner != ''"), asked.where("owner != ''"), ["link_key", "owner"], "own"), ["link_key", "owner", "value"], "left")
    )
    best = F.coalesce("own", "closest")
    return shared.join(answers, ["link_key", "owner", "value"], "left").select(
        "work_order_id",
        "link_key",
        F.col("value").alias("revenue"),
        F.coalesce("candidate_count", F.lit(0)).cast("bigint").alias("candidate_count"),
        best["deal_id"].alias("deal_id"),
        best["deal_value"].alias("deal_value"),
        F.when(best.isNotNull(), F.col("own").isNotNull()).alias("same_owner"),
    )
