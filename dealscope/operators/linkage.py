"""Linking deals to work orders by project name, without double counting.

The link key is the name with outer white space removed, lower-cased; rows
without a key are left out. Rows are never joined to rows on the key: a hot
name carried by thousands of deals and orders would explode into every pair.
Each side is first reduced to one row per key (counts, sums, the sorted set
of labels and the payload of the row with the smallest item id); partial
aggregation absorbs hot keys map-side. One join of the two reduced sides
then classifies every key, and every linkage report is a filter or a total
over that one keyed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions import sqltext
from dealscope.functions.onepass import OnePass
from dealscope.sources.boards import DEAL_BOARD_COLUMNS, ORDER_BOARD_COLUMNS
from dealscope.operators.delivery import is_active_order
from dealscope.operators.sales import is_open, is_won


def link_key(name: Column | None = None) -> Column:
    return F.lower(X.strip_col(name if name is not None else F.col("name")))


def keyed(rows: DataFrame) -> DataFrame:
    """Rows that carry a non-empty link key, with the key added."""
    return rows.withColumn("link_key", link_key()).where(
        F.col("link_key").isNotNull() & (F.col("link_key") != F.lit(""))
    )


def _deal_side(deals: DataFrame) -> DataFrame:
    first = F.min(
        F.struct("item_id", "name", "sector", "deal_stage", "deal_value")
    )
    return keyed(deals).groupBy("link_key").agg(
        F.count(F.lit(1)).alias("deal_count"),
        first.alias("deal"),
        F.array_sort(F.collect_set("deal_stage")).alias("deal_stages"),
        X.money_sum(F.col("deal_value")).alias("deal_total"),
    )


def _order_side(orders: DataFrame) -> DataFrame:
    first = F.min(
        F.struct(
            "item_id",
            "sector",
            "execution_status",
            "billing_status",
            F.col("revenue"),
            F.col("billed_excl_gst"),
        )
    )
    return keyed(orders).groupBy("link_key").agg(
        F.count(F.lit(1)).alias("wo_count"),
        first.alias("order"),
        F.array_sort(F.collect_set("execution_status")).alias("wo_statuses"),
        X.money_sum(F.col("revenue")).alias("wo_total"),
    )


def link_table(deals: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per link key on either board: counts, class and both payloads."""
    d = _deal_side(deals)
    o = _order_side(orders)
    j = d.join(o, "link_key", "full")
    dc = F.coalesce(F.col("deal_count"), F.lit(0))
    wc = F.coalesce(F.col("wo_count"), F.lit(0))
    cls = (
        F.when((dc == 1) & (wc == 1), F.lit("clean"))
        .when((dc >= 1) & (wc >= 1), F.lit("ambiguous"))
        .when(wc == 0, F.lit("deal_only"))
        .otherwise(F.lit("wo_only"))
    )
    return j.select(
        "link_key",
        dc.cast("bigint").alias("deal_count"),
        wc.cast("bigint").alias("wo_count"),
        cls.alias("link_class"),
        "deal",
        "order",
        "deal_stages",
        "wo_statuses",
        "deal_total",
        "wo_total",
    )


def link_key_classes(links: DataFrame) -> DataFrame:
    return links.select("link_key", "deal_count", "wo_count", "link_class")


def link_key_sets(links: DataFrame) -> DataFrame:
    """Keys on both boards, on deals only, on work orders only."""
    key_set = (
        F.when((F.col("deal_count") > 0) & (F.col("wo_count") > 0), F.lit("both"))
        .when(F.col("deal_count") > 0, F.lit("deals_only"))
        .otherwise(F.lit("work_orders_only"))
    )
    return links.select("link_key", key_set.alias("key_set"))


def linked_pairs(links: DataFrame) -> DataFrame:
    """One row per clean key: its deal and its order, values and variance."""
    clean = links.where(F.col("link_class") == "clean")
    deal_value = F.coalesce(F.col("deal.deal_value"), F.lit(0.0))
    revenue = F.coalesce(F.col("order.revenue"), F.lit(0.0))
    variance = X.money_out(X.money_minus(X.money(revenue), X.money(deal_value)))
    return clean.select(
        "link_key",
        F.col("deal.name").alias("name"),
        F.coalesce(F.col("deal.sector"), F.col("order.sector"), F.lit("Unknown")).alias("sector"),
        X.label_or_unknown(F.col("deal.deal_stage")).alias("deal_stage"),
        deal_value.alias("deal_value"),
        X.label_or_unknown(F.col("order.execution_status")).alias("wo_execution_status"),
        X.label_or_unknown(F.col("order.billing_status")).alias("wo_billing_status"),
        revenue.alias("wo_revenue"),
        F.coalesce(F.col("order.billed_excl_gst"), F.lit(0.0)).alias("wo_billed"),
        variance.alias("variance"),
    )


def ambiguous_links(links: DataFrame) -> DataFrame:
    """Per ambiguous key: counts, labels seen, and each side's total."""
    amb = links.where(F.col("link_class") == "ambiguous")
    return amb.select(
        "link_key",
        F.col("deal.name").alias("name"),
        F.col("deal_count"),
        F.col("wo_count").alias("work_order_count"),
        "deal_stages",
        "wo_statuses",
        X.money_out(F.col("deal_total")).alias("total_deal_value"),
        X.money_out(F.col("wo_total")).alias("total_wo_revenue"),
        F.lit("ambiguous_name_match").alias("exclusion_reason"),
    )


def unmatched_rows(deals: DataFrame, orders: DataFrame, links: DataFrame) -> DataFrame:
    """Deals whose key has no order, and orders whose key has no deal.

    A semi join against the one-sided keys; adaptive execution splits a
    skewed key's partition if one name dominates a side.
    """
    deal_only = links.where(F.col("link_class") == "deal_only").select("link_key")
    wo_only = links.where(F.col("link_class") == "wo_only").select("link_key")
    d = keyed(deals).join(deal_only, "link_key", "left_semi").select(
        F.lit("deal").alias("side"), "item_id", "name", "link_key"
    )
    o = keyed(orders).join(wo_only, "link_key", "left_semi").select(
        F.lit("work_order").alias("side"), "item_id", "name", "link_key"
    )
    return d.unionByName(o)


def link_coverage(links: DataFrame) -> DataFrame:
    """Key counts, rows per class on each side, coverage percentages, caveat text."""

    def rows_of(side: str, cls: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("link_class") == cls, F.col(side))), F.lit(0))

    agg = links.agg(
        F.count_if(F.col("link_class") == "clean").alias("matched_1_to_1_count"),
        F.count_if(F.col("link_class") == "ambiguous").alias("ambiguous_match_count"),
        F.coalesce(F.sum("deal_count"), F.lit(0)).alias("total_deals"),
        F.coalesce(F.sum("wo_count"), F.lit(0)).alias("total_work_orders"),
        rows_of("deal_count", "ambiguous").alias("ambiguous_deals_count"),
        rows_of("wo_count", "ambiguous").alias("ambiguous_wo_count"),
        rows_of("deal_count", "deal_only").alias("unmatched_deals_count"),
        rows_of("wo_count", "wo_only").alias("unmatched_wo_count"),
    )
    out = agg.select(
        *[F.col(c).cast("bigint").alias(c) for c in agg.columns],
        X.pct(F.col("matched_1_to_1_count"), F.col("total_deals")).alias("deal_coverage_pct"),
        X.pct(F.col("matched_1_to_1_count"), F.col("total_work_orders")).alias("wo_coverage_pct"),
    )
    caveat = F.format_string(
        "Only %d project names link one deal to one work order (%.1f%% of named deals, %.1f%% of named work orders). "
        "%d names are shared by several deals or orders (%d deals, %d work orders) and are kept out of linked totals; "
        "%d deals and %d work orders have no counterpart.",
        F.col("matched_1_to_1_count"),
        F.col("deal_coverage_pct"),
        F.col("wo_coverage_pct"),
        F.col("ambiguous_match_count"),
        F.col("ambiguous_deals_count"),
        F.col("ambiguous_wo_count"),
        F.col("unmatched_deals_count"),
        F.col("unmatched_wo_count"),
    )
    return out.withColumn("linkage_caveat", caveat)


def linked_rollup(pairs: DataFrame) -> DataFrame:
    """Totals over cleanly linked pairs only."""
    agg = pairs.agg(
        F.count(F.lit(1)).alias("clean_matched_pairs"),
        X.money_sum(F.col("deal_value")).alias("_deal"),
        X.money_sum(F.col("wo_revenue")).alias("_rev"),
        X.money_sum(F.col("wo_billed")).alias("_billed"),
    )
    return agg.select(
        "clean_matched_pairs",
        X.money_out(F.col("_deal")).alias("clean_total_deal_value"),
        X.money_out(F.col("_rev")).alias("clean_total_wo_revenue"),
        X.money_out(F.col("_billed")).alias("clean_total_wo_billed"),
        X.money_out(X.money_minus(F.col("_rev"), F.col("_deal"), places=2)).alias("clean_variance"),
    )


def cohort_realization(deals: DataFrame, orders: DataFrame) -> DataFrame:
    """What became of the deals of each quarter: won, ordered, billed and collected.

    A deal's cohort is the quarter of its creation. Money is followed only
    through names that belong to one deal and one work order, so a name that
    several rows share counts as won but never as ordered.
    """
    quarter = F.concat(F.year("created_date").cast("string"), F.lit("-Q"), F.quarter("created_date").cast("string"))
    deals = deals.withColumn("cohort", X.label_or_unknown(quarter))
    won = deals.groupBy("cohort").agg(
        F.count("*").alias("deal_count"), F.count_if(is_won()).alias("won_count"), X.money_sum(F.when(is_won(), F.col("deal_value"))).alias("_won")
    )
    d = keyed(deals).groupBy("link_key").agg(F.count("*").alias("deals"), F.first(F.struct("cohort", "deal_stage", "deal_value")).alias("deal"))
    o = keyed(orders).groupBy("link_key").agg(
        F.count("*").alias("orders"), F.first(F.struct("revenue", "billed_excl_gst", "collected_amount")).alias("order")
    )
    pairs = d.where("deals = 1").join(o.where("orders = 1"), "link_key").where(is_won(F.col("deal.deal_stage")))
    sums = {"_linked": "deal.deal_value", "_ordered": "order.revenue", "_billed": "order.billed_excl_gst", "_collected": "order.collected_amount"}
    linked = pairs.groupBy(F.col("deal.cohort").alias("cohort")).agg(
        F.count("*").alias("linked_count"), *[X.money_sum(F.col(c)).alias(n) for n, c in sums.items()]
    )
    billed, value = (F.coalesce(F.col(c)["exact"].cast("double"), F.lit(0.0)) + F.coalesce(F.col(c)["huge"], F.lit(0.0)) for c in ("_billed", "_linked"))
    exact = F.bround(F.try_divide(F.col("_billed.exact") * 100, F.col("_linked.exact")), 1).cast("double")
    rough = F.bround(F.try_divide(billed * 100, value), 1)
    small = F.col("_billed.huge").isNull() & F.col("_linked.huge").isNull()
    return won.join(linked, "cohort", "left").select(
        "cohort",
        "deal_count",
        "won_count",
        X.money_out(F.col("_won")).alias("won_value"),
        F.coalesce("linked_count", F.lit(0)).cast("bigint").alias("linked_count"),
        X.money_out(F.col("_linked")).alias("linked_value"),
        X.money_out(F.col("_ordered")).alias("order_value"),
        X.money_out(F.col("_billed")).alias("billed_value"),
        X.money_out(F.col("_collected")).alias("collected_value"),
        F.coalesce(F.when(small, exact).otherwise(rough), F.lit(0.0)).alias("billed_pct"),
    )


def sector_universe(deals: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct non-null sectors of either board."""
    return (
        deals.select("sector").unionByName(orders.select("sector")).where(F.col("sector").isNotNull()).distinct()
    )


def sector_demand_vs_load(deals: DataFrame, orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per sector: open and won demand, active order load and clean linked pairs.

    Three aggregations keyed by sector (a few dozen rows each) joined to the
    sector list; missing counts and sums become 0.
    """
    d = deals.where(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.count_if(is_open()).alias("open_deal_count"),
        X.money_sum(F.when(is_open(), F.col("deal_value"))).alias("_open"),
        F.count_if(is_won()).alias("won_deal_count"),
        X.money_sum(F.when(is_won(), F.col("deal_value"))).alias("_won"),
    )
    o = orders.where(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.count_if(is_active_order()).alias("active_work_order_count"),
        X.money_sum(F.when(is_active_order(), F.col("revenue"))).alias("_active"),
        F.count(F.lit(1)).alias("total_work_orders"),
    )
    p = pairs.groupBy("sector").agg(
        F.count(F.lit(1)).alias("clean_linked_pairs"),
        X.money_sum(F.col("deal_value")).alias("_pdeal"),
        X.money_sum(F.col("wo_revenue")).alias("_prev"),
    )
    j = d.join(o, "sector", "full").join(p, "sector", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    def zmoney(c: str, alias: str) -> Column:
        return X.money_out(F.col(c)).alias(alias)

    out = j.select(
        "sector",
        zero("open_deal_count"),
        zmoney("_open", "open_pipeline_value"),
        zero("won_deal_count"),
        zmoney("_won", "won_revenue"),
        zero("active_work_order_count"),
        zmoney("_active", "active_wo_value"),
        zero("total_work_orders"),
        zero("clean_linked_pairs"),
        zmoney("_pdeal", "clean_linked_deal_val"),
        zmoney("_prev", "clean_linked_wo_rev"),
    )
    return out.orderBy(F.desc(F.col("open_deal_count") + F.col("active_work_order_count")), "sector")


def open_won_pass() -> OnePass:
    """Open funnel value and won revenue of the deals (cross-board totals, deal side)."""
    aggs = [
        ("_open", X.money_sum(F.when(is_open(), F.col("deal_value")))),
        ("_won", X.money_sum(F.when(is_won(), F.col("deal_value")))),
    ]
    return OnePass(aggs, lambda a, keys: a)


def active_orders_pass() -> OnePass:
    """Work orders neither Completed nor Cancelled (cross-board totals, order side)."""
    return OnePass([("active", F.count_if(is_active_order()))], lambda a, keys: a)


def cross_board_totals(deals: DataFrame, orders: DataFrame, deal_sums: DataFrame | None = None,
                       active_orders: DataFrame | None = None) -> DataFrame:
    """Open funnel value, won revenue and active work orders in one row.

    The order count joins the deal-side row as a scalar subquery; callers
    that already aggregated either board pass the aggregated rows in.
    """
    d = deal_sums if deal_sums is not None else open_won_pass().run(deals)
    a = active_orders if active_orders is not None else active_orders_pass().run(orders)
    return d.select(
        X.money_out(F.col("_open")).alias("total_open_funnel"),
        X.money_out(F.col("_won")).alias("total_won_revenue"),
        a.select(F.col("active").cast("bigint")).scalar().alias("total_active_work_orders"),
    )


def link_key_cardinality(deals: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct link keys per board (HyperLogLog++), exact keyed-row count."""
    out = []
    for board, rows in (("deals", deals), ("work_orders", orders)):
        out.append(
            keyed(rows).agg(
                F.approx_count_distinct("link_key", rsd).cast("bigint").alias("distinct_keys"),
                F.count(F.lit(1)).alias("rows_with_key"),
            ).select(F.lit(board).alias("board"), "distinct_keys", "rows_with_key")
        )
    return out[0].unionByName(out[1])


# -- reference SQL (DuckDB) over the raw tables; the test suite compares ---------
# -- the jobs with it. ------------------------------------------------------------


def _keys_sql(table: str, columns: list[str], count: str) -> str:
    name = "name"
    return (
        f"SELECT lower({sqltext.trimmed(name)}) AS link_key, count(*) AS {count} "
        f"FROM (SELECT DISTINCT * FROM {table}) "
        f"WHERE NOT {sqltext.header_row(columns)} AND {name} IS NOT NULL AND NOT {sqltext.is_sentinel(name)} "
        "GROUP BY 1"
    )


_KEY_COUNTS = (
    f"WITH d AS ({_keys_sql('deal_board', DEAL_BOARD_COLUMNS, 'deal_count')}), "
    f"o AS ({_keys_sql('order_board', ORDER_BOARD_COLUMNS, 'wo_count')}), "
    "k AS (SELECT coalesce(d.link_key, o.link_key) AS link_key, coalesce(deal_count, 0) AS deal_count, "
    "coalesce(wo_count, 0) AS wo_count FROM d FULL JOIN o ON d.link_key = o.link_key) "
)

# Class of every link key: clean, ambiguous, deal_only or wo_only.
LINK_KEY_CLASSES_SQL = _KEY_COUNTS + (
    "SELECT link_key, deal_count, wo_count, CASE WHEN deal_count = 1 AND wo_count = 1 THEN 'clean' "
    "WHEN deal_count >= 1 AND wo_count >= 1 THEN 'ambiguous' WHEN wo_count = 0 THEN 'deal_only' "
    "ELSE 'wo_only' END AS link_class FROM k"
)

# Which boards carry every link key.
LINK_KEY_SETS_SQL = _KEY_COUNTS + (
    "SELECT link_key, CASE WHEN deal_count > 0 AND wo_count > 0 THEN 'both' WHEN deal_count > 0 THEN 'deals_only' "
    "ELSE 'work_orders_only' END AS key_set FROM k"
)
