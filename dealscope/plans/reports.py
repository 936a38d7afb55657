"""Composite reports: sector performance, revenue by definition, the
leadership update, question-scoped reports and the JSON export.

The leadership update computes every section from the stored clean boards. If
one board is missing, it reports on the other. Its flat form has one row per
(component, row, column), so sections of any shape share one schema.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, NumericType, TimestampType

from dealscope.functions import exprs as X
from dealscope.functions.onepass import OnePass, run_together
from dealscope.operators import delivery, filters, linkage, quality, risks, sales
from dealscope.operators.clean import FlaggedBoard
from dealscope.session import materialise, shared_dir
from dealscope.sources.boards import NoBoardAvailable

DEFAULT_AS_OF = sales.DEFAULT_AS_OF
FLAT_COLUMNS = ["section", "item", "metric", "value_num", "value_text"]


def sector_performance(deals: DataFrame, orders: DataFrame | None = None, sector: str | None = None) -> DataFrame:
    """Deal metrics per sector beside work-order metrics, for sectors with deals.

    Both sides are aggregated to one row per sector before the join, so the
    join moves a few dozen rows. With ``sector`` both boards are first
    restricted strictly (an error when no deal matches).
    """
    if sector is not None:
        if orders is not None:
            filters.filter_sector_strict(deals, orders, sector)  # raises when no deal matches
            orders = filters.strict_sector_rows(orders, sector)
        deals = filters.strict_sector_rows(deals, sector)
    d = sales.sector_deal_metrics(deals)
    if orders is None:
        return d.orderBy(F.desc("total_value"), "sector")
    o = delivery.sector_work_order_metrics(orders)
    j = d.join(o, "sector", "left")
    zero_fill = {
        "wo_count": F.lit(0).cast("bigint"),
        "wo_completed": F.lit(0).cast("bigint"),
        "wo_completion_rate_pct": F.lit(0.0),
        "wo_billed_value": F.lit(0.0),
        "wo_collected_value": F.lit(0.0),
        "wo_revenue": F.lit(0.0),
    }
    cols = [F.col(c) for c in d.columns] + [F.coalesce(F.col(c), v).alias(c) for c, v in zero_fill.items()]
    return j.select(cols).orderBy(F.desc("total_value"), "sector")


REVENUE_METRICS = ["deal_value", "order_amount", "billed_value", "collected_amount"]


def revenue_by_definition(deals: DataFrame, orders: DataFrame, target_metric: str = "all_revenue") -> DataFrame:
    """Total 'revenue' under each meaning: deal value, order amount, billed, collected."""
    if target_metric != "all_revenue" and target_metric not in REVENUE_METRICS:
        raise ValueError(f"unknown target_metric {target_metric!r}")
    d = deals.agg(X.money_sum(F.col("deal_value")).alias("deal_value"))
    o = orders.agg(
        X.money_sum(F.col("amount_excl_gst")).alias("order_amount"),
        X.money_sum(F.col("billed_excl_gst")).alias("billed_value"),
        X.money_sum(F.col("collected_amount")).alias("collected_amount"),
    )
    rows = d.select(F.lit("deal_value").alias("metric"), X.money_out(F.col("deal_value")).alias("total"))
    for m in REVENUE_METRICS[1:]:
        rows = rows.unionByName(o.select(F.lit(m).alias("metric"), X.money_out(F.col(m)).alias("total")))
    if target_metric != "all_revenue":
        rows = rows.where(F.col("metric") == target_metric)
    return rows


# -- flat report form ----------------------------------------------------------


def _num_text(c: str, dtype) -> tuple[Column, Column]:
    col = F.col(f"`{c}`")
    if isinstance(dtype, BooleanType):
        return col.cast("int").cast("double"), F.lit(None).cast("string")
    if isinstance(dtype, NumericType):
        return col.cast("double"), F.lit(None).cast("string")
    if isinstance(dtype, TimestampType):
        return F.lit(None).cast("double"), F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    if isinstance(dtype, DateType):
        return F.lit(None).cast("double"), F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, ArrayType):
        return F.lit(None).cast("double"), F.array_join(col, ", ")
    return F.lit(None).cast("double"), col.cast("string")


def flatten(df: DataFrame, section: str, name: str, keys: list[str] | None = None) -> DataFrame:
    """One row per (row, column) of a component: section, item, metric, value."""
    keys = keys or []
    item = F.concat(F.lit(name + ":"), F.concat_ws("|", *[F.col(k).cast("string") for k in keys])) if keys else F.lit(name)
    cells = []
    for f in df.schema.fields:
        num, text = _num_text(f.name, f.dataType)
        cells.append(F.struct(F.lit(f.name).alias("metric"), num.alias("value_num"), text.alias("value_text")))
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*cells)))


@dataclass
class Component:
    section: str
    name: str
    frame: DataFrame
    keys: list[str] = field(default_factory=list)


def _header_component(spark, as_of: dt.datetime) -> Component:
    period = "As of " + as_of.strftime("%d %b %Y")
    hdr = spark.range(1).select(F.lit(as_of).alias("generated_at"), F.lit(period).alias("period"))
    return Component("header", "report", hdr)


# Section lists of each question intent.
INTENT_SECTIONS = {
    "deals": ["pipeline", "win_loss", "sectors"],
    "workorders": ["operations"],
    "general": ["pipeline", "win_loss", "sectors", "operations"],
    "cross": ["pipeline", "win_loss", "sectors", "operations", "cross_board"],
    "leadership": ["pipeline", "win_loss", "sectors", "operations", "cross_board", "risks"],
}


def report_components(
    spark, deals: DataFrame | None, orders: DataFrame | None, sections: list[str], as_of: dt.datetime, currency: str = "INR"
) -> list[Component]:
    """The components of the requested sections, over clean (ideally stored) boards.

    A board that is None has no components, and neither has the comparison of
    both boards; the other board's figures don't change.

    Global figures of each board (funnel totals, coverage, quarter closings,
    win/loss, cycle time, delivery KPIs, receivables, risk counts and the
    cross-board totals) come from one shared aggregation per board; keyed
    reports are their own aggregations.
    """
    both = deals is not None and orders is not None
    dp: dict = {}
    op: dict = {}
    if "pipeline" in sections:
        dp.update(
            funnel_totals=sales.funnel_totals_pass(currency),
            probability_coverage=sales.probability_coverage_pass(),
            current_quarter_closings=sales.current_quarter_closings_pass(as_of),
        )
    if "win_loss" in sections:
        dp.update(win_loss_totals=sales.win_loss_totals_pass(), deal_cycle_time=sales.deal_cycle_time_pass())
    if "operations" in sections:
        op.update(
            delivery_kpis=delivery.delivery_kpis_pass(),
            receivable_total=delivery.receivable_total_pass(),
            unbilled_count=OnePass([("n", F.count_if(delivery.unbilled_delivery(as_of)))], lambda a, keys: a),
        )
    if "cross_board" in sections and both:
        dp.update(open_won=linkage.open_won_pass())
        op.update(active_orders=linkage.active_orders_pass())
    if "risks" in sections:
        dp.update(risk_late_stage_deals=risks.late_stage_deals_pass(), risk_stale_deals=risks.stale_deals_pass(as_of))
        op.update(
            risk_overdue_work_orders=risks.overdue_work_orders_pass(),
            risk_unbilled_deliveries=risks.unbilled_deliveries_pass(as_of),
        )
    shared_dir(spark)  # the shared aggregate rows are checkpointed
    d: dict = {}
    o: dict = {}
    if deals is not None:
        deals = sales._weighted(deals)
        d = run_together(deals, dp) if dp else {}
    if orders is not None:
        o = run_together(orders, op) if op else {}

    comps: list[Component] = [_header_component(spark, as_of)]
    if "pipeline" in sections and deals is not None:
        comps += [
            Component("pipeline", "funnel_totals", d["funnel_totals"]),
            Component("pipeline", "funnel_by_stage", sales.funnel_by_stage(deals), ["deal_stage"]),
            Component("pipeline", "funnel_by_status", sales.funnel_by_status(deals), ["deal_status"]),
            Component("pipeline", "probability_coverage", d["probability_coverage"], ["has_probability"]),
            Component("pipeline", "current_quarter_closings", d["current_quarter_closings"]),
        ]
    if "win_loss" in sections and deals is not None:
        comps += [
            Component("win_loss", "win_loss_totals", d["win_loss_totals"]),
            Component("win_loss", "deal_cycle_time", d["deal_cycle_time"]),
            Component("win_loss", "top_closers", sales.top_closers(deals), ["owner_code"]),
        ]
    if "sectors" in sections and deals is not None:
        by_sector = (
            Component("sectors", "sector_performance", sector_performance(deals, orders), ["sector"])
            if both
            else Component("sectors", "sector_deal_metrics", sales.sector_deal_metrics(deals), ["sector"])
        )
        comps += [by_sector, Component("sectors", "top_sector", sales.top_sector(deals), ["sector"])]
    if "operations" in sections and orders is not None:
        flagged = o["unbilled_count"].select(F.col("n").cast("bigint")).scalar()
        comps += [
            Component("operations", "delivery_kpis", o["delivery_kpis"]),
            Component("operations", "billing_breakdown", delivery.billing_breakdown(orders), ["billing_status"]),
            Component("operations", "execution_breakdown", delivery.execution_breakdown(orders), ["execution_status"]),
            Component("operations", "receivable_total", o["receivable_total"]),
            Component("operations", "receivable_by_sector", delivery.receivable_by_sector(orders), ["sector"]),
            Component(
                "operations", "overdue_collections", delivery.overdue_collections(orders, as_of, flagged_count=flagged), ["item_id"]
            ),
        ]
    if "cross_board" in sections and both:
        # One row per name key, read by five components: stored once.
        links = materialise(linkage.link_table(deals, orders), "link-table")
        pairs = linkage.linked_pairs(links)
        comps += [
            Component(
                "cross_board",
                "cross_board_totals",
                linkage.cross_board_totals(deals, orders, deal_sums=d["open_won"], active_orders=o["active_orders"]),
            ),
            Component("cross_board", "linked_pairs", pairs, ["link_key"]),
            Component("cross_board", "ambiguous_links", linkage.ambiguous_links(links), ["link_key"]),
            Component("cross_board", "link_coverage", linkage.link_coverage(links)),
            Component("cross_board", "sector_demand_vs_load", linkage.sector_demand_vs_load(deals, orders, pairs), ["sector"]),
            Component("cross_board", "linked_rollup", linkage.linked_rollup(pairs)),
        ]
    if "risks" in sections:
        names = ("risk_late_stage_deals", "risk_stale_deals", "risk_overdue_work_orders", "risk_unbilled_deliveries")
        comps += [Component("risks", name, (d | o)[name], ["risk"]) for name in names if name in d or name in o]
    return comps


def union_flat(components: list[Component]) -> DataFrame:
    frames = [flatten(c.frame, c.section, c.name, c.keys) for c in components]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Components that grow with the data; written as datasets of their own.
UNBOUNDED = {"linked_pairs", "ambiguous_links"}


def write_sections(flat: DataFrame, components: list[Component], out_dir: str) -> None:
    """Write each section as its own table (one folder per section) and each unbounded list as a dataset."""
    flat.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("section").parquet(f"{out_dir}/sections")
    for c in components:
        if c.name in UNBOUNDED:
            c.frame.write.mode("overwrite").parquet(f"{out_dir}/lists/{c.name}")


def leadership_report(
    deals: DataFrame | None,
    orders: DataFrame | None,
    flagged: list[FlaggedBoard] | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    currency: str = "INR",
    out_dir: str | None = None,
    extra: list[Component] | None = None,
) -> DataFrame:
    """Every funnel, win/loss, sector, operations, cross-board and risk figure, flat.

    ``deals`` and ``orders`` should be stored clean tables. One of them may be
    None when its board did not load: the report then has the other board's own
    figures and a note that names the gap. The quality section covers the
    ``flagged`` boards. ``extra`` adds components of the caller's.
    """
    if deals is None and orders is None:
        raise NoBoardAvailable("neither the deals nor the work_orders board is available")
    spark = (deals if deals is not None else orders).sparkSession
    comps = report_components(spark, deals, orders, INTENT_SECTIONS["leadership"], as_of, currency)
    if flagged:
        scores = None
        for board in flagged:
            score = quality.board_quality(quality.board_profile(board))
            scores = score if scores is None else scores.unionByName(score)
        comps.append(Component("quality", "combined_quality", quality.combined_quality(scores)))
    flat = union_flat(comps + (extra or []))
    for board, table in (("deals", deals), ("work_orders", orders)):
        if table is None:
            note = f"The {board} board did not load. Its figures, and those that compare both boards, are unavailable."
            flat = flat.unionByName(_note(spark, board, note))
    if out_dir:
        # Computed once, then both written and returned from the checkpoint.
        flat = flat.checkpoint()
        write_sections(flat, comps, out_dir)
    return flat


def _note(spark, item: str, text: str) -> DataFrame:
    return spark.range(1).select(
        F.lit("notes").alias("section"), F.lit(item).alias("item"), F.lit("note").alias("metric"),
        F.lit(None).cast("double").alias("value_num"), F.lit(text).alias("value_text"),
    )


# What the reports read -> what stands in for it on a table that the cleaners never saw.
DEAL_FALLBACKS = {
    "deal_stage": "stage",
    "close_date": "tentative_close_date",
    "created_date": "created_at",
    "owner_code": "owner",
}
ORDER_FALLBACKS = {
    "execution_status": "status",
    "revenue": "amount_excl_gst",
    "data_delivery_date": "probable_end_date",
    "invoice_status": "billing_status",
    "is_complete": "coalesce(status in ('Completed', 'Done'), false)",
}


def with_fallbacks(table: DataFrame, fallbacks: dict[str, str]) -> DataFrame:
    """Add the columns that a table lacks from the expressions that stand in for them.

    Only absence counts: a column that exists keeps its nulls. A fallback whose
    own columns are absent too leaves the table as it is.
    """
    columns = {c.lower() for c in table.columns}
    added = {}
    for name, expression in fallbacks.items():
        read = "status" if name == "is_complete" else expression
        if name not in columns and read in columns:
            added[name] = F.expr(expression)
    return table.withColumns(added)


def sections_report(deals: DataFrame, orders: DataFrame, sections: list[str], as_of: dt.datetime = DEFAULT_AS_OF, currency: str = "INR") -> DataFrame:
    """Sections of the leadership update over typed boards from any source, absent columns replaced."""
    deals, orders = with_fallbacks(deals, DEAL_FALLBACKS), with_fallbacks(orders, ORDER_FALLBACKS)
    comps = report_components(deals.sparkSession, deals, orders, sections, as_of, currency)
    return union_flat([c for c in comps if c.section in sections])


def scoped_report(
    deals: DataFrame,
    orders: DataFrame,
    intent: str = "general",
    sector: str | None = None,
    stage: str | None = None,
    status: str | None = None,
    owner: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    currency: str = "INR",
) -> DataFrame:
    """Filter the clean boards as a structured question asks, then report its sections.

    Filters run in order sector (with fallback), stage, status, owner, and
    before linkage, so a name shared only with filtered-out rows links cleanly.
    """
    if intent not in INTENT_SECTIONS:
        intent = "general"
    spark = deals.sparkSession
    shared_dir(spark)  # the sector decision is checkpointed
    notes = []
    if sector is not None:
        decided = filters.sector_filter_notes(deals, orders, sector).checkpoint()
        notes.append(f"sector filter: {filters.note_text(decided)}")
        deals, orders = filters.kept_by_sector(deals, orders, decided)
    if stage is not None:
        deals = filters.filter_deal_stage(deals, stage)
        notes.append(f"deal stage filter: kept deals whose stage is '{stage}'")
    if status is not None:
        orders = filters.filter_execution_status(orders, status)
        notes.append(f"execution status filter: kept work orders whose status is '{status}'")
    if owner is not None:
        deals = filters.filter_owner(deals, owner)
        notes.append(f"owner filter: kept deals whose owner matches '{owner}'")
    out = union_flat(report_components(spark, deals, orders, INTENT_SECTIONS[intent], as_of, currency))
    for i, text in enumerate(notes):
        out = out.unionByName(_note(spark, f"note:{i + 1}", text))
    return out


def report_json(flat: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """A flat report as JSON: one document for each item, and an index that lists what there is.

    Item documents hold the item's metrics in a list, since ids can repeat on
    the boards. The index row (item 'index', no section) counts the items of each
    component. A narrator reads it first and then the documents it needs, so no
    task ever holds the whole report.
    """
    stamp = F.lit(generated_at).cast("string").alias("generated_at")
    cell = F.struct("metric", F.col("value_num").alias("number"), F.col("value_text").alias("text"))
    items = flat.groupBy("section", "item").agg(F.array_sort(F.collect_list(cell)).alias("figures"))
    documents = items.select("section", "item", F.to_json(F.struct(stamp, "section", "item", "figures")).alias("report_json"))
    component = F.substring_index("item", ":", 1).alias("component")
    counts = flat.select("section", "item").distinct().groupBy("section", component).agg(F.count("*").alias("items"))
    listed = counts.agg(F.array_sort(F.collect_list(F.struct("section", "component", "items"))).alias("contents"))
    index = listed.select(F.lit(None).cast("string").alias("section"), F.lit("index").alias("item"), F.to_json(F.struct(stamp, "contents")).alias("report_json"))
    return index.unionByName(documents)
