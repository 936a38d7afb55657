"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the raw tables as Parquet: ``deal_board``,
``order_board`` (flat board exports), ``api_pages`` (landed item pages) and
``board_schemas``. Jobs that store tables write under the shared folder of
``dealscope.session.shared_dir``. Parameters default to the values a
leadership run uses; call the operator modules directly for other values.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions import vocab
from dealscope.operators import change_log, clean, deal_history, delivery, delivery_load, filters, link_suggestions, linkage, quality, review, risks, sales, stage_moves
from dealscope.plans import clean_store, reports, sync_trends
from dealscope.plans.snapshots import StoredSteps, growing_state, input_version, publish_version, read_current
from dealscope.session import materialise, store_path
from dealscope.sources import boards
from dealscope.sources import pages as P
from dealscope.streaming import ingest as S

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.UTC)

# Layout version of stored state (stream checkpoints, merged boards); a new
# layout starts from fresh folders instead of resuming incompatible state.
STATE_LAYOUT = "v3"


def _raw(spark: SparkSession, d: str, board: str) -> DataFrame:
    return boards.read_board(spark, d, board)


def _stored(spark: SparkSession, d: str, board: str) -> clean.FlaggedBoard:
    """One clean board, from the store unless its raw table has changed."""
    return clean_store.stored_board(_raw(spark, d, board), board, store_path(spark, "clean-boards"))


def _deals(spark: SparkSession, d: str) -> DataFrame:
    return _stored(spark, d, "deals").table


def _orders(spark: SparkSession, d: str) -> DataFrame:
    return _stored(spark, d, "work_orders").table


def _snapshot(spark: SparkSession, d: str, boards_: list[str] | None = None) -> clean_store.Snapshot:
    """The clean boards that are available, from one point in time."""
    return clean_store.snapshot(boards.readable_boards(spark, d, boards_), store_path(spark, "clean-boards"))


def _both(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """Clean deals and work orders from one point in time; fails when either is missing."""
    clean_boards = clean_store.snapshot({b: _raw(spark, d, b) for b in boards.BOARD_TABLES}, store_path(spark, "clean-boards")).boards
    return clean_boards["deals"].table, clean_boards["work_orders"].table


# -- cleaning ----------------------------------------------------------------


def _run_dir(spark: SparkSession, d: str, job: str) -> str:
    """Folder for the stored outputs of one job over one data folder."""
    return store_path(spark, "runs", job + "-" + hashlib.sha1(d.encode()).hexdigest()[:12])


def _clean_and_report(spark: SparkSession, d: str, board: str) -> DataFrame:
    """The stored clean table of a board, with its quality report written beside."""
    flagged = _stored(spark, d, board)
    out = _run_dir(spark, d, f"clean-{board}")
    profile = quality.board_profile(flagged).checkpoint()  # one small row per board, read three times
    quality.field_completeness(profile).drop("pos", "present").write.mode("overwrite").parquet(f"{out}/field_completeness")
    quality.quality_warnings(profile).write.mode("overwrite").parquet(f"{out}/quality_warnings")
    quality.board_quality(profile).drop("raw_rows").write.mode("overwrite").parquet(f"{out}/board_quality")
    return flagged.table


def clean_deals(spark: SparkSession, d: str) -> DataFrame:
    """Clean deals table, stored with its header-row count and quality report."""
    return _clean_and_report(spark, d, "deals")


def clean_work_orders(spark: SparkSession, d: str) -> DataFrame:
    """Clean work-order table, stored with its header-row count and quality report."""
    return _clean_and_report(spark, d, "work_orders")


def drop_duplicate_rows(spark: SparkSession, d: str) -> DataFrame:
    return clean.drop_duplicate_rows(_raw(spark, d, "deals"))


def drop_header_rows(spark: SparkSession, d: str) -> DataFrame:
    """Raw deals without header-echo rows; the dropped count is stored beside."""
    kept, dropped = clean.drop_header_rows(_raw(spark, d, "deals"))
    dropped.write.mode("overwrite").parquet(_run_dir(spark, d, "drop-header-rows") + "/dropped")
    return kept


def nullify_sentinels(spark: SparkSession, d: str) -> DataFrame:
    return clean.nullify_sentinels(_raw(spark, d, "deals"))


def conform_columns(spark: SparkSession, d: str) -> DataFrame:
    return clean.conform_columns(_raw(spark, d, "deals"))


def _distinct_texts(frames: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    out = None
    for df, cols in frames:
        for c in cols:
            part = df.select(F.col(f"`{c}`").alias("raw")).where(F.col("raw").isNotNull())
            out = part if out is None else out.unionByName(part)
    return out.distinct()


def _money_columns(df: DataFrame, aliases: dict, names: list[str]) -> list[str]:
    chosen = clean.resolve_aliases(df.columns, aliases)
    return [chosen[n] for n in names if chosen.get(n)]


def parse_money_columns(spark: SparkSession, d: str) -> DataFrame:
    deals, orders = _raw(spark, d, "deals"), _raw(spark, d, "work_orders")
    texts = _distinct_texts(
        [
            (deals, _money_columns(deals, vocab.DEAL_ALIASES, ["deal_value"])),
            (orders, _money_columns(orders, vocab.ORDER_ALIASES, list(vocab.ORDER_AMOUNT_FLAGS))),
        ]
    )
    return texts.select("raw", X.parse_money("raw").alias("amount"))


def parse_date_columns(spark: SparkSession, d: str) -> DataFrame:
    deals, orders = _raw(spark, d, "deals"), _raw(spark, d, "work_orders")
    deal_dates = _money_columns(deals, vocab.DEAL_ALIASES, ["close_date", "tentative_close_date", "created_date"])
    order_dates = _money_columns(orders, vocab.ORDER_ALIASES, vocab.ORDER_DATE_COLUMNS)
    texts = _distinct_texts(
        [(deals, deal_dates + ["created_at", "updated_at"]), (orders, order_dates + ["created_at", "updated_at"])]
    )
    return texts.select("raw", X.parse_timestamp("raw").alias("parsed"))


def canonicalize_labels(spark: SparkSession, d: str) -> DataFrame:
    deals, orders = _raw(spark, d, "deals"), _raw(spark, d, "work_orders")
    dchosen = clean.resolve_aliases(deals.columns, vocab.DEAL_ALIASES)
    ochosen = clean.resolve_aliases(orders.columns, vocab.ORDER_ALIASES)
    out = None
    for dictionary, labels in vocab.LABEL_DICTIONARIES.items():
        sources = []
        if dchosen.get(dictionary):
            sources.append((deals, [dchosen[dictionary]]))
        if ochosen.get(dictionary):
            sources.append((orders, [ochosen[dictionary]]))
        if not sources:
            continue
        part = _distinct_texts(sources).select(
            F.lit(dictionary).alias("dictionary"), "raw", X.canonical_label("raw", labels).alias("label")
        )
        out = part if out is None else out.unionByName(part)
    return out


def flag_missing_values(spark: SparkSession, d: str) -> DataFrame:
    return clean.flag_missing_values(_raw(spark, d, "work_orders"))


def coerce_temporal_columns(spark: SparkSession, d: str) -> DataFrame:
    return clean.coerce_temporal_columns(_raw(spark, d, "work_orders"))


def format_money_columns(spark: SparkSession, d: str) -> DataFrame:
    return clean.format_money_columns(_deals(spark, d))


def stage_weighted_value(spark: SparkSession, d: str) -> DataFrame:
    return clean.stage_weighted_value(_deals(spark, d))


def effective_probability(spark: SparkSession, d: str) -> DataFrame:
    return clean.effective_probability(_deals(spark, d))


def delivery_flags(spark: SparkSession, d: str) -> DataFrame:
    return clean.delivery_flags(_orders(spark, d))


# -- quality -----------------------------------------------------------------


def _profiles(spark: SparkSession, d: str) -> DataFrame:
    deals, orders = (quality.board_profile(_stored(spark, d, board)) for board in boards.BOARD_TABLES)
    return deals.unionByName(orders)


def field_completeness(spark: SparkSession, d: str) -> DataFrame:
    return quality.field_completeness(_profiles(spark, d)).select(
        "board", "field", "missing_count", "missing_pct", "is_missing"
    )


def quality_warnings(spark: SparkSession, d: str) -> DataFrame:
    return quality.quality_warnings(_profiles(spark, d))


def board_quality(spark: SparkSession, d: str) -> DataFrame:
    return quality.board_quality(_profiles(spark, d)).drop("raw_rows")


def combined_quality(spark: SparkSession, d: str) -> DataFrame:
    """Combined score; a note that results are directional is stored when it needs a caveat."""
    combined = materialise(quality.combined_quality(quality.board_quality(_profiles(spark, d))), "combined-quality")
    quality.quality_note(combined).write.mode("overwrite").parquet(_run_dir(spark, d, "combined-quality") + "/notes")
    return combined


def quality_grade(spark: SparkSession, d: str) -> DataFrame:
    scores = quality.board_quality(_profiles(spark, d))
    return quality.quality_grade(scores, quality.combined_quality(scores))


# -- funnel and win/loss -----------------------------------------------------


def funnel_totals(spark: SparkSession, d: str) -> DataFrame:
    return sales.funnel_totals(_deals(spark, d))


def funnel_by_stage(spark: SparkSession, d: str) -> DataFrame:
    return sales.funnel_by_stage(_deals(spark, d))


def funnel_by_status(spark: SparkSession, d: str) -> DataFrame:
    return sales.funnel_by_status(_deals(spark, d))


def probability_coverage(spark: SparkSession, d: str) -> DataFrame:
    return sales.probability_coverage(_deals(spark, d))


def current_quarter_closings(spark: SparkSession, d: str) -> DataFrame:
    return sales.current_quarter_closings(_deals(spark, d), AS_OF)


def sector_deal_metrics(spark: SparkSession, d: str) -> DataFrame:
    return sales.sector_deal_metrics(_deals(spark, d))


def win_loss_totals(spark: SparkSession, d: str) -> DataFrame:
    return sales.win_loss_totals(_deals(spark, d))


def deal_cycle_time(spark: SparkSession, d: str) -> DataFrame:
    return sales.deal_cycle_time(_deals(spark, d))


def top_closers(spark: SparkSession, d: str) -> DataFrame:
    return sales.top_closers(_deals(spark, d))


def top_sector(spark: SparkSession, d: str) -> DataFrame:
    return sales.top_sector(_deals(spark, d))


def available_sectors(spark: SparkSession, d: str) -> DataFrame:
    return sales.available_sectors(_deals(spark, d))


def scope_cube(spark: SparkSession, d: str) -> DataFrame:
    return sales.scope_cube(_deals(spark, d))


def deal_value_quantiles_approx(spark: SparkSession, d: str) -> DataFrame:
    return sales.deal_value_quantiles(_deals(spark, d))


# -- delivery ----------------------------------------------------------------


def sector_work_order_metrics(spark: SparkSession, d: str) -> DataFrame:
    return delivery.sector_work_order_metrics(_orders(spark, d))


def delivery_kpis(spark: SparkSession, d: str) -> DataFrame:
    return delivery.delivery_kpis(_orders(spark, d))


def billing_breakdown(spark: SparkSession, d: str) -> DataFrame:
    return delivery.billing_breakdown(_orders(spark, d))


def execution_breakdown(spark: SparkSession, d: str) -> DataFrame:
    return delivery.execution_breakdown(_orders(spark, d))


def receivable_total(spark: SparkSession, d: str) -> DataFrame:
    return delivery.receivable_total(_orders(spark, d))


def receivable_by_sector(spark: SparkSession, d: str) -> DataFrame:
    return delivery.receivable_by_sector(_orders(spark, d))


def overdue_collections(spark: SparkSession, d: str) -> DataFrame:
    return delivery.overdue_collections(_orders(spark, d), AS_OF)


# -- risks -------------------------------------------------------------------


def risk_late_stage_deals(spark: SparkSession, d: str) -> DataFrame:
    return risks.risk_late_stage_deals(_deals(spark, d))


def risk_stale_deals(spark: SparkSession, d: str) -> DataFrame:
    return risks.risk_stale_deals(_deals(spark, d), AS_OF)


def risk_overdue_work_orders(spark: SparkSession, d: str) -> DataFrame:
    return risks.risk_overdue_work_orders(_orders(spark, d))


def risk_unbilled_deliveries(spark: SparkSession, d: str) -> DataFrame:
    return risks.risk_unbilled_deliveries(_orders(spark, d), AS_OF)


# -- filters -----------------------------------------------------------------

SECTOR = "Energy"
STAGE = "Proposal"
STATUS = "Completed"
OWNER = "owner_014"


def filter_sector_or_all(spark: SparkSession, d: str) -> DataFrame:
    """Rows of the sector on each board (or the whole board); one note per board is stored."""
    deals, orders = _both(spark, d)
    path = publish_version(spark, filters.sector_filter_notes(deals, orders, SECTOR), _run_dir(spark, d, "filter-sector-or-all") + "/notes")
    return filters.filter_sector_or_all(deals, orders, SECTOR, spark.read.parquet(path))


def sector_filter_notes(spark: SparkSession, d: str, sector: str = "Manufacturing") -> DataFrame:
    """Whether each board has the sector, or is kept whole, and how many rows remain."""
    return filters.sector_filter_notes(*_both(spark, d), sector)


def filter_sector_strict(spark: SparkSession, d: str, sector: str = SECTOR) -> DataFrame:
    """Rows of the sector on both boards. When no deal has it, the error (with the
    available sectors) is logged and stored, and the job returns no rows."""
    import logging

    deals, orders = _both(spark, d)
    try:
        return filters.filter_sector_strict(deals, orders, sector)
    except filters.NoMatchingSector as err:
        logging.getLogger("dealscope").error("%s", err)
        found = err.available.select(F.lit(err.sector).alias("requested"), F.col("sector").alias("available"))
        found.write.mode("overwrite").parquet(_run_dir(spark, d, "filter-sector-strict") + "/error")
        return spark.createDataFrame([], "board string, item_id string, sector string")


def filter_deal_stage(spark: SparkSession, d: str) -> DataFrame:
    return filters.filter_deal_stage(_deals(spark, d), STAGE).select("item_id", "deal_stage")


def filter_execution_status(spark: SparkSession, d: str) -> DataFrame:
    return filters.filter_execution_status(_orders(spark, d), STATUS).select("item_id", "execution_status")


def filter_owner(spark: SparkSession, d: str) -> DataFrame:
    return filters.filter_owner(_deals(spark, d), OWNER).select("item_id", "owner_code")


def filter_date_window(spark: SparkSession, d: str) -> DataFrame:
    return filters.filter_date_window(_deals(spark, d), AS_OF).select("item_id", "close_date")


# -- linkage -----------------------------------------------------------------


def _links(spark: SparkSession, d: str) -> DataFrame:
    return linkage.link_table(*_both(spark, d))


def link_key_classes(spark: SparkSession, d: str) -> DataFrame:
    return linkage.link_key_classes(_links(spark, d))


def linked_pairs(spark: SparkSession, d: str) -> DataFrame:
    return linkage.linked_pairs(_links(spark, d))


def ambiguous_links(spark: SparkSession, d: str) -> DataFrame:
    return linkage.ambiguous_links(_links(spark, d))


def unmatched_rows(spark: SparkSession, d: str) -> DataFrame:
    deals, orders = _both(spark, d)
    return linkage.unmatched_rows(deals, orders, linkage.link_table(deals, orders))


def link_coverage(spark: SparkSession, d: str) -> DataFrame:
    return linkage.link_coverage(_links(spark, d))


def link_key_sets(spark: SparkSession, d: str) -> DataFrame:
    return linkage.link_key_sets(_links(spark, d))


def linked_rollup(spark: SparkSession, d: str) -> DataFrame:
    return linkage.linked_rollup(linkage.linked_pairs(_links(spark, d)))


def ambiguous_link_suggestions(spark: SparkSession, d: str) -> DataFrame:
    return link_suggestions.ambiguous_link_suggestions(*_both(spark, d))


def cohort_realization(spark: SparkSession, d: str) -> DataFrame:
    return linkage.cohort_realization(*_both(spark, d))


def sector_demand_vs_load(spark: SparkSession, d: str) -> DataFrame:
    deals, orders = _both(spark, d)
    pairs = linkage.linked_pairs(linkage.link_table(deals, orders))
    return linkage.sector_demand_vs_load(deals, orders, pairs)


def cross_board_totals(spark: SparkSession, d: str) -> DataFrame:
    return linkage.cross_board_totals(*_both(spark, d))


def sector_universe(spark: SparkSession, d: str) -> DataFrame:
    return linkage.sector_universe(*_both(spark, d))


def link_key_cardinality_approx(spark: SparkSession, d: str) -> DataFrame:
    return linkage.link_key_cardinality(*_both(spark, d))


def sector_performance(spark: SparkSession, d: str) -> DataFrame:
    return reports.sector_performance(*_both(spark, d))


def revenue_by_definition(spark: SparkSession, d: str) -> DataFrame:
    return reports.revenue_by_definition(*_both(spark, d))


# -- sources and composite reports ---------------------------------------------


def board_load_status(spark: SparkSession, d: str) -> DataFrame:
    return boards.board_load_status(spark, d)


def board_snapshot_refresh(spark: SparkSession, d: str) -> DataFrame:
    return boards.board_snapshot_refresh(spark, d, store_path(spark, "snapshots"))


def clean_snapshot_tables(spark: SparkSession, d: str) -> DataFrame:
    """Clean both boards once for each state of their raw tables; version, rows and completeness of each."""
    columns = ["board", "snapshot_version", "raw_rows", "clean_rows", "overall_completeness"]
    return clean_store.snapshot({b: _raw(spark, d, b) for b in boards.BOARD_TABLES}, store_path(spark, "clean-boards")).summary.select(columns)


def _report(snapshot: clean_store.Snapshot, out_dir: str | None = None, extra: list[reports.Component] | None = None) -> DataFrame:
    tables = [snapshot.boards[b].table if b in snapshot.boards else None for b in boards.BOARD_TABLES]
    return reports.leadership_report(*tables, flagged=list(snapshot.boards.values()), as_of=AS_OF, out_dir=out_dir, extra=extra)


def leadership_report(spark: SparkSession, d: str) -> DataFrame:
    """The leadership update over the boards that are available."""
    return _report(_snapshot(spark, d), _run_dir(spark, d, "leadership-report"))


def one_board_reports(spark: SparkSession, d: str) -> DataFrame:
    """For each board the update that a reader gets while the other one is missing."""
    parts = [
        _report(_snapshot(spark, d, [board])).select(F.lit(board).alias("loaded_board"), "*") for board in boards.BOARD_TABLES
    ]
    return parts[0].unionByName(parts[1])


def scoped_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.scoped_report(*_both(spark, d), intent="cross", sector=SECTOR, as_of=AS_OF)


def report_json_export(spark: SparkSession, d: str) -> DataFrame:
    """The leadership update as JSON documents, stored for the narrating step."""
    out_dir = _run_dir(spark, d, "report-json")
    documents = reports.report_json(_report(_snapshot(spark, d), out_dir), AS_OF)
    return spark.read.parquet(publish_version(spark, documents, f"{out_dir}/documents"))


# Labels of the user's own: (dictionary, raw text, label).
USER_LABELS = [("sector", "wind", "Renewables"), ("sector", "solar", "Renewables"), ("sector", "train", "Railways")]


def clean_with_user_labels(spark: SparkSession, d: str, user_labels: list[tuple[str, str, str]] = USER_LABELS) -> DataFrame:
    """Labels of both boards, cleaned and stored with the user's dictionary entries added."""
    parts = []
    for board in boards.BOARD_TABLES:
        table = clean_store.stored_board(_raw(spark, d, board), board, store_path(spark, "clean-boards"), user_labels).table
        labels = [F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in vocab.LABEL_DICTIONARIES]
        parts.append(table.select(F.lit(board).alias("board"), "item_id", *labels))
    return parts[0].unionByName(parts[1])


def cleaning_review_list(spark: SparkSession, d: str) -> DataFrame:
    """Texts of both boards that cleaning could not make sense of, with the rows and value they affect."""
    deals, orders = (review.cleaning_review_list(_raw(spark, d, board), board) for board in boards.BOARD_TABLES)
    return deals.unionByName(orders)


def delivery_load_calendar(spark: SparkSession, d: str) -> DataFrame:
    """Orders in delivery and open deals due, per month and sector."""
    return delivery_load.delivery_load_calendar(*_both(spark, d))


# -- landed pages --------------------------------------------------------------

DEALS_BOARD = vocab.DEALS_BOARD_ID


def landed_page_validation(spark: SparkSession, d: str) -> DataFrame:
    """Validity of every (run, page); invalid landings are stored in a quarantine table."""
    landings = materialise(P.classify_landings(P.read_pages(spark, d)), "landings")
    P.quarantine(landings).write.mode("overwrite").parquet(_run_dir(spark, d, "landed-page-validation") + "/quarantine")
    return P.landed_page_validation(landings)


def sync_completeness(spark: SparkSession, d: str) -> DataFrame:
    return P.sync_completeness(materialise(P.landed_page_validation(P.read_pages(spark, d)), "page-validation"))


def landed_page_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Every invalid landing once, with its reason."""
    return P.quarantine(P.read_pages(spark, d))


def board_items_scan(spark: SparkSession, d: str) -> DataFrame:
    return P.board_items_scan(P.read_pages(spark, d)).drop("fetched_at")


def board_schema_catalog(spark: SparkSession, d: str) -> DataFrame:
    return P.board_schema_catalog(P.read_schemas(spark, d))


def board_cells_decode(spark: SparkSession, d: str) -> DataFrame:
    return P.board_cells_decode(P.board_items_scan(P.read_pages(spark, d)), P.read_schemas(spark, d))


def board_items_flatten(spark: SparkSession, d: str) -> DataFrame:
    items = materialise(P.board_items_scan(P.read_pages(spark, d), DEALS_BOARD), "scanned-items")
    return P.board_items_flatten(items, P.read_schemas(spark, d), DEALS_BOARD)


def board_pages_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Deals-board snapshot from landed pages, stored as a new table version."""
    landings = materialise(P.classify_landings(P.read_pages(spark, d)), "landings")
    snap = P.board_pages_ingest(landings, P.read_schemas(spark, d), DEALS_BOARD)
    P.quarantine(landings).write.mode("overwrite").parquet(_run_dir(spark, d, "board-pages-ingest") + "/quarantine")
    path = publish_version(spark, snap, store_path(spark, "snapshots", "pages", str(DEALS_BOARD)))
    return spark.read.parquet(path)


def _latest_deals(spark: SparkSession, d: str, pages: DataFrame) -> DataFrame:
    """The newest landed version of every item of the deals board."""
    items = materialise(P.board_items_scan(pages, DEALS_BOARD), "scanned-items")
    return P.latest_versions(P.board_items_flatten(items, P.read_schemas(spark, d), DEALS_BOARD, keep=["fetched_at", "page_no", "item_pos"]))


def _seen_deals(spark: SparkSession, d: str, pages: DataFrame) -> DataFrame:
    """Every item of the deals board as each fetch run saw it."""
    # No column that the schema lacks is needed, so the items are read once.
    return P.board_items_flatten(P.board_items_scan(pages, DEALS_BOARD), P.read_schemas(spark, d), DEALS_BOARD, keep=["fetched_at", "page_no", "item_pos"], unknown=[])


def deal_stage_moves(spark: SparkSession, d: str) -> DataFrame:
    """How often deals have moved from one stage to another, after how many days, with what value."""
    return stage_moves.deal_stage_moves(_seen_deals(spark, d, P.read_pages(spark, d)))


def probability_backtest(spark: SparkSession, d: str) -> DataFrame:
    """How the fixed win probabilities compare with what became of the deals."""
    seen = materialise(_seen_deals(spark, d, P.read_pages(spark, d)), "seen-deals")
    return deal_history.probability_backtest(seen)


def funnel_bridge(spark: SparkSession, d: str) -> DataFrame:
    """Why the value of open deals changed from one fetch date to the next."""
    pages = P.read_pages(spark, d)
    landings = materialise(P.classify_landings(pages.where(F.col("board_id") == DEALS_BOARD)), "landings")
    return deal_history.funnel_bridge(_seen_deals(spark, d, landings), P.landed_page_validation(landings))


def board_change_log(spark: SparkSession, d: str) -> DataFrame:
    """Creations and column changes of all items of all boards."""
    schemas = P.read_schemas(spark, d)
    items = materialise(P.board_items_scan(P.read_pages(spark, d)), "scanned-items")
    logs = None
    for (board_id,) in schemas.select("board_id").distinct().orderBy("board_id").collect():
        flat = P.board_items_flatten(items, schemas, board_id, keep=["fetched_at", "page_no", "item_pos"])
        log = change_log.board_change_log(flat, board_id)
        logs = log if logs is None else logs.unionByName(log)
    return logs


def board_item_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Merge the latest landed deal versions into the stored flat deals board.

    The stored board starts from the flat export, again so whenever the export
    is replaced. Deleted items stay in it as markers and are left out here.
    """
    exported = _raw(spark, d, "deals")
    state = f"{_run_dir(spark, d, f'merged-deals-{STATE_LAYOUT}')}/{input_version(exported)}"
    target = read_current(spark, f"{state}/table")
    if target is None:
        target = exported
    merged = materialise(P.upsert_items(target, _latest_deals(spark, d, P.read_pages(spark, d))), "merged-deals")
    P.upsert_counts(merged).write.mode("append").parquet(f"{state}/counts")
    return P.live_items(spark.read.parquet(publish_version(spark, merged.drop("_change"), f"{state}/table")))


def board_item_upsert_counts(spark: SparkSession, d: str) -> DataFrame:
    """What merging all landed versions, later updates included, changes in the exported deals board."""
    pages = P.read_pages(spark, d).unionByName(boards.read_table(spark, d, "deal_update_pages"))
    return P.upsert_counts(P.upsert_items(_raw(spark, d, "deals"), _latest_deals(spark, d, pages)))


def sync_to_report(spark: SparkSession, d: str) -> DataFrame:
    """From landed pages to the leadership update, with the state of every fetch run.

    Every step is stored, so a run that was stopped goes on where it ended. Runs
    that lack pages don't stop the report; its section 'syncs' names them.
    """
    pages, schemas = P.read_pages(spark, d), P.read_schemas(spark, d)
    steps = StoredSteps(spark, f"{_run_dir(spark, d, 'sync-to-report')}/{input_version(pages)}-{input_version(schemas)}")
    landings = steps.table("landings", lambda: P.classify_landings(pages))
    steps.table("quarantine", lambda: P.quarantine(landings))
    validation = steps.table("validation", lambda: P.landed_page_validation(landings))
    syncs = steps.table("syncs", lambda: P.sync_completeness(validation))
    raws = {}
    for board, (board_id, columns) in P.EXPORTED_BOARDS.items():
        raws[board] = steps.table(f"board-{board}", lambda b=board_id, c=columns: P.as_export(P.board_pages_ingest(landings, schemas, b), c))
    snapshot = clean_store.snapshot(raws, store_path(spark, "clean-boards"))
    extra = [reports.Component("syncs", "sync_completeness", syncs, ["sync_id"])]
    return steps.table("report", lambda: _report(snapshot, f"{steps.folder}/report-sections", extra))


# -- per-run trends and streams ------------------------------------------------------

def funnel_by_sync(spark: SparkSession, d: str) -> DataFrame:
    return sync_trends.funnel_by_sync(P.read_pages(spark, d), P.read_schemas(spark, d), DEALS_BOARD)


def sync_quality_trend(spark: SparkSession, d: str) -> DataFrame:
    return sync_trends.sync_quality_trend(P.read_pages(spark, d), P.read_schemas(spark, d))


def _pages_state(spark: SparkSession, d: str, name: str) -> tuple[DataFrame, str]:
    """Landed pages as a stream, and the folder where it resumes, or starts again if the pages were replaced."""
    path = boards.table_path(d, "api_pages")
    return S.page_stream(spark, path), growing_state(spark, _run_dir(spark, d, f"{name}-{STATE_LAYOUT}"), path)


def _streamed_boards(spark: SparkSession, d: str) -> tuple[S.Compactor, str]:
    """Bring the streamed boards up to date; what compacts them, and their state folder."""
    pages, state = _pages_state(spark, d, "boards-stream")
    compactor = S.Compactor(spark, state)
    S.run_snapshot_stream(spark, pages, state, after_batch=compactor)
    return compactor, state


def board_pages_stream_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Deals-board snapshot, brought up to date with the pages landed since the last run."""
    return S.read_snapshot(spark, P.read_schemas(spark, d), DEALS_BOARD, _streamed_boards(spark, d)[1])


def funnel_totals_stream(spark: SparkSession, d: str) -> DataFrame:
    """Funnel headline figures of the streamed deals snapshot."""
    return S.read_funnel_totals(spark, P.read_schemas(spark, d), DEALS_BOARD, _streamed_boards(spark, d)[1])


def board_version_compaction(spark: SparkSession, d: str) -> DataFrame:
    """Bring the streamed boards up to date, keep one version of each item, and count them."""
    compactor, state = _streamed_boards(spark, d)
    compactor.run()
    return S.compacted_boards(spark, state)


def landing_status_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Landings per day, board and status, brought up to date."""
    pages, state = _pages_state(spark, d, "landings")
    S.run_landing_monitor(spark, pages, state)
    return S.read_landing_counts(spark, state)


def win_probability_model(spark: SparkSession, d: str) -> DataFrame:
    from dealscope.operators import win_model

    return win_model.win_probability_model(_deals(spark, d))
