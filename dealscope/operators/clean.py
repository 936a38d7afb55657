"""Cleaning of raw board exports into typed canonical tables.

A raw board is a wide table of nullable strings, one column per board title.
Cleaning runs, in order: exact-duplicate removal, header-row removal,
placeholder nulling, projection onto the canonical columns by title alias,
then money / date / label parsing and the derived columns.

The only shuffle is the duplicate removal. Everything after it is one wide
projection of built-in expressions, evaluated per row inside generated code.
Header rows are flagged rather than filtered inside ``flag_board`` so that
the header count and the completeness profile come out of the same pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dealscope.functions import exprs as X
from dealscope.functions import sqltext, vocab
from dealscope.sources.boards import DEAL_BOARD_COLUMNS, ORDER_BOARD_COLUMNS

SYSTEM_COLUMNS = ["item_id", "name", "state", "group_title", "created_at", "updated_at"]
HEADER_FLAG = "_is_header"


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# -- raw-table steps ---------------------------------------------------------


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row, all columns compared, null equal to null."""
    return raw.dropDuplicates()


def header_row_flag(df: DataFrame) -> Column:
    """True when any text cell, trimmed, equals its own trimmed column name."""
    # Few cells contain their column's name, and looking for it costs far less than trimming.
    titles = {X.col_sql(c): X.sql_string(c.strip(X.WHITESPACE)) for c in _text_columns(df)}
    tests = [f"coalesce(contains({c}, {title}) AND {X.strip_sql(c)} = {title}, false)" for c, title in titles.items()]
    return F.expr(" OR ".join(tests) if tests else "false")


def drop_header_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that do not echo column titles, and a one-row count of the rest."""
    flagged = df.withColumn(HEADER_FLAG, header_row_flag(df))
    kept = flagged.where(~F.col(HEADER_FLAG)).drop(HEADER_FLAG)
    dropped = flagged.agg(F.count_if(F.col(HEADER_FLAG)).alias("header_rows_dropped"))
    return kept, dropped


def nullify_sentinels(df: DataFrame) -> DataFrame:
    """Placeholder cells (N/A, TBD, '-', blank, ...) become null in every text column."""
    text = set(_text_columns(df))
    return df.select([X.nullify(X.col_sql(c)).alias(c) if c in text else _q(c) for c in df.columns])


def _title_key(title: str) -> str:
    return re.sub(r"[^a-z0-9]", "", title.lower())


def resolve_aliases(columns: list[str], aliases: dict[str, list[str]]) -> dict[str, str | None]:
    """Canonical column -> raw column chosen by title alias (driver-side, names only).

    The first alias that exists wins; of two raw columns with the same key
    the later one wins; each canonical column also accepts its own name.
    """
    by_key: dict[str, str] = {}
    for c in columns:
        by_key[_title_key(c)] = c
    chosen: dict[str, str | None] = {}
    for canonical, titles in aliases.items():
        chosen[canonical] = None
        for title in [*titles, canonical]:
            hit = by_key.get(_title_key(title))
            if hit is not None:
                chosen[canonical] = hit
                break
    return chosen


_NULL_TEXT = "CAST(NULL AS STRING)"


def _conform(df: DataFrame, aliases: dict[str, list[str]]) -> tuple[dict[str, str], list[str]]:
    """Canonical column -> SQL text of its source column (or a typed null), and pass-through columns."""
    system = list(SYSTEM_COLUMNS)
    chosen = resolve_aliases([c for c in df.columns if c not in system], aliases)
    used = {raw for raw in chosen.values() if raw is not None}
    canon = {name: (X.col_sql(raw) if raw is not None else _NULL_TEXT) for name, raw in chosen.items()}
    passthrough = [c for c in df.columns if c not in used and c not in system and c not in canon and c != HEADER_FLAG]
    return canon, passthrough


def _system(df: DataFrame) -> dict[str, str]:
    return {c: (X.col_sql(c) if c in df.columns else _NULL_TEXT) for c in SYSTEM_COLUMNS}


def _e(sql: str, name: str) -> Column:
    return F.expr(sql).alias(name)


def conform_columns(df: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Project a raw deals board onto the canonical deal columns, values as text."""
    aliases = aliases or vocab.DEAL_ALIASES
    canon, passthrough = _conform(df, aliases)
    cols = [_e(c, n) for n, c in _system(df).items()]
    cols += [_e(c, n) for n, c in canon.items()]
    if aliases is vocab.DEAL_ALIASES:
        cols += [_e(canon["deal_stage"], "stage"), _e(canon["owner_code"], "owner"), _e(canon["client_code"], "company")]
    cols += [_q(c) for c in passthrough]
    return df.select(cols)


# -- typed cleaning ----------------------------------------------------------


def _stage(df: DataFrame, canon: dict[str, str], money: list[str], texts: list[str]) -> tuple[DataFrame, dict, dict]:
    """Add per-cell intermediate columns in their own projections.

    Catalyst does not share a subexpression that several CASE branches use,
    so parts that later expressions read more than once (trimmed text, the
    compacted money text and its number / suffix split) are computed here,
    once per cell; they stay separate projections because they are not
    cheap and are referenced several times.
    """
    heads = {c: f"_h_{c}" for c in money}
    trims = {c: f"_t_{c}" for c in texts}
    staged = df.select(
        "*",
        *[_e(X.money_head_sql(canon[c]), heads[c]) for c in money],
        *[_e(X.strip_sql(canon[c]), trims[c]) for c in texts],
    )
    staged = staged.select(
        "*",
        *[_e(X.money_number_sql(X.col_sql(heads[c])), f"_n_{c}") for c in money],
        *[_e(X.money_suffix_sql(X.col_sql(heads[c])), f"_x_{c}") for c in money],
    )
    amounts = {c: X.money_amount_sql(X.col_sql(f"_n_{c}"), X.col_sql(f"_x_{c}")) for c in money}
    trimmed = {c: X.col_sql(trims[c]) for c in texts}
    return staged, amounts, trimmed


def merged_labels(user_labels: list[tuple[str, str, str]] | None = None) -> dict[str, dict[str, str]]:
    """Per dictionary, raw text in lower case -> label: the built-in entries, then the user's.

    ``user_labels`` holds (dictionary, raw text, label). A user entry wins over a
    built-in one and a later one over an earlier one. Case and outer white space
    of the raw text don't matter; the label is used as written.
    """
    merged = {name: vocab.lookup_table(labels) for name, labels in vocab.LABEL_DICTIONARIES.items()}
    for dictionary, text, label in user_labels or []:
        if dictionary not in merged:
            raise ValueError(f"no label dictionary {dictionary!r}; there are {', '.join(merged)}")
        if text is None or label is None:
            raise ValueError(f"a {dictionary} entry needs a text and a label, not {text!r} and {label!r}")
        merged[dictionary][text.strip(X.WHITESPACE).lower()] = label
    return merged


def _typed_deals(df: DataFrame, dictionaries: dict[str, dict[str, str]]) -> DataFrame:
    """Typed deal columns of a deduplicated, placeholder-free, flagged board."""
    canon, passthrough = _conform(df, vocab.DEAL_ALIASES)
    canon = {**canon, **_system(df)}
    dates = ["created_at", "updated_at", "close_date", "tentative_close_date", "created_date"]
    labels = {c: dictionaries[c] for c in ("sector", "deal_stage", "deal_status", "closure_probability")}
    staged, amounts, t = _stage(df, canon, ["deal_value"], dates + list(labels))
    lab = {c: X.label_from_trimmed_sql(t[c], d) for c, d in labels.items()}
    ts = {c: X.timestamp_from_trimmed_sql(t[c]) for c in dates}
    value = amounts["deal_value"]
    prob = X.stage_probability_sql(lab["deal_stage"])
    cols = [
        _e(canon["item_id"], "item_id"),
        _e(canon["name"], "name"),
        _e(canon["state"], "state"),
        _e(canon["group_title"], "group_title"),
        _e(ts["created_at"], "created_at"),
        _e(ts["updated_at"], "updated_at"),
        _e(value, "deal_value"),
        _e(f"({value}) IS NULL", "is_missing_deal_value"),
        _e(lab["sector"], "sector"),
        _e(lab["deal_stage"], "deal_stage"),
        _e(lab["deal_status"], "deal_status"),
        _e(lab["closure_probability"], "closure_probability"),
        _e(ts["close_date"], "close_date"),
        _e(ts["tentative_close_date"], "tentative_close_date"),
        _e(ts["created_date"], "created_date"),
        _e(canon["owner_code"], "owner_code"),
        _e(canon["client_code"], "client_code"),
        _e(lab["deal_stage"], "stage"),
        _e(canon["owner_code"], "owner"),
        _e(canon["client_code"], "company"),
        _e(prob, "probability"),
        _e(f"({value}) * ({prob})", "weighted_value"),
    ]
    return staged.select(*cols, *[_q(c) for c in passthrough], F.col(HEADER_FLAG))


def _typed_orders(df: DataFrame, dictionaries: dict[str, dict[str, str]]) -> DataFrame:
    """Typed work-order columns of a deduplicated, placeholder-free, flagged board."""
    canon, passthrough = _conform(df, vocab.ORDER_ALIASES)
    canon = {**canon, **_system(df)}
    dates = ["created_at", "updated_at", *vocab.ORDER_DATE_COLUMNS]
    labels = {c: dictionaries[c] for c in ("execution_status", "billing_status", "wo_billed_status", "invoice_status", "sector")}
    money = list(vocab.ORDER_AMOUNT_FLAGS)
    staged, amounts, t = _stage(df, canon, money, dates + list(labels) + ["nature_of_work"])
    lab = {c: X.label_from_trimmed_sql(t[c], d) for c, d in labels.items()}
    ts = {c: X.timestamp_from_trimmed_sql(t[c]) for c in dates}
    status = lab["execution_status"]
    is_complete = f"coalesce(({status}) = 'Completed', false)"
    delay = f"CAST(floor((unix_seconds({ts['data_delivery_date']}) - unix_seconds({ts['probable_end_date']})) / 86400) AS BIGINT)"
    cols = [
        _e(canon["item_id"], "item_id"),
        _e(canon["name"], "name"),
        _e(canon["state"], "state"),
        _e(canon["group_title"], "group_title"),
        _e(ts["created_at"], "created_at"),
        _e(ts["updated_at"], "updated_at"),
        _e(status, "execution_status"),
        _e(lab["billing_status"], "billing_status"),
        _e(lab["wo_billed_status"], "wo_billed_status"),
        _e(lab["invoice_status"], "invoice_status"),
        _e(lab["sector"], "sector"),
        _e(t["nature_of_work"], "nature_of_work"),
    ]
    cols += [_e(ts[c], c) for c in vocab.ORDER_DATE_COLUMNS]
    for amount, flag in vocab.ORDER_AMOUNT_FLAGS.items():
        cols += [_e(amounts[amount], amount), _e(f"({amounts[amount]}) IS NULL", flag)]
    cols += [
        _e(status, "status"),
        _e(amounts["amount_excl_gst"], "revenue"),
        _e(is_complete, "is_complete"),
        _e(delay, "delay_days"),
        _e(f"({is_complete}) AND coalesce(({delay}) <= 0, true)", "is_on_time"),
    ]
    return staged.select(*cols, *[_q(c) for c in passthrough], F.col(HEADER_FLAG))


@dataclass
class FlaggedBoard:
    """Deduplicated, typed rows of one board with their header-row flag.

    ``rows`` keeps header rows (flagged) so that one aggregation can count
    them and profile the clean rows together; ``table`` is the clean table.
    """

    board: str
    rows: DataFrame
    group_by: list[str]
    #: Canonical columns that the raw board lacks; ``rows`` has them as nulls.
    absent: frozenset[str] = frozenset()

    @property
    def table(self) -> DataFrame:
        return self.rows.where(~F.col(HEADER_FLAG)).drop(HEADER_FLAG)


def absent_columns(raw: DataFrame, board: str) -> frozenset[str]:
    """Canonical columns for which a raw board has no source."""
    chosen = resolve_aliases(raw.columns, vocab.DEAL_ALIASES if board == "deals" else vocab.ORDER_ALIASES)
    return frozenset(c for c, source in chosen.items() if source is None)


def flag_board(
    raw: DataFrame, board: str, group_by: list[str] | None = None, user_labels: list[tuple[str, str, str]] | None = None
) -> FlaggedBoard:
    """Deduplicate, flag header rows, null placeholders and type one raw board.

    ``group_by`` names columns (such as a fetch-run id) kept beside the
    canonical ones so reports can be computed per group. ``user_labels`` adds
    entries to the label dictionaries (see ``merged_labels``); everything derived
    from labels follows them.
    """
    group_by = group_by or []
    deduped = drop_duplicate_rows(raw)
    flagged = deduped.withColumn(HEADER_FLAG, header_row_flag(raw))
    nulled = nullify_sentinels(flagged)
    # Non-text group columns (such as sync ids) pass through with the rest.
    typed = _typed_deals if board == "deals" else _typed_orders
    return FlaggedBoard(board, typed(nulled, merged_labels(user_labels)), group_by, absent_columns(raw, board))


def clean_deals(raw: DataFrame) -> DataFrame:
    """Typed canonical deals table: one row per surviving raw row."""
    return flag_board(raw, "deals").table


def clean_work_orders(raw: DataFrame) -> DataFrame:
    """Typed canonical work-order table with delivery flags."""
    return flag_board(raw, "work_orders").table


def header_rows_dropped(raw: DataFrame) -> DataFrame:
    """One-row count of header rows among the deduplicated raw rows."""
    return drop_header_rows(drop_duplicate_rows(raw))[1]


# -- single-purpose views ----------------------------------------------------


def coerce_temporal_columns(raw: DataFrame) -> DataFrame:
    """created_at, updated_at and every column named like '*date*' become timestamps."""
    return raw.select(
        [
            X.parse_timestamp(X.col_sql(c)).alias(c)
            if (c in ("created_at", "updated_at") or "date" in c.lower())
            else _q(c)
            for c in raw.columns
        ]
    )


def flag_missing_values(orders_raw: DataFrame) -> DataFrame:
    """Per raw work-order row: item_id and one missing flag per amount column."""
    canon, _ = _conform(orders_raw, vocab.ORDER_ALIASES)
    nulled = {c: f"CASE WHEN NOT coalesce({X.is_sentinel_sql(src)}, false) THEN {src} END" for c, src in canon.items()}
    staged, amounts, _ = _stage(orders_raw, nulled, list(vocab.ORDER_AMOUNT_FLAGS), [])
    flags = [_e(f"({amounts[a]}) IS NULL", flag) for a, flag in vocab.ORDER_AMOUNT_FLAGS.items()]
    return staged.select(_q("item_id"), *flags)


def stage_weighted_value(deals: DataFrame) -> DataFrame:
    """Stage probability and stage-weighted value of every clean deal."""
    return deals.select("item_id", "deal_stage", "deal_value", "probability", "weighted_value")


def with_effective_probability(deals: DataFrame) -> DataFrame:
    """Adds effective_prob (label weight, else stage) and the weighted value."""
    prob = X.effective_probability("closure_probability", "deal_stage")
    return deals.withColumn("effective_prob", prob).withColumn(
        "calculated_weighted_value", F.col("deal_value") * F.col("effective_prob")
    )


def effective_probability(deals: DataFrame) -> DataFrame:
    return with_effective_probability(deals).select(
        "item_id", "closure_probability", "deal_stage", "deal_value", "effective_prob", "calculated_weighted_value"
    )


def delivery_flags(orders: DataFrame) -> DataFrame:
    return orders.select(
        "item_id", "execution_status", "probable_end_date", "data_delivery_date", "is_complete", "delay_days",
        "is_on_time",
    )


def _two_places(dec: Column) -> Column:
    return F.bround(dec, 2).cast("decimal(38,2)").cast("string")


def format_money(value: Column, currency: str = "INR") -> Column:
    """Display text of an amount: lakh / crore units for INR, '$' otherwise."""
    dec = value.try_cast(X.MONEY)
    mag = F.abs(dec)
    sign = F.when(dec < 0, F.lit("-")).otherwise(F.lit(""))
    whole = F.format_number(F.bround(mag, 0), 0)
    if currency == "INR":
        body = (
            F.when(mag >= F.lit(10_000_000), F.concat(_two_places(mag / 10_000_000), F.lit(" Cr")))
            .when(mag >= F.lit(100_000), F.concat(_two_places(mag / 100_000), F.lit(" L")))
            .otherwise(whole)
        )
        symbol = F.lit("₹")
    else:
        body = whole
        symbol = F.lit("$")
    # Amounts beyond the decimal range keep every digit before the point.
    huge = F.format_string("%.2f Cr", value / 10_000_000) if currency == "INR" else F.format_string("%.0f", value)
    return F.when(value.isNull(), F.lit("N/A")).when(dec.isNull(), F.concat(symbol, huge)).otherwise(F.concat(symbol, sign, body))


def format_money_columns(deals: DataFrame, currency: str = "INR") -> DataFrame:
    """Each distinct clean deal value (null included) with its display text."""
    return deals.select("deal_value").distinct().withColumn("deal_value_fmt", format_money(F.col("deal_value"), currency))


# -- reference SQL (DuckDB) over the raw tables; the test suite compares ---------
# -- the jobs with it. ------------------------------------------------------------

_DEAL_COLS = DEAL_BOARD_COLUMNS

# Distinct raw deal rows.
DISTINCT_RAW_DEALS_SQL = "SELECT DISTINCT * FROM deal_board"

# Raw deal rows that do not echo their column titles.
NON_HEADER_DEALS_SQL = f"SELECT * FROM deal_board WHERE NOT {sqltext.header_row(_DEAL_COLS)}"

# Raw deal rows with placeholder cells turned into nulls.
NULLED_DEALS_SQL = "SELECT " + ", ".join(f"{sqltext.nullified(c)} AS {c}" for c in _DEAL_COLS) + " FROM deal_board"

# Raw deal rows under the canonical column names.
CONFORMED_DEALS_SQL = """
SELECT item_id, name, state, group_title, created_at, updated_at, masked_deal_value AS deal_value,
       sector_service AS sector, deal_stage, deal_status, closure_probability, close_date_a AS close_date,
       tentative_close_date, created_date, owner_code, client_code, deal_stage AS stage, owner_code AS owner,
       client_code AS company, product_deal, notes
FROM deal_board
"""

_MONEY_SOURCES = ["SELECT masked_deal_value AS raw FROM deal_board"] + [
    f"SELECT {c} FROM order_board" for c in ORDER_BOARD_COLUMNS[21:]
]

# Amount of every distinct money text of both boards.
MONEY_TEXT_AMOUNTS_SQL = (
    "SELECT raw, " + sqltext.money("raw") + " AS amount FROM (SELECT DISTINCT raw FROM ("
    + " UNION ALL ".join(_MONEY_SOURCES) + ") WHERE raw IS NOT NULL)"
)

_LABEL_SOURCES = {
    "sector": ["SELECT sector_service AS raw FROM deal_board", "SELECT sector FROM order_board"],
    "deal_stage": ["SELECT deal_stage AS raw FROM deal_board"],
    "deal_status": ["SELECT deal_status AS raw FROM deal_board"],
    "closure_probability": ["SELECT closure_probability AS raw FROM deal_board"],
    "execution_status": ["SELECT execution_status AS raw FROM order_board"],
    "billing_status": ["SELECT billing_status AS raw FROM order_board"],
    "wo_billed_status": ["SELECT wo_status_billed AS raw FROM order_board"],
    "invoice_status": ["SELECT invoice_status AS raw FROM order_board"],
}

# Canonical label of every distinct raw label, per dictionary.
LABELS_BY_DICTIONARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dictionary, raw, {sqltext.label('raw', vocab.LABEL_DICTIONARIES[name])} AS label "
    f"FROM (SELECT DISTINCT raw FROM ({' UNION ALL '.join(srcs)}) WHERE raw IS NOT NULL)"
    for name, srcs in _LABEL_SOURCES.items()
)
