"""Landed item pages of the work-management API.

``api_pages`` holds one row per page landing: ``board_id, sync_id, page_no,
fetched_at, landed_at, body`` where ``body`` is the JSON document the API
returned. Bodies are parsed once with an explicit nested schema; nothing is
inferred. A landing is valid when its body is JSON with an items array at
``data.boards[0].items_page`` (page 0) or ``data.next_items_page`` (later
pages). Cut-off bodies and API error documents are quarantined.

Scale notes: each landing is parsed in a narrow stage; the per-page choice
of the earliest valid landing is a keyed aggregation whose map-side partial
step already drops duplicate landings; the board schema is a small table
of column metadata turned into a literal lookup map, so cell decoding and
flattening are per-row expressions with no join and no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from dealscope.functions import exprs as X
from dealscope.functions import vocab
from dealscope.sources.boards import DEAL_BOARD_COLUMNS, ORDER_BOARD_COLUMNS, read_table

# Items and cells are kept as JSON text at first and parsed one by one, so a
# field of an unexpected type costs that field and never its neighbours.
PAGE_TYPE = "struct<cursor:string,items:array<string>>"
BODY_SCHEMA = f"struct<data:struct<boards:array<struct<items_page:{PAGE_TYPE}>>,next_items_page:{PAGE_TYPE}>,errors:array<string>>"
ITEM_SCHEMA = (
    "struct<id:string,name:string,state:string,created_at:string,updated_at:string,"
    "group:struct<title:string>,column_values:array<string>>"
)
CELL_SCHEMA = "struct<id:string,text:string,value:string>"
PERSON_SCHEMA = "struct<personsAndTeams:array<struct<id:string>>>"
CHECKBOX_SCHEMA = "struct<checked:boolean>"

# Checkbox texts read as ticked when the JSON value is missing or broken.
CHECKED_TEXTS = ["true", "v", "✓", "yes"]


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_pages")


def read_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "board_schemas")


# -- validation ----------------------------------------------------------------


def classify_landings(pages: DataFrame) -> DataFrame:
    """Each landing with its status (ok, truncated, api_error or wrong_shape), cursor and items as JSON texts.

    A landing is ok when it is JSON with an items array in its place, whatever
    the items hold. Batches are first spread by page: one landing holds a whole
    page of items, so parsing is heavy per row, and later steps group by page.
    """
    if not pages.isStreaming:
        pages = pages.repartition("sync_id", "page_no")
    p = pages.withColumn("_p", F.from_json("body", BODY_SCHEMA))
    page = F.when(F.col("page_no") == 0, F.get(F.col("_p.data.boards"), F.lit(0))["items_page"]).otherwise(F.col("_p.data.next_items_page"))
    status = (
        F.when(page["items"].isNotNull(), F.lit("ok"))
        .when(F.try_parse_json("body").isNull(), F.lit("truncated"))
        .when(F.col("_p.errors").isNotNull(), F.lit("api_error"))
        .otherwise(F.lit("wrong_shape"))
    )
    return p.select(
        "board_id",
        "sync_id",
        "page_no",
        "fetched_at",
        "landed_at",
        status.alias("status"),
        page["cursor"].alias("cursor"),
        page["items"].alias("items"),
    )


def _classified(pages: DataFrame) -> DataFrame:
    """Landings with their status; those that have one already are not parsed again."""
    return pages if "status" in pages.columns else classify_landings(pages)


def landed_page_validation(pages: DataFrame) -> DataFrame:
    """One row per (sync_id, page_no): landings, status, item count, next-page flag."""
    c = _classified(pages)
    ok = F.col("status") == "ok"
    summary = c.select(
        "board_id",
        "sync_id",
        "page_no",
        "fetched_at",
        "landed_at",
        "status",
        F.when(ok, F.size("items")).alias("n_items"),
        F.when(ok, F.col("cursor").isNotNull()).alias("has_next"),
    )
    g = summary.groupBy("sync_id", "page_no").agg(
        F.first("board_id").alias("board_id"),
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("landings"),
        F.min(F.when(F.col("status") == "ok", F.struct("landed_at", "n_items", "has_next"))).alias("first_ok"),
        F.min(F.struct("landed_at", "status")).alias("earliest"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    is_ok = F.col("first_ok").isNotNull()
    return g.select(
        "board_id",
        "sync_id",
        "page_no",
        "fetched_at",
        "landings",
        F.when(is_ok, F.lit("ok")).otherwise(F.col("earliest.status")).alias("status"),
        F.col("first_ok.n_items").cast("bigint").alias("item_count"),
        F.col("first_ok.has_next").alias("has_next"),
        "first_landed_at",
        "last_landed_at",
    )


def invalid_landings(classified: DataFrame) -> DataFrame:
    """Classified landings that are not ok, exact copies once."""
    g = classified.groupBy("sync_id", "page_no", "landed_at").agg(
        F.first("board_id").alias("board_id"), F.min("fetched_at").alias("fetched_at"), F.min("status").alias("status")
    )
    return g.where(F.col("status") != "ok").select("board_id", "sync_id", "page_no", "fetched_at", "landed_at", "status")


def quarantine(pages: DataFrame) -> DataFrame:
    """Every invalid landing once, with the reason."""
    return invalid_landings(_classified(pages))


def sync_completeness(validation: DataFrame) -> DataFrame:
    """Per fetch run: last page, valid and missing pages, items, completeness.

    Two keyed aggregations and a join on the run id; a run's page list is
    never gathered into one row, however many pages it has.
    """
    ok = F.col("status") == "ok"
    runs = validation.groupBy("sync_id").agg(
        F.first("board_id").alias("board_id"),
        F.min("fetched_at").alias("fetched_at"),
        F.min(F.when(ok & ~F.col("has_next"), F.col("page_no"))).alias("last_page"),
        F.max("page_no").alias("max_page"),
    )
    runs = runs.withColumn("span", F.coalesce(F.col("last_page"), F.col("max_page")))
    valid = (
        validation.where(ok)
        .join(runs.select("sync_id", "span"), "sync_id")
        .where(F.col("page_no") <= F.col("span"))
        .groupBy("sync_id")
        .agg(
            F.count_distinct("page_no").alias("valid_pages"),
            F.coalesce(F.sum("item_count"), F.lit(0)).alias("items"),
        )
    )
    j = runs.join(valid, "sync_id", "left")
    valid_pages = F.coalesce(F.col("valid_pages"), F.lit(0))
    out = j.select(
        "board_id",
        "sync_id",
        "fetched_at",
        F.col("last_page").cast("int").alias("last_page"),
        valid_pages.cast("bigint").alias("valid_pages"),
        (F.col("span") + 1 - valid_pages).cast("bigint").alias("missing_pages"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
    )
    return out.withColumn("complete", F.col("last_page").isNotNull() & (F.col("missing_pages") == 0))


# -- scanning ------------------------------------------------------------------


def chosen_pages(pages: DataFrame, board_id: int | None = None) -> DataFrame:
    """The earliest valid landing of each (sync_id, page_no), with its items.

    The choice is made inside the aggregation and filtered afterwards: a filter
    on the status would be pushed below the JSON parse and repeat it.
    """
    c = _classified(pages if board_id is None else pages.where(F.col("board_id") == board_id))
    chosen = c.groupBy("sync_id", "page_no").agg(
        F.first("board_id").alias("board_id"),
        F.min("fetched_at").alias("fetched_at"),
        F.min_by("items", F.when(F.col("status") == "ok", F.col("landed_at"))).alias("items"),
    )
    return chosen.where(F.col("items").isNotNull())


def parsed_items(landings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item of each landing's ``items``, nothing trimmed or decoded; ``keep`` names further columns."""
    keep = keep or []
    texts = landings.select("board_id", "sync_id", "page_no", "fetched_at", *keep, F.posexplode("items").alias("item_pos", "_text"))
    items = texts.withColumn("it", F.from_json("_text", ITEM_SCHEMA))
    return items.select(
        "board_id",
        "sync_id",
        "page_no",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("it.id").alias("item_id"),
        F.col("it.name").alias("name"),
        F.col("it.state").alias("state"),
        F.col("it.created_at").alias("created_at"),
        F.col("it.updated_at").alias("updated_at"),
        F.col("it.group.title").alias("group_title"),
        F.transform("it.column_values", lambda c: F.from_json(c, CELL_SCHEMA)).alias("column_values"),
        "fetched_at",
        *keep,
    )


def board_items_scan(pages: DataFrame, board_id: int | None = None) -> DataFrame:
    """One row per item of each used landing, nothing trimmed or decoded."""
    return parsed_items(chosen_pages(pages, board_id))


# -- board schema ----------------------------------------------------------------


class UnknownBoard(KeyError):
    """No board with the requested id exists in the schema table."""


def board_schema_catalog(schemas: DataFrame, board_id: int | None = None) -> DataFrame:
    """One row per column of every board: id, title and type, in board order."""
    rows = schemas if board_id is None else schemas.where(F.col("board_id") == board_id)
    if board_id is not None and rows.limit(1).count() == 0:
        raise UnknownBoard(board_id)
    return rows.select("board_id", F.col("name").alias("board_name"), F.posexplode("columns").alias("column_pos", "c")).select(
        "board_id",
        "board_name",
        F.col("column_pos").cast("int").alias("column_pos"),
        F.col("c.id").alias("column_id"),
        F.col("c.title").alias("title"),
        F.col("c.type").alias("type"),
    )


def column_name(title: str) -> str:
    """Flat column name of a board title: lower case, runs of other characters as '_'."""
    return re.sub(r"[^a-z0-9]+", "_", title.lower()).strip("_")


def schema_columns(schemas: DataFrame, board_id: int) -> list[tuple[str, str, str]]:
    """(column_id, title, type) of a board, in order: the names its flat table will have."""
    rows = board_schema_catalog(schemas, board_id).orderBy("column_pos").select("column_id", "title", "type").collect()
    return [(r.column_id, r.title, r.type) for r in rows]


def _lookup(pairs: dict[str, str]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    flat = []
    for k, v in pairs.items():
        flat += [F.lit(k), F.lit(v)]
    return F.create_map(*flat)


def decode_cell(cell: Column, col_type: Column) -> Column:
    """Value of one cell as text by its column type ('true'/'false' for boolean)."""
    text = X.strip_col(F.coalesce(cell["text"], F.lit("")))
    value = cell["value"]
    value_is_object = F.json_object_keys(value).isNotNull()
    persons = F.from_json(value, PERSON_SCHEMA)["personsAndTeams"]
    person_ids = F.array_join(F.transform(F.coalesce(persons, F.array()), lambda p: F.coalesce(p["id"], F.lit(""))), ", ")
    checked = F.coalesce(F.from_json(value, CHECKBOX_SCHEMA)["checked"], F.lit(False))
    ticked = F.lower(text).isin(CHECKED_TEXTS)
    plain = F.when(text != "", text)
    return (
        F.when(col_type == "multiple-person", F.when(value_is_object, person_ids).otherwise(plain))
        .when(col_type == "boolean", F.when(value_is_object, checked).otherwise(ticked).cast("string"))
        .otherwise(plain)
    )


def decoded_cells(items: DataFrame, columns: list[tuple[str, str, str]]) -> Column:
    """Array of (cell_pos, column_id, title, type, decoded) for each item's cells."""
    titles = _lookup({cid: title for cid, title, _ in columns})
    types = _lookup({cid: typ for cid, _, typ in columns})

    def one(cell: Column, pos: Column) -> Column:
        known = F.try_element_at(titles, cell["id"])
        typ = F.try_element_at(types, cell["id"])
        return F.struct(
            pos.cast("int").alias("cell_pos"),
            cell["id"].alias("column_id"),
            F.coalesce(known, cell["id"]).alias("title"),
            typ.alias("type"),
            decode_cell(cell, F.coalesce(typ, F.lit("text"))).alias("decoded"),
        )

    return F.transform(F.col("column_values"), one)


def board_cells_decode(items: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per cell of every scanned item, decoded by its column type."""
    out = None
    board_ids = [r.board_id for r in schemas.select("board_id").distinct().collect()]
    for bid in board_ids:
        cols = schema_columns(schemas, bid)
        part = items.where(F.col("board_id") == bid).select(
            "sync_id", "item_id", F.explode(decoded_cells(items, cols)).alias("c")
        )
        out = part if out is None else out.unionByName(part)
    return out.select("sync_id", "item_id", "c.cell_pos", "c.column_id", "c.title", "c.type", "c.decoded")


def unknown_column_ids(items: DataFrame, columns: list[tuple[str, str, str]]) -> list[str]:
    """Column ids present in items but absent from the schema: further column names of the flat table."""
    known = [cid for cid, _, _ in columns]
    ids = items.select(F.explode(F.col("column_values.id")).alias("id")).distinct().where(~F.col("id").isin(known))
    return sorted(r.id for r in ids.collect())


def flat_columns(columns: list[tuple[str, str, str]], unknown: list[str]) -> list[tuple[str, list[str], bool]]:
    """Output columns of a flattened board: (name, titles feeding it, is_boolean)."""
    out: dict[str, tuple[list[str], bool]] = {}
    for _, title, typ in columns:
        if typ == "name":
            continue
        name = column_name(title)
        titles, is_bool = out.get(name, ([], False))
        if title not in titles:
            titles.append(title)
        out[name] = (titles, is_bool or typ == "boolean")
    for cid in unknown:
        if cid not in out:
            out[cid] = ([cid], False)
    return [(n, t, b) for n, (t, b) in out.items()]


SYSTEM_TEXT = ["item_id", "name", "state", "group_title", "created_at", "updated_at"]


def board_items_flatten(
    items: DataFrame,
    schemas: DataFrame | None,
    board_id: int,
    keep: list[str] | None = None,
    columns: list[tuple[str, str, str]] | None = None,
    unknown: list[str] | None = None,
) -> DataFrame:
    """One flat row per item occurrence: system fields, then one column per title.

    The last cell with a title (in column_values order) wins, even when null.
    ``keep`` names extra scan columns to carry (such as fetch times).
    ``columns`` and ``unknown`` may be passed in when already known (for
    example inside a streaming micro-batch).
    """
    cols = columns if columns is not None else schema_columns(schemas, board_id)
    mine = items.where(F.col("board_id") == board_id)
    if unknown is None:
        unknown = unknown_column_ids(mine, cols)
    cells = decoded_cells(mine, cols)
    with_cells = mine.withColumn("_cells", cells)
    out = [
        F.col("sync_id"),
        F.col("item_id"),
        F.col("name"),
        F.col("state"),
        F.coalesce(F.col("group_title"), F.lit("")).alias("group_title"),
        F.col("created_at"),
        F.col("updated_at"),
    ]
    for name, titles, is_bool in flat_columns(cols, unknown):
        last = F.try_element_at(F.filter("_cells", lambda c: c["title"].isin(titles)), F.lit(-1))
        value = F.when(last.isNotNull(), last["decoded"])
        out.append((value.cast(BooleanType()) if is_bool else value.cast(StringType())).alias(name))
    return with_cells.select(*out, *(keep or []))


def latest_versions(flat: DataFrame, item: list[str] | None = None) -> DataFrame:
    """Per item (by default its id), the version with the latest updated_at (null oldest), ties to later fetched_at."""
    item = item or ["item_id"]
    order = F.struct(
        X.parse_timestamp("updated_at").alias("u"),
        F.col("fetched_at"),
        F.col("sync_id"),
        F.col("page_no"),
        F.col("item_pos"),
    )
    payload = [c for c in flat.columns if c not in item]
    g = flat.groupBy(*item).agg(F.max_by(F.struct(*payload), order).alias("v"))
    return g.select(*item, "v.*")


def board_pages_ingest(pages: DataFrame, schemas: DataFrame, board_id: int) -> DataFrame:
    """Current flat snapshot of a board from its landed pages, deleted items left out."""
    from dealscope.session import materialise

    # Read twice (unknown column ids, then the flat rows): store once.
    items = materialise(board_items_scan(pages, board_id), "scanned-items")
    flat = board_items_flatten(items, schemas, board_id, keep=["fetched_at", "page_no", "item_pos"])
    latest = latest_versions(flat)
    return latest.where(~X.is_true(F.col("state") == "deleted")).drop("sync_id", "fetched_at", "page_no", "item_pos")


# Board -> its id and the columns of its flat export.
EXPORTED_BOARDS = {
    "deals": (vocab.DEALS_BOARD_ID, DEAL_BOARD_COLUMNS),
    "work_orders": (vocab.ORDERS_BOARD_ID, ORDER_BOARD_COLUMNS),
}


def as_export(snapshot: DataFrame, columns: list[str]) -> DataFrame:
    """A snapshot in the form of the flat export: its text columns only."""
    return snapshot.select(*[F.col(c).cast("string").alias(c) for c in columns if c in snapshot.columns])


# -- merging into a stored flat board --------------------------------------------


def dedupe_by_id(board: DataFrame) -> DataFrame:
    """One row per item id: latest updated_at (null oldest), then the greatest row."""
    cols = [c for c in board.columns if c != "item_id"]
    order = F.struct(X.parse_timestamp("updated_at").alias("_u"), *[F.col(c) for c in cols])
    return board.groupBy("item_id").agg(F.max_by(F.struct(*cols), order).alias("r")).select("item_id", "r.*")


def upsert_items(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge item versions into a flat board keyed by item id.

    The source row wins when its id is new or its updated_at is not older
    than the target's (null counts as oldest). Winning rows in state 'deleted'
    stay, as markers: store them with the table, so that an older live version
    cannot bring the item back in a later merge, and read it with
    ``live_items``. ``_change`` says what became of each id: inserted, updated
    (some column differs), kept, deleted, or skipped (new, but deleted).
    """
    cols = [c for c in target.columns if c != "item_id"]
    t = dedupe_by_id(target).select("item_id", F.struct(*cols).alias("t"))
    s = source.select("item_id", F.struct(*cols).alias("s"))
    j = t.join(s, "item_id", "full")
    in_t, in_s = F.col("t").isNotNull(), F.col("s").isNotNull()
    tu, su = X.parse_timestamp("t.updated_at"), X.parse_timestamp("s.updated_at")
    source_wins = in_s & (~in_t | tu.isNull() | X.is_true(su >= tu))
    won = j.withColumn("w", F.when(source_wins, F.col("s")).otherwise(F.col("t")))
    deleted = X.is_true(F.col("w.state") == "deleted")
    change = (
        F.when(deleted & in_t, F.lit("deleted"))
        .when(deleted, F.lit("skipped"))
        .when(~in_t, F.lit("inserted"))
        .when(F.col("w").eqNullSafe(F.col("t")), F.lit("kept"))
        .otherwise(F.lit("updated"))
    )
    return won.select("item_id", *[F.col("w")[c].alias(c) for c in cols], change.alias("_change")).select(*target.columns, "_change")


def live_items(board: DataFrame) -> DataFrame:
    """The rows of a merged board that are not deleted."""
    return board.where(~X.is_true(F.col("state") == "deleted"))


def upsert_counts(merged: DataFrame) -> DataFrame:
    return merged.agg(
        F.count_if(F.col("_change") == "inserted").alias("inserted"),
        F.count_if(F.col("_change") == "updated").alias("updated"),
        F.count_if(F.col("_change") == "deleted").alias("deleted"),
    )


# -- reference SQL (DuckDB) over the raw tables; the test suite compares ---------
# -- the jobs with it. ------------------------------------------------------------

# Every column of every board, in board order.
BOARD_COLUMN_CATALOG_SQL = """
SELECT board_id, board_name, CAST(pos - 1 AS INTEGER) AS column_pos, c.id AS column_id, c.title AS title, c.type AS type
FROM (SELECT board_id, name AS board_name, unnest(columns) AS c, generate_subscripts(columns, 1) AS pos FROM board_schemas)
"""

_LANDINGS_SQL = """
WITH l AS (
  SELECT *, CASE WHEN page_no = 0 THEN '$.data.boards[0].items_page' ELSE '$.data.next_items_page' END AS p
  FROM api_pages
), c AS (
  SELECT *,
    CASE
      WHEN json_valid(body) AND json_type(body, p || '.items') = 'ARRAY' THEN 'ok'
      WHEN NOT json_valid(body) THEN 'truncated'
      WHEN json_type(body, '$.errors') = 'ARRAY' THEN 'api_error'
      ELSE 'wrong_shape'
    END AS status
  FROM l
), v AS (
  SELECT board_id, sync_id, page_no, fetched_at, landed_at, status,
    CASE WHEN status = 'ok' THEN json_array_length(body, p || '.items') END AS n_items,
    CASE WHEN status = 'ok' THEN coalesce(json_type(body, p || '.cursor'), 'NULL') <> 'NULL' END AS has_next
  FROM c
), pages AS (
  SELECT any_value(board_id) AS board_id, sync_id, page_no, min(fetched_at) AS fetched_at, count(*) AS landings,
    CASE WHEN bool_or(status = 'ok') THEN 'ok' ELSE arg_min(status, landed_at) END AS status,
    CAST(arg_min(n_items, landed_at) FILTER (WHERE status = 'ok') AS BIGINT) AS item_count,
    arg_min(has_next, landed_at) FILTER (WHERE status = 'ok') AS has_next,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM v GROUP BY sync_id, page_no
)
"""

# Validity, landings and item counts of every (sync_id, page_no).
PAGE_VALIDATION_SQL = _LANDINGS_SQL + "SELECT * FROM pages"

# Whether every page of each fetch run's cursor chain landed validly.
RUN_COMPLETENESS_SQL = _LANDINGS_SQL + """
, runs AS (
  SELECT any_value(board_id) AS board_id, sync_id, min(fetched_at) AS fetched_at,
    min(page_no) FILTER (WHERE status = 'ok' AND NOT has_next) AS last_page, max(page_no) AS max_page
  FROM pages GROUP BY sync_id
), counted AS (
  SELECT r.sync_id, count(DISTINCT p.page_no) AS valid_pages, coalesce(sum(p.item_count), 0) AS items
  FROM runs r JOIN pages p ON p.sync_id = r.sync_id AND p.status = 'ok' AND p.page_no <= coalesce(r.last_page, r.max_page)
  GROUP BY r.sync_id
)
SELECT r.board_id, r.sync_id, r.fetched_at, CAST(r.last_page AS INTEGER) AS last_page,
  CAST(coalesce(c.valid_pages, 0) AS BIGINT) AS valid_pages,
  CAST(coalesce(r.last_page, r.max_page) + 1 - coalesce(c.valid_pages, 0) AS BIGINT) AS missing_pages,
  CAST(coalesce(c.items, 0) AS BIGINT) AS items,
  r.last_page IS NOT NULL AND coalesce(r.last_page, r.max_page) + 1 - coalesce(c.valid_pages, 0) = 0 AS complete
FROM runs r LEFT JOIN counted c ON c.sync_id = r.sync_id
"""
