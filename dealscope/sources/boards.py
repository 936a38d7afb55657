"""Flat board exports: reading, load status and the stored raw snapshot."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from dealscope.plans.snapshots import current_version, publish_tables
from dealscope.session import configure

# Board name -> table name of its flat export.
BOARD_TABLES = {"deals": "deal_board", "work_orders": "order_board"}


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A Parquet table of a data folder.

    Also puts the session on UTC and the library's other settings: without
    them, dates in the tables would mean the session's local time.
    """
    configure(spark)
    return spark.read.parquet(table_path(base_dir, table))


def read_board(spark: SparkSession, base_dir: str, board: str) -> DataFrame:
    """Raw flat export of a board ('deals' or 'work_orders')."""
    return read_table(spark, base_dir, BOARD_TABLES[board])


LOAD_STATUS_SCHEMA = StructType(
    [
        StructField("board", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("available", BooleanType(), False),
        StructField("note", StringType(), True),
    ]
)


class NoBoardAvailable(RuntimeError):
    """Every requested board is missing, unreadable or empty."""


def board_load_status(
    spark: SparkSession, base_dir: str, boards: list[str] | None = None, fail_when_none: bool = True
) -> DataFrame:
    """Per requested board: raw row count, availability and the cause when absent.

    A missing or unreadable table counts as 0 rows and the job carries on
    with the other boards; it fails only when no requested board has rows.
    Counting reads only Parquet footers, so this stays cheap at any size.
    """
    boards = boards or ["deals", "work_orders"]
    rows = []
    for board in boards:
        path = table_path(base_dir, BOARD_TABLES[board])
        try:
            count = read_board(spark, base_dir, board).count()
            note = None if count > 0 else f"{board} board is empty"
        except Exception as exc:  # a missing path and an unreadable file both land here
            count = 0
            missing = "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)
            note = f"{board} board is {'missing' if missing else 'unreadable'} at {path}"
        rows.append((board, int(count), count > 0, note))
    if fail_when_none and not any(r[2] for r in rows):
        raise NoBoardAvailable("; ".join(r[3] for r in rows))
    return spark.createDataFrame(rows, LOAD_STATUS_SCHEMA)


def readable_boards(spark: SparkSession, base_dir: str, boards: list[str] | None = None) -> dict[str, DataFrame]:
    """The raw boards of a data folder that can be read; fails when there is none."""
    found, causes = {}, []
    for board in boards or list(BOARD_TABLES):
        try:
            found[board] = read_board(spark, base_dir, board)
        except PySparkException as exc:  # the table is missing or not readable
            causes.append(f"{board}: {exc.getCondition() or exc}")
    if not found:
        raise NoBoardAvailable("; ".join(causes))
    return found


def board_snapshot_refresh(spark: SparkSession, base_dir: str, snapshot_dir: str) -> DataFrame:
    """Replace the stored raw snapshot of both boards whole and count its rows.

    Every raw row is copied (repeats and header rows included). Both boards
    become visible together, as one new version, so a reader never sees old and
    new rows mixed, nor new deals beside old work orders. Clean tables belong to
    the raw files they came from, so a new snapshot gets new ones. Rows are
    counted by reading the written copy back.
    """
    raws = {board: read_board(spark, base_dir, board) for board in BOARD_TABLES}
    path = publish_tables(spark, raws, f"{snapshot_dir.rstrip('/')}/raw")
    counts = [(board, spark.read.parquet(f"{path}/{board}").count()) for board in raws]
    return spark.createDataFrame(counts, "board string, row_count bigint")


def raw_snapshot(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    """Both boards of the newest stored raw snapshot."""
    path = current_version(spark, f"{snapshot_dir.rstrip('/')}/raw")
    if path is None:
        raise NoBoardAvailable(f"no raw snapshot under {snapshot_dir}")
    return {board: spark.read.parquet(f"{path}/{board}") for board in BOARD_TABLES}


# Column layout of the flat exports, in order.
DEAL_BOARD_COLUMNS = [
    "item_id", "name", "state", "group_title", "created_at", "updated_at", "masked_deal_value", "sector_service",
    "deal_stage", "deal_status", "closure_probability", "close_date_a", "tentative_close_date", "created_date",
    "owner_code", "client_code", "product_deal", "notes",
]
ORDER_BOARD_COLUMNS = [
    "item_id", "name", "state", "group_title", "created_at", "updated_at", "customer_name_code", "serial",
    "nature_of_work", "document_type", "execution_status", "billing_status", "wo_status_billed", "invoice_status",
    "sector", "probable_start_date", "probable_end_date", "data_delivery_date", "date_of_po_loi",
    "last_invoice_date", "bd_kam_personnel_code", "amount_in_rupees_excl_of_gst_masked",
    "amount_in_rupees_incl_of_gst_masked", "billed_value_in_rupees_excl_of_gst_masked",
    "billed_value_in_rupees_incl_of_gst_masked", "collected_amount_in_rupees_incl_of_gst_masked",
    "amount_receivable_masked", "amount_to_be_billed_in_rs_exl_of_gst_masked", "quantity_by_ops",
]

# Reference SQL (DuckDB): raw row count and availability of each board.
BOARD_ROW_COUNTS_SQL = """
SELECT 'deals' AS board, count(*) AS row_count, count(*) > 0 AS available, CAST(NULL AS VARCHAR) AS note FROM deal_board
UNION ALL
SELECT 'work_orders', count(*), count(*) > 0, CAST(NULL AS VARCHAR) FROM order_board
"""
