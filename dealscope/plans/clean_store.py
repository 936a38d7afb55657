"""Clean boards, stored once for each state of the raw boards.

Reports read the same few clean tables over and over, while the raw boards
change rarely. So a board is cleaned when its raw table has changed and read
from the store otherwise. Each state of a raw table has a name, and its clean
table is stored under that name, whole and never changed.

Reports over both boards need them from one point in time. A snapshot is a
small table that names the clean table of each board. It is written last, in
one commit, so a reader finds all its tables complete, and never new deals
beside old work orders.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators import clean, quality
from dealscope.operators.clean import FlaggedBoard
from dealscope.plans.snapshots import current_version, input_version, publish_version, read_current

# Part of every name: raise it when cleaning gives other results.
CLEANING = "1"


def stored_board(raw: DataFrame, board: str, root: str, user_labels: list[tuple[str, str, str]] | None = None) -> FlaggedBoard:
    """The clean table of a raw board, cleaned now only if no run has done so before.

    ``raw`` must come straight from files. Header rows are stored too, flagged,
    since the quality figures count them; ``FlaggedBoard.table`` leaves them out.
    """
    name = f"{CLEANING}-{input_version(raw)}"
    if user_labels:
        name += "-" + hashlib.sha1(repr(user_labels).encode()).hexdigest()[:16]
    folder = f"{root.rstrip('/')}/{board}/{name}"
    path = current_version(raw.sparkSession, folder)
    if path is None:
        path = publish_version(raw.sparkSession, clean.flag_board(raw, board, user_labels=user_labels).rows, folder)
    return _board(raw.sparkSession, board, path, clean.absent_columns(raw, board))


def _board(spark, board: str, path: str, absent) -> FlaggedBoard:
    return FlaggedBoard(board, spark.read.parquet(path), [], frozenset(absent))


@dataclass(frozen=True)
class Snapshot:
    """Clean boards from one point in time; ``summary`` has a row for each."""

    version: str
    boards: dict[str, FlaggedBoard]
    summary: DataFrame


def snapshot(raws: dict[str, DataFrame], root: str) -> Snapshot:
    """Clean tables of all given raw boards as one version, cleaning only what has changed.

    The summary holds ``board, snapshot_version, raw_rows, clean_rows,
    overall_completeness``, the table's path and the columns its raw board lacks.
    """
    spark = next(iter(raws.values())).sparkSession
    version = hashlib.sha1(" ".join([CLEANING, *(f"{b}={input_version(raw)}" for b, raw in sorted(raws.items()))]).encode()).hexdigest()[:16]
    folder = f"{root.rstrip('/')}/snapshots/{version}"
    summary = read_current(spark, folder)
    if summary is None:
        parts = None
        for board, raw in raws.items():
            stored = stored_board(raw, board, root)
            part = quality.board_quality(quality.board_profile(stored)).select(
                "board",
                F.lit(version).alias("snapshot_version"),
                F.lit(raw.count()).cast("long").alias("raw_rows"),
                F.col("total_rows").alias("clean_rows"),
                "overall_completeness",
                F.lit(stored.rows.inputFiles()[0].rsplit("/", 1)[0]).alias("path"),
                F.array(*[F.lit(c) for c in sorted(stored.absent)]).cast("array<string>").alias("absent"),
            )
            parts = part if parts is None else parts.unionByName(part)
        summary = spark.read.parquet(publish_version(spark, parts.coalesce(1), folder))
    boards = {r.board: _board(spark, r.board, r.path, r.absent) for r in summary.collect()}
    return Snapshot(version, boards, summary)
