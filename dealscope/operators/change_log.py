"""The activity log of a board, derived from the item versions that fetch runs have seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.operators.stage_moves import item_versions

NOT_COMPARED = ["item_id", "version_at", "created_at", "updated_at", "sync_id", "fetched_at", "page_no", "item_pos"]


def board_change_log(flat: DataFrame, board_id: int) -> DataFrame:
    """When each item was created, and every later change of a column with its old and new text.

    ``flat`` is the flattened board with ``fetched_at``, ``page_no`` and ``item_pos``.
    Applied in order to an item's first version, its changes give the last one. A
    deletion is a change of ``state``. Null and empty text differ.
    """
    versions = item_versions(flat)
    compared = [c for c in versions.columns if c not in NOT_COMPARED]
    cells = F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in compared])
    own = versions.select("item_id", "version_at", X.parse_timestamp("created_at").alias("created"), cells.alias("now"))
    own = own.withColumn("was", F.lag("now").over(Window.partitionBy("item_id").orderBy("version_at")))
    nothing = F.lit(None).cast("string")

    def event(kind: str, at: str, name: Column = nothing, old: Column = nothing, new: Column = nothing) -> Column:
        return F.struct(F.lit(kind).alias("event"), F.col(at).alias("changed_at"), name.alias("column_name"), old.alias("old_value"), new.alias("new_value"))

    changes = [
        F.when(~F.col("now")[c].eqNullSafe(F.col("was")[c]), event("column_value_changed", "version_at", F.lit(c), F.col("was")[c], F.col("now")[c]))
        for c in compared
    ]
    events = F.when(F.col("was").isNull(), F.array(event("item_created", "created"))).otherwise(F.array_compact(F.array(*changes)))
    return own.select(F.lit(board_id).cast("long").alias("board_id"), "item_id", F.explode(events).alias("e")).select("board_id", "item_id", "e.*")
