"""How deals move from stage to stage, from the item versions that fetch runs have seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions import vocab
from dealscope.operators.clean import resolve_aliases


def item_versions(flat: DataFrame) -> DataFrame:
    """Each version of each item once, with its time ``version_at``.

    ``flat`` is a flattened board with ``fetched_at``, ``page_no`` and ``item_pos``. An
    item comes back unchanged in every later run, so of versions with one time
    only the one fetched last counts. Versions without a time can't be put in
    order and are left out.
    """
    timed = flat.withColumn("version_at", X.parse_timestamp("updated_at")).where("version_at is not null")
    payload = [c for c in timed.columns if c not in ("item_id", "version_at")]
    newest = F.max_by(F.struct(*payload), F.struct("fetched_at", "sync_id", "page_no", "item_pos"))
    return timed.groupBy("item_id", "version_at").agg(newest.alias("v")).select("item_id", "version_at", "v.*")


def deal_stage_moves(flat: DataFrame) -> DataFrame:
    """Moves between each pair of stages: how many, after how many days, and with what value.

    A move is a version whose stage differs from the version before. Its days
    run from the start of the unbroken stay in the old stage. A deal that returns
    to a stage moves again. The windows hold the versions of one deal.
    """
    source = resolve_aliases(flat.columns, {c: vocab.DEAL_ALIASES[c] for c in ("deal_stage", "deal_value")})
    carried = ["item_id", "updated_at", "fetched_at", "sync_id", "page_no", "item_pos"]
    raw = flat.select(*carried, *[F.col(c).alias(n) if c else F.lit(None).cast("string").alias(n) for n, c in source.items()])
    stage = X.label_or_unknown(X.canonical_label("deal_stage", vocab.DEAL_STAGE_LABELS))
    versions = item_versions(raw).select("item_id", "version_at", stage.alias("stage"), X.parse_money("deal_value").alias("value"))
    history = Window.partitionBy("item_id").orderBy("version_at")
    before = F.lag("stage").over(history)
    entered = versions.withColumn("from_stage", before).withColumn(
        "entered_at", F.when(F.col("from_stage").isNull() | (F.col("from_stage") != F.col("stage")), F.col("version_at"))
    )
    since = F.last("entered_at", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    moves = entered.withColumn("since", since).where("from_stage != stage")
    days = X.floor_days(F.col("since"), F.col("version_at"))
    agg = moves.groupBy("from_stage", F.col("stage").alias("to_stage")).agg(
        F.count("*").alias("moves"), F.sum(days).alias("_days"), X.money_sum(F.col("value")).alias("_value")
    )
    mean = F.bround(F.col("_days").cast(X.COUNT) / F.col("moves").cast(X.COUNT), 1)
    return agg.select("from_stage", "to_stage", "moves", mean.cast("double").alias("avg_days"), X.money_out(F.col("_value")).alias("moved_value"))
