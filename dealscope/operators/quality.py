"""Completeness scoring of clean boards.

One aggregation per board computes everything: the header-row count, the
clean row count and the null count of each key field. It runs over the
flagged rows of ``clean.flag_board`` (header rows still present, flagged),
so header rows are counted and excluded in the same pass. Field rows,
warnings and scores are then derived from that one small profile row.
An optional ``group_by`` (such as a fetch-run id) scores each group alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.functions import vocab
from dealscope.operators.clean import HEADER_FLAG, FlaggedBoard

KEY_FIELDS = {"deals": vocab.DEAL_KEY_FIELDS, "work_orders": vocab.ORDER_KEY_FIELDS}


def board_profile(flagged: FlaggedBoard, key_fields: list[str] | None = None) -> DataFrame:
    """One row per board (and group): raw, header and clean counts, null counts."""
    fields = key_fields or KEY_FIELDS[flagged.board]
    rows = flagged.rows
    clean = ~F.col(HEADER_FLAG)
    aggs = [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(HEADER_FLAG)).alias("header_rows_dropped"),
        F.count_if(clean).alias("total_rows"),
    ]
    for f in fields:
        present = f in rows.columns and f not in flagged.absent
        missing = F.count_if(clean & F.col(f).isNull()) if present else F.count_if(clean)
        aggs.append(F.struct(F.lit(f).alias("field"), F.lit(present).alias("present"), missing.alias("missing_count")))
    grouped = rows.groupBy(*flagged.group_by) if flagged.group_by else rows
    prof = grouped.agg(*aggs) if flagged.group_by else rows.agg(*aggs)
    field_cols = prof.columns[len(flagged.group_by) + 3 :]
    return prof.select(
        F.lit(flagged.board).alias("board"),
        *flagged.group_by,
        "raw_rows",
        "header_rows_dropped",
        "total_rows",
        F.array(*[F.col(c) for c in field_cols]).alias("fields"),
    )


def _missing_pct(missing: Column, total: Column) -> Column:
    return F.bround(F.try_divide(missing.cast(X.COUNT) * 100, total.cast(X.COUNT)), 1)


def field_completeness(profile: DataFrame) -> DataFrame:
    """Per board and key field: missing count, rounded percent and sparse flag."""
    keys = [c for c in profile.columns if c not in ("raw_rows", "header_rows_dropped", "total_rows", "fields")]
    exploded = profile.where(F.col("total_rows") > 0).select(*keys, "total_rows", F.posexplode("fields").alias("pos", "f"))
    pct = _missing_pct(F.col("f.missing_count"), F.col("total_rows"))
    return exploded.select(
        *keys,
        F.col("pos"),
        F.col("f.field").alias("field"),
        F.col("f.present").alias("present"),
        F.col("f.missing_count").cast("bigint").alias("missing_count"),
        pct.cast("double").alias("missing_pct"),
        (pct > vocab.SPARSE_FIELD_PCT).alias("is_missing"),
    )


def quality_warnings(profile: DataFrame) -> DataFrame:
    """Ordered warnings per board: absent / sparse fields, then header rows removed.

    A board with no clean rows has a single 'no_rows' warning instead.
    """
    keys = [c for c in profile.columns if c not in ("raw_rows", "header_rows_dropped", "total_rows", "fields")]
    fields = field_completeness(profile)
    field_warn = fields.where(~F.col("present") | F.col("is_missing")).select(
        *keys,
        F.col("pos").alias("seq"),
        F.when(~F.col("present"), F.lit("field_absent")).otherwise(F.lit("field_sparse")).alias("code"),
        F.col("field"),
        F.when(F.col("present"), F.col("missing_pct")).alias("amount"),
    )
    header_warn = profile.where((F.col("total_rows") > 0) & (F.col("header_rows_dropped") > 0)).select(
        *keys,
        F.lit(1000).alias("seq"),
        F.lit("header_rows_removed").alias("code"),
        F.lit(None).cast("string").alias("field"),
        F.col("header_rows_dropped").cast("double").alias("amount"),
    )
    empty_warn = profile.where(F.col("total_rows") == 0).select(
        *keys,
        F.lit(0).alias("seq"),
        F.lit("no_rows").alias("code"),
        F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("double").alias("amount"),
    )
    allw = field_warn.unionByName(header_warn).unionByName(empty_warn)
    # At most one warning per key field plus one, per board: a tiny window.
    w = Window.partitionBy(*keys).orderBy("seq")
    return allw.select(*keys, F.row_number().over(w).cast("int").alias("ordinal"), "code", "field", "amount")


def board_quality(profile: DataFrame) -> DataFrame:
    """Per board: clean rows, header rows, completeness score, warnings, caveat."""
    keys = [c for c in profile.columns if c not in ("raw_rows", "header_rows_dropped", "total_rows", "fields")]
    score_expr = F.aggregate(
        F.col("fields"),
        F.lit(0).cast("decimal(38,6)"),
        lambda acc, f: acc
        + (F.lit(100).cast("decimal(38,6)") - F.bround(F.try_divide(f["missing_count"].cast(X.COUNT) * 100, F.col("total_rows").cast(X.COUNT)), 1)),
    )
    n_fields = F.size("fields")
    score = F.when(
        F.col("total_rows") > 0, F.bround(F.try_divide(score_expr, n_fields.cast(X.COUNT)), 1).cast("double")
    ).otherwise(F.lit(0.0))
    n_sparse = F.size(
        F.filter(
            "fields",
            lambda f: ~f["present"]
            | (F.bround(F.try_divide(f["missing_count"].cast(X.COUNT) * 100, F.col("total_rows").cast(X.COUNT)), 1) > vocab.SPARSE_FIELD_PCT),
        )
    )
    warnings = F.when(F.col("total_rows") == 0, F.lit(1)).otherwise(
        n_sparse + F.when(F.col("header_rows_dropped") > 0, 1).otherwise(0)
    )
    out = profile.select(
        *keys,
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("header_rows_dropped").cast("bigint").alias("header_rows_dropped"),
        score.alias("overall_completeness"),
        warnings.cast("bigint").alias("warning_count"),
        F.col("raw_rows"),
    )
    out = out.withColumn(
        "has_caveat",
        (F.col("overall_completeness") < vocab.CAVEAT_SCORE) | (F.col("warning_count") >= vocab.CAVEAT_WARNINGS),
    )
    return out


def combined_quality(board_scores: DataFrame) -> DataFrame:
    """Unweighted mean of the scores of boards with raw rows; 100 with none."""
    has_rows = F.col("raw_rows") > 0
    agg = board_scores.agg(
        F.count_if(has_rows).alias("boards"),
        F.avg(F.when(has_rows, F.col("overall_completeness").cast("decimal(38,6)"))).alias("score"),
        F.coalesce(F.sum(F.when(has_rows, F.col("warning_count"))), F.lit(0)).alias("warning_count"),
    )
    score = F.coalesce(F.bround(F.col("score"), 1).cast("double"), F.lit(100.0))
    return agg.select(
        F.col("boards").cast("bigint").alias("boards"),
        score.alias("overall_completeness"),
        F.col("warning_count").cast("bigint").alias("warning_count"),
        ((score < vocab.CAVEAT_SCORE) | (F.col("warning_count") >= vocab.CAVEAT_WARNINGS)).alias("has_caveat"),
    )


def quality_note(combined: DataFrame) -> DataFrame:
    """A low-quality note when the combined score needs a caveat."""
    return combined.where("has_caveat").select(
        F.format_string(
            "Data completeness is %s%% with %d warnings; treat these results as directional estimates.",
            F.col("overall_completeness").cast("int").cast("string"),
            F.col("warning_count"),
        ).alias("note")
    )


def grade(score: Column, caveat: Column) -> Column:
    return F.when(caveat | (score < 70), F.lit("bad")).when(score < 90, F.lit("warn")).otherwise(F.lit("good"))


def quality_grade(board_scores: DataFrame, combined: DataFrame) -> DataFrame:
    """Grade for each board and for the combination: good, warn or bad."""
    boards = board_scores.select(F.col("board").alias("scope"), F.col("overall_completeness").alias("score"), "has_caveat")
    comb = combined.select(F.lit("combined").alias("scope"), F.col("overall_completeness").alias("score"), "has_caveat")
    both = boards.unionByName(comb)
    return both.withColumn("grade", grade(F.col("score"), F.col("has_caveat")))
