"""Global order and ranks without gathering rows in one task.

Both helpers cut the key range into slices of about equal size. Slices are
sorted independently; small per-slice tables carry what has to cross their
borders.
"""

from __future__ import annotations

import gc

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def slices(df: DataFrame) -> int:
    """Number of slices: as many as the session has shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_order_with_next(df: DataFrame, key: str) -> DataFrame:
    """Rows in ascending ``key`` order within each task, each followed by its successor.

    The first row of every slice is copied to the end of the slice before it
    (of the first slice: to the end of the last), marked ``lent``. So a task
    that walks over its rows sees the successor of each row that is its own.
    Null keys come last; of rows with one key, any order may hold.
    """
    cuts = df.approxQuantile(key, [i / slices(df) for i in range(1, slices(df))], 0.2 / slices(df))
    borders = [float("-inf"), *sorted(set(cuts)), float("inf")]
    cut = Bucketizer(splits=borders, inputCol="_key", outputCol="_slice", handleInvalid="keep")
    sliced = cut.transform(df.withColumn("_key", F.col(key).cast("double"))).withColumn("_slice", F.col("_slice").cast("int")).drop("_key")
    # One row for each slice: its lowest key, and the slice before it in the circle.
    heads = sliced.groupBy("_slice").agg(F.min(key).alias("_head"))
    circle = Window.orderBy("_slice")
    around = F.lag("_slice").over(circle)
    heads = heads.withColumn("_before", around).withColumn("_last", F.max("_slice").over(Window.partitionBy()))
    heads = heads.select("_slice", "_head", F.coalesce("_before", "_last").alias("_before"), F.col("_before").isNull().alias("_wraps"))
    own = F.struct(F.col("_slice").alias("slice"), F.lit(0).alias("lent"))
    lent = F.struct(F.col("_before").alias("slice"), F.lit(1).alias("lent"))
    copies = F.when(F.col(key).eqNullSafe(F.col("_head")), F.array(own, lent)).otherwise(F.array(own))
    placed = sliced.join(F.broadcast(heads), "_slice").withColumn("_place", F.explode(copies))
    placed = placed.select(*df.columns, F.col("_place.slice").alias("_slice"), (F.col("_place.lent") == 1).alias("lent"))
    return placed.repartition(slices(df), "_slice").sortWithinPartitions("_slice", "lent", F.col(key).asc_nulls_last())


def ranked(df: DataFrame, group: list[Column], order: Column, share: Column, rank: str) -> DataFrame:
    """Add ``rank``, the place of each row (from 0) in its group, and ``<rank>_of``, the group's row count.

    ``order`` sorts the rows of a group and ``share`` says how far along the
    order a row lies, from 0 up to 1, so that rows of one group spread evenly
    over it. Groups are cut into slices by ``share``; a group that holds most
    rows is thus ranked by many tasks at once.
    """
    names = [f"_group{i}" for i in range(len(group))]
    cut = df.withColumns(dict(zip(names, group)) | {"_order": order, "_cut": F.floor(share * F.lit(slices(df))).cast("int")})
    sizes = cut.groupBy(*names, "_cut").agg(F.count("*").alias("_rows"))
    along = Window.partitionBy(*names).orderBy("_cut")
    sizes = sizes.withColumns({"_upto": F.sum("_rows").over(along) - F.col("_rows"), f"{rank}_of": F.sum("_rows").over(Window.partitionBy(*names))})
    renamed = sizes.select(*[F.col(n).alias(f"{n}_") for n in names], F.col("_cut").alias("_cut_"), "_upto", f"{rank}_of")
    within = Window.partitionBy(*names, "_cut").orderBy("_order")
    placed = cut.withColumn("_within", F.row_number().over(within) - 1)
    same = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names] + [F.col("_cut") == F.col("_cut_")]
    condition = same[0]
    for part in same[1:]:
        condition = condition & part
    return placed.join(renamed, condition).withColumn(rank, F.col("_upto") + F.col("_within")).select(*df.columns, rank, f"{rank}_of")


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished steps.

    Spark does so once the driver has collected the plans that made them, which
    may otherwise be much later. Call it after a checkpoint that cuts them off.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
