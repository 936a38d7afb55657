"""Deal documents into shards that each hold the whole mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked; a row's rank as a fraction of its source's size is its
place on one common line. Cutting that line into equal pieces gives shards with
row counts at most one apart and every source in its overall proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.ordering import ranked

#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16


def _fraction(*columns: Column) -> Column:
    """A seeded number from 0 up to 1 for each row."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def interleave(documents: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps in each shard) to every row.

    Rows without a source form a source of their own. Row counts of shards
    differ by one at most. A source with n of N rows misses its exact
    share of a shard by less than 2 + n * sources / N rows. Repeated rows are
    dealt one by one; rows that agree in key and source may swap places between
    runs. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    plain = documents.drop("shard", "slot")
    kept = plain.columns
    shuffled = plain.withColumn("_shuffle", _fraction(F.lit(seed), F.col(key), F.col(source)))
    by_source = ranked(shuffled, [F.col(source)], F.struct("_shuffle", key), F.col("_shuffle"), "_rank")
    # Each source starts at its own seeded offset, or all small ones would meet in the middle.
    along = (F.col("_rank") + _fraction(F.lit(seed), F.col(source))) / F.col("_rank_of")
    placed = by_source.withColumn("_along", along)
    line = F.struct("_along", F.col(source), F.col("_rank"))
    dealt = ranked(placed, [F.lit(0)], line, F.col("_along"), "_place")
    shard = F.expr(f"(_place * {shards}) div _place_of")
    # The first place of shard s is ceil(s * rows / shards).
    begin = F.expr(f"(shard * _place_of + {shards - 1}) div {shards}")
    return dealt.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - begin).select(*kept, "shard", "slot")


def shard_manifest(spark, folder: str) -> DataFrame:
    """The shard and slot of every document among forty shards, with its stored size and checksum."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sized = documents.select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return interleave(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
