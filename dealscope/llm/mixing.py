"""Mix sources to target weights with proportional-fair (Pfair) scheduling.

The mixture is a row of slots, each filled with one block of one source. Block i
of a source with weight w may not come before slot i / w and is due by slot
(i + 1) / w; the earliest due block that may come goes next. At every slot each
source is then less than one block away from its exact share.

The schedule is made once for the whole mixture, from one row for each source.
It names blocks, not documents, and is stored; documents then join it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dealscope.llm.ordering import ranked
from dealscope.session import materialise

#: Documents in a block.
BLOCK = 16
#: Slots that the schedule hands on at once.
SLOTS = 100_000


def schedule(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """For each slot, the number of the source that fills it and of its block, until every source has had ``blocks``.

    Weights are taken as they are, without rounding. Only the next block of each
    source is held.
    """
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * scale) for w in exact]
    total = sum(parts)
    # Blocks that may come, by the slot they are due; and those that have to wait, by the slot they wait for.
    ready = [(-(-total // w), k, 0) for k, w in enumerate(parts)]
    waiting: list[tuple[int, int, int]] = []
    heapq.heapify(ready)
    slot, unfinished = 0, len(parts)
    while unfinished:
        while waiting and waiting[0][0] <= slot:
            _, k, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * total // parts[k]), k, i))
        _, k, i = heapq.heappop(ready)
        yield k, i
        unfinished -= i + 1 == blocks[k]
        heapq.heappush(waiting, ((i + 1) * total // parts[k], k, i + 1))
        slot += 1


def _slots(sources: DataFrame, source: str) -> DataFrame:
    """The source, block, epoch and slot of every slot, from the weight and blocks of every source."""
    schema = T.StructType([T.StructField("_source", sources.schema[source].dataType), *(T.StructField(n, T.LongType()) for n in ("_block", "epoch", "mix_slot"))])
    arrow, given = to_arrow_schema(schema), to_arrow_schema(sources.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, given)
        names, blocks = rows.column(source), rows.column("_blocks").to_pylist()
        slot = 0
        for some in batched(schedule(rows.column("_weight").to_pylist(), blocks), SLOTS):
            columns = [
                names.take(pa.array([k for k, _ in some])).combine_chunks(),
                pa.array([i % blocks[k] for k, i in some]),
                pa.array([i // blocks[k] for k, i in some]),
                pa.array(range(slot, slot + len(some))),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, arrow)], schema=arrow)
            slot += len(some)

    return sources.repartition(1).sortWithinPartitions(source).mapInArrow(run, schema)


def mix(
    documents: DataFrame,
    weights: dict | None = None,
    source: str = "source",
    key: str = "doc_id",
    damping: float = 0.9,
    block: int = BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Add ``mix_slot`` (the block's place in the mixture) and ``epoch`` to the documents of the mixture.

    ``weights`` gives the target weight of every source; without it, weights are
    the sources' row counts to the power ``damping``, which lifts small sources.
    No document is left out: the mixture runs until each source has been used
    up once, and sources that are due more blocks than they have start again
    with ``epoch`` 1, 2 and so on. A source is cut into blocks of equal size, of
    ``block`` rows at most, from its rows in seeded random order. One task makes
    the schedule, about half a million slots a second; larger blocks shorten it.

    Rows without a source are a source of their own. Sources that ``weights``
    does not name raise an error. Input columns named like the added ones are
    replaced. An empty table gives an empty mixture.
    """
    plain = documents.drop("mix_slot", "epoch")
    spark, kind = documents.sparkSession, documents.schema[source].dataType.simpleString()
    sizes = plain.groupBy(source).agg(F.ceil(F.count("*") / block).alias("_blocks"), F.pow(F.count("*"), F.lit(damping)).alias("_weight"))
    if weights is not None:
        given = spark.createDataFrame([(k, float(w)) for k, w in weights.items()], f"_source {kind}, _given double")
        sizes = sizes.join(given, F.col(source).eqNullSafe(F.col("_source")), "left").select(source, "_blocks", F.col("_given").alias("_weight"))
        unknown = [r[0] for r in sizes.where("_weight is null or _weight <= 0").select(source).take(5)]
        if unknown:
            raise ValueError(f"no target weight for sources {unknown}")
    # As a stored table its size is known, so that Spark broadcasts it only if it is small.
    places = materialise(_slots(sizes, source), "mixture")
    shuffled = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(source)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    order = ranked(plain.withColumn("_place", shuffled), [F.col(source)], F.struct("_place", key), F.col("_place"), "_rank")
    sized = order.withColumn("_blocks", F.ceil(F.col("_rank_of") / block)).withColumn("_at", F.expr("(_rank * _blocks) div _rank_of"))
    same = F.col(source).eqNullSafe(F.col("_source")) & (F.col("_at") == F.col("_block"))
    return sized.join(places, same).select(*plain.columns, "mix_slot", F.col("epoch").cast("int").alias("epoch"))


def mixture_plan(spark, folder: str) -> DataFrame:
    """Slot and epoch of every document in a mixture that lifts small sources."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return mix(documents)
