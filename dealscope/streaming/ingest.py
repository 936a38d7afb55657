"""Incremental board snapshots from page landings, with Structured Streaming.

Pages are read as a file stream. Each micro-batch parses its landings once and
stores, under its own batch number, the invalid ones, the valid pages and their
items. Nothing that an earlier batch wrote is touched, so a batch that dies
half-way costs nothing: the restart writes that batch again, whole. No item is
held in memory between batches.

Readers use each page once, by its earliest valid landing, and of each item the
newest version. Neither choice depends on order, so batch sizes, repeated
landings and pages landing months late all give the same board, with no
watermark (time cut-off).

Stored batches grow with every landing. ``compact`` merges them into one table
with the newest version of each item, published in one commit; readers then
combine that table with the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import exprs as X
from dealscope.operators import clean, sales
from dealscope.plans.snapshots import current_version, exists, finished_batch, publish_tables, publish_version, read_current, remove
from dealscope.sources import pages as P

PAGE_COLUMNS = "board_id bigint, sync_id bigint, page_no int, fetched_at timestamp, landed_at timestamp, body string"
INVALID_COLUMNS = "board_id bigint, sync_id bigint, page_no int, fetched_at timestamp, landed_at timestamp, status string"
USED_COLUMNS = "board_id bigint, sync_id bigint, page_no int, landed_at timestamp, items bigint, column_ids array<string>"
VERSION_COLUMNS = (
    "item_id string, board_id bigint, sync_id bigint, page_no int, item_pos int, name string, state string, created_at string, "
    "updated_at string, group_title string, column_values array<struct<id:string,text:string,value:string>>, fetched_at timestamp, "
    "landed_at timestamp"
)
ITEM = ["board_id", "item_id"]
PAGE = ["sync_id", "page_no"]


def page_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed pages as a stream; ``path`` is a Parquet file or a folder of part files."""
    reader = spark.readStream.schema(PAGE_COLUMNS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark takes a plain path for a folder; a pattern may match a file as well.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_snapshot_stream(
    spark: SparkSession,
    source: DataFrame,
    state_dir: str,
    until_caught_up: bool = True,
    after_batch: Callable[[int], None] | None = None,
):
    """Start (or resume) the stream that keeps the items of all boards under ``state_dir``.

    ``state_dir`` holds the stream's checkpoint and what it stores; reusing it
    resumes where the last run stopped. With ``until_caught_up`` the call
    processes every available landing and returns; otherwise it returns the
    running query. ``after_batch`` is called with the number of each stored batch.
    """

    def store(batch: DataFrame, number: int) -> None:
        landings = P.classify_landings(batch).persist()
        P.invalid_landings(landings).write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={number}")
        pages = landings.where("status = 'ok'").groupBy(*PAGE).agg(
            F.min("board_id").alias("board_id"),
            F.min("fetched_at").alias("fetched_at"),
            F.min("landed_at").alias("landed_at"),
            F.min_by("items", "landed_at").alias("items"),
        )
        items = P.parsed_items(pages, keep=["landed_at"]).persist()
        ids = items.groupBy(*PAGE).agg(F.array_distinct(F.flatten(F.collect_list("column_values.id"))).alias("column_ids"))
        used = pages.select("board_id", *PAGE, "landed_at", F.size("items").cast("bigint").alias("items")).join(ids, PAGE, "left")
        used.write.mode("overwrite").parquet(f"{state_dir}/pages/batch={number}")
        items.write.mode("overwrite").parquet(f"{state_dir}/versions/batch={number}")
        items.unpersist()
        landings.unpersist()
        if after_batch:
            after_batch(number)

    writer = source.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(store)
    query = (writer.trigger(availableNow=True) if until_caught_up else writer).start()
    if until_caught_up:
        query.awaitTermination()
    return query


def _batches(spark: SparkSession, path: str, columns: str, after: int = -1, upto: int | None = None) -> DataFrame:
    """What the batches after one and up to another wrote; no rows before the first one."""
    if not exists(spark, path):
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(f"{columns}, batch bigint").parquet(path).where(F.col("batch") > after)
    return (rows if upto is None else rows.where(F.col("batch") <= upto)).drop("batch")


def _state(spark: SparkSession, state_dir: str, upto: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Used pages and newest item versions: the last compaction and the batches after it."""
    compacted = current_version(spark, f"{state_dir}/compacted")
    after = spark.read.parquet(f"{compacted}/upto").first().batch if compacted else -1
    pages = _batches(spark, f"{state_dir}/pages", USED_COLUMNS, after, upto)
    items = _batches(spark, f"{state_dir}/versions", VERSION_COLUMNS, after, upto)
    if compacted:
        pages = pages.unionByName(spark.read.parquet(f"{compacted}/pages"))
    payload = [c for c in pages.columns if c not in PAGE]
    used = pages.groupBy(*PAGE).agg(F.min_by(F.struct(*payload), "landed_at").alias("p")).select(*PAGE, "p.*")
    # A page that landed again with other items counts as it landed first.
    versions = items.join(used.select(*PAGE, "landed_at"), [*PAGE, "landed_at"], "left_semi").select(*items.columns)
    if compacted:
        versions = versions.unionByName(spark.read.parquet(f"{compacted}/versions"))
    return used, P.latest_versions(versions, ITEM)


def compact(spark: SparkSession, state_dir: str) -> str | None:
    """Merge what is stored into one version for each item, deleted items included; the new tables' path.

    Keeping deleted items stops older versions that land later from bringing
    them back. The merged tables and the number of the last merged batch become
    visible together; readers that started before go on with the old files.
    Landings must arrive in the order of ``landed_at``: of a page that has been
    merged, an earlier landing can no longer replace a later one.

    An interrupted compaction leaves no trace. Running it twice changes nothing.
    """
    upto = finished_batch(spark, f"{state_dir}/versions")
    if upto is None:
        return None
    pages, versions = _state(spark, state_dir, upto)
    last = spark.createDataFrame([(upto,)], "batch bigint")
    return publish_tables(spark, {"pages": pages, "versions": versions, "upto": last}, f"{state_dir}/compacted")


class Compactor:
    """Compacts the store of a stream every few batches and removes what that makes superfluous.

    Pass it to ``run_snapshot_stream`` as ``after_batch``. Merged batches and older
    compactions stay until the next compaction, so that whoever reads them can
    finish. Only what this run has stored is removed.
    """

    def __init__(self, spark: SparkSession, state_dir: str, every: int = 20):
        self.spark, self.state_dir, self.every = spark, state_dir, every
        self.fresh: list[str] = []
        self.merged: list[str] = []

    def __call__(self, number: int) -> None:
        self.fresh += [f"{self.state_dir}/{table}/batch={number}" for table in ("pages", "versions")]
        if len(self.fresh) >= 2 * self.every:
            self.run()

    def run(self) -> None:
        path = compact(self.spark, self.state_dir)
        for old in self.merged:
            remove(self.spark, old)
        self.merged, self.fresh = self.fresh, [path] if path else []


def compacted_boards(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per board: items ever scanned, versions in the compacted store, and items not deleted."""
    folder = current_version(spark, f"{state_dir}/compacted")
    if folder is None:
        return spark.createDataFrame([], "board_id bigint, landed_versions bigint, stored_versions bigint, live_items bigint")
    landed = spark.read.parquet(f"{folder}/pages").groupBy("board_id").agg(F.sum("items").alias("landed_versions"))
    live = ~X.is_true(F.col("state") == "deleted")
    stored = spark.read.parquet(f"{folder}/versions").groupBy("board_id").agg(
        F.count("*").alias("stored_versions"), F.count_if(live).alias("live_items")
    )
    return landed.join(stored, "board_id").select("board_id", "landed_versions", "stored_versions", "live_items")


def read_snapshot(spark: SparkSession, schemas: DataFrame, board_id: int, state_dir: str) -> DataFrame:
    """The live flat snapshot of one board (deleted items left out)."""
    pages, versions = _state(spark, state_dir)
    columns = P.schema_columns(schemas, board_id)
    seen = pages.where(F.col("board_id") == board_id).select(F.explode("column_ids").alias("id")).distinct()
    unknown = sorted({r.id for r in seen.collect() if r.id is not None} - {column_id for column_id, _, _ in columns})
    live = P.live_items(versions.where(F.col("board_id") == board_id))
    return P.board_items_flatten(live, schemas, board_id, columns=columns, unknown=unknown).drop("sync_id")


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every invalid landing once, however often it landed."""
    return _batches(spark, f"{state_dir}/quarantine", INVALID_COLUMNS).dropDuplicates(["sync_id", "page_no", "landed_at"])


def read_funnel_totals(spark: SparkSession, schemas: DataFrame, board_id: int, state_dir: str, currency: str = "INR") -> DataFrame:
    """Funnel headline figures of the live snapshot."""
    return sales.funnel_totals(clean.clean_deals(read_snapshot(spark, schemas, board_id, state_dir)), currency)


# -- landing monitor -------------------------------------------------------------


def landing_counts(classified: DataFrame) -> DataFrame:
    """Landings per UTC day, board and status, with late landings (> 1 day after fetch)."""
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 1 DAY")
    # Whatever the session's time zone, the day is that of UTC.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    return classified.groupBy(day.alias("landed_day"), "board_id", "status").agg(
        F.count(F.lit(1)).alias("landings"), F.count_if(late).alias("late_landings")
    )


def run_landing_monitor(spark: SparkSession, source: DataFrame, state_dir: str, until_caught_up: bool = True):
    """Keep per-day landing counts current; no watermark, so late rows still count.

    The state holds one row per (day, board, status); every micro-batch
    publishes the whole (small) result as a new table version. Each partition of
    the state writes its own rows: merged into one task, all their hash tables
    would be in its memory at once.
    """
    counts = landing_counts(P.classify_landings(source))

    def publish(batch: DataFrame, epoch: int) -> None:
        publish_version(spark, batch, f"{state_dir}/landing_counts")

    w = counts.writeStream.outputMode("complete").option("checkpointLocation", f"{state_dir}/checkpoints/landings").foreachBatch(publish)
    if until_caught_up:
        w = w.trigger(availableNow=True)
    q = w.start()
    if until_caught_up:
        q.awaitTermination()
    return q


def read_landing_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    stored = read_current(spark, f"{state_dir}/landing_counts")
    if stored is None:  # nothing has landed yet
        return spark.createDataFrame([], "landed_day date, board_id bigint, status string, landings bigint, late_landings bigint")
    return stored
