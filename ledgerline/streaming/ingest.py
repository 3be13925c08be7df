"""Continuous ingestion of delivered files with Structured Streaming.

Delivered lines are read as a file stream and handled per micro-batch with
``foreachBatch``; each batch runs ordinary batch operators against warehouse
tables.  Progress lives in the stream's checkpoint, and every batch is
idempotent, so a job that stops (or loses executors) and restarts neither
loses nor re-applies a file:

* ``delivery_files`` records each applied copy with the batch that applied
  it; a file name already recorded is never applied again, whatever its
  arrival time;
* batch outputs are written per batch id with dynamic partition overwrite,
  so replaying a batch rewrites the same partitions with the same rows;
* the merge into ``raw_sales`` replaces pairs by value, so applying the same
  copies to a table that already holds them leaves it unchanged; when the
  table is partitioned by order month, only the months holding an old or a
  new version of a delivered pair are rewritten.

Batches may cut a delivered copy anywhere.  Lines wait in a buffer table
until their copy is known to be complete: the stream arrives in arrival
order, so a copy is complete once a later arrival has been seen.  When the
stream stops, ``flush_deliveries`` (or ``flush_kpi``) applies what is still
buffered.

There is no watermark: lines are never dropped for lateness.  State is kept
in tables rather than in the stream's state store because it is keyed by
order and product, which grows with the business, not with a time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parsing import month_start
from ledgerline.operators import deliveries
from ledgerline.schemas import KEY, RAW_SALES_COLUMNS
from ledgerline.sources.warehouse import Warehouse

DELIVERY_SCHEMA = "file_name string, received_at timestamp, line_no bigint, line string"
DELIVERY_COLUMNS = ("file_name", "received_at", "line_no", "line")
APPLIED_TABLE = "delivery_files"
WITHDRAWN_TABLE = "delivery_withdrawn"
PAIRS_TABLE = "delivery_pairs"
BUFFER_TABLE = "delivery_buffer"
KPI_BUFFER_TABLE = "stream_kpi_buffer"
QUARANTINE_TABLE = "delivery_quarantine"
KPI_FILES_TABLE = "stream_kpi_files"
KPI_CONTRIB_TABLE = "stream_kpi_contributions"
KPI_TABLE = "stream_kpi_daily"


def read_delivery_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of delivered lines as a stream, whether it is one Parquet file or a folder of them."""
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(DELIVERY_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return read_delivery_stream(spark, folder, name)
    return read_delivery_stream(spark, path, "*.parquet")


def read_delivery_stream(spark: SparkSession, folder: str, glob: str = "*", max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Delivered lines as a stream of the Parquet files landing in ``folder``."""
    r = spark.readStream.schema(DELIVERY_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _applied_file_names(wh: Warehouse, log_table: str, batch_id: int) -> DataFrame:
    if wh.exists(log_table):
        return wh.read(log_table).where(F.col("batch_id") != batch_id).select("file_name")
    return wh.spark.createDataFrame([], "file_name string")


def new_copies(wh: Warehouse, lines: DataFrame, log_table: str, batch_id: int) -> DataFrame:
    """First arrival of each file name among ``lines`` not applied by another batch.

    Names this same batch recorded before a restart still count as new, so
    a replayed batch recomputes exactly what it computed the first time.
    """
    arrivals = deliveries.copy_arrivals(lines).where(~F.col("resent")).select(*deliveries.COPY)
    return arrivals.join(_applied_file_names(wh, log_table, batch_id), "file_name", "left_anti")


def _staged(wh: Warehouse, batch: DataFrame, buffer_table: str, batch_id: int) -> DataFrame:
    """The lines that the batch before this one left waiting, plus this batch's lines.

    What each batch leaves is a partition of its own and goes only when a later
    batch starts, so a batch that runs again after a stop finds the same lines.
    A flush (a negative id) takes what the last batch left.
    """
    lines = batch.select(*DELIVERY_COLUMNS)
    if not wh.exists(buffer_table):
        return lines
    left = sorted(r[0] for r in wh.read(buffer_table).select("batch_id").distinct().collect())
    earlier = [i for i in left if i < batch_id or batch_id < 0]
    for i in earlier[:-1]:
        wh.drop_partition(buffer_table, batch_id=i)
    if not earlier:
        return lines
    waiting = wh.read(buffer_table).where(F.col("batch_id") == earlier[-1])
    return waiting.select(*DELIVERY_COLUMNS).unionByName(lines)


def _ready_copies(wh: Warehouse, staged: DataFrame, log_table: str, batch_id: int, final: bool):
    """(copies complete enough to apply, copies to keep buffering).

    Candidates are the first arrivals of file names never applied.  A
    candidate is complete when an arrival later than its own has been seen;
    with ``final`` every candidate is.
    """
    candidates = new_copies(wh, staged, log_table, batch_id)
    if final:
        return candidates, candidates.where(F.lit(False))
    latest = staged.agg(F.max("received_at").alias("_latest")).withColumn("_one", F.lit(1))
    tagged = candidates.withColumn("_one", F.lit(1)).join(F.broadcast(latest), "_one")
    ready = tagged.where(F.col("received_at") < F.col("_latest")).select(*deliveries.COPY)
    waiting = tagged.where(F.col("received_at") >= F.col("_latest")).select(*deliveries.COPY)
    return ready, waiting


def _keep_buffered(wh: Warehouse, staged: DataFrame, waiting: DataFrame, buffer_table: str, batch_id: int) -> None:
    if batch_id < 0:
        return  # a flush leaves nothing waiting, and applied names are never taken again
    keep = deliveries.distinct_lines(staged.join(waiting, list(deliveries.COPY), "left_semi"))
    keep = keep.select(*DELIVERY_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    wh.overwrite_partitions(keep, buffer_table, "batch_id")


def apply_delivery_batch(wh: Warehouse, batch: DataFrame, batch_id: int, final: bool = False) -> None:
    """Merge the complete copies seen so far into ``raw_sales``, idempotently.  Withdrawn files stay out."""
    if wh.exists(WITHDRAWN_TABLE):
        batch = batch.join(wh.read(WITHDRAWN_TABLE), "file_name", "left_anti")
    staged = _staged(wh, batch, BUFFER_TABLE, batch_id).cache()
    ready, waiting = _ready_copies(wh, staged, APPLIED_TABLE, batch_id, final)
    ready = ready.cache()
    lines = staged.join(ready, list(deliveries.COPY), "left_semi")
    classified = deliveries.classified_lines(lines).cache()  # parsed once for the rejected lines and the merge
    try:
        if not ready.isEmpty():
            rejected = deliveries.quarantine_delivery_lines(lines, classified).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            wh.overwrite_partitions(rejected, QUARANTINE_TABLE, "batch_id")
            wh.replace(deliveries.delivered_pairs(lines, classified), PAIRS_TABLE)  # the merge reads them several times
            delivered = wh.read(PAIRS_TABLE).select(*RAW_SALES_COLUMNS, month_start("order_date").alias("order_month"))
            if "order_month" in wh.read("raw_sales").columns:
                wh.upsert(delivered, "raw_sales", KEY)
            else:
                wh.upsert(delivered.drop("order_month"), "raw_sales", KEY)
            wh.overwrite_partitions(ready.withColumn("batch_id", F.lit(batch_id).cast("bigint")), APPLIED_TABLE, "batch_id")
        _keep_buffered(wh, staged, waiting, BUFFER_TABLE, batch_id)
    finally:
        classified.unpersist()
        ready.unpersist()
        staged.unpersist()


def _flush_id(wh: Warehouse, buffer_table: str) -> int:
    """A negative id that only flushes after the same stream batch share.

    A flush that runs again after a stop so overwrites what it wrote before.
    """
    last = wh.read(buffer_table).agg(F.max("batch_id")).first()[0] if wh.exists(buffer_table) else None
    return -2 - (-1 if last is None else last)


def flush_deliveries(wh: Warehouse) -> None:
    """Apply every copy still buffered, e.g. after an ``availableNow`` stream stopped."""
    empty = wh.spark.createDataFrame([], DELIVERY_SCHEMA)
    apply_delivery_batch(wh, empty, _flush_id(wh, BUFFER_TABLE), final=True)


def ingest_deliveries(wh: Warehouse, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Start the ingestion stream; with ``available_now`` it stops when caught up."""
    w = stream.writeStream.foreachBatch(lambda df, i: apply_delivery_batch(wh, df, i)).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _forget_attempt(wh: Warehouse, batch_id: int) -> None:
    """Drop what an earlier, stopped attempt of this batch contributed; a flush may have counted some of its copies since."""
    if wh.exists(KPI_CONTRIB_TABLE):
        own = wh.read(KPI_CONTRIB_TABLE).where(F.col("batch_id") == batch_id)
        for row in own.select("order_month").distinct().collect():
            wh.drop_partition(KPI_CONTRIB_TABLE, order_month=row["order_month"], batch_id=batch_id)


def _counted_contributions(wh: Warehouse, batch_id: int) -> DataFrame:
    """Contributions of this batch and of those that were recorded as finished."""
    contributions, own = wh.read(KPI_CONTRIB_TABLE), F.col("batch_id") == batch_id
    if not wh.exists(KPI_FILES_TABLE):
        return contributions.where(own)
    finished = wh.read(KPI_FILES_TABLE).select("batch_id").distinct()
    return contributions.where(~own).join(finished, "batch_id", "left_semi").unionByName(contributions.where(own))


def apply_kpi_batch(wh: Warehouse, batch: DataFrame, batch_id: int, final: bool = False) -> None:
    """Add the complete first-arrival copies seen so far to the running daily totals.

    Each applied copy set's per-order contribution is stored in a table
    partitioned by (order month, batch id); a replayed batch overwrites its
    own partitions, so nothing is counted twice.  The daily totals of the
    months touched are then re-derived from those months' contributions only
    (partition pruning), so late lines update their old day in place.
    """
    staged = _staged(wh, batch, KPI_BUFFER_TABLE, batch_id).cache()
    ready, waiting = _ready_copies(wh, staged, KPI_FILES_TABLE, batch_id, final)
    ready = ready.cache()
    try:
        if not ready.isEmpty():
            valid = deliveries.valid_lines(staged.join(ready, list(deliveries.COPY), "left_semi"))
            contrib = valid.groupBy("order_date", "order_id").agg(
                F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("sales").cast("decimal(28,4)").alias("revenue")
            ).select(
                "order_id", "order_date", "lines", "revenue",
                month_start("order_date").alias("order_month"), F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            _forget_attempt(wh, batch_id)
            wh.overwrite_partitions(contrib, KPI_CONTRIB_TABLE, ("order_month", "batch_id"))
            months = contrib.select("order_month").distinct()
            per_day = (
                _counted_contributions(wh, batch_id)
                .join(months, "order_month", "left_semi")
                .groupBy("order_month", "order_date")
                .agg(
                    F.sum("lines").cast("bigint").alias("lines"),
                    F.count_distinct("order_id").cast("bigint").alias("orders"),
                    F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
                )
                .select("order_date", "lines", "orders", "revenue", "order_month")
            )
            wh.overwrite_partitions(per_day, KPI_TABLE, "order_month")
            wh.overwrite_partitions(ready.withColumn("batch_id", F.lit(batch_id).cast("bigint")), KPI_FILES_TABLE, "batch_id")
        _keep_buffered(wh, staged, waiting, KPI_BUFFER_TABLE, batch_id)
    finally:
        ready.unpersist()
        staged.unpersist()


def flush_kpi(wh: Warehouse) -> None:
    """Count every copy still buffered by the running-totals stream."""
    empty = wh.spark.createDataFrame([], DELIVERY_SCHEMA)
    apply_kpi_batch(wh, empty, _flush_id(wh, KPI_BUFFER_TABLE), final=True)


def stream_kpi(wh: Warehouse, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Start the running daily totals stream over delivered lines."""
    w = stream.writeStream.foreachBatch(lambda df, i: apply_kpi_batch(wh, df, i)).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def kpi_result(wh: Warehouse) -> DataFrame:
    """The running daily totals: order_date, lines, orders, revenue."""
    return wh.read(KPI_TABLE).select("order_date", "lines", "orders", "revenue")


__all__ = [
    "DELIVERY_SCHEMA",
    "apply_delivery_batch",
    "apply_kpi_batch",
    "flush_deliveries",
    "flush_kpi",
    "ingest_deliveries",
    "kpi_result",
    "new_copies",
    "read_delivery_stream",
    "read_delivery_table",
    "stream_kpi",
]
