"""The quarantine of delivered lines as a stream: rejected lines land in a side table batch by batch.

A data line can only be judged by its file copy's header, which may arrive
later.  Two tables keyed by copy are the stream's state:

* ``quarantine_headers``: the header line of every copy seen so far;
* ``quarantine_waiting``: data lines that came before their header.

A waiting line is judged in the batch that brings its header, and the rejected
ones are written to ``quarantined_lines``.  What a batch writes is a partition
of its own in each table, computed from the batch and from earlier partitions
only, so a batch that runs again after a stop writes the same rows in their
place.  The tables belong to the stream's checkpoint: start a new one with a
new warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.deliveries import COPY, LINE, distinct_lines, quarantine_delivery_lines
from ledgerline.sources.warehouse import Warehouse

COLUMNS = (*LINE, "line")
LINES_SCHEMA = "file_name string, received_at timestamp, line_no bigint, line string, batch_id bigint"
REJECTED_SCHEMA = "file_name string, received_at timestamp, line_no bigint, reason string, batch_id bigint"
HEADERS, WAITING, REJECTED = "quarantine_headers", "quarantine_waiting", "quarantined_lines"
SCHEMAS = {HEADERS: LINES_SCHEMA, WAITING: LINES_SCHEMA, REJECTED: REJECTED_SCHEMA}


def _earlier(wh: Warehouse, table: str, batch_id: int) -> DataFrame:
    """What earlier batches wrote to a table."""
    if not wh.exists(table):
        wh.replace(wh.spark.createDataFrame([], SCHEMAS[table]), table, partition_by=["batch_id"])
    return wh.read(table).where(F.col("batch_id") < batch_id).drop("batch_id")


def judge_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Write the rejected lines that can be judged since this batch, once each."""
    lines = distinct_lines(batch.select(*COLUMNS)).cache()
    try:
        arrived, data = lines.where("line_no = 1"), lines.where("line_no > 1")
        known, waiting, rejected = (_earlier(wh, table, batch_id) for table in (HEADERS, WAITING, REJECTED))
        headers = distinct_lines(known.unionByName(arrived))
        released = waiting.join(arrived, list(COPY), "left_semi")
        ready = data.join(headers, list(COPY), "left_semi").unionByName(released)
        needed = headers.join(ready, list(COPY), "left_semi")
        # Lines stored twice may come in two batches; the first one that wrote a line keeps it.
        found = quarantine_delivery_lines(ready.unionByName(needed)).join(rejected, list(LINE), "left_anti")
        early = data.join(headers, list(COPY), "left_anti").join(waiting, list(LINE), "left_anti")
        for table, rows in ((REJECTED, found), (WAITING, early), (HEADERS, arrived.join(known, list(COPY), "left_anti"))):
            wh.upsert_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table, "batch_id", [batch_id])
    finally:
        lines.unpersist()


def quarantine_deliveries(wh: Warehouse, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Start the quarantine stream; with ``available_now`` it stops when caught up."""
    writer = stream.writeStream.foreachBatch(lambda batch, i: judge_batch(wh, batch, i)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def quarantined_lines(wh: Warehouse) -> DataFrame:
    """Every rejected line with its reason; lines that still wait for a header lack all columns."""
    waiting = wh.read(WAITING).join(wh.read(HEADERS), list(COPY), "left_anti")
    missing = waiting.select(*LINE, F.lit("missing_column").alias("reason"))
    return wh.read(REJECTED).select(*LINE, "reason").unionByName(missing)
