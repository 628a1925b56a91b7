"""Exactly-once landing of micro-batches into one or more tables.

Each micro-batch is written with ``foreachBatch`` into a folder named after
its batch id (``<table>/batch_id=<n>``, or ``<table>/day=<d>/batch_id=<n>`` for
a table partitioned by day), overwriting that folder. A batch that
Spark replays after a failure (same id, same data, recorded in the
checkpoint's offset log) therefore replaces its own earlier, possibly
partial, output instead of adding to it, and the checkpoint's commit log
makes a restarted query continue after the last completed batch. Readers see
each table as one Parquet dataset; the ``batch_id`` partition column tells
which micro-batch produced a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.session import has_files


def batch_folder(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def land_batch(outputs: dict[str, Callable[[DataFrame, int], DataFrame]], root: str,
               partition_by: dict[str, list[str]] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing every output of one batch under its batch id.

    ``partition_by`` optionally names, per output, columns whose folders come
    before those of the batches, so readers list and open only what they need.
    """
    partition_by = partition_by or {}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for table, make in outputs.items():
                out = make(batch, batch_id)
                cols = partition_by.get(table)
                if cols:
                    # Few files per value, but a large value spreads over tasks. A replay hits the same folders again.
                    dealt = out.hint("rebalance", *cols).withColumn("batch_id", F.lit(batch_id))
                    writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    writer.partitionBy(*cols, "batch_id").parquet(f"{root.rstrip('/')}/{table}")
                else:
                    out.write.mode("overwrite").parquet(batch_folder(root, table, batch_id))
        finally:
            batch.unpersist()

    return write


def run_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass everything available now to ``step`` batch by batch, then stop; a later run goes on from the checkpoint."""
    query = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_landing(stream: DataFrame, outputs: dict[str, Callable[[DataFrame, int], DataFrame]], root: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start a query landing ``outputs`` of every micro-batch under ``root``."""
    writer = stream.writeStream.foreachBatch(land_batch(outputs, root)).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_landing(stream: DataFrame, outputs: dict[str, Callable[[DataFrame, int], DataFrame]], root: str, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = start_landing(stream, outputs, root, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_landed(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """A landed table without its ``batch_id`` column; empty when no batch has been written."""
    path = f"{root.rstrip('/')}/{table}"
    if schema is not None and not has_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")
