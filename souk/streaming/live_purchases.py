"""Live purchase report: the streaming application.

Lines ``buyer,product,price`` arrive without a time from a folder of text files
or a socket and are stamped when they arrive. Every ten seconds the application
prints the report of the intervals that the new lines belong to, and stores it
under ``report_updates``. It runs until it is stopped; started again on the same
root folder, it goes on where it was.

Run as ``python -m souk.streaming.live_purchases --source <folder | host:port>
--root <shared folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.session import build_session, has_files
from souk.sources.tables import socket_lines
from souk.streaming.purchases import read_partials, report_updates, window_report


def live_lines(spark: SparkSession, source: str) -> DataFrame:
    """``line`` rows from a folder of text files, or from ``host:port``."""
    host, _, port = source.rpartition(":")
    if host and port.isdigit():
        return socket_lines(spark, host, int(port))
    return spark.readStream.text(source).withColumnRenamed("value", "line")


def start(lines: DataFrame, root: str, interval: str = "10 seconds", show: bool = False) -> StreamingQuery:
    """Start reporting on a stream of ``line`` rows; stop it with ``stop()``.

    All lines of a batch get the time at which Spark planned it, which is kept
    with the checkpoint: a batch repeated after a failure gets the same time.
    """
    step = report_updates(root, interval)

    def report(batch: DataFrame, batch_id: int) -> None:
        step(batch, batch_id)
        updates = f"{root}/report_updates/batch_id={batch_id}"
        if show and has_files(batch.sparkSession, updates):
            batch.sparkSession.read.parquet(updates).orderBy("window_start").show(truncate=False)

    stamped = lines.select("line", F.current_timestamp().alias("received_at"))
    return stamped.writeStream.foreachBatch(report).option("checkpointLocation", f"{root}/_checkpoint").trigger(processingTime=interval).start()


def report(spark: SparkSession, root: str) -> DataFrame:
    """The report of every interval so far."""
    return window_report(read_partials(spark, root))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Report purchases every few seconds until stopped")
    parser.add_argument("--source", required=True, help="folder of text files, or host:port of a line socket")
    parser.add_argument("--root", required=True, help="shared folder for counts, reports and the checkpoint")
    parser.add_argument("--interval", default="10 seconds")
    args = parser.parse_args(argv)
    start(live_lines(build_session("souk-live-purchases"), args.source), args.root, args.interval, show=True).awaitTermination()


if __name__ == "__main__":
    main()
