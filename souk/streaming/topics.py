"""Publishing purchase lines to a broker topic from a stream.

The records are the same as for a batch publish: key = the trimmed buyer,
value = ``buyer,product,price`` with the price in plain two-decimal form,
one record per valid line; invalid lines are not published. The broker sink
(Kafka connector) is exactly-once per micro-batch only with respect to the
checkpoint; a consumer must tolerate redelivery, which the topic reports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from souk.plans.purchases import purchase_records
from souk.sources.purchases import parse_purchases


def purchase_record_stream(lines: DataFrame) -> DataFrame:
    """seq, key, value records for every valid line of a (streaming) feed."""
    return purchase_records(parse_purchases(lines))


def publish_purchase_stream(lines: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Start publishing the feed's records to ``topic`` (needs the Kafka connector on the classpath)."""
    writer = (
        purchase_record_stream(lines).select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
