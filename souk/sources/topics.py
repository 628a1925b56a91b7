"""Broker topics: subscribing, decoding and publishing string records.

A subscription yields records with Kafka's source columns (``key``,
``value`` as binary, ``topic``, ``partition``, ``offset`` and a time). A
record is named by (topic, partition, offset); a redelivered copy carries the
same name and is counted once. Text is UTF-8: a value that is null or not
valid UTF-8, or a key that is not valid UTF-8, cannot be decoded and is set
aside. Decoded text is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset (needs the Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .withColumnRenamed("timestamp", "record_time")
    )


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` records to ``topic`` (needs the Kafka connector on the classpath)."""
    records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()


def _utf8(b: Column) -> Column:
    return F.is_valid_utf8(b.cast("string"))


def value_text_or_null() -> Column:
    """The value decoded as UTF-8, or null when it is null or not valid UTF-8."""
    return F.when(F.col("value").isNotNull() & _utf8(F.col("value")), F.col("value").cast("string"))


def tag_records(records: DataFrame) -> DataFrame:
    """Records with ``key_text``, ``value_text`` and a ``decodable`` flag."""
    key_ok = F.col("key").isNull() | _utf8(F.col("key"))
    value_ok = F.col("value").isNotNull() & _utf8(F.col("value"))
    decodable = F.coalesce(key_ok & value_ok, F.lit(False))
    return records.select(
        *RECORD_KEY,
        "record_time",
        F.when(decodable, F.col("key").cast("string")).alias("key_text"),
        F.when(decodable, F.col("value").cast("string")).alias("value_text"),
        decodable.alias("decodable"),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per named record: redelivered copies are dropped (a shuffle on the record name)."""
    return records.dropDuplicates(RECORD_KEY)


def decoded_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """topic, partition, offset, record_time, key_text, value_text of each decodable record, once."""
    rows = records if topic is None else records.filter(F.col("topic") == topic)
    return tag_records(distinct_records(rows)).filter("decodable").select(*RECORD_KEY, "record_time", "key_text", "value_text")


def undecodable_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    rows = records if topic is None else records.filter(F.col("topic") == topic)
    return tag_records(rows).filter(~F.col("decodable")).select(*RECORD_KEY, "record_time")
