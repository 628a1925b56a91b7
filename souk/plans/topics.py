"""Jobs over broker topics: decoding a subscription and the purchase report.

The subscription is read as a stream and landed exactly once per micro-batch
(raw records plus a quarantine of undecodable ones), from the earliest
offset, with a checkpoint for restarts. Redelivered copies are dropped when
the landed records are read, by (topic, partition, offset), so copies that
arrive in different micro-batches are still counted once. The stored
``topic_records`` table has the broker source's columns and is streamed as
the subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import purchases as ops
from souk.session import work_dir
from souk.sources import topics as src
from souk.sources.purchases import tag_purchase_lines
from souk.sources.tables import table_stream
from souk.streaming.landing import read_landed, run_landing
from souk.streaming.positions import current_positions, follow_positions

_DISTINCT_SQL = """
WITH recs AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", record_time, key, value
  FROM topic_records WHERE topic = 'purchase-lines')
, decoded AS (
  SELECT *, value IS NOT NULL AND try(decode(value)) IS NOT NULL AND (key IS NULL OR try(decode(key)) IS NOT NULL) AS ok FROM recs)
"""

CONSUME_TOPIC_RECORDS_SQL = _DISTINCT_SQL + """
SELECT topic, partition, "offset", record_time, try(decode(key)) AS key_text, decode(value) AS value_text FROM decoded WHERE ok
"""

KAFKA_PURCHASE_REPORT_SQL = """
WITH recs AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value
  FROM topic_records WHERE topic = 'purchase-lines')
, lines AS (
  SELECT CASE WHEN value IS NOT NULL AND try(decode(value)) IS NOT NULL THEN decode(value) END AS line FROM recs)
, split_lines AS (SELECT line, string_split(line, ',') AS f FROM lines)
, trimmed AS (
  SELECT line, len(f) AS n_fields,
         regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS buyer,
         regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS product,
         regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS price_text
  FROM split_lines)
, tagged AS (
  SELECT *, coalesce(line IS NOT NULL AND n_fields = 3 AND length(buyer) > 0 AND length(product) > 0
             AND regexp_full_match(price_text, '-?[0-9]+(\\.[0-9]{1,2})?')
             AND TRY_CAST(price_text AS DECIMAL(12,2)) IS NOT NULL, false) AS valid
  FROM trimmed)
, v AS (SELECT buyer, product, CAST(price_text AS DECIMAL(12,2)) AS price FROM tagged WHERE valid)
, best AS (SELECT product, count(*) AS n FROM v GROUP BY product ORDER BY n DESC, product ASC LIMIT 1)
SELECT (SELECT count(*) FROM v) AS purchases,
       (SELECT count(DISTINCT buyer) FROM v) AS buyers,
       CAST(coalesce((SELECT sum(price) FROM v), 0) AS DECIMAL(22,2)) AS revenue,
       (SELECT product FROM best) AS best_seller,
       coalesce((SELECT n FROM best), 0) AS best_count,
       (SELECT count(*) FROM tagged WHERE NOT valid) AS bad_records
"""


def _subscription(spark: SparkSession, table_dir: str) -> DataFrame:
    return table_stream(spark, table_dir, "topic_records")


def land_subscription(stream: DataFrame, topic: str, root: str) -> None:
    """Land the topic's records and a quarantine of undecodable ones, exactly once per batch."""
    outputs = {
        "records": lambda b, _id: b.filter(F.col("topic") == topic),
        "quarantine": lambda b, _id: src.undecodable_records(b, topic),
    }
    run_landing(stream, outputs, root, f"{root}/_checkpoint")


def consume_topic_records(spark: SparkSession, table_dir: str, topic: str = "purchase-lines", root: str | None = None) -> DataFrame:
    root = root or work_dir(spark, "consume_topic")
    land_subscription(_subscription(spark, table_dir), topic, root)
    return src.decoded_records(read_landed(spark, root, "records"), topic)


def kafka_purchase_report(spark: SparkSession, table_dir: str, topic: str = "purchase-lines", root: str | None = None) -> DataFrame:
    """purchases, buyers, revenue, best_seller, best_count and bad_records over the distinct records.

    Only the value matters here: a record whose value is null or not UTF-8,
    or does not parse as a purchase line, is a bad record; the key is ignored.
    """
    root = root or work_dir(spark, "topic_purchase_report")
    land_subscription(_subscription(spark, table_dir), topic, root)
    records = src.distinct_records(read_landed(spark, root, "records"))
    lines = records.select(src.value_text_or_null().alias("line"))
    report = ops.purchase_report(tag_purchase_lines(lines))
    return report.withColumnRenamed("invalid_lines", "bad_records")


def live_vehicle_positions(spark: SparkSession, table_dir: str, topic: str = "vehicle-fixes", root: str | None = None) -> DataFrame:
    """Each device's newest position in BD-09."""
    root = root or work_dir(spark, "vehicle_positions")
    follow_positions(_subscription(spark, table_dir).filter(F.col("topic") == topic), root)
    return current_positions(spark, root)
