"""Batch purchase jobs over a folder of tables.

Each job reads ``purchase_feed`` (``seq``, ``received_at``, ``line``), parses
the lines with the shared purchase parser and runs one aggregate plan. The
``*_SQL`` constants state the same results in plain SQL over the stored
tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import purchases as ops
from souk.session import work_dir
from souk.sources.purchases import TABLE_PRICE_TYPE, format_purchase_line, invalid_purchase_lines, parse_purchases, tag_purchase_lines
from souk.sources.tables import read_table

# Valid purchase lines of purchase_feed, as SQL (DuckDB dialect).
VALID_PURCHASES_SQL = r"""
WITH split_lines AS (
  SELECT seq, received_at, line, string_split(line, ',') AS f FROM purchase_feed
), trimmed AS (
  SELECT seq, received_at, line, len(f) AS n_fields,
         regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS buyer,
         regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS product,
         regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS price_text
  FROM split_lines
), tagged AS (
  SELECT *, (line IS NOT NULL AND n_fields = 3 AND length(buyer) > 0 AND length(product) > 0
             AND regexp_full_match(price_text, '-?[0-9]+(\.[0-9]{1,2})?')
             AND TRY_CAST(price_text AS DECIMAL(12,2)) IS NOT NULL) AS valid
  FROM trimmed
)
"""

PURCHASE_FILE_REPORT_SQL = VALID_PURCHASES_SQL + r"""
, v AS (SELECT buyer, product, CAST(price_text AS DECIMAL(12,2)) AS price FROM tagged WHERE valid)
, best AS (SELECT product, count(*) AS n FROM v GROUP BY product ORDER BY n DESC, product ASC LIMIT 1)
SELECT (SELECT count(*) FROM v) AS purchases,
       (SELECT count(DISTINCT buyer) FROM v) AS buyers,
       CAST(coalesce((SELECT sum(price) FROM v), 0) AS DECIMAL(22,2)) AS revenue,
       (SELECT product FROM best) AS best_seller,
       coalesce((SELECT n FROM best), 0) AS best_count,
       (SELECT count(*) FROM tagged WHERE NOT valid) AS invalid_lines
"""

READ_PURCHASES_SQL = VALID_PURCHASES_SQL + r"""
SELECT seq, received_at, buyer, product, CAST(price_text AS DECIMAL(12,2)) AS price FROM tagged WHERE valid
"""

PURCHASE_COUNT_SQL = VALID_PURCHASES_SQL + "SELECT count(*) AS purchases FROM tagged WHERE valid"

DISTINCT_BUYERS_SQL = VALID_PURCHASES_SQL + "SELECT count(DISTINCT buyer) AS buyers FROM tagged WHERE valid"

TOTAL_REVENUE_SQL = VALID_PURCHASES_SQL + (
    "SELECT CAST(coalesce(sum(CAST(price_text AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS revenue FROM tagged WHERE valid"
)

PRODUCT_POPULARITY_SQL = VALID_PURCHASES_SQL + (
    "SELECT product, count(*) AS purchases FROM tagged WHERE valid GROUP BY product"
)

BEST_SELLER_SQL = VALID_PURCHASES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product ASC) AS INTEGER) AS rank, product, count(*) AS purchases
FROM tagged WHERE valid GROUP BY product
ORDER BY purchases DESC, product ASC LIMIT 1
"""

PURCHASE_QUARANTINE_SQL = VALID_PURCHASES_SQL + "SELECT seq, line FROM tagged WHERE NOT coalesce(valid, false)"

PUBLISH_PURCHASES_SQL = VALID_PURCHASES_SQL + r"""
SELECT seq, encode(buyer) AS key,
       encode(buyer || ',' || product || ',' || CAST(CAST(price_text AS DECIMAL(12,2)) AS VARCHAR)) AS value
FROM tagged WHERE valid
"""


def _feed(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "purchase_feed")


def purchase_file_report(spark: SparkSession, table_dir: str, strict: bool = False) -> DataFrame:
    """One row: purchases, distinct buyers, exact revenue, best seller and its count, invalid lines."""
    tagged = tag_purchase_lines(_feed(spark, table_dir).select("line"), strict=strict)
    if strict:
        tagged = tagged.filter("valid")
    return ops.purchase_report(tagged)


def read_purchases(spark: SparkSession, table_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed purchases (seq, received_at, buyer, product, price) of the valid lines.

    The other lines are written under ``quarantine``, by default in the shared work folder.
    """
    feed = _feed(spark, table_dir)
    invalid_purchase_lines(feed).write.parquet(quarantine or work_dir(spark, "purchase_quarantine"))
    return parse_purchases(feed).withColumn("price", F.col("price").cast(TABLE_PRICE_TYPE))


def purchase_quarantine(spark: SparkSession, table_dir: str, out_path: str | None = None) -> DataFrame:
    """The lines the parser sets aside (seq and raw text); written to ``out_path`` when given."""
    bad = invalid_purchase_lines(_feed(spark, table_dir))
    if out_path is None:
        return bad
    bad.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def purchase_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.purchase_count(tag_purchase_lines(_feed(spark, table_dir).select("line")))


def distinct_buyers(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.distinct_buyers(parse_purchases(_feed(spark, table_dir).select("line"), keep=()))


def total_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.total_revenue(parse_purchases(_feed(spark, table_dir).select("line"), keep=()))


def product_popularity(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.product_popularity(parse_purchases(_feed(spark, table_dir).select("line"), keep=()))


def best_seller(spark: SparkSession, table_dir: str, k: int = 1) -> DataFrame:
    return ops.best_sellers(parse_purchases(_feed(spark, table_dir).select("line"), keep=()), k)


def approx_distinct_buyers_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per UTC hour of arrival: exact purchase count and estimated distinct buyers."""
    return ops.approx_distinct_buyers_by_window(parse_purchases(_feed(spark, table_dir)), "received_at", "1 hour")


def buyer_spend_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """How spend is spread over the buyers of each day."""
    return ops.buyer_spend_percentiles(parse_purchases(_feed(spark, table_dir)))


def purchase_records(purchases: DataFrame) -> DataFrame:
    """Broker records for typed purchases: key = buyer bytes, value = the normalised line bytes."""
    return purchases.select(
        "seq",
        F.encode("buyer", "UTF-8").alias("key"),
        F.encode(format_purchase_line(F.col("buyer"), F.col("product"), F.col("price")), "UTF-8").alias("value"),
    )


def publish_purchases_to_topic(spark: SparkSession, table_dir: str, topic: str = "purchase-lines", bootstrap_servers: str | None = None) -> DataFrame:
    """The records for every valid line; sent to ``topic`` when a broker address is given."""
    records = purchase_records(parse_purchases(_feed(spark, table_dir)))
    if bootstrap_servers:
        from souk.sources.topics import write_topic

        write_topic(records.select("key", "value"), bootstrap_servers, topic)
    return records
