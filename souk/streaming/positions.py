"""Where every vehicle is now, from a topic of position records.

Spark's state store keeps the newest position of each device. The choice does
not depend on the order of arrival, so late and redelivered records and a
restart change nothing. Every batch lands the positions it moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.geo import wgs84_to_bd09
from souk.functions.text import is_number
from souk.session import has_files
from souk.sources.topics import value_text_or_null
from souk.streaming.landing import land_batch

TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"
END = "end of record"

POSITION_SCHEMA = "device_id string, gps_time timestamp, latitude double, longitude double"


def _field(name: str) -> tuple[Column, Column]:
    """A field of the record as text, and its JSON type."""
    value = F.try_variant_get("record", f"$[0].{name}", "variant")
    return F.try_variant_get("record", f"$[0].{name}", "string"), F.schema_of_variant(value)


def _text(name: str) -> Column:
    text, kind = _field(name)
    return F.when(kind == "STRING", text)


def _number(name: str) -> Column:
    """A number, or text that holds one; others are null."""
    text, kind = _field(name)
    number = F.when((kind == "STRING") & is_number(text), text.try_cast("double")).when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get("record", f"$[0].{name}", "double"))
    return F.when(F.abs(number) < float("inf"), number)


def good_positions(records: DataFrame) -> DataFrame:
    """device_id, gps_time, latitude and longitude of the records that hold them, with the record's name and time.

    A good value is one JSON object in UTF-8 with a non-empty device_id, finite
    coordinates and a gps_time like ``2026-05-04 12:00:00``.
    """
    # As the first of two elements, only a whole JSON value is followed by the second.
    record = F.try_parse_json(F.concat(F.lit("["), value_text_or_null(), F.lit(f',"{END}"]')))
    parsed = records.select("record_time", "partition", "offset", record.alias("record")).filter(F.try_variant_get("record", "$[1]", "string") == END)
    time = _text("gps_time")
    fields = [
        _text("device_id").alias("device_id"),
        F.when(time.rlike(TIME), F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss"))).alias("gps_time"),
        _number("latitude").alias("latitude"),
        _number("longitude").alias("longitude"),
    ]
    return parsed.select("record_time", "partition", "offset", *fields).dropna(subset=["device_id", "gps_time", "latitude", "longitude"]).filter("device_id <> ''")


def newest_positions(positions: DataFrame) -> DataFrame:
    """The position with the latest gps_time of each device; ties go to the later record."""
    order = F.struct("gps_time", "record_time", "partition", "offset", "latitude", "longitude")
    return positions.groupBy("device_id").agg(F.max(order).alias("newest"))


def follow_positions(records: DataFrame, root: str) -> None:
    """Take in everything available of a stream of records; a later run goes on from the checkpoint."""
    moved = newest_positions(good_positions(records))
    landed = land_batch({"positions": lambda batch, _id: batch}, root)
    query = moved.writeStream.outputMode("update").foreachBatch(landed).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each device's newest position in BD-09, for the map."""
    if not has_files(spark, f"{root}/positions"):
        return spark.createDataFrame([], POSITION_SCHEMA)
    newest = spark.read.parquet(f"{root}/positions").groupBy("device_id").agg(F.max("newest").alias("newest")).select("device_id", "newest.*")
    latitude, longitude, _ = wgs84_to_bd09(F.col("latitude"), F.col("longitude"))
    return newest.select("device_id", "gps_time", latitude.alias("latitude"), longitude.alias("longitude"))
