"""Position-feed payloads: ``{"server_time": "...", "value": [fix, ...]}``.

The feed is loose: ``value`` may be the array itself or a JSON string holding
it, and coordinates may be numbers or quoted numbers. Reading ``value`` and
every fix field as strings accepts both forms (Spark keeps the raw JSON text
of a nested value read as a string), and the coordinates are then cast. A fix
must carry all eight keys; key presence is checked on the fix's own JSON
object, so a missing key is told apart from a null value.

Bad bodies (not JSON, no ``server_time`` or ``value``) and bad fixes (a key
missing, a coordinate that is not a number) give no rows and are set aside
with their payload id by ``tag_fixes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.geo import wgs84_to_bd09
from souk.functions.text import is_number

FIX_KEYS = ["latitude", "longitude", "address", "device_id", "direction", "gps_time", "speed", "zhuang_tai"]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
BODY_END = "end of body"

ENVELOPE_SCHEMA = T.StructType([T.StructField("server_time", T.StringType()), T.StructField("value", T.StringType())])
FIX_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in FIX_KEYS])

FIX_COLUMNS = [
    "payload_id", "fix_index", "server_time", "latitude", "longitude", "address", "device_id", "direction", "gps_time", "speed", "zhuang_tai",
]


def parse_time(text) -> F.Column:
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def tag_payloads(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Every payload with ``server_time`` (timestamp), the fix JSON texts and a ``parsed`` flag."""
    env = F.from_json(F.col(body_col), ENVELOPE_SCHEMA, {"mode": "PERMISSIVE"})
    value_text = env["value"]
    fixes = F.from_json(value_text, T.ArrayType(T.StringType()))
    server_time = parse_time(env["server_time"])
    # The JSON reader stops at the closing brace. As the first of two elements, only a whole value is followed by the second.
    whole = F.from_json(F.concat(F.lit("["), F.col(body_col), F.lit(f',"{BODY_END}"]')), T.ArrayType(T.StringType()))
    parsed = server_time.isNotNull() & fixes.isNotNull() & F.coalesce(F.get(whole, 1) == BODY_END, F.lit(False))
    keep = [c for c in payloads.columns if c != body_col]
    return payloads.select(*keep, server_time.alias("server_time"), fixes.alias("fix_texts"), parsed.alias("parsed"))


def tag_fixes(tagged_payloads: DataFrame) -> DataFrame:
    """One row per fix of each parsed payload, with a ``good`` flag and a ``reason``."""
    exploded = tagged_payloads.filter("parsed").select(
        "payload_id", "server_time", F.posexplode("fix_texts").alias("fix_index", "fix_text")
    )
    keys = F.json_object_keys("fix_text")
    has_all = F.forall(F.array(*[F.lit(k) for k in FIX_KEYS]), lambda k: F.coalesce(F.array_contains(keys, k), F.lit(False)))
    fix = F.from_json("fix_text", FIX_SCHEMA)
    # The cast alone would also take NaN, Infinity and a type letter as in 39.9d.
    lat, lon = (F.when(is_number(fix[k]), fix[k].try_cast("double")) for k in ("latitude", "longitude"))
    reason = (
        F.when(keys.isNull(), F.lit("fix is not a JSON object"))
        .when(~has_all, F.lit("missing key"))
        .when(lat.isNull() | lon.isNull(), F.lit("non-numeric coordinate"))
    )
    return exploded.select(
        "payload_id",
        F.col("fix_index").cast("int").alias("fix_index"),
        "server_time",
        lat.alias("latitude"),
        lon.alias("longitude"),
        fix["address"].alias("address"),
        fix["device_id"].alias("device_id"),
        fix["direction"].alias("direction"),
        parse_time(fix["gps_time"]).alias("gps_time"),
        fix["speed"].alias("speed"),
        fix["zhuang_tai"].alias("zhuang_tai"),
        reason.isNull().alias("good"),
        reason.alias("reason"),
        "fix_text",
    )


def flatten_feed(payloads: DataFrame) -> DataFrame:
    """One row per good fix: payload_id, fix_index, server_time and the eight fix fields."""
    return tag_fixes(tag_payloads(payloads)).filter("good").select(*FIX_COLUMNS)


def bad_bodies(payloads: DataFrame) -> DataFrame:
    return tag_payloads(payloads).filter(~F.col("parsed")).select("payload_id")


def bad_fixes(payloads: DataFrame) -> DataFrame:
    return tag_fixes(tag_payloads(payloads)).filter(~F.col("good")).select("payload_id", "fix_index", "reason", "fix_text")


def to_bd09(fixes: DataFrame) -> DataFrame:
    """Replace latitude and longitude by BD-09 inside the box; other columns pass through."""
    bd_lat, bd_lon, _ = wgs84_to_bd09(F.col("latitude"), F.col("longitude"))
    return fixes.withColumns({"latitude": bd_lat, "longitude": bd_lon})
