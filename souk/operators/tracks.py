"""Tracks of vehicles: when a tracker was silent for too long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACEHOLDER_DEVICE = "000000000000000"


def track_id(placeholder: str = PLACEHOLDER_DEVICE) -> Column:
    """A device's fixes form one track; those of the placeholder device form one per vehicle."""
    return F.when(F.col("device_id") == placeholder, F.col("target_id")).otherwise(F.col("device_id"))


def track_gaps(fixes: DataFrame, threshold_seconds: float = 6 * 3600, placeholder: str = PLACEHOLDER_DEVICE) -> DataFrame:
    """Neighbouring times of a track that lie more than the threshold apart.

    ``fixes`` has ``device_id``, ``target_id`` and ``gps_time``; rows without a time
    or a track are left out, and repeated times change nothing. Returns
    device_id, track_id, gap_start, gap_end and gap_seconds (rounded down).

    Time is cut into slots as long as the threshold. Within a slot no gap can be
    long enough, so the first and the last time of each slot are all that
    matters: a busy track shrinks to one row per slot before it is shuffled.
    """
    width = int(threshold_seconds * 1_000_000)
    if width <= 0:
        raise ValueError("the threshold must be positive")
    times = fixes.select("device_id", track_id(placeholder).alias("track_id"), F.unix_micros("gps_time").alias("at")).dropna()
    slot = F.floor((F.col("at") - F.pmod("at", F.lit(width))) / width).alias("slot")
    slots = times.groupBy("device_id", "track_id", slot).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = F.lead("first").over(Window.partitionBy("device_id", "track_id").orderBy("slot"))
    gaps = slots.select("device_id", "track_id", F.col("last").alias("start"), following.alias("end")).filter(F.col("end") - F.col("start") > width)
    seconds = F.floor((F.col("end") - F.col("start")) / 1_000_000).cast("long")
    return gaps.select("device_id", "track_id", F.timestamp_micros("start").alias("gap_start"), F.timestamp_micros("end").alias("gap_end"), seconds.alias("gap_seconds"))
