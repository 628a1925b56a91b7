"""Live positions and live purchases: any order of arrival, stops and restarts."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from souk.functions.geo import wgs84_to_bd09
from souk.operators.purchases import purchase_report
from souk.plans.topics import live_vehicle_positions
from souk.sources.purchases import tag_purchase_lines
from souk.streaming import live_purchases
from souk.streaming.positions import good_positions

SCHEMA = "topic string, partition int, offset long, key binary, value binary, record_time timestamp"
NOON = datetime(2026, 5, 4, 12)


def _fix(**changed):
    fix = {"device_id": "7", "latitude": 39.9, "longitude": "116.4", "gps_time": "2026-05-04 12:00:00", "speed": "1"} | changed
    return json.dumps({k: v for k, v in fix.items() if v is not ...}).encode()


def test_which_records_are_good(spark):
    """Made-up records; only the first five hold a position."""
    values = [_fix(), _fix(latitude="-1.5"), _fix(latitude=0), _fix(longitude=1e2), _fix() + b" "]
    values += [_fix(device_id=""), _fix(device_id=7), _fix(device_id=None), _fix(latitude="x"), _fix(latitude=True), _fix(longitude="NaN"), _fix(latitude=...)]
    values += [_fix(gps_time="2026-05-04"), _fix(gps_time="2026-13-04 12:00:00"), _fix() + b" }", _fix() + _fix(), b"[" + _fix() + b"]", b"", None, _fix()[:-2] + b'\xff"}']
    records = spark.createDataFrame([("t", 0, k, None, value, NOON) for k, value in enumerate(values)], SCHEMA)
    assert {r.offset for r in good_positions(records).collect()} == set(range(5))


def test_newest_position_in_any_order_and_after_a_restart(spark, scratch):
    """Made-up records with ties and redelivered copies, read file by file in two runs."""
    rng = random.Random(6)
    rows = []
    for k in range(300):
        time = NOON + timedelta(minutes=rng.randint(0, 20))
        value = _fix(device_id=str(rng.randint(0, 9)), latitude=rng.uniform(-10, 60), longitude=rng.uniform(60, 140), gps_time=str(time))
        rows.append(("vehicle-fixes", k % 3, k, None, value, NOON + timedelta(seconds=rng.randint(0, 5))))
    newest = {}
    for _, partition, offset, _, value, at in rows:
        fix = json.loads(value)
        newest[fix["device_id"]] = max(newest.get(fix["device_id"], ()), (fix["gps_time"], at, partition, offset, fix["latitude"], float(fix["longitude"])))
    table = spark.createDataFrame([(device, *n[-2:]) for device, n in newest.items()], "device_id string, lat double, lon double")
    latitude, longitude, _ = wgs84_to_bd09(F.col("lat"), F.col("lon"))
    expected = {r.device_id: (newest[r.device_id][0], r.a, r.b) for r in table.select("device_id", latitude.alias("a"), longitude.alias("b")).collect()}

    rows += [("vehicle-fixes", 0, 999, None, b"no position", NOON), ("other", 0, 1, None, _fix(device_id="unseen"), NOON), *rows[:20]]
    rng.shuffle(rows)
    folder, root = os.path.join(scratch, "tables"), os.path.join(scratch, "root")
    for part in (rows[:150], rows[150:]):
        spark.createDataFrame(part, SCHEMA).repartition(2).write.mode("append").parquet(f"{folder}/topic_records.parquet")
        found = live_vehicle_positions(spark, folder, root=root).collect()
    assert {r.device_id: (str(r.gps_time), r.latitude, r.longitude) for r in found} == expected


def test_live_report_stamps_lines_and_goes_on_after_a_stop(spark, scratch):
    lines = ["ann,pen,1.50", "bob,pen,2.00", "broken", "ann,cup,-1.00"]
    source, root = os.path.join(scratch, "lines"), os.path.join(scratch, "root")
    for part in (lines, lines[:2]):
        spark.createDataFrame([(line,) for line in part], "line string").coalesce(1).write.mode("append").text(source)
        query = live_purchases.start(live_purchases.live_lines(spark, source), root, interval="1 second")
        query.processAllAvailable()
        query.stop()
    rows = live_purchases.report(spark, root).collect()
    whole = purchase_report(tag_purchase_lines(spark.createDataFrame([(line,) for line in lines + lines[:2]], "line string"))).first()
    assert sum(r.purchases for r in rows) == whole.purchases == 5
    assert sum(r.revenue for r in rows) == whole.revenue
    assert all((r.window_end - r.window_start).seconds == 1 for r in rows)
