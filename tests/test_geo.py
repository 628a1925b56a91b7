"""Coordinate shifts, feed flattening, the ingest cursor and the payload stream."""

from __future__ import annotations

import json
import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from souk.functions import geo as g
from souk.operators.tracks import track_gaps
from souk.sources import gps

GOLDEN = [
    # WGS-84 (lat, lon), GCJ-02 (lat, lon), BD-09 (lat, lon)
    ((39.915, 116.404), (39.91640428, 116.41024450), (39.92269955, 116.41662724)),
    ((22.27, 113.57), (22.26699207, 113.57504931), (22.27266135, 113.58160685)),
    ((0.8293, 72.004), (0.83056277, 72.00770910), (0.83676132, 72.01419733)),
]


def test_golden_points(spark):
    rows = [(a[0], a[1]) for a, _, _ in GOLDEN] + [(48.8566, 2.3522), (None, 1.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    gl, gn = g.wgs84_to_gcj02(F.col("lat"), F.col("lon"))
    bl, bn, out = g.wgs84_to_bd09(F.col("lat"), F.col("lon"))
    got = df.select(gl.alias("gl"), gn.alias("gn"), bl.alias("bl"), bn.alias("bn"), out.alias("out")).collect()
    for (_, gcj, bd), r in zip(GOLDEN, got):
        assert r.gl == pytest.approx(gcj[0], abs=1e-8) and r.gn == pytest.approx(gcj[1], abs=1e-8)
        assert r.bl == pytest.approx(bd[0], abs=1e-8) and r.bn == pytest.approx(bd[1], abs=1e-8)
        assert r.out is False
    paris = got[3]
    assert (paris.bl, paris.bn, paris.out) == (48.8566, 2.3522, True)
    assert got[4].out is None and got[4].bl is None


def _python_flatten(body):
    """Brute-force reading of one payload body: list of (fix_index, server_time, fix dict) or None."""
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or "server_time" not in obj or "value" not in obj:
        return None
    try:
        st = datetime.strptime(obj["server_time"], "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None
    value = obj["value"]
    if isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError:
            return None
    if not isinstance(value, list):
        return None
    out = []
    for i, fix in enumerate(value):
        if not isinstance(fix, dict) or any(k not in fix for k in gps.FIX_KEYS):
            continue
        try:
            lat, lon = float(fix["latitude"]), float(fix["longitude"])
        except (TypeError, ValueError):
            continue
        out.append((i, st, lat, lon, fix["device_id"], fix["zhuang_tai"]))
    return out


def test_loose_forms(spark):
    # made-up payloads exercising the loose JSON forms
    fix = {"latitude": "39.915", "longitude": 116.404, "address": "a", "device_id": "d", "direction": "1",
           "gps_time": "2026-05-04 01:00:00", "speed": "0", "zhuang_tai": "moving"}
    missing = {k: v for k, v in fix.items() if k != "speed"}
    bodies = [
        (1, json.dumps({"server_time": "2026-05-04 02:00:00", "value": [fix, missing]})),
        (2, json.dumps({"server_time": "2026-05-04 02:00:00", "value": json.dumps([fix])})),
        (3, '{"server_time": "2026-05-04 02:00:00", "value": [{"latitude": 1'),
        (4, json.dumps({"value": [fix]})),
        (5, json.dumps({"server_time": "2026-05-04 02:00:00", "value": []})),
    ]
    df = spark.createDataFrame(bodies, "payload_id bigint, body string")
    rows = gps.flatten_feed(df).orderBy("payload_id", "fix_index").collect()
    assert [(r.payload_id, r.fix_index, r.latitude) for r in rows] == [(1, 0, 39.915), (2, 0, 39.915)]
    assert sorted(r.payload_id for r in gps.bad_bodies(df).collect()) == [3, 4]
    assert [r.reason for r in gps.bad_fixes(df).collect()] == ["missing key"]


def _expected_accepted(d):
    rows = duckdb.sql(f"SELECT payload_id, fetched_at, body FROM '{d}/gps_payloads.parquet' ORDER BY fetched_at, payload_id").fetchall()
    best = None
    accepted = []
    for pid, _, body in rows:
        parsed = _python_flatten(body)
        if parsed is None:
            continue
        st = datetime.strptime(json.loads(body)["server_time"], "%Y-%m-%d %H:%M:%S")
        if best is None or st > best:
            accepted.append(pid)
            best = st
    return accepted


def test_coordinates_and_bodies_must_be_well_formed(spark):
    """Made-up payloads: number forms that JSON lacks, and text after the closing brace, give no rows."""
    rest = ', "longitude": 116.4, "address": "a", "device_id": "d", "direction": "n", "gps_time": "2024-01-01 00:00:00", "speed": "1", "zhuang_tai": "1"}'
    body = '{"server_time": "2024-01-01 00:00:01", "value": [{"latitude": %s' + rest + "]}"
    bodies = [body % '"NaN"', body % '"39.9d"', body % '"Infinity"', body % "39.9" + " and more", body % "39.9", body % '"39.9"' + " "]
    found = gps.flatten_feed(spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")).collect()
    assert [(r.payload_id, r.latitude) for r in sorted(found)] == [(4, 39.9), (5, 39.9)]


def test_track_gaps_at_the_threshold_and_across_slots(spark):
    """Made-up fixes: exactly the threshold is no gap, and empty slots in between make no difference."""
    at = [datetime(2026, 5, 4, 0, 0, s) for s in (0, 3, 4, 14, 25)] + [None]
    rows = [("7", "a", t) for t in at] + [("000000000000000", plate, t) for plate in ("b", None) for t in (at[0], at[4])]
    gaps = track_gaps(spark.createDataFrame(rows, "device_id string, target_id string, gps_time timestamp"), threshold_seconds=10)
    expected = {("7", "7", at[3], at[4], 11), ("000000000000000", "b", at[0], at[4], 25)}
    assert {tuple(r) for r in gaps.collect()} == expected
    with pytest.raises(ValueError):
        track_gaps(spark.createDataFrame(rows, "device_id string, target_id string, gps_time timestamp"), 0)


def test_only_a_whole_json_body_counts(spark):
    """Made-up bodies with text after the JSON value, also text that ends in a brace."""
    fix = '{"latitude":1,"longitude":2,"address":"","device_id":"7","direction":"","gps_time":"","speed":"","zhuang_tai":""}'
    body = '{"server_time":"2026-05-04 00:00:00","value":[' + fix + "]}"
    bodies = [body, f" {body}\n", f"{body} junk }}", f"{body}{body}", f"{body},{body}", f"{body}] }}", body[:-1], "", None]
    payloads = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    assert {r.payload_id for r in gps.flatten_feed(payloads).collect()} == {0, 1}
    assert {r.payload_id for r in gps.bad_bodies(payloads).collect()} == set(range(2, 9))
