"""Online regression: parsing against SQL, replay against a NumPy loop, chunking independence."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.operators import online_linear as ol
from souk.plans import online as plans
from souk.sources.regression import tag_regression_lines
from tests.compare import assert_same_rows



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_against_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(plans.parse_regression_feed(spark, d), d, plans.PARSE_REGRESSION_LINES_SQL)
    assert_same_rows(plans.parse_regression_lines_stream(spark, d), d, plans.PARSE_REGRESSION_LINES_SQL)


def test_odd_lines(spark):
    good = "1.5\t" + ",".join(["0.1"] * 100)
    spaced = "1.5\t" + ", ".join(["0.1"] * 100)
    rows = [(1, good), (2, "NaN\t" + ",".join(["0.1"] * 100)), (3, "1.5 " + ",".join(["0.1"] * 100)), (4, "1.5\t" + ",".join(["0.1"] * 99)),
            (5, ""), (6, spaced), (7, "1.5\t" + ",".join(["1e999"] * 100))]
    df = spark.createDataFrame(rows, "seq bigint, line string").withColumn("received_at", F.current_timestamp())
    valid = {r.seq for r in tag_regression_lines(df).filter("valid").collect()}
    assert valid == {1, 6}


def _numpy_replay(d, steps):
    rows = duckdb.sql(plans.PARSE_REGRESSION_LINES_SQL.replace("regression_feed", f"'{d}/regression_feed.parquet'")).fetchall()
    by_interval = {}
    for seq, ts, label, feats in rows:
        k = int(ts.timestamp() * 1_000_000) // 10_000_000 if ts.tzinfo else int((ts - ts.__class__(1970, 1, 1)).total_seconds() * 1_000_000) // 10_000_000
        by_interval.setdefault(k, []).append((seq, label, feats))
    out = {}
    for s in steps:
        w = np.zeros(100)
        for k in sorted(by_interval):
            grp = sorted(by_interval[k])
            x = np.array([g[2] for g in grp])
            y = np.array([g[1] for g in grp])
            with np.errstate(all="ignore"):
                r = x @ w - y
                mse = float(np.mean(r * r))
                w = w - s * (x.T @ r) / len(y)
            out[(k, s)] = (len(y), mse, w.copy())
    return out


def test_replay_matches_numpy(spark, sf_mid, scratch):
    expected = _numpy_replay(sf_mid, [0.01, 1.0])
    got = plans.online_model_comparison(spark, sf_mid, root=os.path.join(scratch, "a")).collect()
    assert len(got) == len(expected)
    for r in got:
        k = int(r.batch_start.timestamp()) // 10
        n, mse, _ = expected[(k, r.step_size)]
        assert r.rows == n
        if math.isfinite(mse):
            assert r.mse == pytest.approx(mse, rel=1e-9)
            assert r.rmse == pytest.approx(math.sqrt(mse), rel=1e-9)
        else:
            assert (math.isnan(mse) and math.isnan(r.mse)) or r.mse == mse
    weights = plans.online_regression_weights(spark, sf_mid, root=os.path.join(scratch, "b")).collect()
    for r in weights:
        k = int(r.batch_start.timestamp()) // 10
        assert np.allclose(r.weights, expected[(k, 0.01)][2], rtol=1e-9, atol=1e-12)


def test_chunking_does_not_change_results(spark, sf_mid):
    rows = plans.parse_regression_feed(spark, sf_mid).withColumn("interval", ol.interval_column("received_at", 10))
    one = {(r.interval, r.step_size): r for r in ol.interval_weights(rows, [0.01, 1.0], chunks=1).collect()}
    many = {(r.interval, r.step_size): r for r in ol.interval_weights(rows, [0.01, 1.0], chunks=37).collect()}
    assert one.keys() == many.keys() and len(one) == 2 * rows.select("interval").distinct().count()
    for key, row in one.items():
        assert row.rows == many[key].rows
        assert many[key].mse == pytest.approx(row.mse, rel=1e-9)
        assert np.allclose(row.weights, many[key].weights, rtol=1e-9, atol=1e-12)


def test_large_intervals_and_repeated_overflow_equal_plain_updates(spark):
    """Made-up rows: intervals with more rows than features, one with half of them, and a step that overflows."""
    rng = np.random.default_rng(3)
    sizes = [400, 1, 7, 2, *[3] * 150]
    rows = [(k * 5, float(rng.normal() * 50), [float(v) for v in rng.normal(size=4) * 30]) for k, n in enumerate(sizes) for _ in range(n)]
    df = spark.createDataFrame(rows, "interval long, label double, features array<double>").repartition(7)
    got = {(r.interval, r.step_size): r for r in ol.interval_weights(df, [1e-5, 0.02, 5.0], n_features=4, chunks=9).collect()}
    assert len(got) == 3 * len(sizes)
    for step in (1e-5, 0.02, 5.0):
        w = np.zeros(4)
        for k, n in enumerate(sizes):
            x, y = np.array([r[2] for r in rows if r[0] == k * 5]), np.array([r[1] for r in rows if r[0] == k * 5])
            with np.errstate(all="ignore"):
                residuals = x @ w - y
                mse, w = np.mean(residuals * residuals), w - step * (x.T @ residuals) / n
            row = got[k * 5, step]
            assert row.rows == n
            if np.isfinite(mse):
                assert row.mse == pytest.approx(mse, rel=1e-8)
            else:
                assert not np.isfinite(row.mse)
            assert np.isnan(w).all() == np.isnan(row.weights).all()
    assert ol.interval_weights(df.limit(0), [0.1], n_features=4).count() == 0


def test_predictions_use_own_interval_weights(spark, sf_mid, scratch):
    preds = plans.online_predictions(spark, sf_mid, root=os.path.join(scratch, "p"))
    weights = plans.online_regression_weights(spark, sf_mid, root=os.path.join(scratch, "w"))
    rows = plans.parse_regression_feed(spark, sf_mid)
    joined = preds.join(rows.select("seq", "features"), "seq").join(weights, "batch_start").collect()
    assert len(joined) == rows.count()
    for r in joined:
        assert r.prediction == pytest.approx(float(np.dot(r.features, r.weights)), rel=1e-9, abs=1e-9)


def test_overflow_stays_nan_at_larger_scale(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.1")
    expected = _numpy_replay(d, [1.0])
    got = plans.online_model_comparison(spark, d, steps=(1.0,), root=os.path.join(scratch, "big")).collect()
    assert len(got) == len(expected)
    for r in got:
        k = int(r.batch_start.timestamp()) // 10
        _, mse, _ = expected[(k, 1.0)]
        if math.isnan(mse):
            assert r.mse is not None and math.isnan(r.mse)
        elif math.isinf(mse):
            assert r.mse == mse
        else:
            assert r.mse == pytest.approx(mse, rel=1e-9)


def test_live_batches_match_numpy_and_replay(spark, sf_mid, scratch):
    from souk.streaming.online import batch_step

    lines = spark.read.parquet(f"{sf_mid}/regression_feed.parquet").select("line", "seq")
    parts = [lines.filter(F.col("seq") % 3 == i).select("line") for i in range(3)]
    root = os.path.join(scratch, "live")
    step = batch_step(root, (0.01, 1.0))
    for i, part in enumerate(parts):
        step(part, i)
    step(parts[1], 1)  # a replayed batch rewrites its own output
    errors = {(r.batch, r.step_size): r for r in spark.read.parquet(os.path.join(root, "errors")).collect()}
    valid = [r for r in plans.parse_regression_feed(spark, sf_mid).select("seq", "label", "features").collect()]
    for s in (0.01, 1.0):
        w = np.zeros(100)
        for i in range(3):
            rows = [r for r in valid if r.seq % 3 == i]
            x = np.array([r.features for r in rows])
            y = np.array([r.label for r in rows])
            with np.errstate(all="ignore"):
                resid = x @ w - y
                mse = float(np.mean(resid * resid))
                w = w - s * (x.T @ resid) / len(y)
            got = errors[(i, s)]
            assert got.rows == len(rows)
            if math.isfinite(mse):
                assert got.mse == pytest.approx(mse, rel=1e-9)
