"""Labeled-page features, naive Bayes, gradient descent and classifier reports."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from souk.operators import features as feat
from souk.plans import classify as plans
from souk.sources import pages
from tests.compare import assert_same_rows

SQL_CASES = [
    (plans.read_labeled_rows, plans.READ_LABELED_ROWS_SQL),
    (plans.clean_features, plans.CLEAN_FEATURES_SQL),
    (plans.clamp_features, plans.CLAMP_FEATURES_SQL),
    (plans.category_index, plans.CATEGORY_INDEX_SQL),
    (plans.one_hot_category, plans.ONE_HOT_CATEGORY_SQL),
    (plans.assemble_features, plans.ASSEMBLE_FEATURES_SQL),
    (plans.standardize_features, plans.STANDARDIZE_FEATURES_SQL),
    (plans.feature_summary, plans.FEATURE_SUMMARY_SQL),
    (plans.train_naive_bayes, plans.TRAIN_NAIVE_BAYES_SQL),
    (plans.predict_labels, plans.PREDICT_LABELS_SQL),
    (plans.accuracy, plans.ACCURACY_SQL),
    (plans.area_under_roc, plans.AREA_UNDER_ROC_SQL),
    (plans.area_under_pr, plans.AREA_UNDER_PR_SQL),
    (plans.category_bayes_report, plans.CATEGORY_BAYES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_against_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql, rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql", SQL_CASES[:9], ids=[c[0].__name__ for c in SQL_CASES[:9]])
def test_odd_against_sql(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, sql, rel=1e-7, abs_tol=1e-9)


def test_cleaning_golden(spark):
    # made-up line in the labeled-pages format
    line = "\t".join(['"u"', '"1"', '"{}"', '"news"', '"0.5"', '"?"', '"-1"', '"1"'])
    lines = spark.createDataFrame([(1, line), (2, "short\tline")], "line_no bigint, line string")
    tagged = pages.tag_labeled_lines(lines, n_fields=8)
    rows = {r.line_no: r for r in tagged.collect()}
    assert rows[1].valid and rows[1].category == "news" and rows[1].label == 1.0
    # the golden layout has 3 features starting at field 4; the 22-wide slice is tested on the tables
    assert rows[1].features[:3] == [0.5, 0.0, -1.0]
    assert not rows[2].valid and "fields" in rows[2].reason


def test_standardize_golden(spark):
    rows = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])], "line_no int, features array<double>")
    got = {r.line_no: r.features for r in feat.standardize(rows).collect()}
    assert got == {1: [-1.0, 0.0], 2: [0.0, 0.0], 3: [1.0, 0.0]}


def _train_rows(spark):
    data = [([1.0, 0.0], 1.0), ([2.0, 1.0], 1.0), ([0.0, 1.0], 0.0), ([0.0, 3.0], 0.0), ([3.0, 0.0], 1.0)]
    return spark.createDataFrame([(i, f, y) for i, (f, y) in enumerate(data)], "line_no int, features array<double>, label double")


def test_model_reports(spark, sf_mid):
    n_valid = plans.clean_features(spark, sf_mid).count()
    acc = {r.model: r for r in plans.classifier_accuracy_report(spark, sf_mid).collect()}
    assert set(acc) == {"logistic", "svm", "naive_bayes", "tree"}
    assert all(r.n == n_valid and 0 <= r.accuracy <= 1 for r in acc.values())
    nb_acc = plans.accuracy(spark, sf_mid).collect()[0]
    assert acc["naive_bayes"].accuracy == nb_acc.accuracy
    labels = plans.clean_features(spark, sf_mid).groupBy("label").count().collect()
    majority = max(r["count"] for r in labels) / n_valid
    assert acc["tree"].accuracy >= majority
    comp = {r.model: r for r in plans.classifier_comparison_report(spark, sf_mid).collect()}
    pr = plans.area_under_pr(spark, sf_mid).collect()[0]
    assert abs(comp["naive_bayes"].pr - pr.pr) < 1e-12 and abs(comp["naive_bayes"].roc - pr.roc) < 1e-12


def test_linear_models_improve_objective(spark, sf_mid):
    clean = plans.clean_features(spark, sf_mid)
    x = np.array([r.features for r in clean.collect()])
    y = np.array([r.label for r in clean.collect()])
    w = np.array([r.weight for r in plans.train_logistic(spark, sf_mid).orderBy("position").collect()])
    m = x @ w
    loss = np.mean(np.log1p(np.exp(-np.abs(m))) + np.maximum(m, 0) - y * m)
    assert len(w) == 22 and np.all(np.isfinite(w)) and loss <= math.log(2) + 1e-9
    ws = np.array([r.weight for r in plans.train_svm(spark, sf_mid).orderBy("position").collect()])
    s = 2 * y - 1
    obj = np.mean(np.maximum(0, 1 - s * (x @ ws))) + 0.005 * ws @ ws
    assert np.all(np.isfinite(ws)) and obj <= 1.0


def test_tree_and_sweeps(spark, sf_mid):
    tree = plans.train_tree(spark, sf_mid).collect()
    assert len({r.probability for r in tree}) <= 32
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in tree)
    for job, n in [
        (plans.sweep_iterations, 4),
        (plans.sweep_step_size, 5),
        (plans.sweep_regularization, 5),
        (plans.sweep_tree_depth, 7),
        (plans.sweep_smoothing, 5),
    ]:
        rows = job(spark, sf_mid).collect()
        assert len(rows) == n
        assert all(r.roc is None or 0 <= r.roc <= 1 for r in rows)
    fs = {r.feature_set for r in plans.feature_set_comparison(spark, sf_mid).collect()}
    assert fs == {"raw", "standardized", "standardized_with_category"}


def test_one_hot_sums_to_one(spark, sf_mid):
    rows = plans.one_hot_category(spark, sf_mid).select(F.aggregate("features", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert rows.filter(F.col("s") != 1.0).count() == 0


@pytest.mark.parametrize("width", [8, 29])
def test_number_of_features_follows_the_width(spark, width):
    line = "\t".join(["u", "1", "text", "news", *[str(k) for k in range(width - 5)], "1"])
    row = pages.clean_lines(spark.createDataFrame([(1, line)], "line_no long, line string"), width).first()
    assert (row.label, row.features) == (1.0, [float(k) for k in range(width - 5)])


def test_no_valid_line(spark, tmp_path):
    """A table without a usable line gives no standardized rows and an accuracy row without a value."""
    spark.createDataFrame([(1, "not a row")], "line_no long, line string").write.parquet(f"{tmp_path}/labeled_pages.parquet")
    assert plans.standardize_features(spark, str(tmp_path)).collect() == []
    row = plans.accuracy(spark, str(tmp_path)).collect()[0]
    assert (row.n, row.accuracy) == (0, None)


def _plain_areas(rows):
    """ROC area over all pairs, and the precision-recall area from the definition."""
    ones, zeros = [s for s, y in rows if y == 1], [s for s, y in rows if y == 0]
    if not ones or not zeros:
        return None, None
    roc = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))
    points = []
    for cut in sorted({s for s, _ in rows}, reverse=True):
        above = [y for s, y in rows if s >= cut]
        points.append((sum(above) / len(ones), sum(above) / len(above)))
    points.insert(0, (0.0, points[0][1]))
    return roc, sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in itertools.pairwise(points))
