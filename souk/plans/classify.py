"""Batch classification jobs over the labeled-pages table.

The lines are cleaned once per job (quotes removed, ``?`` as 0.0, invalid
lines set aside) and the cleaned rows are reused by every fit in the job.
Every model is fitted and scored on its own training rows, as the reports
intend. The ``*_SQL`` constants state exact results in plain SQL for the
tests.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import binary_metrics as bm
from souk.operators import classifiers as clf
from souk.operators import features as feat
from souk.operators import linear_gd as gd
from souk.operators import naive_bayes as nb
from souk.session import cut_lineage, work_dir
from souk.sources import pages
from souk.sources.tables import read_table

# Valid cleaned lines of labeled_pages, as SQL (DuckDB dialect).
CLEAN_ROWS_SQL = r"""
WITH split_lines AS (
  SELECT line_no, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f FROM labeled_pages
), tagged AS (
  SELECT line_no, f, (len(f) = 27
     AND len(list_filter(f[5:26], lambda x: NOT regexp_full_match(x, '(\?|-?[0-9]+(\.[0-9]+)?)'))) = 0
     AND f[27] IN ('0', '1')) AS valid
  FROM split_lines
), clean AS (
  SELECT line_no, f[4] AS category, CAST(f[27] AS DOUBLE) AS label,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features
  FROM tagged WHERE valid
), clamped AS (
  SELECT line_no, category, label, list_transform(features, lambda x: CASE WHEN x < 0 THEN 0.0 ELSE x END) AS features FROM clean
), cats AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx, count(*) AS n_lines FROM clean GROUP BY category
), onehot AS (
  SELECT c.line_no, c.label,
         list_transform(range((SELECT count(*) FROM cats)), lambda i: CASE WHEN i = k.idx THEN 1.0 ELSE 0.0 END) AS oh,
         c.features
  FROM clean c JOIN cats k USING (category)
)
"""

READ_LABELED_ROWS_SQL = """
SELECT line_no, string_split(line, chr(9)) AS fields, CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields FROM labeled_pages
"""

CLEAN_FEATURES_SQL = CLEAN_ROWS_SQL + "SELECT line_no, category, label, features FROM clean"

CLAMP_FEATURES_SQL = CLEAN_ROWS_SQL + "SELECT line_no, category, label, features FROM clamped"

CATEGORY_INDEX_SQL = CLEAN_ROWS_SQL + "SELECT category, idx AS index, n_lines FROM cats"

ONE_HOT_CATEGORY_SQL = CLEAN_ROWS_SQL + "SELECT line_no, label, oh AS features FROM onehot"

ASSEMBLE_FEATURES_SQL = CLEAN_ROWS_SQL + "SELECT line_no, label, list_concat(oh, features) AS features FROM onehot"

_STANDARDIZE_TAIL_SQL = """
, ex AS (SELECT line_no, label, unnest(features) AS x, generate_subscripts(features, 1) AS pos FROM base)
, st AS (SELECT pos, avg(x) AS m, stddev_samp(x) AS s FROM ex GROUP BY pos)
SELECT line_no, label,
       list(CASE WHEN st.s IS NULL OR st.s = 0 THEN 0.0 ELSE (ex.x - st.m) / st.s END ORDER BY ex.pos) AS features
FROM ex JOIN st USING (pos) GROUP BY line_no, label
"""

STANDARDIZE_FEATURES_SQL = CLEAN_ROWS_SQL + """
, base AS (SELECT line_no, label, list_concat(oh, features) AS features FROM onehot)
""" + _STANDARDIZE_TAIL_SQL

FEATURE_SUMMARY_SQL = CLEAN_ROWS_SQL + """
, exploded AS (SELECT unnest(features) AS x, generate_subscripts(features, 1) - 1 AS position FROM clean)
SELECT CAST(position AS INTEGER) AS position, avg(x) AS mean, min(x) AS min, max(x) AS max, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0) AS non_zeros
FROM exploded GROUP BY position
"""

_NB_MODEL_SQL = """
, nb_rows AS (SELECT label, features FROM {rows})
, nb_class AS (SELECT label, count(*) AS n_c FROM nb_rows GROUP BY label)
, nb_exploded AS (SELECT label, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS position FROM nb_rows)
, nb_sums AS (SELECT label, position, sum(x) AS s_cj FROM nb_exploded GROUP BY label, position)
, nb_tot AS (SELECT label, sum(s_cj) AS s_c, count(*) AS d FROM nb_sums GROUP BY label)
, nb_model AS (
  SELECT s.label, CAST(s.position AS INTEGER) AS position,
         (c.n_c + {lam}) / ((SELECT sum(n_c) FROM nb_class) + (SELECT count(*) FROM nb_class) * {lam}) AS prior,
         (s.s_cj + {lam}) / (t.s_c + t.d * {lam}) AS likelihood
  FROM nb_sums s JOIN nb_class c USING (label) JOIN nb_tot t USING (label))
"""


def _nb_predictions_sql(rows: str, lam: str = "1.0") -> str:
    return _NB_MODEL_SQL.format(rows=rows, lam=lam) + f"""
, nb_scores AS (
  SELECT r.line_no, r.label AS true_label, m.label AS cls,
         ln(any_value(m.prior)) + sum(e.x * ln(m.likelihood)) AS score
  FROM {rows} r
  JOIN (SELECT line_no, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS position FROM {rows}) e USING (line_no)
  JOIN nb_model m ON m.position = e.position
  GROUP BY r.line_no, r.label, m.label)
, nb_pred AS (
  SELECT line_no, true_label AS label, arg_max(cls, struct_pack(s := score, neg := -cls)) AS prediction
  FROM nb_scores GROUP BY line_no, true_label)
"""


TRAIN_NAIVE_BAYES_SQL = CLEAN_ROWS_SQL + _NB_MODEL_SQL.format(rows="clamped", lam="1.0") + "SELECT label, position, prior, likelihood FROM nb_model"

PREDICT_LABELS_SQL = CLEAN_ROWS_SQL + _nb_predictions_sql("clamped") + "SELECT line_no, label, prediction FROM nb_pred"

_CONFUSION_SQL = """
, cm AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM nb_pred)
, areas AS (
  SELECT n, tp, fp, fn, tn,
    CASE WHEN tp + fp = 0 OR fn + tn = 0 THEN 1.0 ELSE tp / (tp + fn) END AS r,
    CASE WHEN tp + fp = 0 OR fn + tn = 0 THEN 1.0 ELSE fp / (fp + tn) END AS fpr,
    CASE WHEN tp + fp = 0 OR fn + tn = 0 THEN (tp + fn) / n ELSE tp / (tp + fp) END AS p,
    (tp + fn) / n AS b,
    (tp + fn = 0 OR fp + tn = 0) AS one_class
  FROM cm)
"""

ACCURACY_SQL = CLEAN_ROWS_SQL + _nb_predictions_sql("clamped") + _CONFUSION_SQL + """
SELECT 'naive_bayes' AS model, n, tp + tn AS correct, CASE WHEN n = 0 THEN NULL ELSE (tp + tn) / n END AS accuracy FROM areas
"""

AREA_UNDER_ROC_SQL = CLEAN_ROWS_SQL + _nb_predictions_sql("clamped") + _CONFUSION_SQL + """
SELECT 'naive_bayes' AS model, CASE WHEN one_class THEN NULL ELSE (1 + r - fpr) / 2 END AS roc FROM areas
"""

AREA_UNDER_PR_SQL = CLEAN_ROWS_SQL + _nb_predictions_sql("clamped") + _CONFUSION_SQL + """
SELECT 'naive_bayes' AS model,
       CASE WHEN one_class THEN NULL ELSE r * (p + p) / 2 + (1 - r) * (p + b) / 2 END AS pr,
       CASE WHEN one_class THEN NULL ELSE (1 + r - fpr) / 2 END AS roc
FROM areas
"""

CATEGORY_BAYES_REPORT_SQL = CLEAN_ROWS_SQL + """
, oh_rows AS (SELECT line_no, label, oh AS features FROM onehot)
""" + _nb_predictions_sql("oh_rows") + _CONFUSION_SQL + """
SELECT 'naive_bayes_category' AS model, CASE WHEN n = 0 THEN NULL ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN one_class THEN NULL ELSE r * (p + p) / 2 + (1 - r) * (p + b) / 2 END AS pr,
       CASE WHEN one_class THEN NULL ELSE (1 + r - fpr) / 2 END AS roc
FROM areas
"""

SMOOTHING_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)
ITERATION_VALUES = (1, 5, 10, 50)
STEP_SIZE_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)
REGULARIZATION_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)
DEPTH_VALUES = (1, 2, 3, 4, 5, 10, 20)


def _lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "labeled_pages").select("line_no", "line")


def _clean(spark: SparkSession, table_dir: str) -> DataFrame:
    return pages.clean_lines(_lines(spark, table_dir))


def _clamped(spark: SparkSession, table_dir: str) -> DataFrame:
    return feat.clamp_negatives(_clean(spark, table_dir))


def _indexed(clean: DataFrame) -> tuple[DataFrame, int]:
    """Category index table and the number of categories (a model-sized scalar)."""
    index = feat.category_index(clean)
    return index, index.count()


def _assembled(clean: DataFrame) -> DataFrame:
    index, n_levels = _indexed(clean)
    with_oh = feat.one_hot(clean, index, n_levels)
    return with_oh.select("line_no", "label", F.concat("onehot", "features").alias("features"))


def _standardized(clean: DataFrame, with_category: bool) -> DataFrame:
    base = _assembled(clean) if with_category else clean.select("line_no", "label", "features")
    return feat.standardize(base)


def read_labeled_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return pages.raw_fields(_lines(spark, table_dir))


def clean_features(spark: SparkSession, table_dir: str) -> DataFrame:
    return _clean(spark, table_dir)


def rejected_labeled_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """line_no and reason of every line that clean_features sets aside."""
    return pages.rejected_lines(_lines(spark, table_dir))


def clamp_features(spark: SparkSession, table_dir: str) -> DataFrame:
    return _clamped(spark, table_dir)


def category_index(spark: SparkSession, table_dir: str) -> DataFrame:
    return feat.category_index(_clean(spark, table_dir))


def one_hot_category(spark: SparkSession, table_dir: str) -> DataFrame:
    clean = _clean(spark, table_dir)
    index, n_levels = _indexed(clean)
    return feat.one_hot(clean, index, n_levels).select("line_no", "label", F.col("onehot").alias("features"))


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    return _assembled(_clean(spark, table_dir))


def standardize_features(spark: SparkSession, table_dir: str, with_category: bool = True) -> DataFrame:
    return _standardized(_clean(spark, table_dir), with_category)


def feature_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return feat.feature_summary(_clean(spark, table_dir))


def _save(spark: SparkSession, name: str, model) -> str:
    path = work_dir(spark, name)
    model.write().overwrite().save(path)
    return path


def train_logistic(spark: SparkSession, table_dir: str) -> DataFrame:
    model = clf.fit_logistic(_clean(spark, table_dir))
    _save(spark, "logistic_model", model)
    return clf.weight_rows(spark, model.coefficients.toArray())


def train_svm(spark: SparkSession, table_dir: str) -> DataFrame:
    model = clf.fit_svm(_clean(spark, table_dir))
    _save(spark, "svm_model", model)
    return clf.weight_rows(spark, model.coefficients.toArray())


def train_naive_bayes(spark: SparkSession, table_dir: str, lam: float = 1.0) -> DataFrame:
    model = nb.fit(_clamped(spark, table_dir), lam)
    rows = model.rows(spark)
    path = work_dir(spark, "naive_bayes_model")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_tree(spark: SparkSession, table_dir: str, impurity: str = "entropy", max_depth: int = 5) -> DataFrame:
    clean = _clean(spark, table_dir)
    model = clf.fit_tree(clean, max_depth=max_depth, impurity=impurity)
    _save(spark, "tree_model", model)
    return clf.tree_predictions(model, clean).select("line_no", "label", "probability", "prediction")


def train_linear_gd(spark: SparkSession, table_dir: str, loss: str = "logistic", step: float = 1.0, steps: int = 10,
                    reg: float = 0.0, penalty: str = "l2", rows: DataFrame | None = None) -> DataFrame:
    data = rows if rows is not None else _clean(spark, table_dir)
    weights, steps_run = gd.fit(data, loss=loss, step=step, steps=steps, reg=reg, penalty=penalty)
    return clf.weight_rows(spark, weights, steps_run)


def _nb_predictions(rows: DataFrame, lam: float = 1.0) -> DataFrame:
    model = nb.fit(rows, lam)
    return rows.select("line_no", "label", model.predict_column().alias("prediction"))


def predict_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    return _nb_predictions(_clamped(spark, table_dir))


def accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    return bm.accuracy(_nb_single_row_counts(spark, table_dir), ["model"])


def _nb_single_row_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    preds = _nb_predictions(_clamped(spark, table_dir))
    return bm.confusion(preds).withColumn("model", F.lit("naive_bayes"))


def area_under_roc(spark: SparkSession, table_dir: str) -> DataFrame:
    return bm.areas(_nb_single_row_counts(spark, table_dir), ["model"]).select("model", "roc")


def area_under_pr(spark: SparkSession, table_dir: str, p0_is_one: bool = False) -> DataFrame:
    return bm.areas(_nb_single_row_counts(spark, table_dir), ["model"], p0_is_one).select("model", "pr", "roc")


# Independent model fits are submitted from this many threads at once, so
# their Spark jobs share the cluster instead of running one after another.
FIT_PARALLELISM = 4


def _fit_in_parallel(fits):
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        return list(pool.map(lambda f: f(), fits))


def _four_model_predictions(clean: DataFrame, rows: DataFrame) -> DataFrame:
    """Predictions and raw scores of four classifiers fitted on ``clean`` for ``rows``, tagged by model."""
    logistic, svm, tree = _fit_in_parallel([
        lambda: clf.fit_logistic(clean),
        lambda: clf.fit_svm(clean),
        lambda: clf.fit_tree(clean),
    ])
    bayes = nb.fit(feat.clamp_negatives(clean))
    by_bayes = feat.clamp_negatives(rows).select("label", bayes.predict_column().alias("prediction"), bayes.log_odds().alias("score"))
    linear = [(name, clf.linear_predictions(model, rows).withColumnRenamed("margin", "score")) for name, model in (("logistic", logistic), ("svm", svm))]
    parts = [*linear, ("naive_bayes", by_bayes), ("tree", clf.tree_predictions(tree, rows).withColumnRenamed("probability", "score"))]
    return reduce(DataFrame.unionByName, [part.select(F.lit(name).alias("model"), "label", "prediction", "score") for name, part in parts])


def _training_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    clean = cut_lineage(_clean(spark, table_dir))  # cleaned once for all fits
    return _four_model_predictions(clean, clean)


def classifier_comparison_report(spark: SparkSession, table_dir: str) -> DataFrame:
    counts = bm.confusion(_training_predictions(spark, table_dir), ["model"])
    return bm.areas(counts, ["model"]).select("model", "pr", "roc")


def classifier_accuracy_report(spark: SparkSession, table_dir: str) -> DataFrame:
    counts = bm.confusion(_training_predictions(spark, table_dir), ["model"])
    return bm.accuracy(counts, ["model"]).select("model", "n", "correct", "accuracy")


def classifier_holdout_report(spark: SparkSession, table_dir: str, every: int = 5) -> DataFrame:
    """Accuracy and areas under the curves of raw scores of the four classifiers, on lines they did not see.

    Lines whose number ``every`` divides are held out. Without such a line there
    is nothing to report.
    """
    clean = cut_lineage(_clean(spark, table_dir))
    held_out = F.col("line_no") % every == 0
    training, evaluation = clean.filter(~held_out), clean.filter(held_out)
    # A model that knows one label only scores all lines alike.
    scored = _four_model_predictions(training, evaluation).fillna(0.0, ["score"])
    counts = bm.accuracy(bm.confusion(scored, ["model"]), ["model"])
    report = counts.join(bm.score_areas(scored), "model")
    return report.select("model", F.lit(training.count()).alias("train_rows"), F.col("n").alias("eval_rows"), "accuracy", "roc", "pr")


def label_new_pages(spark: SparkSession, table_dir: str, every: int = 5, model_path: str | None = None) -> DataFrame:
    """Fit naive Bayes, store it under ``model_path``, load it again and label the pages it has not seen.

    Lines whose number ``every`` divides count as new: their label is not read.
    ``score`` is how much label 1 scores above label 0.
    """
    new = F.col("line_no") % every == 0
    path = model_path or work_dir(spark, "naive_bayes_model")
    nb.fit(_clamped(spark, table_dir).filter(~new)).save(spark, path)
    return label_pages(_lines(spark, table_dir).filter(new), path)


def label_pages(lines: DataFrame, model_path: str) -> DataFrame:
    """Label ``lines`` (``line_no``, ``line``) with a stored model; lines that do not parse are left out."""
    model = nb.load(lines.sparkSession, model_path)
    rows = feat.clamp_negatives(pages.clean_new_lines(lines))
    return rows.select("line_no", model.predict_column().alias("prediction"), model.log_odds().alias("score"))


def _gd_roc_rows(data: DataFrame, labels: list[tuple[str, float, list[float]]]) -> DataFrame:
    """ROC/PR of each (parameter, value, weights) candidate over ``data``, in one aggregate.

    The predictions of all candidates are computed in one pass and stacked,
    then counted per candidate.
    """
    cols = []
    for name, value, weights in labels:
        cols.append(F.struct(F.lit(name).alias("parameter"), F.lit(float(value)).alias("value"), gd.predict_sign(F.col("features"), weights).alias("prediction")))
    stacked = data.select("label", F.explode(F.array(*cols)).alias("c")).select("label", "c.parameter", "c.value", "c.prediction")
    counts = bm.confusion(stacked, ["parameter", "value"])
    return bm.areas(counts, ["parameter", "value"])


def feature_set_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC and PR areas of gradient-descent logistic regression on three feature sets.

    The raw, standardized and standardized-with-category vectors are columns
    of one DataFrame, so the three models advance together: one pass over the
    rows per gradient step, and one aggregate for all three confusion counts.
    """
    clean = _clean(spark, table_dir)
    index, n_levels = _indexed(clean)
    rows = feat.one_hot(clean, index, n_levels).select(
        "label",
        F.col("features").alias("raw"),
        F.col("features").alias("standardized"),
        F.concat("onehot", "features").alias("standardized_with_category"),
    )
    rows = feat.standardize(feat.standardize(rows, "standardized"), "standardized_with_category")
    names = ["raw", "standardized", "standardized_with_category"]
    runs = [gd.Run(loss="logistic", step=1.0, record_at=[10], col=name) for name in names]
    gd.fit_runs(rows, runs)
    cols = [
        F.struct(F.lit(name).alias("feature_set"), gd.predict_sign(F.col(name), run.snapshots[10][0]).alias("prediction"))
        for name, run in zip(names, runs)
    ]
    stacked = rows.select("label", F.explode(F.array(*cols)).alias("c")).select("c.feature_set", "label", "c.prediction")
    return bm.areas(bm.confusion(stacked, ["feature_set"]), ["feature_set"])


def category_bayes_report(spark: SparkSession, table_dir: str) -> DataFrame:
    oh = one_hot_category(spark, table_dir)
    counts = bm.confusion(_nb_predictions(oh)).withColumn("model", F.lit("naive_bayes_category"))
    return bm.full_report(counts, ["model"]).select("model", "accuracy", "pr", "roc")


def _sweep_gd(data: DataFrame, runs: list[gd.Run], parameter: str, values: list[float], snapshot_of) -> DataFrame:
    gd.fit_runs(data, runs)
    labels = [(parameter, v, snapshot_of(runs, i, v)) for i, v in enumerate(values)]
    return _gd_roc_rows(data, labels).select("parameter", "value", "roc")


def sweep_iterations(spark: SparkSession, table_dir: str, values=ITERATION_VALUES) -> DataFrame:
    data = _standardized(_clean(spark, table_dir), True).select("label", "features")
    run = gd.Run(loss="logistic", step=1.0, record_at=list(values))
    return _sweep_gd(data, [run], "iterations", list(values), lambda runs, i, v: runs[0].snapshots[int(v)][0])


def sweep_step_size(spark: SparkSession, table_dir: str, values=STEP_SIZE_VALUES, steps: int = 5) -> DataFrame:
    data = _standardized(_clean(spark, table_dir), True).select("label", "features")
    runs = [gd.Run(loss="logistic", step=float(v), record_at=[steps]) for v in values]
    return _sweep_gd(data, runs, "step_size", list(values), lambda runs, i, v: runs[i].snapshots[steps][0])


def sweep_regularization(spark: SparkSession, table_dir: str, values=REGULARIZATION_VALUES, steps: int = 5) -> DataFrame:
    data = _standardized(_clean(spark, table_dir), True).select("label", "features")
    runs = [gd.Run(loss="logistic", step=1.0, reg=float(v), penalty="l2", record_at=[steps]) for v in values]
    return _sweep_gd(data, runs, "reg_param", list(values), lambda runs, i, v: runs[i].snapshots[steps][0])


def sweep_tree_depth(spark: SparkSession, table_dir: str, values=DEPTH_VALUES) -> DataFrame:
    clean = _clean(spark, table_dir)
    models = _fit_in_parallel([(lambda d=int(depth): clf.fit_tree(clean, max_depth=d)) for depth in values])
    out = None
    for depth, model in zip(values, models):
        preds = clf.tree_predictions(model, clean).select(
            F.lit("max_depth").alias("parameter"), F.lit(float(depth)).alias("value"), "label", "prediction"
        )
        part = bm.areas(bm.confusion(preds, ["parameter", "value"]), ["parameter", "value"]).select("parameter", "value", "roc")
        out = part if out is None else out.unionByName(part)
    return out


def sweep_smoothing(spark: SparkSession, table_dir: str, values=SMOOTHING_VALUES) -> DataFrame:
    """Naive Bayes ROC area per smoothing value; the class statistics are computed once."""
    clamped = _clamped(spark, table_dir)
    stats, width = nb.collect_statistics(clamped)
    cols = []
    for lam in values:
        model = nb.fit_from_statistics(stats, float(lam), width)
        cols.append(F.struct(F.lit(float(lam)).alias("value"), model.predict_column().alias("prediction")))
    stacked = clamped.select("label", F.explode(F.array(*cols)).alias("c")).select(
        F.lit("smoothing").alias("parameter"), "c.value", "label", "c.prediction"
    )
    return bm.areas(bm.confusion(stacked, ["parameter", "value"]), ["parameter", "value"]).select("parameter", "value", "roc")

