"""Recommendation jobs with a freshly fitted factorization (rank 50, 10 iterations, regularization 0.01).

Ratings are the rows of ``movie_ratings`` with a non-null rating; repeats and
re-rated pairs are separate observations. Most reports score a model on its own
training data, as they intend; the holdout and tuning jobs score it on later ratings.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import factorization as fz
from souk.operators import ratings as rops
from souk.operators.ranking_metrics import average_precision, average_precisions
from souk.session import cut_lineage, work_dir
from souk.sources.movies import ratings_from_table, titles_from_table
from souk.sources.tables import read_table

DEFAULT_USERS = (789,)

# Ratings from this time on are kept from the models that they test.
HOLDOUT_CUT = "2025-01-01 00:00:00Z"

# Models that are fitted side by side: one computes while another waits for its last task.
FITS_AT_ONCE = 3


def _rated(spark: SparkSession, table_dir: str) -> DataFrame:
    return ratings_from_table(read_table(spark, table_dir, "movie_ratings"))


def _model(spark: SparkSession, table_dir: str, seed: int = 42):
    return fz.fit_als(_rated(spark, table_dir).select("user_id", "item_id", "rating"), seed=seed)


def train_als_factors(spark: SparkSession, table_dir: str) -> DataFrame:
    """kind, id, features of every rated user and item; the factors are saved as a table."""
    model = _model(spark, table_dir)
    path = work_dir(spark, "als_factors")
    fz.factor_table(model).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def predict_rating_pairs(spark: SparkSession, table_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    model = _model(spark, table_dir)
    if pairs is None:
        pairs = read_table(spark, table_dir, "movie_ratings").select("user_id", "item_id").distinct()
    return fz.predict_pairs(model, pairs)


def recommend_top_k(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    return fz.recommend_all(_model(spark, table_dir), k)


def movie_recommendation_report(spark: SparkSession, table_dir: str, user_ids=DEFAULT_USERS, k: int = 10) -> DataFrame:
    """For each listed user: best-rated titles ('rated') next to recommended titles ('recommended')."""
    ids = sorted({int(u) for u in user_ids})
    rated = _rated(spark, table_dir).filter(F.col("user_id").isin(ids))
    model = fz.fit_als(_rated(spark, table_dir).select("user_id", "item_id", "rating"))
    top = rops.top_rated(rated, k).select("user_id", F.lit("rated").alias("list"), "rank", "item_id", F.col("rating").alias("value"))
    users = rated.select("user_id").distinct()
    recs = fz.recommend_for(model, users, k).select("user_id", F.lit("recommended").alias("list"), "rank", "item_id", F.col("score").alias("value"))
    titles = titles_from_table(read_table(spark, table_dir, "movie_titles"))
    both = top.unionByName(recs)
    return rops.attach_titles(both, titles).select("user_id", "list", "rank", "item_id", "title", "value")


def recommendation_summary(spark: SparkSession, table_dir: str, user_ids=DEFAULT_USERS, k: int = 10) -> DataFrame:
    """Per listed user: rating count and AP@k of the recommended list against the rated items."""
    ids = sorted({int(u) for u in user_ids})
    rated = _rated(spark, table_dir).filter(F.col("user_id").isin(ids))
    model = _model(spark, table_dir)
    recs = fz.recommend_for(model, rated.select("user_id").distinct(), k)
    hits = recs.join(rated.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_semi")
    ap = average_precision(rated.select("user_id", "item_id"), hits.select("user_id", "item_id", "rank"), k)
    counts = rated.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_ratings"))
    return counts.join(ap, "user_id").select("user_id", "n_ratings", F.col("ap").alias("ap_at_k"))


def recommendation_error_report(spark: SparkSession, table_dir: str) -> DataFrame:
    rated = _rated(spark, table_dir)
    model = fz.fit_als(rated.select("user_id", "item_id", "rating"))
    return fz.error_report(fz.squared_errors(model, rated))


def recommendation_ranking_report(spark: SparkSession, table_dir: str, k: int = 2000) -> DataFrame:
    """users, MAP at k by the truncated rule and untruncated MAP over distinct relevant items."""
    rated = _rated(spark, table_dir).select("user_id", "item_id", "rating")
    model = fz.fit_als(rated)
    ranks = fz.full_ranks(model, rated)
    aps = average_precisions(rated.select("user_id", "item_id"), ranks, k)
    return aps.agg(
        F.count(F.lit(1)).cast("bigint").alias("users"), F.avg("ap_k").alias("map_at_2000"), F.avg("ap_full").alias("mean_average_precision")
    )


def _split(spark: SparkSession, table_dir: str, cut: str) -> tuple[DataFrame, DataFrame, int, float | None]:
    """Ratings before ``cut`` and those after, the number of the earlier ones and their mean."""
    rated = _rated(spark, table_dir)
    is_early = F.col("rated_at") < F.lit(cut).cast("timestamp")
    early, late = rated.filter(is_early), rated.filter(~is_early)
    n_early, mean = early.agg(F.count(F.lit(1)), F.avg("rating")).first()
    return early.select("user_id", "item_id", "rating"), late, n_early, mean


def recommendation_holdout_report(spark: SparkSession, table_dir: str, cut: str = HOLDOUT_CUT) -> DataFrame:
    """How well a model of the ratings before ``cut`` predicts the later ones, next to their plain mean.

    One row: train_rows, eval_rows, scored_rows (later ratings of known users
    and items), mse, rmse and baseline_rmse. The model learns how ratings
    differ from the mean; so little penalty on raw ratings leaves users with
    few of them far off.
    """
    early, late, n_early, mean = _split(spark, table_dir, cut)
    from_mean = F.col("rating") - F.lit(mean)
    model = fz.fit_als(early.withColumn("rating", from_mean)) if n_early else None
    errors = fz.holdout_errors(model, late.withColumn("rating", from_mean), 0.0)
    counts = late.agg(F.lit(n_early).cast("bigint").alias("train_rows"), F.count(F.lit(1)).cast("bigint").alias("eval_rows"))
    return counts.join(errors, F.lit(True)).select("train_rows", "eval_rows", "scored_rows", "mse", "rmse", "baseline_rmse")


def tune_recommendation_model(
    spark: SparkSession, table_dir: str, ranks=(10, 50), regularizations=(0.01, 0.1, 1.0), cut: str = HOLDOUT_CUT, model_dir: str | None = None
) -> DataFrame:
    """Errors on later ratings for each rank and regularization; the best model is refitted and saved.

    The smallest rmse is chosen, of equals the smaller rank, then the larger
    regularization. The chosen values are fitted again to all ratings, and the
    factors written to ``model_dir`` (a fresh folder by default), as
    :func:`train_als_factors` has them. Without earlier ratings there is
    nothing to compare: no rows, no model.
    """
    early, late, n_early, mean = _split(spark, table_dir, cut)
    schema = "rank int, regularization double, scored_rows bigint, rmse double, baseline_rmse double, chosen boolean"
    if not n_early:
        return spark.createDataFrame([], schema)
    numbered = fz.number_ratings(early)
    numbered.data = cut_lineage(numbered.data)

    def attempt(rank: int, regularization: float) -> tuple:
        errors = fz.holdout_errors(fz.fit_als(numbered, rank=rank, reg=regularization), late, mean).first()
        return int(rank), float(regularization), errors.scored_rows, errors.rmse, errors.baseline_rmse

    attempts = [inheritable_thread_target(spark)(partial(attempt, *chosen)) for chosen in product(ranks, regularizations)]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        tried = list(pool.map(lambda run: run(), attempts))
    best = min(tried, key=lambda row: (row[3] or 0.0, row[0], -row[1]))
    model = fz.fit_als(_rated(spark, table_dir).select("user_id", "item_id", "rating"), rank=best[0], reg=best[1])
    fz.factor_table(model).write.parquet(model_dir or work_dir(spark, "tuned_factors"))
    return spark.createDataFrame([(*row, row is best) for row in tried], schema)
