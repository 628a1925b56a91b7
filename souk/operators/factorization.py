"""Matrix factorization (explicit ALS) and rankings from fitted factors.

``pyspark.ml``'s ALS needs 32-bit ids, so the distinct users and items are
numbered from 0, and the real 64-bit ids are joined back on output. Everything
the jobs ask for is built from ALS's own outputs: factor tables, ``transform`` for pairs, and
``recommendForAllUsers`` / ``recommendForUserSubset`` for top-k lists (which
score users against items block by block and keep a bounded top-k per user).

The full ranking used by the ranking metrics needs, for every rated
(user, item) pair, the item's position among *all* items. Rather than
materialising users x items rows, user *blocks* are paired with item
*blocks* (each a bounded array of factors) and a vectorised pandas step
counts, per block pair, the items that score above each user's rated items.
Only one row per rated pair leaves that step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.session import checkpoint_root


@dataclass
class RatingFactors:
    """A fitted model with the numbers it knows users and items by."""

    model: ALSModel
    users: DataFrame  # user_id, user
    items: DataFrame  # item_id, item

    def user_factors(self) -> DataFrame:
        """user_id and features."""
        return self.users.join(self.model.userFactors.withColumnRenamed("id", "user"), "user").select("user_id", "features")

    def item_factors(self) -> DataFrame:
        """item_id and features."""
        return self.items.join(self.model.itemFactors.withColumnRenamed("id", "item"), "item").select("item_id", "features")


def number_ids(rows: DataFrame, id_col: str, number_col: str) -> DataFrame:
    """Each distinct non-null id (as bigint) with an int number from 0 on, in id order.

    The ids are cut into ranges that are numbered side by side; the sizes of
    the earlier ranges, one figure per range, give each range its start. The
    checkpoint fixes the ranges, so a rerun task gives the same numbers.
    """
    checkpoint_root(rows.sparkSession)
    ids = rows.select(F.col(id_col).cast("bigint").alias(id_col)).filter(F.col(id_col).isNotNull()).distinct()
    ranged = ids.repartitionByRange(id_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(id_col)) - 1
    return ranged.withColumn("_place", place).join(starts, "_range").select(id_col, (F.col("_start") + F.col("_place")).cast("int").alias(number_col)).checkpoint()


@dataclass
class NumberedRatings:
    """Ratings as a fit takes them, with the numbers of their users and items."""

    data: DataFrame  # user, item, rating
    users: DataFrame  # user_id, user
    items: DataFrame  # item_id, item


def number_ratings(ratings: DataFrame) -> NumberedRatings:
    """Number the users and items of (user_id, item_id, rating) for one fit or several."""
    users, items = number_ids(ratings, "user_id", "user"), number_ids(ratings, "item_id", "item")
    return NumberedRatings(ratings.join(users, "user_id").join(items, "item_id").select("user", "item", "rating"), users, items)


def fit_als(ratings: DataFrame | NumberedRatings, rank: int = 50, max_iter: int = 10, reg: float = 0.01, seed: int = 42,
            blocks: int | None = None) -> RatingFactors:
    """Explicit-feedback ALS on (user_id, item_id, rating); every row is an observation.

    ``blocks`` sets the number of user and item blocks; by default it follows
    the cluster's parallelism (at least ALS's usual 10), so each block's
    factor solve stays a task-sized piece of work as the cluster grows.
    """
    numbered = ratings if isinstance(ratings, NumberedRatings) else number_ratings(ratings)
    n_blocks = blocks or max(10, numbered.data.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item", ratingCol="rating",
        implicitPrefs=False, nonnegative=False, coldStartStrategy="drop", seed=seed,
        numUserBlocks=n_blocks, numItemBlocks=n_blocks,
    )
    return RatingFactors(als.fit(numbered.data), numbered.users, numbered.items)


def factor_table(factors: RatingFactors) -> DataFrame:
    """kind ('user' or 'item'), id (bigint) and features (array<float>)."""
    users = factors.user_factors().select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features")
    items = factors.item_factors().select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "features")
    return users.unionByName(items)


def squared_errors(factors: RatingFactors, ratings: DataFrame) -> DataFrame:
    """Each rating row with its prediction (rows of unknown users or items are dropped)."""
    known = ratings.select("user_id", "item_id", "rating").join(factors.users, "user_id").join(factors.items, "item_id")
    return factors.model.transform(known).select("user_id", "item_id", "rating", F.col("prediction").cast("double").alias("prediction"))


def predict_pairs(factors: RatingFactors, pairs: DataFrame) -> DataFrame:
    """user_id, item_id, prediction for pairs whose user and item are both known (others dropped)."""
    unrated = pairs.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("item_id").cast("bigint").alias("item_id"), F.lit(None).cast("double").alias("rating"))
    return squared_errors(factors, unrated).drop("rating")


def _explode_recs(factors: RatingFactors, recs: DataFrame) -> DataFrame:
    ranked = recs.select("user", F.posexplode("recommendations").alias("pos", "rec")).select("user", "pos", "rec.item", "rec.rating")
    return ranked.join(factors.users, "user").join(factors.items, "item").select(
        "user_id", (F.col("pos") + 1).cast("int").alias("rank"), "item_id", F.col("rating").cast("double").alias("score")
    )


def recommend_all(factors: RatingFactors, k: int = 10) -> DataFrame:
    """user_id, rank, item_id, score: every user's k best-scored items."""
    return _explode_recs(factors, factors.model.recommendForAllUsers(k))


def recommend_for(factors: RatingFactors, users: DataFrame, k: int = 10) -> DataFrame:
    """The same for the known ones among ``users``."""
    return _explode_recs(factors, factors.model.recommendForUserSubset(users.join(factors.users, "user_id").select("user"), k))


def holdout_errors(factors: RatingFactors | None, unseen: DataFrame, mean: float | None) -> DataFrame:
    """scored_rows, mse, rmse and baseline_rmse of ratings that the model was not fitted on.

    Rows count if the model knows both their user and their item. The baseline
    predicts ``mean`` every time. Without such rows, or without a model
    (None), the errors are null.
    """
    scored = unseen.select(F.col("rating").alias("prediction"), "rating").limit(0) if factors is None else squared_errors(factors, unseen)
    mse, plain = (F.avg(F.pow(F.col("rating") - guess, 2)) for guess in (F.col("prediction"), F.lit(mean).cast("double")))
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("scored_rows"), mse.alias("mse"), F.sqrt(mse).alias("rmse"), F.sqrt(plain).alias("baseline_rmse"))


def error_report(predictions: DataFrame) -> DataFrame:
    """n_pairs, mse, rmse, and the same two figures from ``RegressionEvaluator``."""
    own = predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"), F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse")
    ).collect()[0]
    evaluator = RegressionEvaluator(labelCol="rating", predictionCol="prediction")
    mse_check = evaluator.setMetricName("mse").evaluate(predictions)
    rmse_check = evaluator.setMetricName("rmse").evaluate(predictions)
    spark = predictions.sparkSession
    schema = "n_pairs bigint, mse double, rmse double, mse_check double, rmse_check double"
    mse = own["mse"]
    return spark.createDataFrame([(own["n_pairs"], mse, None if mse is None else float(np.sqrt(mse)), mse_check, rmse_check)], schema)


RANK_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()), T.StructField("ahead", T.LongType())])


def _scores(matrix: np.ndarray, vec: np.ndarray) -> np.ndarray:
    """Row-wise dot products summed the same way whatever the number of rows."""
    return (matrix * vec).sum(axis=1)


def _with_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The scores of each user's rated items in place of their factors."""
    for batch in batches:
        vectors = zip(batch.pop("rel_vecs"), batch["u"], strict=True)
        yield batch.assign(rel_scores=[_scores(np.vstack(rated).astype(np.float64), np.asarray(u, dtype=np.float64)) for rated, u in vectors])


def _ahead_exactly(ids: np.ndarray, scores: np.ndarray, rel_ids: np.ndarray, rel_scores: np.ndarray) -> np.ndarray:
    """How many items score higher than each rated item, or the same with a smaller id."""
    order = np.lexsort((ids, scores))
    sorted_scores, sorted_ids = scores[order], ids[order]
    lo = np.searchsorted(sorted_scores, rel_scores, side="left")
    hi = np.searchsorted(sorted_scores, rel_scores, side="right")
    ahead = len(sorted_scores) - hi
    for j in np.nonzero(hi > lo)[0]:
        ahead[j] += np.searchsorted(sorted_ids[lo[j]:hi[j]], rel_ids[j], side="left")
    return ahead


def _count_ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per (user block, item block) row: items of the block ahead of each user's rated items.

    A matrix product scores the items, up to rounding. Only where another item
    comes so close to a rated one that rounding could decide are the user's
    scores computed again in the exact order of summation.
    """
    for batch in batches:
        out_u, out_i, out_n = [], [], []
        for row in batch.itertuples(index=False):
            block_ids = np.asarray(row.block_ids, dtype=np.int64)
            block = np.vstack(row.block_vecs).astype(np.float64)
            longest, known_ids = np.sqrt((block * block).sum(axis=1).max()), np.sort(block_ids)
            for user in row.users:
                u = np.asarray(user["u"], dtype=np.float64)
                rel_ids = np.asarray(user["rel_ids"], dtype=np.int64)
                rel_scores = np.asarray(user["rel_scores"], dtype=np.float64)
                near = 1e-12 * longest * np.sqrt(u @ u)
                rough = np.sort(block @ u)
                hi = np.searchsorted(rough, rel_scores + near, side="right")
                lo = np.searchsorted(rough, rel_scores - near, side="left")
                own = known_ids[np.minimum(np.searchsorted(known_ids, rel_ids), len(known_ids) - 1)] == rel_ids
                ahead = len(rough) - hi
                if (hi - lo != own).any():
                    ahead = _ahead_exactly(block_ids, _scores(block, u), rel_ids, rel_scores)
                out_u.append(np.full(len(rel_ids), user["user_id"]))
                out_i.append(rel_ids)
                out_n.append(ahead)
        if out_u:
            yield pd.DataFrame({"user_id": np.concatenate(out_u), "item_id": np.concatenate(out_i), "ahead": np.concatenate(out_n)})


def full_ranks(factors: RatingFactors, relevant: DataFrame, item_block_size: int = 4096, user_block_size: int = 1024) -> DataFrame:
    """user_id, item_id, rank of each distinct rated pair in the user's ranking of all items.

    Items are ordered by score descending, then item id ascending. Users and
    items are both grouped into blocks (users with their rated items), and
    every user block meets every item block once: the rows are
    (user blocks x item blocks), each holding two bounded blocks, as in
    ALS's own blocked top-k. The per-block counts of items ahead are summed.
    """
    items = factors.item_factors()
    n_items = items.count()
    n_item_blocks = max(1, -(-n_items // item_block_size))
    item_blocks = items.groupBy(F.pmod("item_id", F.lit(n_item_blocks)).alias("item_block")).agg(
        F.collect_list("item_id").alias("block_ids"), F.collect_list("features").alias("block_vecs")
    )
    users = factors.user_factors().withColumnRenamed("features", "u")
    rel = relevant.select("user_id", "item_id").distinct().join(items, "item_id")
    per_user = rel.groupBy("user_id").agg(F.collect_list("item_id").alias("rel_ids"), F.collect_list("features").alias("rel_vecs"))
    with_rel = users.join(per_user, "user_id")
    n_users = with_rel.count()
    with_rel = with_rel.mapInPandas(_with_scores, "user_id long, u array<float>, rel_ids array<long>, rel_scores array<double>")
    n_user_blocks = max(1, -(-n_users // user_block_size))
    user_blocks = with_rel.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(n_user_blocks)).alias("user_block")).agg(
        F.collect_list(F.struct("user_id", "u", "rel_ids", "rel_scores")).alias("users")
    )
    paired = user_blocks.crossJoin(item_blocks)
    counted = paired.mapInPandas(_count_ahead, RANK_SCHEMA)
    return counted.groupBy("user_id", "item_id").agg((F.sum("ahead") + 1).cast("bigint").alias("rank"))
