"""Batch movie jobs: profile, ratings and catalogue readers, per-user reports,
and ranking metrics under the stand-in factors.

The text readers for profiles, ratings and the catalogue live in
``souk.sources.movies``; the jobs here work on the stored tables. The
``*_SQL`` constants state results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import ratings as ops
from souk.operators import standin_ranking as standin
from souk.operators.item_similarity import similar_items
from souk.sources import movies as src
from souk.sources.tables import read_table

DEFAULT_USERS = (789,)


USER_PROFILE_REPORT_SQL = """
SELECT count(*) AS users,
       count(DISTINCT coalesce(gender, '')) AS genders,
       count(DISTINCT coalesce(occupation, '')) AS occupations,
       count(DISTINCT coalesce(zip, '')) AS zips
FROM movie_users
"""



USER_RATINGS_SQL = """
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, count(*) OVER (PARTITION BY user_id) AS n_ratings
FROM movie_ratings WHERE rating IS NOT NULL AND user_id IN (789)
"""

ITEMS_PER_USER_SQL = """
SELECT user_id, list(item_id ORDER BY item_id) AS items, count(*) AS n_items FROM movie_ratings GROUP BY user_id
"""

TOP_RATED_ITEMS_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, rating FROM (
  SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id ASC, rated_at ASC) AS rank
  FROM movie_ratings WHERE rating IS NOT NULL) WHERE rank <= 10
"""

ATTACH_TITLES_SQL = """
SELECT r.user_id, r.item_id, CAST(r.rating AS DOUBLE) AS rating, t.title
FROM movie_ratings r LEFT JOIN (SELECT item_id, max(title) AS title FROM movie_titles GROUP BY item_id) t USING (item_id)
WHERE r.rating IS NOT NULL
"""

# Stand-in factor score of user u and item i, in SQL.
_STANDIN_SCORE = """(((u % 7) + 1) / 4.0 * ((i % 17) + 1) / 8.0
  + ((u % 11) - 5) / 8.0 * ((i % 19) - 9) / 8.0
  + ((u % 13) - 6) / 8.0 * ((i % 23) - 11) / 8.0)"""

FACTOR_RATING_ERRORS_SQL = f"""
SELECT user_id, item_id, rating, prediction, (rating - prediction) * (rating - prediction) AS squared_error FROM (
  SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         {_STANDIN_SCORE.replace('u %', 'user_id %').replace('i %', 'item_id %')} AS prediction
  FROM movie_ratings WHERE rating IS NOT NULL)
"""

FACTOR_MSE_RMSE_SQL = f"""
SELECT count(*) AS n_pairs, avg(se) AS mse, sqrt(avg(se)) AS rmse FROM (
  SELECT (CAST(rating AS DOUBLE) - {_STANDIN_SCORE.replace('u %', 'user_id %').replace('i %', 'item_id %')}) ** 2 AS se
  FROM movie_ratings WHERE rating IS NOT NULL)
"""

_FULL_RANKING_SQL = f"""
WITH users AS (SELECT DISTINCT user_id AS u FROM movie_ratings),
items AS (SELECT DISTINCT item_id AS i FROM movie_titles),
ranking AS (
  SELECT u AS user_id, i AS item_id, {_STANDIN_SCORE} AS score,
         row_number() OVER (PARTITION BY u ORDER BY {_STANDIN_SCORE} DESC, i ASC) AS rank
  FROM users, items)
"""

FACTOR_ITEM_RANKING_SQL = _FULL_RANKING_SQL + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranking WHERE rank <= 10
"""

FACTOR_RANKINGS_WITH_RELEVANT_SQL = _FULL_RANKING_SQL + """
SELECT r.user_id, r.ranked, v.relevant FROM
  (SELECT user_id, list(item_id ORDER BY rank) AS ranked FROM ranking WHERE rank <= 10 GROUP BY user_id) r
  JOIN (SELECT user_id, list(item_id ORDER BY item_id) AS relevant FROM movie_ratings GROUP BY user_id) v USING (user_id)
"""

_AP_AT_K_SQL = _FULL_RANKING_SQL + """
, actual AS (SELECT user_id, count(*) AS n_rows FROM movie_ratings GROUP BY user_id),
hit AS (
  SELECT k.user_id, k.rank, row_number() OVER (PARTITION BY k.user_id ORDER BY k.rank) AS hits
  FROM ranking k WHERE k.rank <= {K}
    AND EXISTS (SELECT 1 FROM movie_ratings m WHERE m.user_id = k.user_id AND m.item_id = k.item_id)),
ap AS (
  SELECT a.user_id,
         CASE WHEN a.n_rows = 0 THEN 1.0
              ELSE coalesce((SELECT sum(h.hits / h.rank) FROM hit h WHERE h.user_id = a.user_id), 0) / least(a.n_rows, {K}) END AS ap
  FROM actual a)
"""

FACTOR_AP_AT_K_SQL = _AP_AT_K_SQL.replace("{K}", "10") + "SELECT user_id, ap FROM ap"

FACTOR_MAP_AT_K_SQL = _AP_AT_K_SQL.replace("{K}", "2000") + "SELECT count(*) AS users, avg(ap) AS map_at_k FROM ap"

FACTOR_MEAN_AVERAGE_PRECISION_SQL = _FULL_RANKING_SQL + """
, rel AS (SELECT DISTINCT user_id, item_id FROM movie_ratings),
hit AS (
  SELECT k.user_id, k.rank, row_number() OVER (PARTITION BY k.user_id ORDER BY k.rank) AS hits
  FROM ranking k JOIN rel USING (user_id, item_id)),
ap AS (
  SELECT r.user_id, coalesce((SELECT sum(h.hits / h.rank) FROM hit h WHERE h.user_id = r.user_id), 0) / r.nd AS ap
  FROM (SELECT user_id, count(*) AS nd FROM rel GROUP BY user_id) r)
SELECT count(*) AS users, avg(ap) AS map FROM ap
"""


SIMILAR_MOVIES_SQL = """
WITH latest AS (
  SELECT user_id, item_id, arg_max(rating, {'at': rated_at, 'r': rating}) AS rating
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
), norms AS (SELECT item_id, sum(rating * rating) AS squares FROM latest GROUP BY item_id)
, pairs AS (
  SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common_users, sum(a.rating * b.rating) AS product
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING count(*) >= 5
), scored AS (
  SELECT p.item_id, similar_item_id, common_users, round(product / sqrt(CAST(n.squares AS DOUBLE) * m.squares), 9) AS similarity
  FROM pairs p JOIN norms n ON n.item_id = p.item_id JOIN norms m ON m.item_id = similar_item_id
), ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS rank FROM scored)
, titles AS (SELECT item_id, max(title) AS title FROM movie_titles GROUP BY item_id)
SELECT r.item_id, CAST(rank AS INT) AS rank, similar_item_id, title, common_users, similarity
FROM ranked r LEFT JOIN titles t ON t.item_id = similar_item_id WHERE rank <= 10
"""


def _ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "movie_ratings")


def user_profile_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.user_profile_report(read_table(spark, table_dir, "movie_users"))


def user_ratings(spark: SparkSession, table_dir: str, user_ids=DEFAULT_USERS) -> DataFrame:
    return ops.user_ratings(src.ratings_from_table(_ratings(spark, table_dir)), user_ids)


def items_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.items_per_user(_ratings(spark, table_dir))


def top_rated_items(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    return ops.top_rated(src.ratings_from_table(_ratings(spark, table_dir)), k)


def attach_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    rated = src.ratings_from_table(_ratings(spark, table_dir)).select("user_id", "item_id", "rating")
    titles = src.titles_from_table(read_table(spark, table_dir, "movie_titles"))
    return ops.attach_titles(rated, titles).select("user_id", "item_id", "rating", "title")


def factor_rating_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    rated = src.ratings_from_table(_ratings(spark, table_dir))
    pred = standin.standin_score(F.col("user_id"), F.col("item_id"))
    return rated.select("user_id", "item_id", "rating", pred.alias("prediction")).withColumn(
        "squared_error", F.pow(F.col("rating") - F.col("prediction"), 2)
    )


def factor_mse_rmse(spark: SparkSession, table_dir: str) -> DataFrame:
    errors = factor_rating_errors(spark, table_dir)
    return errors.agg(F.count(F.lit(1)).cast("bigint").alias("n_pairs"), F.avg("squared_error").alias("mse")).withColumn(
        "rmse", F.sqrt("mse")
    )


def _catalogue(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "movie_titles").select("item_id")


def factor_item_ranking(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    return standin.top_k_items(_ratings(spark, table_dir).select("user_id"), _catalogue(spark, table_dir), k)


def factor_rankings_with_relevant(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    ratings = _ratings(spark, table_dir)
    ranked = standin.ranked_lists(ratings.select("user_id"), _catalogue(spark, table_dir), k)
    relevant = ops.items_per_user(ratings).select("user_id", F.col("items").alias("relevant"))
    return ranked.join(relevant, "user_id").select("user_id", "ranked", "relevant")


def factor_ap_at_k(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    return standin.ap_table(_ratings(spark, table_dir).select("user_id", "item_id"), _catalogue(spark, table_dir), k)


def factor_map_at_k(spark: SparkSession, table_dir: str, k: int = 2000) -> DataFrame:
    ap = standin.ap_table(_ratings(spark, table_dir).select("user_id", "item_id"), _catalogue(spark, table_dir), k)
    return ap.agg(F.count(F.lit(1)).cast("bigint").alias("users"), F.avg("ap").alias("map_at_k"))


def factor_mean_average_precision(spark: SparkSession, table_dir: str) -> DataFrame:
    ap = standin.ap_table(_ratings(spark, table_dir).select("user_id", "item_id"), _catalogue(spark, table_dir), None)
    return ap.agg(F.count(F.lit(1)).cast("bigint").alias("users"), F.avg("ap").alias("map"))


def similar_movies(spark: SparkSession, table_dir: str, k: int = 10, min_common: int = 5) -> DataFrame:
    """Each movie's ``k`` most alike movies by the users who rated both, with titles."""
    similar = similar_items(_ratings(spark, table_dir), k, min_common)
    titles = read_table(spark, table_dir, "movie_titles").groupBy(F.col("item_id").alias("similar_item_id")).agg(F.max("title").alias("title"))
    return similar.join(titles, "similar_item_id", "left").select("item_id", "rank", "similar_item_id", "title", "common_users", "similarity")
