"""Rating-table operators: profiles, per-user lists, top-k and title lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def user_profile_report(users: DataFrame) -> DataFrame:
    """Row count and exact distinct counts of gender, occupation and ZIP (null counts as empty).

    One aggregate: Spark rewrites the three distinct counts into one Expand
    plus a two-phase aggregate, so the table is scanned once.
    """
    return users.agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_distinct(F.coalesce("gender", F.lit(""))).cast("bigint").alias("genders"),
        F.count_distinct(F.coalesce("occupation", F.lit(""))).cast("bigint").alias("occupations"),
        F.count_distinct(F.coalesce("zip", F.lit(""))).cast("bigint").alias("zips"),
    )


def user_ratings(ratings: DataFrame, user_ids) -> DataFrame:
    """All rating rows of the listed users with each user's row count.

    The id filter reaches the Parquet scan. The counts come from a grouped
    aggregate (partial counts per partition, so a very active user is not
    gathered into one task) with one row per listed user, joined back.
    """
    ids = sorted({int(u) for u in user_ids})
    rows = ratings.filter(F.col("user_id").isin(ids)).select("user_id", "item_id", "rating")
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_ratings"))
    # At most one row per listed user, so the broadcast is bounded by the id list.
    return rows.join(F.broadcast(counts), "user_id").select("user_id", "item_id", "rating", "n_ratings")


def items_per_user(ratings: DataFrame) -> DataFrame:
    """Each user's item ids, ascending with repeats, and their number."""
    return ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("items"),
        F.count(F.lit(1)).cast("bigint").alias("n_items"),
    ).select("user_id", "items", "n_items")


def top_rated(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Each user's first k rows by rating desc, item_id, rated_at.

    ``row_number() <= k`` next to its window lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a very active user sends at
    most k rows per input partition.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("item_id").asc(), F.col("rated_at").asc())
    return (
        ratings.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "item_id", "rating")
    )


def attach_titles(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Left-join one title per item id; unknown items get a null title.

    ``titles`` must hold one row per item id (see ``titles_from_table``), so
    the join never multiplies rating rows. The catalogue is small next to the
    ratings; Spark broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
    """
    return rows.join(titles, "item_id", "left")
