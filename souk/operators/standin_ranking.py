"""Exact rankings and ranking metrics under the stand-in (fixed) factors.

The stand-in factors give user ``u`` the vector
``((u mod 7)+1)/4, ((u mod 11)-5)/8, ((u mod 13)-6)/8`` and item ``i`` the
vector ``((i mod 17)+1)/8, ((i mod 19)-9)/8, ((i mod 23)-11)/8``. Scores are
dot products, exact multiples of 1/32, and rankings order items by score
descending, then item id ascending.

Scoring every item for every user would grow as users x items. Instead the
plans use the structure of the factors: a user's vector depends only on its
residues (mod 7, 11, 13), so there are at most 7*11*13 = 1001 distinct user
vectors, and an item's only on its residues (mod 17, 19, 23), at most
17*19*23 = 7429 distinct item vectors. Both bounds hold however large the
tables grow. Every ranking question is answered on the class-level score table
(at most 1001 x 7429 rows) and then joined back to users and items:

* top-k: per user class keep the item classes that can reach the first k
  places, expand them to their k smallest ids, rank, then join users to
  their class's list;
* rank of one item: items strictly ahead = the summed sizes of item classes
  with a higher score; ties are broken by counting, in each equal-score
  class, the ids below the item (class id lists are sorted arrays).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from souk.operators.ranking_metrics import average_precision

USER_KEYS = ["u7", "u11", "u13"]
ITEM_KEYS = ["i17", "i19", "i23"]


def user_class_columns(user_id: Column) -> list[Column]:
    return [(user_id % 7).alias("u7"), (user_id % 11).alias("u11"), (user_id % 13).alias("u13")]


def item_class_columns(item_id: Column) -> list[Column]:
    return [(item_id % 17).alias("i17"), (item_id % 19).alias("i19"), (item_id % 23).alias("i23")]


def standin_user_vector(user_id: Column) -> list[Column]:
    return [((user_id % 7) + 1) / 4.0, ((user_id % 11) - 5) / 8.0, ((user_id % 13) - 6) / 8.0]


def standin_item_vector(item_id: Column) -> list[Column]:
    return [((item_id % 17) + 1) / 8.0, ((item_id % 19) - 9) / 8.0, ((item_id % 23) - 11) / 8.0]


def standin_score(user_id: Column, item_id: Column) -> Column:
    """Dot product of the two stand-in vectors (exact in binary)."""
    u = standin_user_vector(user_id)
    v = standin_item_vector(item_id)
    return (u[0] * v[0] + u[1] * v[1] + u[2] * v[2]).cast("double")


def _class_score() -> Column:
    """Score of a (user class, item class) pair from the residue columns."""
    u = [(F.col("u7") + 1) / 4.0, (F.col("u11") - 5) / 8.0, (F.col("u13") - 6) / 8.0]
    v = [(F.col("i17") + 1) / 8.0, (F.col("i19") - 9) / 8.0, (F.col("i23") - 11) / 8.0]
    return (u[0] * v[0] + u[1] * v[1] + u[2] * v[2]).cast("double")


def item_classes(items: DataFrame) -> DataFrame:
    """Item classes: residues, size ``n`` and the sorted ids (at most 7429 rows)."""
    return (
        items.select("item_id").distinct()
        .select("item_id", *item_class_columns(F.col("item_id")))
        .groupBy(*ITEM_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("item_id")).alias("ids"))
    )


def user_classes(users: DataFrame) -> DataFrame:
    """Distinct user classes present (at most 1001 rows)."""
    return users.select(*user_class_columns(F.col("user_id"))).distinct()


def class_pairs(users: DataFrame, classes: DataFrame) -> DataFrame:
    """Score and size of every (user class, item class) pair, without the id lists.

    Both sides are bounded by constants (1001 and 7429 rows), so the product
    is at most 7.4 million narrow rows whatever the size of the tables; the
    item-class side is broadcast.
    """
    lean = classes.select(*ITEM_KEYS, "n")
    return user_classes(users).crossJoin(F.broadcast(lean)).withColumn("score", _class_score())


def ahead_by_score(pairs: DataFrame) -> DataFrame:
    """Per user class and score: items with that score (``tie_n``) and items strictly ahead (``ahead``).

    The window runs over one row per distinct score of a user class.
    """
    totals = pairs.groupBy(*USER_KEYS, "score").agg(F.sum("n").alias("tie_n"))
    before = Window.partitionBy(*USER_KEYS).orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("ahead", F.coalesce(F.sum("tie_n").over(before), F.lit(0)))


def class_top_k(pairs: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """Per user class: rank, item_id and score of the first k items."""
    reach = ahead_by_score(pairs).filter(F.col("ahead") < k).select(*USER_KEYS, "score")
    # At most 7429 classes with at most k ids each: a bounded broadcast.
    heads = classes.select(*ITEM_KEYS, F.slice("ids", 1, k).alias("head"))
    candidates = (
        pairs.join(reach, USER_KEYS + ["score"], "left_semi")
        .join(F.broadcast(heads), ITEM_KEYS)
        .select(*USER_KEYS, "score", F.explode("head").alias("item_id"))
    )
    order = Window.partitionBy(*USER_KEYS).orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(*USER_KEYS, F.col("rank").cast("int"), "item_id", "score")
    )


def _lists(users: DataFrame, items: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    distinct_users = users.select("user_id").distinct()
    classes = item_classes(items)
    lists = class_top_k(class_pairs(distinct_users, classes), classes, k)
    keyed = distinct_users.select("user_id", *user_class_columns(F.col("user_id")))
    return keyed, lists


def top_k_items(users: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """user_id, rank, item_id, score: each user's first k catalogue items."""
    keyed, lists = _lists(users, items, k)
    return keyed.join(lists, USER_KEYS).select("user_id", "rank", "item_id", "score")


def ranked_lists(users: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """user_id, ranked: each user's first k item ids as an array in rank order."""
    keyed, lists = _lists(users, items, k)
    arrays = (
        lists.groupBy(*USER_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("_r"))
        .select(*USER_KEYS, F.col("_r.item_id").alias("ranked"))
    )
    return keyed.join(arrays, USER_KEYS).select("user_id", "ranked")


def relevant_ranks(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Rank in the full ranking of every distinct rated item that is in the catalogue.

    Output: user_id, item_id, rank (1-based). Items absent from the catalogue
    never appear in a ranking and give no row. Rank = 1 + items with a higher
    score + items with the same score and a smaller id; the last term sums,
    over the item classes tied with the item, the ids below it in each
    class's sorted id list.
    """
    distinct_users = ratings.select("user_id").distinct()
    classes = item_classes(items)
    pairs = class_pairs(distinct_users, classes)
    ahead = ahead_by_score(pairs).select(*USER_KEYS, "score", "ahead")
    catalogue = items.select("item_id").distinct()
    rel = (
        ratings.select("user_id", "item_id").distinct()
        .join(catalogue, "item_id", "left_semi")
        .select("user_id", "item_id", *user_class_columns(F.col("user_id")), *item_class_columns(F.col("item_id")))
        .withColumn("score", _class_score())
        .drop(*ITEM_KEYS)
    )
    # The id lists together hold the whole catalogue, so Spark's size check
    # decides whether this side is broadcast.
    tie_classes = pairs.select(*USER_KEYS, "score", *ITEM_KEYS).join(classes.select(*ITEM_KEYS, "ids"), ITEM_KEYS)
    tied_ahead = F.sum(F.size(F.filter("ids", lambda x: x < F.col("item_id"))))
    return (
        rel.join(ahead, USER_KEYS + ["score"])
        .join(tie_classes, USER_KEYS + ["score"])
        .groupBy("user_id", "item_id", "ahead")
        .agg((F.first("ahead") + tied_ahead + 1).cast("bigint").alias("rank"))
        .select("user_id", "item_id", "rank")
    )


def ap_table(ratings: DataFrame, items: DataFrame, k: int | None) -> DataFrame:
    """Per user: average precision of the stand-in ranking (see ``ranking_metrics``)."""
    return average_precision(ratings, relevant_ranks(ratings, items), k)
