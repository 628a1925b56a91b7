"""Average precision from item ranks.

Given the 1-based rank of each distinct relevant item in a user's ranking
(items absent from the ranking simply have no rank), per user:

* truncated rule, ``k`` given: AP@k = sum over ranks i <= k of
  hits(1..i) / i at each relevant rank, divided by min(len(actual), k),
  where len(actual) counts every row of the user, repeats included; 1.0 when
  the user has no rows;
* standard rule, ``k`` None: the untruncated average precision over the
  distinct relevant items, divided by their number; 0.0 when there are none.

The hit count at a relevant rank is a running count over the user's distinct
relevant items ordered by rank, so a window holds at most one row per
distinct item of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def average_precision(actual: DataFrame, ranks: DataFrame, k: int | None) -> DataFrame:
    """user_id, ap for every user of ``actual`` (user_id, item_id rows)."""
    per_user = actual.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("item_id").alias("n_distinct")
    )
    if k is not None:
        ranks = ranks.filter(F.col("rank") <= k)
    hits = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    sums = ranks.withColumn("hits", hits).groupBy("user_id").agg(F.sum(F.col("hits") / F.col("rank")).alias("s"))
    joined = per_user.join(sums, "user_id", "left")
    if k is not None:
        ap = F.when(F.col("n_rows") == 0, F.lit(1.0)).otherwise(F.coalesce(F.col("s"), F.lit(0.0)) / F.least(F.col("n_rows"), F.lit(k)))
    else:
        ap = F.when(F.col("n_distinct") == 0, F.lit(0.0)).otherwise(F.coalesce(F.col("s"), F.lit(0.0)) / F.col("n_distinct"))
    return joined.select("user_id", ap.cast("double").alias("ap"))


def average_precisions(actual: DataFrame, ranks: DataFrame, k: int) -> DataFrame:
    """user_id, ap_k (truncated rule at ``k``) and ap_full (standard rule) from one pass over the ranks.

    A hit count at a rank counts relevant items at or before that rank, so it
    is the same whether or not the list is cut at ``k``; both sums come from
    the same window.
    """
    per_user = actual.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("item_id").alias("n_distinct")
    )
    hits = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    term = F.col("hits") / F.col("rank")
    sums = ranks.withColumn("hits", hits).groupBy("user_id").agg(
        F.sum(F.when(F.col("rank") <= k, term)).alias("s_k"), F.sum(term).alias("s_full")
    )
    joined = per_user.join(sums, "user_id", "left")
    ap_k = F.when(F.col("n_rows") == 0, F.lit(1.0)).otherwise(F.coalesce(F.col("s_k"), F.lit(0.0)) / F.least(F.col("n_rows"), F.lit(k)))
    ap_full = F.when(F.col("n_distinct") == 0, F.lit(0.0)).otherwise(F.coalesce(F.col("s_full"), F.lit(0.0)) / F.col("n_distinct"))
    return joined.select("user_id", ap_k.cast("double").alias("ap_k"), ap_full.cast("double").alias("ap_full"))
