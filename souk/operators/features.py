"""Feature preparation on cleaned labeled rows (``features`` is ``array<double>``).

Row-wise steps (clamping, one-hot encoding, concatenation, scaling) are
array expressions that stay inside whole-stage code generation. Column
statistics are one distributed aggregate whose result is model-sized (one
value per feature position), so only those few numbers reach the driver.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def clamp_negatives(rows: DataFrame, col: str = "features") -> DataFrame:
    """Negative feature values become 0.0 (naive Bayes needs non-negative counts)."""
    return rows.withColumn(col, F.transform(col, lambda x: F.when(x < 0, F.lit(0.0)).otherwise(x)))


def category_index(rows: DataFrame) -> DataFrame:
    """category, index (0-based, binary order) and n_lines per distinct category.

    The numbering window runs over one row per category, after the
    aggregate, so its single partition holds only the category list.
    """
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    index = (F.row_number().over(Window.orderBy("category")) - 1).cast("int")
    return counts.select("category", index.alias("index"), "n_lines")


def one_hot(rows: DataFrame, index: DataFrame, n_levels: int, out_col: str = "onehot") -> DataFrame:
    """Add a 1-of-n vector (as ``array<double>``) for each row's category; no level is dropped."""
    if n_levels <= 0:
        return rows.withColumn(out_col, F.array().cast("array<double>"))
    levels = F.sequence(F.lit(0), F.lit(n_levels - 1))
    joined = rows.join(index.select("category", F.col("index").alias("_idx")), "category")
    vec = F.transform(levels, lambda i: F.when(i == F.col("_idx"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return joined.withColumn(out_col, vec).drop("_idx")


def column_moments(rows: DataFrame, col: str = "features") -> tuple[list[float], list[float], int]:
    """Mean and sample standard deviation of every position, and the row count.

    One ``Summarizer`` aggregate (partial per partition, merged in a tree);
    the result is two arrays as long as the feature vector.
    """
    summary = rows.groupBy(F.lit(1)).agg(Summarizer.metrics("mean", "variance", "count").summary(array_to_vector(col)).alias("s"))
    row = summary.select(
        vector_to_array("s.mean").alias("mean"), vector_to_array("s.variance").alias("variance"), F.col("s.count").alias("count")
    ).first()
    if row is None:  # no rows, so no group
        return [], [], 0
    means = [float(x) for x in row["mean"]]
    stds = [float(x) ** 0.5 if x > 0 else 0.0 for x in row["variance"]]
    return means, stds, int(row["count"])


def standardize(rows: DataFrame, col: str = "features") -> DataFrame:
    """(x - mean) / sample std per position; a constant position becomes 0.0."""
    means, stds, n = column_moments(rows, col)
    if n == 0:
        return rows
    mean_arr = F.array(*[F.lit(m) for m in means])
    std_arr = F.array(*[F.lit(s) for s in stds])
    centred = F.zip_with(F.col(col), mean_arr, lambda x, m: x - m)
    scaled = F.zip_with(centred, std_arr, lambda x, s: F.when(s == 0, F.lit(0.0)).otherwise(x / s))
    return rows.withColumn(col, scaled)


def feature_summary(rows: DataFrame, col: str = "features") -> DataFrame:
    """position, mean, min, max, sample variance (null below two rows) and non-zero count.

    One row per position: the arrays are exploded and aggregated by position,
    with map-side partial aggregation, so the shuffle carries one partial row
    per position and partition.
    """
    exploded = rows.select(F.posexplode(col).alias("position", "x"))
    return exploded.groupBy("position").agg(
        F.avg("x").alias("mean"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.var_samp("x").alias("variance"),
        F.count_if(F.col("x") != 0).cast("bigint").alias("non_zeros"),
    ).select(F.col("position").cast("int"), "mean", "min", "max", "variance", "non_zeros")
