"""Movie data as delimited text: user profiles, ratings and the catalogue.

The three files are headerless. Profiles are comma-separated by default
(the separator is a parameter), ratings tab-separated and the catalogue
pipe-separated; fields past the ones used are ignored. Rows whose key fields
do not parse are set aside rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.text import split_all

USER_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)


def write_delimited(df: DataFrame, path: str, sep: str, mode: str = "overwrite") -> None:
    """Write headerless delimited text; nulls and empty strings become empty fields."""
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_split_text(df: DataFrame, path: str, sep: str, mode: str = "overwrite") -> None:
    """Write rows as plain ``sep``-joined lines with no quoting (the ratings and catalogue formats)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)


def tag_user_rows(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """All profile rows with a ``valid`` flag; text is kept exactly, empty fields are null."""
    raw = (
        spark.read.schema(USER_TEXT_SCHEMA)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    user_id = F.col("user_id").try_cast("bigint")
    return raw.select(
        user_id.alias("user_id"),
        F.col("user_id").alias("user_id_text"),
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("gender", "occupation", "zip")],
        user_id.isNotNull().alias("valid"),
    )


def read_users(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """user_id, gender, occupation, zip of every row with an integer user_id (age is not read)."""
    return tag_user_rows(spark, path, sep).filter("valid").select("user_id", "gender", "occupation", "zip")


def tag_rating_lines(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Rating lines split into typed user, item and rating, with a ``valid`` flag."""
    fields = split_all(F.col("value"), sep)
    user_id = F.get(fields, 0).try_cast("bigint")
    item_id = F.get(fields, 1).try_cast("bigint")
    rating = F.get(fields, 2).try_cast("double")
    return spark.read.text(path).select(
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        rating.alias("rating"),
        F.col("value").alias("line"),
        (user_id.isNotNull() & item_id.isNotNull() & rating.isNotNull()).alias("valid"),
    )


def read_ratings(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """user_id, item_id, rating (double) of every line whose first three fields parse."""
    return tag_rating_lines(spark, path, sep).filter("valid").select("user_id", "item_id", "rating")


def read_titles(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """One row per item id: the greatest non-null title in binary order (null if none)."""
    fields = split_all(F.col("value"), sep)
    item_id = F.get(fields, 0).try_cast("bigint")
    title = F.get(fields, 1)
    rows = spark.read.text(path).select(item_id.alias("item_id"), F.when(title != "", title).alias("title"))
    return rows.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.max("title").alias("title"))


def ratings_from_table(movie_ratings: DataFrame) -> DataFrame:
    """Rated rows of the ratings table (null ratings are not observations)."""
    return movie_ratings.filter(F.col("rating").isNotNull()).select(
        "user_id", "item_id", F.col("rating").cast("double").alias("rating"), "rated_at"
    )


def titles_from_table(movie_titles: DataFrame) -> DataFrame:
    """One title per item id: the greatest non-null title in binary order."""
    return movie_titles.groupBy("item_id").agg(F.max("title").alias("title"))
