"""Labeled web-page rows: a headerless tab-separated file of any width.

A good line has 27 fields: url, url id, boilerplate, category, 22 numeric
features and a 0/1 label. Values may be wrapped in double quotes, and missing
numbers are ``?``. Cleaning removes every double quote from every field,
keeps ``?`` as a category and reads a ``?`` feature as 0.0. Lines of the wrong
width, with a non-numeric feature or with a label other than 0/1 are set
aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from souk.functions.text import split_all

N_FIELDS = 27
FIRST_FEATURE = 4
CATEGORY_FIELD = 3

# A feature value: ``?`` or a plain decimal number (optional minus, digits, optional fraction).
FEATURE_PATTERN = r"^(\?|-?[0-9]+(\.[0-9]+)?)$"


def raw_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """line_no, fields (split on every tab, kept exactly, trailing empties kept) and n_fields."""
    fields = split_all(F.col(line_col), "\t")
    return lines.select("line_no", fields.alias("fields"), F.size(fields).cast("int").alias("n_fields"))


def read_labeled_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of headerless text files with their 1-based line numbers.

    Lines are numbered in file-name order, then by position in the file,
    without moving all lines to one task: every file split (file name, block
    start) counts its lines, a window over the (few) splits turns the counts
    into offsets, and each split numbers its own lines from its offset.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_pos"))
    return lines.join(offsets, ["_file", "_block"]).select((F.col("_off") + local).cast("bigint").alias("line_no"), "line")


def _clean(field: Column) -> Column:
    return F.regexp_replace(field, '"', "")


def tag_labeled_lines(lines: DataFrame, n_fields: int = N_FIELDS, line_col: str = "line", labeled: bool = True) -> DataFrame:
    """line_no, category, label, features, valid and reason for every line.

    Without ``labeled`` the last field may hold anything, and the label is null.
    """
    fields = F.transform(split_all(F.col(line_col), "\t"), _clean)
    feats = F.slice(fields, FIRST_FEATURE + 1, n_fields - FIRST_FEATURE - 1)
    label_text = F.element_at(fields, -1)
    width_ok = F.size(fields) == n_fields
    feats_ok = F.forall(feats, lambda x: x.rlike(FEATURE_PATTERN))
    label_ok = label_text.isin("0", "1")
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("null line"))
        .when(~width_ok, F.concat(F.lit("expected "), F.lit(str(n_fields)), F.lit(" fields, found "), F.size(fields).cast("string")))
        .when(~feats_ok, F.lit("non-numeric feature"))
        .when(~label_ok & F.lit(labeled), F.lit("label is not 0 or 1"))
    )
    features = F.transform(feats, lambda x: F.when(x == "?", F.lit(0.0)).otherwise(x.try_cast("double")))
    valid = reason.isNull()
    return lines.select(
        "line_no",
        F.when(valid, F.get(fields, CATEGORY_FIELD)).alias("category"),
        F.when(valid & F.lit(labeled), label_text.try_cast("double")).alias("label"),
        F.when(valid, features).alias("features"),
        valid.alias("valid"),
        reason.alias("reason"),
    )


def clean_lines(lines: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """line_no, category, label, features of the valid lines."""
    return tag_labeled_lines(lines, n_fields).filter("valid").select("line_no", "category", "label", "features")


def clean_new_lines(lines: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """line_no, category and features of lines without a label, valid but for that."""
    return tag_labeled_lines(lines, n_fields, labeled=False).filter("valid").select("line_no", "category", "features")


def rejected_lines(lines: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """line_no and reason of the lines that are set aside."""
    return tag_labeled_lines(lines, n_fields).filter(~F.col("valid")).select("line_no", "reason")
