"""File readers: purchase text and labeled TSV lines with their line numbers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from souk.operators import purchases as ops
from souk.plans import classify
from souk.sources import pages
from souk.sources.purchases import read_purchase_text, tag_purchase_lines
from tests.compare import assert_same_rows


def test_purchase_text_round_trip(spark, sf_mid, scratch):
    feed = spark.read.parquet(f"{sf_mid}/purchase_feed.parquet").orderBy("seq")
    path = os.path.join(scratch, "purchases_txt")
    feed.select(F.coalesce("line", F.lit("")).alias("value")).coalesce(3).write.text(path)
    from_text = ops.purchase_report(read_purchase_text(spark, path)).collect()
    from_table = ops.purchase_report(tag_purchase_lines(feed)).collect()
    assert from_text == from_table


def test_labeled_text_line_numbers(spark, sf_mid, scratch):
    table = spark.read.parquet(f"{sf_mid}/labeled_pages.parquet")
    path = os.path.join(scratch, "pages_txt")
    table.orderBy("line_no").select(F.col("line").alias("value")).coalesce(1).write.text(path)
    read = pages.read_labeled_text(spark, path)
    first = table.agg(F.min("line_no")).collect()[0][0]
    shifted = read.select((F.col("line_no") + first - 1).alias("line_no"), "line")
    assert sorted(shifted.collect()) == sorted(table.select("line_no", "line").collect())
    assert_same_rows(pages.raw_fields(shifted), sf_mid, classify.READ_LABELED_ROWS_SQL)


def test_line_numbers_across_splits(spark, scratch):
    # made-up lines spread over several files and splits
    lines = [f"line {i}" for i in range(1, 501)]
    path = os.path.join(scratch, "multi")
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 1
        read = pages.read_labeled_text(spark, path)
        got = sorted((r.line_no, r.line) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, f"line {i}") for i in range(1, 501)]


def test_line_numbers_follow_file_names(spark, scratch):
    # made-up lines in three files of different sizes
    path = os.path.join(scratch, "files")
    os.makedirs(path)
    sizes = {"a.txt": 3, "b.txt": 40, "c.txt": 7}
    expected = []
    for name, n in sorted(sizes.items()):
        with open(os.path.join(path, name), "w") as fh:
            for i in range(n):
                fh.write(f"{name}:{i}\n")
                expected.append(f"{name}:{i}")
    got = [r.line for r in pages.read_labeled_text(spark, path).orderBy("line_no").collect()]
    assert got == expected
    assert [r.line_no for r in pages.read_labeled_text(spark, path).orderBy("line_no").collect()] == list(range(1, len(expected) + 1))
