"""Topic decoding and the topic purchase report against SQL; UTF-8 edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from souk.plans import topics as plans
from souk.sources import topics as src
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.consume_topic_records, plans.CONSUME_TOPIC_RECORDS_SQL),
        (plans.kafka_purchase_report, plans.KAFKA_PURCHASE_REPORT_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), d, sql)


def test_decoding_edges(spark):
    rows = [
        ("t", 0, 1, b"k", b"ok,p,1.00"),
        ("t", 0, 1, b"k", b"ok,p,1.00"),  # redelivered copy
        ("t", 0, 2, None, b"caf\xc3\xa9"),
        ("t", 0, 3, b"k", None),
        ("t", 1, 3, b"\xff", b"v"),
        ("t", 1, 4, b"k", b"bad \xfe bytes"),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary").withColumn("record_time", F.current_timestamp())
    got = sorted((r.partition, r.offset, r.key_text, r.value_text) for r in src.decoded_records(df, "t").collect())
    assert got == [(0, 1, "k", "ok,p,1.00"), (0, 2, None, "café")]
    assert sorted((r.partition, r.offset) for r in src.undecodable_records(df, "t").collect()) == [(0, 3), (1, 3), (1, 4)]


def test_resume_counts_once(spark, sf_mid, scratch):
    root = os.path.join(scratch, "topic")
    first = plans.consume_topic_records(spark, sf_mid, root=root).count()
    assert plans.consume_topic_records(spark, sf_mid, root=root).count() == first


def test_streamed_records_equal_batch_records(spark, sf_mid, scratch):
    from souk.plans import purchases
    from souk.sources.tables import table_stream
    from souk.streaming.landing import read_landed, run_landing
    from souk.streaming.topics import purchase_record_stream

    root = os.path.join(scratch, "records")
    stream = table_stream(spark, sf_mid, "purchase_feed")
    run_landing(stream, {"records": lambda b, _id: purchase_record_stream(b)}, root, os.path.join(root, "_ck"))
    landed = read_landed(spark, root, "records")
    assert sorted(landed.collect()) == sorted(purchases.publish_purchases_to_topic(spark, sf_mid).collect())
