"""Purchase parsing and aggregates: golden rows, edge cases and SQL cross-checks."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk.operators import purchases as ops
from souk.plans import purchases as plans
from souk.sources.purchases import parse_purchases, tag_purchase_lines
from tests.compare import assert_same_rows


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "seq bigint, line string")


GOLDEN = [
    "Mara,lamp,4.20",
    "Mara,kettle,12.50",
    "Otis,lamp,4.20",
    "Ines,lamp,4.20",
    "Ines,kettle,99999999999999.50",  # made up: a price of many digits still counts
]


def test_golden_report(spark):
    row = ops.purchase_report(tag_purchase_lines(_lines(spark, GOLDEN))).collect()[0]
    assert (row.purchases, row.buyers, row.revenue, row.best_seller, row.best_count, row.invalid_lines) == (
        5, 3, Decimal("100000000000024.60"), "lamp", 3, 0,
    )


def test_odd_lines_are_set_aside(spark):
    odd = [
        " Ann , Arvo phone 2 , 19.03 ",  # padded: valid
        "9,99",  # two fields
        "Bob,Tavi,1.00,gift",  # four fields
        "",  # empty line
        ",Arvo,1.00",  # empty buyer
        "Cy,Arvo,12.00USD",  # not a number
        "Di,Arvo,-5.5",  # negative: valid
        "Ed,Arvo,1.234",  # three decimals
        "Fay,ARVO,3",  # case kept
        None,
    ]
    rows = parse_purchases(_lines(spark, odd)).orderBy("seq").collect()
    assert [(r.buyer, r.product, r.price) for r in rows] == [
        ("Ann", "Arvo phone 2", Decimal("19.03")),
        ("Di", "Arvo", Decimal("-5.50")),
        ("Fay", "ARVO", Decimal("3.00")),
    ]
    report = ops.purchase_report(tag_purchase_lines(_lines(spark, odd))).collect()[0]
    assert report.invalid_lines == 7
    assert report.best_seller == "ARVO"  # tie of one each: smallest in binary order


def test_empty_input_gives_zero_row(spark):
    empty = spark.createDataFrame([], "seq bigint, line string")
    row = ops.purchase_report(tag_purchase_lines(empty)).collect()
    assert [tuple(r) for r in row] == [(0, 0, Decimal("0.00"), None, 0, 0)]
    assert ops.best_sellers(tag_purchase_lines(empty), 3).count() == 0


def test_strict_mode_fails(spark):
    with pytest.raises(Exception):
        parse_purchases(_lines(spark, ["a,b,1.00", "bad"]), strict=True).collect()


def test_partition_independence(spark, sf_mid):
    feed = spark.read.parquet(f"{sf_mid}/purchase_feed.parquet")
    a = ops.purchase_report(tag_purchase_lines(feed)).collect()
    b = ops.purchase_report(tag_purchase_lines(feed.repartition(13))).collect()
    assert a == b


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.purchase_file_report, plans.PURCHASE_FILE_REPORT_SQL),
        (plans.read_purchases, plans.READ_PURCHASES_SQL),
        (plans.purchase_count, plans.PURCHASE_COUNT_SQL),
        (plans.distinct_buyers, plans.DISTINCT_BUYERS_SQL),
        (plans.total_revenue, plans.TOTAL_REVENUE_SQL),
        (plans.product_popularity, plans.PRODUCT_POPULARITY_SQL),
        (plans.best_seller, plans.BEST_SELLER_SQL),
        (plans.publish_purchases_to_topic, plans.PUBLISH_PURCHASES_SQL),
        (plans.purchase_quarantine, plans.PURCHASE_QUARANTINE_SQL),
    ],
)
def test_against_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_approx_buyers_within_bounds(spark, sf_mid):
    got = plans.approx_distinct_buyers_hourly(spark, sf_mid)
    exact = (
        plans.read_purchases(spark, sf_mid)
        .groupBy(F.window("received_at", "1 hour").start.alias("window_start"))
        .agg(F.count_distinct("buyer").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = got.join(exact, "window_start").collect()
    assert len(rows) == got.count() == exact.count()
    assert all(r.purchases == r.n for r in rows)
    errs = [abs(r.approx_buyers - r.exact) / r.exact for r in rows]
    assert max(errs) <= 0.25
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spend_percentiles_stay_within_the_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    spent = defaultdict(lambda: defaultdict(Decimal))
    for r in plans.read_purchases(spark, d).collect():
        spent[r.received_at.date()][r.buyer] += r.price
    rows = plans.buyer_spend_percentiles(spark, d).collect()
    assert len(rows) == 5 * len(spent) and {r.day for r in rows} == spent.keys()
    for r in rows:
        values = spent[r.day].values()
        assert r.buyers == len(values)
        assert sum(v <= r.spend for v in values) >= (r.percentile - 0.01) * len(values)
        assert sum(v >= r.spend for v in values) >= (1 - r.percentile - 0.01) * len(values)


def test_result_types_and_too_long_prices(spark, sf_small):
    assert dict(plans.read_purchases(spark, sf_small).dtypes)["price"] == "decimal(12,2)"
    assert dict(plans.total_revenue(spark, sf_small).dtypes)["revenue"] == "decimal(22,2)"
    line = spark.createDataFrame([("ann,pen," + "9" * 40,)], "line string")  # made up: no sum could hold this price
    with pytest.raises(Exception, match="too many digits"):
        tag_purchase_lines(line).collect()
