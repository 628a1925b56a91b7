"""Purchase aggregates: counts, distinct buyers, revenue and best sellers.

All of them work on tagged purchase lines (see ``souk.sources.purchases``):
invalid lines carry null buyer, product and price.

The one-row report is a single plan: one scan, a grouping-sets aggregate over
``(product)`` and ``(buyer)`` (map-side partial aggregation collapses hot keys
such as a placeholder buyer before the shuffle), then a tiny final aggregate
over the per-product and per-buyer rows. No cross join and no second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# Sums in reports; one that does not fit ends the job with an error.
REVENUE_TYPE = T.DecimalType(22, 2)

# Lowest two bits of grouping_id() over (*by, "product", "buyer"): a set that groups by product
# aggregates buyer away (bit 0 set); a set that groups by buyer sets bit 1.
_BY_PRODUCT = 1
_BY_BUYER = 2


def _best(n: Column, key: Column, keep: Column) -> Column:
    """Smallest ``(-n, key)`` among kept rows: the largest count, ties to the smallest key in binary order."""
    return F.min(F.when(keep, F.struct((-n).alias("neg_n"), key.alias("key"))))


def purchase_report(tagged: DataFrame, by: list[str] | None = None) -> DataFrame:
    """purchases, buyers, revenue, best_seller, best_count, invalid_lines.

    ``tagged`` has ``buyer``, ``product``, ``price`` (null for invalid lines).
    ``by`` optionally adds grouping columns (e.g. a time window); without it
    the result is exactly one row, also for empty input. Pre-aggregated rows
    are accepted too: when ``tagged`` has ``n`` and ``spend`` columns (rows
    already summed per buyer and product) those are summed instead of
    counting rows, so a report can be rebuilt from stored partial counts.
    """
    by = list(by or [])
    cols = by + ["product", "buyer"]
    weighted = "n" in tagged.columns and "spend" in tagged.columns
    n_col = F.col("n") if weighted else F.lit(1)
    spend_col = F.col("spend") if weighted else F.col("price")
    partial = (
        tagged.select(*by, "product", "buyer", n_col.alias("_n"), spend_col.alias("_spend"))
        .groupingSets([by + ["product"], by + ["buyer"]], *cols)
        .agg(
            F.sum("_n").alias("n"),
            F.sum("_spend").alias("spend"),
            F.grouping_id(*cols).alias("gid"),
        )
    )
    is_product_row = (F.col("gid") == _BY_PRODUCT) & F.col("product").isNotNull()
    is_invalid_row = (F.col("gid") == _BY_PRODUCT) & F.col("product").isNull()
    is_buyer_row = (F.col("gid") == _BY_BUYER) & F.col("buyer").isNotNull()
    aggs = [
        F.coalesce(F.sum(F.when(is_product_row, F.col("n"))), F.lit(0)).cast("bigint").alias("purchases"),
        F.count_if(is_buyer_row).cast("bigint").alias("buyers"),
        F.coalesce(F.sum(F.when(is_product_row, F.col("spend"))), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        _best(F.col("n"), F.col("product"), is_product_row).alias("_best"),
        F.coalesce(F.sum(F.when(is_invalid_row, F.col("n"))), F.lit(0)).cast("bigint").alias("invalid_lines"),
    ]
    grouped = partial.groupBy(*by).agg(*aggs) if by else partial.agg(*aggs)
    return grouped.select(
        *by,
        "purchases",
        "buyers",
        "revenue",
        F.col("_best.key").alias("best_seller"),
        F.coalesce(-F.col("_best.neg_n"), F.lit(0)).cast("bigint").alias("best_count"),
        "invalid_lines",
    )


def purchase_count(tagged: DataFrame) -> DataFrame:
    return tagged.agg(F.count_if(F.col("product").isNotNull()).cast("bigint").alias("purchases"))


def distinct_buyers(tagged: DataFrame) -> DataFrame:
    """Exact distinct count; Spark plans it as a two-phase aggregate keyed by buyer."""
    return tagged.agg(F.count_distinct("buyer").cast("bigint").alias("buyers"))


def total_revenue(tagged: DataFrame) -> DataFrame:
    """Exact decimal sum, so the result does not depend on row order or partitioning."""
    return tagged.agg(F.coalesce(F.sum("price"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"))


def product_popularity(tagged: DataFrame) -> DataFrame:
    return (
        tagged.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).cast("bigint").alias("purchases"))
    )


def best_sellers(tagged: DataFrame, k: int = 1) -> DataFrame:
    """The first ``k`` products by count descending, then product ascending.

    A global ``orderBy(...).limit(k)`` becomes ``TakeOrderedAndProject``: each
    partition keeps its own top k, so only k rows per partition move.
    """
    popularity = product_popularity(tagged)
    top = popularity.orderBy(F.col("purchases").desc(), F.col("product").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("purchases").desc(), F.col("product").asc())))
    return ranked.select(F.col("rank").cast("int"), "product", "purchases")


def buyer_totals(purchases: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per buyer (and optional extra keys): purchase count and exact spend."""
    by = list(by or [])
    return purchases.groupBy("buyer", *by).agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases"),
        F.sum("price").cast(REVENUE_TYPE).alias("spend"),
    )


def approx_distinct_buyers_by_window(purchases: DataFrame, time_col: str = "received_at", duration: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Exact purchase counts and HyperLogLog++ distinct-buyer estimates per window.

    The sketch keeps a fixed number of registers per window, so memory does
    not grow with the number of buyers. ``rsd`` 0.01 keeps the estimate
    within a few percent; small windows are counted exactly by the sketch's
    sparse form.
    """
    w = F.window(F.col(time_col), duration)
    return (
        purchases.groupBy(w.alias("w"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("purchases"),
            F.approx_count_distinct("buyer", rsd).cast("bigint").alias("approx_buyers"),
        )
        .select(F.col("w.start").alias("window_start"), "purchases", "approx_buyers")
    )


def buyer_spend_percentiles(purchases: DataFrame, percentiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99), rank_error: float = 0.001) -> DataFrame:
    """Per UTC day of ``received_at`` and percentile: distinct buyers and about what such a buyer spent.

    Spend per buyer is exact. Its percentiles come from sketches of bounded size
    that tasks merge; the rank of an estimate is off by ``rank_error`` of the
    buyers at most.
    """
    wanted = sorted(percentiles)
    spent = purchases.groupBy(F.to_date("received_at").alias("day"), "buyer").agg(F.sum("price").cast(REVENUE_TYPE).alias("spend"))
    estimates = F.percentile_approx("spend", wanted, int(1 / rank_error)).alias("estimates")
    days = spent.groupBy("day").agg(F.count("*").alias("buyers"), estimates)
    rows = days.select("day", "buyers", F.posexplode("estimates").alias("place", "spend"))
    percentile = F.get(F.array(*[F.lit(float(p)) for p in wanted]), F.col("place"))
    return rows.select("day", percentile.alias("percentile"), "buyers", "spend")
