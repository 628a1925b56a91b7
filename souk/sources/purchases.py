"""Purchase lines: ``buyer,product,price`` with no header, quoting or time.

One parser serves files, tables and streams. A valid line splits on commas
into exactly three fields; each field is stripped of surrounding white space;
buyer and product must be non-empty and the price must be a plain decimal with
at most two fraction digits. Everything else is an invalid line, which is set
aside (with its ``seq`` when there is one) instead of failing the job, unless
``strict`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.text import is_money, split_all, strip_ws

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("buyer", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.DecimalType(28, 2)),
    ]
)

PRICE_TYPE = T.DecimalType(28, 2)

# Prices in result tables; one that does not fit ends the job with an error.
TABLE_PRICE_TYPE = T.DecimalType(12, 2)


def _split_fields(line: Column) -> list[Column]:
    fields = split_all(line, ",")
    return [
        F.size(fields).alias("_nf"),
        strip_ws(F.get(fields, 0)).alias("_b"),
        strip_ws(F.get(fields, 1)).alias("_p"),
        strip_ws(F.get(fields, 2)).alias("_t"),
    ]


def _valid(line: Column) -> Column:
    return (
        line.isNotNull()
        & (F.col("_nf") == 3)
        & (F.length("_b") > 0)
        & (F.length("_p") > 0)
        & F.coalesce(is_money(F.col("_t")), F.lit(False))
    )


def tag_purchase_lines(lines: DataFrame, line_col: str = "line", strict: bool = False) -> DataFrame:
    """Add ``valid``, ``buyer``, ``product`` and ``price`` columns to every line.

    The split and trim run once per line in their own projection (Spark does
    not merge projections that would repeat them), then validity, then the
    typed fields. With ``strict`` the job fails on the first invalid line
    instead.
    """
    line = F.col(line_col)
    staged = lines.select("*", *_split_fields(line))
    staged = staged.withColumn("valid", F.coalesce(_valid(line), F.lit(False)))
    if strict:
        failure = F.raise_error(F.concat(F.lit("invalid purchase line: "), F.coalesce(line, F.lit("<null>"))))
        staged = staged.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(failure))
    typed = staged.select(
        *lines.columns,
        "valid",
        F.when(F.col("valid"), F.col("_b")).alias("buyer"),
        F.when(F.col("valid"), F.col("_p")).alias("product"),
        F.when(F.col("valid"), _price(F.col("_t"))).alias("price"),
    )
    return typed


def _price(text: Column) -> Column:
    """The exact price; one with more digits than any sum could hold must not vanish from it silently."""
    price = text.try_cast(PRICE_TYPE)
    return F.when(price.isNull(), F.raise_error(F.concat(F.lit("price with too many digits: "), text))).otherwise(price)


def parse_purchases(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq", "received_at"), strict: bool = False) -> DataFrame:
    """Typed purchases from valid lines; invalid lines are dropped here.

    ``keep`` lists pass-through columns (those present are kept). With
    ``strict`` the job fails on the first invalid line instead.
    """
    tagged = tag_purchase_lines(lines, line_col, strict)
    passthrough = [c for c in keep if c in lines.columns]
    return tagged.filter("valid").select(*passthrough, "buyer", "product", "price")


def invalid_purchase_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The lines that do not parse, with their identifying columns."""
    tagged = tag_purchase_lines(lines, line_col)
    passthrough = [c for c in keep if c in lines.columns]
    return tagged.filter(~F.col("valid")).select(*passthrough, F.col(line_col).alias("line"))


def read_purchase_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless purchase text files as lines, tagged for validity.

    The lines are read whole (no CSV quoting, so a ``"`` is ordinary text)
    and split by the same parser as tables and streams, giving the declared
    ``buyer string, product string, price decimal(28,2)`` schema plus a
    ``valid`` flag and the raw ``line``.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return tag_purchase_lines(lines)


def format_purchase_line(buyer: Column, product: Column, price: Column) -> Column:
    """``buyer,product,price`` with the price in plain form with two decimals."""
    return F.concat_ws(",", buyer, product, price.cast(PRICE_TYPE).cast("string"))
