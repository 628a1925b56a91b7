"""Online linear regression over the regression feed read as a stream.

The stream lands parsed rows (and a quarantine of invalid lines) exactly
once per micro-batch; the models are then updated interval by interval over the
landed rows (see ``souk.operators.online_linear``). Weights and errors are kept
per interval, so the same input gives the same weights again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators import online_linear as ol
from souk.session import work_dir
from souk.sources.regression import invalid_regression_lines, parse_regression_lines
from souk.sources.tables import read_table, table_stream
from souk.streaming.landing import read_landed, run_landing

WIDTH_SECONDS = 10

# Valid regression lines of regression_feed, as SQL (DuckDB dialect).
PARSE_REGRESSION_LINES_SQL = r"""
WITH s AS (SELECT seq, received_at, line, string_split(line, chr(9)) AS p FROM regression_feed),
t AS (SELECT seq, received_at, p, trim(p[1], ' ' || chr(9) || chr(10) || chr(13)) AS lt,
             list_transform(string_split(p[2], ','), lambda v: trim(v, ' ' || chr(9) || chr(10) || chr(13))) AS ft FROM s)
SELECT seq, received_at, CAST(lt AS DOUBLE) AS label, list_transform(ft, lambda v: CAST(v AS DOUBLE)) AS features
FROM t
WHERE len(p) = 2 AND regexp_full_match(lt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND len(ft) = 100 AND len(list_filter(ft, lambda v: NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
"""

ROW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)


def parse_regression_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    """seq, received_at, label and 100 features of every valid line."""
    return parse_regression_lines(read_table(spark, table_dir, "regression_feed"))


def land_regression_stream(spark: SparkSession, table_dir: str, root: str) -> DataFrame:
    """Stream the feed, landing parsed rows and invalid lines; returns the landed rows."""
    stream = table_stream(spark, table_dir, "regression_feed")
    outputs = {
        "rows": lambda b, _id: parse_regression_lines(b),
        "quarantine": lambda b, _id: invalid_regression_lines(b),
    }
    run_landing(stream, outputs, root, f"{root}/_checkpoint")
    return read_landed(spark, root, "rows", ROW_SCHEMA)


def parse_regression_lines_stream(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    root = root or work_dir(spark, "regression_rows")
    return land_regression_stream(spark, table_dir, root)


def _landed(spark: SparkSession, table_dir: str, root: str | None) -> DataFrame:
    rows = land_regression_stream(spark, table_dir, root or work_dir(spark, "online_regression"))
    return rows.withColumn("interval", ol.interval_column("received_at", WIDTH_SECONDS))


def _batch_start() -> Column:
    return ol.interval_start(F.col("interval"), WIDTH_SECONDS).alias("batch_start")


def online_regression_weights(spark: SparkSession, table_dir: str, step: float = 0.01, root: str | None = None) -> DataFrame:
    """batch_start, rows and the weights after each interval's update."""
    return ol.interval_weights(_landed(spark, table_dir, root), [step]).select(_batch_start(), "rows", "weights")


def online_predictions(spark: SparkSession, table_dir: str, step: float = 0.01, root: str | None = None) -> DataFrame:
    """seq, batch_start, label and the prediction with the weights updated by the row's own interval."""
    rows = _landed(spark, table_dir, root)
    return ol.score_rows(rows, ol.interval_weights(rows, [step])).select("seq", _batch_start(), "label", "prediction")


def online_model_comparison(spark: SparkSession, table_dir: str, steps: tuple[float, ...] = (0.01, 1.0), root: str | None = None) -> DataFrame:
    """Per interval and model: rows, MSE and RMSE of the weights from before the interval's update."""
    errors = ol.interval_weights(_landed(spark, table_dir, root), list(steps))
    return errors.select(_batch_start(), "step_size", "rows", "mse", F.sqrt("mse").alias("rmse"))
