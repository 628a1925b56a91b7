"""Live online linear regression: the streaming application.

Lines ``label<TAB>x1,...,x100`` arrive from a folder of text files or a
socket. Each micro-batch is one update: its valid rows are stamped with the
batch time, every model is scored with the weights stored for the previous
batch (errors before the update) and then moved by one gradient step; both
models advance in one distributed aggregate. Weights and errors are written
under the batch id, and batch ``n`` reads the weights of batch ``n - 1``, so
a batch replayed after a failure recomputes exactly the same output.

Run as ``python -m souk.streaming.online --source <folder | host:port>
--root <shared folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.operators.linear_gd import dot
from souk.session import has_files
from souk.sources.regression import N_FEATURES, invalid_regression_lines, parse_regression_lines
from souk.sources.tables import socket_lines

DEFAULT_STEPS = (0.01, 1.0)


def _previous_weights(spark: SparkSession, root: str, batch_id: int, steps, n_features: int) -> dict[float, list[float]]:
    """Weights stored by the newest batch before ``batch_id`` (zeros if none)."""
    weights = {float(s): [0.0] * n_features for s in steps}
    if not has_files(spark, f"{root}/weights"):
        return weights
    stored = spark.read.parquet(f"{root}/weights").filter(F.col("batch_id") < batch_id)
    latest = stored.groupBy("step_size").agg(F.max_by("weights", "batch_id").alias("w")).collect()
    for r in latest:
        weights[float(r["step_size"])] = [float(v) for v in r["w"]]
    return weights


def batch_step(root: str, steps=DEFAULT_STEPS, n_features: int = N_FEATURES):
    """The ``foreachBatch`` function: one scored update of every model per micro-batch."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamped = batch.withColumn("received_at", F.current_timestamp()).withColumn(
            "seq", F.monotonically_increasing_id() + F.lit(batch_id) * F.lit(1 << 40)
        )
        invalid_regression_lines(stamped, n_features).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        rows = parse_regression_lines(stamped, n_features).persist()
        try:
            prev = _previous_weights(spark, root, batch_id, steps, n_features)
            order = sorted(prev)
            resid = {s: dot(F.col("features"), prev[s]) - F.col("label") for s in order}
            grad = F.concat(*[F.transform("features", _times(resid[s])) for s in order])
            sq = F.array(*[resid[s] * resid[s] for s in order])
            summary = rows.agg(
                F.count(F.lit(1)).alias("n"),
                vector_to_array(Summarizer.mean(array_to_vector(grad))).alias("g"),
                vector_to_array(Summarizer.mean(array_to_vector(sq))).alias("mse"),
                F.max("received_at").alias("batch_time"),
            ).collect()[0]
            if not summary["n"]:
                return
            out = []
            for i, s in enumerate(order):
                g = summary["g"][i * n_features:(i + 1) * n_features]
                w = [wi - s * gi for wi, gi in zip(prev[s], g)]
                mse = float(summary["mse"][i])
                out.append((batch_id, summary["batch_time"], s, int(summary["n"]), mse, mse ** 0.5, w))
            schema = "batch bigint, batch_start timestamp, step_size double, rows bigint, mse double, rmse double, weights array<double>"
            result = spark.createDataFrame(out, schema)
            result.drop("weights").write.mode("overwrite").parquet(f"{root}/errors/batch_id={batch_id}")
            result.select("step_size", "weights").write.mode("overwrite").parquet(f"{root}/weights/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return step


def _times(factor):
    return lambda v: v * factor


def start(lines: DataFrame, root: str, steps=DEFAULT_STEPS, trigger: str = "10 seconds") -> StreamingQuery:
    """Start the application on a stream of ``line`` rows."""
    return (
        lines.select("line")
        .writeStream.foreachBatch(batch_step(root, steps))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(processingTime=trigger)
        .start()
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Online linear regression over a stream of label<TAB>features lines")
    parser.add_argument("--source", required=True, help="folder of text files, or host:port of a line socket")
    parser.add_argument("--root", required=True, help="shared folder for weights, errors, quarantine and the checkpoint")
    parser.add_argument("--trigger", default="10 seconds")
    parser.add_argument("--steps", default="0.01,1.0", help="comma-separated step sizes, one model each")
    args = parser.parse_args(argv)
    from souk.session import build_session

    spark = build_session("souk-online-regression")
    if ":" in args.source and not args.source.startswith("/"):
        host, port = args.source.rsplit(":", 1)
        lines = socket_lines(spark, host, int(port))
    else:
        lines = spark.readStream.text(args.source).withColumnRenamed("value", "line")
    steps = tuple(float(s) for s in args.steps.split(","))
    start(lines, args.root, steps, args.trigger).awaitTermination()


if __name__ == "__main__":
    main()
