"""Online linear regression updated once per time interval, computed in parallel.

Rows are grouped into intervals ``[k * width, (k + 1) * width)`` of their
arrival stamp; intervals apply in time order and empty ones are skipped.
Each model starts from zeros (no intercept) and, per interval with rows X, y:

    before = mean((X w - y) ** 2)            (error of the previous weights)
    w      = w - step * mean((X w - y) * x)  (one gradient step)

Every row is then scored with the weights after its own interval's update.

Both formulas need only the triangular factor of an interval's rows (X | y),
which has one row more than there are features at most. Each task reduces its
own rows to such factors first, so an interval of any size stays small.

One update is a linear map of the weights, and so are many updates in a row.
The intervals are cut into chunks of consecutive ones. All chunks work out
their combined map side by side; these few maps give the weights that enter
each chunk, and with them all chunks run their updates side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.session import cut_lineage

# Chunks of intervals at most; the driver holds one map of n * (n + 1) numbers per chunk and model.
CHUNKS = 200

# From here on a combined map may overflow earlier than single updates do.
SAFE = 1e250

WEIGHTS_SCHEMA = "interval long, step_size double, rows long, mse double, weights array<double>"


def interval_column(ts_col: str, width_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / (width_seconds * 1_000_000)).cast("bigint")


def interval_start(interval: Column, width_seconds: int) -> Column:
    return F.timestamp_micros(interval * (width_seconds * 1_000_000))


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _reduced(vectors: np.ndarray) -> np.ndarray:
    """Rows with the same products as ``vectors``, one more than there are features at most."""
    return np.linalg.qr(vectors, mode="r") if len(vectors) > vectors.shape[1] else vectors


def _factors(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reduce the rows of each interval that a task sees; ``rows`` counts what the vectors stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            intervals, counts = batch.column("interval").to_numpy(), batch.column("rows").to_numpy()
            order = np.argsort(intervals, kind="stable")
            vectors = _vectors(batch.column("vector"), width)[order]
            names, starts = np.unique(intervals[order], return_index=True)
            kept = [_reduced(part) for part in np.split(vectors, starts[1:])]
            sizes = np.array([len(part) for part in kept])
            rows = np.zeros(sizes.sum(), np.int64)
            rows[np.cumsum(sizes) - sizes] = np.add.reduceat(counts[order], starts)
            flat = np.concatenate(kept)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * width, pa.int32()), pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, sizes)), pa.array(rows), lists], ["interval", "rows", "vector"])

    return run


def _intervals(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Interval, row count and factor, from vectors sorted by interval."""
    current, count, parts = None, 0, []
    for batch in batches:
        if not batch.num_rows:
            continue
        intervals, counts, vectors = batch.column("interval").to_numpy(), batch.column("rows").to_numpy(), _vectors(batch.column("vector"), width)
        edges = [0, *(np.flatnonzero(np.diff(intervals)) + 1).tolist(), len(intervals)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if current is not None and intervals[start] != current:
                yield current, count, np.concatenate(parts)
                count, parts = 0, []
            current = int(intervals[start])
            count += int(counts[start:end].sum())
            parts = [_reduced(np.concatenate([*parts, vectors[start:end]]))]
    if current is not None:
        yield current, count, parts[0]


def _combined_maps(steps: list[float], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The map of all updates of a chunk, per model: weights with a one behind them go in, weights come out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = {step: np.eye(width - 1, width) for step in steps}
        with np.errstate(all="ignore"):
            for _, count, rows in _intervals(batches, width):
                for step in steps:
                    residuals = rows[:, :-1] @ maps[step]
                    residuals[:, -1] -= rows[:, -1]
                    maps[step] -= step / count * (rows[:, :-1].T @ residuals)
        chunk = TaskContext.get().partitionId()
        packed = [m.tobytes() for m in maps.values()]
        yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(steps)), pa.array(steps), pa.array(packed)], ["chunk", "step_size", "map"])

    return run


def _updates(starts: dict[int, dict[float, np.ndarray]], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run the updates of the chunks named in ``starts`` from the weights given there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId()
        if chunk not in starts:
            return
        weights, out = dict(starts[chunk]), []
        for interval, count, rows in _intervals(batches, width):
            with np.errstate(all="ignore"):
                for step, w in weights.items():
                    residuals = rows[:, :-1] @ w - rows[:, -1]
                    weights[step] = w - step * (rows[:, :-1].T @ residuals) / count
                    out.append((interval, step, count, float(residuals @ residuals / count), weights[step]))
            if len(out) > 5000:
                yield _weight_rows(out)
                out = []
        if out:
            yield _weight_rows(out)

    return run


def _weight_rows(rows: list[tuple]) -> pa.RecordBatch:
    *numbers, weights = zip(*rows, strict=True)
    flat = np.concatenate(weights)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * (len(flat) // len(rows)), pa.int32()), pa.array(flat))
    return pa.RecordBatch.from_arrays([*map(pa.array, numbers), lists], ["interval", "step_size", "rows", "mse", "weights"])


def interval_weights(rows: DataFrame, step_sizes: list[float], n_features: int = 100, chunks: int | None = None) -> DataFrame:
    """Per interval and step size: ``rows``, ``mse`` before the update and ``weights`` after it.

    ``rows`` has ``interval``, ``label`` and ``features``. Values that overflow
    stay infinite or NaN, as in one update after the other. Without rows the
    result is empty. ``chunks`` follows the cluster's cores and changes nothing
    but the speed.
    """
    chunks = chunks or min(CHUNKS, 2 * rows.sparkSession.sparkContext.defaultParallelism)
    steps, width = [float(s) for s in dict.fromkeys(step_sizes)], n_features + 1
    vectors = rows.select("interval", F.lit(1).cast("long").alias("rows"), F.concat("features", F.array("label")).alias("vector"))
    factors = vectors.mapInArrow(_factors(width), "interval long, rows long, vector array<double>")
    factors = cut_lineage(factors.repartitionByRange(chunks, "interval").sortWithinPartitions("interval"))

    maps = factors.mapInArrow(_combined_maps(steps, width), "chunk long, step_size double, map binary").collect()
    starts: dict[int, dict[float, np.ndarray]] = {}
    current = {step: np.zeros(n_features) for step in steps}
    for chunk in sorted({m.chunk for m in maps}):
        starts[chunk] = dict(current)
        for m in maps:
            if m.chunk == chunk:
                with np.errstate(all="ignore"):
                    current[m.step_size] = np.frombuffer(m.map).reshape(n_features, width) @ np.append(current[m.step_size], 1)
        unsure = [s for s in steps if not (np.abs(current[s]) < SAFE).all() and not np.isnan(starts[chunk][s]).all()]
        if unsure:  # near an overflow, only the single updates tell where it happens
            replayed = factors.mapInArrow(_updates({chunk: {s: starts[chunk][s] for s in unsure}}, width), WEIGHTS_SCHEMA)
            current |= {r.step_size: np.array(r.w) for r in replayed.groupBy("step_size").agg(F.max_by("weights", "interval").alias("w")).collect()}
        current |= {s: starts[chunk][s] for s in steps if np.isnan(starts[chunk][s]).all()}
    return factors.mapInArrow(_updates(starts, width), WEIGHTS_SCHEMA)


def score_rows(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``prediction`` of each row by the weights of its own interval; one model in ``weights``."""
    scored = rows.join(weights.select("interval", "weights"), "interval")
    products = F.zip_with("features", "weights", lambda x, w: x * w)
    return scored.withColumn("prediction", F.aggregate(products, F.lit(0.0), lambda total, product: total + product)).drop("weights")
