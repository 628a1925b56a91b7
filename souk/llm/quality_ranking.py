"""Text quality by Bradley-Terry ranking of preference pairs.

Every good text is preferred to some poor ones, and every poor text is passed
over for some good ones. The probability of a preference is the logistic
function of the difference of two text scores, so logistic regression on
feature differences gives the weights of a linear score. The score at the
quantile that separates the labelled classes becomes the cut, and maps to
``CUT`` on a scale from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.language_id import fold
from souk.llm.shingles import Words, slices
from souk.session import cut_lineage
from souk.sources.tables import read_table

CUT = 0.3

# Texts of the larger class that meet in one block, about, and texts of either class at least, about.
BLOCK_TEXTS, LEAST_TEXTS = 2000, 30


def text_features(texts: pa.Array) -> np.ndarray:
    """Style of each text: lengths, kinds of characters, variety and repetition."""
    words = Words(texts)
    data, ends = words.data, words.text_ends
    byte_ends = np.searchsorted(np.arange(len(data)), np.append(words.ends, 0)[ends - 1]) * (ends > 0)
    counts = np.diff(np.concatenate(([0], ends)))
    starts = ends - counts
    numbers = words.numbers()
    size = words.ends - words.starts

    def share(mask: np.ndarray) -> np.ndarray:
        """Share of the bytes of each text's words that are marked."""
        sums = np.concatenate(([0], np.cumsum(mask)))
        first = np.where(counts > 0, np.append(words.starts, 0)[np.minimum(starts, len(words.starts))], 0)
        return (sums[byte_ends] - sums[first]) / np.maximum(byte_ends - first, 1)

    kinds = np.zeros(256, np.int64)  # 1 capital, 2 digit, 3 stop or comma, 4 other ASCII sign, 5 line end
    kinds[[k for k in range(33, 127) if not chr(k).isalnum()]] = 4
    kinds[[ord(c) for c in ".,"]] = 3
    kinds[65:91], kinds[48:58], kinds[10] = 1, 2, 5
    kind = kinds[data]
    columns = [np.log1p(counts), *[share(kind == k) for k in range(1, 6)], share(data > 127)]

    repeats = np.concatenate(([False], numbers[1:] == numbers[:-1])) if len(numbers) else np.zeros(0, bool)
    own = [(numbers[a:b], size[a:b], repeats[a + 1 : b]) for a, b in zip(starts, ends, strict=True)]
    variety, mean, spread, doubled = [], [], [], []
    for number, length, again in own:
        n = max(len(number), 1)
        variety.append(len(np.unique(number)) / n**0.9)
        mean.append(length.sum() / n)
        spread.append(length.std() if len(length) else 0)
        doubled.append(again.sum() / n)
    columns += [np.array(variety), np.array(mean), np.array(spread), np.array(doubled)]
    features = np.stack(columns, axis=1).astype(float)
    return np.concatenate((features, np.sqrt(np.abs(features))), axis=1)


@dataclass
class QualityRanking:
    """Linear score of text features with the cut between good and poor texts."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    middle: float = 0.0
    width: float = 1.0

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -6, 6)

    def scores(self, features: np.ndarray) -> np.ndarray:
        raw = self.scaled(features) @ self.weights
        return 1 / (1 + np.exp(np.clip((self.middle - raw) / self.width, -30, 30)) * (1 - CUT) / CUT)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of each text in place of the text."""
    for batch in batches:
        for part in slices(batch):
            features = pa.array(list(text_features(part.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), features], ["doc_id", "features"])


def _preferences(texts: DataFrame, counts: dict[int, int], ranking: QualityRanking) -> DataFrame:
    """Feature differences of good and poor texts, each text in one pair at least.

    Hashes deal the texts into blocks of bounded size. Texts of a rare class go
    to several blocks, so that all blocks have some. ``preferred`` tells whether
    the difference is good minus poor (1) or poor minus good (0).
    """
    blocks = -(-max(counts.values()) // BLOCK_TEXTS)
    copies = {quality: min(blocks, -(-LEAST_TEXTS * blocks // n)) for quality, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("quality") == 1, copies[1]).otherwise(copies[0]) - 1))
    dealt = texts.select("*", copy.alias("copy")).withColumn("block", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(blocks)))

    def pair(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "quality"])
        scaled, good = ranking.scaled(np.stack(rows["features"])), (rows["quality"] == 1).to_numpy()
        better, worse = scaled[good], scaled[~good]
        k = np.arange(max(len(better), len(worse)) if len(better) and len(worse) else 0)
        preferred = k % 2
        differences = (better[k % max(len(better), 1)] - worse[k % max(len(worse), 1)]) * (2 * preferred - 1)[:, None] if len(k) else []
        return pd.DataFrame({"preferred": preferred.astype(float), "difference": list(differences)})

    return dealt.groupBy("block").applyInPandas(pair, "preferred double, difference array<double>")


def train_quality_ranking(docs: DataFrame, labels: DataFrame) -> QualityRanking:
    """Fit the ranking on every labelled text.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; others are
    passed over). Texts are measured where they lie, so only their features
    move. Null texts count as empty, and repeated rows count once. With texts
    of one class only, every score is the same.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality IN (0, 1)").distinct()
    measured = docs.select("doc_id", "text").mapInArrow(_measured, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>")
    texts = cut_lineage(measured.join(labels, "doc_id").groupBy("doc_id", "quality").agg(F.min("features").alias("features")))
    counts = {row["quality"]: row["count"] for row in texts.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return QualityRanking(np.zeros(1), np.ones(1), np.zeros(len(text_features(pa.array([""]))[0])))
    vectors = texts.select(Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("s"))
    mean, std = vectors.select("s.mean", "s.std").first()
    ranking = QualityRanking(mean.toArray(), std.toArray() + 1e-9, np.zeros(len(mean)))

    pairs = _preferences(texts, counts, ranking).select("preferred", array_to_vector("difference").alias("difference"))
    regression = LogisticRegression(featuresCol="difference", labelCol="preferred", fitIntercept=False, standardization=False, regParam=1e-4)
    ranking.weights = regression.fit(pairs).coefficients.toArray()

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array(ranking.scaled(features) @ ranking.weights)], ["raw"])

    # As many texts lie below the cut as are labelled poor. The rank is exact up to 100,000 texts, then to that fraction.
    scores = texts.select("features").mapInArrow(raw, "raw double")
    below, spread = scores.agg(F.percentile_approx("raw", counts[0] / sum(counts.values()), 100_000), F.stddev_pop("raw")).first()
    above = scores.filter(F.col("raw") > below).agg(F.min("raw")).first()[0]
    ranking.middle = below if above is None else (below + above) / 2
    ranking.width = spread / 4 + 1e-9
    return ranking


def score_quality(docs: DataFrame, ranking: QualityRanking) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``CUT`` on) for every row.

    Only the text counts, all of it; a null text counts as empty. Repeated
    rows repeat their result.
    """
    model = docs.sparkSession.sparkContext.broadcast(ranking)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = model.value.scores(text_features(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array((score >= CUT).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, predicted int")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every stored document, learned from four fifths of the labels."""
    docs = read_table(spark, table_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, table_dir, "labels").filter(~held_out).select("doc_id", "quality")
    ranking = train_quality_ranking(docs, labels)
    return score_quality(docs, ranking).select("doc_id", held_out.alias("held_out"), "score", "predicted")
